"""Find secrets in texts: known forms by pattern, others by the entropy of the characters in a sliding window."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import let

#: Known forms, in the order in which spans with one start are listed.
ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: The fewest characters of an assigned value.
VALUE_CHARS = 12

#: Characters in the sliding window, and so the fewest of a candidate.
WINDOW = 20
#: Candidates by character class with the bits per character from which a window counts as random. The first class that holds applies.
#: Twenty random hex digits have about 3.4 bits, twenty letters of prose 3.6 at most, twenty random characters of 64 about 4.
CLASSES = {"[0-9A-F]+": 3.2, "[A-Za-z0-9+/_-]+": 3.85}
#: What looks random or long but is public: addresses, UUIDs, digests of public files, and words or paths without digits.
ALLOWED = {
    "address": r"[A-Za-z][A-Za-z0-9+.-]*://[^\s\"'<>]+",
    "uuid": "[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "digest": "sha(?:1|256|384|512)[-:=][A-Za-z0-9+/]+",
    "words": "[A-Z]?[a-z]+(?:[-_/][A-Z]?[a-z]+)*",
    "alphabet": ".*(?:(?i)abcdefgh|01234567|qwertyui).*",
}
#: Known forms and addresses are taken whole, so that no candidate begins inside them.
CANDIDATE = f"{ASSIGNED}|{ALLOWED['address']}|{ALLOWED['uuid']}|{ALLOWED['digest']}|[A-Za-z0-9+/_-]{{{WINDOW},}}"

PLACES = "array<struct<start int, end int, match string>>"
#: n * log2(n) in millionths for the n-fold characters of a window; whole numbers add up without drift.
UNIT = 1_000_000
WEIGHTS = [round(UNIT * n * math.log2(n)) if n else 0 for n in range(WINDOW + 1)]


def occurrences(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """Where ``pattern`` matches, leftmost first and without overlap: ``start, end, match`` in code points.

    Matches that are not ``wanted`` are left out, but no other match begins inside them.
    """

    def locate(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        steps = F.zip_with(found, gaps, lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap")))

        def advance(state: Column, step: Column) -> Column:
            start = state["at"] + step["gap"]
            end = start + F.length(step["match"])
            place = F.struct(start.alias("start"), end.alias("end"), step["match"].alias("match"))
            return F.struct(end.alias("at"), F.when(wanted(step["match"]), F.array_append(state["places"], place)).otherwise(state["places"]).alias("places"))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(PLACES).alias("places"))
        return F.when(F.size(found) > 0, F.aggregate(steps, begin, advance, lambda state: state["places"])).otherwise(F.array().cast(PLACES))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), locate)


def random_part(candidate: Column, bits: Column) -> Column:
    """``start, end`` from the first to the last window of ``candidate`` with at least ``bits`` of entropy; nulls if none.

    Moving the window on takes one character out and one in. Each changes one
    count and with it one term of the entropy, log2(w) - sum(n * log2(n)) / w.
    """
    most = (F.lit(math.log2(WINDOW)) - bits) * (WINDOW * UNIT)
    weights = F.array(*map(F.lit, WEIGHTS))

    def slide(codes: Column) -> Column:
        def moves_at(code: Column, i: Column) -> Column:
            leaves = F.struct(F.get(codes, i - WINDOW).alias("code"), F.lit(-1).alias("change"), F.lit(0).alias("end"))
            enters = F.struct(code.alias("code"), F.lit(1).alias("change"), (i + 1).alias("end"))
            return F.array(leaves, enters)

        moves = F.flatten(F.transform(codes, moves_at))

        def move(state: Column, step: Column) -> Column:
            before = F.get(state["counts"], step["code"])
            total = state["total"] + F.get(weights, before + step["change"]) - F.get(weights, before)
            counts = F.transform(state["counts"], lambda n, code: F.when(code == step["code"], n + step["change"]).otherwise(n))

            def note(total: Column) -> Column:
                random = (step["end"] >= WINDOW) & (total <= most)
                return F.struct(
                    counts.alias("counts"), total.alias("total"),
                    F.when(random & state["start"].isNull(), step["end"] - WINDOW).otherwise(state["start"]).alias("start"),
                    F.when(random, step["end"]).otherwise(state["end"]).alias("end"),
                )

            return let(total, note)

        nothing = F.lit(None).cast("int")
        begin = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0).alias("total"), nothing.alias("start"), nothing.alias("end"))
        return F.aggregate(F.filter(moves, lambda m: m["code"].isNotNull()), begin, move, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    return let(F.transform(F.split(candidate, ""), F.ascii), slide)


def _whole(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _is_candidate(match: Column) -> Column:
    known = [ASSIGNED, ACCESS_KEY, HEX, *ALLOWED.values()]
    return (F.length(match) >= WINDOW) & ~match.rlike("|".join(map(_whole, known)))


def _random_spans(text: Column) -> Column:
    def measure(place: Column) -> Column:
        bits = F.lit(None).cast("double")
        for characters, least in reversed(CLASSES.items()):
            bits = F.when(place["match"].rlike(_whole(characters)), F.lit(least)).otherwise(bits)
        return let(
            random_part(place["match"], bits),
            lambda part: F.struct((place["start"] + part["start"]).alias("start"), (place["start"] + part["end"]).alias("end")),
        )

    return F.filter(F.transform(occurrences(text, CANDIDATE, _is_candidate), measure), lambda span: span["start"].isNotNull())


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The places of likely secrets in every text.

    Returns ``row``, the columns of ``docs`` as a struct, and ``spans``: ``start``
    and ``end`` in code points (end exclusive) and ``kind``, ordered by start,
    then kind in this order:

    * ``assign``: a password, secret, token or API key that is given a value of 12 characters or more;
    * ``access``: an access key id, ``AKIA`` and 14 capitals or digits or more;
    * ``hex``: 16 lower-case hex digits or more;
    * ``random``: a stretch whose characters are as evenly spread as random ones
      (see ``CLASSES``), unless it is known to be public (``ALLOWED``) or one of the
      spans above covers part of it.

    A null or empty text has none. Repeated rows are treated alike; no other column is read.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    known = {
        "assign": occurrences(text, ASSIGNED, lambda match: F.length(F.regexp_extract(match, ASSIGNED, 2)) >= VALUE_CHARS),
        "access": occurrences(text, ACCESS_KEY),
        "hex": occurrences(text, HEX),
    }
    kinds = [*known, "random"]

    def ranked(places: Column, kind: str) -> Column:
        return F.transform(places, lambda p: F.struct(p["start"].alias("start"), F.lit(kinds.index(kind)).alias("rank"), p["end"].alias("end")))

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    found = docs.select(row, F.concat(*(ranked(places, kind) for kind, places in known.items())).alias("known"), ranked(_random_spans(text), "random").alias("random"))
    apart = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))

    def named(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.get(F.array(*map(F.lit, kinds)), span["rank"]).alias("kind"))

    return found.select("row", F.transform(F.array_sort(F.concat("known", apart)), named).alias("spans"))
