"""Rules that reject documents unlike ordinary prose of their language, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import SPACE_CLASS, let, words
from fareline.session import stage

#: The most frequent short words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is "
    "der die und den von das "
    "de la le et les des "
    "que el y en los un"
).split()
#: Character classes told apart; letters of no other class are the rest.
CHARACTER_CLASSES = {
    "upper-case letters": r"\p{Lu}",
    "digits": r"\p{Nd}",
    "white space": r"\x20\x09-\x0D",
    "full stops and commas": r".,",
    "other marks": r"\p{P}\p{S}&&[^.,]",
}

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in a run of five words that occurs at least twice in the same array, first occurrence included."""
    hashes = F.slice(
        F.transform(tokens, lambda w, i: F.xxhash64(w, *(F.get(tokens, i + k) for k in range(1, WINDOW)))),
        F.lit(1),
        F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0)),
    )

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), let(ordered, _covered)).otherwise(0)

    return let(hashes, count).cast("long")


def _covered(ordered: Column) -> Column:
    """The words covered by windows that share their hash with a neighbour in the sorted array."""

    def twice(e: Column, k: Column) -> Column:
        return e["h"].eqNullSafe(F.get(ordered, k - 1)["h"]) | e["h"].eqNullSafe(F.get(ordered, k + 1)["h"])

    starts = F.sort_array(F.transform(F.filter(ordered, twice), lambda e: e["i"]))
    covered = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def step(done: Column, start: Column) -> Column:
        fresh = start + WINDOW - F.greatest(done["end"], start)
        return F.struct((done["words"] + fresh).alias("words"), (start + WINDOW).alias("end"))

    return F.aggregate(starts, covered, step, lambda done: done["words"])


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the same text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS[1:-1]}]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def class_shares(text: Column) -> Column:
    """The share of each character class in a text, the remaining characters last."""
    counts = F.array(*(F.length(F.regexp_replace(text, f"[^{kind}]+" if "&&" not in kind else r"[\p{L}\p{M}\p{N}\p{Z}\p{C}.,]+", "")) for kind in CHARACTER_CLASSES.values()))
    return _shares(counts, F.length(text))


def common_word_shares(tokens: Column) -> Column:
    """The share of each common word among the words, all other words last."""
    common = F.array(*map(F.lit, COMMON_WORDS))
    return _shares(F.transform(common, lambda w: F.size(tokens) - F.size(F.array_remove(tokens, w))), F.size(tokens))


def _shares(counts: Column, total: Column) -> Column:
    def divide(known: Column) -> Column:
        rest = total - F.aggregate(known, F.lit(0), lambda a, b: a + b)
        return F.transform(F.concat(known, F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))

    return let(counts, divide)


def divergence(left: Column, right: Column) -> Column:
    """The Jensen-Shannon distance of two distributions, from 0 (equal) to 1 (nothing in common)."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _with_shares(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``row`` (the input row), ``text``, ``lang``, ``tokens`` and the two histograms."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    split = docs.select(row, F.coalesce(text_col, F.lit("")).alias("text"), F.col(lang_col).alias("lang"), words(F.col(text_col)).alias("tokens"))
    return split.withColumns({"characters": class_shares(F.col("text")), "common": common_word_shares(F.col("tokens"))})


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_words: int = 70) -> DataFrame:
    """The usual character-class and common-word histograms of each language, over all texts of at least ``min_words``.

    A bin holds the median share over the documents, so neither a few very long
    texts nor a minority of junk sets the reference. Documents without a
    language form a group of their own.
    """
    shares = _with_shares(docs, text_col, lang_col).where(F.size("tokens") >= min_words)

    def medians(column: str, size: int) -> Column:
        found = F.array(*(F.percentile_approx(F.get(column, F.lit(i)), 0.5) for i in range(size)))
        return let(found, lambda bins: F.transform(bins, lambda share: share / F.aggregate(bins, F.lit(0.0), lambda a, b: a + b)))

    return shares.groupBy(F.col("lang").alias("reference_lang")).agg(
        medians("characters", len(CHARACTER_CLASSES) + 1).alias("usual_characters"), medians("common", len(COMMON_WORDS) + 1).alias("usual_common")
    )


def assess(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    references: DataFrame | None = None,
    max_distance: float = 0.2,
    min_words: int = 70,
) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns ``row`` (the whole input row as a struct, so no column name can
    clash) with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, the two distances, ``base_failed`` (too few words, or
    more than a fifth of them in repeated runs of five) and ``kept``.

    A document that passes the base rules is dropped when the mean distance of
    its character classes and its common words from those of its language is
    above ``max_distance``. Shares vary more in short texts, so below
    ``min_words`` the limit grows with the inverse square root of the length:
    it is twice as wide at a quarter of ``min_words``. Distances are null and do
    not count for a language without a reference. Null texts count as empty and fail the
    base rules. ``references`` comes from
    :func:`language_references`; by default it is computed over ``docs``.
    """
    if references is None:
        references = stage(language_references(docs, text_col, lang_col, min_words), "references")
    joined = _with_shares(docs, text_col, lang_col).join(references, F.col("lang").eqNullSafe(F.col("reference_lang")), "left")
    symbols = F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))
    measured = joined.select(
        "row",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).alias("n_dup_lines"),
        repeated_window_words(F.col("tokens")).alias("n_repeat_words"),
        divergence(F.col("characters"), F.col("usual_characters")).alias("character_distance"),
        divergence(F.col("common"), F.col("usual_common")).alias("word_distance"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    strange = (F.col("character_distance") + F.col("word_distance")) / 2 > max_distance * F.sqrt(F.greatest(min_words / F.greatest("n_words", F.lit(1)), F.lit(1.0)))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False)))


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`assess` keeps, with their columns unchanged.

    Rows leave through a generator: the optimizer would push a filter below the
    projections and so measure every text again within each condition.
    """
    return assess(docs, **options).select(F.inline(F.when(F.col("kept"), F.array("row"))))
