"""The secret scan against plain pattern matching and entropies. All credentials are made up for the test."""

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from fareline.llm import secret_scan
from fareline.llm.secret_scan import WINDOW, find_secrets, random_part

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def spans(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"row": F.lit(1), "spans": F.lit("x"), "known": F.lit(0)})
    return {r["row"].doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}


def test_known_forms_match_plain_patterns(spark):
    r = random.Random(3)
    parts = ["password", "PassWD", "token", "api_key", "apikey", "secret", " ", "=", ":", '"', "'", "AKIA", "ABCDEFG123", "0123abcdef", "abc", "é", "🙂", "x.y-z", "\n", "\\", "$1"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 25))) for _ in range(600)] + ["", None, "token=" + "ab.c" * 20_000, " ".join(["secret: aaaabbbbcccc"] * 500)]
    found = spans(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[2] != "random"] == known_spans(text or ""), text


def entropy(text):
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def test_window_entropies_match_plain_counts(spark):
    r = random.Random(4)
    texts = ["".join(r.choices(string.ascii_letters[: r.randint(2, 52)], k=r.randint(1, 70))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {row.i: tuple(row.part) for row in docs.select("i", random_part(F.col("text"), F.lit(3.7)).alias("part")).collect()}
    for i, text in enumerate(texts):
        # No entropy of 20 characters lies near 3.7 but for rounding.
        hot = [k for k in range(len(text) - WINDOW + 1) if entropy(text[k : k + WINDOW]) >= 3.7]
        assert found[i] == ((hot[0], hot[-1] + WINDOW) if hot else (None, None)), text


def test_random_strings_are_found_and_public_ones_are_not(spark):
    r = random.Random(9)
    keys = ["".join(r.choices(string.ascii_letters + string.digits + "+/", k=40)) for _ in range(100)]
    uuid = "123E4567-E89B-42D3-A456-42661417400A"
    public = [
        "https://example.com/a/Zk3QpX9vLt7RmW2sYb8NcJ4hGd6",
        uuid,
        "sha256-Zk3QpX9vLt7RmW2sYb8NcJ4hGd6FeA1uKo5",
        "counterrevolutionaries/and-uncharacteristically",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        "Donaudampfschifffahrtsgesellschaft",
        None,
    ]
    found = spans(spark, [f"My é key {key}." for key in keys] + public + [f"token = {keys[0]}"])
    caught = [found[i] for i in range(len(keys))]
    assert sum(len(s) == 1 and s[0][2] == "random" and 9 <= s[0][0] and s[0][1] <= 49 for s in caught) >= 95
    assert all(found[len(keys) + i] == [] for i in range(len(public)))
    assert [kind for *_, kind in found[len(keys) + len(public)]] == ["assign"]


def test_no_rows(spark):
    assert find_secrets(spark.createDataFrame([], "text string")).count() == 0
    assert secret_scan.WEIGHTS[2] == 2 * secret_scan.UNIT
