"""Periodic runs against a scan of all stretches and periods."""

import random

import pytest
from pyspark.sql import functions as F

from fareline.llm import periodic


def plain_runs(words):
    """Every stretch with words ``q`` apart identical that cannot grow, unless a smaller period explains it."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            stretch = words[start:end]
            smallest = next(p for p in range(1, q + 1) if all(a == b for a, b in zip(stretch, stretch[p:], strict=False)))
            if end - start >= max(6, 4 * q) and smallest == q:
                found.append((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(7)
    made = ["", None, " \n", "a", "a a a a a", "a a a a a a", "x" * 5000, "a b " * 200, " a\tb  a b a b a b\n a b c "]
    for _ in range(300):
        words = []
        while len(words) < r.randint(0, 60):
            part = r.choices("ab" if r.random() < 0.7 else "abcdé", k=r.randint(1, 7))
            words += part * r.randint(1, 6)
        made.append(" ".join(words))
    return made + made[:20]


@pytest.mark.parametrize("at_once", [1, 1 << 18])
def test_runs_match_a_scan_of_all_periods(spark, texts, monkeypatch, at_once):
    monkeypatch.setattr(periodic, "WORDS_AT_ONCE", at_once)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"row": F.lit(1), "runs": F.lit("x"), "a.b": F.lit(0)})
    found = periodic.collapse_runs(docs.repartition(3)).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["row"].doc_id]
        words = (text or "").split()
        expected = plain_runs(words)
        assert row["row"].text == text
        assert [tuple(r) for r in row.runs] == expected
        assert (row.collapsed or "").split() == collapsed(words, expected)
        assert expected or row.collapsed == text
    assert periodic.collapse_runs(docs.where("false")).count() == 0


def test_long_runs_of_long_periods_are_found():
    r = random.Random(1)
    period = [str(r.random()).encode() for _ in range(1300)]
    words = [b"x"] * 3 + period * 5 + period[:700] + [b"y"]
    assert periodic.runs([[b"q"], words]).tolist() == [[1, 3, 5 * 1300 + 700, 1300]]
