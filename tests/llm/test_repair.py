"""Conversation repair against a search through all edits. The turns are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fareline.llm.repair import repair

GOOD, BEGUN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """The least ``(cost, audit, repaired turns)`` of all edits. None that cost more than deleting every turn can be."""
    marks, found = faults(turns), []

    def go(i, cost, audit, kept):
        if cost > min([4 * len(turns), *(f[0] for f in found)]) or not BEGUN.fullmatch("".join(role[:1] or "-" for role, _ in kept)):
            return
        if i == len(turns) and GOOD.fullmatch("".join(role[:1] for role, _ in kept)):
            found.append((cost, audit, kept))
        for role in ("user", "assistant"):
            go(i, cost + 3, audit + "I", [*kept, (role, "")])
        if i == len(turns):
            return
        go(i + 1, cost + 4, audit + "D", kept)
        if marks[i] in (None, "truncated"):
            extra = 3 if marks[i] else 0
            role, text = turns[i]
            go(i + 1, cost + extra, audit + "K", [*kept, (role, text)])
            for other in ("user", "assistant"):
                go(i + 1, cost + extra + 3, audit + "R", [*kept, (other, text)])

    go(0, 0, "", [])
    return min(found, key=lambda f: f[:2])


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Yes.", "No!", "Why?", "Well", "\n", "", None, "Then é. "]
    made = {c: [(r.choice([*range(6), None]), r.choice(roles), r.choice(texts)) for _ in range(r.randint(1, 5))] for c in range(150)}
    made[150] = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000)]
    return made


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(c, *turn) for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"id": F.lit("x"), "signature": F.lit(1)})
    found = {row.conv_id: row for row in repair(turns.repartition(4)).collect()}
    assert found.keys() == conversations.keys()
    for c, made in conversations.items():
        ordered = sorted(((-1 if t is None else t, role or "", text or "") for t, role, text in made))
        said, row = [x[1:] for x in ordered], found[c]
        cost, audit, kept = cheapest(said) if c < 150 else (0, "K" * 3000, said)
        assert (row.cost, row.audit, [tuple(t) for t in row.turns]) == (cost, audit, kept), said
        marks, initials = faults(said), [role[:1] for role, _ in said]
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(marks.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        numbers = {t for t, *_ in made if t is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_no_conversations(spark):
    assert repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
