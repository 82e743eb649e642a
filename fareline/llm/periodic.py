"""Find and collapse periodic runs of words: the same few words said over and over, as generators and scrapers leave them."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import WORD_AND_SPACE, utf8

#: A run has at least this many words, and at least ``MIN_PERIODS`` times its period.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Words whose factors are compared at a time; a longer text is taken alone.
WORDS_AT_ONCE = 1 << 18


def _codes(texts: list[list[bytes]]) -> np.ndarray:
    """Numbers for the words of all texts in a row, equal where a text repeats a word; -1 stands behind each text."""
    codes, base = np.full(sum(map(len, texts)) + len(texts), -1), 0
    at = 0
    for words in texts:
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        codes[at : at + len(words)] = np.fromiter(map(known.__getitem__, words), np.int64, len(words)) + base
        at, base = at + len(words) + 1, base + len(known)
    return codes


def runs(texts: list[list[bytes]]) -> np.ndarray:
    """All periodic runs as rows ``text, start, length, period``, ordered; ``text`` and ``start`` count from 0.

    A dictionary of basic factors names the factors of 1, 2, 4, ... words so that
    equal ones have equal names; each level pairs the names of the one before.
    Where a factor's next occurrence begins within its length, such successors
    follow each other at one distance, a progression that proposes this
    distance as a period. A run is at least four periods long, so it shows at
    the level whose factors are the first to hold a whole period, and only
    there. A progression is extended to all words that its factors cover; as
    no word beside it continues the period, that is the whole run.
    """
    names, size, found = _codes(texts), 1, [np.zeros((0, 3), np.int64)]
    at = np.flatnonzero(names >= 0)
    while len(at):
        at = at[np.argsort(names[at], kind="stable")]
        same = np.diff(names[at]) == 0
        distance = np.where(same, np.diff(at), 0)
        near = (distance > size // 2) & (distance <= size)
        where, period = at[:-1][near], distance[near]
        order = np.argsort(where)
        where, period = where[order], period[order]
        first = np.flatnonzero((np.diff(where, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        length = np.diff(first, append=len(where)) + size - 1 + period[first]
        found.append(np.stack([where[first], length, period[first]], axis=1))
        # Longer factors repeat only where both halves do.
        repeated = np.append(same, False) | np.append(False, same)
        names = np.full(len(names), -1)
        names[at[repeated]] = np.cumsum(np.append(True, ~same))[repeated]
        at = np.flatnonzero(names[: len(names) - size] >= 0)
        at = at[names[at + size] >= 0]
        paired = names[at] * (len(names) + 1) + names[at + size]
        names[at] = paired
        size *= 2
    start, length, period = np.concatenate(found).T
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    first_word = np.cumsum([0, *(len(words) + 1 for words in texts)])
    text = np.searchsorted(first_word, start, side="right") - 1
    order = np.lexsort((period, start))
    return np.stack([text, start - first_word[text], length, period], axis=1)[order]


def _collapsed(text: str, found: np.ndarray) -> str:
    """The text without what follows the first period of each run; white space goes with the word before it."""
    words = WORD_AND_SPACE.findall(utf8(text))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, found[:, 0] + found[:, 2], 1)
    np.add.at(edges, found[:, 0] + found[:, 1], -1)
    return b"".join(w for w, cut in zip(words, np.cumsum(edges[:-1]), strict=True) if not cut).decode("utf-8", "surrogatepass")


def _groups(texts: pd.Series) -> Iterator[tuple[list[str | None], list[list[bytes]]]]:
    """Neighbouring texts with their words, about ``WORDS_AT_ONCE`` together."""
    held, words, n = [], [], 0
    for text in texts:
        held.append(text)
        words.append(utf8(text).split())
        n += len(words[-1])
        if n >= WORDS_AT_ONCE:
            yield held, words
            held, words, n = [], [], 0
    if held:
        yield held, words


def _assess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for held, words in _groups(texts):
            found = runs(words)
            bounds = np.searchsorted(found[:, 0], np.arange(len(held) + 1))
            for text, low, high in zip(held, bounds, bounds[1:]):
                own = found[low:high, 1:]
                rows.append((*own.T, _collapsed(text, own) if len(own) else text))
        yield pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every periodic run of words in every text, and the text with each run cut down to its first period.

    A run is a stretch of words with smallest period ``q`` (words ``q`` apart
    are identical), at least 6 words and four periods long, that no neighbouring
    word extends. Returns ``row``, the columns of ``docs`` as a struct with the
    text as it was, ``runs`` (``start, length, period`` in words, ordered by
    start, then period) and ``collapsed``.

    A null text has no runs and stays null; a text without runs stays as it is,
    white space included. Repeated rows are treated alike; no other column is read.
    """
    assess = F.pandas_udf(_assess, "starts array<int>, lengths array<int>, periods array<int>, collapsed string")
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), assess(F.col(f"`{text_col}`")).alias("found"))
    columns = [F.col(f"found.{c}s").alias(c) for c in ("start", "length", "period")]
    return found.select("row", F.arrays_zip(*columns).alias("runs"), "found.collapsed")
