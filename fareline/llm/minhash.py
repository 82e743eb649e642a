"""Compact document fingerprints whose likeness estimates how many word shingles two texts share."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.llm.text import utf8

SHINGLE_WORDS = 5
BINS = 256
#: Low-order bits kept of each bin's minimum.
BITS = 4


@lru_cache
def _donors(bins: int) -> np.ndarray:
    """For every bin, the other bins in an order of its own: an empty bin copies the first filled one."""
    return np.argsort(np.random.default_rng(5).random((bins, bins)), axis=1).astype(np.int32)


def text_fingerprint(text: str | None) -> str:
    """The fingerprint of a text in hex digits; empty for a text without words.

    Every shingle of five words is hashed once (a shorter text is one shingle).
    The hash's high part picks a bin and each bin keeps its smallest hash.
    Empty bins copy a filled bin picked at random, the same for every document,
    which makes the bins of two texts agree as often as their shingles do.
    Only the low bits of each bin are stored.
    """
    words = utf8(text).split()
    if not words:
        return ""
    size = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(0)), np.uint64, len(words) - size + 1)
    lowest = np.full(BINS, np.iinfo(np.uint64).max)
    bins = (hashes >> np.uint64(32)) % np.uint64(BINS)
    np.minimum.at(lowest, bins.astype(np.int64), hashes & np.uint64(0xFFFFFFFF))
    filled = lowest != np.iinfo(np.uint64).max
    empty, tried = np.flatnonzero(~filled), 0
    while len(empty):
        donors = _donors(BINS)[empty, tried : 2 * tried + 8]
        usable = filled[donors]
        done = usable.any(axis=1)
        lowest[empty[done]] = lowest[donors[done, usable[done].argmax(axis=1)]]
        empty, tried = empty[~done], 2 * tried + 8
    low_bits = lowest.astype("<u4").view(np.uint8).reshape(BINS, 4)[:, :1]
    return np.packbits(np.unpackbits(low_bits, axis=1)[:, 8 - BITS :]).tobytes().hex()


def fingerprint(text: Column) -> Column:
    """:func:`text_fingerprint` of a column. Null texts count as empty; equal texts have equal fingerprints."""

    @F.pandas_udf("string")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(text_fingerprint)

    return of_batch(text)


def likeness(left: Column, right: Column) -> Column:
    """The estimated share of common shingles (Jaccard) behind two fingerprints, from 0 to 1.

    Bins of unrelated texts still agree in their low bits once in ``2 ** BITS``
    times; the estimate is corrected for that. Two texts without words are
    alike, a text without words is unlike any other; null gives null.
    """

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_likeness(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")

    return compare(left, right)


def _likeness(a: str | None, b: str | None) -> float | None:
    if a is None or b is None:
        return None
    if a == b or not a or not b:
        return float(a == b)
    x, y = (np.unpackbits(np.frombuffer(bytes.fromhex(v), np.uint8)).reshape(BINS, BITS) for v in (a, b))
    chance = 2.0**-BITS
    return max(0.0, (float((x == y).all(axis=1).mean()) - chance) / (1 - chance))
