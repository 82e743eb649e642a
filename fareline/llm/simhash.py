"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.text import utf8
from fareline.session import stage

SEED = 42
#: Fingerprints that agree on a bucket's key can differ in this many bits, so a bucket holds at most 2**16 of them.
FREE_BITS = 16
#: Blocks of 64 comparisons held in memory at a time.
BLOCKS_AT_ONCE = 1 << 18
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if it is set in more than half of the shingles' hashes.

    Shingles are runs of ``shingle_words`` words with A-Z in lower case,
    repeats included. A shorter text is one shingle; one without words gives 0.
    """
    words = utf8(text).lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - size + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """:func:`text_fingerprint` of a column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.fromiter((text_fingerprint(x, shingle_words) for x in texts), np.uint64, len(texts))
            yield pd.Series(prints.view(np.int64))

    return of_batch(text)


def near_links(groups: list[np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs within ``radius`` bits inside each group of distinct fingerprints.

    Fingerprints are stored vertically: one 64-bit word holds the same bit of
    64 fingerprints. A block compares one fingerprint with such 64 at once. Its
    distances are counted bitwise by a carry-save counter that starts so high
    that it overflows at ``radius + 1``; a block is abandoned as soon as all of
    its distances have overflowed.
    """
    sizes = np.array([len(g) for g in groups])
    members = np.concatenate(groups).view(np.uint64)
    lane = np.concatenate([np.arange(n) for n in sizes])
    slices = -(-sizes // 64)
    first_slice = np.repeat(np.cumsum(slices) - slices, sizes)
    slice_start = np.flatnonzero(lane % 64 == 0)
    shift = (lane % 64).astype(np.uint64)
    used = np.bitwise_or.reduceat(np.uint64(1) << shift, slice_start)
    differ = np.bitwise_or.reduce(members ^ np.repeat(members[np.cumsum(sizes) - sizes], sizes))
    planes = {
        bit: np.bitwise_or.reduceat((members >> bit & np.uint64(1)) << shift, slice_start)
        for bit in np.arange(64, dtype=np.uint64)
        if differ >> bit & np.uint64(1)
    }

    counter_bits = radius.bit_length()
    bias = (1 << counter_bits) - (radius + 1)
    blocks = np.repeat(slices, sizes)
    portions = np.flatnonzero(np.diff(np.cumsum(blocks) // BLOCKS_AT_ONCE))
    left, right = [], []
    for rows in np.split(np.arange(len(members)), portions + 1):
        query = np.repeat(rows, blocks[rows])
        target = first_slice[query] + np.arange(len(query)) - np.repeat(np.cumsum(blocks[rows]) - blocks[rows], blocks[rows])
        over = ~used[target]
        counter = [np.full(len(query), ALL if bias >> i & 1 else 0, np.uint64) for i in range(counter_bits)]
        for bit, plane in planes.items():
            carry = plane[target] ^ (np.uint64(0) - (members[query] >> bit & np.uint64(1)))
            for i, digit in enumerate(counter):
                counter[i], carry = digit ^ carry, digit & carry
            over |= carry
            alive = over != ALL
            if not alive.all():
                query, target, over = query[alive], target[alive], over[alive]
                counter = [digit[alive] for digit in counter]
        block, near = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = query[block], slice_start[target[block]] + near
        left.append(members[a[a < b]])
        right.append(members[b[a < b]])
    return np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints (column ``fingerprint``) that differ in 1 to ``radius`` bits.

    The 64 bits are cut into ``4 * radius`` blocks. Two fingerprints within the
    radius agree on all but ``radius`` blocks, so they meet in the bucket of one
    such choice. A bucket leaves 16 bits free, which bounds its size whatever
    the data; buckets of one fingerprint never reach Python.
    """
    blocks = 4 * radius
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for free in combinations(range(blocks), radius):
        mask = (1 << 64) - 1
        for i in free:
            mask &= ~((1 << edges[i + 1]) - (1 << edges[i]))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)))
    buckets = (
        prints.select("fingerprint").where("fingerprint is not null").distinct()
        .select("fingerprint", F.explode(keys).alias("bucket"))
        .groupBy("bucket.choice", "bucket.key")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .distinct()
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = near_links([np.asarray(g, np.int64) for g in batch["members"]], radius)
                yield pd.DataFrame({"a": a, "b": b})

    return buckets.mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id of the group, nulls aside) and ``root``
    (the group's smallest fingerprint, which identifies it). Null and empty
    texts have fingerprint zero and are linked like any other; copies share a
    fingerprint and are compared once; an empty table gives no rows. Further
    columns of ``docs`` are not read.
    """
    prints = stage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    groups = fingerprint_groups(prints, radius)
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "root"
    )


def fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``fingerprint, root, component_id`` for each distinct fingerprint of ``prints`` (``id, fingerprint``)."""
    roots = connected_components(fingerprint_links(prints, radius))
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("low"))
    rooted = smallest.join(roots, smallest.fingerprint == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "low"
    )
    return rooted.join(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` that represent their near-duplicate group: exactly one each, with the smallest id.

    All columns are kept as they are. A group whose ids are all null keeps one of its rows.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    marked = docs.select(row.alias("row"), F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    groups = fingerprint_groups(stage(marked.select("id", "fingerprint"), "fingerprints"), radius)
    chosen = marked.join(groups, "fingerprint").where(F.col("id").eqNullSafe(F.col("component_id")))
    return chosen.dropDuplicates(["root"]).select("row.*")
