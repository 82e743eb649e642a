"""Score texts with a word bigram model: Katz back-off with Good-Turing discounts, learnt from the corpus itself.

The corpus is dealt into buckets of documents, the model into parts by word.
Buckets and parts only exchange packed arrays: a bucket asks a part about its
distinct words or word pairs, and the part answers in the same order.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.buckets import bucketed
from fareline.llm.text import utf8
from fareline.session import stage

BUCKET_CHARS = 8_000_000
#: Counts up to this are discounted; higher ones are taken as they are.
DISCOUNTED = 5
MESSAGE = "part int, bucket int, data binary"


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes, whole numbers in the smallest type that holds them."""
    small = [a if a.dtype.kind == "f" else a.astype(np.promote_types(np.min_scalar_type(a.min()), np.min_scalar_type(a.max()))) if len(a) else a for a in arrays]
    head = ";".join(f"{a.dtype.str},{len(a)}" for a in small)
    return zlib.compress(head.encode() + b"\n" + b"".join(a.tobytes() for a in small), 1)


def unpack(data: bytes) -> list[np.ndarray]:
    head, _, body = zlib.decompress(data).partition(b"\n")
    found, at = [], 0
    for item in head.decode().split(";"):
        kind, n = item.split(",")
        array = np.frombuffer(body, kind, int(n), at)
        found.append(array if array.dtype.kind == "f" or kind == "<u8" else array.astype(np.int64))
        at += array.nbytes
    return found


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts from how many events were seen once, twice and so on (``seen[r]``)."""

    seen: tuple[int, ...]

    def factors(self) -> np.ndarray:
        """By which a count r is multiplied, for r from 0 to :data:`DISCOUNTED` and above.

        Katz's form, in which higher counts need no discount. Where a small
        corpus has gaps in its counts, a fixed share of one is subtracted instead.
        """
        n = np.array(self.seen, float)
        r = np.arange(1, DISCOUNTED + 1)
        with np.errstate(all="ignore"):
            most = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
            found = ((r + 1) * n[r + 1] / (r * n[r]) - most) / (1 - most)
        if not ((found > 0) & (found < 1)).all():
            found = 1 - (n[1] + 1) / (n[1] + 2 * n[2] + 2) / r
        return np.concatenate([[0.0], found, [1.0]])

    def of(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return counts * self.factors()[np.minimum(counts, DISCOUNTED + 1)]


@dataclass(frozen=True)
class Words:
    """What the word counts give: tokens, distinct words, and the distribution that bigrams back off to."""

    tokens: int
    distinct: int
    discounts: Discounts

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of a word with this training count. All unknown words are one event, which gets what discounting frees."""
        factors, seen = self.discounts.factors(), np.array(self.discounts.seen, float)
        r = np.arange(1, DISCOUNTED + 1)
        kept = self.tokens - ((1 - factors[r]) * r * seen[r]).sum()
        unknown = max(self.tokens - kept, 1.0) / (self.tokens + 1)
        return np.where(counts > 0, self.discounts.of(counts) * (1 - unknown) / max(kept, 1e-9), unknown)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, every text closed by an end token (the hash of no bytes), and the number of tokens per text."""
    words = [utf8(t).lower().split() for t in texts.to_pylist()]
    sizes = np.array([len(w) + 1 for w in words])
    every = chain.from_iterable(chain(w, (b"",)) for w in words)
    return np.fromiter(map(xxhash.xxh64_intdigest, every, repeat(0)), np.uint64, int(sizes.sum())), sizes


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[: DISCOUNTED + 2]


def _by_part(parts: np.ndarray, n_parts: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(parts, kind="stable")
    ends = np.cumsum(np.bincount(parts, minlength=n_parts))
    for part in np.flatnonzero(np.diff(ends, prepend=0)):
        yield int(part), order[ends[part - 1] if part else 0 : ends[part]]


def _messages(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    part, bucket, data = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table({"part": pa.array(part, pa.int32()), "bucket": pa.array(bucket, pa.int32()), "data": pa.array(data, pa.binary())})


def _ask_words(n_parts: int) -> Callable[[pa.Table], pa.Table]:
    def ask(table: pa.Table) -> pa.Table:
        tokens, sizes = _tokens(table["text"])
        words, index = np.unique(tokens, return_inverse=True)
        learnt = np.bincount(index[np.repeat(table["learn"].to_numpy(), sizes)], minlength=len(words))
        parts = (words % np.uint64(n_parts)).astype(np.int64)
        bucket = table["bucket"][0].as_py()
        return _messages([(part, bucket, pack(words[at], learnt[at])) for part, at in _by_part(parts, n_parts)])

    return ask


def _count_words(n_parts: int) -> Callable[[pa.Table], pa.Table]:
    """Answer with each word's training count and its number: words are numbered within a part, frequent ones first."""

    def count(table: pa.Table) -> pa.Table:
        asked = [unpack(d) for d in table["data"].to_pylist()]
        part = table["part"][0].as_py()
        words, index = np.unique(np.concatenate([w.astype(np.uint64) for w, _ in asked]), return_inverse=True)
        counts = np.bincount(index, np.concatenate([n for _, n in asked]), len(words)).astype(np.int64)
        number = np.empty(len(words), np.int64)
        number[np.argsort(-counts, kind="stable")] = np.arange(len(words)) * n_parts + part
        of_bucket = np.split(index, np.cumsum([len(w) for w, _ in asked])[:-1])
        summary = np.concatenate([[counts.sum(), (counts > 0).sum()], _counts_of_counts(counts)])
        answers = [(part, bucket, pack(counts[i], number[i])) for bucket, i in zip(table["bucket"].to_pylist(), of_bucket, strict=True)]
        return _messages([*answers, (part, -1, pack(summary))])

    return count


@dataclass(frozen=True)
class _Pairs:
    """A bucket's tokens as word pairs: distinct words by number, and distinct (previous, word) pairs by their places among these."""

    sizes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    word_of_token: np.ndarray
    pair_of_token: np.ndarray
    previous: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, answers: dict[int, bytes], n_parts: int) -> "_Pairs":
        tokens, sizes = _tokens(texts)
        words, index = np.unique(tokens, return_inverse=True)
        counts, numbers = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        for part, at in _by_part((words % np.uint64(n_parts)).astype(np.int64), n_parts):
            counts[at], numbers[at] = unpack(answers[part])
        order = np.argsort(numbers)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        current = place[index]
        before = np.roll(current, 1)  # a text starts after the end of another
        pairs, pair_of_token = np.unique(before * len(words) + current, return_inverse=True)
        return cls(sizes, numbers[order], counts[order], current, pair_of_token, pairs // len(words), pairs % len(words))

    def requests(self, words: Words, n_parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``part, pairs, shared``: which pairs to ask a part about, and the frequent previous words that it shares with others.

        Pairs go by their previous word. One that holds more than a part's
        even share of all tokens is spread over as many parts as it fills, by the
        second word; each of them is asked for its share of the word's sums.
        """
        fills = np.minimum(self.counts * n_parts // max(words.tokens, 1) + 1, n_parts)
        parts = (self.numbers[self.previous] + self.numbers[self.word] % fills[self.previous]) % n_parts
        wide = np.flatnonzero(fills > 1)
        shared = np.repeat(wide, fills[wide])
        step = np.arange(len(shared)) - np.repeat(np.cumsum(fills[wide]) - fills[wide], fills[wide])
        shared_parts = (self.numbers[shared] + step) % n_parts
        found = dict(_by_part(parts, n_parts))
        also = dict(_by_part(shared_parts, n_parts))
        none = np.zeros(0, np.int64)
        for part in sorted(found.keys() | also.keys()):
            yield part, found.get(part, none), shared[also.get(part, none)]


def _ask_pairs(words: Words, n_parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = _Pairs.of(table["text"], dict(zip(answers["part"].to_pylist(), answers["data"].to_pylist(), strict=True)), n_parts)
        learnt = np.bincount(pairs.pair_of_token[np.repeat(table["learn"].to_numpy(), pairs.sizes)], minlength=len(pairs.word))
        bucket = table["bucket"][0].as_py()
        rows = []
        for part, at, shared in pairs.requests(words, n_parts):
            second = pairs.word[at]
            steps = np.diff(pairs.numbers[pairs.previous[at]], prepend=0)
            rows.append((part, bucket, pack(steps, pairs.numbers[second], pairs.counts[second], learnt[at], pairs.numbers[shared])))
        return _messages(rows)

    return ask


def _count_pairs(words: Words) -> Callable[[pa.Table], pa.Table]:
    """Answer with each pair's training count and, for every previous word, the sums its back-off weight is made of."""

    def count(table: pa.Table) -> pa.Table:
        asked = [unpack(d) for d in table["data"].to_pylist()]
        previous = [np.cumsum(steps) for steps, *_ in asked]
        heads, head = np.unique(np.concatenate([*previous, *(a[4] for a in asked)]), return_inverse=True)
        n_pairs = sum(map(len, previous))
        seconds, second = np.unique(np.concatenate([a[1] for a in asked]), return_inverse=True)
        pairs, first, index = np.unique(head[:n_pairs] * max(len(seconds), 1) + second, return_index=True, return_inverse=True)
        counts = np.bincount(index, np.concatenate([a[3] for a in asked]), len(pairs)).astype(np.int64)
        chance = np.where(counts > 0, words.probability(np.concatenate([a[2] for a in asked])[first]), 0.0)
        head_of_pair = head[first]
        covered = np.bincount(head_of_pair, chance, len(heads))
        seen = [np.bincount(head_of_pair, counts == r, len(heads)).astype(np.int64) for r in range(1, DISCOUNTED + 1)]
        rows, at, extra = [], 0, n_pairs
        part = table["part"][0].as_py()
        for bucket, own, (*_, shared) in zip(table["bucket"].to_pylist(), previous, asked, strict=True):
            about = np.unique(np.concatenate([head[at : at + len(own)], head[extra : extra + len(shared)]]))
            rows.append((part, bucket, pack(counts[index[at : at + len(own)]], heads[about], covered[about], *(s[about] for s in seen))))
            at, extra = at + len(own), extra + len(shared)
        return _messages([*rows, (part, -1, pack(_counts_of_counts(counts)))])

    return count


def after_words(totals: np.ndarray, freed: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For known words: what discounted pair counts are divided by, and the weight of words that did not follow.

    ``totals`` are the words' counts, ``freed`` what discounting took from their
    pairs, and ``covered`` the probability that the words seen after them have by themselves. The
    freed mass is shared by the rest, so all continuations sum to one. A word
    whose pairs are all too frequent for a discount counts one more, unseen pair.
    """
    reserved = np.where(freed > 0, freed, 1.0)
    among = np.where(freed > 0, totals, totals + 1.0)
    return among, reserved / among / np.maximum(1 - covered, 1e-12)


def _score(words: Words, pairs_seen: Discounts, n_parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    factors = pairs_seen.factors()

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        told: dict[bool, dict[int, bytes]] = {False: {}, True: {}}
        for part, data, about_pairs in zip(*(answers[c].to_pylist() for c in ("part", "data", "about_pairs")), strict=True):
            told[about_pairs][part] = data
        pairs = _Pairs.of(table["text"], told[False], n_parts)
        counts = np.zeros(len(pairs.word), np.int64)
        covered, freed = np.zeros(len(pairs.numbers)), np.zeros(len(pairs.numbers))
        for part, at, _ in pairs.requests(words, n_parts):
            counts[at], heads, chance, *seen = unpack(told[True][part])
            place = np.searchsorted(pairs.numbers, heads)
            covered[place] += chance
            freed[place] += sum((1 - factors[r]) * r * n for r, n in enumerate(seen, 1))
        known = pairs.counts > 0
        among, weight = after_words(pairs.counts, freed, covered)
        backed_off = np.where(known, weight, 1.0)[pairs.previous] * words.probability(pairs.counts[pairs.word])
        direct = pairs_seen.of(counts) / among[pairs.previous]
        log_pair = np.log10(np.where(counts > 0, direct, backed_off))
        base = np.log10((pairs.counts + 0.1) / (words.tokens + 0.1 * (words.distinct + 1)))
        starts = np.cumsum(pairs.sizes) - pairs.sizes
        return pa.table(
            {
                "id": table["id"],
                "learn": table["learn"],
                "n_tokens": pa.array(pairs.sizes),
                "n_known": pa.array(np.add.reduceat(known[pairs.word_of_token].astype(np.int64), starts)),
                "base_score": pa.array(np.add.reduceat(base[pairs.word_of_token], starts)),
                "score": pa.array(np.add.reduceat(log_pair[pairs.pair_of_token], starts)),
            }
        )

    return score


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``learn`` holds and score all of them.

    Tokens are words with A-Z in lower case, and one end per text. Returns
    ``id_col, learn, n_tokens, n_known`` (tokens that the learnt texts contain),
    ``train_tokens``, ``base_score`` (a smoothed word frequency model's, to
    compare with) and ``score``, both log10 probabilities of the whole text.

    A pair seen in training has its discounted frequency after the first word;
    any other backs off to the word's own probability times a weight that makes
    all continuations sum to one. Null and empty texts consist of an end. With
    nothing to learn from every token is unknown. Repeated rows count as often
    as they occur.
    """
    flags = docs.select(F.struct(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn")).alias("key"), F.col(text_col).alias("text"))
    rows = bucketed(flags, "key", "text", BUCKET_CHARS).select("bucket", "id.id", "id.learn", "text")
    n_parts = (rows.agg(F.max("bucket")).first()[0] or 0) + 1
    kind = rows.schema["id"].dataType.simpleString()

    asked = rows.groupBy("bucket").applyInArrow(_ask_words(n_parts), MESSAGE)
    word_answers = stage(asked.groupBy("part").applyInArrow(_count_words(n_parts), MESSAGE), "words")
    tokens, distinct, *seen = _total(word_answers, DISCOUNTED + 4)
    words = Words(tokens, distinct, Discounts(tuple(seen)))

    for_buckets = word_answers.where("bucket >= 0")
    asked = rows.groupBy("bucket").cogroup(for_buckets.groupBy("bucket")).applyInArrow(_ask_pairs(words, n_parts), MESSAGE)
    pair_answers = stage(asked.groupBy("part").applyInArrow(_count_pairs(words), MESSAGE), "pairs")
    pairs_seen = Discounts(tuple(_total(pair_answers, DISCOUNTED + 2)))

    both = for_buckets.withColumn("about_pairs", F.lit(False)).union(pair_answers.where("bucket >= 0").withColumn("about_pairs", F.lit(True)))
    scored = rows.groupBy("bucket").cogroup(both.groupBy("bucket")).applyInArrow(
        _score(words, pairs_seen, n_parts), f"id {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(F.col("id").alias(id_col), "learn", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _total(answers: DataFrame, size: int) -> list[int]:
    """The sum of the parts' summaries, a few numbers each."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([unpack(d)[0].tolist() for d in batch["data"].to_pylist()], pa.list_(pa.int64()))], ["n"])

    sums = answers.where("bucket < 0").select("data").mapInArrow(unpacked, "n array<long>").agg(*(F.sum(F.get("n", F.lit(i))) for i in range(size))).first()
    return [int(n or 0) for n in sums]
