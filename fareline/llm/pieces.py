"""Encode texts with a SentencePiece vocabulary: a lattice of pieces per word, built and solved with DataFrame operations."""

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.text import let
from fareline.session import stage

SPACE = "▁"
#: Stands for a "▁" that the text itself holds; a space, no longer needed for spaces, stands for this character.
OWN_MARK = "\uffff"
#: In valid texts this never occurs, so it can hold a place while characters are exchanged.
_PLACEHOLDER = "\ud800"
#: The longest word that is cut as a whole. A longer run of characters, such as encoded data, is cut in parts of this length.
LONGEST_WORD = 128
_RUN = f"{{1,{LONGEST_WORD}}}"
#: What the lattice is built for: a word with the spaces before it, spaces at the end, or line ends. No piece spans two of them.
UNIT = re.compile(rf"{SPACE}{{0,{LONGEST_WORD}}}[^{SPACE}\n]{_RUN}|{SPACE}{_RUN}|\n{_RUN}")
#: Bytes of ids and texts from which a block of documents is closed.
BLOCK_BYTES = 4 << 20
#: Distinct words that a task cuts into pieces; each has a dozen edges or more.
WORDS_AT_ONCE = 50_000
#: Words whose pieces are put in place at a time.
GATHERED_AT_ONCE = 1 << 18
#: The log probability of a character that has no piece and is written as bytes.
BYTE_SCORE = -30.0


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model with their ids and log probabilities, and the ids of its 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Read a SentencePiece model file.

        Models of the unigram kind store log probabilities. Those made by
        pair merging store the merge's rank, which is turned into a log
        probability by Zipf's law: the n-th piece is used about 1/n as often.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranked = all(model.get_score(i) == -n for n, i in enumerate(plain))
        scores = {i: -math.log(n + 2) - 2 if ranked else model.get_score(i) for n, i in enumerate(plain)}
        return cls({model.id_to_piece(i): (i, scores[i]) for i in plain}, tuple(i for i in ids if model.is_byte(i)))

    def table(self, spark: SparkSession) -> DataFrame:
        ids, scores = zip(*self.pieces.values(), strict=True) if self.pieces else ((), ())
        columns = {"piece": pa.array(self.pieces, pa.string()), "piece_id": pa.array(ids, pa.int32()), "score": pa.array(scores, pa.float64())}
        return spark.createDataFrame(pa.table(columns))

    def bytes_of_ids(self) -> dict[int, bytes]:
        """What every piece id stands for."""
        return {i: piece.encode() for piece, (i, _) in self.pieces.items()} | {i: bytes([n]) for n, i in enumerate(self.byte_ids)}


def units(text: str) -> list[str]:
    """The units of a text after SentencePiece's marking of spaces, a space put in front; an empty text has none."""
    marked = text.replace(SPACE, _PLACEHOLDER).replace(" ", SPACE).replace(OWN_MARK, " ").replace(_PLACEHOLDER, OWN_MARK)
    return UNIT.findall(SPACE + marked) if text else []


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The texts that :func:`encode` made the piece ids from, character by character; null and empty arrays give empty texts."""
    named = vocabulary.bytes_of_ids()

    def restore(column: pa.Array) -> pa.Array:
        marked = (b"".join(map(named.__getitem__, row.as_py() or ())).decode()[1:] for row in column)
        return pa.array([m.replace(OWN_MARK, _PLACEHOLDER).replace(" ", OWN_MARK).replace(SPACE, " ").replace(_PLACEHOLDER, SPACE) for m in marked], pa.string())

    return F.arrow_udf(restore, "string")(ids)


def best_cuts(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``word, sizes`` for distinct ``word``: the lengths of its most probable pieces in order.

    Every substring no longer than the longest piece is looked up in the
    table of pieces. What is found are the edges of the word's lattice; a single
    character is one even if it has no piece. They are grouped by word, and
    a fold over the positions they end at keeps the best way to reach each; ties
    go to the longer last piece. The piece table has a fixed size, the model's,
    so it is broadcast.
    """
    longest = max(map(len, vocabulary.pieces), default=1)
    ends = F.explode(F.sequence(F.lit(1), F.length("word"))).alias("end")
    sizes = F.explode(F.sequence(F.lit(1), F.least("end", F.lit(longest)))).alias("size")
    substrings = words.select("word", ends).select("word", "end", sizes).withColumn("piece", F.substring("word", F.col("end") - F.col("size") + 1, F.col("size")))
    table = F.broadcast(vocabulary.table(words.sparkSession))
    edges = substrings.join(table, "piece", "left").where("piece_id is not null or size = 1")
    edge = F.struct("end", "size", F.coalesce("score", F.lit(BYTE_SCORE)).alias("score"))
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list(edge)).alias("edges"))

    state = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("size")))

    def reach(best: Column, e: Column) -> Column:
        """Positions reached so far, the last one still open for better edges."""

        def add(step: Column) -> Column:
            last = F.element_at(best, -1)
            extended = F.when(F.size(best) <= e["end"], F.concat(best, F.array(step)))
            return extended.when(step["score"] >= last["score"], F.concat(F.slice(best, F.lit(1), F.size(best) - 1), F.array(step))).otherwise(best)

        score = F.get(best, e["end"] - e["size"])["score"] + e["score"]
        return let(F.struct(score.alias("score"), e["size"].alias("size")), add)

    solved = lattice.select("word", F.aggregate("edges", state, reach, lambda best: F.transform(best, lambda step: step["size"])).alias("best"))
    start = F.struct((F.size("best") - 1).alias("at"), F.array().cast("array<int>").alias("sizes"))

    def back(a: Column, _: Column) -> Column:
        size = F.get(F.col("best"), a["at"])
        further = F.struct((a["at"] - size).alias("at"), F.concat(F.array(size), a["sizes"]).alias("sizes"))
        return F.when(a["at"] > 0, further).otherwise(a)

    return solved.select("word", F.aggregate("best", start, back, lambda a: a["sizes"]).alias("sizes"))


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``pieces``, the piece ids of every text; :func:`decode` restores the text exactly.

    Each distinct word of the corpus is solved once (:func:`best_cuts`). Every
    task packs its documents into compressed blocks and lists each block's
    distinct words in sorted order. A block asks for the cuts of its words by
    their places in that list, so a frequent word moves once per block, and no
    text moves uncompressed. The blocks are written once: a task that runs again
    finds the same ones. Characters without a piece become byte pieces.
    Null texts count as empty and have no pieces; repeated rows are encoded
    alike; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    known = docs.sparkSession.sparkContext.broadcast((vocabulary.byte_ids, {piece: i for piece, (i, _) in vocabulary.pieces.items()}))

    def put_together(packed: pa.Table, answers: pa.Table) -> pa.Table:
        block = _unpack(packed["packed"][0])
        places: defaultdict[str, int] = defaultdict()
        places.default_factory = places.__len__
        found, ends = array("i"), [0]
        for text in block["text"]:
            found.extend(map(places.__getitem__, units(text.as_py())))
            ends.append(len(found))
        cuts = answers.sort_by("place")["sizes"]
        ids, bounds = array("i"), np.zeros((2, len(places)), np.int64)
        for word, sizes in zip(sorted(places), cuts, strict=True):
            first = len(ids)
            ids.extend(_piece_ids(word, sizes.as_py(), *known.value))
            bounds[:, places[word]] = first, len(ids)
        flat, stops = _gather(np.frombuffer(ids, np.int32), bounds, np.frombuffer(found, np.int32))
        return pa.table({"id": block["id"], "pieces": pa.ListArray.from_arrays(pa.array(stops[ends], pa.int32()), pa.array(flat))})

    blocks = stage(rows.mapInArrow(_pack, "packed binary, words array<string>").withColumn("block", F.monotonically_increasing_id()), "blocks")
    asked = blocks.select(F.col("block").alias("asker"), F.posexplode("words").alias("place", "word"))
    parts = asked.agg(F.approx_count_distinct("word")).first()[0] // WORDS_AT_ONCE + 1
    cuts = best_cuts(asked.select("word").repartition(parts, "word").distinct(), vocabulary).withColumn("sizes", F.col("sizes").cast("array<smallint>"))
    answers = asked.join(cuts, "word").select("asker", "place", "sizes")
    packed = blocks.select("block", "packed").groupBy("block")
    pieces = packed.cogroup(answers.groupBy("asker")).applyInArrow(put_together, f"id {kind}, pieces array<int>")
    return pieces.select(F.col("id").alias(id_col), "pieces")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents (``id, text``) as compressed Arrow streams, each with its distinct words in sorted order."""

    def block() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for batch in held:
                stream.write_batch(batch)
        words = sorted({unit for batch in held for text in batch["text"] for unit in units(text.as_py())})
        return pa.RecordBatch.from_arrays(
            [pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([words], pa.list_(pa.string()))], ["packed", "words"]
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= BLOCK_BYTES:
            yield block()
            held.clear()
    if held:
        yield block()


def _unpack(packed: pa.Scalar) -> pa.Table:
    with pa.ipc.open_stream(packed.as_buffer()) as stream:
        return stream.read_all()


def _piece_ids(word: str, sizes: list[int], byte_ids: tuple[int, ...], piece_ids: dict[str, int]) -> Iterator[int]:
    """The ids of a word cut into ``sizes``; a character without a piece gives the ids of its bytes."""
    at = 0
    for size in sizes:
        piece = word[at : at + size]
        at += size
        if piece in piece_ids:
            yield piece_ids[piece]
        else:
            yield from (byte_ids[b] for b in piece.encode())


def _gather(values: np.ndarray, bounds: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of ``values`` between ``bounds`` joined in ``order``, and where each begins (and the last ends) in the result."""
    first, last = bounds[:, order]
    stops = np.concatenate([[0], np.cumsum(last - first)])
    result = np.empty(stops[-1], np.int32)
    for start in range(0, len(order), GATHERED_AT_ONCE):
        part = slice(start, start + GATHERED_AT_ONCE)
        low, high = stops[start], stops[min(start + GATHERED_AT_ONCE, len(order))]
        result[low:high] = values[np.repeat(first[part] - stops[:-1][part], (last - first)[part]) + np.arange(low, high)]
    return result, stops
