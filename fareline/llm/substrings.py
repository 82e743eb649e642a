"""Remove passages that were already seen in the corpus, found with suffix trees over groups of suffixes."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.llm.text import WORD_AND_SPACE, utf8
from fareline.session import stage

#: Words of the prefix that first groups the suffixes.
PREFIX_WORDS = 6
#: Groups of more distinct stretches than this are split by a longer prefix.
GROUP_STRETCHES = 20_000
#: Bytes of whole groups for which a worker builds one tree.
BYTES_AT_ONCE = 8 << 20
FACTOR = 0x9E3779B97F4A7C15


def _powers(n: int, factor: int = FACTOR) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, factor, np.uint64)]))


class _Runs:
    """Hashes of runs of words, so that equal runs have equal hashes wherever they stand."""

    def __init__(self, words: list[bytes]) -> None:
        each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(each * _powers(len(words))[:-1], dtype=np.uint64)])
        self.back = _powers(len(words), pow(FACTOR, -1, 1 << 64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.back[start]
        return (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def stretches(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Cut a text's windows into stretches that share a prefix: arrays ``prefix, content, start, windows``.

    Every window of ``window`` words picks, by smallest hash, one run of
    ``PREFIX_WORDS`` words inside it; equal windows pick the same run. Suffixes
    that start in neighbouring windows with the same pick travel together. So
    there are about eight times fewer stretches than suffixes, and two equal
    windows always meet under the same prefix.
    """
    n = len(words) - window + 1
    if n < 1:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    runs, size = _Runs(words), min(PREFIX_WORDS, window)
    at = np.arange(len(words) - size + 1)
    grams = runs.of(at, at + size)
    pick, reach, wide = at, 1, window - size + 1
    while reach < wide:
        step = min(reach, wide - reach)
        left, right = pick[: len(pick) - step], pick[step:]
        pick, reach = np.where(grams[left] <= grams[right], left, right), reach + step
    start = np.flatnonzero(np.diff(pick, prepend=-1))
    count = np.diff(start, append=n)
    return grams[pick[start]], runs.of(start, start + count + window - 1), start, count


def seen_before(texts: list[list[bytes]], windows: list[int], window: int) -> list[np.ndarray]:
    """For texts in corpus order, which of their first ``windows`` suffixes begin like an earlier one for ``window`` words.

    Sorts the suffixes by prefix doubling: the rank of a suffix at depth d is
    its node in the suffix tree at that depth. Suffixes that share a node at
    depth ``window`` are leaves below a deep internal node, a repeat.
    """
    lengths = np.array([len(t) for t in texts])
    codes: dict[bytes, int] = {}
    rank = np.array([codes.setdefault(w, len(codes)) for t in texts for w in t], np.int64)
    depth = 1
    while depth < window:
        step = min(depth, window - depth)
        deeper = np.full(len(rank), -1)
        deeper[: len(rank) - step] = rank[step:]
        rank, depth = np.unique(rank * (len(rank) + 1) + deeper + 1, return_inverse=True)[1], depth + step
    first = np.cumsum(lengths) - lengths
    suffixes = np.concatenate([np.arange(a, a + n) for a, n in zip(first, windows, strict=True)])
    again = np.ones(len(suffixes), bool)
    again[np.unique(rank[suffixes], return_index=True)[1]] = False
    return np.split(again, np.cumsum(windows)[:-1])


def _places(ids: pa.Array) -> np.ndarray:
    """The place of each id in ascending order, nulls first, as Spark sorts them; equal ids share a place."""
    return pc.rank(ids, null_placement="at_start", tiebreaker="dense").to_numpy()


def _differ(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before, in sorted columns."""
    return np.logical_or.reduce([np.append(True, c[1:] != c[:-1]) for c in columns])[: len(columns[0])]


def _find_stretches(keyed: DataFrame, window: int) -> DataFrame:
    """All stretches of all texts. Copies within a batch are ``settled`` at once and only the first goes on to its group."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, twins, texts = batch.columns
            parts = [stretches(utf8(t).split(), window) for t in texts.to_pylist()]
            row = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
            if not len(row):
                continue
            prefix, content, start, count = map(np.concatenate, zip(*parts, strict=True))
            place = _places(ids)
            twin = twins.to_numpy()[row]
            order = np.lexsort((start, twin, place[row], content, prefix))
            order = order[_differ(prefix[order], content[order], place[row][order], twin[order], start[order])]
            prefix, content, start, count, row = (x[order] for x in (prefix, content, start, count, row))
            settled = np.concatenate([[False], (prefix[1:] == prefix[:-1]) & (content[1:] == content[:-1])])
            prefix = np.where(settled, content + start.astype(np.uint64) * np.uint64(FACTOR) + row.astype(np.uint64), prefix)
            yield pa.RecordBatch.from_arrays(
                [ids.take(row), twins.take(row), pa.array(prefix.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(settled)],
                ["id", "twin", "prefix", "content", "start", "windows", "settled"],
            )

    kind = keyed.schema["id"].dataType.simpleString()
    return keyed.mapInArrow(cut, f"id {kind}, twin long, prefix long, content long, start int, windows int, settled boolean")


def _compare(located: DataFrame, window: int) -> DataFrame:
    """Build the trees of groups of stretches (``prefix, id, twin, start, words``) and return the repeated spans."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > BYTES_AT_ONCE:
                table = pa.Table.from_batches(held)
                prefix = table["prefix"].to_numpy()
                complete = int(np.searchsorted(prefix, prefix[-1]))
                yield from repeats(table.slice(0, complete))
                held = table.slice(complete).to_batches()
        if held:
            yield from repeats(pa.Table.from_batches(held))

    def repeats(table: pa.Table) -> Iterator[pa.RecordBatch]:
        settled = table.filter(table["settled"])
        if len(settled):
            once = pa.array(np.ones(len(settled), np.int32))
            yield from settled.select(["id", "twin", "start"]).append_column("windows", once).to_batches()
        table = table.filter(pc.invert(table["settled"])).combine_chunks()
        if not len(table):
            return
        texts = [w.encode("utf-8", "surrogatepass").split(b" ") for w in table["words"].to_pylist()]
        starts = table["start"].to_numpy()
        twins, place = table["twin"].to_numpy(), _places(table["id"].combine_chunks())
        order = np.lexsort((starts, twins, place))
        order = order[_differ(place[order], twins[order], starts[order])]
        found = seen_before([texts[i] for i in order], [len(texts[i]) - window + 1 for i in order], window)
        row = np.repeat(order, [int(f.sum()) for f in found])
        offset = np.concatenate([np.flatnonzero(f) for f in found])
        run = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(offset, prepend=-2) != 1))
        spans = table.select(["id", "twin"]).take(pa.array(row[run]))
        spans = spans.append_column("start", pa.array((starts[row[run]] + offset[run]).astype(np.int32)))
        yield from spans.append_column("windows", pa.array(np.diff(run, append=len(row)).astype(np.int32))).to_batches()

    kind = located.schema["id"].dataType.simpleString()
    grouped = located.repartition("prefix").sortWithinPartitions("prefix")
    return grouped.mapInArrow(build, f"id {kind}, twin long, start int, windows int")


def _words_of(rows: DataFrame, window: int) -> DataFrame:
    """Read the words of stretches (arrays ``parts`` beside each text); crowded ones fall apart into single windows.

    A single window goes by a prefix as long as itself. Within a batch, only
    the first of equal windows is sent on, and the others are settled here.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, twin = _places(batch["id"]).tolist(), batch["twin"].to_pylist()
            out, single = [], []
            for row, (text, parts) in enumerate(zip(batch["text"].to_pylist(), batch["parts"].to_pylist(), strict=True)):
                words = utf8(text).split()
                for part in parts:
                    start, n = part["start"], part["windows"]
                    if part["crowded"]:
                        single += [(b" ".join(words[i : i + window]), place[row], twin[row], i, row) for i in range(start, start + n)]
                    else:
                        out.append((part["prefix"], row, start, b" ".join(words[start : start + n + window - 1]), False))
            before = (None,)
            for words, *where, start, row in sorted(single):
                if before == (words, *where, start):
                    continue  # the row occurs twice
                settled = words == before[0]
                before = (words, *where, start)
                prefix = xxhash.xxh64_intdigest(words, row * 1_000_003 + start if settled else 0)
                out.append((prefix - (1 << 63), row, start, b"" if settled else words, settled))
            if out:
                prefix, row, start, words, settled = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefix, pa.int64()), batch["id"].take(pa.array(row)), batch["twin"].take(pa.array(row)), pa.array(start, pa.int32()),
                     pa.array(words, pa.binary()).cast(pa.string()), pa.array(settled)],
                    ["prefix", "id", "twin", "start", "words", "settled"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"prefix long, id {kind}, twin long, start int, words string, settled boolean")


def _same_text(left: DataFrame, right: DataFrame) -> Column:
    return left["id"].eqNullSafe(right["id"]) & (left["twin"] == right["twin"])


def repeated_spans(keyed: DataFrame, window: int) -> DataFrame:
    """For texts with a repeat, ``id, twin, spans``: runs of ``windows`` suffixes from word ``start`` that occur earlier too.

    ``keyed`` has ``id``, ``twin`` (tells apart texts that share an id) and
    ``text``. First all stretches meet their like by prefix and content. All but
    the first of equal stretches are repeats as a whole. Where different
    stretches share a prefix, the first of each kind is compared word by word.
    Rows that agree in all three columns count once, or each would repeat the
    other: their stretches agree in id, twin and start, and the copies are left out.
    """
    alike = Window.partitionBy("prefix", "content").orderBy("id", "twin", "start")
    group = Window.partitionBy("prefix")
    marked = (
        _find_stretches(keyed, window).repartition("prefix")
        .withColumns({"first": F.row_number().over(alike) == 1, "earliest": F.rank().over(alike) == 1})
        .withColumns({"kinds": F.sum(F.col("first").cast("int")).over(group)})
    )
    repeat = F.col("settled") | ~F.col("earliest")
    marked = stage(
        marked.where(repeat | (F.col("first") & (F.col("kinds") > 1))).select("id", "twin", "start", "windows", "prefix", repeat.alias("repeat"), (F.col("kinds") > GROUP_STRETCHES).alias("crowded")),
        "stretches",
    )
    parts = marked.where("not repeat").groupBy("id", "twin").agg(F.collect_list(F.struct("prefix", "start", "windows", "crowded")).alias("parts"))
    located = keyed.join(parts, _same_text(keyed, parts)).select(keyed["id"], keyed["twin"], "text", "parts")
    compared = _compare(_words_of(located, window), window)
    spans = marked.where("repeat").select("id", "twin", "start", "windows").union(compared)
    return spans.groupBy("id", "twin").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which also starts earlier in the corpus.

    Earlier means a smaller id, or the same document at an earlier word; all
    runs are judged on the input. Returns ``row``, the columns of ``docs`` as a
    struct with the shortened text, ``n_words`` and ``n_removed``. White space
    after a removed word goes with it; a text that loses nothing stays as it is.

    A null text stays null and has no words; a null id comes before all others.
    Rows that repeat both id and text count as one document.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    columns = [F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("twin"), F.col(text_col).alias("text")]
    keyed = docs.select(*columns, *([F.struct(*(F.col(f"`{c}`") for c in others)).alias("others")] if others else []))
    spans = repeated_spans(docs.select(*columns), window)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            yield pd.DataFrame([_cut(t, f, window) for t, f in zip(texts, found, strict=True)], columns=["text", "n_words", "n_removed"])

    joined = keyed.join(spans, _same_text(keyed, spans), "left").select(keyed["id"], *(["others"] if others else []), cut("text", "spans").alias("cut"))
    back = {id_col: F.col("id"), text_col: F.col("cut.text")}
    row = F.struct(*((back[c] if c in back else F.col("others").getField(c)).alias(c) for c in docs.columns))
    return joined.select(row.alias("row"), "cut.n_words", "cut.n_removed")


def _cut(text: str | None, spans: list | None, window: int) -> tuple[str | None, int, int]:
    words = WORD_AND_SPACE.findall(utf8(text))
    if spans is None:
        return text, len(words), 0
    edges = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        edges[span["start"]] += 1
        edges[span["start"] + span["windows"] + window - 1] -= 1
    keep = np.cumsum(edges[:-1]) == 0
    kept = b"".join(w for w, k in zip(words, keep, strict=True) if k)
    return kept.decode("utf-8", "surrogatepass"), len(words), int((~keep).sum())
