"""Mix sources to target weights: exact quotas, split over output shards by a random tree, with built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.llm.text import let
from fareline.session import stage

#: Rows that a task sorts when the mixture is written, about.
SLICE_ROWS = 100_000


def uniform(*parts: Column | int | str) -> Column:
    """A number in [0, 1) that depends on nothing but its arguments, so reruns agree."""
    bits = F.xxhash64(*(p if isinstance(p, Column) else F.lit(p) for p in parts))
    return F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53))


def fill_targets(sources: DataFrame, total_share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to ``sources`` (columns ``size`` and ``weight``): a share of ``total_share`` times all sizes.

    Sources share by weight; none gets more than ``max_repeats`` times its
    size, and what is cut off is shared again by weight among the others. The
    common level that this leads to is found from a few sums per round.
    """
    cap = F.col("size") * max_repeats
    wanted = (sources.agg(F.sum("size")).first()[0] or 0) * total_share
    level = 0.0
    while True:
        full = cap <= F.col("weight") * level
        used, weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        following = (wanted - (used or 0)) / weight if weight else float("inf")
        if following <= level * (1 + 1e-12):
            break
        level = following
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)).cast("double"))


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``marked`` items among ``total`` are drawn when ``drawn`` items are taken without replacement.

    Inverts the distribution at ``chance``. The weights follow from one another
    by a ratio, starting nine standard deviations below the mean, so no
    factorial is needed and what is left out weighs less than 1e-15.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    reach = F.ceil(9 * F.sqrt(mean * (total - marked) / F.greatest(total, F.lit(1)) + 1) + 9)
    low = F.greatest(F.lit(0), marked + drawn - total, F.floor(mean) - reach).cast("long")
    high = F.greatest(low, F.least(marked, drawn, F.floor(mean) + reach)).cast("long")

    def pick(x: Column) -> Column:
        def ratio(k: Column) -> Column:
            return (marked - k) * (drawn - k) / ((k + 1.0) * (total - marked - drawn + k + 1))

        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
        everything = F.aggregate(
            F.sequence(x["low"], x["high"]),
            start,
            lambda a, k: F.struct((a["weight"] * ratio(k)).alias("weight"), (a["sum"] + a["weight"]).alias("sum")),
            lambda a: a["sum"],
        )
        search = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), x["low"].alias("found"))
        return let(
            everything * chance,
            lambda goal: F.aggregate(
                F.sequence(x["low"], x["high"]),
                search,
                lambda a, k: F.struct(
                    (a["weight"] * ratio(k)).alias("weight"),
                    (a["sum"] + a["weight"]).alias("sum"),
                    F.when(a["sum"] <= goal, k).otherwise(a["found"]).alias("found"),
                ),
                lambda a: a["found"],
            ),
        )

    return let(F.struct(low.alias("low"), high.alias("high")), pick)


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split each source's blocks over ``2 ** levels`` shards: columns ``source_key, shard, first, blocks``.

    ``quotas`` has ``source_key`` and ``blocks``. At every node of a binary
    tree one half of the node's blocks goes left; how many of each source is a
    multivariate hypergeometric draw, made source by source from what is left.
    Shards so differ like random samples do, yet every source's counts add up
    exactly. ``first`` is the shard's first block within the source.
    """
    part = F.struct("source_key", F.lit(0).cast("long").alias("first"), F.col("blocks").cast("long").alias("blocks"))
    nodes = quotas.groupBy(F.lit(0).cast("long").alias("shard")).agg(F.sort_array(F.collect_list(part)).alias("parts"))

    def draw(a: Column, p: Column) -> Column:
        chance = uniform(seed, F.col("level"), F.col("shard"), F.size(a["taken"]))
        return let(
            hypergeometric(a["total"], p["blocks"], a["open"], chance),
            lambda n: F.struct(
                (a["total"] - p["blocks"]).alias("total"), (a["open"] - n).alias("open"), F.concat(a["taken"], F.array(n)).alias("taken")
            ),
        )

    for level in range(levels):
        total = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["blocks"])
        nodes = nodes.withColumns({"total": total, "level": F.lit(level)})
        half = F.floor((F.col("total") + F.pmod("shard", F.lit(2))) / 2).cast("long")
        start = F.struct(F.col("total").alias("total"), half.alias("open"), F.array().cast("array<bigint>").alias("taken"))
        nodes = nodes.withColumn("left", F.aggregate("parts", start, draw, lambda a: a["taken"]))
        left = F.zip_with("parts", "left", lambda p, n: F.struct(p["source_key"].alias("source_key"), p["first"].alias("first"), n.alias("blocks")))
        right = F.zip_with(
            "parts", "left", lambda p, n: F.struct(p["source_key"].alias("source_key"), (p["first"] + n).alias("first"), (p["blocks"] - n).alias("blocks"))
        )
        children = F.array(F.struct((2 * F.col("shard")).alias("shard"), left.alias("parts")), F.struct((2 * F.col("shard") + 1).alias("shard"), right.alias("parts")))
        nodes = stage(nodes.select(F.explode(children).alias("node")).select("node.*"), "shards")
    return nodes.select("shard", F.explode("parts").alias("part")).select("shard", "part.*").where("blocks > 0")


def weigh_in_turn(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Add ``weight``: ``weights`` in turn over the sources by code point, a null source last.

    The ranking sorts one row per source, not per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights)))


def mix(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    weigh: Callable[[DataFrame], DataFrame] = weigh_in_turn,
    total_share: float = 1.5,
    max_repeats: float = 2,
    levels: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Plan a mixture: how often each document is taken, and where its copies go.

    Returns ``row`` (the whole input row), ``size``, ``source_size``, ``target``
    (of its source, from :func:`fill_targets` with the weights of ``weigh``)
    and ``places``, an array with one ``(shard, position)`` per copy taken,
    empty for documents left out. Ordering a shard by ``position`` shuffles it.

    A source of n documents is dealt into about sqrt(n) blocks by a hash, and
    the blocks are permuted. A target of 1.3 times the size takes every block
    once and the first 0.3 of them again; the block where the quota ends is cut
    at the document that brings the sum closest to it. So no sort ever holds
    more than about sqrt(n) rows of a source. The blocks taken are dealt to
    ``2 ** levels`` shards by :func:`split_quotas`.

    A null source counts as a source, a null size as 0. Rows that repeat an id
    and its size are taken alike. An empty table gives no rows.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    sized = docs.select(row, F.col(source_col).alias("source"), F.col(id_col).alias("id"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    slim = stage(sized.drop("row"), "sizes")
    totals = stage(slim.groupBy("source").agg(F.sum("size").alias("size"), F.ceil(F.sqrt(F.count("*"))).alias("n_blocks")), "sources")
    sources = stage(fill_targets(weigh(totals), total_share, max_repeats), "targets").select(
        F.col("source").alias("of"), "n_blocks", "target", F.col("size").alias("source_size")
    )
    block = F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.col("n_blocks"))
    order = uniform(seed + 1, F.col("id"), F.col("size"))

    def placed(rows: DataFrame) -> DataFrame:
        joined = rows.join(sources, F.col("source").eqNullSafe(F.col("of")), "left")
        return joined.withColumns({"block": block, "order": order})

    # Whole passes over a source, and which blocks (or which part of one) come once more.
    in_turn = Window.partitionBy("of").orderBy(uniform(seed + 2, F.col("of"), F.col("block")), "block")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    blocks = (
        placed(slim).groupBy("of", "block", "target", "source_size").agg(F.sum("size").alias("words"))
        .select("of", "block", "words", passes.alias("passes"), (F.col("target") - passes * F.col("source_size")).alias("again"),
                (F.row_number().over(in_turn) - 1).alias("turn"), F.sum("words").over(in_turn).alias("end"))
        .withColumn("room", F.col("again") - F.col("end") + F.col("words"))
    )
    blocks = stage(blocks, "blocks")
    partial = blocks.where("room > 0 and room < words").select(F.col("of").alias("cut_of"), F.col("block").alias("cut_block"), "room")
    inside = Window.partitionBy("of").orderBy("order")
    cuts = (
        placed(slim).join(partial, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("block") == F.col("cut_block")))
        .select("cut_of", "order", "room", F.sum("size").over(inside).alias("sum"))
        .groupBy("cut_of", "room").agg(F.min_by("order", F.abs(F.col("sum") - F.col("room"))).alias("cut"), F.min(F.abs(F.col("sum") - F.col("room"))).alias("miss"))
        .select("cut_of", F.when(F.col("miss") < F.col("room"), F.col("cut")).otherwise(-1.0).alias("cut"))
    )
    cut = F.when(F.col("room") >= F.col("words"), 1.0).when(F.col("room") > 0, F.coalesce("cut", F.lit(-1.0))).otherwise(-1.0)
    blocks = stage(blocks.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").withColumn("until", cut).select("of", "block", "turn", "passes", "until"), "blocks")

    # The blocks taken, pass by pass in permuted order, are dealt out to the shards in ranges.
    quotas = blocks.groupBy(F.col("of").alias("source_key")).agg(F.sum(F.col("passes") + (F.col("until") >= 0).cast("int")).alias("blocks"))
    ranges = split_quotas(quotas, levels, seed).groupBy("source_key").agg(F.sort_array(F.collect_list(F.struct("first", "shard"))).alias("ranges"))
    plan = blocks.join(ranges, F.col("of").eqNullSafe(F.col("source_key")), "left").join(
        sources.select(F.col("of").alias("n_of"), "n_blocks"), F.col("of").eqNullSafe(F.col("n_of"))
    )

    def shard_of(copy: Column) -> Column:
        at = copy * F.col("n_blocks") + F.col("turn")
        return F.element_at(F.filter("ranges", lambda r: r["first"] <= at), -1)["shard"]

    shards = F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes").cast("long")), shard_of)
    plan = stage(plan.select(F.col("of").alias("plan_of"), F.col("block").alias("plan_block"), "passes", "until", shards.alias("shards")), "plan")

    copies = F.col("passes") + (F.col("order") <= F.col("until")).cast("int")
    places = F.transform(
        F.slice("shards", F.lit(1), copies.cast("int")),
        lambda shard, copy: F.struct(shard.alias("shard"), uniform(seed + 3, F.col("id"), F.col("size"), copy).alias("position")),
    )
    return placed(sized).join(plan, F.col("of").eqNullSafe(F.col("plan_of")) & (F.col("block") == F.col("plan_block")), "left").select(
        "row", "size", "source_size", "target", places.alias("places")
    )


def mixed_rows(docs: DataFrame, size: Column, levels: int = 4, **options) -> DataFrame:
    """The mixture itself: the rows of ``docs``, repeated as often as :func:`mix` takes them, shuffled within shards.

    A shard is sorted in slices of its positions, one task each, whose number follows that of the documents.
    """
    slices = docs.count() // (SLICE_ROWS << levels) + 1
    copies = mix(docs, size, levels=levels, **options).select("row", F.explode("places").alias("place"))
    part = F.floor(F.col("place.position") * slices)
    return copies.repartition("place.shard", part).sortWithinPartitions("place.shard", "place.position").select("row.*")
