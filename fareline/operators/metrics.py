"""Grouped measures with minimum support, ranks within groups, and quantiles.

Plain aggregations get a map-side partial step from Spark, so a hot group
(one pickup zone holding a tenth of all trips) is reduced before the shuffle.
The exact quantile below never ranks a whole large group in one task: it
counts equal values, then narrows each group to the cell that holds the rank.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.session import stage


# Per-group state is broadcast when there are at most this many groups.
BROADCAST_GROUP_LIMIT = 1_000_000


def with_min_support(grouped: DataFrame, min_rows: int, count_col: str = "trips") -> DataFrame:
    """Drop groups with fewer than ``min_rows`` rows (a HAVING clause)."""
    return grouped.filter(F.col(count_col) >= F.lit(min_rows))


def dense_rank_within(df: DataFrame, partition_cols, order: Column, name: str) -> DataFrame:
    """Dense rank of rows within partition_cols by the given ordering."""
    w = Window.partitionBy(*partition_cols).orderBy(order)
    return df.withColumn(name, F.dense_rank().over(w))


def join_on_groups(left: DataFrame, right: DataFrame, cols, how: str = "inner", broadcast_right: bool = False) -> DataFrame:
    """Join on group columns where null matches null; the result keeps one copy of each group column.

    The right side's group columns are renamed first, so joining two frames
    derived from the same input is unambiguous. ``broadcast_right`` ships the
    right side to every task; pass it only for a right side of proven small
    size (one row per group, with a counted number of groups), so a hot group
    on the left never lands in one task.
    """
    cols = list(cols)
    tmp = {c: f"_r_{i}" for i, c in enumerate(cols)}
    r = right.select(*[F.col(c).alias(tmp[c]) if c in tmp else F.col(c) for c in right.columns])
    if broadcast_right:
        r = F.broadcast(r)
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(tmp[c])) for c in cols])
    return left.join(r, cond, how).drop(*tmp.values())


def lower_quantile_exact(
    df: DataFrame,
    group_cols,
    value_col: str,
    p: float = 0.5,
    out_col: str = "quantile",
    **kwargs,
) -> DataFrame:
    """Per group, the smallest non-null value with at least a fraction ``p`` of the values at or below it.

    Groups with no non-null value give no row. See ``kth_smallest``.
    """
    return kth_smallest(
        df, group_cols, value_col, lambda n: F.greatest(F.ceil(n * F.lit(p)), F.lit(1)), out_col, **kwargs
    )


def kth_smallest(
    df: DataFrame,
    group_cols,
    value_col: str,
    k_of_n,
    out_col: str = "kth",
    grid: int = 32,
    max_rank_rows: int = 200_000,
) -> DataFrame:
    """Per group, the k-th smallest non-null value, where k = ``k_of_n(n)`` for a group of n values (capped at n).

    Works for groups of any size and any ties. Equal values are counted first,
    so a value is one row however often it occurs. A group with more than
    ``max_rank_rows`` distinct values is cut into ``grid`` cells of about as
    many values each; the counts per cell tell which one holds the k-th value,
    and the next round looks at that cell only. What is left is ranked by
    running totals. Returns one row per group with a value: group_cols and ``out_col``.
    """
    g = list(group_cols)
    if not g:
        raise ValueError("kth_smallest needs at least one group column")
    counted = df.select(*g, F.col(value_col).alias("_v")).where("_v is not null").groupBy(*g, "_v").agg(F.count("*").alias("_c"))
    counted = stage(counted, "kth-values")
    spans = [F.count("*").alias("_values"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")]
    k = F.least(k_of_n(F.col("_n")), F.col("_n")).cast("long").alias("_k")
    state = stage(counted.groupBy(*g).agg(F.sum("_c").alias("_n"), *spans).select(*g, k, "_values", "_lo", "_hi"), "kth-state")
    small = state.count() <= BROADCAST_GROUP_LIMIT

    def candidates(groups: DataFrame) -> DataFrame:
        return join_on_groups(counted, groups.select(*g, "_k", "_lo", "_hi"), g, broadcast_right=small).where("_v between _lo and _hi")

    def holding_k(rows: DataFrame, order: str) -> DataFrame:
        """The row of each group in which running totals of ``_c`` reach ``_k``; ``_k`` then counts from that row's start."""
        before = F.sum("_c").over(Window.partitionBy(*g).orderBy(order)) - F.col("_c")
        return rows.withColumn("_k", F.col("_k") - before).where("_k between 1 and _c")

    while not (wide := state.where(F.col("_values") > max_rank_rows)).isEmpty():
        rows = candidates(wide).select(*g, "_k", "_v", "_c")
        bounds = rows.groupBy(*g).agg(F.percentile_approx("_v", [i / grid for i in range(1, grid)], 100 * grid).alias("_bounds"))
        celled = join_on_groups(rows, bounds, g, broadcast_right=small).withColumn("_cell", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))))
        cells = celled.groupBy(*g, "_k", "_cell").agg(F.sum("_c").alias("_c"), *spans)
        narrowed = holding_k(cells, "_cell").select(*g, "_k", "_values", "_lo", "_hi")
        state = stage(state.where(F.col("_values") <= max_rank_rows).unionByName(narrowed), "kth-state")
    return holding_k(candidates(state), "_v").select(*g, F.col("_v").alias(out_col))


def approx_quantiles(df: DataFrame, group_cols, value_col: str, probs, names, accuracy: int = 10000) -> DataFrame:
    """Per group: row count of non-null values and approximate quantiles (mergeable sketch, rank error <= n/accuracy)."""
    q = F.percentile_approx(value_col, list(probs), accuracy)
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(*group_cols, "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )
