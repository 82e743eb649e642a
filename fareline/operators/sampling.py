"""Earliest-N per month: the capped monthly sample an extraction takes in pickup order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.derive import month_start
from fareline.operators.metrics import BROADCAST_GROUP_LIMIT, join_on_groups, kth_smallest
from fareline.session import stage


def earliest_n_per_group(df: DataFrame, group_cols, order_col: str, tie_cols, n: int, rank_col: str) -> DataFrame:
    """The first ``n`` rows of each group by ``order_col``, ties broken by ``tie_cols`` (nulls first).

    The n-th smallest ``order_col`` of each group is found first, from the
    group columns and ``order_col`` alone and without ranking whole groups (see
    ``kth_smallest``). Only rows at or before that cut-off, about n per group,
    are then read in full and ranked.
    """
    cut = stage(kth_smallest(df, group_cols, order_col, lambda cnt: F.lit(n), "_cut"), "cutoffs")
    few = cut.count() <= BROADCAST_GROUP_LIMIT
    candidates = join_on_groups(df, cut, group_cols, broadcast_right=few).filter(F.col(order_col) <= F.col("_cut")).drop("_cut")
    w = Window.partitionBy(*group_cols).orderBy(
        F.col(order_col).asc(), *[F.col(c).asc_nulls_first() for c in tie_cols]
    )
    return candidates.withColumn(rank_col, F.row_number().over(w).cast("bigint")).filter(F.col(rank_col) <= n)


def earliest_n_by_month(typed_with_raw: DataFrame, n: int, raw_cols, out_cols, ts_col: str = "pickup_ts") -> DataFrame:
    """First ``n`` rows of each calendar month of ``ts_col``; ties by the raw text fields in order."""
    rows = typed_with_raw.filter(F.col(ts_col).isNotNull()).withColumn("month", month_start(ts_col).cast("date"))
    ranked = earliest_n_per_group(rows, ["month"], ts_col, raw_cols, n, "rank_in_month")
    return ranked.select("month", "rank_in_month", *out_cols)
