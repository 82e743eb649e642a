"""Deduplication of trips that carry no identifier, with a fixed survivor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.schemas import DEDUPE_KEY, SURVIVOR_ORDER, TYPED_COLUMNS

# Keys that tell most rows apart by themselves. Grouping sorts by its keys from left to right.
TELLING_KEYS = ("pickup_ts", "dropoff_ts")


def keep_smallest(df: DataFrame, keys, order, carry=()) -> DataFrame:
    """One row per distinct ``keys``: the row smallest by ``order`` (compared left to right, nulls first).

    Nulls in keys compare equal, as grouping does. The choice does not depend on
    input order, so reruns agree. Runs as one aggregation with a map-side partial
    step, so a key repeated many times collapses before the shuffle. Both steps
    sort by the keys; with the times in front, comparisons seldom go further.
    ``carry`` adds columns aggregated alongside, given as (name, Column) pairs.
    """
    survivor = F.min(F.struct(*[F.col(c) for c in order])).alias("_survivor")
    extra = [expr.alias(name) for name, expr in carry]
    grouping = sorted(keys, key=lambda k: k not in TELLING_KEYS)
    out = df.groupBy(*grouping).agg(survivor, *extra)
    return out.select(*keys, *[F.col(f"_survivor.{c}").alias(c) for c in order], *[name for name, _ in carry])


def dedupe_trips(typed: DataFrame, keys=DEDUPE_KEY, order=SURVIVOR_ORDER) -> DataFrame:
    """Keep one typed trip per deduplication key; columns in the typed order."""
    return keep_smallest(typed, keys, order).select(*TYPED_COLUMNS)
