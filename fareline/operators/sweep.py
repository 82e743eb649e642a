"""How many intervals overlap over time, hour by hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def overlaps_per_hour(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """For every clock hour that an interval touches: the most intervals open at once, since when, and their minutes.

    An interval is open from its start up to but not including its end, so one
    that ends when another starts does not overlap it; one of no length, or
    with a missing end, is never open. Columns: ``hour_start``, ``peak``,
    ``peak_at`` (the first instant of the hour with that many open), ``busy_min``.

    Each interval is cut at the hours it crosses. The piece that begins with an
    hour carries the interval over, so hours are swept apart from each other and
    no running total spans the whole table. Starts and ends at one instant
    are added up before the sweep, which then orders one row per instant.
    """
    start, end = F.unix_micros(start_col), F.unix_micros(end_col)
    spans = intervals.select(start.alias("start"), end.alias("end")).where("start < end")
    first, last = (F.col(c) - F.pmod(F.col(c), F.lit(HOUR)) for c in ("start", "last"))
    hours = spans.withColumn("last", F.col("end") - 1).select("start", "end", F.explode(F.sequence(first, last, F.lit(HOUR))).alias("hour"))
    begins, ends = F.greatest("start", "hour"), F.least("end", F.col("hour") + HOUR)
    steps = F.inline(
        F.array(
            F.struct(begins.alias("at"), F.lit(1).alias("step"), (ends - begins).alias("busy")),
            F.struct(ends.alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("busy")),
        )
    )
    instants = hours.select("hour", steps).groupBy("hour", "at").agg(F.sum("step").alias("step"), F.sum("busy").alias("busy"))
    level = instants.withColumn("open", F.sum("step").over(Window.partitionBy("hour").orderBy("at")))
    peak = F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak")
    return level.groupBy("hour").agg(peak, F.sum("busy").alias("busy")).select(
        F.timestamp_micros("hour").alias("hour_start"),
        F.col("peak.open").alias("peak"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
        F.round(F.col("busy") / 60_000_000, 2).alias("busy_min"),
    )
