"""How published months change as later batches land."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline import trips
from fareline.functions.aggregate import DECIMAL
from fareline.functions.derive import month_start
from fareline.operators.conform import type_trips
from fareline.operators.features import add_trip_features
from fareline.operators.quality import tag_rejects
from fareline.schemas import DEDUPE_KEY, SURVIVOR_ORDER
from fareline.session import stage


def batch_runs(raw: DataFrame) -> DataFrame:
    """``batch_id, landed_at, run_no`` of the runs that refine the batches one by one: a row per batch, in landing order."""
    landed = raw.groupBy("batch_id").agg(F.max("landed_at").alias("landed_at"))
    return landed.withColumn("run_no", F.row_number().over(Window.orderBy(F.col("landed_at").asc_nulls_last(), "batch_id")))


def trip_versions(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Every trip as it stands after each run that brought a copy of it: tagged columns and ``run_no``.

    The survivor among copies is the smallest, so after a run it is the smallest
    so far. Copies within a batch collapse before the trips are put in order.
    """
    copies = type_trips(raw, keep=["batch_id"]).groupBy("batch_id", *DEDUPE_KEY).agg(F.min(F.struct(*SURVIVOR_ORDER)).alias("copy"))
    so_far = F.min("copy").over(Window.partitionBy(*DEDUPE_KEY).orderBy("run_no")).alias("survivor")
    versions = copies.join(runs.select("batch_id", "run_no"), "batch_id").select("run_no", *DEDUPE_KEY, so_far)
    return tag_rejects(add_trip_features(versions.select("run_no", *DEDUPE_KEY, "survivor.*")), trips.ROW_RULES)


def month_restatements(raw: DataFrame) -> DataFrame:
    """Per run and pickup month with clean trips: ``trips``, ``revenue``, and the trips added and removed by the run.

    A run brings in one batch. It removes a trip when a later copy replaces the
    kept one and breaks a rule. The trip's month and total are part of its key,
    so a month changes only by the trips that turn clean or stop being so. These
    are added up per run; running totals give the state after each run, and a
    month that a run leaves alone repeats its last state.
    """
    runs = stage(batch_runs(raw), "batch-runs")
    clean = F.col("reject_reason") == ""
    before = F.lag(clean, 1, False).over(Window.partitionBy(*DEDUPE_KEY).orderBy("run_no"))
    states = trip_versions(raw, runs).select("run_no", month_start("pickup_date").alias("month"), "total_amount", clean.alias("now"), before.alias("before"))
    turned = states.where("now != before").withColumn("sign", F.when(F.col("now"), 1).otherwise(-1))

    amount = F.col("total_amount")
    exact = amount.try_cast(DECIMAL)
    odd = amount.isNotNull() & exact.isNull()

    def net(value: Column) -> Column:
        return F.coalesce(F.sum(F.col("sign") * value), F.lit(0))

    # Amounts that are no decimals, such as NaN, count only while a month holds one.
    measures = {
        "trips": net(F.lit(1)),
        "amounts": net(amount.isNotNull().cast("int")),
        "exact": net(exact),
        "odd": net(odd.cast("int")),
        "odd_sum": net(F.when(odd, amount)),
    }
    changes = turned.groupBy("month", "run_no").agg(
        F.count_if("now").alias("trips_added"), F.count_if("before").alias("trips_removed"), *(m.alias(name) for name, m in measures.items())
    )
    in_order = Window.partitionBy("month").orderBy("run_no")
    so_far = changes.select(
        "month", "run_no", "trips_added", "trips_removed", F.lead("run_no").over(in_order).alias("next"), *(F.sum(name).over(in_order).alias(name) for name in measures)
    )
    last = runs.agg(F.max("run_no")).first()[0] or 0
    every_run = so_far.where("trips > 0").withColumn("run", F.explode(F.sequence("run_no", F.coalesce(F.col("next") - 1, F.lit(last)))))
    total = F.col("exact").cast("double")
    changed = F.col("run") == F.col("run_no")
    return every_run.join(runs.select("batch_id", F.col("run_no").alias("run")), "run").select(
        "batch_id",
        "month",
        "trips",
        F.when(F.col("amounts") > 0, F.round(F.when(F.col("odd") > 0, total + F.col("odd_sum")).otherwise(total), 2)).alias("revenue"),
        *(F.when(changed, F.col(c)).otherwise(0).alias(c) for c in ("trips_added", "trips_removed")),
    )
