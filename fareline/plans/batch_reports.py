"""Reports per landed raw batch: lateness, repeated records and field quality.

Rows are first reduced per batch and value, so a hot batch never lands in one
task; the per-batch answers are then combined from those small results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.derive import month_start
from fareline.functions.parse import parse_double, parse_int, parse_timestamp
from fareline.operators.conform import conform_columns, type_trips
from fareline.operators.metrics import join_on_groups
from fareline.schemas import DEDUPE_KEY, DOUBLE_FIELDS, INT_FIELDS, RAW_FIELDS, TYPED_COLUMNS
from fareline.sources.tables import task_count

# Texts that spread records evenly over tasks and bring equal records together.
TRIP_TIMES = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per batch: rows whose pickup lies before or after the month the batch covers.

    A batch covers the calendar month before the month it landed in.
    """
    typed = type_trips(raw, keep=["batch_id", "landed_at"])
    per_month = typed.groupBy("batch_id", "landed_at", month_start("pickup_ts").alias("_pm")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("pickup_ts").alias("_min"), F.max("pickup_ts").alias("_max")
    )
    landed = F.max("landed_at").over(Window.partitionBy("batch_id"))
    with_cover = per_month.withColumn("_landed", landed).withColumn(
        "_covered", F.add_months(month_start("_landed"), -1)
    )
    n = F.col("_n")
    return with_cover.groupBy("batch_id").agg(
        F.max("_landed").alias("landed_at"),
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_pm") < F.col("_covered"), n)), F.lit(0)).alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("_pm") > F.col("_covered"), n)), F.lit(0)).alias("early_rows"),
        F.coalesce(F.sum(F.when(F.col("_pm").isNull(), n)), F.lit(0)).alias("unparsed_rows"),
        F.min("_min").alias("min_pickup"),
        F.max("_max").alias("max_pickup"),
    )


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Per batch: rows, exact repeats within the batch, rows seen in an earlier batch, conflicting keys.

    * exact_repeats: rows minus distinct rows on the 19 raw fields.
    * seen_before: rows equal on the 19 raw fields to a row of a batch that landed earlier.
    * conflicting_keys: deduplication keys of the batch with more than one distinct typed row in all batches.

    Records are brought together by their trip times before anything is counted.
    Counting within scan partitions first would hold each one's distinct records,
    which are nearly all of its rows, in memory, and shuffle them twice. All copies
    of a record meet in one task, which counts them as they come.
    """
    tasks = task_count(raw)
    conformed = conform_columns(raw, RAW_FIELDS, keep=["batch_id", "landed_at"]).repartition(tasks, *TRIP_TIMES)
    per_record = conformed.groupBy("batch_id", *RAW_FIELDS).agg(F.count(F.lit(1)).alias("_n"), F.min("landed_at").alias("landed_at"))
    first_landed = F.min("landed_at").over(Window.partitionBy(*RAW_FIELDS))
    repeats = (
        per_record.withColumn("_first", first_landed)
        .groupBy("batch_id")
        .agg(
            F.sum("_n").alias("rows"),
            (F.sum("_n") - F.count(F.lit(1))).alias("exact_repeats"),
            F.coalesce(F.sum(F.when(F.col("landed_at") > F.col("_first"), F.col("_n"))), F.lit(0)).alias(
                "seen_before"
            ),
        )
    )
    typed = type_trips(raw, keep=["batch_id"]).repartition(tasks, "pickup_ts", "dropoff_ts")
    rest = [c for c in TYPED_COLUMNS if c not in DEDUPE_KEY]
    conflicting = (
        typed.groupBy(*DEDUPE_KEY)
        .agg(F.count_distinct(F.struct(*rest)).alias("_versions"))
        .filter(F.col("_versions") > 1)
    )
    batch_keys = typed.select("batch_id", *DEDUPE_KEY).distinct()
    per_batch_conflicts = (
        join_on_groups(batch_keys, conflicting.select(*DEDUPE_KEY), DEDUPE_KEY, "left_semi")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("conflicting_keys"))
    )
    return repeats.join(per_batch_conflicts, "batch_id", "left").select(
        "batch_id", "rows", "exact_repeats", "seen_before", F.coalesce("conflicting_keys", F.lit(0)).alias("conflicting_keys")
    )


def _unparsed(field: str):
    """True when a non-null raw value does not survive typing; the flag field is never unparsed."""
    v = F.col(field)
    if field in INT_FIELDS:
        parsed = parse_int(v)
    elif field in DOUBLE_FIELDS:
        parsed = parse_double(v)
    elif field in TRIP_TIMES:
        parsed = parse_timestamp(v)
    else:
        return F.lit(False)
    return v.isNotNull() & parsed.isNull()


def field_profile(raw: DataFrame) -> DataFrame:
    """Per (batch, raw field): rows, nulls, values that do not parse to the field's type, distinct texts.

    The first step keeps every distinct value of its task in memory. Rebalanced
    rows bound that, however many rows a scan partition holds.
    """
    conformed = conform_columns(raw, RAW_FIELDS, keep=["batch_id"]).hint("rebalance", *TRIP_TIMES)
    cells = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), _unparsed(f).alias("bad"))
            for f in RAW_FIELDS
        ]
    )
    per_value = (
        conformed.select("batch_id", F.inline(cells))
        .groupBy("batch_id", "field", "value")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("bad").alias("_bad"))
    )
    return per_value.groupBy("batch_id", "field").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.sum("_bad").alias("unparsed"),
        F.count_if(F.col("value").isNotNull()).alias("distinct_values"),
    )


def batch_reject_rates(raw: DataFrame, rules) -> DataFrame:
    """Per landed batch: deduplicated trips it first brought, how many break a rule, and the share.

    Each trip counts under the batch that first landed it (earliest landed_at,
    then smallest batch_id), found in the same aggregation as the survivor, so
    a batch that re-lands earlier months is not blamed for them.
    """
    from fareline.operators.dedupe import keep_smallest
    from fareline.operators.features import add_trip_features
    from fareline.operators.quality import tag_rejects
    from fareline.schemas import SURVIVOR_ORDER

    typed = type_trips(raw, keep=["batch_id", "landed_at"])
    kept = keep_smallest(typed, DEDUPE_KEY, SURVIVOR_ORDER, carry=[("_first", F.min(F.struct("landed_at", "batch_id")))])
    tagged = tag_rejects(add_trip_features(kept), rules)
    return (
        tagged.groupBy(F.col("_first.batch_id").alias("batch_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("reject_reason") != "").alias("rejected"),
        )
        .select("batch_id", "trips", "rejected", F.round(F.col("rejected") * 100.0 / F.col("trips"), 3).alias("reject_pct"))
    )
