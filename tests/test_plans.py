"""Plan shape: broadcast lookups, pruned scans, pushed filters, no Python in the refinement."""

from pyspark.sql import functions as F

from fareline.plans import runs
from fareline.session import new_work_dir
from fareline.sources.tables import write_partitioned


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_trips_uses_two_broadcast_lookups_and_no_python(spark, small_dir):
    plan = plan_text(runs.clean(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "Python" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    df = runs.raw_trips(spark, small_dir).select("batch_id", "landed_at").groupBy("batch_id").count()
    plan = plan_text(df)
    assert "ReadSchema: struct<batch_id:string>" in plan or "ReadSchema: struct<batch_id:string,landed_at" in plan
    assert "tpep_pickup_datetime" not in plan


def test_date_filter_prunes_partitions(spark, small_dir):
    path = new_work_dir(spark, "prune-test")
    write_partitioned(runs.clean(spark, small_dir), path)
    one_day = spark.read.parquet(path).filter(F.col("pickup_date") == F.lit("2023-01-05").cast("date"))
    plan = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "2023-01-05" in plan


def test_dedupe_collapses_before_the_shuffle(spark, small_dir):
    plan = plan_text(runs.dedupe_trips(spark, small_dir))
    exchange = plan.index("Exchange hashpartitioning")
    assert "partial_min" in plan[exchange:]


def test_dedupe_compares_pickup_times_first(spark, small_dir):
    assert "hashpartitioning(pickup_ts" in plan_text(runs.dedupe_trips(spark, small_dir))


def test_field_profile_bounds_the_rows_summed_up_by_a_task(spark, small_dir):
    plan = plan_text(runs.field_profile(spark, small_dir))
    assert plan.index("partial_count") < plan.index("REBALANCE_PARTITIONS_BY_COL")
