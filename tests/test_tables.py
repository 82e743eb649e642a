"""Writers and readers: landing round trip, partition overwrite, snapshots, refinement and incremental refresh."""

import shutil

import pytest
from pyspark.sql import functions as F

from fareline.operators.quality import QualityGateError
from fareline.plans import  runs
from fareline.plans.refine import refine
from fareline.session import new_work_dir
from fareline.sources.tables import write_partitioned
from fareline.sources.zones import DuplicateKeyError, scan_zone_lookup


def test_partition_overwrite_replaces_only_present_dates(spark):
    path = new_work_dir(spark, "dates-test")
    first = spark.createDataFrame([(1, "2023-01-01"), (2, "2023-01-02"), (3, None)], "x int, d string")
    write_partitioned(first.select("x", F.to_date("d").alias("pickup_date")), path)
    second = spark.createDataFrame([(9, "2023-01-02")], "x int, d string")
    write_partitioned(second.select("x", F.to_date("d").alias("pickup_date")), path)
    got = sorted((r["x"], str(r["pickup_date"])) for r in spark.read.parquet(path).collect())
    assert got == [(1, "2023-01-01"), (3, "None"), (9, "2023-01-02")]


def test_zone_lookup_refuses_repeated_ids(spark):
    text = spark.createDataFrame([("1", "A", "x"), ("2", "B", "y"), ("1", "C", "z")], "LocationID string, Borough string, Zone string")
    with pytest.raises(DuplicateKeyError, match="1"):
        scan_zone_lookup(text)


def test_refine_gate_blocks_publication(spark, small_dir):
    out = new_work_dir(spark, "refine-test")
    raw = spark.read.parquet(f"{small_dir}/raw_trips.parquet")
    zones = spark.read.parquet(f"{small_dir}/zone_lookup.parquet")
    with pytest.raises(QualityGateError):
        refine(spark, raw, zones, out, database=None)
    report = refine(spark, raw, zones, out, database=None, enforce_gate=False)
    assert not report.published and report.failed_checks
    counts = dict(report.rows())
    assert counts["clean_trips"] + counts["quarantine_trips"] == runs.run_counts(spark, small_dir).first()["total_rows"]


def test_refine_publishes_when_checks_pass(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_trips.parquet")
    zones = spark.read.parquet(f"{small_dir}/zone_lookup.parquet")
    # keep only rows whose values satisfy the table checks
    ok = raw.filter(
        "try_cast(fare_amount as double) >= 0 and try_cast(total_amount as double) >= 0 "
        "and try_cast(trip_distance as double) >= 0 and dolocationid is not null"
    )
    out = new_work_dir(spark, "refine-pass")
    report = refine(spark, ok, zones, out, database="fareline_refine_test")
    assert report.published and report.passed
    assert spark.table("fareline_refine_test.clean_trips").count() == report.counts["clean_trips"]
    assert spark.table("fareline_refine_test.dq_scorecard").count() == report.counts["dq_scorecard"]


def _full_run_dates(spark, tables_dir):
    t = runs.tagged(spark, tables_dir)
    return t.groupBy(
        F.when(F.col("reject_reason") == "", "clean_trips").otherwise("quarantine_trips").alias("table_name"),
        "pickup_date",
    ).agg(F.count(F.lit(1)).alias("rows"))
