"""No task sorts or sums up a whole scan partition, whose rows grow with the table."""

from pyspark.sql import functions as F

from fareline.plans import refine, runs, silver
from fareline.schemas import raw_schema
from fareline.session import new_work_dir
from fareline.sources import tables

from .test_plans import plan_text
from .test_silver import raw_row


def test_duplicate_report_counts_after_records_are_spread(spark, small_dir):
    shares = plan_text(runs.duplicate_report(spark, small_dir)).split("Exchange hashpartitioning")
    scans = [share.split("FileScan")[0] for share in shares[1:] if "FileScan" in share]
    assert len(scans) == 3
    assert not any("Aggregate" in share for share in scans)


def test_refinement_deals_trips_evenly_before_deduplication(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10, raising=False)
    monkeypatch.setattr(refine, "tagged_trips", lambda raw: dealt.append(raw) or silver.tagged_trips(raw))
    raw = spark.createDataFrame([raw_row(vendorid=str(i)) for i in range(1000)], raw_schema()).coalesce(1)
    zones = spark.createDataFrame([(10, "North", "Pier"), (20, "South", "Mill")], "zone_id int, borough string, zone string")
    assert refine.stage_tagged(spark, raw, zones, 2, new_work_dir(spark, "dealt")).count() == 1000
    assert max(task["count"] for task in dealt[0].groupBy(F.spark_partition_id()).count().collect()) <= 20


def test_refinement_deduplicates_a_bounded_number_of_trips_per_task(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    raw = spark.createDataFrame([raw_row(vendorid=str(i)) for i in range(1000)], raw_schema())
    zones = spark.createDataFrame([(10, "North", "Pier"), (20, "South", "Mill")], "zone_id int, borough string, zone string")
    names = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    usual = [spark.conf.get(name) for name in names]
    staged = refine.stage_tagged(spark, raw, zones, 2, new_work_dir(spark, "bounded"))
    assert max(file["count"] for file in staged.groupBy(F.input_file_name()).count().collect()) <= 40
    assert [spark.conf.get(name) for name in names] == usual
