"""Sums keep every value, and a rerun leaves each trip in one silver table. All trips are made up here."""

import pytest
from pyspark.sql import functions as F

from fareline.functions.aggregate import exact_avg, exact_sum
from fareline.operators.paging import parse_page
from fareline.plans.refine import refine
from fareline.schemas import raw_schema
from fareline.session import new_work_dir


@pytest.mark.parametrize("values", [[1.0, 1e30], [9e27, 9e27], [0.1, 0.2, None], [None, None], [float("inf"), 1.0]])
def test_sums_and_means_leave_no_value_out(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    total, mean = df.agg(exact_sum("x"), exact_avg("x")).first()
    present = [v for v in values if v is not None]
    if not present:
        assert total is None and mean is None
    else:
        assert total == pytest.approx(sum(present)) and mean == pytest.approx(sum(present) / len(present))


def test_page_bodies_may_have_white_space_around_but_no_text(spark):
    bodies = {'\n\t[{"vendorid":"1"}] \r\n': 1, '[{"vendorid":"1"}] and more': None, " []": 0, '{"error":"x"}': None}
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", F.size(parse_page("body")).alias("n"), parse_page("body").isNull().alias("bad"))
    assert {r.body: None if r.bad else r.n for r in df.collect()} == bodies


def trip(fare, hour):
    values = {
        "vendorid": "1", "tpep_pickup_datetime": f"2023-01-05T{hour:02d}:00:00.000", "tpep_dropoff_datetime": f"2023-01-05T{hour:02d}:20:00.000",
        "passenger_count": "1", "trip_distance": "3.0", "ratecodeid": "1", "pulocationid": "7", "dolocationid": "7", "payment_type": "1",
        "fare_amount": str(fare), "tip_amount": "1.0", "total_amount": "12.0",
    }
    return tuple(values.get(f.name) for f in raw_schema().fields)


def test_a_rerun_moves_trips_between_the_silver_tables(spark):
    zones = spark.createDataFrame([("7", "Queens", "Astoria", None)], "LocationID string, Borough string, Zone string, service_zone string")
    root = new_work_dir(spark, "rerun")
    stored = []
    for second_fare in (-5, 10, -5):
        raw = spark.createDataFrame([trip(10, 8), trip(second_fare, 9)], raw_schema())
        report = refine(spark, raw, zones, root, database="rerun_test", gate_blocks=False)
        stored.append((report.counts["clean_trips"], report.counts["quarantine_trips"]))
        assert (spark.table("rerun_test.clean_trips").count(), spark.table("rerun_test.quarantine_trips").count()) == stored[-1]
    assert stored == [(1, 1), (2, 0), (1, 1)]


def test_a_run_without_rejects_publishes_an_empty_quarantine(spark):
    zones = spark.createDataFrame([("7", "Queens", "Astoria", None)], "LocationID string, Borough string, Zone string, service_zone string")
    refine(spark, spark.createDataFrame([trip(10, 8)], raw_schema()), zones, new_work_dir(spark, "clean"), database="clean_test")
    assert spark.table("clean_test.quarantine_trips").count() == 0
