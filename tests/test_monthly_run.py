"""The monthly run, check history, request timeline, coverage and demand forecast on logs and trips made up here."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from fareline.operators import paging
from fareline.plans import  monthly
from fareline.plans.forecast import zone_demand_forecast
from fareline.plans.refine import ALL_TABLES
from fareline.session import new_work_dir

LOG = (
    "request_id bigint, extract_id string, window_start timestamp, window_end timestamp, max_rows int, "
    "page_offset bigint, page_limit int, attempt int, requested_at timestamp, http_status int, body string"
)


def record(day, hour=8, month=1, fare="10.0"):
    pickup = dt.datetime(2023, month, day, hour)
    return {
        "vendorid": "1", "tpep_pickup_datetime": f"{pickup:%Y-%m-%dT%H:%M:%S}.000", "tpep_dropoff_datetime": f"{pickup + dt.timedelta(minutes=20):%Y-%m-%dT%H:%M:%S}.000",
        "passenger_count": "1", "trip_distance": "3.0", "ratecodeid": "1", "pulocationid": "7", "dolocationid": "7", "payment_type": "1",
        "fare_amount": fare, "tip_amount": "1.0", "total_amount": "12.0",
    }


def request(number, extract, month, offset, records, status=200, cap=None, limit=2, minute=None):
    start, end = dt.datetime(2023, month, 1), dt.datetime(2023, month + 1, 1)
    at = dt.datetime(2023, 5, 1, month) + dt.timedelta(minutes=number if minute is None else minute, microseconds=500_000)
    return number, extract, start, end, cap, offset, limit, 1, at, status, json.dumps(records) if status == 200 else None


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([("7", "Queens", "Astoria", None)], "LocationID string, Borough string, Zone string, service_zone string")


def stored(spark, database):
    return {t: sorted(map(str, spark.table(f"{database}.{t}").drop("run_date").collect())) for t in ALL_TABLES}


def test_months_run_in_order_past_a_failed_one(spark, zones):
    # The first month has an older extraction with another trip; the second fails; the third brings a missing fare and a late trip.
    requests = [
        request(1, "old", 1, 0, [record(9)]),
        request(2, "new", 1, 0, [record(1), record(2)]), request(3, "new", 1, 2, [record(2)]),
        request(4, "bad", 2, 0, None, status=503),
        request(5, "last", 3, 0, [record(1, month=3, fare=None), record(3)]), request(6, "last", 3, 2, []),
    ]
    pages, root = spark.createDataFrame(requests, LOG), new_work_dir(spark, "months")
    january, february, march = (dt.datetime(2023, m, 1) for m in (1, 2, 3))
    found = monthly.monthly_run(spark, pages, zones, root, "monthly_test", [january, february])
    assert {r.window_start: tuple(r)[1:6] for r in found.collect()} == {january: ("passed", "new", 3, 2, 0), february: ("extraction_failed", None, 0, 2, 0)}
    verdicts = sorted(monthly.monthly_run(spark, pages, zones, root, "monthly_test").collect())
    assert tuple(verdicts[2])[:6] == (march, "checks_failed", "last", 2, 4, 0) and verdicts[2].failed_checks == "fare_amount_non_negative"
    assert verdicts[1].failed_checks is None and verdicts[0].failed_checks == ""
    before = stored(spark, "monthly_test")
    again = monthly.monthly_run(spark, pages, zones, root, "monthly_test", [march])
    assert sorted(again.collect()) == verdicts and stored(spark, "monthly_test") == before


def test_timeline_tells_retries_from_refetches(spark):
    requests = [request(3, "a", 1, 0, [], minute=0), request(1, "a", 1, 2, None, 500, minute=1), request(2, "a", 1, 2, [], minute=1), request(9, "a", 1, 0, [], minute=4), request(4, "b", 1, 0, [], minute=2)]
    found = [tuple(r) for r in paging.page_timeline(spark.createDataFrame(requests, LOG)).drop("requested_at").orderBy("extract_id", "request_no").collect()]
    assert found == [
        ("a", 1, 3, 0, 200, "first", None, None, None),
        ("a", 2, 1, 2, 500, "first", None, 60.0, None),
        ("a", 3, 2, 2, 200, "retry", 500, 0.0, 0.0),
        ("a", 4, 9, 0, 200, "refetch", 200, 180.0, 240.0),
        ("b", 1, 4, 0, 200, "first", None, None, None),
    ]


def test_coverage_of_capped_empty_and_whole_months(spark):
    stray = record(5, month=2) | {"tpep_pickup_datetime": "not a time"}
    requests = [
        request(1, "capped", 1, 0, [record(1), record(16, 12)], cap=2), request(2, "empty", 1, 0, []), request(3, "whole", 1, 0, [record(2), record(9)]), request(4, "whole", 1, 2, [record(3)]),
        request(5, "stray", 1, 0, [record(5, month=2), stray], cap=2), request(6, "failed", 1, 0, None, 500), request(7, "none", 1, 0, [record(1)], cap=0),
    ]
    found = {r.extract_id: tuple(r)[2:] for r in paging.month_coverage(spark.createDataFrame(requests, LOG)).collect()}
    start, end = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    assert found == {
        "capped": (2, True, dt.datetime(2023, 1, 16, 12), 50.0, 166),
        "empty": (0, False, end, 100.0, 168),
        "whole": (3, False, end, 100.0, 166),  # the 2nd and the 9th are both Mondays
        "stray": (2, True, start, 0.0, 168),
        "none": (0, True, start, 0.0, 168),
    }


def test_forecast_learns_weekdays_from_earlier_trips_only(spark):
    r, first, week = random.Random(3), dt.date(2023, 1, 1), dt.date(2023, 3, 12)
    start = dt.datetime(2023, 1, 1)
    # Zone 1 is busy on weekday mornings; zone 2 has one trip; zone 3 none before the week.
    rows = [(1, start + dt.timedelta(days=d, hours=8, minutes=r.random() * 59)) for d in range(77) for _ in range(r.randint(8, 12) if (start + dt.timedelta(days=d)).weekday() < 5 else 1)]
    rows += [(2, start), (3, dt.datetime(2023, 3, 13)), (1, dt.datetime(2022, 12, 31))]
    clean = spark.createDataFrame(rows, "pulocationid int, pickup_ts timestamp")
    found = zone_demand_forecast(clean, first, week).collect()
    assert len(found) == 2 * 168 and {x.pulocationid for x in found} == {1, 2}
    plain = sum(1 for z, t in rows if z == 1 and start <= t < dt.datetime(2023, 3, 12)) / 70
    morning = [x for x in found if x.pulocationid == 1 and x.hour_start.hour == 8]
    assert sum((x.forecast - x.trips) ** 2 for x in morning) < 0.3 * sum((plain - x.trips) ** 2 for x in morning)
    assert sum(x.trips for x in found) == sum(1 for z, t in rows if z in (1, 2) and dt.datetime(2023, 3, 12) <= t < dt.datetime(2023, 3, 19))
    other = zone_demand_forecast(clean.where(F.col("pickup_ts") < "2023-03-12"), first, week).collect()
    assert {(x.pulocationid, x.hour_start): x.forecast for x in other} == {(x.pulocationid, x.hour_start): x.forecast for x in found}
