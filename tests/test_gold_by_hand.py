"""Gold tables and SQL over published tables, against values worked out by hand. The trips are made up."""

import datetime as dt

from fareline.plans import published
from fareline.plans.gold import tipping_behavior, zone_hour_earnings
from fareline.schemas import raw_schema
from fareline.session import new_work_dir


def card_trips(spark, rows):
    columns = "pu_borough string, pickup_hour int, distance_band string, is_airport_trip boolean, payment_type int, fare_amount double, tip_amount double, tip_pct double"
    return spark.createDataFrame(rows, columns)


def test_tipping_by_hand(spark):
    key = ("Queens", 8, "1-3 mi", False)
    # Ten tips of 0, six of 20 %, three of 50 %, one unknown; cash, free and too few trips do not count.
    rows = [(*key, 1, 10.0, 0.0, 0.0)] * 10 + [(*key, 1, 10.0, 2.0, 0.2)] * 6 + [(*key, 1, 10.0, 5.0, 0.5)] * 3 + [(*key, 1, 10.0, None, None)]
    rows += [(*key, 2, 10.0, 9.0, 0.9)] * 5 + [(*key, 1, 0.0, 9.0, None)] * 5 + [(None, 8, "unknown", True, 1, 10.0, 1.0, 0.1)] * 20 + [("Bronx", 8, "1-3 mi", False, 1, 10.0, 1.0, 0.1)] * 19
    expected = {
        # (6 * 20 + 3 * 50) / 19 known tips; 10 of 20 trips without a tip; the 10th of 19 is 0.
        ("Queens", 8, "1-3 mi", False, 20, 14.21, 0.0, 50.0),
        (None, 8, "unknown", True, 20, 10.0, 10.0, 0.0),
    }
    for exact in (False, True):
        found = tipping_behavior(card_trips(spark, rows), exact_median=exact)
        assert set(map(tuple, found.select("pu_borough", "pickup_hour", "distance_band", "is_airport_trip", "trips", "avg_tip_pct", "median_tip_pct", "pct_no_tip").collect())) == expected


def test_earnings_by_hand(spark):
    columns = "pu_borough string, pu_zone string, day_of_week string, pickup_hour int, total_amount double, duration_min double, avg_mph double"
    slot = ("Monday", 8)
    rows = [("Queens", "A", *slot, 20.0, 10.0, 12.0)] * 20 + [("Queens", "B", *slot, 30.0, 10.0, 12.0)] * 10 + [("Queens", "B", *slot, 10.0, 10.0, 18.0)] * 10
    rows += [("Bronx", "C", *slot, 15.0, 10.0, 9.0)] * 20 + [("Bronx", "D", *slot, 99.0, 1.0, 9.0)] * 19 + [("Unknown", "E", *slot, 99.0, 1.0, 9.0)] * 30
    found = zone_hour_earnings(spark.createDataFrame(rows, columns))
    assert {(r.pu_zone, r.trips, r.avg_fare, r.revenue_per_min, r.avg_mph, r.rank_in_slot) for r in found.collect()} == {
        ("A", 20, 20.0, 2.0, 12.0, 1), ("B", 20, 20.0, 2.0, 15.0, 1), ("C", 20, 15.0, 1.5, 9.0, 2),
    }


def test_sql_and_preview_read_the_published_tables(spark):
    def trip(minute, zone):
        at = dt.datetime(2023, 1, 2, 8, minute)
        values = {
            "vendorid": "1", "tpep_pickup_datetime": f"{at:%Y-%m-%dT%H:%M:%S}.000", "tpep_dropoff_datetime": f"{at + dt.timedelta(minutes=10):%Y-%m-%dT%H:%M:%S}.000", "passenger_count": "1",
            "trip_distance": "2.0", "pulocationid": zone, "dolocationid": "7", "payment_type": "1", "fare_amount": "10", "tip_amount": "1", "total_amount": "12.5",
        }
        return tuple(values.get(f.name) for f in raw_schema().fields)

    zones = spark.createDataFrame([("7", "Queens", "Astoria", None), ("4", "Bronx", "Norwood", None)], "LocationID string, Borough string, Zone string, service_zone string")
    raw = spark.createDataFrame([trip(m, "7") for m in range(20)] + [trip(m, "4") for m in range(3)], raw_schema())
    published.publish(spark, raw, zones, new_work_dir(spark, "hand"), "hand_test")
    assert set(map(tuple, spark.sql(published.borough_revenue_sql("hand_test")).collect())) == {("Queens", 20, 250.0, 1), ("Bronx", 3, 37.5, None)}
    clean = set(map(tuple, spark.table("hand_test.clean_trips").collect()))
    preview = published.preview(spark, "hand_test").collect()
    assert len(preview) == 10 and set(map(tuple, preview)) <= clean and published.preview(spark, "hand_test", 99).count() == 23
