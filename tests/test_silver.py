"""Typing, deduplication, derived fields and row rules on rows built here, odd ones included."""

import datetime as dt
import re

from pyspark.sql import functions as F

from fareline import trips
from fareline.operators.conform import month_window, type_trips
from fareline.operators.dedupe import dedupe_trips
from fareline.operators.features import add_trip_features
from fareline.operators.quality import tag_rejects
from fareline.schemas import RAW_FIELDS, raw_schema


def raw_row(**values):
    base = {f: None for f in RAW_FIELDS}
    base.update(
        vendorid="1",
        tpep_pickup_datetime="2023-01-10T10:00:00.000",
        tpep_dropoff_datetime="2023-01-10T10:12:00.000",
        passenger_count="1",
        trip_distance="2.0",
        ratecodeid="1",
        store_and_fwd_flag="N",
        pulocationid="10",
        dolocationid="20",
        payment_type="1",
        fare_amount="12.0",
        tip_amount="2.0",
        total_amount="16.0",
        airport_fee="0",
    )
    base.update(values)
    return tuple(base[f] for f in RAW_FIELDS)


def test_typing_is_lenient(spark):
    rows = [
        raw_row(passenger_count=" 1.9 ", trip_distance="NaN", pulocationid="", vendorid="abc"),
        raw_row(tpep_pickup_datetime="not-a-time", tpep_dropoff_datetime="2023-02-30T00:00:00.000"),
        raw_row(tpep_pickup_datetime="0000-00-00T00:00:00", fare_amount="1e2", ratecodeid="2.0"),
        raw_row(tpep_pickup_datetime=" 2023-01-10T10:00:00 ", passenger_count="-2.7", total_amount="1.5d"),
    ]
    typed = type_trips(spark.createDataFrame(rows, raw_schema())).collect()
    assert typed[0]["passenger_count"] == 1 and typed[0]["vendorid"] is None and typed[0]["pulocationid"] is None
    assert typed[0]["trip_distance"] != typed[0]["trip_distance"]  # not-a-number
    assert typed[1]["pickup_ts"] is None and typed[1]["dropoff_ts"] is None
    assert typed[2]["pickup_ts"] is None and typed[2]["fare_amount"] == 100.0 and typed[2]["ratecodeid"] == 2
    assert typed[3]["pickup_ts"] == dt.datetime(2023, 1, 10, 10, 0) and typed[3]["passenger_count"] == -2
    assert typed[3]["total_amount"] is None


def tagged_of(spark, rows):
    typed = type_trips(spark.createDataFrame(rows, raw_schema()))
    return tag_rejects(add_trip_features(dedupe_trips(typed)), trips.ROW_RULES)


def test_rule_boundaries(spark):
    rows = [
        # exactly six hours passes; one second more fails
        raw_row(tpep_dropoff_datetime="2023-01-10T16:00:00.000", trip_distance="30", passenger_count="2"),
        raw_row(tpep_dropoff_datetime="2023-01-10T16:00:01.000", trip_distance="30", passenger_count="3"),
        # 16.008 miles in 12 minutes is 80.04 mph, rounded to 80.0: passes
        raw_row(trip_distance="16.008", passenger_count="4"),
        raw_row(trip_distance="16.03", passenger_count="5"),
        # zero distance with a fare; null fare is no violation
        raw_row(trip_distance="0", passenger_count="6"),
        raw_row(trip_distance="0", fare_amount=None, vendorid="2"),
        # passenger counts
        raw_row(passenger_count="0", vendorid="3"),
        raw_row(passenger_count=None, vendorid="4"),
        raw_row(passenger_count="7", vendorid="5"),
        # zero-second trip: clean, no speed
        raw_row(tpep_dropoff_datetime="2023-01-10T10:00:00.000", vendorid="6"),
        # several rules at once, in rule order
        raw_row(tpep_dropoff_datetime="2023-01-10T09:00:00.000", fare_amount="-3", pulocationid=None, vendorid="7"),
    ]
    got = {(r["vendorid"], r["passenger_count"]): r for r in tagged_of(spark, rows).collect()}
    assert got[(1, 2)]["reject_reason"] == ""
    assert got[(1, 3)]["reject_reason"] == "trip_too_long"
    assert got[(1, 4)]["avg_mph"] == 80.0 and got[(1, 4)]["reject_reason"] == ""
    assert got[(1, 5)]["reject_reason"] == "impossible_speed"
    assert got[(1, 6)]["reject_reason"] == "zero_distance_with_fare"
    assert got[(2, 1)]["reject_reason"] == ""
    assert got[(3, 0)]["reject_reason"] == "bad_passenger_count"
    assert got[(4, None)]["reject_reason"] == "bad_passenger_count"
    assert got[(5, 7)]["reject_reason"] == "bad_passenger_count"
    assert got[(6, 1)]["reject_reason"] == "" and got[(6, 1)]["avg_mph"] is None
    assert got[(7, 1)]["reject_reason"] == "dropoff_before_pickup,negative_amount,missing_pickup_zone"


def test_features(spark):
    rows = [
        raw_row(trip_distance=None, fare_amount="0", ratecodeid="3"),
        raw_row(trip_distance="0.5", airport_fee="1.25", vendorid="2"),
        raw_row(trip_distance="-1", vendorid="3", ratecodeid=None, airport_fee=None),
        raw_row(trip_distance="10", vendorid="4"),
    ]
    got = {r["vendorid"]: r for r in tagged_of(spark, rows).collect()}
    assert got[1]["distance_band"] == "unknown" and got[1]["tip_pct"] is None and got[1]["is_airport_trip"]
    assert got[2]["distance_band"] == "0-1 mi" and got[2]["is_airport_trip"]
    assert got[3]["distance_band"] == "0-1 mi" and got[3]["is_airport_trip"] is False
    assert got[4]["distance_band"] == "10+ mi" and got[4]["day_of_week"] == "Tue" and got[4]["pickup_hour"] == 10
    assert got[4]["duration_min"] == 12.0 and got[4]["tip_pct"] == 2.0 / 12.0


def test_dedupe_survivor_is_fixed(spark):
    rows = [
        raw_row(passenger_count="2", tip_amount="1.0"),
        raw_row(passenger_count="1", tip_amount="3.0"),
        raw_row(passenger_count=None, tip_amount="5.0"),
        raw_row(vendorid=None, passenger_count="1"),
        raw_row(vendorid=None, passenger_count="1"),
    ]
    df = spark.createDataFrame(rows, raw_schema())
    once = dedupe_trips(type_trips(df))
    shuffled = dedupe_trips(type_trips(df.union(df).repartition(3).orderBy(F.rand(3))))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)
    got = {r["vendorid"]: r for r in once.collect()}
    assert len(got) == 2
    assert got[1]["passenger_count"] is None and got[1]["tip_amount"] == 5.0


def test_month_window_is_half_open(spark):
    rows = [
        raw_row(tpep_pickup_datetime="2023-02-01T00:00:00.000"),
        raw_row(tpep_pickup_datetime="2023-02-28T23:59:59.999"),
        raw_row(tpep_pickup_datetime="2023-03-01T00:00:00.000"),
        raw_row(tpep_pickup_datetime="2023-01-31T23:59:59.000"),
        raw_row(tpep_pickup_datetime="junk"),
    ]
    typed = type_trips(spark.createDataFrame(rows, raw_schema()))
    kept = [r["pickup_ts"] for r in month_window(typed, "2023-02-01").collect()]
    assert sorted(kept) == [dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 28, 23, 59, 59, 999000)]


# Number texts made up for the test: plain forms, special words and Java literal forms that must not parse.
NUMBER_TEXTS = {
    "1.": 1.0, ".5": 0.5, "-.5e-3": -0.0005, "+1": 1.0, " 1 ": 1.0, "1E5": 100000.0, "inf": float("inf"),
    "-Infinity": float("-inf"), "1d": None, "12.5D": None, "1.f": None, "0x1p4": None, "0x10": None,
    "1e": None, "e5": None, "--1": None, "1.2.3": None, "": None, "1,5": None, "1_0": None, ".": None,
}


def test_number_texts(spark):
    from fareline.functions.parse import parse_double

    df = spark.createDataFrame([(k,) for k in NUMBER_TEXTS], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_double("s").alias("v")).collect()}
    assert got == NUMBER_TEXTS
    nan = spark.createDataFrame([("NaN",), (" nan ",)], "s string").select(parse_double("s").alias("v")).collect()
    assert all(r["v"] != r["v"] for r in nan)


def test_typing_stays_small_enough_to_be_compiled(spark, capsys):
    # The JVM leaves generated methods of more than 8000 bytes to its interpreter.
    type_trips(spark.createDataFrame([raw_row()], raw_schema())).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
