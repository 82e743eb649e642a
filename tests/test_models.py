"""The learned expectations: they recover a known pattern, and do no worse than a constant on real tables."""

import random

from pyspark.sql import functions as F

from fareline.plans import models, runs

from .helpers import counted


def made_up_trips(spark, n=4000):
    # Trips made up for the test: airport trips tip 10%, others 20%, long trips take longer.
    rnd = random.Random(11)
    rows = []
    for i in range(n):
        airport = i % 4 == 0
        dist = rnd.uniform(0.5, 15)
        fare = 5 + 2.5 * dist
        tip = fare * ((0.10 if airport else 0.20) + rnd.gauss(0, 0.01))
        minutes = 3 + 3 * dist + rnd.gauss(0, 1) + (30 if i % 250 == 0 else 0)
        rows.append((i % 3 + 1, 1000 + i, 1100 + i, 10 + i % 20, 30 + i % 7, dist, fare + tip, 1, fare, tip,
                     i % 24, airport, round(minutes, 2)))
    schema = ("vendorid int, p int, d int, pulocationid int, dolocationid int, trip_distance double, "
              "total_amount double, payment_type int, fare_amount double, tip_amount double, pickup_hour int, "
              "is_airport_trip boolean, duration_min double")
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "*",
        F.timestamp_seconds(F.col("p") * 60).alias("pickup_ts"),
        F.timestamp_seconds(F.col("d") * 60).alias("dropoff_ts"),
        (F.col("tip_amount") / F.col("fare_amount")).alias("tip_pct"),
        F.lit("Mon").alias("day_of_week"),
    )


def test_tip_model_recovers_a_known_pattern(spark):
    clean = made_up_trips(spark)
    scored = models.tip_pct_model(clean)
    mean = models.tip_model_frame(clean).filter(~F.col("held_out")).agg(F.avg("tip_pct")).first()[0]
    q = models.regression_quality(scored, "tip_pct", "predicted_tip_pct", mean).first()
    assert q["rows"] > 300
    assert q["rmse"] < 0.5 * q["baseline_rmse"]


def test_duration_model_recovers_a_known_pattern_and_flags_outliers(spark):
    clean = made_up_trips(spark)
    scored = models.trip_duration_model(clean)
    mean = models.duration_model_frame(clean).filter(~F.col("held_out")).agg(F.avg("duration_min")).first()[0]
    q = models.regression_quality(scored.filter("held_out"), "duration_min", "expected_duration_min", mean).first()
    assert q["rmse"] < 0.5 * q["baseline_rmse"]
    flagged = {r["vendorid"] for r in scored.filter("is_far").collect()}
    assert flagged and scored.filter("is_far").count() <= 40


def test_models_do_no_worse_than_a_constant_on_the_tables(spark, medium_dir):
    clean = runs.clean(spark, medium_dir)
    mean = models.tip_model_frame(clean).filter(~F.col("held_out")).agg(F.avg("tip_pct")).first()[0]
    q = models.regression_quality(models.tip_pct_model(clean), "tip_pct", "predicted_tip_pct", mean).first()
    assert q["rmse"] <= q["baseline_rmse"] * 1.01
    mean = models.duration_model_frame(clean).filter(~F.col("held_out")).agg(F.avg("duration_min")).first()[0]
    held = models.trip_duration_model(clean).filter("held_out")
    q = models.regression_quality(held, "duration_min", "expected_duration_min", mean).first()
    assert q["rmse"] < q["baseline_rmse"]


def test_holdout_split_is_stable(spark, small_dir):
    a = models.tip_model_frame(runs.clean(spark, small_dir)).select("held_out").collect()
    b = models.tip_model_frame(runs.clean(spark, small_dir)).select("held_out").collect()
    assert sorted(a) == sorted(b)
    share = sum(1 for r in a if r["held_out"]) / len(a)
    assert 0.1 < share < 0.3


def test_models_compute_their_trips_once(spark):
    for model in (models.tip_pct_model, models.trip_duration_model):
        clean, seen = counted(made_up_trips(spark, 1000))
        assert model(clean).count() > 0
        assert seen.value == 1000
