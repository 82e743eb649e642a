"""Trips under way, chains of fares and restated months against direct computations. All trips are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.operators.chains import chain_totals
from fareline.operators.sweep import overlaps_per_hour
from fareline.plans import restatements, runs, silver
from fareline.schemas import RAW_FIELDS

T0 = dt.datetime(2023, 1, 1)


def test_overlaps_match_a_count_at_every_instant(spark):
    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    r = random.Random(1)
    trips = [(at(a := r.randint(0, 600) / 2), at(a + r.choice([0, 0.5, 7, 30, 60, 200, -3]))) for _ in range(150)]
    trips += [(at(60), at(120)), (at(120), at(180)), (at(0), None), (None, at(0)), (at(2000.001), at(2000.002))]
    found = {row.hour_start: row for row in overlaps_per_hour(spark.createDataFrame(trips, "a timestamp, b timestamp"), "a", "b").collect()}
    spans = [(a, b) for a, b in trips if a and b and a < b]
    expected = {}
    for hour in (at(60 * h) for h in range(40)):
        end = hour + dt.timedelta(hours=1)
        inside = [(max(a, hour), min(b, end)) for a, b in spans if a < end and b > hour]
        if inside:
            levels = {t: sum(a <= t < b for a, b in inside) for t, _ in inside}
            top = max(levels.values())
            minutes = sum((b - a).total_seconds() for a, b in inside) / 60
            expected[hour] = (top, min(t for t, n in levels.items() if n == top), round(minutes, 2))
    assert {hour: tuple(row)[1:] for hour, row in found.items()} == expected
    assert overlaps_per_hour(spark.createDataFrame([], "a timestamp, b timestamp"), "a", "b").count() == 0


def solved(moves, follow_on, value):
    zones = sorted({m[0] for m in moves})
    chance, mean, count = np.zeros((len(zones), len(zones))), np.zeros(len(zones)), Counter(m[0] for m in moves)
    for move in moves:
        i = zones.index(move[0])
        mean[i] += move[value] / count[move[0]]
        if move[1] in zones:
            chance[i, zones.index(move[1])] += 1 / count[move[0]]
    return dict(zip(zones, np.linalg.solve(np.eye(len(zones)) - follow_on * chance, mean), strict=True))


@pytest.mark.parametrize("follow_on", [0, 0.5, 0.95])
def test_chains_solve_the_equations(spark, follow_on):
    r = random.Random(2)
    moves = [(r.randint(1, 12), r.randint(-3, 16), round(r.uniform(0, 90), 2), float(r.randint(0, 50))) for _ in range(120)] + [(40, 41, 5.0, 0.0), (50, 50, 0.0, 0.0)]
    found = chain_totals(spark.createDataFrame(moves, "a int, b int, fare double, minutes double"), "a", "b", ["fare", "minutes"], follow_on).collect()
    assert {row.a: row.moves for row in found} == Counter(m[0] for m in moves)
    for value, name in ((2, "chain_fare"), (3, "chain_minutes")):
        assert {row.a: row[name] for row in found} == pytest.approx(solved(moves, follow_on, value), rel=1e-9)
    with pytest.raises(ValueError):
        chain_totals(spark.createDataFrame(moves, "a int, b int, fare double, minutes double"), "a", "b", ["fare"], 1)


def trip(batch, hour, total, passengers="1"):
    values = {
        "vendorid": "1", "tpep_pickup_datetime": f"2023-0{1 + hour // 24}-05T{hour % 24:02d}:00:00", "tpep_dropoff_datetime": f"2023-0{1 + hour // 24}-05T{hour % 24:02d}:20:00",
        "passenger_count": passengers, "trip_distance": "2", "pulocationid": "4", "dolocationid": "7", "fare_amount": "5", "total_amount": total,
    }
    return tuple(values.get(f) for f in RAW_FIELDS) + (batch, T0 + dt.timedelta(days=int(batch[1:])))


def restated(spark, raw):
    return {(x.batch_id, x.month): tuple(x)[2:] for x in restatements.month_restatements(raw).collect()}


def test_restated_months_follow_every_batch(spark):
    rows = [
        trip("b1", 1, "10"), trip("b1", 2, "11.5"), trip("b1", 2, "11.5"), trip("b1", 3, None),
        # A copy with no passengers sorts before the one kept so far, and breaks a rule.
        trip("b2", 1, "10", "0"), trip("b2", 25, "20"),
        trip("b3", 1, "10", "2"),
        trip("b4", 25, "20", None), trip("b4", 4, "NaN"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in RAW_FIELDS) + ", batch_id string, landed_at timestamp")
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    found = restated(spark, raw)
    assert found.pop(("b4", january))[0::2] == (3, 1)
    assert found == {
        ("b1", january): (3, 21.5, 3, 0),
        ("b2", january): (2, 11.5, 0, 1),
        ("b2", february): (1, 20.0, 1, 0),
        ("b3", january): (2, 11.5, 0, 0),
        ("b3", february): (1, 20.0, 0, 0),
    }
    assert restated(spark, raw.where("false")) == {}


def test_restated_months_match_refining_each_stage(spark, odd_dir):
    raw = runs.raw_trips(spark, odd_dir).cache()
    found = restated(spark, raw)
    order = [r.batch_id for r in restatements.batch_runs(raw).orderBy("run_no").collect()]
    expected, before = {}, defaultdict(set)
    for n, batch in enumerate(order, 1):
        clean = silver.tagged_trips(raw.where(F.col("batch_id").isin(order[:n]))).where("reject_reason = ''")
        now = defaultdict(set)
        for row in clean.select(F.trunc("pickup_date", "month").alias("m"), F.struct(*restatements.DEDUPE_KEY).cast("string").alias("key")).collect():
            now[row.m].add(row.key)
        expected |= {(batch, m): (len(keys), len(keys - before[m]), len(before[m] - keys)) for m, keys in now.items()}
        before = now
    assert {k: (v[0], v[2], v[3]) for k, v in found.items()} == expected
