"""What became of each record, and the quickest ways between zones, against direct computations."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fareline.operators.conform import type_trips
from fareline.operators.lineage import record_outcomes
from fareline.operators.routes import shortest_totals
from fareline.plans import reports, runs, silver
from fareline.schemas import RAW_FIELDS

from .test_fleet_reports import trip

RAW = ", ".join(f"{f} string" for f in RAW_FIELDS) + ", batch_id string, landed_at timestamp"


def test_every_record_is_kept_copied_or_replaced(spark):
    # Made-up trips: one lands three times and once with more passengers, one breaks a rule, one is a refund.
    rows = [trip("b2", 1, "10"), trip("b1", 1, "10"), trip("b1", 1, "10"), trip("b1", 1, "10", "2"), trip("b1", 2, "5", "0"), trip("b3", 2, "5", "1"), trip("b3", 3, "-4")]
    raw = spark.createDataFrame(rows, RAW)
    found = record_outcomes(type_trips(raw, keep=["batch_id", "landed_at"]))
    assert Counter((r.batch_id, r.outcome) for r in found.collect()) == {
        ("b1", "clean"): 1, ("b1", "copy"): 1, ("b2", "copy"): 1, ("b1", "replaced"): 1, ("b1", "quarantined"): 1, ("b3", "replaced"): 1, ("b3", "quarantined"): 1,
    }
    assert found.where("outcome in ('clean', 'quarantined')").groupBy("trip_id").count().where("count != 1").isEmpty()
    assert record_outcomes(type_trips(raw.where("false"), keep=["batch_id", "landed_at"])).count() == 0


def test_lineage_agrees_with_the_tagged_trips(spark, odd_dir):
    found = runs.record_lineage(spark, odd_dir)
    assert found.count() == runs.raw_trips(spark, odd_dir).count()
    kept = dict(found.where("outcome in ('clean', 'quarantined')").groupBy("outcome").count().collect())
    expected = runs.tag_rejects(spark, odd_dir).groupBy(F.when(F.col("reject_reason") == "", "clean").otherwise("quarantined")).count()
    assert kept == dict(expected.collect())
    ids = {r.trip_id for r in runs.assign_trip_ids(spark, odd_dir).select("trip_id").collect()}
    assert {r.trip_id for r in found.select("trip_id").distinct().collect()} == ids


def test_shortest_totals_match_relaxation(spark):
    r = random.Random(3)
    legs = [(r.randint(1, 25), r.randint(1, 25), float(r.randint(0, 40))) for _ in range(60)]
    legs += [(100 + i, 101 + i, 1.0) for i in range(20)]  # a long line, whose ends many legs link
    best = defaultdict(lambda: float("inf"))
    for a, b, length in legs:
        best[a, b] = min(best[a, b], length)
    places = {p for leg in legs for p in leg[:2]}
    for via in places:
        for a in places:
            for b in places:
                best[a, b] = min(best[a, b], best[a, via] + best[via, b])
    expected = {pair: length for pair, length in best.items() if length < float("inf") and pair[0] != pair[1]}
    found = shortest_totals(spark.createDataFrame(legs, "a int, b int, minutes double"), "a", "b", "minutes")
    assert {(row.a, row.b): row.minutes for row in found.collect()} == expected
    assert shortest_totals(spark.createDataFrame([], "a int, b int, minutes double"), "a", "b", "minutes").count() == 0


def test_travel_times_need_enough_trips(spark):
    trips = [(1, 2, 10.0), (1, 2, 30.0), (2, 3, 5.0), (2, 3, 5.0), (1, 3, 40.0), (1, 3, 41.0), (3, 1, 1.0), (2, 2, 1.0), (2, 2, 1.0), (None, 3, 1.0), (None, 3, 1.0)]
    found = reports.zone_travel_times(spark.createDataFrame(trips, "pulocationid int, dolocationid int, duration_min double"), min_trips=2)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 10.0, 10.0), (1, 3, 15.0, 40.0), (2, 3, 5.0, 5.0)]


def test_refunds_find_the_trip_they_cancel(spark):
    # Made-up trips at hours 1 to 5: a refund of a clean trip, of one without passengers, of another amount, and of nothing.
    rows = [
        trip("b1", 1, "10"), trip("b2", 1, "-10"), trip("b3", 1, "-10"), trip("b1", 2, "7", "0"), trip("b1", 2, "-7"),
        trip("b1", 3, "7"), trip("b1", 3, "-8"), trip("b1", 4, "-3"), trip("b1", 5, "0"), trip("b1", 5, None), trip("b1", 5, "NaN"),
    ]
    found = reports.refunded_trips(silver.tagged_trips(spark.createDataFrame(rows, RAW)))
    assert sorted((r.pickup_ts.hour, r.total_amount, r.cancelled) for r in found.collect()) == [
        (1, -10.0, "clean"), (2, -7.0, "quarantined"), (3, -8.0, "none"), (4, -3.0, "none"),
    ]
