"""Exact k-th smallest and lower median against sorting, with rounds of narrowing forced by a small rank budget."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fareline.operators.metrics import approx_quantiles, kth_smallest, lower_quantile_exact
from fareline.plans.reports import zone_pair_duration_spread


def groups_data():
    rnd = random.Random(7)
    rows = []
    for i in range(6000):  # one hot group
        rows.append(("hot", round(rnd.gauss(15, 6), 2)))
    for i in range(1500):  # many ties
        rows.append(("ties", float(rnd.choice([0.0, 0.0, 0.0, 10.0, 20.0]))))
    for i in range(3000):  # half of the group has one value
        rows.append(("half", 0.0 if i % 2 else i / 7))
    for i in range(40):
        rows.append((None, float(rnd.randint(-5, 5))))
    rows.append(("single", 3.5))
    rows.append(("nulls", None))
    return rows


def brute_lower_quantile(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    k = max(math.ceil(p * len(vals)), 1)
    return vals[k - 1]


@pytest.mark.parametrize("p", [0.5, 0.99])
def test_lower_quantile_matches_sorting(spark, p):
    rows = groups_data()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["q"] for r in lower_quantile_exact(df, ["g"], "v", p, "q", max_rank_rows=50, grid=20).collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    expected = {g: brute_lower_quantile(vs, p) for g, vs in by_group.items()}
    expected = {g: q for g, q in expected.items() if q is not None}
    assert got == expected


def test_kth_smallest_of_timestamps(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), F.timestamp_seconds(F.col("id") * 7 % 4999 + 1_600_000_000).alias("t")
    )
    got = kth_smallest(df, ["g"], "t", lambda n: F.lit(100), "cut", max_rank_rows=10, grid=20).collect()
    rows = df.collect()
    for r in got:
        ts = sorted(x["t"] for x in rows if x["g"] == r["g"])
        assert r["cut"] == ts[99]


def test_approx_quantiles_within_rank_error(spark):
    rows = groups_data()
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["g"]: r for r in approx_quantiles(df, ["g"], "v", [0.5, 0.9], ["q50", "q90"]).collect()}
    vals = sorted(v for g, v in rows if g == "hot")
    n = len(vals)
    for name, p in (("q50", 0.5), ("q90", 0.9)):
        exact_rank = math.ceil(p * n)
        lo, hi = vals[max(exact_rank - 1 - n // 100, 0)], vals[min(exact_rank - 1 + n // 100, n - 1)]
        assert lo <= out["hot"][name] <= hi
    assert out["hot"]["trips"] == n


def test_zone_pair_durations_occur_and_ties_count_each(spark):
    rows = [(1, 2, float(i)) for i in range(1, 101)] + [(2, 1, 0.0)] * 9 + [(2, 1, 5.0), (3, None, 7.5)]
    trips = spark.createDataFrame(rows, "pulocationid int, dolocationid int, duration_min double")
    got = sorted(map(tuple, zone_pair_duration_spread(trips).collect()))
    assert got == [(1, 2, 100, 1.0, 10.0, 50.0, 90.0, 99.0), (2, 1, 10, 0.0, 0.0, 0.0, 0.0, 5.0), (3, None, 1, 7.5, 7.5, 7.5, 7.5, 7.5)]
