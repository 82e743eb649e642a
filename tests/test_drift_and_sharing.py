"""Fields that the API adds or drops, and trips that could share a cab. All records and trips are made up."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from fareline.operators.paging import field_changes
from fareline.plans import reports
from fareline.schemas import RAW_FIELDS
from fareline.streaming.page_stream import API_PAGES_SCHEMA


def test_fields_appear_and_vanish(spark):
    january, february, april = (dt.datetime(2023, m, 1) for m in (1, 2, 4))

    def page(n, window, body, cap=None, offset=0):
        return n, f"run-{window.month}", window, window, cap, offset, 2, 1, window, 200, body

    pages = [
        page(1, january, json.dumps([{"vendorid": "1", "Tag": None}, {"vendorid": "2"}])),
        page(2, january, '[{"vendorid": "3", "vendorid": "4"}]', offset=2),
        page(3, february, json.dumps([{"extra": "1"}, {"vendorid": "1", "late": "x"}]), cap=1),  # the cap cuts the second record
        page(4, dt.datetime(2023, 3, 1), "[]"),
        page(5, april, json.dumps([{"vendorid": "1", "tag": {"a": 1}}])),
    ]
    rows = field_changes(spark.createDataFrame(pages, API_PAGES_SCHEMA)).collect()
    assert len(rows) == 3 * (len(RAW_FIELDS) + 2)
    found = {(r.field, r.window_start.month): (r.expected, r.records, r.present, r.change) for r in rows if r.field in ("vendorid", "extra", "Tag", "tag", "airport_fee")}
    assert found == {
        ("vendorid", 1): (True, 3, 3, "none"), ("vendorid", 2): (True, 1, 0, "vanished"), ("vendorid", 4): (True, 1, 1, "appeared"),
        ("extra", 1): (True, 3, 0, "none"), ("extra", 2): (True, 1, 1, "appeared"), ("extra", 4): (True, 1, 0, "vanished"),
        ("Tag", 1): (False, 3, 1, "none"), ("Tag", 2): (False, 1, 0, "vanished"), ("Tag", 4): (False, 1, 0, "none"),
        ("tag", 1): (False, 3, 0, "none"), ("tag", 2): (False, 1, 0, "none"), ("tag", 4): (False, 1, 1, "appeared"),
        ("airport_fee", 1): (True, 3, 0, "none"), ("airport_fee", 2): (True, 1, 0, "none"), ("airport_fee", 4): (True, 1, 0, "none"),
    }


def most_pairs(times, gap):
    """The best of all ways to pair trips, tried one by one."""
    if len(times) < 2:
        return 0
    first, *rest = times
    return max([most_pairs(rest, gap), *(1 + most_pairs(rest[:i] + rest[i + 1 :], gap) for i, t in enumerate(rest) if t - first <= gap)])


def test_shared_pairs_are_the_most_possible(spark):
    r = random.Random(4)
    trips = [(r.randint(1, 6), r.randint(1, 4), r.randint(0, 30)) for _ in range(130)] + [(9, 9, 0), (9, 9, 5), (8, 8, 0), (8, 8, 6), (7, 7, 3)]
    starts = [(a, b, dt.datetime(2023, 1, 1, 23, 50) + dt.timedelta(minutes=t)) for a, b, t in trips] + [(None, 1, dt.datetime(2023, 1, 1)), (1, None, dt.datetime(2023, 1, 1))]
    found = {(x.pulocationid, x.dolocationid): x for x in reports.shareable_trips(spark.createDataFrame(starts, "pulocationid int, dolocationid int, pickup_ts timestamp")).collect()}
    routes = defaultdict(list)
    for a, b, t in trips:
        routes[a, b].append(t)
    assert {k: v.shared_pairs for k, v in found.items()} == {k: most_pairs(sorted(v), 5) for k, v in routes.items()}
    assert {k: v.trips for k, v in found.items()} == Counter((a, b) for a, b, _ in trips)
    assert found[9, 9].pct_saved == 50.0 and found[8, 8].pct_saved == 0.0
