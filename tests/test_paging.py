"""Replaying paged extractions: the Spark replay against a direct, page-by-page reading of the same log."""

import datetime as dt
import json

import pytest

from fareline.operators import paging
from fareline.schemas import RAW_FIELDS

from .helpers import rows_of

LOG_SCHEMA = (
    "request_id bigint, extract_id string, window_start timestamp, window_end timestamp, max_rows int, "
    "page_offset bigint, page_limit int, attempt int, requested_at timestamp, http_status int, body string"
)


def replay(rows):
    """Read each extraction page by page, as a sequential client would."""
    by_ext = {}
    for r in rows:
        by_ext.setdefault(r["extract_id"], []).append(r)
    records, status = [], {}
    for ext, reqs in by_ext.items():
        answers = {}
        for r in reqs:
            if r["http_status"] == 200:
                key = (r["requested_at"], r["request_id"])
                if r["page_offset"] not in answers or key > answers[r["page_offset"]][0]:
                    answers[r["page_offset"]] = (key, r["body"])
        limit = min(r["page_limit"] for r in reqs)
        cap = next((r["max_rows"] for r in reqs if r["max_rows"] is not None), None)
        held, offset, pages, ok = [], 0, 0, False
        while True:
            if offset not in answers:
                break
            body = answers[offset][1]
            try:
                page = json.loads(body) if body is not None and body.lstrip().startswith("[") else None
            except ValueError:
                page = None
            if not isinstance(page, list) or any(not isinstance(x, dict) for x in page):
                break
            pages += 1
            held.extend(page)
            if len(page) < limit or (cap is not None and len(held) >= cap):
                ok = True
                break
            offset += limit
        if cap is not None:
            held = held[:cap]
        ws = reqs[0]["window_start"]
        status[ext] = (
            ext,
            ws,
            len(reqs),
            sum(1 for r in reqs if r["http_status"] != 200),
            pages,
            len(held) if ok else 0,
            ok,
        )
        if ok:
            for i, rec in enumerate(held):
                records.append((ext, ws, i, *[None if rec.get(f) is None else str(rec.get(f)) for f in RAW_FIELDS]))
    return records, list(status.values())


def record(i):
    return {"vendorid": "1", "tpep_pickup_datetime": f"2023-01-01T00:00:{i % 60:02d}.000", "trip_distance": str(i)}


def body(n, start=0, extra_key=False):
    recs = [record(start + i) for i in range(n)]
    if extra_key:
        recs[0]["region_tag"] = "x"
    return json.dumps(recs)


T0 = dt.datetime(2023, 2, 1, 9, 0, 0)
W = dt.datetime(2023, 1, 1)
WE = dt.datetime(2023, 2, 1)


def req(rid, ext, offset, limit, status, text, minutes, attempt=1, cap=None):
    return (rid, ext, W, WE, cap, offset, limit, attempt, T0 + dt.timedelta(minutes=minutes), status, text)


# Request logs made up for the test, one extraction per case.
CASES = [
    # retried page, short last page
    req(1, "a", 0, 3, 200, body(3), 0),
    req(2, "a", 3, 3, 503, '{"code": "busy"}', 1),
    req(3, "a", 3, 3, 200, body(3, 3, extra_key=True), 2, attempt=2),
    req(4, "a", 6, 3, 200, body(1, 6), 3),
    # a page that keeps failing: nothing delivered
    req(10, "b", 0, 3, 200, body(3), 0),
    req(11, "b", 3, 3, 500, None, 1),
    req(12, "b", 3, 3, 502, None, 2, attempt=2),
    req(13, "b", 3, 3, 503, None, 3, attempt=3),
    # cap cuts the second page
    req(20, "c", 0, 3, 200, body(3), 0, cap=5),
    req(21, "c", 3, 3, 200, body(3, 3), 1, cap=5),
    # empty last page, and a page fetched twice (later answer wins)
    req(30, "d", 0, 2, 200, body(2), 0),
    req(31, "d", 2, 2, 200, body(2, 2), 1),
    req(32, "d", 2, 2, 200, body(2, 2), 5),
    req(33, "d", 4, 2, 200, "[]", 6),
    # body cut off mid-JSON
    req(40, "e", 0, 2, 200, body(2), 0),
    req(41, "e", 2, 2, 200, body(2, 2)[:25], 1),
    # the last full page is never followed: the next page is missing
    req(50, "f", 0, 2, 200, body(2), 0),
    # an error object answered with status 200
    req(60, "g", 0, 2, 200, '{"code": "odd"}', 0),
    # first page short: stops at once
    req(70, "h", 0, 5, 200, body(2), 0),
    # pages longer than their limit do not end the reading, and count in full towards the cap
    req(80, "i", 0, 2, 200, body(4), 0),
    req(81, "i", 2, 2, 200, body(3, 4), 1),
    req(82, "i", 4, 2, 200, "[]", 2),
    req(90, "j", 0, 2, 200, body(3), 0, cap=5),
    req(91, "j", 2, 2, 200, body(3, 3), 1, cap=5),
    # text behind the array that ends in a bracket too
    req(100, "k", 0, 3, 200, body(1) + " and more ]", 0),
    req(110, "l", 0, 3, 200, body(1) + ", []", 0),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(CASES, LOG_SCHEMA)


def test_records_match_sequential_reading(log):
    expected, _ = replay([r.asDict() for r in log.collect()])
    got = paging.extraction_records(log)
    assert rows_of(got.collect()) == rows_of(expected)


def test_status_matches_sequential_reading(log):
    _, expected = replay([r.asDict() for r in log.collect()])
    got = paging.extraction_status(log).drop("last_requested_at")
    assert rows_of(got.collect()) == rows_of(expected)
    by_id = {r["extract_id"]: r for r in got.collect()}
    assert not by_id["b"]["succeeded"] and by_id["b"]["records"] == 0
    assert by_id["c"]["records"] == 5 and by_id["d"]["pages_used"] == 3
    assert not by_id["e"]["succeeded"] and not by_id["f"]["succeeded"] and not by_id["g"]["succeeded"]


def test_payload_rows_and_malformed_count(log):
    rows = paging.payload_rows(log)
    assert rows.filter("request_id = 33").count() == 0
    assert rows.filter("request_id = 3").count() == 3
    assert paging.malformed_bodies(log).first()["malformed_bodies"] == 4


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_replay_on_tables(spark, request, which):
    pages = spark.read.parquet(f"{request.getfixturevalue(which)}/api_pages.parquet")
    expected, status = replay([r.asDict() for r in pages.collect()])
    assert rows_of(paging.extraction_records(pages).collect()) == rows_of(expected)
    assert rows_of(paging.extraction_status(pages).drop("last_requested_at").collect()) == rows_of(status)
