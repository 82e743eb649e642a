"""The parallel paged API reader against pages served from files (no network, no server)."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fareline.operators import paging
from fareline.plans.extraction import ExtractionFailed, fetch_and_land, read_backfill
from fareline.sources.paged_api import fetch_request_log, plan_pages


def write_pages(root, window, records, limit, empty_last=False):
    folder = os.path.join(root, window)
    os.makedirs(folder, exist_ok=True)
    pages = [records[i : i + limit] for i in range(0, len(records), limit)]
    if empty_last or not pages:
        pages.append([])
    for n, page in enumerate(pages):
        with open(os.path.join(folder, f"{n * limit}.json"), "w", encoding="utf-8") as fh:
            json.dump(page, fh)


def records(n, month):
    # Trip records made up for the test.
    return [{"vendorid": "1", "tpep_pickup_datetime": f"2023-{month:02d}-01T00:00:{i % 60:02d}.000", "trip_distance": str(i)} for i in range(n)]


def test_plan_covers_the_cap():
    windows = [
        {"window_start": "2023-01-01T00:00:00", "window_end": "2023-02-01T00:00:00", "page_limit": 10, "max_rows": 25},
        {"window_start": "2023-02-01T00:00:00", "window_end": "2023-03-01T00:00:00", "page_limit": 10, "max_rows": None, "pages": 4},
    ]
    planned = plan_pages(windows, "run")
    assert [p["page_offset"] for p in planned if p["extract_id"] == "run-20230101000000"] == [0, 10, 20]
    assert [p["page_offset"] for p in planned if p["extract_id"] == "run-20230201000000"] == [0, 10, 20, 30]


def test_fetch_applies_stop_and_cap_rules(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    write_pages(root, "20230101", records(25, 1), 10)  # capped at 22: pages 0, 10, 20
    write_pages(root, "20230201", records(20, 2), 10, empty_last=True)  # full pages, then an empty one
    write_pages(root, "20230301", records(7, 3), 10)  # one short page
    os.remove(os.path.join(root, "20230301", "0.json"))  # the only page is missing: the window fails
    windows = [
        {"window_start": "2023-01-01T00:00:00", "window_end": "2023-02-01T00:00:00", "page_limit": 10, "max_rows": 22},
        {"window_start": "2023-02-01T00:00:00", "window_end": "2023-03-01T00:00:00", "page_limit": 10, "max_rows": None, "pages": 4},
        {"window_start": "2023-03-01T00:00:00", "window_end": "2023-04-01T00:00:00", "page_limit": 10, "max_rows": None, "pages": 1},
    ]
    url = "file://" + root + "/{window}/{offset}.json"
    log = fetch_request_log(spark, url, windows, "t", attempts=2, backoff=0, timeout=5, partitions=3)
    log = log.cache()
    status = {r["extract_id"]: r for r in paging.extraction_status(log).collect()}
    assert status["t-20230101000000"]["succeeded"] and status["t-20230101000000"]["records"] == 22
    assert status["t-20230201000000"]["succeeded"] and status["t-20230201000000"]["records"] == 20 and status["t-20230201000000"]["pages_used"] == 3
    assert not status["t-20230301000000"]["succeeded"] and status["t-20230301000000"]["records"] == 0
    # the missing page was tried twice before the window was given up
    assert log.filter((F.col("extract_id") == "t-20230301000000") & (F.col("http_status") != 200)).count() == 2
    recs = paging.extraction_records(log)
    got = sorted((r["extract_id"], r["record_no"], r["trip_distance"]) for r in recs.collect())
    want = [("t-20230101000000", i, str(i)) for i in range(22)] + [("t-20230201000000", i, str(i)) for i in range(20)]
    assert got == sorted(want)
    log.unpersist()


def test_failed_window_is_an_error_and_the_others_land(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    write_pages(root, "20230101", records(12, 1), 10)
    write_pages(root, "20230116", records(3, 1), 10)  # a second window in the same month
    windows = [
        {"window_start": f"2023-{start}T00:00:00", "window_end": f"2023-{end}T00:00:00", "page_limit": 10, "max_rows": 20}
        for start, end in (("01-01", "01-16"), ("01-16", "02-01"), ("02-01", "03-01"))
    ]
    url = "file://" + root + "/{window}/{offset}.json"
    with pytest.raises(ExtractionFailed, match="t-20230201000000"):
        fetch_and_land(spark, url, windows, "t", f"{root}/landing", attempts=1, backoff=0, timeout=5)
    landed = read_backfill(spark, f"{root}/landing/batches").groupBy("extract_id").count().collect()
    assert {r["extract_id"]: r["count"] for r in landed} == {"t-20230101000000": 12, "t-20230116000000": 3}
