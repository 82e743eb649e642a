"""Following the paged API across stops, against the replay of its whole request log."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from fareline.operators import paging
from fareline.plans import runs
from fareline.streaming.follow_pages import announce, api_answers, delivered_pages, delivered_records, failed_pages, follow_pages, logged_answers

EXTRACTION = "extract_id string, window_start timestamp, window_end timestamp, page_limit int, max_rows int"
MONTH = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)


def run_to_end(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@pytest.fixture
def api(tmp_path):
    """Pages of made-up trips as files: full pages and an empty one, a short end, a cap, and a page that is no array."""
    sizes = {"even": [3, 3, 0], "short": [3, 1], "capped": [3, 3, 3, 3], "broken": [3, None, 3], "long": [5, 2]}
    for name, pages in sizes.items():
        os.makedirs(tmp_path / "api" / name)
        for n, size in enumerate(pages):
            body = "{}" if size is None else json.dumps([{"vendorid": f"{name}-{n}-{i}", "other": "x"} for i in range(size)])
            (tmp_path / "api" / name / f"{n * 3}.json").write_text(body)
    return f"file://{tmp_path}/api/{{extract}}/{{offset}}.json"


def test_a_stop_at_any_page_changes_nothing(spark, tmp_path, api):
    root, asked = str(tmp_path / "followed"), []
    answers = api_answers(api, at_once=2, attempts=1)

    def failing_after(batches):
        def ask(requests):
            nonlocal batches
            if batches == 0:
                raise RuntimeError("stopped")
            batches -= 1
            asked.extend((r.extract_id, r.page_offset) for r in requests.collect())
            return answers(requests)

        return ask

    announce(spark.createDataFrame([("even", *MONTH, 3, None), ("capped", *MONTH, 3, 7), ("broken", *MONTH, 3, None)], EXTRACTION), root)
    with pytest.raises(Exception, match="stopped"):
        run_to_end(follow_pages(spark, failing_after(1), root))
    assert {r.extract_id for r in delivered_pages(spark, root).collect()} == {"even", "capped", "broken"}
    announce(spark.createDataFrame([("short", *MONTH, 3, None), ("long", *MONTH, 3, None)], EXTRACTION), root)
    run_to_end(follow_pages(spark, failing_after(-1), root))
    assert sorted(map(tuple, delivered_pages(spark, root).collect())) == [
        ("broken", 0, 3), ("capped", 0, 3), ("capped", 3, 3), ("capped", 6, 1), ("even", 0, 3), ("even", 3, 3), ("even", 6, 0),
        ("long", 0, 5), ("long", 3, 2), ("short", 0, 3), ("short", 3, 1),
    ]
    assert [(r.extract_id, r.page_offset, r.held) for r in failed_pages(spark, root).collect()] == [("broken", 3, 3)]
    assert len(asked) == len(set(asked)) == 12
    capped = delivered_records(spark, root).where("extract_id = 'capped'").orderBy("record_no").collect()
    assert [(r.record_no, r.vendorid) for r in capped] == [(i, f"capped-{i // 3}-{i % 3}") for i in range(7)]


def test_a_batch_stopped_after_landing_asks_for_nothing_again(spark, tmp_path, api):
    root, asked = str(tmp_path / "followed"), []
    answers = api_answers(api, at_once=1, attempts=1)

    def ask(requests):
        asked.extend((r.extract_id, r.page_offset) for r in requests.collect())
        return answers(requests)

    announce(spark.createDataFrame([("short", *MONTH, 3, None)], EXTRACTION), root)
    run_to_end(follow_pages(spark, ask, root))
    # Without the last commit, Spark runs the last micro-batch again.
    commits = [c for c in os.listdir(f"{root}/checkpoint/commits") if c.isdigit()]
    for name in (max(commits, key=int), f".{max(commits, key=int)}.crc"):
        if os.path.exists(f"{root}/checkpoint/commits/{name}"):
            os.remove(f"{root}/checkpoint/commits/{name}")
    run_to_end(follow_pages(spark, ask, root))
    assert asked == [("short", 0), ("short", 3)]
    assert delivered_pages(spark, root).count() == 2


def test_followed_log_matches_its_replay(spark, odd_dir):
    pages = runs.api_pages(spark, odd_dir)
    found = {r.extract_id: r.n for r in runs.follow_api_pages(spark, odd_dir).groupBy("extract_id").agg(F.sum("records").alias("n")).collect()}
    for row in paging.extraction_status(pages).where("succeeded").collect():
        assert found[row.extract_id] == row.records


def test_logged_answers_keep_requests_without_answer(spark, odd_dir):
    answers = logged_answers(runs.api_pages(spark, odd_dir))
    assert answers(spark.createDataFrame([("none", 0)], "extract_id string, page_offset long")).collect()[0].records is None


def test_logged_answers_read_only_the_offsets_asked_for(spark, odd_dir, capsys):
    answers = logged_answers(runs.api_pages(spark, odd_dir))
    answers(spark.createDataFrame([("a", 0), ("b", 100)], "extract_id string, page_offset long")).explain("formatted")
    assert re.search(r"PushedFilters: .*In\(page_offset, \[(0,100|100,0)\]\)", capsys.readouterr().out)
