"""Page responses ingested as a stream: ids stay text, and an extraction that fails later disappears."""

import datetime as dt
import json

from fareline.streaming import page_stream


def requests(spark, root, *answers):
    start, end = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    rows = [(n, name, start, end, None, 0, 10, 1, end + dt.timedelta(minutes=n), 200, body) for n, name, body in answers]
    spark.createDataFrame(rows, page_stream.API_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(root)


def test_refetched_page_can_fail_an_extraction(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    # Trip records made up for the test.
    body = json.dumps([{"vendorid": "1"}, {"vendorid": "2"}])
    requests(spark, source, (1, "0123", body), (2, "0456", body))
    page_stream.start_page_ingest(spark, source, out, checkpoint).awaitTermination()
    assert sorted(r["extract_id"] for r in page_stream.landed_records(spark, out).collect()) == ["0123"] * 2 + ["0456"] * 2

    requests(spark, source, (3, "0456", body[:-5]))  # the same page again, cut off on purpose
    page_stream.start_page_ingest(spark, source, out, checkpoint).awaitTermination()
    assert [r["extract_id"] for r in page_stream.landed_records(spark, out).collect()] == ["0123"] * 2
    assert {r["extract_id"]: r["succeeded"] for r in page_stream.extraction_report(spark, out).collect()} == {"0123": True, "0456": False}
