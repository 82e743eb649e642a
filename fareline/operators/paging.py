"""Replaying offset-paged API extractions from their request log.

An extraction pulls one month window a page at a time: offset 0, then
offset + page_limit, and so on. It stops after an empty page, after a page
shorter than the limit, or once it holds ``max_rows`` records (records past
the cap are cut). A page's answer is its successful (HTTP 200) request with
the latest ``requested_at`` (then the highest request_id). An extraction
fails when a page it needs has no such answer or the answer is not a JSON
array of objects.

The replay works per page. Which request answers a page is decided from narrow
rows; only the answers' bodies are parsed, once, and staged as records
(:func:`read_pages`). Where each extraction's reading ends follows from the sizes
of its pages, and the records that count are joined back to that.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.parse import parse_timestamp
from fareline.schemas import RAW_FIELDS
from fareline.session import stage

log = logging.getLogger(__name__)

RECORDS_TYPE = T.ArrayType(T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS]))


def parse_page(body) -> Column:
    """The records of a page body, or null when it is not a JSON array of objects.

    Keys other than the 19 trip fields are dropped; absent keys give nulls.
    White space may surround the array, any other text may not.
    """
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(b, RECORDS_TYPE)
    # With one more element behind it, the body makes an array of two only if it is one whole value.
    is_array = b.rlike(r"\A[ \t\r\n]*\[") & (F.json_array_length(F.concat(F.lit("["), b, F.lit(",0]"))) == 2)
    all_objects = ~F.exists(parsed, lambda r: r.isNull())
    return F.when(is_array & parsed.isNotNull() & all_objects, parsed)


def payload_rows(pages: DataFrame) -> DataFrame:
    """One row per object of every successful page body: request_id, position and the 19 raw fields.

    Bodies that are not JSON arrays of objects give no rows; their number is logged.
    """
    ok = pages.where("http_status = 200").select("request_id", parse_page("body").alias("records"))
    parsed = stage(ok, "payloads")
    malformed = parsed.where("records is null").count()
    if malformed:
        log.warning("%d page bodies are not JSON arrays of objects", malformed)
    rows = parsed.select("request_id", F.posexplode("records").alias("position", "record"))
    return rows.select("request_id", "position", *(F.col(f"record.{f}").alias(f) for f in RAW_FIELDS))


def malformed_bodies(pages: DataFrame) -> DataFrame:
    """One row: the number of successful requests whose body is not a JSON array of objects."""
    ok = pages.filter(F.col("http_status") == 200)
    return ok.agg(F.count_if(parse_page("body").isNull()).alias("malformed_bodies"))


def latest_answers(pages: DataFrame) -> DataFrame:
    """One row per page an extraction requested: ``answer_id`` is the request whose answer counts, null if none came."""
    answer = F.max(F.when(F.col("http_status") == 200, F.struct("requested_at", "request_id")))
    return pages.groupBy("extract_id", "page_offset").agg(
        F.max("window_start").alias("window_start"),
        F.max("max_rows").alias("max_rows"),
        F.min("page_limit").alias("page_limit"),
        answer["request_id"].alias("answer_id"),
    )


def read_pages(pages: DataFrame) -> DataFrame:
    """The pages of :func:`latest_answers` with their ``records`` and how many these are (``size``), staged.

    Both are null for a page without an answer, or with one that is not a JSON array of objects.
    """
    answers = latest_answers(pages)
    bodies = pages.select(F.col("request_id").alias("answer_id"), parse_page("body").alias("records"))
    parsed = answers.where("answer_id is not null").join(bodies, "answer_id")
    missing = answers.where("answer_id is null").withColumn("records", F.lit(None).cast(RECORDS_TYPE))
    return stage(parsed.unionByName(missing).withColumn("size", F.when(F.col("records").isNotNull(), F.size("records"))), "read-pages")


def extraction_pages(read: DataFrame) -> DataFrame:
    """Per page of :func:`read_pages`: whether the replay reads it, and which of its records count.

    Reading goes on past a page that is full (it may hold more than the limit)
    and leaves the cap unreached. So a page is read if all before it, from
    offset 0, are there and go on; the extraction succeeds if one of these ends
    it. Pages at offsets that are not multiples of the limit are never needed.
    An extraction's pages are put in order without their records.

    Columns: extract_id, window_start, page_offset, used, record_base (records
    held before the page), take (records kept from it), succeeded.
    """
    own = Window.partitionBy("extract_id")
    before = own.orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    limits = {"page_limit": F.min("page_limit").over(own), "max_rows": F.max("max_rows").over(own), "window_start": F.max("window_start").over(own)}
    sized = read.select("extract_id", "window_start", "max_rows", "page_limit", "page_offset", "size").withColumns(limits)
    held = F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = sized.where("page_offset % page_limit = 0").withColumns({"record_base": held, "page_no": F.row_number().over(own.orderBy("page_offset")) - 1})
    full = (F.col("size") >= F.col("page_limit")) & (F.col("max_rows").isNull() | (F.col("record_base") + F.col("size") < F.col("max_rows")))
    in_line = F.col("page_offset") == F.col("page_no") * F.col("page_limit")
    steps = placed.withColumn("goes_on", in_line & F.coalesce(full, F.lit(False)))
    used = in_line & F.col("size").isNotNull() & F.coalesce(F.min("goes_on").over(before), F.lit(True))
    steps = steps.withColumn("used", used).withColumn("succeeded", F.max(F.col("used") & ~F.col("goes_on")).over(own))
    room = F.coalesce(F.col("max_rows") - F.col("record_base"), F.col("size"))
    take = F.when(F.col("succeeded") & F.col("used"), F.greatest(F.lit(0), F.least("size", room))).otherwise(0)
    return steps.select("extract_id", "window_start", "page_offset", "used", "record_base", take.cast("long").alias("take"), "succeeded")


def extraction_records(pages: DataFrame, read: DataFrame | None = None) -> DataFrame:
    """The records each successful extraction delivered: extract_id, window_start, record_no and the 19 raw fields.

    ``read`` is the result of :func:`read_pages` where the caller has it already.
    """
    read = read_pages(pages) if read is None else read
    plan = extraction_pages(read).where("take > 0").select("extract_id", "page_offset", "window_start", "record_base", "take")
    taken = read.select("extract_id", "page_offset", "records").join(plan, ["extract_id", "page_offset"])
    rows = taken.select("extract_id", "window_start", "record_base", F.posexplode(F.slice("records", F.lit(1), F.col("take").cast("int"))).alias("place", "record"))
    return rows.select("extract_id", "window_start", (F.col("record_base") + F.col("place")).alias("record_no"), *(F.col(f"record.{f}").alias(f) for f in RAW_FIELDS))


def extraction_status(pages: DataFrame, read: DataFrame | None = None) -> DataFrame:
    """Per extraction: window_start, requests, failed_requests, pages_used, records, succeeded.

    ``read`` is the result of :func:`read_pages` where the caller has it already.
    """
    requests = pages.groupBy("extract_id").agg(
        F.first("window_start").alias("window_start"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http_status") != 200).alias("failed_requests"),
        F.max("requested_at").alias("last_requested_at"),
    )
    outcome = extraction_pages(read_pages(pages) if read is None else read).groupBy("extract_id").agg(
        F.count_if("used").alias("pages_used"), F.sum("take").alias("records"), F.max("succeeded").alias("succeeded")
    )
    return requests.join(outcome, "extract_id", "left").select(
        "extract_id",
        "window_start",
        "requests",
        "failed_requests",
        F.coalesce("pages_used", F.lit(0)).alias("pages_used"),
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("succeeded", F.lit(False)).alias("succeeded"),
        "last_requested_at",
    )


def page_retry_report(pages: DataFrame) -> DataFrame:
    """Per (window_start, http_status): requests, distinct extractions and distinct pages."""
    return pages.groupBy("window_start", "http_status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("extract_id").alias("extractions"),
        F.count_distinct("extract_id", "page_offset").alias("pages"),
    )


def latest_successful_per_window(status: DataFrame) -> DataFrame:
    """For each window_start, the successful extraction whose last request is latest (then highest extract_id)."""
    ok = status.filter(F.col("succeeded"))
    best = ok.groupBy("window_start").agg(F.max(F.struct("last_requested_at", "extract_id")).alias("_b"))
    return best.select("window_start", F.col("_b.extract_id").alias("extract_id"))


def extraction_overlap(records: DataFrame) -> DataFrame:
    """Per window: successful extractions, records, distinct records on the 19 fields, repeated records."""
    per_record = records.groupBy("window_start", *RAW_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    per_window = per_record.groupBy("window_start").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).alias("distinct_records")
    )
    runs = records.groupBy("window_start").agg(F.count_distinct("extract_id").alias("extractions"))
    return runs.join(per_window, "window_start").select(
        "window_start",
        "extractions",
        "records",
        "distinct_records",
        (F.col("records") - F.col("distinct_records")).alias("repeated_records"),
    )


def page_timeline(pages: DataFrame) -> DataFrame:
    """Every request with its place in its extraction and the seconds since the one before, of any page and of the same page.

    Requests are ordered by time, then by id. A page's first request is ``first``;
    a later one is a ``retry`` if the page's previous request failed, else a
    ``refetch``. Bodies are not read.
    """
    order = ["requested_at", "request_id"]
    extraction = Window.partitionBy("extract_id").orderBy(*order)
    page = Window.partitionBy("extract_id", "page_offset").orderBy(*order)
    previous = F.lag("http_status").over(page)

    at = F.col("requested_at").cast("timestamp")

    def seconds_since(requests: Window) -> Column:
        return (F.unix_micros(at) - F.unix_micros(F.lag(at).over(requests))) / 1_000_000

    return pages.select(
        "extract_id",
        F.row_number().over(extraction).alias("request_no"),
        "request_id",
        "page_offset",
        "http_status",
        at.alias("requested_at"),
        F.when(F.row_number().over(page) == 1, "first").when(previous == 200, "refetch").otherwise("retry").alias("kind"),
        previous.alias("previous_status"),
        seconds_since(extraction).alias("gap_sec"),
        seconds_since(page).alias("page_wait_sec"),
    )


def month_coverage(pages: DataFrame) -> DataFrame:
    """Which part of its month each successful extraction covers, and how many of the week's 168 hours it says nothing about.

    Pages come in pickup order, so an extraction that its cap cut off covers the
    month up to its latest pickup. Only pickups inside the month count. The
    hours seen are set as bits of one bitmap per extraction, which partial
    results merge.
    """
    bounds = (F.max(c).cast("timestamp").alias(c) for c in ("window_start", "window_end"))
    windows = pages.groupBy("extract_id").agg(*bounds, F.max("max_rows").alias("max_rows"))
    read = read_pages(pages)
    delivered = extraction_status(pages, read).where("succeeded").select("extract_id", "records")
    pickups = extraction_records(pages, read).select("extract_id", parse_timestamp("tpep_pickup_datetime").alias("pickup"))
    placed = pickups.join(windows, "extract_id").where("pickup >= window_start and pickup < window_end")
    slot = F.weekday("pickup") * 24 + F.hour("pickup")
    seen = placed.groupBy("extract_id").agg(F.max("pickup").alias("latest"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1))).alias("slots"))
    capped = F.coalesce(F.col("records") >= F.col("max_rows"), F.lit(False))
    until = F.when(~F.col("capped"), F.col("window_end")).otherwise(F.coalesce("latest", "window_start"))
    start, end, covered = (F.unix_micros(c) for c in ("window_start", "window_end", "covered_until"))
    joined = delivered.join(windows, "extract_id").join(seen, "extract_id", "left").withColumn("capped", capped).withColumn("covered_until", until)
    return joined.select(
        "extract_id",
        "window_start",
        "records",
        "capped",
        "covered_until",
        F.when(end > start, F.round(100 * (covered - start) / (end - start), 1)).alias("covered_pct"),
        (168 - F.coalesce("slots", F.lit(0))).cast("int").alias("slots_missing"),
    )


def field_changes(pages: DataFrame) -> DataFrame:
    """Per month window and field, how many delivered records hold the field, and whether it appeared or vanished.

    Fields are the 19 expected ones and every other key of the records, as
    written. A key with a null value is held; one that a record repeats counts
    once. Columns: window_start, field, expected, records, present, change.
    """
    plan = extraction_pages(read_pages(pages)).where("take > 0").select("extract_id", "page_offset", "window_start", F.col("take").cast("int").alias("take"))
    answers = plan.join(latest_answers(pages).select("extract_id", "page_offset", "answer_id"), ["extract_id", "page_offset"])
    bodies = answers.join(pages.select(F.col("request_id").alias("answer_id"), "body"), "answer_id")
    keys = F.transform(F.from_json("body", "array<string>"), lambda record: F.array_distinct(F.json_object_keys(record)))
    held = bodies.select("window_start", F.explode(F.slice(keys, F.lit(1), "take")).alias("keys")).select("window_start", F.explode("keys").alias("field"))
    present = held.groupBy("field", "window_start").agg(F.count("*").alias("present"))
    # One entry for each window there is: a few a year.
    windows = stage(plan.groupBy("window_start").agg(F.sum("take").alias("records")), "windows")
    every = windows.agg(F.collect_list(F.struct("window_start", "records"))).scalar()
    expected = pages.sparkSession.createDataFrame([(f,) for f in RAW_FIELDS], "field string")
    fields = expected.union(present.select("field")).distinct()
    grid = fields.select("field", F.inline(every)).join(present, ["field", "window_start"], "left").fillna(0, "present")
    before = F.lag("present").over(Window.partitionBy("field").orderBy("window_start"))
    change = F.when((before == 0) & (F.col("present") > 0), "appeared").when((before > 0) & (F.col("present") == 0), "vanished").otherwise("none")
    return grid.select("window_start", "field", F.col("field").isin(RAW_FIELDS).alias("expected"), "records", "present", change.alias("change"))
