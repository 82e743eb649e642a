"""Extraction jobs over the API request log: replay, status, monthly backfill into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators import paging
from fareline.schemas import RAW_FIELDS
from fareline.session import stage
from fareline.sources.raw_batches import batch_id_column

LINEAGE_FIELDS = [
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("extract_id", T.StringType(), True),
    T.StructField("record_no", T.LongType(), True),
]


class ExtractionFailed(RuntimeError):
    """Some windows of a live fetch delivered nothing."""


def backfill_records(pages: DataFrame, first_month=None, last_month=None) -> DataFrame:
    """For each month window in [first_month, last_month], the records of its latest successful extraction.

    Months without a successful extraction give no rows. Bounds are dates
    (or text yyyy-MM-dd); None means no bound.
    """
    scoped = pages
    if first_month is not None:
        scoped = scoped.filter(F.col("window_start") >= F.to_timestamp(F.lit(str(first_month))))
    if last_month is not None:
        scoped = scoped.filter(F.col("window_start") <= F.to_timestamp(F.lit(str(last_month))))
    read = paging.read_pages(scoped)
    status = paging.extraction_status(scoped, read)
    chosen = paging.latest_successful_per_window(status)
    landed = status.select("extract_id", F.col("last_requested_at").alias("landed_at"))
    records = paging.extraction_records(scoped, read).join(chosen.select("extract_id"), "extract_id", "left_semi")
    return records.join(landed, "extract_id").select(
        "window_start", "extract_id", "record_no", *RAW_FIELDS, "landed_at"
    )


def month_batch(pages: DataFrame) -> tuple[str, DataFrame]:
    """The latest successful extraction of one month's requests, and its records with their landing time."""
    read = paging.read_pages(pages)
    status = stage(paging.extraction_status(pages, read), "month-status")
    chosen = status.where("succeeded").orderBy(F.desc("last_requested_at"), F.desc("extract_id")).first()
    if chosen is None:
        tried = ", ".join(r["extract_id"] for r in status.orderBy("extract_id").collect())
        raise ExtractionFailed(f"no extraction of the month succeeded: {tried}")
    records = paging.extraction_records(pages, read).where(F.col("extract_id") == chosen["extract_id"])
    landed_at = F.lit(chosen["last_requested_at"]).cast("timestamp").alias("landed_at")
    return chosen["extract_id"], records.select("window_start", "extract_id", "record_no", *RAW_FIELDS, landed_at)


def land_backfill(records: DataFrame, root: str) -> None:
    """Write one raw batch per month window, named from the window; rewriting a month replaces only its batch."""
    out = records.withColumn("batch_id", batch_id_column("window_start"))
    (
        out.hint("rebalance", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .partitionBy("batch_id")
        .json(root)
    )


def read_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Landed backfill batches with their lineage fields."""
    schema = T.StructType(
        LINEAGE_FIELDS
        + [T.StructField(f, T.StringType(), True) for f in RAW_FIELDS]
        + [T.StructField("landed_at", T.TimestampType(), True), T.StructField("batch_id", T.StringType(), True)]
    )
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(root)


def monthly_backfill(spark: SparkSession, pages: DataFrame, root: str, first_month=None, last_month=None) -> DataFrame:
    """Land every month in range as one bronze batch and return what was landed for those months."""
    records = backfill_records(pages, first_month, last_month)
    land_backfill(records, root)
    back = read_backfill(spark, root)
    months = records.select("window_start").distinct()
    return back.join(months, "window_start", "left_semi").select("window_start", "extract_id", "record_no", *RAW_FIELDS)


def fetch_and_land(spark: SparkSession, url: str, windows, run_id: str, root: str, **options) -> DataFrame:
    """Fetch each window from a live paged API in parallel and land one raw batch per window.

    The request log is written next to the batches (it is the only copy of
    what the API answered), the stop and cap rules are applied to it, and the
    records of every successful window are landed. Then any window that failed
    raises :class:`ExtractionFailed`, so that a month cannot go missing unnoticed.
    Returns the landed records of this run.
    """
    from fareline.sources.paged_api import fetch_request_log

    log_path = f"{root.rstrip('/')}/_requests/{run_id}"
    fetch_request_log(spark, url, windows, run_id, **options).write.mode("overwrite").parquet(log_path)
    log = spark.read.parquet(log_path)
    read = paging.read_pages(log)
    status = paging.extraction_status(log, read)
    landed_at = status.select("extract_id", F.col("last_requested_at").alias("landed_at"))
    records = paging.extraction_records(log, read).join(landed_at, "extract_id")
    batches = f"{root.rstrip('/')}/batches"
    land_backfill(records.select("window_start", "extract_id", "record_no", *RAW_FIELDS, "landed_at"), batches)
    failed = sorted(r["extract_id"] for r in status.where("not succeeded").select("extract_id").collect())
    if failed:
        raise ExtractionFailed(f"{len(failed)} of {len(windows)} windows failed: {', '.join(failed)}")
    runs = records.select("extract_id").distinct()
    return read_backfill(spark, batches).join(runs, "extract_id", "left_semi").select(
        "window_start", "extract_id", "record_no", *RAW_FIELDS
    )
