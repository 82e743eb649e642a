"""The monthly run: from the API's request log to checked and published tables, month by month."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.plans import extraction
from fareline.plans.refine import ALL_TABLES, refine
from fareline.schemas import BATCH_COLUMNS, RAW_FIELDS
from fareline.session import pin_utc

log = logging.getLogger(__name__)

VERDICT = (
    "window_start timestamp, outcome string, extract_id string, landed_rows bigint, "
    + ", ".join(f"{table} bigint" for table in ALL_TABLES)
    + ", failed_checks string"
)


def run_month(spark: SparkSession, pages: DataFrame, zone_text: DataFrame, root: str, database: str, month: dt.datetime) -> tuple:
    """Land the month's batch, refine all batches landed so far and publish the five tables; returns the verdict row.

    Raises :class:`fareline.plans.extraction.ExtractionFailed` when no extraction
    of the month succeeded; then nothing is landed or refined. A repeated run
    replaces the month's batch and rebuilds the same tables.
    """
    bronze = f"{root}/bronze"
    extract_id, records = extraction.month_batch(pages.where(F.col("window_start") == F.lit(month)))
    extraction.land_backfill(records, bronze)
    landed = extraction.read_backfill(spark, bronze)
    rows = landed.where(F.col("window_start") == F.lit(month)).count()
    report = refine(spark, landed.select(*RAW_FIELDS, *BATCH_COLUMNS), zone_text, f"{root}/tables", database=database, enforce_gate=False, gate_blocks=False)
    outcome = "passed" if report.passed else "checks_failed"
    return month, outcome, extract_id, rows, *(report.counts[table] for table in ALL_TABLES), ",".join(report.failed_checks)


def monthly_run(spark: SparkSession, pages: DataFrame, zone_text: DataFrame, root: str, database: str, months: list[dt.datetime] | None = None) -> DataFrame:
    """Run every month of the request log in order and return all verdicts, one row per month.

    A month whose extraction failed is reported, leaves every table as it was,
    and does not keep later months from running. Each verdict is written when its
    month is done. ``months`` are those to run, by default the ones without a
    verdict, so a run that was stopped goes on where it stopped.
    """
    pin_utc(spark)
    root = root.rstrip("/")
    verdicts = f"{root}/verdicts"
    spark.createDataFrame([], VERDICT).write.mode("append").parquet(verdicts)

    def recorded() -> DataFrame:
        return spark.read.schema(VERDICT).option("recursiveFileLookup", True).parquet(verdicts)

    logged = sorted(r[0] for r in pages.select("window_start").distinct().collect())
    done = {r["window_start"]: tuple(r) for r in recorded().collect()}
    for month in logged:
        if month in done if months is None else month not in months:
            continue
        try:
            verdict = run_month(spark, pages, zone_text, root, database, month)
        except extraction.ExtractionFailed as failure:
            log.error("%s", failure)
            before = [done[m] for m in sorted(done) if m < month]
            counts = before[-1][4:-1] if before else (0,) * len(ALL_TABLES)
            verdict = (month, "extraction_failed", None, 0, *counts, None)
        done[month] = verdict
        spark.createDataFrame([verdict], VERDICT).coalesce(1).write.mode("overwrite").parquet(f"{verdicts}/{month:%Y%m%d%H%M%S}")
    return recorded()
