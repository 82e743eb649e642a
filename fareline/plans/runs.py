"""Jobs run against a folder of input tables (``raw_trips``, ``zone_lookup``, ``api_pages`` as Parquet).

Each function takes a SparkSession and the folder, reads the whole input
tables and returns the job's result as a DataFrame. Jobs that publish tables
write them under a fresh folder inside the shared folder (``spark.checkpoint.dir``)
and return what a reader of the published tables sees.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import trips
from fareline.operators.quality import dq_scorecard as _dq_scorecard
from fareline.operators.quality import quality_gate as _quality_gate
from fareline.operators.quality import run_counts as _run_counts
from fareline.operators.quality import table_checks as _table_checks
from fareline.operators import lineage, paging, sampling
from fareline.operators.conform import month_window as conform_month_window
from fareline.operators.conform import type_trips
from fareline.plans import (
    batch_reports,
    catalog,
    extraction,
    forecast,
    gold,
    incremental,
    models,
    monthly,
    published,
    reports,
    restatements,
    silver,
)
from fareline.plans.refine import refine, report_frame
from fareline.schemas import RAW_FIELDS, TAGGED_COLUMNS, TYPED_COLUMNS
from fareline.session import new_work_dir, pin_utc, stage
from fareline.sources import raw_batches
from fareline.sources.tables import read_table, write_partitioned
from fareline.sources.zones import scan_zone_lookup as _scan_zone_lookup
from fareline.sources.zones import zone_lookup_problems
from fareline.streaming import follow_pages

log = logging.getLogger(__name__)


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "raw_trips", spread=True)


def zones(spark: SparkSession, tables_dir: str):
    """Validated zone dimension and its counted size."""
    return _scan_zone_lookup(read_table(spark, tables_dir, "zone_lookup"))


def tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.tagged_trips(raw_trips(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with zone names, computed from the raw tables (not read from a published table)."""
    dim, n = zones(spark, tables_dir)
    return silver.clean_table(tagged(spark, tables_dir), dim, n)


# Silver steps -------------------------------------------------------------


def typed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.typed_trips(raw_trips(spark, tables_dir))


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.deduped_trips(raw_trips(spark, tables_dir))


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.featured_trips(raw_trips(spark, tables_dir))


def tag_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged(spark, tables_dir).select(*TAGGED_COLUMNS)


def scan_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim, _ = zones(spark, tables_dir)
    return dim


def zone_lookup_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_lookup_problems(read_table(spark, tables_dir, "zone_lookup"))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build clean trips, write them by pickup date and return the stored table."""
    path = new_work_dir(spark, "clean_trips")
    rows = clean(spark, tables_dir)
    write_partitioned(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def quarantine_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build quarantined trips, write them by pickup date, register them, and return the stored table."""
    path = new_work_dir(spark, "quarantine_trips")
    rows = silver.quarantine_table(tagged(spark, tables_dir))
    write_partitioned(rows, path)
    name = catalog.register_external(spark, "fareline_scratch", "quarantine_trips", path, "pickup_date", rows.schema)
    return spark.table(name)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_counts(tagged(spark, tables_dir))


# Gold --------------------------------------------------------------------


def zone_hour_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.zone_hour_earnings(clean(spark, tables_dir))


def tipping_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.tipping_behavior(clean(spark, tables_dir))


def tipping_median_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.tipping_behavior(clean(spark, tables_dir), exact_median=True)


def dq_scorecard(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    return _dq_scorecard(tagged(spark, tables_dir), run_date)


def table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table_checks(clean(spark, tables_dir), trips.TABLE_CHECKS)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate row over clean trips. Use ``fareline.operators.quality.enforce_gate`` to turn a failure into an error."""
    return _quality_gate(clean(spark, tables_dir), trips.TABLE_CHECKS)


def monthly_zone_hour_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean(spark, tables_dir).withColumn("month", F.trunc("pickup_date", "month"))
    return gold.zone_hour_earnings(c, by=["month"])


def slot_leaders(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    return zone_hour_earnings(spark, tables_dir).filter(F.col("rank_in_slot") <= top)


# The whole run -----------------------------------------------------------


def refine_trips(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Run the refinement into a fresh folder; returns built row counts per table and failed checks as 'gate'.

    The gate is enforced: when a check fails nothing is published, and the
    returned rows report what was built and how many checks failed.
    """
    out = new_work_dir(spark, "refine")
    report = refine(
        spark,
        raw_trips(spark, tables_dir),
        read_table(spark, tables_dir, "zone_lookup"),
        out,
        run_date=run_date,
        database="fareline_scratch",
        enforce_gate=False,
    )
    return report_frame(spark, report)


# Reports over clean and tagged trips -------------------------------------


def od_zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.od_zone_flows(clean(spark, tables_dir))


def borough_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_daily_summary(clean(spark, tables_dir))


def weekday_hour_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_hour_volume(clean(spark, tables_dir))


def airport_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_trip_summary(clean(spark, tables_dir))


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_mix(clean(spark, tables_dir))


def vendor_reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vendor_reject_rates(tagged(spark, tables_dir))


def reject_reason_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reject_reason_pairs(silver.quarantine_table(tagged(spark, tables_dir)))


def quarantine_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarantine_by_date(silver.quarantine_table(tagged(spark, tables_dir)))


def monthly_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_table_checks(clean(spark, tables_dir))


def unmatched_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim, n = zones(spark, tables_dir)
    return reports.unmatched_zone_ids(silver.clean_table(tagged(spark, tables_dir), dim, n), dim)


def top_revenue_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_revenue_zones(clean(spark, tables_dir))


def fare_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fare_quantiles_approx(clean(spark, tables_dir))


def distinct_routes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_routes_approx(clean(spark, tables_dir))


def speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.speed_profile(clean(spark, tables_dir))


def zone_pair_duration_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_pair_duration_spread(clean(spark, tables_dir))


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trips_under_way(clean(spark, tables_dir))


def zone_chain_earnings(spark: SparkSession, tables_dir: str, follow_on: float = 0.9) -> DataFrame:
    return reports.zone_chain_earnings(clean(spark, tables_dir), follow_on)


def zone_travel_times(spark: SparkSession, tables_dir: str, min_trips: int = 20) -> DataFrame:
    return reports.zone_travel_times(clean(spark, tables_dir), min_trips)


def shareable_trips(spark: SparkSession, tables_dir: str, max_gap_min: float = 5) -> DataFrame:
    return reports.shareable_trips(clean(spark, tables_dir), max_gap_min)


def refunded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refunded_trips(tagged(spark, tables_dir))


# Raw batches -------------------------------------------------------------


def month_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restatements.month_restatements(raw_trips(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_reports.late_arrivals(raw_trips(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_reports.duplicate_report(raw_trips(spark, tables_dir))


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_reports.field_profile(raw_trips(spark, tables_dir))


def batch_reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_reports.batch_reject_rates(raw_trips(spark, tables_dir), trips.ROW_RULES)


def assign_trip_ids(spark: SparkSession, tables_dir: str, verify: bool = True) -> DataFrame:
    """Stable trip ids with the first batch of each trip; raises if two keys share an id."""
    typed = type_trips(raw_trips(spark, tables_dir), keep=["batch_id", "landed_at"])
    ids = lineage.assign_trip_ids(typed)
    if verify:
        ids = stage(ids, "trip-ids")
        lineage.verify_unique_ids(ids)
    return ids


def record_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every landed record; raises if two trips share an id."""
    typed = type_trips(raw_trips(spark, tables_dir), keep=["batch_id", "landed_at"])
    found = stage(lineage.record_outcomes(typed), "lineage")
    lineage.verify_unique_ids(found.where("outcome in ('clean', 'quarantined')"))
    return found


def month_window(spark: SparkSession, tables_dir: str, month: str = "2023-02-01") -> DataFrame:
    return conform_month_window(silver.typed_trips(raw_trips(spark, tables_dir)), month)


def earliest_n(spark: SparkSession, tables_dir: str, n: int = 200_000) -> DataFrame:
    """First ``n`` trips of each pickup month; ties broken by the raw text fields in their API order."""
    raw = raw_trips(spark, tables_dir)
    text = {f: f"_text_{i}" for i, f in enumerate(RAW_FIELDS)}
    with_text = raw.select(*RAW_FIELDS, *[F.col(f).alias(t) for f, t in text.items()])
    typed = type_trips(with_text, keep=list(text.values()))
    return sampling.earliest_n_by_month(typed, n, list(text.values()), TYPED_COLUMNS)


# API request log ---------------------------------------------------------


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "api_pages")


def json_payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paging.payload_rows(api_pages(spark, tables_dir))


def extract_month_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paging.extraction_records(api_pages(spark, tables_dir))


def extraction_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paging.extraction_status(api_pages(spark, tables_dir)).drop("last_requested_at")


def extraction_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paging.extraction_overlap(paging.extraction_records(api_pages(spark, tables_dir)))


def page_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paging.page_retry_report(api_pages(spark, tables_dir))


def extraction_page_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paging.page_timeline(api_pages(spark, tables_dir))


def month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paging.month_coverage(api_pages(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paging.field_changes(api_pages(spark, tables_dir))


def follow_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every extraction page by page as a stream, the request log answering for the API; records per page.

    Extractions that fail are logged with the page that had no valid answer.
    """
    pages = api_pages(spark, tables_dir)
    root = new_work_dir(spark, "followed")
    shape = {"window_start": "max", "window_end": "max", "page_limit": "min", "max_rows": "max"}
    announced = pages.groupBy("extract_id").agg(*(getattr(F, how)(c).alias(c) for c, how in shape.items()))
    follow_pages.announce(announced, root)
    query = follow_pages.follow_pages(spark, follow_pages.logged_answers(pages), root)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    failed = follow_pages.failed_pages(spark, root)
    if count := failed.count():
        log.warning("%d extractions failed, such as %s", count, [(r.extract_id, r.page_offset) for r in failed.limit(5).collect()])
    return follow_pages.delivered_pages(spark, root)


def monthly_run(spark: SparkSession, tables_dir: str, database: str = "fareline_monthly") -> DataFrame:
    """Every month of the request log from landing to checked tables, in a fresh folder; one verdict per month."""
    return monthly.monthly_run(spark, api_pages(spark, tables_dir), read_table(spark, tables_dir, "zone_lookup"), new_work_dir(spark, "monthly"), database)


def monthly_backfill(spark: SparkSession, tables_dir: str, first_month=None, last_month=None) -> DataFrame:
    root = new_work_dir(spark, "bronze")
    return extraction.monthly_backfill(spark, api_pages(spark, tables_dir), root, first_month, last_month)


# Landed raw batches ------------------------------------------------------


def land_raw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every raw batch as its own JSON-lines folder; report landed_at and rows per batch as read back."""
    root = new_work_dir(spark, "landing")
    raw_batches.land_batches(raw_trips(spark, tables_dir), root)
    return raw_batches.batch_summary(raw_batches.scan_batches(spark, root))


def scan_raw_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw batches, then read them all back as one table under the fixed schema."""
    root = new_work_dir(spark, "landing")
    raw_batches.land_batches(raw_trips(spark, tables_dir), root)
    return raw_batches.scan_batches(spark, root)


# Published tables --------------------------------------------------------


def _published(spark: SparkSession, tables_dir: str, database: str) -> None:
    out = new_work_dir(spark, "published")
    published.publish(
        spark, raw_trips(spark, tables_dir), read_table(spark, tables_dir, "zone_lookup"), out, database
    )


def register_tables(spark: SparkSession, tables_dir: str, database: str = published.DEFAULT_DATABASE) -> DataFrame:
    _published(spark, tables_dir, database)
    return published.visible_tables(spark, database)


def recover_partitions(spark: SparkSession, tables_dir: str, database: str = published.DEFAULT_DATABASE) -> DataFrame:
    _published(spark, tables_dir, database)
    return published.rows_per_date(spark, database)


def preview_rows(spark: SparkSession, tables_dir: str, database: str = published.DEFAULT_DATABASE) -> DataFrame:
    _published(spark, tables_dir, database)
    return published.preview(spark, database)


def sql_over_tables(spark: SparkSession, tables_dir: str, database: str = published.DEFAULT_DATABASE) -> DataFrame:
    _published(spark, tables_dir, database)
    return catalog.run_sql(spark, published.borough_revenue_sql(database))


def incremental_refresh(spark: SparkSession, tables_dir: str, database: str = "fareline_incremental") -> DataFrame:
    """Fold the raw batches one run per batch into fresh tables; return stored rows per (table, pickup_date)."""
    out = new_work_dir(spark, "incremental")
    incremental.refresh(
        spark, raw_trips(spark, tables_dir), read_table(spark, tables_dir, "zone_lookup"), out, database
    )
    return incremental.stored_rows_per_date(spark, out)


def gate_history(spark: SparkSession, tables_dir: str, database: str = "fareline_history") -> DataFrame:
    """Fold the raw batches one run per batch into fresh tables; return what each run's table checks found."""
    out = new_work_dir(spark, "history")
    incremental.refresh(spark, raw_trips(spark, tables_dir), read_table(spark, tables_dir, "zone_lookup"), out, database)
    return incremental.gate_history(spark, out)


# Models ------------------------------------------------------------------


def tip_pct_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.tip_pct_model(clean(spark, tables_dir))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.zone_demand_forecast(clean(spark, tables_dir))


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.trip_duration_model(clean(spark, tables_dir))


# Single operators over the whole tables ------------------------------------
# Each runs one building block of the refinement on its own, for inspection
# and for checking that block in isolation.


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records conformed to exactly the 19 expected fields (missing ones added as null text)."""
    from fareline.operators.conform import conform_columns as conform

    return conform(raw_trips(spark, tables_dir), RAW_FIELDS)


def cast_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six id and count fields typed as integers (through double, truncated)."""
    from fareline.schemas import INT_FIELDS

    return silver.typed_trips(raw_trips(spark, tables_dir)).select(*INT_FIELDS)


def cast_doubles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and the nine money fields typed as doubles."""
    from fareline.schemas import DOUBLE_FIELDS

    return silver.typed_trips(raw_trips(spark, tables_dir)).select(*DOUBLE_FIELDS)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff parsed as UTC timestamps; the flag passes through."""
    return silver.typed_trips(raw_trips(spark, tables_dir)).select("pickup_ts", "dropoff_ts", "store_and_fwd_flag")


def _features(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    from fareline.schemas import DEDUPE_KEY

    return silver.featured_trips(raw_trips(spark, tables_dir)).select(*DEDUPE_KEY, *cols)


def trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir, "duration_min")


def trip_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir, "duration_min", "avg_mph")


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir, "pickup_date", "pickup_hour", "day_of_week")


def distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir, "distance_band")


def tip_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir, "tip_amount", "fare_amount", "tip_pct")


def airport_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir, "ratecodeid", "airport_fee", "is_airport_trip")


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged trips with no rule broken (before zone names are added)."""
    from fareline.operators.quality import clean_rows as keep_clean

    return keep_clean(tagged(spark, tables_dir)).select(*TAGGED_COLUMNS)


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged trips with at least one rule broken."""
    from fareline.operators.quality import quarantine_rows as keep_rejected

    return keep_rejected(tagged(spark, tables_dir)).select(*TAGGED_COLUMNS)


def pickup_zone_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with the pickup zone's borough and name (left join; unmatched keep nulls)."""
    from fareline.operators.enrich import lookup_join
    from fareline.operators.quality import clean_rows as keep_clean

    dim, n = zones(spark, tables_dir)
    return lookup_join(
        keep_clean(tagged(spark, tables_dir)), dim, "pulocationid", "zone_id", {"borough": "pu_borough", "zone": "pu_zone"}, n
    )


def dropoff_zone_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with the dropoff zone's borough and name (the same lookup in a second role)."""
    from fareline.operators.enrich import lookup_join
    from fareline.operators.quality import clean_rows as keep_clean

    dim, n = zones(spark, tables_dir)
    return lookup_join(
        keep_clean(tagged(spark, tables_dir)), dim, "dolocationid", "zone_id", {"borough": "do_borough", "zone": "do_zone"}, n
    )


def known_borough_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips whose pickup borough is known (not null and not the unknown label)."""
    return gold.known_borough(clean(spark, tables_dir))


def card_fare_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean card trips with a positive fare, the trips whose tips are recorded."""
    return gold.card_fares(clean(spark, tables_dir))


def min_support_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone, weekday and hour groups of known boroughs with at least the minimum number of trips, before ranking."""
    from fareline.operators.metrics import with_min_support

    grouped = gold.known_borough(clean(spark, tables_dir)).groupBy("pu_borough", "pu_zone", "day_of_week", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips")
    )
    return with_min_support(grouped, trips.MIN_TRIPS_PER_GROUP)


def rank_in_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranked zone with its weekday-hour slot, revenue rate and dense rank."""
    return zone_hour_earnings(spark, tables_dir).select(
        "day_of_week", "pickup_hour", "pu_borough", "pu_zone", "revenue_per_min", "rank_in_slot"
    )
