"""The Spark jobs against independent SQL evaluations of the same rules, on the small and the odd tables."""

import pytest

from fareline.plans import reference_sql as R
from fareline.plans import runs

from .conftest import duck
from .helpers import assert_same_rows

CASES = {
    "typed_trips": (runs.typed_trips, R.TYPED_TRIPS_SQL),
    "dedupe_trips": (runs.dedupe_trips, R.DEDUPED_TRIPS_SQL),
    "trip_features": (runs.trip_features, R.TRIP_FEATURES_SQL),
    "tag_rejects": (runs.tag_rejects, R.TAGGED_TRIPS_SQL),
    "scan_zone_lookup": (runs.scan_zone_lookup, R.SCAN_ZONE_LOOKUP_SQL),
    "zone_lookup_validation": (runs.zone_lookup_validation, R.ZONE_LOOKUP_VALIDATION_SQL),
    "clean_trips": (runs.clean_trips, R.CLEAN_TRIPS_SQL),
    "quarantine_trips": (runs.quarantine_trips, R.QUARANTINE_TRIPS_SQL),
    "run_counts": (runs.run_counts, R.RUN_COUNTS_SQL),
    "zone_hour_earnings": (runs.zone_hour_earnings, R.ZONE_HOUR_EARNINGS_SQL),
    "tipping_median_exact": (runs.tipping_median_exact, R.TIPPING_EXACT_MEDIAN_SQL),
    "dq_scorecard": (runs.dq_scorecard, R.DQ_SCORECARD_SQL),
    "table_checks": (runs.table_checks, R.TABLE_CHECKS_SQL),
    "quality_gate": (runs.quality_gate, R.QUALITY_GATE_SQL),
    "monthly_zone_hour_earnings": (runs.monthly_zone_hour_earnings, R.MONTHLY_ZONE_HOUR_EARNINGS_SQL),
    "slot_leaders": (runs.slot_leaders, R.SLOT_LEADERS_SQL),
    "refine_trips": (runs.refine_trips, R.REFINE_TRIPS_SQL),
    "od_zone_flows": (runs.od_zone_flows, R.OD_ZONE_FLOWS_SQL),
    "borough_daily_summary": (runs.borough_daily_summary, R.BOROUGH_DAILY_SUMMARY_SQL),
    "weekday_hour_volume": (runs.weekday_hour_volume, R.WEEKDAY_HOUR_VOLUME_SQL),
    "airport_trip_summary": (runs.airport_trip_summary, R.AIRPORT_TRIP_SUMMARY_SQL),
    "payment_mix": (runs.payment_mix, R.PAYMENT_MIX_SQL),
    "vendor_reject_rates": (runs.vendor_reject_rates, R.VENDOR_REJECT_RATES_SQL),
    "reject_reason_pairs": (runs.reject_reason_pairs, R.REJECT_REASON_PAIRS_SQL),
    "quarantine_by_date": (runs.quarantine_by_date, R.QUARANTINE_BY_DATE_SQL),
    "monthly_table_checks": (runs.monthly_table_checks, R.MONTHLY_TABLE_CHECKS_SQL),
    "refunded_trips": (runs.refunded_trips, R.REFUNDED_TRIPS_SQL),
    "unmatched_zone_ids": (runs.unmatched_zone_ids, R.UNMATCHED_ZONE_IDS_SQL),
    "top_revenue_zones": (runs.top_revenue_zones, R.TOP_REVENUE_ZONES_SQL),
    "speed_profile": (runs.speed_profile, R.SPEED_PROFILE_SQL),
    "late_arrivals": (runs.late_arrivals, R.LATE_ARRIVALS_SQL),
    "duplicate_report": (runs.duplicate_report, R.DUPLICATE_REPORT_SQL),
    "field_profile": (runs.field_profile, R.FIELD_PROFILE_SQL),
    "month_window": (runs.month_window, R.MONTH_WINDOW_SQL),
    "earliest_n": (runs.earliest_n, R.EARLIEST_N_SQL),
    "page_retry_report": (runs.page_retry_report, R.PAGE_RETRY_REPORT_SQL),
    "land_raw_batch": (runs.land_raw_batch, R.LAND_RAW_BATCH_SQL),
    "scan_raw_batches": (runs.scan_raw_batches, R.SCAN_RAW_BATCHES_SQL),
    "register_tables": (runs.register_tables, R.REGISTER_TABLES_SQL),
    "recover_partitions": (runs.recover_partitions, R.ROWS_PER_DATE_SQL),
    "batch_reject_rates": (runs.batch_reject_rates, R.BATCH_REJECT_RATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), duck(tables_dir).sql(sql).fetchall())


def test_earliest_n_cap_applies_per_month(spark, small_dir):
    out = runs.earliest_n(spark, small_dir, n=7)
    per_month = {r["month"]: r["c"] for r in out.groupBy("month").agg({"*": "count"}).withColumnRenamed("count(1)", "c").collect()}
    assert per_month and all(c <= 7 for c in per_month.values())
    ranks = sorted(r["rank_in_month"] for r in out.collect() if r["month"] == max(per_month))
    assert ranks == list(range(1, len(ranks) + 1))


def test_distinct_routes_within_five_percent(spark, small_dir):
    approx = {r["pickup_date"]: r for r in runs.distinct_routes_approx(spark, small_dir).collect()}
    clean = runs.clean(spark, small_dir)
    exact = clean.groupBy("pickup_date").agg({"*": "count"}).collect()
    pairs = {}
    for r in clean.select("pickup_date", "pulocationid", "dolocationid").collect():
        pairs.setdefault(r[0], set()).add((r[1], r[2]))
    for r in exact:
        d = r["pickup_date"]
        assert approx[d]["trips"] == r[1]
        assert abs(approx[d]["routes"] - len(pairs[d])) <= 0.05 * len(pairs[d]) + 1e-9


def test_trip_ids_are_stable_and_distinct(spark, small_dir):
    a = runs.assign_trip_ids(spark, small_dir)
    b = runs.assign_trip_ids(spark, small_dir)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.select("trip_id").distinct().count() == a.count() == runs.dedupe_trips(spark, small_dir).count()
