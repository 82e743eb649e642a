"""Reference SQL (DuckDB dialect) for the trip jobs, over views named after the input tables.

These statements state what each job returns in plain SQL, so tests can
compare the Spark jobs with an independent evaluation on small inputs. They
are not used by the jobs themselves. The shared steps are written once as
CTE text and composed into each statement.
"""

NUMBER_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
SPECIAL_RE = "[+-]?(nan|inf|infinity)"


def _dbl(col: str) -> str:
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') OR regexp_full_match(lower({t}), '{SPECIAL_RE}') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _int(col: str) -> str:
    return f"TRY_CAST(trunc({_dbl(col)}) AS INTEGER)"


def _ts(col: str) -> str:
    return f"TRY_STRPTIME(trim({col}), ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S'])"


def xsum(expr: str) -> str:
    """Exact sum of a double expression (decimal addition), as the jobs compute it; NaN if any value is NaN."""
    return (
        f"(CASE WHEN count(*) FILTER (WHERE isnan({expr})) > 0 THEN CAST('NaN' AS DOUBLE) "
        f"ELSE CAST(sum(TRY_CAST({expr} AS DECIMAL(38,10))) AS DOUBLE) END)"
    )


def xavg(expr: str) -> str:
    return f"CAST(avg(CAST({expr} AS DECIMAL(38,10))) AS DOUBLE)"


def _round_ratio(a: str, b: str, places: int) -> str:
    """a / b rounded half away from zero, computed on scaled integers so the tie is exact."""
    scale = 10**places
    return (
        f"(CASE WHEN ({b}) = 0 OR ({b}) IS NULL OR ({a}) IS NULL THEN NULL ELSE "
        f"CAST(sign({a}) * sign({b}) * ((2 * abs({a}) * {scale} + abs({b})) // (2 * abs({b}))) AS DOUBLE) / {scale} END)"
    )


def _units(expr: str) -> str:
    return f"CAST(sum(TRY_CAST({expr} AS DECIMAL(38,10))) * 10000000000 AS HUGEINT)"


def avg_rounded(expr: str, places: int) -> str:
    """Mean of a double expression, added exactly, rounded half away from zero; NaN if any value is NaN."""
    exact = _round_ratio(_units(expr), f"(CAST(count({expr}) AS HUGEINT) * 10000000000)", places)
    return f"(CASE WHEN count(*) FILTER (WHERE isnan({expr})) > 0 THEN CAST('NaN' AS DOUBLE) ELSE {exact} END)"


def share_rounded(part: str, whole: str, places: int) -> str:
    """100 * part / whole for integer counts, rounded half away from zero exactly."""
    return _round_ratio(f"(CAST({part} AS HUGEINT) * 100)", f"CAST({whole} AS HUGEINT)", places)


def ratio_rounded(num: str, den: str, places: int) -> str:
    """sum(num) / sum(den), both added exactly, rounded half away from zero; null for a zero sum."""
    return _round_ratio(_units(num), _units(den), places)


def rnd(expr: str, places: int) -> str:
    """Round half away from zero on the shortest decimal form of a double, as Spark does."""
    return (
        f"(CASE WHEN ({expr}) IS NULL THEN NULL WHEN isnan({expr}) OR isinf({expr}) THEN ({expr}) "
        f"ELSE CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE) END)"
    )


INT_FIELDS = ["vendorid", "passenger_count", "ratecodeid", "pulocationid", "dolocationid", "payment_type"]
DOUBLE_FIELDS = [
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]
TYPED = ", ".join(INT_FIELDS + DOUBLE_FIELDS + ["pickup_ts", "dropoff_ts", "store_and_fwd_flag"])
KEY = "vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount"
SURVIVOR = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in [
        "passenger_count", "ratecodeid", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
        "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee", "store_and_fwd_flag",
    ]
)

TYPED_SELECT = (
    "SELECT "
    + ", ".join([f"{_int(c)} AS {c}" for c in INT_FIELDS] + [f"{_dbl(c)} AS {c}" for c in DOUBLE_FIELDS])
    + f", {_ts('tpep_pickup_datetime')} AS pickup_ts, {_ts('tpep_dropoff_datetime')} AS dropoff_ts, store_and_fwd_flag"
)

# Shared steps: typed -> deduped -> featured -> tagged -> clean (with zone names).
TRIP_STEPS = f"""
typed AS ({TYPED_SELECT}, batch_id, landed_at FROM raw_trips),
deduped AS (
  SELECT {TYPED} FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY {SURVIVOR}) AS rn FROM typed
  ) WHERE rn = 1
),
with_duration AS (
  SELECT d.*, f.duration_min FROM deduped d, LATERAL (
    SELECT {rnd("(floor(epoch_ms(d.dropoff_ts) / 1000) - floor(epoch_ms(d.pickup_ts) / 1000)) / 60.0", 2)} AS duration_min
  ) f
),
features AS (
  SELECT {TYPED}, duration_min,
    CASE WHEN duration_min > 0 THEN {rnd("trip_distance / (duration_min / 60.0)", 1)} END AS avg_mph,
    CAST(pickup_ts AS DATE) AS pickup_date,
    CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
    strftime(pickup_ts, '%a') AS day_of_week,
    CASE WHEN trip_distance IS NULL THEN 'unknown' WHEN trip_distance < 1 THEN '0-1 mi'
         WHEN trip_distance < 3 THEN '1-3 mi' WHEN trip_distance < 10 THEN '3-10 mi' ELSE '10+ mi' END AS distance_band,
    CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END AS tip_pct,
    coalesce(ratecodeid IN (2, 3) OR airport_fee > 0, false) AS is_airport_trip
  FROM with_duration
),
tagged AS (
  SELECT *, concat_ws(',',
    CASE WHEN pickup_ts IS NULL OR dropoff_ts IS NULL THEN 'null_timestamp' END,
    CASE WHEN dropoff_ts < pickup_ts THEN 'dropoff_before_pickup' END,
    CASE WHEN duration_min > 360 THEN 'trip_too_long' END,
    CASE WHEN fare_amount < 0 OR total_amount < 0 THEN 'negative_amount' END,
    CASE WHEN trip_distance = 0 AND fare_amount > 0 THEN 'zero_distance_with_fare' END,
    CASE WHEN avg_mph > 80 THEN 'impossible_speed' END,
    CASE WHEN passenger_count IS NULL OR passenger_count < 1 OR passenger_count > 6 THEN 'bad_passenger_count' END,
    CASE WHEN pulocationid IS NULL THEN 'missing_pickup_zone' END
  ) AS reject_reason FROM features
),
zones AS (
  SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS zone_id, Borough AS borough, Zone AS zone FROM zone_lookup
),
clean AS (
  SELECT t.*, pz.borough AS pu_borough, pz.zone AS pu_zone, dz.borough AS do_borough, dz.zone AS do_zone
  FROM tagged t
  LEFT JOIN zones pz ON t.pulocationid = pz.zone_id
  LEFT JOIN zones dz ON t.dolocationid = dz.zone_id
  WHERE t.reject_reason = ''
)
"""


def with_steps(body: str) -> str:
    return "WITH " + TRIP_STEPS.strip() + "\n" + body


TYPED_TRIPS_SQL = f"{TYPED_SELECT} FROM raw_trips"

DEDUPED_TRIPS_SQL = with_steps(f"SELECT {TYPED} FROM deduped")

TAGGED_TRIPS_SQL = with_steps("SELECT * EXCLUDE (duration_min, avg_mph, pickup_date, pickup_hour, day_of_week, distance_band, tip_pct, is_airport_trip, reject_reason), duration_min, avg_mph, pickup_date, pickup_hour, day_of_week, distance_band, tip_pct, is_airport_trip, reject_reason FROM tagged")

CLEAN_TRIPS_COUNT_SQL = with_steps("SELECT count(*) AS n FROM clean")

ZONE_HOUR_EARNINGS_SQL = with_steps(f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY day_of_week, pickup_hour ORDER BY revenue_per_min DESC NULLS LAST) AS INTEGER) AS rank_in_slot
FROM (
  SELECT pu_borough, pu_zone, day_of_week, pickup_hour, count(*) AS trips,
    {rnd(xsum("total_amount"), 2)} AS total_revenue,
    {avg_rounded("total_amount", 2)} AS avg_fare,
    {ratio_rounded("total_amount", "duration_min", 2)} AS revenue_per_min,
    {avg_rounded("avg_mph", 1)} AS avg_mph
  FROM clean WHERE pu_borough IS NOT NULL AND pu_borough <> 'Unknown'
  GROUP BY ALL HAVING count(*) >= 20
)
""")

TIPPING_EXACT_MEDIAN_SQL = with_steps(f"""
SELECT pu_borough, pickup_hour, distance_band, is_airport_trip, count(*) AS trips,
  {avg_rounded("tip_pct * 100", 2)} AS avg_tip_pct,
  {rnd("quantile_disc(tip_pct, 0.5) * 100", 2)} AS median_tip_pct,
  {rnd("count(*) FILTER (WHERE tip_amount = 0) * 100.0 / count(*)", 1)} AS pct_no_tip
FROM clean WHERE payment_type = 1 AND fare_amount > 0
GROUP BY ALL HAVING count(*) >= 20
""")

DQ_SCORECARD_SQL = with_steps(f"""
SELECT rule, count(*) AS rows_failed, (SELECT count(*) FROM tagged) AS total_rows,
  {rnd("count(*) * 100.0 / (SELECT count(*) FROM tagged)", 3)} AS pct_of_total, current_date AS run_date
FROM (SELECT unnest(string_split(reject_reason, ',')) AS rule FROM tagged WHERE reject_reason <> '')
GROUP BY rule
""")

RUN_COUNTS_SQL = with_steps("""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE reject_reason <> '') AS rejected_rows,
  count(*) FILTER (WHERE reject_reason = '') AS clean_rows FROM tagged
""")


FEATURE_COLS = (
    TYPED + ", duration_min, avg_mph, pickup_date, pickup_hour, day_of_week, distance_band, tip_pct, is_airport_trip"
)
CLEAN_COLS = (
    "dolocationid, pulocationid, vendorid, passenger_count, ratecodeid, payment_type, "
    + ", ".join(DOUBLE_FIELDS)
    + ", pickup_ts, dropoff_ts, store_and_fwd_flag, duration_min, avg_mph, pickup_hour, day_of_week, distance_band, "
    "tip_pct, is_airport_trip, reject_reason, pu_borough, pu_zone, do_borough, do_zone, pickup_date"
)
QUARANTINE_COLS = (
    TYPED + ", duration_min, avg_mph, pickup_hour, day_of_week, distance_band, tip_pct, is_airport_trip, "
    "reject_reason, pickup_date"
)

TRIP_FEATURES_SQL = with_steps(f"SELECT {FEATURE_COLS} FROM features")

CLEAN_TRIPS_SQL = with_steps(f"SELECT {CLEAN_COLS} FROM clean")

QUARANTINE_TRIPS_SQL = with_steps(f"SELECT {QUARANTINE_COLS} FROM tagged WHERE reject_reason <> ''")

SCAN_ZONE_LOOKUP_SQL = "SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS zone_id, Borough AS borough, Zone AS zone FROM zone_lookup"

ZONE_LOOKUP_VALIDATION_SQL = """
WITH z AS (
  SELECT LocationID, Borough, Zone, count(*) OVER (PARTITION BY trim(LocationID)) AS id_count FROM zone_lookup
)
SELECT LocationID, 'repeated_id' AS problem FROM z WHERE LocationID IS NOT NULL AND id_count > 1
UNION ALL SELECT LocationID, 'bad_id' FROM z
  WHERE LocationID IS NULL OR NOT regexp_full_match(trim(LocationID), '[+-]?[0-9]+')
  OR TRY_CAST(trim(LocationID) AS INTEGER) IS NULL
UNION ALL SELECT LocationID, 'missing_borough' FROM z WHERE Borough IS NULL OR trim(Borough) = ''
UNION ALL SELECT LocationID, 'missing_zone' FROM z WHERE Zone IS NULL OR trim(Zone) = ''
"""

CHECKS = [
    ("fare_amount_non_negative", "coalesce(fare_amount >= 0, false)"),
    ("total_amount_non_negative", "coalesce(total_amount >= 0, false)"),
    ("trip_distance_non_negative", "coalesce(trip_distance >= 0, false)"),
    ("pulocationid_complete", "pulocationid IS NOT NULL"),
    ("dolocationid_complete", "dolocationid IS NOT NULL"),
    ("passenger_count_1_to_6", "coalesce(passenger_count BETWEEN 1 AND 6, false)"),
]


def _checks_sql(group: str = "") -> str:
    sel = f"{group}, " if group else ""
    parts = [
        f"SELECT {sel}'{name}' AS check_name, count(*) AS rows_checked, count(*) FILTER (WHERE NOT ({ok})) AS rows_failed, "
        f"count(*) FILTER (WHERE NOT ({ok})) = 0 AS passed, {i} AS check_no FROM c"
        + (f" GROUP BY {group}" if group else "")
        for i, (name, ok) in enumerate(CHECKS)
    ]
    return " UNION ALL ".join(parts)


TABLE_CHECKS_SQL = with_steps(
    f", c AS (SELECT * FROM clean) SELECT check_name, rows_checked, rows_failed, passed FROM ({_checks_sql()})"
)

MONTHLY_TABLE_CHECKS_SQL = with_steps(
    ", c AS (SELECT *, CAST(date_trunc('month', pickup_date) AS DATE) AS month FROM clean) "
    f"SELECT month, check_name, rows_checked, rows_failed, passed FROM ({_checks_sql('month')})"
)

QUALITY_GATE_SQL = with_steps(
    f", c AS (SELECT * FROM clean), r AS ({_checks_sql()}) "
    "SELECT bool_and(passed) AS passed, coalesce(string_agg(CASE WHEN NOT passed THEN check_name END, ',' "
    "ORDER BY check_no), '') AS failed_checks FROM r"
)

OD_ZONE_FLOWS_SQL = with_steps(f"""
SELECT pulocationid, dolocationid, count(*) AS trips, {rnd(xsum("total_amount"), 2)} AS revenue,
  {avg_rounded("duration_min", 2)} AS avg_duration_min
FROM clean GROUP BY pulocationid, dolocationid
""")

BOROUGH_DAILY_SUMMARY_SQL = with_steps(f"""
SELECT pickup_date, pu_borough, count(*) AS trips, {rnd(xsum("total_amount"), 2)} AS revenue,
  {avg_rounded("trip_distance", 2)} AS avg_distance, {avg_rounded("duration_min", 2)} AS avg_duration_min
FROM clean GROUP BY pickup_date, pu_borough
""")

WEEKDAY_HOUR_VOLUME_SQL = with_steps(f"""
SELECT day_of_week, pickup_hour, trips, avg_mph, {share_rounded("trips", "total", 3)} AS share_pct FROM (
  SELECT day_of_week, pickup_hour, count(*) AS trips, {avg_rounded("avg_mph", 1)} AS avg_mph,
    sum(count(*)) OVER () AS total
  FROM clean GROUP BY day_of_week, pickup_hour
)
""")

AIRPORT_TRIP_SUMMARY_SQL = with_steps(f"""
SELECT month, trips, airport_trips, {share_rounded("airport_trips", "trips", 2)} AS airport_share_pct, avg_airport_total FROM (
  SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, count(*) AS trips,
    count(*) FILTER (WHERE is_airport_trip) AS airport_trips,
    {avg_rounded("CASE WHEN is_airport_trip THEN total_amount END", 2)} AS avg_airport_total
  FROM clean GROUP BY 1
)
""")

PAYMENT_MIX_SQL = with_steps(f"""
SELECT pu_borough, payment_type, trips, {share_rounded("trips", "borough_trips", 2)} AS share_pct FROM (
  SELECT pu_borough, payment_type, count(*) AS trips, sum(count(*)) OVER (PARTITION BY pu_borough) AS borough_trips
  FROM clean GROUP BY pu_borough, payment_type
)
""")

VENDOR_REJECT_RATES_SQL = with_steps(f"""
SELECT vendorid, rows, rejected, {share_rounded("rejected", "rows", 3)} AS reject_pct FROM (
  SELECT vendorid, count(*) AS rows, count(*) FILTER (WHERE reject_reason <> '') AS rejected FROM tagged GROUP BY vendorid
)
""")

REJECT_REASON_PAIRS_SQL = with_steps("""
, q AS (SELECT string_split(reject_reason, ',') AS r FROM tagged WHERE reject_reason <> '')
, pairs AS (
  SELECT r[i] AS rule_a, r[j] AS rule_b
  FROM q, LATERAL (SELECT unnest(range(1, len(r) + 1)) AS i) a, LATERAL (SELECT unnest(range(1, len(r) + 1)) AS j) b
  WHERE i < j
)
SELECT rule_a, rule_b, count(*) AS rows FROM pairs GROUP BY rule_a, rule_b
""")

QUARANTINE_BY_DATE_SQL = with_steps("""
SELECT pickup_date, rule, count(*) AS rows FROM (
  SELECT pickup_date, unnest(string_split(reject_reason, ',')) AS rule FROM tagged WHERE reject_reason <> ''
) GROUP BY pickup_date, rule
""")

REFUNDED_TRIPS_SQL = with_steps("""
SELECT r.vendorid, r.pickup_ts, r.dropoff_ts, r.pulocationid, r.dolocationid, r.trip_distance, r.total_amount,
  CASE WHEN t.reject_reason IS NULL THEN 'none' WHEN t.reject_reason = '' THEN 'clean' ELSE 'quarantined' END AS cancelled
FROM tagged r LEFT JOIN tagged t ON t.total_amount = -r.total_amount
  AND t.vendorid IS NOT DISTINCT FROM r.vendorid AND t.pickup_ts IS NOT DISTINCT FROM r.pickup_ts
  AND t.dropoff_ts IS NOT DISTINCT FROM r.dropoff_ts AND t.pulocationid IS NOT DISTINCT FROM r.pulocationid
  AND t.dolocationid IS NOT DISTINCT FROM r.dolocationid AND t.trip_distance IS NOT DISTINCT FROM r.trip_distance
WHERE r.total_amount < 0
""")

UNMATCHED_ZONE_IDS_SQL = with_steps("""
SELECT role, zone_id, count(*) AS trips FROM (
  SELECT 'pickup' AS role, pulocationid AS zone_id FROM clean
  UNION ALL SELECT 'dropoff', dolocationid FROM clean
) u WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)
GROUP BY role, zone_id
""")

TOP_REVENUE_ZONES_SQL = with_steps(f"""
SELECT month, CAST(rank AS INTEGER) AS rank, pu_borough, pu_zone, {rnd("revenue", 2)} AS revenue, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, pu_borough ASC NULLS FIRST,
    pu_zone ASC NULLS FIRST) AS rank
  FROM (
    SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, pu_borough, pu_zone,
      {xsum("total_amount")} AS revenue, count(*) AS trips
    FROM clean WHERE pu_zone IS NOT NULL GROUP BY ALL
  )
) WHERE rank <= 10
""")

SPEED_PROFILE_SQL = with_steps("""
SELECT pickup_hour, CAST(floor(avg_mph / 5) * 5 AS DOUBLE) AS bin_start, count(*) AS trips
FROM clean WHERE avg_mph IS NOT NULL AND NOT isnan(avg_mph) GROUP BY ALL
""")

MONTH_WINDOW_SQL = with_steps(f"""
SELECT {TYPED} FROM typed
WHERE pickup_ts >= TIMESTAMP '2023-02-01 00:00:00' AND pickup_ts < TIMESTAMP '2023-03-01 00:00:00'
""")

EARLIEST_N_SQL = with_steps(
    "SELECT month, rank_in_month, " + TYPED + " FROM ("
    " SELECT t.*, CAST(date_trunc('month', pickup_ts) AS DATE) AS month, row_number() OVER ("
    "   PARTITION BY date_trunc('month', pickup_ts) ORDER BY pickup_ts, "
    + ", ".join(f"r_{f} ASC NULLS FIRST" for f in [
        "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
        "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type", "fare_amount",
        "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
        "congestion_surcharge", "airport_fee"])
    + ") AS rank_in_month FROM ("
    + TYPED_SELECT + ", "
    + ", ".join(f"{f} AS r_{f}" for f in [
        "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
        "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type", "fare_amount",
        "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
        "congestion_surcharge", "airport_fee"])
    + " FROM raw_trips) t WHERE pickup_ts IS NOT NULL"
    ") WHERE rank_in_month <= 200000"
)

LATE_ARRIVALS_SQL = with_steps("""
, b AS (SELECT batch_id, max(landed_at) AS landed FROM raw_trips GROUP BY batch_id)
, t AS (SELECT typed.*, b.landed, CAST(date_trunc('month', b.landed) - INTERVAL 1 MONTH AS TIMESTAMP) AS cov
        FROM typed JOIN b USING (batch_id))
SELECT batch_id, max(landed) AS landed_at, count(*) AS rows,
  count(*) FILTER (WHERE pickup_ts < cov) AS late_rows,
  count(*) FILTER (WHERE pickup_ts >= cov + INTERVAL 1 MONTH) AS early_rows,
  count(*) FILTER (WHERE pickup_ts IS NULL) AS unparsed_rows,
  min(pickup_ts) AS min_pickup, max(pickup_ts) AS max_pickup
FROM t GROUP BY batch_id
""")

RAW_COLS = ", ".join([
    "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee",
])

LAND_RAW_BATCH_SQL = "SELECT batch_id, max(landed_at) AS landed_at, count(*) AS rows FROM raw_trips GROUP BY batch_id"

SCAN_RAW_BATCHES_SQL = f"SELECT {RAW_COLS}, batch_id, landed_at FROM raw_trips"


def _unparsed_sql(field: str) -> str:
    if field in INT_FIELDS:
        return f"{field} IS NOT NULL AND {_int(field)} IS NULL"
    if field in DOUBLE_FIELDS:
        return f"{field} IS NOT NULL AND {_dbl(field)} IS NULL"
    if field in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        return f"{field} IS NOT NULL AND {_ts(field)} IS NULL"
    return "false"


FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT batch_id, '{f}' AS field, count(*) AS rows, count(*) FILTER (WHERE {f} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {_unparsed_sql(f)}) AS unparsed, count(DISTINCT {f}) AS distinct_values "
    f"FROM raw_trips GROUP BY batch_id"
    for f in RAW_COLS.split(", ")
)

DUPLICATE_REPORT_SQL = with_steps(f"""
, per_record AS (
  SELECT batch_id, landed_at, {RAW_COLS}, count(*) AS n FROM raw_trips GROUP BY ALL
)
, firsts AS (
  SELECT *, min(landed_at) OVER (PARTITION BY {RAW_COLS}) AS first_landed FROM per_record
)
, repeats AS (
  SELECT batch_id, sum(n) AS rows, sum(n) - count(*) AS exact_repeats,
    coalesce(sum(n) FILTER (WHERE landed_at > first_landed), 0) AS seen_before
  FROM firsts GROUP BY batch_id
)
, versions AS (SELECT DISTINCT {TYPED} FROM typed)
, conflicting AS (SELECT {KEY} FROM versions GROUP BY ALL HAVING count(*) > 1)
, batch_keys AS (SELECT DISTINCT batch_id, {KEY} FROM typed)
, per_batch AS (
  SELECT k.batch_id, count(*) AS conflicting_keys FROM batch_keys k SEMI JOIN conflicting c ON
    {" AND ".join(f"k.{c} IS NOT DISTINCT FROM c.{c}" for c in KEY.split(", "))}
  GROUP BY k.batch_id
)
SELECT r.batch_id, r.rows, r.exact_repeats, r.seen_before, coalesce(p.conflicting_keys, 0) AS conflicting_keys
FROM repeats r LEFT JOIN per_batch p USING (batch_id)
""")

MONTHLY_ZONE_HOUR_EARNINGS_SQL = with_steps(f"""
SELECT month, pu_borough, pu_zone, day_of_week, pickup_hour, trips, total_revenue, avg_fare, revenue_per_min, avg_mph,
  CAST(dense_rank() OVER (PARTITION BY month, day_of_week, pickup_hour ORDER BY revenue_per_min DESC NULLS LAST) AS INTEGER) AS rank_in_slot
FROM (
  SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, pu_borough, pu_zone, day_of_week, pickup_hour,
    count(*) AS trips,
    {rnd(xsum("total_amount"), 2)} AS total_revenue,
    {avg_rounded("total_amount", 2)} AS avg_fare,
    {ratio_rounded("total_amount", "duration_min", 2)} AS revenue_per_min,
    {avg_rounded("avg_mph", 1)} AS avg_mph
  FROM clean WHERE pu_borough IS NOT NULL AND pu_borough <> 'Unknown'
  GROUP BY ALL HAVING count(*) >= 20
)
""")

SLOT_LEADERS_SQL = f"SELECT * FROM ({ZONE_HOUR_EARNINGS_SQL}) WHERE rank_in_slot <= 3"

PAGE_RETRY_REPORT_SQL = """
SELECT window_start, http_status, count(*) AS requests, count(DISTINCT extract_id) AS extractions,
  count(DISTINCT (extract_id, page_offset)) AS pages
FROM api_pages GROUP BY window_start, http_status
"""

ROWS_PER_DATE_SQL = with_steps("""
SELECT CASE WHEN reject_reason = '' THEN 'clean_trips' ELSE 'quarantine_trips' END AS table_name, pickup_date,
  count(*) AS rows
FROM tagged GROUP BY ALL
""")

STREAM_RULE_COUNTS_SQL = f"SELECT rule, rows_failed, total_rows FROM ({DQ_SCORECARD_SQL})"

STREAM_HOURLY_PICKUPS_SQL = with_steps(f"""
SELECT date_trunc('hour', pickup_ts) AS hour_start, pu_borough, count(*) AS trips, {rnd(xsum("total_amount"), 2)} AS revenue
FROM clean GROUP BY ALL
""")



def _clean_dates_of_subset(op: str) -> str:
    """Clean rows per pickup date built from the batches other than (op '<>') or only (op '=') the latest one."""
    steps = TRIP_STEPS.strip().replace("typed AS (", "typed_all AS (", 1).replace(
        "deduped AS (",
        f"typed AS (SELECT * FROM typed_all WHERE batch_id {op} (SELECT batch_id FROM latest)),\ndeduped AS (",
        1,
    )
    return (
        "WITH latest AS (SELECT batch_id FROM raw_trips GROUP BY batch_id "
        "ORDER BY max(landed_at) DESC, batch_id DESC LIMIT 1), "
        + steps
        + "\nSELECT pickup_date, count(*) AS rows FROM clean GROUP BY pickup_date"
    )


PARTITION_OVERWRITE_SQL = f"""
SELECT coalesce(s.pickup_date, f.pickup_date) AS pickup_date, coalesce(s.rows, f.rows) AS rows
FROM ({_clean_dates_of_subset("<>")}) f
FULL JOIN ({_clean_dates_of_subset("=")}) s ON f.pickup_date IS NOT DISTINCT FROM s.pickup_date
"""

_TABLE_COUNT_SOURCES = [
    ("clean_trips", "pickup_date", CLEAN_TRIPS_SQL),
    ("quarantine_trips", "pickup_date", QUARANTINE_TRIPS_SQL),
    ("zone_hour_earnings", None, ZONE_HOUR_EARNINGS_SQL),
    ("tipping_behavior", None, TIPPING_EXACT_MEDIAN_SQL),
    ("dq_scorecard", None, DQ_SCORECARD_SQL),
]

REFINE_TRIPS_SQL = " UNION ALL ".join(
    [f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})" for name, _, sql in _TABLE_COUNT_SOURCES]
    + [f"SELECT 'gate' AS table_name, count(*) FILTER (WHERE NOT passed) AS rows FROM ({TABLE_CHECKS_SQL})"]
)

REGISTER_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {('NULL' if part is None else repr(part))}::VARCHAR AS partition_column, "
    f"count(*) AS visible_rows FROM ({sql})"
    for name, part, sql in _TABLE_COUNT_SOURCES
)

BATCH_REJECT_RATES_SQL = with_steps(f"""
, firsts AS (
  SELECT {KEY}, arg_min(batch_id, (landed_at, batch_id)) AS batch_id FROM typed GROUP BY ALL
)
SELECT f.batch_id, count(*) AS trips, count(*) FILTER (WHERE t.reject_reason <> '') AS rejected,
  {share_rounded("count(*) FILTER (WHERE t.reject_reason <> '')", "count(*)", 3)} AS reject_pct
FROM tagged t JOIN firsts f ON {" AND ".join(f"t.{c} IS NOT DISTINCT FROM f.{c}" for c in KEY.split(", "))}
GROUP BY f.batch_id
""")
