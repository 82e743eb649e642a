"""Reports over the silver data: flows, daily and hourly volume, payment and airport mix,
rejection analysis, per-month checks, quantiles and distinct counts.

Every report is one or two aggregations with a map-side partial step; windows
only run over already aggregated rows (a few per zone, date or hour), never
over raw trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline import trips
from fareline.functions.aggregate import exact_avg, exact_sum
from fareline.functions.derive import month_start, null_aware_hash
from fareline.functions.rules import rule_array
from fareline.operators.chains import chain_totals
from fareline.operators.metrics import approx_quantiles
from fareline.operators.quality import rule_counts_by, table_checks
from fareline.operators.routes import shortest_totals
from fareline.operators.sweep import overlaps_per_hour
from fareline.session import stage


def od_zone_flows(clean: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per (pickup zone id, dropoff zone id), nulls kept as values."""
    return clean.groupBy("pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.round(exact_sum("total_amount"), 2).alias("revenue"),
        F.round(exact_avg("duration_min"), 2).alias("avg_duration_min"),
    )


def borough_daily_summary(clean: DataFrame) -> DataFrame:
    """Per pickup date and pickup borough: trips, revenue, mean distance and mean duration."""
    return clean.groupBy("pickup_date", "pu_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.round(exact_sum("total_amount"), 2).alias("revenue"),
        F.round(exact_avg("trip_distance"), 2).alias("avg_distance"),
        F.round(exact_avg("duration_min"), 2).alias("avg_duration_min"),
    )


def weekday_hour_volume(clean: DataFrame) -> DataFrame:
    """Trips, mean speed and share of all clean trips per weekday and pickup hour."""
    per_slot = clean.groupBy("day_of_week", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.round(exact_avg("avg_mph"), 1).alias("avg_mph")
    )
    total = F.sum("trips").over(Window.partitionBy())
    return per_slot.select(
        "day_of_week", "pickup_hour", "trips", "avg_mph", F.round(F.col("trips") * 100.0 / total, 3).alias("share_pct")
    )


def airport_trip_summary(clean: DataFrame) -> DataFrame:
    """Per pickup month: trips, airport trips, their share and their mean total."""
    airport = F.col("is_airport_trip")
    return (
        clean.groupBy(month_start("pickup_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(airport).alias("airport_trips"),
            F.round(exact_avg(F.when(airport, F.col("total_amount"))), 2).alias("avg_airport_total"),
        )
        .select(
            "month",
            "trips",
            "airport_trips",
            F.round(F.col("airport_trips") * 100.0 / F.col("trips"), 2).alias("airport_share_pct"),
            "avg_airport_total",
        )
    )


def payment_mix(clean: DataFrame) -> DataFrame:
    """Share of each payment type among the clean trips of each pickup borough."""
    per_type = clean.groupBy("pu_borough", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    borough_total = F.sum("trips").over(Window.partitionBy("pu_borough"))
    return per_type.select(
        "pu_borough", "payment_type", "trips", F.round(F.col("trips") * 100.0 / borough_total, 2).alias("share_pct")
    )


def vendor_reject_rates(tagged: DataFrame) -> DataFrame:
    """Rows, rejected rows and rejection percentage per vendor."""
    return (
        tagged.groupBy("vendorid")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reject_reason") != "").alias("rejected"))
        .select("vendorid", "rows", "rejected", F.round(F.col("rejected") * 100.0 / F.col("rows"), 3).alias("reject_pct"))
    )


def reject_reason_pairs(quarantine: DataFrame) -> DataFrame:
    """How often two rules fail on the same trip: one row per ordered-by-rule pair (rule_a, rule_b)."""
    reasons = rule_array("reject_reason")
    pairs = F.expr(
        "flatten(transform(sequence(0, size(_r) - 2), i -> "
        "transform(slice(_r, i + 2, size(_r) - i - 1), b -> named_struct('rule_a', _r[i], 'rule_b', b))))"
    )
    return (
        quarantine.select(reasons.alias("_r"))
        .filter(F.size("_r") >= 2)
        .select(F.inline(pairs))
        .groupBy("rule_a", "rule_b")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def quarantine_by_date(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per pickup date and rule; a row counts under each of its rules."""
    return rule_counts_by(quarantine, ["pickup_date"]).select("pickup_date", "rule", "rows")


def monthly_table_checks(clean: DataFrame) -> DataFrame:
    """The table checks evaluated separately for each pickup month."""
    with_month = clean.withColumn("month", month_start("pickup_date"))
    return table_checks(with_month, trips.TABLE_CHECKS, ["month"]).select(
        "month", "check_name", "rows_checked", "rows_failed", "passed"
    )


def unmatched_zone_ids(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by clean trips that the lookup lacks, per role (pickup or dropoff), with trip counts.

    Ids are first counted per role (a partial aggregation), so the anti-join
    only sees distinct ids, not trips.
    """
    roles = F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("pulocationid").alias("zone_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("dolocationid").alias("zone_id")),
    )
    used = (
        clean.select(F.inline(roles))
        .filter(F.col("zone_id").isNotNull())
        .groupBy("role", "zone_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    known = zones.select("zone_id").filter(F.col("zone_id").isNotNull())
    return used.join(known, "zone_id", "left_anti").select("role", "zone_id", "trips")


def top_revenue_zones(clean: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` pickup zones by revenue in each pickup month; ties by borough then zone name."""
    per_zone = (
        clean.filter(F.col("pu_zone").isNotNull())
        .groupBy(month_start("pickup_date").alias("month"), "pu_borough", "pu_zone")
        .agg(exact_sum("total_amount").alias("_revenue"), F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("month").orderBy(
        F.col("_revenue").desc_nulls_last(), F.col("pu_borough").asc_nulls_first(), F.col("pu_zone").asc_nulls_first()
    )
    return (
        per_zone.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("month", "rank", "pu_borough", "pu_zone", F.round("_revenue", 2).alias("revenue"), "trips")
    )


def fare_quantiles_approx(clean: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the trip total per pickup borough."""
    return approx_quantiles(clean, ["pu_borough"], "total_amount", [0.5, 0.9, 0.99], ["q50", "q90", "q99"])


def distinct_routes_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trips and the approximate number of distinct (pickup, dropoff) zone pairs per pickup date.

    HyperLogLog++ sketches merge across partitions; ``rsd`` is the relative
    standard deviation. Pairs are hashed with null flags so a null in either
    position is a value of its own.
    """
    return clean.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(null_aware_hash("pulocationid", "dolocationid"), rsd).alias("routes"),
    )


def speed_profile(clean: DataFrame, bin_mph: float = 5.0) -> DataFrame:
    """Trips per pickup hour and speed bin of ``bin_mph``; missing and NaN speeds left out."""
    speed = F.col("avg_mph")
    return (
        clean.filter(speed.isNotNull() & ~F.isnan(speed))
        .groupBy("pickup_hour", (F.floor(speed / bin_mph) * bin_mph).cast("double").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def zone_pair_duration_spread(clean: DataFrame, percents=(1, 10, 50, 90, 99)) -> DataFrame:
    """Exact quantiles of trip minutes per pickup and dropoff zone pair, each a duration that occurs.

    Equal durations are counted before they are ordered. Minutes have two
    decimals and a limit, so a pair has a bounded number of them however many trips it has.
    """
    pair = ["pulocationid", "dolocationid"]
    counts = clean.groupBy(*pair, "duration_min").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*pair)
    totals = counts.withColumns({"trips": F.sum("n").over(whole), "reached": F.sum("n").over(whole.orderBy("duration_min"))})
    quantiles = [F.min(F.when(F.col("reached") * 100 >= F.col("trips") * p, F.col("duration_min"))).alias(f"q{p:02d}") for p in percents]
    return totals.groupBy(*pair, "trips").agg(*quantiles)


def trips_under_way(clean: DataFrame) -> DataFrame:
    """Per clock hour, the most trips under way at once, since when, and the minutes driven in it."""
    found = overlaps_per_hour(clean, "pickup_ts", "dropoff_ts")
    return found.select("hour_start", F.col("peak").alias("peak_trips"), "peak_at", "busy_min")


def zone_chain_earnings(clean: DataFrame, follow_on: float = 0.9) -> DataFrame:
    """What a fare from each pickup zone earns with the fares that follow from where it ends.

    ``follow_on`` is the chance that another fare starts where a trip ends.
    Trips need both zone ids and a finite total.
    """
    amount = F.col("total_amount")
    finite = ~F.isnan(amount) & (F.abs(amount) < float("inf"))
    moves = clean.where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull() & finite)
    found = chain_totals(moves, "pulocationid", "dolocationid", ["total_amount", "duration_min"], follow_on)
    per_min = F.try_divide(F.col("chain_total_amount"), F.col("chain_duration_min"))
    return found.select(
        "pulocationid", F.col("moves").alias("trips"), F.col("chain_total_amount").alias("chain_revenue"),
        F.col("chain_duration_min").alias("chain_min"), per_min.alias("revenue_per_min"),
    )


def zone_travel_times(clean: DataFrame, min_trips: int = 20) -> DataFrame:
    """Minutes between any two zones that trips link, directly or by way of others.

    A leg between two zones takes the median minutes of its trips and needs
    ``min_trips`` of them. ``travel_min`` is the quickest chain of legs, ``direct_min`` the leg itself, if there is one.
    """
    pairs = zone_pair_duration_spread(clean, [50]).where((F.col("trips") >= min_trips) & (F.col("pulocationid") != F.col("dolocationid")))
    legs = stage(pairs.select(F.col("pulocationid").alias("from_zone"), F.col("dolocationid").alias("to_zone"), F.col("q50").alias("direct_min")), "legs")
    quickest = shortest_totals(legs, "from_zone", "to_zone", "direct_min").withColumnRenamed("direct_min", "travel_min")
    return quickest.join(legs, ["from_zone", "to_zone"], "left")


def refunded_trips(tagged: DataFrame) -> DataFrame:
    """Every refund, and whether the trip that it cancels still counts as revenue.

    A refund repeats its trip with the total's sign reversed. Since both are
    deduplicated, grouping by the amount without its sign brings at most these two together.
    """
    trip = ["vendorid", "pickup_ts", "dropoff_ts", "pulocationid", "dolocationid", "trip_distance"]
    total = F.col("total_amount")
    pairs = tagged.groupBy(*trip, F.abs(total).alias("amount")).agg(
        F.count_if(total < 0).alias("refunds"), F.max(F.when(total > 0, F.col("reject_reason"))).alias("reason")
    )
    cancelled = F.when(F.col("reason").isNull(), "none").when(F.col("reason") == "", "clean").otherwise("quarantined")
    return pairs.where("refunds > 0").select(*trip, (-F.col("amount")).alias("total_amount"), cancelled.alias("cancelled"))


def shareable_trips(clean: DataFrame, max_gap_min: float = 5) -> DataFrame:
    """Per pickup and dropoff zone, the most pairs of trips that could have shared a cab, and the share of trips saved.

    Two trips can share if they start at most ``max_gap_min`` minutes apart. Where each
    start follows the one before within that time, neighbours can pair up, so
    such a series of n trips gives n / 2 pairs, rounded down, and no choice of
    pairs gives more. Trips that start at the same moment are counted first; a
    route has no more rows to order than moments at which trips start.
    """
    route = ["pulocationid", "dolocationid"]
    starts = clean.where("pulocationid is not null and dolocationid is not null").groupBy(*route, "pickup_ts").agg(F.count("*").alias("n"))
    order = Window.partitionBy(*route).orderBy("pickup_ts")
    at = F.unix_micros("pickup_ts")
    apart = F.coalesce(at - F.lag(at).over(order) > F.lit(max_gap_min) * 60_000_000, F.lit(True))
    series = starts.withColumn("apart", apart.cast("int")).withColumn("series", F.sum("apart").over(order)).groupBy(*route, "series").agg(F.sum("n").alias("n"))
    pairs = series.groupBy(*route).agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("shared_pairs"))
    # Whole numbers in decimals, so that halves are exact.
    saved = F.round(F.lit(100) * F.col("shared_pairs").cast("decimal(18,0)") / F.col("trips").cast("decimal(18,0)"), 1)
    return pairs.select(*route, "trips", "shared_pairs", saved.cast("double").alias("pct_saved"))
