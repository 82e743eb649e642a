"""Gold aggregates over clean trips: zone earnings ranking and card tipping summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline import trips
from fareline.functions.aggregate import exact_avg, exact_ratio_of_sums, exact_sum
from fareline.operators.metrics import dense_rank_within, join_on_groups, lower_quantile_exact, with_min_support
from fareline.session import stage

ZONE_HOUR_COLUMNS = [
    "pu_borough",
    "pu_zone",
    "day_of_week",
    "pickup_hour",
    "trips",
    "total_revenue",
    "avg_fare",
    "revenue_per_min",
    "avg_mph",
    "rank_in_slot",
]

TIPPING_COLUMNS = [
    "pu_borough",
    "pickup_hour",
    "distance_band",
    "is_airport_trip",
    "trips",
    "avg_tip_pct",
    "median_tip_pct",
    "pct_no_tip",
]


def known_borough(df: DataFrame, col: str = "pu_borough") -> DataFrame:
    """Drop rows whose borough is null or exactly the unknown label (case matters)."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != F.lit(trips.UNKNOWN_BOROUGH)))


def card_fares(df: DataFrame) -> DataFrame:
    """Card payments with a positive fare: the only trips whose tips are recorded."""
    return df.filter((F.col("payment_type") == trips.CARD_PAYMENT) & (F.col("fare_amount") > 0))


def zone_hour_earnings(clean: DataFrame, min_trips: int = trips.MIN_TRIPS_PER_GROUP, by=()) -> DataFrame:
    """Rank pickup zones by revenue per trip minute within each weekday and hour.

    ``by`` adds leading grouping columns (such as a month) to both the
    grouping and the ranking partition.
    """
    by = list(by)
    keys = by + ["pu_borough", "pu_zone", "day_of_week", "pickup_hour"]
    grouped = (
        known_borough(clean)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.round(exact_sum("total_amount"), 2).alias("total_revenue"),
            F.round(exact_avg("total_amount"), 2).alias("avg_fare"),
            F.round(exact_ratio_of_sums("total_amount", "duration_min"), 2).alias("revenue_per_min"),
            F.round(exact_avg("avg_mph"), 1).alias("avg_mph"),
        )
    )
    supported = with_min_support(grouped, min_trips)
    ranked = dense_rank_within(
        supported, by + ["day_of_week", "pickup_hour"], F.col("revenue_per_min").desc_nulls_last(), "rank_in_slot"
    )
    return ranked.select(*by, *ZONE_HOUR_COLUMNS)


def tipping_behavior(clean: DataFrame, min_trips: int = trips.MIN_TRIPS_PER_GROUP, exact_median: bool = False) -> DataFrame:
    """Card tipping by pickup borough, hour, distance band and airport flag.

    The median is approximate (mergeable sketch) by default; ``exact_median``
    gives the exact lower median instead, computed without ranking whole
    groups in one task. The groups are bounded by the zone lookup's boroughs
    x 24 hours x 5 bands x 2 flags, so their list is broadcast.
    """
    keys = ["pu_borough", "pickup_hour", "distance_band", "is_airport_trip"]
    cards = card_fares(clean)
    aggs = [
        F.count(F.lit(1)).alias("trips"),
        F.round(exact_avg(F.col("tip_pct") * 100), 2).alias("avg_tip_pct"),
        F.round(F.count_if(F.col("tip_amount") == 0) * 100.0 / F.count(F.lit(1)), 1).alias("pct_no_tip"),
    ]
    if not exact_median:
        aggs.append(F.round(F.percentile_approx("tip_pct", 0.5, 10000) * 100, 2).alias("median_tip_pct"))
        grouped = with_min_support(cards.groupBy(*keys).agg(*aggs), min_trips)
        return grouped.select(*TIPPING_COLUMNS)
    cards = stage(cards.select(*keys, "tip_pct", "tip_amount"), "tipping-input")
    grouped = with_min_support(cards.groupBy(*keys).agg(*aggs), min_trips)
    medians = lower_quantile_exact(
        join_on_groups(cards, grouped.select(*keys), keys, "left_semi", broadcast_right=True),
        keys,
        "tip_pct",
        0.5,
        "_median",
    )
    joined = join_on_groups(grouped, medians, keys, "left").select(
        *keys,
        "trips",
        "avg_tip_pct",
        F.round(F.col("_median") * 100, 2).alias("median_tip_pct"),
        "pct_no_tip",
    )
    return joined.select(*TIPPING_COLUMNS)
