"""Add the derived trip fields used by the rules and the gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline import trips
from fareline.functions import derive


def add_trip_features(df: DataFrame) -> DataFrame:
    """Append duration_min, avg_mph, pickup_date, pickup_hour, day_of_week, distance_band, tip_pct, is_airport_trip."""
    duration = derive.duration_minutes("pickup_ts", "dropoff_ts")
    with_duration = df.withColumn("duration_min", duration)
    return with_duration.select(
        *df.columns,
        "duration_min",
        derive.speed_mph("trip_distance", "duration_min").alias("avg_mph"),
        F.to_date("pickup_ts").alias("pickup_date"),
        F.hour("pickup_ts").alias("pickup_hour"),
        derive.day_of_week("pickup_ts").alias("day_of_week"),
        derive.banded("trip_distance", trips.DISTANCE_EDGES, trips.DISTANCE_LABELS, trips.UNKNOWN_DISTANCE).alias(
            "distance_band"
        ),
        derive.guarded_ratio("tip_amount", "fare_amount").alias("tip_pct"),
        derive.any_true(
            F.col("ratecodeid").isin(*trips.AIRPORT_RATE_CODES), F.col("airport_fee") > 0
        ).alias("is_airport_trip"),
    )
