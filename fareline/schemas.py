"""Field lists and schemas of the trip records, as the API and the tables use them."""

from pyspark.sql import types as T

# The 19 trip fields the API delivers, in the API's own order.
RAW_FIELDS = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# Codes and counts, typed as whole numbers.
INT_FIELDS = ["vendorid", "passenger_count", "ratecodeid", "pulocationid", "dolocationid", "payment_type"]

# Distance and money, typed as doubles.
DOUBLE_FIELDS = [
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

TYPED_COLUMNS = INT_FIELDS + DOUBLE_FIELDS + ["pickup_ts", "dropoff_ts", "store_and_fwd_flag"]

# A trip has no identifier; these fields identify it for deduplication.
DEDUPE_KEY = ["vendorid", "pickup_ts", "dropoff_ts", "pulocationid", "dolocationid", "trip_distance", "total_amount"]

# Among rows sharing a key, the survivor is the smallest by these fields, in this order, nulls first.
SURVIVOR_ORDER = [
    "passenger_count",
    "ratecodeid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "store_and_fwd_flag",
]

DERIVED_COLUMNS = [
    "duration_min",
    "avg_mph",
    "pickup_date",
    "pickup_hour",
    "day_of_week",
    "distance_band",
    "tip_pct",
    "is_airport_trip",
]

FEATURE_COLUMNS = TYPED_COLUMNS + DERIVED_COLUMNS
TAGGED_COLUMNS = FEATURE_COLUMNS + ["reject_reason"]

# Declared column order of the clean silver table: the join keys first, the partition column last.
CLEAN_COLUMNS = (
    ["dolocationid", "pulocationid", "vendorid", "passenger_count", "ratecodeid", "payment_type"]
    + DOUBLE_FIELDS
    + ["pickup_ts", "dropoff_ts", "store_and_fwd_flag"]
    + ["duration_min", "avg_mph", "pickup_hour", "day_of_week", "distance_band", "tip_pct", "is_airport_trip"]
    + ["reject_reason", "pu_borough", "pu_zone", "do_borough", "do_zone", "pickup_date"]
)

# Quarantine keeps the tagged columns, no zone names, partition column last.
QUARANTINE_COLUMNS = [c for c in TAGGED_COLUMNS if c != "pickup_date"] + ["pickup_date"]

BATCH_COLUMNS = ["batch_id", "landed_at"]


def raw_schema(with_batch: bool = False) -> T.StructType:
    """All-string schema of the 19 raw fields, optionally with the batch columns."""
    fields = [T.StructField(name, T.StringType(), True) for name in RAW_FIELDS]
    if with_batch:
        fields += [
            T.StructField("batch_id", T.StringType(), True),
            T.StructField("landed_at", T.TimestampType(), True),
        ]
    return T.StructType(fields)