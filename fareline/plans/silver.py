"""Silver: typed, deduplicated, feature-enriched and rule-tagged trips, split into clean and quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fareline import trips
from fareline.operators.conform import type_trips
from fareline.operators.dedupe import dedupe_trips
from fareline.operators.enrich import add_zone_names
from fareline.operators.features import add_trip_features
from fareline.operators.quality import clean_rows, quarantine_rows, tag_rejects
from fareline.schemas import CLEAN_COLUMNS, QUARANTINE_COLUMNS, RAW_FIELDS


def typed_trips(raw: DataFrame) -> DataFrame:
    return type_trips(raw)


def deduped_trips(raw: DataFrame) -> DataFrame:
    return dedupe_trips(type_trips(raw))


def featured_trips(raw: DataFrame) -> DataFrame:
    return add_trip_features(deduped_trips(raw))


def tagged_trips(raw: DataFrame) -> DataFrame:
    """Every deduplicated trip with its features and reject_reason."""
    return tag_rejects(featured_trips(raw), trips.ROW_RULES)


def clean_table(tagged: DataFrame, zones: DataFrame, zone_rows: int | None = None) -> DataFrame:
    """Clean trips with pickup and dropoff zone names, in the declared column order."""
    return add_zone_names(clean_rows(tagged), zones, zone_rows).select(*CLEAN_COLUMNS)


def quarantine_table(tagged: DataFrame) -> DataFrame:
    """Rejected trips with their reasons, no zone names, partition column last."""
    return quarantine_rows(tagged).select(*QUARANTINE_COLUMNS)


def clean_trips_frame(raw: DataFrame, zones: DataFrame, zone_rows: int | None = None) -> DataFrame:
    return clean_table(tagged_trips(raw), zones, zone_rows)


def table_schema(spark: SparkSession, name: str) -> StructType:
    """The columns and types of a silver table, as the refinement gives them; no job runs."""
    tagged = tagged_trips(spark.createDataFrame([], StructType([StructField(f, StringType()) for f in RAW_FIELDS])))
    if name == "quarantine_trips":
        return quarantine_table(tagged).schema
    return clean_table(tagged, spark.createDataFrame([], "zone_id int, borough string, zone string"), 0).schema
