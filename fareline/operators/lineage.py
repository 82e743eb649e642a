"""Row-level lineage: stable trip identifiers, and what became of every landed record."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline import trips
from fareline.functions.derive import null_aware_hash
from fareline.operators.dedupe import keep_smallest
from fareline.operators.features import add_trip_features
from fareline.operators.quality import tag_rejects
from fareline.schemas import DEDUPE_KEY, SURVIVOR_ORDER, TYPED_COLUMNS


class IdCollisionError(RuntimeError):
    """Two distinct keys received the same identifier."""


def key_hash(keys=DEDUPE_KEY):
    """64-bit id from the key values only; nulls are position-aware and -0.0 is read as 0.0."""
    return null_aware_hash(*[F.col(k) + F.lit(0.0) if k in ("trip_distance", "total_amount") else F.col(k) for k in keys])


def assign_trip_ids(typed_with_batch: DataFrame, keys=DEDUPE_KEY) -> DataFrame:
    """One row per deduplicated trip: trip_id, the key columns, and first_batch.

    first_batch is the batch with the earliest landed_at among the raw rows of
    the key (then the smallest batch_id). The survivor and the first batch are
    computed in the same aggregation as the deduplication.
    """
    first = F.min(F.struct("landed_at", "batch_id"))
    kept = keep_smallest(typed_with_batch, keys, SURVIVOR_ORDER, carry=[("_first", first)])
    return kept.select(key_hash(keys).alias("trip_id"), *keys, F.col("_first.batch_id").alias("first_batch"))


def id_collisions(with_ids: DataFrame, id_col: str = "trip_id") -> DataFrame:
    """Ids shared by more than one row (each row is a distinct key)."""
    return with_ids.groupBy(id_col).agg(F.count(F.lit(1)).alias("keys")).filter(F.col("keys") > 1)


def verify_unique_ids(with_ids: DataFrame, id_col: str = "trip_id") -> None:
    """Raise IdCollisionError if two keys share an id."""
    clash = id_collisions(with_ids, id_col).limit(5).collect()
    if clash:
        raise IdCollisionError("trip ids collide: " + ", ".join(str(r[id_col]) for r in clash))


def record_outcomes(typed_with_batch: DataFrame) -> DataFrame:
    """``batch_id, trip_id, outcome`` for every landed record, repeated ones included.

    The record that deduplication keeps is ``clean`` or ``quarantined``; of equal
    ones the earliest landed counts as kept. Any other is a ``copy`` if it
    equals the kept record, else it was ``replaced``.

    Equal records are counted before a trip's records are compared, so a
    record that landed a million times is a few rows. They are counted within
    each input partition, which bounds the number that a row stands for.
    """
    alike = typed_with_batch.withColumn("part", F.spark_partition_id()).groupBy(*TYPED_COLUMNS, "batch_id", "part")
    counted = alike.agg(F.count("*").alias("times"), F.min("landed_at").alias("landed_at"))
    trip = Window.partitionBy(*DEDUPE_KEY)
    placed = counted.withColumns(
        {
            "version": F.rank().over(trip.orderBy(*SURVIVOR_ORDER)),
            "place": F.row_number().over(trip.orderBy(*SURVIVOR_ORDER, "landed_at", "batch_id")),
        }
    )
    kept = F.when(F.col("reject_reason") == "", "clean").otherwise("quarantined")
    other = F.when(F.col("version") == 1, "copy").otherwise("replaced")
    tagged = tag_rejects(add_trip_features(placed), trips.ROW_RULES).withColumn("trip_id", key_hash())
    records = tagged.select("batch_id", "trip_id", "place", kept.alias("kept"), other.alias("other"), F.explode(F.sequence(F.lit(1), "times")).alias("n"))
    return records.select("batch_id", "trip_id", F.when((F.col("place") == 1) & (F.col("n") == 1), F.col("kept")).otherwise(F.col("other")).alias("outcome"))
