"""Ingest API page responses as they arrive; land each extraction's records once it completes.

Every micro-batch of request rows is appended to a request log (one folder
per micro-batch, rewritten as a whole if the micro-batch is replayed, and
split by extraction so that reading one extraction's requests prunes the
rest). The extractions the micro-batch touched are then replayed from the log with the
batch rules (``fareline.operators.paging``): their status is rewritten, and
the records of those that succeeded are written to one folder per
extraction, replacing any earlier copy, so records land once however often
pages were re-fetched or retried. Extractions that fail (so far) land
nothing and show as failed in the status table.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareline.operators import paging
from fareline.schemas import RAW_FIELDS
from fareline.session import pin_utc

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("extract_id", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("max_rows", T.IntegerType(), True),
        T.StructField("page_offset", T.LongType(), True),
        T.StructField("page_limit", T.IntegerType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)


def _paths(out_root: str) -> dict:
    root = out_root.rstrip("/")
    return {"log": f"{root}/requests", "status": f"{root}/status", "records": f"{root}/records"}


def _read(spark: SparkSession, path: str) -> DataFrame:
    """A table split by extraction; ids stay text even where they look like numbers."""
    found = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, T.StringType() if f.name == "extract_id" else f.dataType) for f in found]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def start_page_ingest(
    spark: SparkSession,
    source_root: str,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting request rows (Parquet files with the request log schema) from ``source_root``."""
    pin_utc(spark)
    paths = _paths(out_root)

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("extract_id").parquet(f"{paths['log']}/epoch={epoch_id}")
        touched = batch.select("extract_id").distinct()
        if touched.isEmpty():
            return
        log = _read(spark, paths["log"]).join(touched, "extract_id", "left_semi").drop("epoch")
        read = paging.read_pages(log)
        status = paging.extraction_status(log, read)
        (
            status.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("extract_id")
            .parquet(paths["status"])
        )
        records = paging.extraction_records(log, read)
        (
            records.hint("rebalance", "extract_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("extract_id")
            .parquet(paths["records"])
        )

    reader = spark.readStream.schema(API_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_root).writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.queryName(f"page_ingest_{uuid.uuid4().hex[:6]}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landed_records(spark: SparkSession, out_root: str) -> DataFrame:
    """Records of the extractions that are complete now, in the replay's column order.

    An extraction that a later answer made fail is left out, though its earlier records are still stored.
    """
    try:
        df = _read(spark, _paths(out_root)["records"])
    except AnalysisException:
        return spark.createDataFrame([], paging_record_schema())
    complete = extraction_report(spark, out_root).where("succeeded").select("extract_id")
    return df.join(complete, "extract_id", "left_semi").select("extract_id", "window_start", "record_no", *RAW_FIELDS)


def extraction_report(spark: SparkSession, out_root: str) -> DataFrame:
    """Current status of every extraction seen so far; failed ones have succeeded = false."""
    return _read(spark, _paths(out_root)["status"])


def paging_record_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("extract_id", T.StringType(), True),
            T.StructField("window_start", T.TimestampType(), True),
            T.StructField("record_no", T.LongType(), True),
        ]
        + [T.StructField(f, T.StringType(), True) for f in RAW_FIELDS]
    )
