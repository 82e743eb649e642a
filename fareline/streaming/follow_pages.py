"""Follow a paged API as a stream that goes on with the next page after a stop.

The stream reads a folder of page requests. Every micro-batch asks for its
pages, lands them, and queues a request for the page after each one that was
full. So the stream's checkpoint is the position reached in every extraction,
all extractions advance side by side, and a new one joins when
:func:`announce` adds its first request, also while the stream runs.

A micro-batch that was stopped before its pages were landed asks for them again.
One that was stopped later goes on from the landed pages and asks for nothing.
"""

import sys
import time
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareline.operators import paging
from fareline.schemas import RAW_FIELDS
from fareline.session import pin_utc
from fareline.sources import paged_api

#: A page to ask for; ``held`` is how many records the pages before it gave.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("max_rows", T.IntegerType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("held", T.LongType()),
    ]
)
PAGE_SCHEMA = T.StructType([*REQUEST_SCHEMA, T.StructField("size", T.IntegerType()), T.StructField("records", paging.RECORDS_TYPE)])

#: Adds ``records`` to page requests, an array as :func:`fareline.operators.paging.parse_page` gives it, or null without a valid answer.
Answers = Callable[[DataFrame], DataFrame]


def announce(extractions: DataFrame, root: str) -> None:
    """Queue the first page of each extraction: extract_id, window_start, window_end, page_limit, max_rows (null: no cap).

    Announcing an extraction again reads it again.
    """
    first = extractions.withColumns({"page_offset": F.lit(0), "held": F.lit(0)})
    first.select(*(F.col(f.name).cast(f.dataType) for f in REQUEST_SCHEMA)).write.mode("append").parquet(f"{root.rstrip('/')}/requests")


def api_answers(url: str, at_once: int, attempts: int = 3, timeout: float = 30, backoff: float = 1.0) -> Answers:
    """Answers of a live API. ``url`` may hold ``{extract}``, ``{offset}``, ``{limit}``, ``{start}`` and ``{end}``.

    ``at_once`` requests are under way at a time. A failed one is repeated up to
    ``attempts`` times, after ``backoff`` seconds that double each time.
    """
    cloudpickle.register_pickle_by_value(sys.modules[paged_api.__name__])

    def body(address: str) -> str | None:
        for attempt in range(attempts):
            if attempt:
                time.sleep(backoff * 2 ** (attempt - 1))
            status, text = paged_api.fetch_page(address, timeout)
            if status == 200:
                return text
        return None

    # Asking twice may give two answers, so the plan must not repeat the call.
    fetch = F.arrow_udf(lambda urls: pa.array(map(body, urls.to_pylist()), pa.string()), "string").asNondeterministic()

    def answers(requests: DataFrame) -> DataFrame:
        day = "yyyy-MM-dd'T'HH:mm:ss"
        values = {
            "extract": F.col("extract_id"),
            "offset": F.col("page_offset").cast("string"),
            "limit": F.col("page_limit").cast("string"),
            "start": F.date_format("window_start", day),
            "end": F.date_format("window_end", day),
        }
        address = F.lit(url)
        for name, value in values.items():
            address = F.replace(address, F.lit(f"{{{name}}}"), F.coalesce(value, F.lit("")))
        asked = requests.repartition(at_once).withColumn("body", fetch(address))
        return asked.withColumn("records", paging.parse_page("body")).drop("body")

    return answers


def logged_answers(pages: DataFrame) -> Answers:
    """Answers from a log of API requests, where a page's latest successful request counts."""
    read = paging.read_pages(pages).select("extract_id", "page_offset", "records")

    def answers(requests: DataFrame) -> DataFrame:
        # Extractions advance side by side, so they ask for few different offsets; other pages need not be shuffled.
        offsets = [r.page_offset for r in requests.select("page_offset").distinct().collect()]
        return requests.join(read.where(F.col("page_offset").isin(offsets)), ["extract_id", "page_offset"], "left")

    return answers


def follow_pages(spark: SparkSession, answers: Answers, root: str) -> StreamingQuery:
    """Start to read all extractions announced under ``root``, and those announced later, until the query is stopped.

    Reading an extraction ends with an empty page, one shorter than its
    limit, or the cap; records beyond the cap are cut. A page without a valid
    answer ends it too and is reported by :func:`failed_pages`.
    """
    pin_utc(spark)
    root = root.rstrip("/")

    def read_on(requests: DataFrame, batch_id: int) -> None:
        path = f"{root}/pages/batch={batch_id}"
        if _landed(spark, root).where(F.col("batch") == batch_id).isEmpty():
            room = F.greatest(F.coalesce(F.col("max_rows") - F.col("held"), F.size("records")), F.lit(0))
            size = F.when(F.col("records").isNotNull(), F.size("records"))
            kept = F.slice("records", F.lit(1), F.least(room, F.size("records")).cast("int"))
            sized = answers(requests.distinct()).withColumn("size", size)
            sized.withColumn("records", F.when(size.isNotNull(), kept)).select(*PAGE_SCHEMA.names).write.mode("overwrite").parquet(path)
            spark.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("append").parquet(f"{root}/landed")
        held = F.col("held") + F.col("size")
        goes_on = (F.col("size") >= F.col("page_limit")) & (F.col("max_rows").isNull() | (held < F.col("max_rows")))
        full = spark.read.schema(PAGE_SCHEMA).parquet(path).where(goes_on)
        further = full.withColumns({"page_offset": F.col("page_offset") + F.col("page_limit"), "held": held}).select(*REQUEST_SCHEMA.names)
        if not further.isEmpty():
            further.write.mode("overwrite").parquet(f"{root}/requests/after={batch_id}")

    requests = spark.readStream.schema(REQUEST_SCHEMA).option("recursiveFileLookup", True).parquet(f"{root}/requests")
    writer = requests.writeStream.foreachBatch(read_on).option("checkpointLocation", f"{root}/checkpoint")
    return writer.queryName(f"follow_pages_{uuid.uuid4().hex[:6]}").start()


def _landed(spark: SparkSession, root: str) -> DataFrame:
    """The micro-batches whose pages are complete."""
    try:
        return spark.read.schema("batch long").parquet(f"{root}/landed")
    except AnalysisException:
        return spark.createDataFrame([], "batch long")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    root = root.rstrip("/")
    landed = _landed(spark, root).distinct()
    if landed.isEmpty():
        return spark.createDataFrame([], PAGE_SCHEMA)
    schema = T.StructType([*PAGE_SCHEMA, T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(f"{root}/pages").join(landed, "batch", "left_semi")


def delivered_pages(spark: SparkSession, root: str) -> DataFrame:
    """``extract_id, page_offset, records`` per page read so far: how many records it delivered within the cap."""
    return _pages(spark, root).where("size is not null").select("extract_id", "page_offset", F.size("records").cast("long").alias("records"))


def delivered_records(spark: SparkSession, root: str) -> DataFrame:
    """The records read so far: extract_id, window_start, record_no and the 19 raw fields."""
    rows = _pages(spark, root).select("extract_id", "window_start", "held", F.posexplode("records").alias("place", "record"))
    return rows.select("extract_id", "window_start", (F.col("held") + F.col("place")).alias("record_no"), *(F.col(f"record.{f}").alias(f) for f in RAW_FIELDS))


def failed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The page at which each failed extraction stopped, with the number of records held before it."""
    return _pages(spark, root).where("size is null").select(*REQUEST_SCHEMA.names)
