"""What the text operators share: the definition of a word, and bounded batches for Python workers."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: a word is a longest run of anything else.
SPACE_CLASS = r"[\x20\x09-\x0D]"
#: A word with the white space behind it, in UTF-8.
WORD_AND_SPACE = re.compile(rf"[^{SPACE_CLASS[1:-1]}]+{SPACE_CLASS}*".encode())


def words(text: Column) -> Column:
    """The words of ``text`` in order, as an array; a null text has none."""
    parts = F.split(F.coalesce(text, F.lit("")), f"{SPACE_CLASS}+")
    return F.filter(parts, lambda word: word != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body (or a lambda in it) reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def utf8(text: str | None) -> bytes:
    """The UTF-8 bytes of a text; null counts as empty.

    ``bytes.split()`` and ``bytes.lower()`` follow ASCII rules, so they cut at
    exactly the white space of :func:`words` and lower-case only A-Z.
    """
    return text.encode("utf-8", "surrogatepass") if text else b""


def bound_batches(spark: SparkSession, megabytes: int = 4) -> None:
    """Limit the Arrow batches sent to Python workers by size, so that very long texts do not add up."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def read(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """``<tables_dir>/<table>.parquet`` with the given columns."""
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet").select(*columns)
