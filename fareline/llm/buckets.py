"""Deal documents into buckets of bounded size, so that tables can be looked up once per bucket instead of once per word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucketed(docs: DataFrame, id_col: str, text_col: str, chars: int) -> DataFrame:
    """``bucket, id, text`` with about ``chars`` characters a bucket; the number of buckets follows the corpus.

    A null text counts as empty. A document is never divided, so a bucket is
    larger where a single text is.
    """
    total = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return keyed.select(F.pmod(F.xxhash64("id", "text"), F.lit(total // chars + 1)).cast("int").alias("bucket"), "id", "text")
