"""From raw documents to training data: drop junk, near-duplicates and repeated passages, mix the sources, encode.

Every stage takes the session, the documents its predecessor kept and the
folder of input tables. Its result is written to the shared folder and read
again, so a lost executor costs a re-read, not a rerun.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import jobs, mixing, pieces, quality, simhash, substrings
from fareline.llm.text import bound_batches
from fareline.session import stage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, radius=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that an earlier document holds; ``n_chars`` follows the text."""
    return substrings.remove_repeats(docs).select("row.*").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that the sources come in the wanted proportions."""
    return mixing.mixed_rows(docs, jobs.word_count("text"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed documents as piece ids."""
    return pieces.encode(docs, jobs.vocabulary())


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", drop_junk),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mixture", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet``."""
    bound_batches(spark)
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
