"""Shortest ways through a network of places."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import stage


def shortest_totals(legs: DataFrame, from_col: str, to_col: str, length_col: str) -> DataFrame:
    """Per ordered pair of different places that legs link: ``length_col``, the smallest total length of a chain of legs.

    Legs have lengths of zero or more; of several between two places the
    shortest counts. A chain of up to 2n legs is two of up to n, so the table of
    shortest chains is joined with itself until nothing gets shorter, at most once
    for each doubling up to the number of places. It holds places squared rows
    at most.
    """
    pair = ["from", "to"]
    tasks = legs.sparkSession.sparkContext.defaultParallelism
    named = legs.select(F.col(from_col).alias("from"), F.col(to_col).alias("to"), F.col(length_col).alias("length"))
    known = stage(named.where("from != to").groupBy(*pair).agg(F.min("length").alias("length")), "routes")
    places = known.select(F.explode(F.array(*pair))).distinct().count()
    for _ in range(places.bit_length()):
        ahead = known.select(F.col("from").alias("to"), F.col("to").alias("end"), F.col("length").alias("then"))
        chained = known.repartition(tasks, "from").join(ahead, "to").where("from != end")
        chained = chained.select("from", F.col("end").alias("to"), (F.col("length") + F.col("then")).alias("length"), F.lit(None).cast("double").alias("before"))
        either = known.withColumn("before", F.col("length").cast("double")).select(*pair, "length", "before").union(chained)
        shorter = stage(either.groupBy(*pair).agg(F.min("length").alias("length"), F.min("before").alias("before")), "routes")
        known = shorter.drop("before")
        if shorter.where("before is null or length < before").isEmpty():
            break
    return known.select(F.col("from").alias(from_col), F.col("to").alias(to_col), F.col("length").alias(length_col))
