"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of ``edges`` (columns ``a, b``); the root is the component's smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Stars
    form around the roots in a logarithmic number of rounds. The smallest
    neighbour is a partial aggregation and comes back by a join that adaptive
    execution can split, so a node with very many links is not a hot spot.
    Every round is written to the shared folder, which cuts the lineage.
    Null ends and self-links are ignored; an empty graph gives no rows.
    """
    links = stage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
        )
        following = stage(small, "links")
        if _same(links, following):
            roots = following.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        links = following


def _same(left: DataFrame, right: DataFrame) -> bool:
    """Whether two sets of links are equal, by row count and two order-free sums of hashes."""
    sums = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.sum(F.hash("b", "a").cast("long"))]
    return left.agg(*sums).first() == right.agg(*sums).first()
