"""What a place is worth when what follows from it counts too: expected totals of a chain of moves between places."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.aggregate import exact_sum
from fareline.session import stage

#: What is left out of a chain's total, as a share of the largest total: less than a double can tell.
REST = 1e-20


def chain_totals(moves: DataFrame, from_col: str, to_col: str, value_cols: list[str], follow_on: float) -> DataFrame:
    """Per ``from_col``: the number of ``moves``, and per value column the expected sum over a chain that starts there.

    A move is followed by another from the place where it ends with probability
    ``follow_on``. The totals T solve, for all places z together,
    T(z) = mean over z's moves of (value + follow_on * T(to)), with T = 0 where no
    move starts. Moves with a null place or value must be left out before.

    The chain is the sum over its steps, and n steps are the first n/2 and, from
    wherever those lead, n/2 more. So the table of links between places is
    joined with itself, each time doubling the steps that it covers, until
    ``follow_on ** n`` has vanished: nine joins for 0.9. The values are links to
    places of their own that are never left. Places are whole numbers; the links
    number places squared at most, however many moves there are.
    """
    if not 0 <= follow_on < 1:
        raise ValueError("follow_on must be a probability below 1")
    pairs = moves.groupBy(F.col(from_col).cast("long").alias("from"), F.col(to_col).cast("long").alias("to"))
    pairs = stage(pairs.agg(F.count("*").alias("n"), *(exact_sum(c).alias(c) for c in value_cols)), "chain-moves")
    places = pairs.groupBy("from").agg(F.sum("n").alias("moves"), *((F.sum(c) / F.sum("n")).alias(c) for c in value_cols))
    # The values get numbers below those of all places. Each leads to itself for good.
    lowest = pairs.agg(F.least(F.min("from"), F.min("to"))).first()[0] or 0
    ends = {c: lowest - n for n, c in enumerate(value_cols, 1)}
    follow = pairs.join(places.select("from", "moves"), "from").select("from", "to", (F.lit(follow_on) * F.col("n") / F.col("moves")).alias("weight"))
    earn = places.select("from", F.inline(F.array(*(F.struct(F.lit(end).alias("to"), F.col(c).alias("weight")) for c, end in ends.items()))))
    stay = moves.sparkSession.range(lowest - len(ends), lowest).select(F.col("id").alias("from"), F.col("id").alias("to"), F.lit(1.0).alias("weight"))
    links = stage(follow.union(earn).union(stay), "chain-links")
    tasks = moves.sparkSession.sparkContext.defaultParallelism
    for _ in range(math.ceil(math.log2(math.log(REST) / math.log(follow_on))) if follow_on else 0):
        further = links.select(F.col("from").alias("to"), F.col("to").alias("end"), F.col("weight").alias("then"))
        ahead = links.repartition(tasks, "from").join(further, "to")
        links = stage(ahead.groupBy("from", F.col("end").alias("to")).agg(F.sum(F.col("weight") * F.col("then")).alias("weight")), "chain-links")
    totals = links.groupBy("from").agg(*(F.sum(F.when(F.col("to") == end, F.col("weight"))).alias(f"chain_{c}") for c, end in ends.items()))
    kind = moves.schema[from_col].dataType
    return places.select("from", "moves").join(totals, "from").select(F.col("from").cast(kind).alias(from_col), "moves", *(f"chain_{c}" for c in value_cols))
