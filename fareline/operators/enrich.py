"""Role-playing lookups: join one dimension to a fact table under several roles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; larger ones use a shuffle join.
BROADCAST_ROW_LIMIT = 1_000_000


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: dict,
    dim_rows: int | None = None,
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left-join ``dim`` to ``facts`` on fact_key = dim_key, adding dim columns renamed per ``columns``.

    Unmatched facts keep nulls and the row count is kept, provided the
    dimension key is unique (see ``fareline.sources.zones``). The dimension is
    broadcast only when its counted size ``dim_rows`` is known and within
    ``row_limit``; otherwise Spark plans a shuffle join (and adaptive execution
    may still switch to a broadcast at run time from measured sizes).
    """
    side = dim.select(F.col(dim_key).alias("_lookup_key"), *[F.col(src).alias(dst) for src, dst in columns.items()])
    if dim_rows is not None and dim_rows <= row_limit:
        side = F.broadcast(side)
    joined = facts.join(side, facts[fact_key] == side["_lookup_key"], "left")
    return joined.drop("_lookup_key")


def add_zone_names(facts: DataFrame, zones: DataFrame, zone_rows: int | None = None) -> DataFrame:
    """Add pu_borough, pu_zone from the pickup zone and do_borough, do_zone from the dropoff zone."""
    with_pickup = lookup_join(
        facts, zones, "pulocationid", "zone_id", {"borough": "pu_borough", "zone": "pu_zone"}, zone_rows
    )
    return lookup_join(
        with_pickup, zones, "dolocationid", "zone_id", {"borough": "do_borough", "zone": "do_zone"}, zone_rows
    )
