"""Jobs over the published tables: registration, partition recovery, preview and ad hoc SQL."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.plans import catalog
from fareline.plans.refine import ALL_TABLES, SILVER_TABLES, RefineReport, refine

DEFAULT_DATABASE = "fareline"


def publish(spark: SparkSession, raw: DataFrame, zone_text: DataFrame, out_root: str, database: str) -> RefineReport:
    """Refine and publish all five tables under ``out_root``, registered in ``database``.

    The gate is evaluated and reported, but does not block publication here:
    these jobs are about making published folders visible to SQL.
    """
    return refine(spark, raw, zone_text, out_root, database=database, enforce_gate=False, gate_blocks=False)


def visible_tables(spark: SparkSession, database: str) -> DataFrame:
    """Per table: its partition column (null for gold) and the rows a SQL count returns."""
    parts = []
    for name in ALL_TABLES:
        partition = "pickup_date" if name in SILVER_TABLES else None
        parts.append(
            spark.sql(f"SELECT count(*) AS visible_rows FROM `{database}`.`{name}`").select(
                F.lit(name).alias("table_name"), F.lit(partition).cast("string").alias("partition_column"), "visible_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def rows_per_date(spark: SparkSession, database: str) -> DataFrame:
    """Rows per (silver table, pickup_date) as SQL sees them, after recovering every partition folder."""
    parts = []
    for name in SILVER_TABLES:
        catalog.recover_partitions(spark, f"{database}.{name}")
        parts.append(
            spark.table(f"`{database}`.`{name}`")
            .groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "pickup_date", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def preview(spark: SparkSession, database: str, n: int = 10) -> DataFrame:
    """A quick look at the clean table: any ``n`` rows, through SQL."""
    return spark.sql(f"SELECT * FROM `{database}`.`clean_trips` LIMIT {int(n)}")


def borough_revenue_sql(database: str) -> str:
    """Ad hoc SQL over silver and gold in place: per pickup borough, clean trips, revenue and slot leaders."""
    return f"""
    SELECT c.pu_borough,
           count(*) AS trips,
           round(sum(c.total_amount), 2) AS revenue,
           max(z.leaders) AS slot_leader_rows
    FROM `{database}`.`clean_trips` c
    LEFT JOIN (
        SELECT pu_borough, count(*) AS leaders
        FROM `{database}`.`zone_hour_earnings`
        WHERE rank_in_slot = 1
        GROUP BY pu_borough
    ) z ON c.pu_borough <=> z.pu_borough
    GROUP BY c.pu_borough
    """
