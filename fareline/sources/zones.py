"""The zone lookup dimension: read, validate, refuse repeated ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.parse import parse_int_strict


class DuplicateKeyError(ValueError):
    """A dimension key occurs more than once, which would multiply joined facts."""


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed zone CSV with every column as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def zone_dimension(zone_text: DataFrame) -> DataFrame:
    """zone_id (LocationID as an integer, unparseable: null), borough and zone exactly as given."""
    return zone_text.select(
        parse_int_strict("LocationID").alias("zone_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
    )


def scan_zone_lookup(zone_text: DataFrame, max_report: int = 10) -> tuple[DataFrame, int]:
    """Validated zone dimension and its row count.

    Raises DuplicateKeyError naming the repeated ids. The count proves the
    dimension's size before it is broadcast; the lookup is small by nature
    (a few hundred zones), so both checks are cheap.
    """
    dim = zone_dimension(zone_text)
    per_id = dim.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"))
    summary = per_id.agg(
        F.sum("n").alias("rows"),
        F.sort_array(F.collect_list(F.when(F.col("zone_id").isNotNull() & (F.col("n") > 1), F.col("zone_id")))).alias(
            "repeated"
        ),
    ).first()
    if summary["repeated"]:
        ids = ", ".join(str(i) for i in summary["repeated"][:max_report])
        raise DuplicateKeyError(f"zone lookup repeats zone_id {ids}")
    return dim, int(summary["rows"] or 0)


def zone_lookup_problems(zone_text: DataFrame) -> DataFrame:
    """One row per problem: LocationID as given, problem in repeated_id, bad_id, missing_borough, missing_zone."""
    key = F.trim(F.col("LocationID"))
    counted = zone_text.withColumn("_id_count", F.count(F.lit(1)).over(Window.partitionBy(key)))

    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == F.lit(""))

    problems = F.array(
        F.when(key.isNotNull() & (F.col("_id_count") > 1), F.lit("repeated_id")),
        F.when(parse_int_strict("LocationID").isNull(), F.lit("bad_id")),
        F.when(blank("Borough"), F.lit("missing_borough")),
        F.when(blank("Zone"), F.lit("missing_zone")),
    )
    return counted.select("LocationID", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
