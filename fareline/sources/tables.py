"""Reading input tables and writing the published tables.

Silver tables are written by pickup date with dynamic partition overwrite, so
a write replaces only the dates it holds. Gold tables are small snapshots
replaced as a whole.
"""

from pyspark.sql import DataFrame, SparkSession

# Trips that a task sorts or groups in memory; each takes up to 1.5 kB there.
ROWS_PER_TASK = 250_000


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None, spread: bool = False) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; ``columns`` prunes the scan.

    With ``spread``, an input that scans as fewer partitions than the cluster
    has cores (one large file with few row groups, say) is dealt round-robin
    over the cores first, so the per-row work after the scan (parsing, the
    partial aggregations) runs in parallel. An input of many files already
    scans in many partitions and is left alone.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if columns:
        df = df.select(*columns)
    if spread:
        df = spread_over_cores(df)
    return df


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions than that."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def task_count(df: DataFrame) -> int:
    """How many tasks ``df`` should be dealt to: all cores, or more where a task would hold too many rows.

    Rows are counted because bytes say little: Parquet and shuffle files pack a trip
    in anything from five to a hundred bytes.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "pickup_date", rebalance: bool = True) -> None:
    """Write by ``partition_col``, replacing only the partitions present in ``df``.

    The rows are rebalanced on the partition column first, so each write task
    holds few dates and a date is spread over several tasks only when it is
    large (adaptive execution splits it). Input already clustered by the
    partition column (such as a staged table written that way) can skip it.
    A null date lands in Spark's default partition folder.
    """
    if rebalance:
        df = df.hint("rebalance", partition_col)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def add_to_partitions(df: DataFrame, path: str, partition_col: str = "pickup_date") -> None:
    """Add rows to the partitions they belong to; what is stored there stays untouched."""
    df.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
