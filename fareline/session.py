"""Session helpers: pin the time zone and find the shared folder for intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Trip times are UTC wall-clock values; every job runs with the session zone pinned to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def at_least_shuffle_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Shuffles of the jobs run inside have this many partitions, unless the session's own number is larger.

    Adaptive execution would merge them again by their compressed size, which says little about their rows.
    """
    partitions = "spark.sql.shuffle.partitions"
    wanted = {partitions: str(number), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in wanted} if number > int(spark.conf.get(partitions)) else {}
    for name in usual:
        spark.conf.set(name, wanted[name])
    try:
        yield
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the cluster's ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, a laptop), a fresh
    local folder is made and registered as the checkpoint folder. On a cluster
    an unset folder is an error, because a machine-local folder is not visible
    to other executors and does not survive their loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareline-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or an object store)")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder of the shared folder and return the written table.

    Used where a job reads the same intermediate result several times: the
    upstream work runs once, later passes read compact columnar files, and
    the lineage is cut, so a lost executor costs a re-read instead of a rerun.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
