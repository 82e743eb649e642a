"""The refinement run: landed raw trips and the zone lookup to two silver tables, three gold tables and a gate.

Order of work:

1. Validate the zone lookup (a repeated id would multiply trips) and count it,
   which proves its size before it is broadcast.
2. Type, deduplicate, derive and tag every trip, add zone names, and stage the
   result once as Parquet in the shared folder. The
   deduplication shuffle runs once; everything after reads the staged table
   with column pruning, and the staged table cuts the lineage, so a lost
   executor costs a re-read of staged files, not a rerun of the shuffle.
3. Evaluate the six table checks over the staged clean rows. A failing gate
   publishes nothing.
4. Publish silver by pickup date (only the dates present are replaced), then
   gold snapshots, then register all five tables and their partitions.

Gold is recomputed from all clean rows on every run, because medians, ranks
and minimum support do not merge across runs.
"""

import datetime as _dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import trips
from fareline.operators.enrich import add_zone_names
from fareline.operators.quality import QualityGateError, dq_scorecard, quality_gate
from fareline.plans import catalog
from fareline.plans.gold import tipping_behavior, zone_hour_earnings
from fareline.plans.silver import tagged_trips
from fareline.schemas import CLEAN_COLUMNS, QUARANTINE_COLUMNS
from fareline.session import at_least_shuffle_partitions, new_work_dir, pin_utc
from fareline.sources.tables import task_count, write_partitioned
from fareline.sources.zones import scan_zone_lookup

log = logging.getLogger(__name__)

SILVER_TABLES = ["clean_trips", "quarantine_trips"]
GOLD_TABLES = ["zone_hour_earnings", "tipping_behavior", "dq_scorecard"]
ALL_TABLES = SILVER_TABLES + GOLD_TABLES


@dataclass
class RefineReport:
    """Outcome of one run: built row counts per table, the gate verdict and where tables went."""

    counts: dict
    passed: bool
    failed_checks: list
    published: bool
    locations: dict = field(default_factory=dict)
    database: str | None = None

    def rows(self):
        out = [(name, int(self.counts[name])) for name in ALL_TABLES]
        out.append(("gate", len(self.failed_checks)))
        return out


def stage_tagged(spark: SparkSession, raw: DataFrame, zones: DataFrame, zone_rows: int, stage_path: str) -> DataFrame:
    """Write every tagged trip, with zone names, once; return the staged table.

    Both steps of the deduplication sort the trips of each task. They are dealt out evenly before
    the first, and the shuffle before the second has as many partitions, so a task's share does not grow with the table.
    """
    tasks = task_count(raw)
    staged = add_zone_names(tagged_trips(raw.repartition(tasks)), zones, zone_rows)
    with at_least_shuffle_partitions(spark, tasks):
        staged.write.mode("overwrite").parquet(stage_path)
    return spark.read.parquet(stage_path)


def staged_clean(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("reject_reason") == F.lit("")).select(*CLEAN_COLUMNS)


def staged_quarantine(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("reject_reason") != F.lit("")).select(*QUARANTINE_COLUMNS)


def gold_frames(staged: DataFrame, run_date=None) -> dict:
    clean = staged_clean(staged)
    return {
        "zone_hour_earnings": zone_hour_earnings(clean),
        "tipping_behavior": tipping_behavior(clean),
        "dq_scorecard": dq_scorecard(staged, run_date),
    }


def refine(
    spark: SparkSession,
    raw: DataFrame,
    zone_text: DataFrame,
    out_root: str,
    run_date=None,
    database: str | None = "fareline",
    enforce_gate: bool = True,
    stage_root: str | None = None,
    gate_blocks: bool = True,
) -> RefineReport:
    """Run the whole refinement; publish under ``out_root`` only when the gate passes.

    With ``enforce_gate`` a failing gate raises QualityGateError after the
    report is logged; otherwise the report is returned with ``published``
    false. A rerun after a failure redoes all writes. ``gate_blocks=False``
    evaluates and reports the gate but publishes regardless (for inspecting
    a failing load); it implies no error.
    """
    pin_utc(spark)
    zones, zone_rows = scan_zone_lookup(zone_text)
    stage_path = f"{stage_root or new_work_dir(spark, 'refine-stage')}/tagged"
    staged = stage_tagged(spark, raw, zones, zone_rows, stage_path)

    gate = quality_gate(staged_clean(staged), trips.TABLE_CHECKS).first()
    failed = [n for n in (gate["failed_checks"] or "").split(",") if n]
    golds = gold_frames(staged, run_date)

    if failed and gate_blocks:
        split = staged.agg(
            F.count_if(F.col("reject_reason") == "").alias("clean_trips"),
            F.count_if(F.col("reject_reason") != "").alias("quarantine_trips"),
        ).first()
        counts = {"clean_trips": split["clean_trips"], "quarantine_trips": split["quarantine_trips"]}
        counts.update({name: df.count() for name, df in golds.items()})
        report = RefineReport(counts, False, failed, False)
        log.error("refinement gate failed: %s; counts %s", ",".join(failed), report.rows())
        if enforce_gate:
            raise QualityGateError(failed)
        return report

    root = out_root.rstrip("/")
    locations = {
        "clean_trips": f"{root}/silver/clean_trips",
        "quarantine_trips": f"{root}/silver/quarantine_trips",
    }
    silver = {"clean_trips": staged_clean(staged), "quarantine_trips": staged_quarantine(staged)}
    dates = catalog.dates_with_rows(staged)
    for name, df in silver.items():
        write_partitioned(df, locations[name])
        table = catalog.register_external(spark, database or "fareline_scratch", name, locations[name], "pickup_date", df.schema)
        # A date of this run replaces the date in both tables, also where one of them has no trip left for it.
        stale = catalog.dates_with_rows(spark.table(table)) & dates - catalog.dates_with_rows(df)
        catalog.empty_partitions(spark, table, sorted(stale))
    if database:
        for name, df in golds.items():
            locations[name] = catalog.publish_snapshot(spark, df, f"{root}/gold/{name}", database, name)
    else:
        version = f"v{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        for name, df in golds.items():
            locations[name] = f"{root}/gold/{name}/{version}"
            df.repartition(1).write.mode("errorifexists").parquet(locations[name])
    schemas = {name: df.schema for name, df in (silver | golds).items()}
    counts = {name: spark.read.schema(schemas[name]).parquet(loc).count() for name, loc in locations.items()}
    return RefineReport(counts, not failed, failed, True, locations, database)


def report_frame(spark: SparkSession, report: RefineReport) -> DataFrame:
    return spark.createDataFrame(report.rows(), "table_name string, rows bigint")
