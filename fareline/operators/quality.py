"""Row rules, quarantine split, table checks, the quality gate and the rule scorecard."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.rules import reason_column, rule_array


class QualityGateError(RuntimeError):
    """Raised when a table check fails; carries the names of the failing checks."""

    def __init__(self, failed_checks):
        self.failed_checks = list(failed_checks)
        super().__init__("quality gate failed: " + ",".join(self.failed_checks))


def tag_rejects(df: DataFrame, rules, reason: str = "reject_reason") -> DataFrame:
    """Add the comma-joined names of the violated rules ('' if none)."""
    return df.withColumn(reason, reason_column(rules))


def clean_rows(tagged: DataFrame, reason: str = "reject_reason") -> DataFrame:
    return tagged.filter(F.col(reason) == F.lit(""))


def quarantine_rows(tagged: DataFrame, reason: str = "reject_reason") -> DataFrame:
    return tagged.filter(F.col(reason) != F.lit(""))


def run_counts(tagged: DataFrame, reason: str = "reject_reason") -> DataFrame:
    """One row: total_rows, rejected_rows, clean_rows."""
    return tagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(reason) != F.lit("")).alias("rejected_rows"),
    ).select("total_rows", "rejected_rows", (F.col("total_rows") - F.col("rejected_rows")).alias("clean_rows"))


def _check_rows(agg_row: DataFrame, checks, group_cols=()) -> DataFrame:
    """Unpivot one-row-per-group check counts into one row per (group, check)."""
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("check_no"),
                F.lit(ck.name).alias("check_name"),
                F.col(f"_failed_{i}").alias("rows_failed"),
            )
            for i, ck in enumerate(checks)
        ]
    )
    return (
        agg_row.select(*group_cols, "rows_checked", F.inline(entries))
        .select(
            *group_cols,
            "check_no",
            "check_name",
            "rows_checked",
            "rows_failed",
            (F.col("rows_failed") == 0).alias("passed"),
        )
    )


def table_checks(df: DataFrame, checks, group_cols=()) -> DataFrame:
    """Evaluate every check in one pass: check_name, rows_checked, rows_failed, passed.

    With ``group_cols`` the checks run per group. An empty table passes every check.
    """
    aggs = [F.count(F.lit(1)).alias("rows_checked")] + [
        F.count_if(ck.failed()).alias(f"_failed_{i}") for i, ck in enumerate(checks)
    ]
    if group_cols:
        return _check_rows(df.groupBy(*group_cols).agg(*aggs), checks, group_cols).drop("check_no")
    return _check_rows(df.agg(*aggs), checks).orderBy("check_no").drop("check_no")


def quality_gate(df: DataFrame, checks) -> DataFrame:
    """Evaluate all checks over ``df`` in one pass and fold them into one gate row."""
    aggs = [F.count_if(ck.failed()).alias(f"_failed_{i}") for i, ck in enumerate(checks)]
    names = [F.when(F.col(f"_failed_{i}") > 0, F.lit(ck.name)) for i, ck in enumerate(checks)]
    return df.agg(*aggs).select(
        F.expr(" AND ".join(f"_failed_{i} = 0" for i in range(len(checks)))).alias("passed")
        if checks
        else F.lit(True).alias("passed"),
        F.concat_ws(",", *names).alias("failed_checks"),
    )


def enforce_gate(gate_row) -> None:
    """Raise QualityGateError when a collected gate row did not pass."""
    if not gate_row["passed"]:
        raise QualityGateError([n for n in gate_row["failed_checks"].split(",") if n])


def dq_scorecard(tagged: DataFrame, run_date=None, reason: str = "reject_reason") -> DataFrame:
    """Rows failing each rule, with the share of all rows, for one run date.

    One scan: each row contributes one entry per violated rule plus one null
    entry that counts every row, so the total arrives with the same
    aggregation instead of a second job.
    """
    rd: Column = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    if isinstance(run_date, date):
        rd = F.lit(run_date)
    entries = F.concat(rule_array(reason), F.array(F.lit(None).cast("string")))
    counts = tagged.select(F.explode(entries).alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    with_total = counts.withColumn("total_rows", F.max(F.when(F.col("rule").isNull(), F.col("n"))).over(everything))
    return with_total.filter(F.col("rule").isNotNull()).select(
        "rule",
        F.col("n").alias("rows_failed"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.round(F.try_divide(F.col("n") * 100.0, F.col("total_rows")), 3).alias("pct_of_total"),
        rd.alias("run_date"),
    )


def rule_counts_by(tagged: DataFrame, group_cols, reason: str = "reject_reason") -> DataFrame:
    """Rows per (group, rule), a row counting under each of its rules."""
    return (
        tagged.select(*group_cols, F.explode(rule_array(reason)).alias("rule"))
        .groupBy(*group_cols, "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
