"""Run history metrics derived from the execution and data quality audit logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from quotemill.functions.dates import utc_month
from quotemill.operators.groups import exact_median, union_all, with_running_total
from quotemill.session import materialize

TARGET_SECONDS = 30 * 60
CHECK_KEY = ("check_type", "target_table", "target_field")


def count_rows_per_run(execution_log: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Count the stage records, check results, distinct log IDs and processed records of each run."""
    entries = union_all(
        [
            execution_log.selectExpr(
                "execution_id", "log_id AS id", "true AS is_stage", "record_count"
            ),
            quality_log.selectExpr(
                "execution_id", "check_id AS id", "false AS is_stage"
            ),
        ]
    )
    return entries.groupBy("execution_id").agg(
        expr("count_if(is_stage) AS stage_rows"),
        expr("count_if(NOT is_stage) AS check_rows"),
        expr("count(DISTINCT id) AS distinct_ids"),
        expr("coalesce(sum(record_count), 0) AS record_total"),
    )


def summarize_stage_health(
    execution_log: DataFrame, target_seconds: float = TARGET_SECONDS
) -> DataFrame:
    """Summarize statuses, volumes and durations per month and stage. Rows differing only in ``log_id`` count once."""
    keys = ["run_month", "stage"]
    records = materialize(
        execution_log.drop("log_id")
        .distinct()
        .select(
            utc_month("started_at").alias("run_month"),
            "stage",
            "execution_id",
            "status",
            "record_count",
            expr(
                "if(ended_at >= started_at, (unix_micros(ended_at) - unix_micros(started_at)) / 1e6, NULL) seconds"
            ),
        )
    )
    counts = records.groupBy(*keys).agg(
        expr("count(*) AS records"),
        expr("count(DISTINCT execution_id) AS runs"),
        expr("count_if(status = 'failure') AS failures"),
        expr("count_if(status = 'warning') AS warnings"),
        expr("count_if(status = 'skipped') AS skips"),
        expr("coalesce(sum(record_count), 0) AS record_total"),
        expr("count_if(seconds IS NULL) AS unfinished"),
        count_if(col("seconds") > target_seconds).alias("over_target"),
    )
    return counts.join(exact_median(records, keys, "seconds"), keys, "left").selectExpr(
        "* EXCEPT (over_target, median)", "median AS median_seconds", "over_target"
    )


def find_warning_streaks(quality_log: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find streaks of at least ``min_runs`` consecutive runs in which a check did not pass.

    This is a gaps-and-islands query: runs in a streak share the same count of earlier passing runs. There are only
    a dozen checks, each spanning the full history, so the count uses a distributed running total, not a window.
    """
    runs = quality_log.groupBy(*CHECK_KEY, "execution_id").agg(
        F.min("checked_at").alias("run_at"),
        expr("int(every(result = 'pass')) AS passed"),
    )
    streaks = (
        with_running_total(runs, CHECK_KEY, ["run_at", "execution_id"], "passed")
        .filter("passed = 0")
        .groupBy(*CHECK_KEY, "total_before", "group_total")
        .agg(
            expr("min(struct(run_at, execution_id)) AS earliest"),
            expr("max(struct(run_at, execution_id)) AS latest"),
            count("*").alias("runs"),
        )
    )
    return streaks.filter(col("runs") >= min_runs).selectExpr(
        *CHECK_KEY,
        "earliest.execution_id AS first_run",
        "latest.execution_id AS last_run",
        "earliest.run_at AS first_at",
        "latest.run_at AS last_at",
        "runs",
        "total_before = group_total AS is_open",
    )
