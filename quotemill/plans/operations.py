"""Warehouse operations: initialization, the daily refresh and audit log reports."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quotemill import schemas
from quotemill.jobs.collection import Landed
from quotemill.jobs.loading import SUCCESS, WARNING, create_tables
from quotemill.jobs.refresh import refresh, refresh_incrementally
from quotemill.jobs.run_log import RunLog, append_check_results, append_stage_records
from quotemill.jobs.star import row_counts, star_inventory
from quotemill.operators import run_history
from quotemill.plans.market_data import MarketData
from quotemill.session import run_concurrently, create_small_dataframe
from quotemill.settings import DEFAULT_DATE_RANGE, DateRange, RunSettings, utc_midnight
from quotemill.sources.inputs import InputFolder
from quotemill.sources.warehouse import Warehouse


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse, import the raw tables and logs, rerun initialization, and list its ten tables."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    create_tables(warehouse)
    input_tables = (*schemas.RAW_TABLES, *schemas.AUDIT_LOGS)
    run_concurrently(
        spark,
        [
            partial(warehouse.append, table, inputs.read(table))
            for table in input_tables
        ],
    )
    create_tables(warehouse)
    columns = [
        (table.name, ",".join(warehouse.stored_column_names(table)))
        for table in schemas.WAREHOUSE_TABLES
    ]
    counts = row_counts(
        {table.name: warehouse.read(table) for table in schemas.WAREHOUSE_TABLES},
        "table_name",
    )
    return create_small_dataframe(
        spark, columns, "table_name string, column_names string"
    ).join(counts, "table_name")


def full_refresh_run(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Run the daily refresh into an empty warehouse as of ``days.end``, and return its stored stage records."""
    landed = Landed.from_folder(InputFolder(spark, data_dir))
    return _read_stage_records(
        refresh(
            Warehouse.scratch(spark), landed, RunSettings(days.start, run_day=days.end)
        )
    )


def incremental_refresh_run(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Load landed payloads into a populated warehouse, preserving history, and return the stored stage records."""
    data = MarketData(spark, data_dir, days)
    warehouse = data.filled_warehouse()
    settings = RunSettings(days.start, run_day=days.end)
    return _read_stage_records(
        refresh_incrementally(warehouse, Landed.from_folder(data), settings)
    )


def refresh_with_cached_roster(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Refresh a populated warehouse with all roster sources unavailable, and report the outcome per table and view.

    No prices are requested without a roster, so the stored roster and bars are kept and only indicators are reloaded.
    """
    data = MarketData(spark, data_dir, days)
    warehouse = data.warehouse_with_raw_tables()
    landed = Landed.from_folder(
        data, unavailable=(schemas.ROSTER_PAYLOADS, schemas.PRICE_PAYLOADS)
    )
    log = refresh(warehouse, landed, RunSettings(days.start, run_day=days.end))
    log.raise_on_failure("transform")
    loaded = [
        record.target
        for record in log.stages
        if record.stage == "load" and record.status in (SUCCESS, WARNING)
    ]
    raw_counts = row_counts(
        {table.name: warehouse.read(table) for table in schemas.RAW_TABLES},
        "object_name",
    )
    outcome = when(col("object_name").isin(loaded), "replaced").otherwise("kept")
    star_counts = star_inventory(warehouse).selectExpr(
        "object_name", "'rebuilt' AS outcome", "row_count"
    )
    return star_counts.unionByName(raw_counts.withColumn("outcome", outcome))


def append_run_logs(
    spark: SparkSession, data_dir: str, archived_before: date = date(2022, 1, 1)
) -> DataFrame:
    """Import historical stage records and check results into new audit logs, and return row counts per run.

    Records before ``archived_before`` are appended first, then later ones. Records with a null timestamp come last
    and are timestamped on write; that batch is usually empty, in which case the write is skipped.
    """
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    cutoff = utc_midnight(archived_before)

    def import_log(table: schemas.Table, time_column: str, append_fn) -> None:
        records = inputs.read(table).drop(*table.key)
        timestamp = col(time_column)
        for predicate in (timestamp < cutoff, timestamp >= cutoff, timestamp.isNull()):
            append_fn(warehouse, records.filter(predicate))

    run_concurrently(
        spark,
        [
            partial(
                import_log, schemas.EXECUTION_LOG, "started_at", append_stage_records
            ),
            partial(
                import_log, schemas.DATA_QUALITY_LOG, "checked_at", append_check_results
            ),
        ],
    )
    return run_history.count_rows_per_run(*map(warehouse.read, schemas.AUDIT_LOGS))


def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs by month and stage: failures, skips, volumes, durations and overruns of the 30-minute target."""
    return run_history.summarize_stage_health(
        InputFolder(spark, data_dir).read(schemas.EXECUTION_LOG)
    )


def quality_warning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checks that warned in consecutive runs. These are easy to miss because warnings never block a load."""
    return run_history.find_warning_streaks(
        InputFolder(spark, data_dir).read(schemas.DATA_QUALITY_LOG)
    )


def _read_stage_records(log: RunLog) -> DataFrame:
    records = log.warehouse.read(schemas.EXECUTION_LOG).filter(
        col("execution_id") == log.execution_id
    )
    return records.select("stage", "target", "status", "record_count")
