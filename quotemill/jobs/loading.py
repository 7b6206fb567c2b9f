"""Warehouse table creation and full-refresh loads of the raw tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from quotemill.functions.text import normalize_code
from quotemill.schemas import RAW_DAILY_PRICE, WAREHOUSE_TABLES, Table
from quotemill.settings import utc_now
from quotemill.sources.parked_csv import write_staged_csv, read_staged_csv
from quotemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SUCCESS = "success"
WARNING = "warning"
SKIPPED = "skipped"
FAILURE = "failure"
STAGED_PRICE_COLUMNS = {
    name: dtype
    for name, dtype in RAW_DAILY_PRICE.columns.items()
    if name != "collected_at"
}


@dataclass(frozen=True)
class LoadResult:
    """Outcome of a table load. ``rows`` is the number of rows written and ``error`` is the error message, if any."""

    table: str
    status: str
    rows: int = 0
    error: str | None = None

    def raise_on_failure(self) -> None:
        """Raise ``RuntimeError`` if the load failed, for callers that require the table."""
        if self.status == FAILURE:
            raise RuntimeError(f"Loading {self.table} failed: {self.error}")


def create_tables(warehouse: Warehouse) -> None:
    """Create each missing warehouse table as an empty table with its schema. Existing tables are unchanged."""
    for table in WAREHOUSE_TABLES:
        warehouse.create(table)


def prepare_for_load(
    rows: DataFrame, collected_at: datetime | None = None
) -> DataFrame:
    """Cast ``date`` and ``*_date`` columns to dates (null if invalid) and add ``collected_at`` if it is missing."""
    updates = {
        name: col(name).try_cast("date")
        for name in rows.columns
        if name == "date" or name.endswith("_date")
    }
    if "collected_at" not in rows.columns:
        updates["collected_at"] = lit(collected_at or utc_now())
    return rows.withColumns(updates)


def load_table(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame | None,
    keep_stored: bool = False,
    per: str | None = None,
) -> LoadResult:
    """Overwrite a raw table with ``rows``, or append them if ``keep_stored`` is set. No cleaning is applied.

    If ``per`` names the symbol or code column, only existing rows whose key appears in ``rows`` are replaced.

    Empty input indicates a failed collection, so the existing rows are preserved. A failed write also preserves
    them, and its error is returned rather than raised. The input row count is reconciled against the written files.
    """
    if rows is None:
        return LoadResult(table.name, SKIPPED)
    try:
        observation = Observation()
        staged = warehouse.stage(
            table, prepare_for_load(rows).observe(observation, count("*").alias("rows"))
        )
        written_count = warehouse.read_folders(table, staged).count()
        input_count = observation.get["rows"]
        if input_count == 0:
            logger.warning("%s: nothing to load, keeping the stored rows", table.name)
            return LoadResult(table.name, SKIPPED)
        if per:
            join_key = normalize_code(per).alias("entity")
            existing_df = warehouse.read(table).select("*", join_key)
            incoming_keys = rows.select(join_key).distinct()
            staged += warehouse.stage(
                table, existing_df.join(incoming_keys, "entity", "left_anti")
            )
        warehouse.publish(table, staged, keep_stored and not per)
    except Exception as error:
        logger.error(
            "%s: load failed, keeping the stored rows: %s",
            table.name,
            summarize_error(error),
        )
        return LoadResult(table.name, FAILURE, error=str(error))
    if written_count != input_count:
        return LoadResult(
            table.name,
            WARNING,
            written_count,
            f"{input_count} rows were supplied but {written_count} were written",
        )
    return LoadResult(table.name, SUCCESS, written_count)


def stage_prices(bars: DataFrame, staging_dir: str) -> None:
    """Write collected price bars as CSV to a new staging directory, for use when the warehouse is not writable."""
    write_staged_csv(bars.select(*STAGED_PRICE_COLUMNS), staging_dir)


def load_staged_prices(
    warehouse: Warehouse, staging_dir: str, keep_other_tickers: bool = False
) -> LoadResult:
    """Load staged CSV price bars into the raw price table, setting ``collected_at`` to the load time.

    If ``keep_other_tickers`` is set, existing bars are preserved for tickers that are not in the staged data.
    """
    staged_df = read_staged_csv(warehouse.spark, staging_dir, STAGED_PRICE_COLUMNS)
    return load_table(
        warehouse,
        RAW_DAILY_PRICE,
        staged_df,
        per="symbol" if keep_other_tickers else None,
    )


def summarize_error(error: BaseException) -> str:
    """Return the first line of the error message, omitting the JVM stack trace that Spark appends."""
    return str(error).partition("\n")[0] or type(error).__name__
