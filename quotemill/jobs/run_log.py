"""Append-only execution and data quality audit logs, linked by each run's ``execution_id``."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, expr, lit

from quotemill.jobs.loading import FAILURE, SUCCESS, summarize_error
from quotemill.operators.quality import RESULT_COLUMNS
from quotemill.schemas import (
    DATA_QUALITY_LOG,
    EXECUTION_LOG,
    Table,
    conform_to_schema,
    ddl,
)
from quotemill.session import run_concurrently, create_small_dataframe
from quotemill.settings import utc_now
from quotemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def new_execution_id() -> str:
    """Generate an execution id: ``run-`` followed by eight random hexadecimal digits."""
    return f"run-{secrets.token_hex(4)}"


def append_stage_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Append records to the execution log with new UUIDs. ``record_count`` defaults to 0 and ``started_at`` to now."""
    _append(
        warehouse,
        EXECUTION_LOG,
        records,
        {"record_count": lit(0), "started_at": lit(utc_now())},
    )


def append_check_results(warehouse: Warehouse, results: DataFrame) -> None:
    """Append results to the quality log with new UUIDs. Null ``checked_at`` values all get the same current timestamp."""
    _append(warehouse, DATA_QUALITY_LOG, results, {"checked_at": lit(utc_now())})


def _append(
    warehouse: Warehouse, log_table: Table, df: DataFrame, defaults: dict[str, Column]
) -> None:
    if df.isEmpty():
        return
    (id_column,) = log_table.key
    updates = {
        id_column: expr("uuid()"),
        **{name: coalesce(name, value) for name, value in defaults.items()},
    }
    warehouse.append(
        log_table, conform_to_schema(df, log_table.stored_columns).withColumns(updates)
    )


@dataclass
class StageRecord:
    """Execution log entry for one pipeline stage and target."""

    stage: str
    target: str
    status: str = SUCCESS
    record_count: int = 0
    error_message: str | None = None
    started_at: datetime = field(default_factory=utc_now)
    ended_at: datetime | None = None


class RunLog:
    """Context manager that buffers a run's few stage records and check results and appends them on exit, even on error."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.execution_id = new_execution_id()
        self.stages: list[StageRecord] = []
        self.checks: list[Row] = []

    @property
    def failed(self) -> bool:
        """Whether any stage has failed."""
        return any(record.status == FAILURE for record in self.stages)

    def raise_on_failure(self, stage: str) -> None:
        """Raise ``RuntimeError`` if the given stage failed, for callers that require its output."""
        for record in self.stages:
            if record.stage == stage and record.status == FAILURE:
                raise RuntimeError(
                    f"{stage} {record.target} failed: {record.error_message}"
                )

    def record_checks(self, results: DataFrame) -> int:
        """Collect check results, log a warning per failure, buffer all for the quality log, and return their count."""
        checks = results.collect()
        for check in checks:
            if check.result != "pass":
                target = f"{check.target_table}.{check.target_field}"
                logger.warning(
                    "%s %s check of %s: %s",
                    self.execution_id,
                    check.check_type,
                    target,
                    check.detail,
                )
        self.checks.extend(checks)
        return len(checks)

    @contextmanager
    def stage(self, stage: str, target: str) -> Iterator[StageRecord]:
        """Time and record a stage. Any exception marks it failed; errors are suppressed and interrupts re-raised."""
        record = StageRecord(stage, target)
        try:
            yield record
        except BaseException as error:
            record.status, record.record_count, record.error_message = (
                FAILURE,
                0,
                str(error) or summarize_error(error),
            )
            logger.error("%s %s failed: %s", stage, target, summarize_error(error))
            if not isinstance(error, Exception):
                raise
        finally:
            record.ended_at = utc_now()
            self.stages.append(record)
            logger.info(
                "%s %s %s: %s (%d)",
                self.execution_id,
                stage,
                target,
                record.status,
                record.record_count,
            )

    def __enter__(self) -> RunLog:
        return self

    def __exit__(self, *_) -> None:
        spark = self.warehouse.spark
        stage_columns = {
            name: EXECUTION_LOG.stored_columns[name]
            for name in StageRecord.__annotations__
        }

        def build_log_df(rows, columns) -> DataFrame:
            single_partition_df = create_small_dataframe(
                spark, rows, ddl(columns)
            ).coalesce(1)
            return single_partition_df.withColumn(
                "execution_id", lit(self.execution_id)
            )

        run_concurrently(
            spark,
            [
                lambda: append_stage_records(
                    self.warehouse,
                    build_log_df(map(astuple, self.stages), stage_columns),
                ),
                lambda: append_check_results(
                    self.warehouse, build_log_df(self.checks, RESULT_COLUMNS)
                ),
            ],
        )
