"""Daily refresh: validate and load landed responses into raw tables, then update the star schema, marts and audit logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from quotemill.jobs.collection import Collector, Landed
from quotemill.jobs.increments import extend_star
from quotemill.jobs.loading import FAILURE, LoadResult, create_tables, load_table
from quotemill.jobs.marts import publish_marts
from quotemill.jobs.run_log import RunLog
from quotemill.jobs.star import rebuild_star, row_counts
from quotemill.operators.groups import broadcast_if_small
from quotemill.operators.quality import check_table
from quotemill.schemas import (
    FACTS,
    RAW_DAILY_PRICE,
    RAW_ECONOMIC_INDICATOR,
    RAW_TABLES,
    RAW_UNIVERSE,
    Table,
    ddl,
)
from quotemill.session import run_concurrently, create_small_dataframe
from quotemill.settings import RunSettings
from quotemill.sources.warehouse import Warehouse


def refresh(
    warehouse: Warehouse, landed: Landed, settings: RunSettings | None = None
) -> RunLog:
    """Overwrite the raw tables with the landed data, rebuild the star schema from them, and return the run log.

    If a stage fails, it is logged and the run continues with the existing data: a failed collection preserves the
    previous raw table, and a failed write preserves the previous table version. Rerun to recover from any interruption.
    """
    return _FullRefresh(warehouse, landed, settings or RunSettings()).run()


def refresh_incrementally(
    warehouse: Warehouse, landed: Landed, settings: RunSettings | None = None
) -> RunLog:
    """Like ``refresh``, but add the landed data to the existing history instead of overwriting it.

    Responses only need to cover recent days, and tickers removed from the roster retain their history.
    """
    return _IncrementalRefresh(warehouse, landed, settings or RunSettings()).run()


class _FullRefresh:
    """A full refresh run. Prices depend on the roster and the transform on all loads; other stages run concurrently."""

    def __init__(
        self, warehouse: Warehouse, landed: Landed, settings: RunSettings
    ) -> None:
        self.warehouse = warehouse
        self.landed = landed
        self.settings = settings
        self.spark = warehouse.spark
        self.log = RunLog(warehouse)
        self.collector = Collector(warehouse, settings, self.log.execution_id)
        self.collected: dict[Table, DataFrame] = {}

    def run(self) -> RunLog:
        create_tables(self.warehouse)
        with self.log:
            run_concurrently(self.spark, [self._roster_then_prices, self._indicators])
            with self.log.stage("transform", "star_schema") as record:
                self.transform()
                fact_counts = row_counts(
                    {table.name: self.warehouse.read(table) for table in FACTS},
                    "table_name",
                )
                record.record_count = fact_counts.agg(F.sum("row_count")).first()[0]
        return self.log

    def load(self, table: Table) -> LoadResult:
        return load_table(self.warehouse, table, self.collected[table])

    def transform(self) -> None:
        rebuild_star(
            self.warehouse, self.landed.indicator_catalog, self.settings.calendar
        )

    def _roster_then_prices(self) -> None:
        sources = (
            self.landed.index_config,
            self.landed.ticker_overrides,
            self.landed.roster_payloads,
        )
        self._collect("universe", RAW_UNIVERSE, lambda: self.collector.roster(*sources))
        run_concurrently(
            self.spark, [lambda: self._check_and_load(RAW_UNIVERSE), self._prices]
        )

    def _prices(self) -> None:
        roster = self.collected[RAW_UNIVERSE]
        self._collect(
            "collect",
            RAW_DAILY_PRICE,
            lambda: self.collector.prices(self.landed.price_payloads, roster),
        )
        self._check_and_load(
            RAW_DAILY_PRICE, expected=self.collector.wanted_tickers(roster)
        )

    def _indicators(self) -> None:
        sources = self.landed.indicator_payloads, self.landed.indicator_catalog
        self._collect(
            "collect",
            RAW_ECONOMIC_INDICATOR,
            lambda: self.collector.indicators(*sources),
        )
        self._check_and_load(RAW_ECONOMIC_INDICATOR)

    def _collect(
        self, stage: str, table: Table, collect_fn: Callable[[], DataFrame]
    ) -> None:
        """Run a collection stage. An error or empty result fails it, and downstream stages get an empty DataFrame."""
        self.collected[table] = create_small_dataframe(
            self.spark, [], ddl(table.stored_columns)
        )
        with self.log.stage(stage, table.name) as record:
            df = collect_fn()
            record.record_count = df.count()
            if record.record_count:
                self.collected[table] = df
            else:
                record.status, record.error_message = FAILURE, "Nothing was collected"

    def _check_and_load(self, table: Table, expected: DataFrame | None = None) -> None:
        """Run the data quality checks and the load concurrently, since warnings never block a load."""

        def run_checks() -> None:
            with self.log.stage("validate", table.name) as record:
                record.record_count = self.log.record_checks(
                    check_table(self.collected[table], table.name, expected)
                )

        def run_load() -> None:
            with self.log.stage("load", table.name) as record:
                result = self.load(table)
                record.status, record.record_count, record.error_message = (
                    result.status,
                    result.rows,
                    result.error,
                )

        run_concurrently(self.spark, [run_checks, run_load])


class _IncrementalRefresh(_FullRefresh):
    def load(self, table: Table) -> LoadResult:
        """Overwrite the roster. For prices and indicators, append only records that have not been loaded yet."""
        if table is RAW_UNIVERSE:
            return super().load(table)
        collected_df = self.collected[table]
        # Filtering on the payload id range lets Parquet statistics skip files from earlier runs, whose ids differ.
        id_range = collected_df.agg(F.min("payload_id"), F.max("payload_id")).first()
        join_key = struct("payload_id", "date").alias("record")
        existing_keys = (
            self.warehouse.read(table)
            .filter(col("payload_id").between(*id_range))
            .select(join_key)
        )
        new_df = collected_df.select("*", join_key).join(
            broadcast_if_small(existing_keys), "record", "left_anti"
        )
        return load_table(self.warehouse, table, new_df, keep_stored=True)

    def transform(self) -> None:
        roster, *fact_inputs = (self.collected[table] for table in RAW_TABLES)
        extend_star(
            self.warehouse,
            roster,
            self.landed.indicator_catalog,
            *fact_inputs,
            self.settings.calendar,
        )
        publish_marts(self.warehouse)
