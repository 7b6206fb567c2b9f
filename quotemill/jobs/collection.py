"""Ingest the roster, bars and observations from landed responses. Bad responses are quarantined and never fail a run."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, expr, lit, struct

from quotemill import schemas
from quotemill.operators.collection import collect_indicators, collect_prices
from quotemill.operators.dimensions import normalize_roster, get_roster_tickers
from quotemill.operators.universe import (
    assemble_roster,
    select_roster_sources,
    limit_distinct_tickers,
    parse_candidate_sources,
)
from quotemill.schemas import (
    PAYLOAD_QUARANTINE,
    RAW_DAILY_PRICE,
    RAW_ECONOMIC_INDICATOR,
    Table,
    ddl,
)
from quotemill.session import materialize, create_small_dataframe
from quotemill.settings import RunSettings
from quotemill.sources.inputs import InputFolder
from quotemill.sources.price_feed import validate_providers
from quotemill.sources.roster_feed import select_roster_rejects
from quotemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Landed:
    """Inputs for a run: three manually maintained reference tables and the payloads of three feeds."""

    index_config: DataFrame
    ticker_overrides: DataFrame
    indicator_catalog: DataFrame
    roster_payloads: DataFrame
    price_payloads: DataFrame
    indicator_payloads: DataFrame

    @classmethod
    def from_folder(
        cls, inputs: InputFolder, unavailable: Collection[Table] = ()
    ) -> Landed:
        """Read the inputs from a folder. Feeds listed in ``unavailable`` are treated as empty."""

        def read_feed(table: Table, reader) -> DataFrame:
            return (
                create_small_dataframe(inputs.spark, [], ddl(table.columns))
                if table in unavailable
                else reader(table)
            )

        return cls(
            inputs.read(schemas.INDEX_CONFIG),
            inputs.read(schemas.TICKER_OVERRIDES),
            inputs.read(schemas.INDICATOR_CATALOG),
            read_feed(schemas.ROSTER_PAYLOADS, inputs.read),
            read_feed(schemas.PRICE_PAYLOADS, inputs.read_for_parsing),
            read_feed(schemas.INDICATOR_PAYLOADS, inputs.read_for_parsing),
        )


class Collector:
    """Parses each feed once, materializes it to shared storage, and appends rejects to the quarantine table.

    Raises:
        ValueError: On construction, if the settings specify a price provider that has no parser.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        settings: RunSettings | None = None,
        execution_id: str | None = None,
    ):
        self.warehouse = warehouse
        self.settings = settings or RunSettings()
        self.execution_id = execution_id
        validate_providers(self.settings.providers)

    def roster(
        self, index_config: DataFrame, overrides: DataFrame, payloads: DataFrame
    ) -> DataFrame:
        """Build the roster with a ``position`` column. An index with no parseable source is reported and skipped."""
        candidates = materialize(parse_candidate_sources(index_config, payloads))
        reject_reason = expr("if(payload_id IS NULL, 'no_response', reason)")
        self._quarantine(
            select_roster_rejects(candidates.withColumn("reason", reject_reason))
        )
        return materialize(
            assemble_roster(select_roster_sources(candidates), overrides)
        )

    def wanted_tickers(self, roster: DataFrame) -> DataFrame:
        """Return distinct normalized tickers up to the symbol cap, ranked alphabetically if ``position`` is missing."""
        normalized = normalize_roster(roster)
        if "position" not in normalized.columns:
            normalized = normalized.withColumn("position", col("ticker"))
        return limit_distinct_tickers(
            normalized.select("ticker", "position"), self.settings.symbol_cap
        )

    def prices(self, payloads: DataFrame, roster: DataFrame) -> DataFrame:
        """Return raw bars for the tickers selected from ``roster``, which only requires a ``ticker`` column."""
        settings = self.settings
        tickers = self.wanted_tickers(roster)
        if (
            settings.symbol_cap
            and (ticker_count := get_roster_tickers(roster).count())
            > settings.symbol_cap
        ):
            logger.warning(
                "The symbol cap leaves out %d of %d tickers",
                ticker_count - settings.symbol_cap,
                ticker_count,
            )
        feed = collect_prices(
            payloads, tickers, settings.providers, settings.start, settings.end
        ).materialized()
        self._quarantine(feed.rejects)
        return feed.records.select(*RAW_DAILY_PRICE.stored_columns)

    def indicators(self, payloads: DataFrame, catalog: DataFrame) -> DataFrame:
        """Return raw observations for the indicators in ``catalog``, which only requires a ``code`` column."""
        feed = collect_indicators(
            payloads, catalog, self.settings.start, self.settings.end
        ).materialized()
        self._quarantine(feed.rejects)
        return feed.records.select(*RAW_ECONOMIC_INDICATOR.stored_columns)

    def _quarantine(self, rejects: DataFrame) -> None:
        quarantine_rejects(self.warehouse, rejects, self.execution_id)


def quarantine_rejects(
    warehouse: Warehouse, rejects: DataFrame, execution_id: str | None = None
) -> None:
    """Append rejected responses that are not already quarantined, and log a warning if there are any."""
    metrics = Observation()
    response_key = struct("feed", "payload_id", "entity", "source").alias("response")
    existing_keys = warehouse.read(PAYLOAD_QUARANTINE).select(response_key)
    new_rejects = rejects.select("*", response_key).join(
        existing_keys, "response", "left_anti"
    )
    observed_rejects = new_rejects.observe(
        metrics, count("*").alias("rejects"), collect_set("feed").alias("feeds")
    )
    warehouse.append(
        PAYLOAD_QUARANTINE,
        observed_rejects.withColumn("execution_id", lit(execution_id)),
    )
    if metrics.get["rejects"]:
        logger.warning(
            "Quarantined %d responses (%s)",
            metrics.get["rejects"],
            ", ".join(sorted(metrics.get["feeds"])),
        )
