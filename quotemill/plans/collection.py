"""Ingestion queries that parse landed payloads into the roster, raw bars and raw observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill import schemas
from quotemill.jobs.collection import Collector, quarantine_rejects
from quotemill.jobs.loading import (
    STAGED_PRICE_COLUMNS,
    load_staged_prices,
    load_table,
    stage_prices,
)
from quotemill.operators import universe
from quotemill.operators.groups import union_all
from quotemill.session import new_scratch_path
from quotemill.settings import RunSettings
from quotemill.sources import indicator_feed, price_feed, roster_feed
from quotemill.sources.inputs import InputFolder
from quotemill.sources.warehouse import Warehouse

_MEMBER_COLUMNS = (
    "payload_id",
    "row_no",
    "index_source",
    "ticker",
    "company_name",
    "sector",
)


def parse_quote_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse daily bars from JSON payloads keyed by date."""
    return _read_provider_bars(spark, data_dir, price_feed.QUOTE_JSON)


def parse_bar_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse daily bars from CSV payloads, regardless of column order."""
    return _read_provider_bars(spark, data_dir, price_feed.BAR_CSV)


def parse_indicator_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations from all indicator payloads, cataloged or not, keeping ``payload_id`` for lineage."""
    payloads = InputFolder(spark, data_dir).read_for_parsing(schemas.INDICATOR_PAYLOADS)
    observations = indicator_feed.parse_indicator_payloads(payloads).records
    return observations.select("payload_id", "indicator_code", "date", "value")


def parse_roster_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse index members from HTML pages."""
    return _read_roster_members(spark, data_dir, *roster_feed.PAGE_LAYOUTS).select(
        *_MEMBER_COLUMNS
    )


def parse_holdings_preamble_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse equity holdings from fund CSV files with a free-text preamble before the header."""
    return _read_roster_members(spark, data_dir, roster_feed.PREAMBLE_CSV).select(
        *_MEMBER_COLUMNS, "weight"
    )


def parse_holdings_plain_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse holdings from plain fund CSV files with varying header names."""
    return _read_roster_members(spark, data_dir, roster_feed.PLAIN_CSV).select(
        *_MEMBER_COLUMNS, "weight"
    )


def roster_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which headers were mapped to each field over time, to detect schema drift in a publisher's layout."""
    return roster_feed.summarize_header_usage(
        InputFolder(spark, data_dir).read_for_parsing(schemas.ROSTER_PAYLOADS)
    )


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable payloads from all three feeds and return the quarantine table."""
    read_payloads = InputFolder(spark, data_dir).read_for_parsing
    rejects = [
        price_feed.parse_price_payloads(read_payloads(schemas.PRICE_PAYLOADS)).rejects,
        roster_feed.select_roster_rejects(
            roster_feed.parse_roster_payloads(read_payloads(schemas.ROSTER_PAYLOADS))
        ),
        indicator_feed.parse_indicator_payloads(
            read_payloads(schemas.INDICATOR_PAYLOADS)
        ).rejects,
    ]
    warehouse = Warehouse.scratch(spark)
    quarantine_rejects(warehouse, union_all(rejects))
    return warehouse.read(schemas.PAYLOAD_QUARANTINE).select(
        *schemas.PAYLOAD_QUARANTINE.columns
    )


def roster_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source of each enabled index: fund holdings if configured and parseable, otherwise its page."""
    inputs = InputFolder(spark, data_dir)
    candidates = universe.parse_candidate_sources(
        inputs.read(schemas.INDEX_CONFIG), inputs.read(schemas.ROSTER_PAYLOADS)
    )
    return universe.select_roster_sources(candidates).select(
        "index_source", "outcome", "payload_id", "source", "member_rows"
    )


def collect_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticker roster: members of all enabled indices, plus manual inclusions, minus exclusions."""
    return _collect_roster(spark, data_dir).select(*universe.ROSTER_COLUMNS)


def cap_symbols(spark: SparkSession, data_dir: str, cap: int = 20) -> DataFrame:
    """Return the first ``cap`` distinct tickers in roster order (0 for no limit), to stay within a provider quota."""
    return universe.rank_selected_tickers(_collect_roster(spark, data_dir), cap).select(
        "pick_no", "ticker", "index_source"
    )


def collect_prices(
    spark: SparkSession, data_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Collect raw bars for the stored roster's tickers from both providers' payloads."""
    collector = Collector(Warehouse.scratch(spark), settings)
    inputs = InputFolder(spark, data_dir)
    bars = collector.prices(
        inputs.read_for_parsing(schemas.PRICE_PAYLOADS),
        inputs.read(schemas.RAW_UNIVERSE),
    )
    return bars.select(*schemas.RAW_DAILY_PRICE.columns)


def collect_indicators(
    spark: SparkSession, data_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Collect observations for the catalog's codes, load them into the raw indicator table and return the table."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    payloads = inputs.read_for_parsing(schemas.INDICATOR_PAYLOADS)
    observations = Collector(warehouse, settings).indicators(
        payloads, inputs.read(schemas.INDICATOR_CATALOG)
    )
    load_table(
        warehouse, schemas.RAW_ECONOMIC_INDICATOR, observations
    ).raise_on_failure()
    return warehouse.read(schemas.RAW_ECONOMIC_INDICATOR).select(
        *schemas.RAW_ECONOMIC_INDICATOR.columns
    )


def reload_prices_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all raw bars as CSV, as during a warehouse outage, then load the files and return the stored rows."""
    staging_path = new_scratch_path(spark, "parked")
    warehouse = Warehouse.scratch(spark)
    stage_prices(
        InputFolder(spark, data_dir).read(schemas.RAW_DAILY_PRICE), staging_path
    )
    load_staged_prices(warehouse, staging_path).raise_on_failure()
    return warehouse.read(schemas.RAW_DAILY_PRICE).select(*STAGED_PRICE_COLUMNS)


def _read_provider_bars(spark: SparkSession, data_dir: str, provider: str) -> DataFrame:
    payloads = (
        InputFolder(spark, data_dir)
        .read_for_parsing(schemas.PRICE_PAYLOADS)
        .filter(col("source") == provider)
    )
    bars = price_feed.parse_price_payloads(payloads).records
    return bars.select("payload_id", "symbol", "date", *price_feed.BAR_VALUES)


def _read_roster_members(
    spark: SparkSession, data_dir: str, *layouts: str
) -> DataFrame:
    payloads = InputFolder(spark, data_dir).read_for_parsing(schemas.ROSTER_PAYLOADS)
    return roster_feed.explode_roster_members(
        roster_feed.parse_roster_payloads(payloads.filter(col("layout").isin(*layouts)))
    )


def _collect_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return Collector(Warehouse.scratch(spark)).roster(
        *map(InputFolder(spark, data_dir).read, schemas.ROSTER_SOURCES)
    )
