"""Backfills that replay stored tables through the streaming jobs in batches, restarting the query between batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill import schemas
from quotemill.jobs.increments import STORED_RISK, read_enriched_bars
from quotemill.plans.market_data import MarketData
from quotemill.settings import DEFAULT_DATE_RANGE, DateRange
from quotemill.sources.inputs import InputFolder
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import alerts, ingest, prices, quality
from quotemill.streaming.runner import backfill

_RAW_BARS = {schemas.RAW_DAILY_PRICE: "collected_at"}


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price payloads as they land, and report each payload's outcome from the stored tables."""
    warehouse = Warehouse.scratch(spark)
    sources = {schemas.PRICE_PAYLOADS: "collected_at"}
    backfill(
        InputFolder(spark, data_dir),
        sources,
        lambda stream: ingest.start_payload_ingest(stream, warehouse),
    )
    return ingest.build_ingest_ledger(warehouse)


def stream_price_upsert(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Upsert a stream of raw bars into the price fact table, handling duplicates, late data and corrections."""
    warehouse = _backfill_raw_bars(
        MarketData(spark, data_dir, days), prices.start_price_upsert
    )
    return read_enriched_bars(warehouse).select(
        "ticker", "full_date", *schemas.FACT_MEASURES, "collected_at"
    )


def stream_latest_quote(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Maintain each ticker's latest price and daily change from a stream of raw bars."""
    warehouse = _backfill_raw_bars(
        MarketData(spark, data_dir, days), prices.start_latest_quotes
    )
    return warehouse.read(prices.LATEST_QUOTE).select(*prices.LATEST_QUOTE.columns)


def stream_risk_refresh(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Maintain each ticker's risk metrics from a stream of raw bars that may revise historical prices."""
    return _backfill_raw_bars(
        MarketData(spark, data_dir, days), prices.start_risk_refresh
    ).read(STORED_RISK)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of missing values, outliers, duplicates and late bars per provider and collection day."""
    warehouse = Warehouse.scratch(spark)
    backfill(
        InputFolder(spark, data_dir),
        _RAW_BARS,
        lambda stream: quality.start_quality_windows(stream, warehouse),
    )
    return warehouse.read(quality.QUALITY_WINDOWS)


def stream_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unhealthy stages to failed checks in the same run with a stream-stream join of the two audit logs."""
    warehouse = Warehouse.scratch(spark)
    sources = {
        schemas.EXECUTION_LOG: "started_at",
        schemas.DATA_QUALITY_LOG: "checked_at",
    }
    backfill(
        InputFolder(spark, data_dir),
        sources,
        lambda *streams: alerts.start_run_alerts(*streams, warehouse),
    )
    return warehouse.read(alerts.RUN_ALERTS)


def _backfill_raw_bars(
    data: MarketData, start: Callable[[DataFrame, Warehouse, DateRange], StreamingQuery]
) -> Warehouse:
    warehouse = data.warehouse_with_symbols()
    backfill(data, _RAW_BARS, lambda stream: start(stream, warehouse, data.days))
    return warehouse
