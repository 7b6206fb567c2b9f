"""Incremental updates to warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.functions.dates import time_range_conditions
from quotemill.jobs import increments
from quotemill.jobs.collection import Collector
from quotemill.jobs.star import store_indicator_fact, store_price_fact
from quotemill.operators.collection import collect_indicators, collect_prices
from quotemill.plans.market_data import MarketData
from quotemill.settings import DEFAULT_DATE_RANGE, DateRange, utc_midnight


def merge_price_increment(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Write the price fact table, upsert the newly landed bars and return every row with its change type."""
    data = MarketData(spark, data_dir, days)
    warehouse = data.warehouse_with_symbols()
    store_price_fact(warehouse, data.raw_prices, days)
    payloads = data.read_for_parsing(schemas.PRICE_PAYLOADS)
    incoming = collect_prices(payloads, data.roster, start=days.start).records
    loaded_at = increments.merge_bars(
        warehouse, increments.prepare_new_bars(warehouse, incoming, days)
    )
    changes = increments.read_bar_changes(warehouse, loaded_at)
    return changes.select(
        "ticker", "full_date", *schemas.FACT_MEASURES, "collected_at", "change"
    )


def merge_indicator_increment(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Write the indicator fact table, upsert the newly landed observations and report which values were revised."""
    data = MarketData(spark, data_dir, days)
    warehouse = data.warehouse_with_indicators()
    store_indicator_fact(warehouse, data.raw_indicators, days)
    payloads = data.read_for_parsing(schemas.INDICATOR_PAYLOADS)
    incoming = collect_indicators(payloads, data.catalog, days.start).records
    changes = increments.read_observation_changes(
        warehouse, increments.merge_observations(warehouse, incoming, days)
    )
    return changes.select(
        "indicator_code",
        "full_date",
        "value",
        "previous_value",
        "collected_at",
        "change",
    )


def merge_dim_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the symbol dimension and merge the newest roster into it, keeping departed tickers as inactive."""
    data = MarketData(spark, data_dir)
    warehouse = data.warehouse_with_symbols()
    increments.merge_symbols(
        warehouse, Collector(warehouse).roster(*map(data.read, schemas.ROSTER_SOURCES))
    )
    return warehouse.read(schemas.DIM_SYMBOL).drop("symbol_key")


def refresh_performance_increment(
    spark: SparkSession,
    data_dir: str,
    days: DateRange = DEFAULT_DATE_RANGE,
    cutoffs: Sequence[date] = (date(2023, 10, 1), date(2023, 12, 1)),
) -> DataFrame:
    """Build the performance mart as of the first cutoff, then refresh it to each later cutoff and to the present."""
    data = MarketData(spark, data_dir, days)
    warehouse = data.warehouse_with_symbols()
    initial_filter, *increment_filters = time_range_conditions(
        "collected_at", [utc_midnight(day) for day in cutoffs]
    )
    store_price_fact(warehouse, data.raw_prices.filter(initial_filter), days)
    increments.store_performance(warehouse)
    for increment_filter in increment_filters:
        increments.update_performance(
            warehouse, data.raw_prices.filter(increment_filter), days
        )
    return warehouse.read(increments.STORED_PERFORMANCE).select(
        *increments.STORED_PERFORMANCE.columns
    )
