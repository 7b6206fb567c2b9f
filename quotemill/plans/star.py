"""The star schema and the three data marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotemill import schemas
from quotemill.functions.dates import utc_day
from quotemill.jobs import star
from quotemill.jobs.increments import read_enriched_bars
from quotemill.jobs.marts import scorecard
from quotemill.operators.dimensions import (
    build_calendar_from_bounds,
    find_rejected_catalog_entries,
)
from quotemill.operators.macro import build_macro_mart
from quotemill.operators.performance import build_performance_mart
from quotemill.operators.risk import build_risk_mart
from quotemill.plans.market_data import MarketData
from quotemill.settings import HISTORY_START, DEFAULT_DATE_RANGE, DateRange


def dim_date(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Build the date dimension from ``start`` to the UTC date on which bars were last collected."""
    bounds = MarketData(spark, data_dir).raw_prices.agg(
        lit(start).alias("first_day"), utc_day(F.max("collected_at")).alias("last_day")
    )
    return build_calendar_from_bounds(bounds)


def dim_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per roster ticker with a stable surrogate key. This dimension is the allowlist for prices."""
    return MarketData(spark, data_dir).symbols


def dim_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid catalog code with a stable key. Warn on rejected entries and fail if none is valid."""
    return star.build_validated_indicator_dimension(MarketData(spark, data_dir).catalog)


def catalog_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries rejected from the indicator dimension, for the catalog maintainer to fix."""
    return find_rejected_catalog_entries(MarketData(spark, data_dir).catalog)


def fact_daily_price(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Write the latest bar per roster ticker and date to the price fact table, and return it with tickers."""
    data = MarketData(spark, data_dir, days)
    warehouse = data.warehouse_with_symbols()
    star.store_price_fact(warehouse, data.raw_prices, days)
    return read_enriched_bars(warehouse).select(
        "date_key", "symbol_key", "ticker", *schemas.FACT_MEASURES
    )


def fact_economic_indicator(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Write the latest value per catalog indicator and date to the fact table, and return it with indicator codes."""
    data = MarketData(spark, data_dir, days)
    warehouse = data.warehouse_with_indicators()
    star.store_indicator_fact(warehouse, data.raw_indicators, days)
    return star.read_stored_observations(warehouse).select(
        "date_key", "indicator_key", "indicator_code", "value"
    )


def mart_performance(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute daily, weekly, monthly and cumulative returns per ticker and day."""
    data = MarketData(spark, data_dir, days)
    return build_performance_mart(data.bars, data.symbols)


def mart_risk(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute annualized volatility, annualized return and maximum drawdown per ticker."""
    data = MarketData(spark, data_dir, days)
    return build_risk_mart(data.prices, data.symbols)


def mart_macro(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute the correlation of each indicator's level with the equal-weight market return."""
    data = MarketData(spark, data_dir, days)
    return build_macro_mart(data.levels, data.returns, data.indicators)


def build_star_schema(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Write the dimension and fact tables, publish the marts, and return row counts for all eight."""
    return star.star_inventory(MarketData(spark, data_dir, days).warehouse_with_star())


def publish_marts(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Publish the marts over a stored star schema, and query them with SQL for a per-ticker scorecard."""
    MarketData(spark, data_dir, days).warehouse_with_star()
    return scorecard(spark)
