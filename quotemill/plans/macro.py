"""Queries that relate economic indicators to market prices and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import macro
from quotemill.operators.facts import get_observation_versions
from quotemill.plans.market_data import MarketData
from quotemill.settings import DEFAULT_DATE_RANGE, DateRange


def indicator_forward_fill(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Forward-fill sparse observations to every trading day, both excluding and including weekend observations."""
    data = MarketData(spark, data_dir, days)
    return macro.forward_fill_indicators(data.observations, data.indicators, days)


def indicator_as_known(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Return each indicator's point-in-time value on each trading day, ignoring later releases and revisions."""
    data = MarketData(spark, data_dir, days)
    return macro.get_point_in_time_levels(
        get_observation_versions(data.raw_indicators, days), data.indicators, days
    )


def macro_overlay(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Join prices and returns to the policy rate and consumer price level as of each date, for the overlay chart."""
    data = MarketData(spark, data_dir, days)
    return macro.join_indicator_levels(data.returns, data.levels)


def indicator_sector_impact(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Estimate the sensitivity of each sector's monthly return to changes in each indicator."""
    data = MarketData(spark, data_dir, days)
    return macro.compute_sector_impact(data.observations, data.returns, data.symbols)


def indicator_lead_lag(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute lead-lag correlations between each indicator and the market, at offsets of up to a month."""
    data = MarketData(spark, data_dir, days)
    return macro.compute_lead_lag_correlations(data.levels, data.returns)


def rolling_macro_correlation(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute each indicator's rolling correlation with the market over a trailing trading year."""
    data = MarketData(spark, data_dir, days)
    return macro.compute_rolling_correlations(
        macro.join_levels_to_market_returns(data.levels, data.returns)
    )
