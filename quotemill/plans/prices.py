"""Returns, risk metrics, technical indicators and chart datasets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import market, performance, risk, technical
from quotemill.plans.market_data import MarketData
from quotemill.settings import DEFAULT_DATE_RANGE, DateRange

FIRST_HALF_OF_2023 = DateRange(date(2023, 1, 1), date(2023, 6, 30))


def market_return_daily(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Build the equal-weight market proxy: daily breadth, mean return and compounded level."""
    return market.build_market_proxy(MarketData(spark, data_dir, days).returns)


def market_beta(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute each ticker's beta, alpha and correlation against the equal-weight market."""
    return market.compute_betas(MarketData(spark, data_dir, days).returns)


def index_weighted_return(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute each index's holdings-weighted and equal-weighted daily returns from its current constituents."""
    data = MarketData(spark, data_dir, days)
    return market.compute_index_returns(
        data.returns, market.get_index_members(data.roster)
    )


def cross_market_correlation(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Correlate each sector's returns across countries, on the same day and with a one-weekday lag."""
    data = MarketData(spark, data_dir, days)
    return market.compute_cross_market_correlations(data.returns, data.symbols)


def rolling_risk(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute the running peak, current drawdown and rolling one-month volatility per ticker and day."""
    return risk.compute_daily_risk(MarketData(spark, data_dir, days).returns)


def drawdown_episodes(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Find each ticker's drawdown periods, with their depth, trough and recovery."""
    return risk.find_drawdown_periods(MarketData(spark, data_dir, days).prices)


def risk_by_year(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute risk metrics per ticker and calendar year for the volatility chart."""
    return risk.compute_yearly_risk(MarketData(spark, data_dir, days).prices)


def approx_value_at_risk(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per sector and year, for historical value at risk."""
    data = MarketData(spark, data_dir, days)
    return risk.estimate_return_quantiles(data.returns, data.symbols)


def period_bars(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Roll up daily bars to weeks, months, quarters and years, with each period's return."""
    return performance.roll_up_bars(MarketData(spark, data_dir, days).bars)


def returns_dashboard_slice(
    spark: SparkSession,
    data_dir: str,
    days: DateRange = DEFAULT_DATE_RANGE,
    shown: DateRange = FIRST_HALF_OF_2023,
    sectors: Sequence[str] | None = ("Software", "Banking"),
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Build the returns chart dataset for the selected dates, sectors and tickers. ``None`` disables a filter."""
    data = MarketData(spark, data_dir, days)
    return performance.compute_filtered_returns(
        data.raw_prices, data.symbols, days, shown, sectors, tickers
    )


def volume_trend(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compare daily volume with the ticker's moving average and its sector's total, for the volume chart."""
    data = MarketData(spark, data_dir, days)
    return performance.compute_relative_volume(data.bars, data.symbols)


def sector_comparison(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compare sectors by mean return and traded volume per quarter, per year and overall."""
    data = MarketData(spark, data_dir, days)
    return performance.compare_sectors(
        performance.with_daily_return(data.bars), data.symbols
    )


def top_movers_daily(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Return the top ten gainers and losers per market and day."""
    data = MarketData(spark, data_dir, days)
    return performance.get_top_movers(data.returns, data.symbols)


def rsi_14(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) per ticker and day."""
    return technical.compute_rsi(MarketData(spark, data_dir, days).prices)


def macd_signal(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute the 12/26/9 moving average convergence divergence (MACD) and its signal line per ticker and day."""
    return technical.compute_macd(MarketData(spark, data_dir, days).prices)
