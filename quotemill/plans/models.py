"""Correlation analysis, regressions and machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.models.bad_bars import detect_anomalous_bars
from quotemill.models.factors import principal_factors
from quotemill.models.pairs import (
    LINK_CORRELATION,
    linked_clusters,
    member_correlations,
)
from quotemill.models.peers import nearest_peers
from quotemill.models.regressions import macro_betas, robust_betas
from quotemill.models.risk_groups import risk_groups
from quotemill.models.sectors import classify_sectors
from quotemill.models.splits import adjust_for_splits
from quotemill.models.vectors import build_return_vectors
from quotemill.models.volatility import forecast_volatility
from quotemill.operators.macro import compute_indicator_levels
from quotemill.operators.market import get_index_members
from quotemill.operators.risk import compute_risk_metrics, build_risk_mart
from quotemill.plans.market_data import MarketData
from quotemill.settings import DEFAULT_DATE_RANGE, DateRange


def index_pair_correlation(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute the daily return correlation for each pair of tickers that share an index and at least 60 dates."""
    data = MarketData(spark, data_dir, days)
    return member_correlations(data.returns, get_index_members(data.roster), data.days)


def correlation_clusters(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Group strongly correlated tickers into connected components to reveal concentration risk."""
    data = MarketData(spark, data_dir, days)
    edges = member_correlations(
        data.returns,
        get_index_members(data.roster),
        data.days,
        at_least=LINK_CORRELATION,
    )
    return linked_clusters(edges, data.symbols)


def approx_correlated_peers(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Find each ticker's five approximate nearest neighbors by return correlation across the whole universe."""
    data = MarketData(spark, data_dir, days)
    return nearest_peers(build_return_vectors(data.returns), data.days)


def return_principal_factors(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute the top three principal factors of daily returns and each ticker's factor loadings."""
    data = MarketData(spark, data_dir, days)
    return principal_factors(build_return_vectors(data.returns), data.days)


def robust_beta(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Fit each ticker's market beta by robust regression, limiting the effect of bad prices and unadjusted splits."""
    data = MarketData(spark, data_dir, days)
    return robust_betas(data.returns, data.days)


def macro_factor_model(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Regress each ticker's daily return jointly on the market return, policy rate changes and inflation."""
    data = MarketData(spark, data_dir, days)
    return macro_betas(
        data.returns,
        compute_indicator_levels(data.observations, days.end, carry_non_trading=True),
    )


def risk_profile_clusters(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Cluster tickers into five groups by volatility, return and drawdown."""
    return risk_groups(compute_risk_metrics(MarketData(spark, data_dir, days).prices))


def sector_classifier(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Predict each ticker's sector from return co-movement, including tickers with no sector in the roster."""
    data = MarketData(spark, data_dir, days)
    return classify_sectors(data.returns, data.symbols)


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    days: DateRange = DEFAULT_DATE_RANGE,
    first_day: date = date(2023, 1, 1),
) -> DataFrame:
    """Forecast next-month volatility from ``first_day`` onward, using a model trained only on earlier bars."""
    return forecast_volatility(MarketData(spark, data_dir, days).returns, first_day)


def infer_split_adjustments(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Return each bar's price, back-adjusted for inferred splits where the adjusted close is missing."""
    return adjust_for_splits(MarketData(spark, data_dir, days).bars)


def split_adjusted_risk(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Build the risk mart from prices adjusted for inferred splits, so that splits do not count as drawdowns."""
    data = MarketData(spark, data_dir, days)
    prices = adjust_for_splits(data.bars).selectExpr(
        "ticker", "full_date", "adjusted_price AS price"
    )
    return build_risk_mart(prices, data.symbols)


def bad_bar_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank anomalous raw bars that pass the rule-based checks, with the reason each was flagged."""
    data = MarketData(spark, data_dir)
    return detect_anomalous_bars(data.raw_prices, data.symbols)
