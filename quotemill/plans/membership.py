"""Queries on index membership history and survivorship bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.numbers import effective_price
from quotemill.operators.facts import PRICE_MEASURES, newest_bars
from quotemill.operators.membership import RosterHistory, compute_survivorship_bias
from quotemill.operators.performance import with_daily_return
from quotemill.plans.market_data import MarketData
from quotemill.schemas import ROSTER_PAYLOADS
from quotemill.settings import DEFAULT_DATE_RANGE, DateRange
from quotemill.sources.inputs import InputFolder


def index_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's membership periods in each index."""
    return _load_roster_history(spark, data_dir).periods()


def ticker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticker changes, which would otherwise split or drop a company's history."""
    return _load_roster_history(spark, data_dir).renamed_tickers()


def index_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each index's size, additions and removals per snapshot. Mass removals usually indicate a broken source."""
    return _load_roster_history(spark, data_dir).turnover()


def survivorship_bias(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Measure how much the current roster overstates each year's return versus point-in-time index membership."""
    data = MarketData(spark, data_dir, days)
    all_prices = newest_bars(data.raw_prices, days, PRICE_MEASURES).withColumn(
        "price", effective_price()
    )
    return compute_survivorship_bias(
        with_daily_return(all_prices),
        data.symbols,
        _load_roster_history(spark, data_dir).periods(),
    )


def _load_roster_history(spark: SparkSession, data_dir: str) -> RosterHistory:
    return RosterHistory(InputFolder(spark, data_dir).read_for_parsing(ROSTER_PAYLOADS))
