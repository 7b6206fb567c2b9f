"""Market, index and sector returns, and per-ticker statistics relative to the market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    product,
)

from quotemill.functions.dates import is_weekday, weekday_number
from quotemill.functions.numbers import finite_or_null
from quotemill.functions.stats import TRADING_DAYS_PER_YEAR, correlation, slope
from quotemill.operators.dimensions import normalize_roster, with_symbol_attributes
from quotemill.operators.groups import join_lookup
from quotemill.operators.universe import EXTRA_INDEX

BASE_LEVEL = 100.0


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Compute the equal-weight ``market_return`` for each date with returns. The result is small enough to broadcast."""
    valid_returns = returns.filter("daily_return IS NOT NULL")
    return valid_returns.groupBy("full_date").agg(
        avg("daily_return").alias("market_return")
    )


def build_market_proxy(returns: DataFrame) -> DataFrame:
    """Compute market breadth, the equal-weight return and the compounded market level for each date."""
    daily_stats = returns.groupBy("full_date").agg(
        count("daily_return").alias("tickers"),
        expr("count_if(daily_return > 0) AS advancers"),
        expr("count_if(daily_return < 0) AS decliners"),
        avg("daily_return").alias("market_return"),
    )
    # An unpartitioned window is safe here because only one row per date remains.
    running_window = Window.orderBy("full_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    growth = product(expr("1 + coalesce(market_return, 0)")).over(running_window)
    return daily_stats.withColumn("market_level", BASE_LEVEL * growth)


def compute_betas(returns: DataFrame) -> DataFrame:
    """Compute each ticker's least-squares beta, alpha and correlation against the equal-weight market."""
    valid_returns = returns.filter("daily_return IS NOT NULL")
    beta = slope("daily_return", "market_return")
    alpha = avg("daily_return") - beta * avg("market_return")
    return (
        valid_returns.join(
            broadcast(compute_market_returns(valid_returns)), "full_date"
        )
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            beta.alias("beta"),
            (alpha * TRADING_DAYS_PER_YEAR).alias("annualized_alpha"),
            correlation("market_return", "daily_return").alias("correlation"),
        )
    )


def get_index_members(roster: DataFrame) -> DataFrame:
    """Return one row per index and ticker with its highest finite weight, excluding force-included extras."""
    members = normalize_roster(roster).filter(col("index_source") != EXTRA_INDEX)
    return members.groupBy("index_source", "ticker").agg(
        F.max(finite_or_null("weight")).alias("weight")
    )


def compute_index_returns(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each index's daily return from its current members, weighted equally and by their positive weights.

    Returns are repartitioned by date before the join fans them out to indices. This avoids skew from tickers that
    are in every index, and if the members are small enough to broadcast, the joined rows are never shuffled.
    """
    returns_by_date = returns.filter("daily_return IS NOT NULL").repartition(
        "full_date"
    )
    weights = members.selectExpr(
        "index_source", "ticker", "if(weight > 0, weight, 0D) AS weight"
    )
    return (
        join_lookup(returns_by_date, weights, ["ticker"])
        .groupBy("index_source", "full_date")
        .agg(
            count("*").alias("members"),
            avg("daily_return").alias("equal_return"),
            F.sum("weight").alias("covered_weight"),
            expr(
                "try_divide(sum(weight * daily_return), sum(weight)) AS weighted_return"
            ),
        )
    )


def compute_cross_market_correlations(
    returns: DataFrame, symbols: DataFrame, lags: Sequence[int] = (0, 1)
) -> DataFrame:
    """Correlate each sector's daily return in one market with its return in another, ``lag_days`` weekdays later."""
    weekday_returns = returns.filter(
        is_weekday("full_date") & isnotnull("daily_return")
    )
    sector_returns = (
        with_symbol_attributes(
            weekday_returns, symbols.filter("sector IS NOT NULL"), "market", "sector"
        )
        .groupBy("sector", "market", "full_date")
        .agg(avg("daily_return").alias("move"))
        .withColumn("day", weekday_number("full_date"))
    )
    leading = sector_returns.withColumn(
        "lag_days", explode(lit(list(lags)))
    ).selectExpr(
        "sector",
        "day + lag_days AS day",
        "lag_days",
        "market AS lead_market",
        "move AS lead_move",
    )
    following = sector_returns.selectExpr(
        "sector", "day", "market AS follow_market", "move AS follow_move"
    )
    return (
        leading.join(following, ["sector", "day"])
        .filter("lead_market != follow_market")
        .groupBy("sector", "lead_market", "follow_market", "lag_days")
        .agg(
            count("*").alias("observations"),
            correlation("lead_move", "follow_move").alias("correlation"),
        )
    )
