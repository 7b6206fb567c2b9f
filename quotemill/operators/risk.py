"""Volatility and drawdown metrics per ticker: overall, yearly, daily and per drawdown period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    lead,
    max_by,
    percentile_approx,
    stddev_samp,
    when,
)

from quotemill.functions.numbers import relative_change
from quotemill.functions.stats import (
    TRADING_DAYS_PER_MONTH,
    TRADING_DAYS_PER_YEAR,
    annualize_volatility,
)
from quotemill.operators.dimensions import with_symbol_attributes
from quotemill.operators.performance import with_daily_return
from quotemill.operators.series import date_ordered_window, cumulative_window

RISK_METRICS = ("annualized_volatility", "annualized_return", "max_drawdown")
PUBLISHED_DECIMALS = 4
TAIL_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def with_drawdown(prices: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Add ``running_peak``, each series' cumulative maximum price, and ``drawdown``, the relative decline from it."""
    with_peaks = prices.withColumn(
        "running_peak", F.max("price").over(cumulative_window(*keys))
    )
    return with_peaks.withColumn("drawdown", relative_change("price", "running_peak"))


def compute_risk_metrics(
    prices: DataFrame,
    keys: Sequence[str] = ("ticker",),
    periods_per_year: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute the row count, annualized volatility, annualized return and maximum drawdown of each series.

    The annualized return scales the arithmetic mean and is not compounded. Grouping by the window's partition keys
    avoids a second shuffle.
    """
    volatility = annualize_volatility(stddev_samp("daily_return"), periods_per_year)
    metrics = (volatility, avg("daily_return") * periods_per_year, F.min("drawdown"))
    return (
        with_drawdown(with_daily_return(prices, keys), keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("trading_days"),
            *(
                F.round(metric, PUBLISHED_DECIMALS).alias(name)
                for name, metric in zip(RISK_METRICS, metrics)
            ),
        )
    )


def build_risk_mart(
    prices: DataFrame, symbols: DataFrame, join_key: str = "ticker"
) -> DataFrame:
    """Compute risk metrics over each ticker's full history and add its company name and sector."""
    enriched = compute_risk_metrics(prices, [join_key]).join(symbols, join_key)
    return enriched.select(
        "ticker", "company_name", "sector", "trading_days", *RISK_METRICS
    )


def compute_yearly_risk(prices: DataFrame) -> DataFrame:
    """Compute risk metrics per ticker and calendar year, treating each year as an independent series."""
    return compute_risk_metrics(
        prices.withColumn("year", expr("bigint(year(full_date))")), ["ticker", "year"]
    )


def compute_daily_risk(returns: DataFrame) -> DataFrame:
    """Compute each row's running peak, drawdown and rolling one-month volatility (null if any return is missing)."""
    month_window = date_ordered_window("ticker").rowsBetween(
        1 - TRADING_DAYS_PER_MONTH, 0
    )
    volatility = when(
        count("daily_return").over(month_window) == TRADING_DAYS_PER_MONTH,
        annualize_volatility(stddev_samp("daily_return").over(month_window)),
    )
    return with_drawdown(returns).select(
        "ticker",
        "full_date",
        "running_peak",
        "drawdown",
        volatility.alias("volatility_21"),
    )


def find_drawdown_periods(prices: DataFrame) -> DataFrame:
    """Return one row per period in which a ticker stayed below an earlier peak, using only positive prices."""
    drawdowns = with_drawdown(prices.filter("price > 0"))
    with_dates = drawdowns.withColumns(
        {
            "peak_date": F.max(expr("if(price = running_peak, full_date, NULL)")).over(
                cumulative_window("ticker")
            ),
            "next_date": lead("full_date").over(date_ordered_window("ticker")),
        }
    )
    return (
        with_dates.filter("price < running_peak")
        .groupBy("ticker", "peak_date")
        .agg(
            expr("min(struct(price, full_date)).full_date AS trough_date"),
            max_by("next_date", "full_date").alias("recovery_date"),
            F.min("drawdown").alias("depth"),
            count("*").alias("rows_under_water"),
        )
    )


def estimate_return_quantiles(
    returns: DataFrame,
    symbols: DataFrame,
    quantiles: Mapping[str, float] = TAIL_QUANTILES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate daily return quantiles per sector and year using mergeable sketches (rank error ``1 / accuracy``)."""
    approx_quantiles = (
        with_symbol_attributes(
            returns.filter("daily_return IS NOT NULL"), symbols, "sector"
        )
        .groupBy("sector", expr("bigint(year(full_date)) AS year"))
        .agg(
            count("*").alias("observations"),
            percentile_approx("daily_return", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
    )
    return approx_quantiles.selectExpr(
        "sector",
        "year",
        "observations",
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )
