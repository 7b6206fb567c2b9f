"""One-month-ahead volatility forecasting."""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    lag,
    lead,
    lit,
    log,
    row_number,
    sqrt,
    stddev_samp,
    when,
)

from quotemill.functions.stats import (
    TRADING_DAYS_PER_MONTH,
    TRADING_DAYS_PER_WEEK,
    annualize_volatility,
)
from quotemill.models.vectors import filter_valid_returns
from quotemill.operators.series import date_ordered_window, cumulative_window
from quotemill.session import materialize

# Number of trailing returns in each volatility feature; None means the full history.
LOOKBACK_WINDOWS = {
    "week": TRADING_DAYS_PER_WEEK,
    "month": TRADING_DAYS_PER_MONTH,
    "quarter": 3 * TRADING_DAYS_PER_MONTH,
    "ever": None,
}
# Strength, in pseudo-observations, of the prior that next month's volatility equals the trailing quarter's.
PRIOR_SAMPLES = 10

# Avoids log(0) when the price is constant.
_LOG_OFFSET = 0.01
# Assumed log-volatility variance of the prior's pseudo-observations.
_PRIOR_VARIANCE = 0.1


def forecast_volatility(returns: DataFrame, start_date: date) -> DataFrame:
    """Return each ticker's predicted and realized next-month volatility at every month end from ``start_date``.

    A single heterogeneous autoregressive (HAR) model (Corsi, 2009) is fitted across all tickers, on months that ended
    before ``start_date``. Fitting in log space handles both low- and high-volatility tickers and targets the median,
    which minimizes absolute error. With less history, the forecast shrinks towards the trailing quarter's volatility.
    """
    samples = materialize(build_month_end_samples(returns))
    nonzero_samples = samples.filter(
        "trailing_volatility > 0 AND realized_volatility > 0"
    )
    intercept, weights = _fit_ridge_regression(
        nonzero_samples.filter(col("realized_on") < start_date)
    )
    estimate = (
        exp(
            intercept
            + sum(weight * _log_volatility(name) for name, weight in weights.items())
        )
        - _LOG_OFFSET
    )
    predicted = when(
        expr("trailing_volatility > 0"), greatest(estimate, lit(0.0))
    ).otherwise(0.0)
    return samples.filter(col("full_date") >= start_date).select(
        "ticker",
        "full_date",
        "trailing_volatility",
        "realized_volatility",
        predicted.alias("predicted_volatility"),
    )


def build_month_end_samples(returns: DataFrame) -> DataFrame:
    """Build the features and next-month volatility target at each ticker's last valid return of each month."""
    window = date_ordered_window("ticker")
    month_rows = TRADING_DAYS_PER_MONTH
    running_stats = filter_valid_returns(returns).withColumns(
        {
            "seen": row_number().over(window),
            "energy": F.sum(col("daily_return") ** 2).over(cumulative_window("ticker")),
            "trailing_volatility": annualize_volatility(
                stddev_samp("daily_return").over(window.rowsBetween(1 - month_rows, 0))
            ),
        }
    )

    def compute_volatility(lookback: int | None) -> Column:
        if lookback is None:
            return annualize_volatility(expr("sqrt(energy / seen)"))
        return annualize_volatility(
            sqrt((col("energy") - lag("energy", lookback, 0.0).over(window)) / lookback)
        )

    return running_stats.select(
        "ticker",
        "full_date",
        "seen",
        "trailing_volatility",
        *(
            compute_volatility(lookback).alias(name)
            for name, lookback in LOOKBACK_WINDOWS.items()
        ),
        lead("trailing_volatility", month_rows)
        .over(window)
        .alias("realized_volatility"),
        lead("full_date", month_rows).over(window).alias("realized_on"),
        lead("full_date").over(window).alias("next_date"),
    ).filter(
        f"seen >= {LOOKBACK_WINDOWS['quarter']} AND realized_on IS NOT NULL AND next_date > last_day(full_date)"
    )


def _log_volatility(column: str) -> Column:
    return log(col(column) + _LOG_OFFSET)


def _fit_ridge_regression(train: DataFrame) -> tuple[float, dict[str, float]]:
    """Fit a ridge regression on the driver from a single row of means and covariances aggregated by Spark."""
    names = [*LOOKBACK_WINDOWS, "realized_volatility"]
    summary = (
        train.select(*(_log_volatility(name).alias(name) for name in names))
        .selectExpr(
            "count(*) AS samples",
            f"array({', '.join(f'avg({name})' for name in names)}) AS means",
            f"array({', '.join(f'covar_pop({a}, {b})' for a, b in combinations_with_replacement(names, 2))}) AS upper",
        )
        .first()
    )
    means, upper_triangle = (
        np.nan_to_num(np.array(moments, float))
        for moments in (summary.means, summary.upper)
    )
    covariance = np.zeros((len(names), len(names)))
    covariance[np.triu_indices(len(names))] = covariance.T[
        np.triu_indices(len(names))
    ] = upper_triangle
    gram = summary.samples * (
        np.pad(covariance, (1, 0)) + np.outer([1, *means], [1, *means])
    )
    prior = np.array([0, *(name == "quarter" for name in LOOKBACK_WINDOWS)])
    penalty = PRIOR_SAMPLES * _PRIOR_VARIANCE
    coefficients = np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(prior)), gram[:-1, -1] + penalty * prior
    )
    return float(coefficients[0]), dict(
        zip(LOOKBACK_WINDOWS, coefficients[1:].tolist())
    )
