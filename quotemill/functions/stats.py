"""Statistical aggregates that handle degenerate series without raising.

Spark's ``corr`` raises on constant input, which is common for policy rates, and comparing the variance to zero
is unreliable due to floating-point error. Constant series are detected by comparing min and max instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, var_pop, when

from quotemill.functions import ColumnOrName

TRADING_DAYS_PER_WEEK = 5
TRADING_DAYS_PER_MONTH = 21
TRADING_DAYS_PER_YEAR = 252


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation of non-null pairs. Returns null if either input is constant."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Compute the least-squares slope of ``y`` on ``x`` for non-null pairs. Returns null if ``x`` is constant."""
    return when(has_multiple_values(x), try_divide(covar_pop(x, y), var_pop(x)))


def annualize_volatility(
    daily_stddev: Column, periods_per_year: int = TRADING_DAYS_PER_YEAR
) -> Column:
    """Annualize the standard deviation of daily returns."""
    return daily_stddev * math.sqrt(periods_per_year)
