"""Per-ticker regressions: an outlier-robust market beta, and a multi-factor model of market and macro changes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, size, try_divide, when

from quotemill.functions.dates import weekday_number
from quotemill.functions.stats import correlation, has_multiple_values
from quotemill.models.vectors import get_day_offsets, build_return_matrix
from quotemill.operators.groups import exact_median
from quotemill.operators.macro import pivot_levels_by_date
from quotemill.operators.market import compute_market_returns
from quotemill.operators.series import pack_series
from quotemill.session import materialize
from quotemill.settings import DateRange

HUBER_THRESHOLD = 0.02
MACRO_FACTORS = ("market", "rate", "inflation")

_MAX_STEPS = 10_000
_MIN_IMPROVEMENT = 1e-18
# Factors are treated as collinear if the determinant of their correlation matrix does not exceed this.
_COLLINEARITY_TOLERANCE = 1e-12


def robust_betas(
    returns: DataFrame,
    date_range: DateRange,
    min_returns: int = 60,
    threshold: float = HUBER_THRESHOLD,
) -> DataFrame:
    """Fit each ticker's ``alpha`` and ``beta`` against the median return of all tickers using Huber regression.

    The medians are only one value per calendar day, so they are sent to every task. Each series is then fitted to
    convergence within its partition, so the iterations require no shuffles.
    """
    series = materialize(
        pack_series(returns.filter("daily_return IS NOT NULL"), ["daily_return"])
    )
    exploded_returns = series.selectExpr("inline(arrays_zip(full_date, daily_return))")
    medians = exact_median(exploded_returns, ["full_date"], "daily_return").toArrow()
    market_returns = np.full(date_range.length, np.nan)
    market_returns[get_day_offsets(medians["full_date"].to_numpy(), date_range)] = (
        medians["median"].to_numpy()
    )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.full((batch.num_rows, 3), np.nan)
            for fit, ticker_returns in zip(
                fits, build_return_matrix(batch, date_range)
            ):
                is_valid = ~np.isnan(ticker_returns)
                if np.ptp(market_returns[is_valid]) > 0:
                    fit[:] = fit_huber_regression(
                        market_returns[is_valid], ticker_returns[is_valid], threshold
                    )
            counts = {
                "ticker": batch["ticker"],
                "observations": batch["daily_return"].value_lengths().cast(pa.int64()),
            }
            result_batch = pa.record_batch(
                counts | dict(zip(("alpha", "beta", "loss"), fits.T))
            )
            yield result_batch.filter(~np.isnan(fits[:, 0]))

    schema = (
        "ticker string, observations bigint, alpha double, beta double, loss double"
    )
    return series.filter(size("daily_return") >= min_returns).mapInArrow(
        fit_batches, schema
    )


def fit_huber_regression(
    x: np.ndarray, y: np.ndarray, threshold: float
) -> tuple[float, float, float]:
    """Minimize the total Huber loss and return the intercept, slope and loss.

    Newton's method gives outliers zero weight and converges in a few steps, but can overshoot. Iteratively reweighted
    least squares always descends, but slowly. ``damping`` interpolates between them as steps are accepted or rejected.

    Raises:
        ArithmeticError: If the fit does not converge within ``_MAX_STEPS``, far more than it should need.
    """
    centre, scale = x.mean(), x.std()
    design = np.column_stack([np.ones_like(x), (x - centre) / scale])
    coefs = np.array([np.median(y), 0.0])
    damping = 0.1
    for _ in range(_MAX_STEPS):
        residuals = y - design @ coefs
        clipped = np.clip(residuals, -threshold, threshold)
        weights = np.where(
            clipped == residuals,
            1.0,
            damping * threshold / np.maximum(np.abs(residuals), threshold),
        )
        neg_gradient = design.T @ clipped
        step = np.linalg.lstsq((design.T * weights) @ design, neg_gradient, rcond=None)[
            0
        ]
        if neg_gradient @ step <= _MIN_IMPROVEMENT:
            break
        # Compute the loss change per observation, because a huge outlier would mask it in the total loss.
        prediction_delta = design @ step
        new_clipped = np.clip(residuals - prediction_delta, -threshold, threshold)
        if (new_clipped - clipped) @ (
            residuals - (new_clipped + clipped) / 2
        ) < new_clipped @ prediction_delta:
            coefs = coefs + step
            damping = max(damping / 4, 1e-8)
        elif damping < 1:
            damping = min(damping * 16, 1.0)
        else:
            break
    else:
        raise ArithmeticError(
            f"The Huber fit has not converged after {_MAX_STEPS} steps"
        )
    residuals = y - design @ coefs
    clipped = np.clip(residuals, -threshold, threshold)
    return (
        coefs[0] - coefs[1] * centre / scale,
        coefs[1] / scale,
        clipped @ (residuals - clipped / 2),
    )


def macro_factors(returns: DataFrame, levels: DataFrame) -> DataFrame:
    """Return one row per weekday that has all three factors: market return, policy rate change and inflation."""
    current_levels = pivot_levels_by_date(levels).withColumn(
        "day", weekday_number("full_date")
    )
    prev_levels = current_levels.selectExpr(
        "day + 1 AS day", "policy_rate AS last_rate", "price_level AS last_level"
    )
    return (
        current_levels.join(prev_levels, "day")
        .join(compute_market_returns(returns), "full_date")
        .selectExpr(
            "full_date",
            "market_return AS market",
            "policy_rate - last_rate AS rate",
            "try_divide(price_level, last_level) - 1 AS inflation",
        )
        .dropna()
    )


def macro_betas(
    returns: DataFrame, levels: DataFrame, min_days: int = 250
) -> DataFrame:
    """Fit an OLS regression on the three factors per ticker. Estimates are null if the solution is not unique.

    The fit needs only means, standard deviations and correlations, which are plain aggregates. Solving on correlations
    standardizes factors of very different magnitudes, so the determinant measures their linear independence.
    """
    variables = (*MACRO_FACTORS, "own")
    moments = (
        returns.filter("daily_return IS NOT NULL")
        .withColumnRenamed("daily_return", "own")
        .join(broadcast(macro_factors(returns, levels)), "full_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            has_multiple_values("own").alias("own_varies"),
            *(expr(f"avg({name}) AS {name}_mean") for name in variables),
            *(expr(f"stddev_pop({name}) AS {name}_deviation") for name in variables),
            *(
                correlation(a, b).alias(f"{a}_{b}")
                for a, b in combinations(variables, 2)
            ),
        )
        .filter(col("observations") >= min_days)
        .fillna(0.0, [f"{name}_own" for name in MACRO_FACTORS])
    )

    def determinant(columns: Sequence[str]) -> Column:
        """Return the determinant of the 3x3 matrix of correlations between the factors and ``columns``."""
        (a, b, c), (d, e, f), (g, h, i) = (
            [
                (
                    1.0
                    if row == name
                    else col("_".join(sorted((row, name), key=variables.index)))
                )
                for name in columns
            ]
            for row in MACRO_FACTORS
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    def solve_coefficient(factor: str) -> Column:
        """Solve for the factor's standardized coefficient using Cramer's rule."""
        numerator_columns = [
            "own" if name == factor else name for name in MACRO_FACTORS
        ]
        return when(
            factor_det > _COLLINEARITY_TOLERANCE,
            determinant(numerator_columns) / factor_det,
        )

    factor_det = determinant(MACRO_FACTORS)
    std_coefs = {name: solve_coefficient(name) for name in MACRO_FACTORS}
    betas = {
        name: std_coefs[name] * try_divide("own_deviation", f"{name}_deviation")
        for name in MACRO_FACTORS
    }
    r_squared = sum(std_coefs[name] * col(f"{name}_own") for name in MACRO_FACTORS)
    return moments.select(
        "ticker",
        "observations",
        (
            col("own_mean")
            - sum(beta * col(f"{name}_mean") for name, beta in betas.items())
        ).alias("intercept"),
        *(beta.alias(f"{name}_beta") for name, beta in betas.items()),
        when(col("own_varies"), r_squared).alias("r_squared"),
    )
