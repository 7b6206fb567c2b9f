"""Recursive technical indicators. Each value depends on the previous one, back to a ticker's first price."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from quotemill.operators.series import scan_prices


def compute_rsi(prices: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index as ``rsi``: null until ``periods`` changes exist, 50 for flat prices."""

    def recurrence(price: np.ndarray) -> dict[str, np.ndarray]:
        rsi = np.full_like(price, np.nan)
        if len(price) > periods:
            change = np.diff(price, axis=0)
            avg_gain = _wilder_average(np.maximum(change, 0), periods)
            avg_abs_change = avg_gain + _wilder_average(np.maximum(-change, 0), periods)
            rsi[periods:] = 100 * np.divide(
                avg_gain,
                avg_abs_change,
                out=np.full_like(avg_gain, 0.5),
                where=avg_abs_change != 0,
            )
        return {"rsi": rsi}

    return scan_prices(prices, recurrence, ["rsi"])


def compute_macd(
    prices: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow price EMAs, their difference ``macd``, its ``signal_line`` and the ``histogram``."""
    output_columns = [f"ema_{fast}", f"ema_{slow}", "macd", "signal_line", "histogram"]

    def recurrence(price: np.ndarray) -> dict[str, np.ndarray]:
        fast_ema = _smoothed(price, 2 / (fast + 1))
        slow_ema = _smoothed(price, 2 / (slow + 1))
        macd = fast_ema - slow_ema
        signal_line = _smoothed(macd, 2 / (signal + 1))
        return dict(
            zip(
                output_columns,
                (fast_ema, slow_ema, macd, signal_line, macd - signal_line),
            )
        )

    return scan_prices(prices, recurrence, output_columns)


def _smoothed(values: np.ndarray, weight: float) -> np.ndarray:
    """Compute an exponential moving average with smoothing factor ``weight``, seeded with the first row."""
    ema = values.copy()
    for step in range(1, len(values)):
        ema[step] = ema[step - 1] + weight * (values[step] - ema[step - 1])
    return ema


def _wilder_average(values: np.ndarray, periods: int) -> np.ndarray:
    """Compute Wilder's moving average from row ``periods`` on, seeded with the mean of the first ``periods`` rows."""
    return _smoothed(
        np.vstack([values[:periods].mean(axis=0), values[periods:]]), 1 / periods
    )
