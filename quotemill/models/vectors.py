"""Calendar-aligned return vectors for each ticker."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.series import flatten_arrays, pack_series
from quotemill.settings import DateRange

# A larger daily return is far more likely to be a bad price or an unadjusted split than a real move.
MAX_VALID_RETURN = 0.5
MIN_VECTOR_RETURNS = 120


def filter_valid_returns(returns: DataFrame) -> DataFrame:
    """Keep rows whose daily return is non-null and at most ``MAX_VALID_RETURN`` in absolute value."""
    return returns.filter(F.abs("daily_return") <= MAX_VALID_RETURN)


def build_return_vectors(
    returns: DataFrame, min_returns: int = MIN_VECTOR_RETURNS
) -> DataFrame:
    """Pack each ticker's valid returns, dropping series that are constant or shorter than ``min_returns``."""
    return pack_series(filter_valid_returns(returns), ["daily_return"]).filter(
        f"size(daily_return) >= {min_returns:d} AND array_min(daily_return) < array_max(daily_return)"
    )


def get_day_offsets(dates: np.ndarray, days: DateRange) -> np.ndarray:
    """Return each date's zero-based offset from the start of the range."""
    return (dates - np.datetime64(days.start)).astype(int)


def build_return_matrix(
    series: pa.Table | pa.RecordBatch, days: DateRange
) -> np.ndarray:
    """Convert packed returns to a matrix of tickers by calendar days, with NaN for missing values."""
    values, lengths = flatten_arrays(series["daily_return"])
    dates, _ = flatten_arrays(series["full_date"])
    matrix = np.full((len(lengths), days.length), np.nan)
    matrix[
        np.repeat(np.arange(len(lengths)), lengths), get_day_offsets(dates, days)
    ] = values
    return matrix


def build_unit_vectors(
    series: pa.Table | pa.RecordBatch, days: DateRange
) -> np.ndarray:
    """Mean-centre, zero-fill and L2-normalize each ticker's returns, so dot products are cosine similarities."""
    matrix = build_return_matrix(series, days)
    centred = np.nan_to_num(
        matrix - np.nanmean(matrix, axis=1, keepdims=True), copy=False
    )
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
