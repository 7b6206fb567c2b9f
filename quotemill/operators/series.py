"""Window specs for daily time series, and helpers to process whole series in NumPy where Spark has no operator."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    collect_list,
    greatest,
    lead,
    least,
    sort_array,
    struct,
)

from quotemill.schemas import ddl

# Maximum cells per recurrence matrix, and the minimum series length assumed when sizing a batch.
MATRIX_CELLS, _LEAST_STEPS = 1 << 17, 64


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("full_date")


def cumulative_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window from the first row of each partition to the current row."""
    return date_ordered_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def median_of_five(value: Column, window: WindowSpec, first_offset: int) -> Column:
    """Return the median of five consecutive rows, or a middle value of the rest if some are null or missing.

    Pairwise comparisons stay within Spark codegen, whereas a percentile over a sliding frame would not.
    """
    a, b, middle, c, d = (
        lead(value, first_offset + step).over(window) for step in range(5)
    )
    low = greatest(least(a, b), least(c, d))
    high = least(greatest(a, b), greatest(c, d))
    return greatest(least(low, high), least(greatest(low, high), middle))


def pack_series(
    df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per ticker, with ``full_date`` and ``columns`` as date-ordered arrays, plus any aggregates.

    The input must be unique by ticker and date, so that array length is bounded by the number of calendar days.
    """
    sorted_rows = sort_array(collect_list(struct("full_date", *columns)))
    packed = df.groupBy("ticker").agg(
        sorted_rows.alias("days"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return packed.selectExpr(
        "ticker",
        *(f"days.{name} AS {name}" for name in ("full_date", *columns)),
        *aggregates,
    )


def flatten_arrays(arrays: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column into one NumPy vector and return it with the length of each array."""
    arrays = arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    return (
        arrays.flatten().to_numpy(zero_copy_only=False),
        arrays.value_lengths().to_numpy(),
    )


def scan_prices(
    prices: DataFrame,
    recurrence: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    output_columns: Sequence[str],
) -> DataFrame:
    """Apply a recurrence, which no window frame can express, to each ticker's non-null prices.

    ``recurrence`` receives a matrix with one column per ticker in the batch and one row per time step, padded at the
    bottom with NaN, so each step is vectorized across tickers. It returns a matrix of the same shape for each output
    column. A task holds one bounded matrix at a time, regardless of its ticker count. The result has one row per
    ticker and date, with NaN converted to null.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series_batch in _batch_series(_iter_ticker_series(batches)):
            table, lengths = pa.concat_tables(series_batch), np.array(
                [len(series) for series in series_batch]
            )
            valid_mask = np.arange(lengths.max()) < lengths[:, None]
            matrix = np.full(valid_mask.shape[::-1], np.nan)
            matrix.T[valid_mask] = table["price"].to_numpy()
            results = recurrence(matrix)
            yield pa.record_batch(
                {
                    **{
                        name: table[name].combine_chunks()
                        for name in ("ticker", "full_date")
                    },
                    **{
                        name: pa.array(results[name].T[valid_mask], from_pandas=True)
                        for name in output_columns
                    },
                }
            )

    schema = ddl(
        {
            "ticker": "string",
            "full_date": "date",
            **dict.fromkeys(output_columns, "double"),
        }
    )
    non_null = prices.where("price IS NOT NULL").select("ticker", "full_date", "price")
    return (
        non_null.repartition("ticker")
        .sortWithinPartitions(*non_null.columns)
        .mapInArrow(scan_partition, schema)
    )


def _iter_ticker_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per ticker from batches sorted by ticker. A ticker's rows may span several batches."""

    def iter_ticker_slices() -> Iterator[tuple[str | None, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["ticker"])
            run_ends = runs.run_ends.to_pylist()
            for ticker, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield ticker, batch[start:end]

    for _, ticker_slices in groupby(iter_ticker_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in ticker_slices])


def _batch_series(all_series: Iterable[pa.Table]) -> Iterator[list[pa.Table]]:
    """Batch whole series to fit ``MATRIX_CELLS``, including padding. An oversized series gets its own batch."""
    batch, padded_length = [], _LEAST_STEPS
    for series in all_series:
        if batch and (len(batch) + 1) * max(padded_length, len(series)) > MATRIX_CELLS:
            yield batch
            batch, padded_length = [], _LEAST_STEPS
        batch.append(series)
        padded_length = max(padded_length, len(series))
    if batch:
        yield batch
