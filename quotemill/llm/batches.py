"""Helpers for running NumPy code on Arrow batches with bounded memory, and shared array utilities."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline_outer
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text, so each batch is processed in slices.
BATCH_BYTES, SLICE_BYTES = 8 << 20, 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to ``BATCH_BYTES`` unless a limit is already set, and return ``df`` unchanged.

    Spark's default suits narrow rows. Batches of whole documents reach it, and the JVM and Python then each hold
    several 64 MB copies per core in off-heap memory.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return df


def release_memory() -> None:
    """Release freed memory retained by the Arrow and libc allocators back to the operating system.

    Spark reuses Python workers across jobs. Without this, each worker, busy or idle, retains the sum of the two
    allocators' peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def releasing_memory(
    work: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to call ``release_memory`` after its intermediate arrays are freed.

    While it runs, Arrow uses the system allocator, as NumPy does, so each can reuse memory that the other frees.
    """

    @wraps(work)
    def wrapper(batches: Iterator) -> Iterator:
        previous_pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())
        try:
            yield from work(batches)
        finally:
            pa.set_memory_pool(previous_pool)
            release_memory()

    return wrapper


def slice_by_size(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into slices of whole rows, each with about ``target_size`` bytes or elements."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    starts = find_run_starts(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def with_arrow_columns(
    df: DataFrame,
    input_columns: Sequence[Column | str],
    compute_fn: Callable,
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only ``input_columns`` are serialized to Python.

    ``compute_fn`` receives one Arrow array per input column, sliced by the size of the first, and returns one array
    per output column.
    """
    output_schema = StructType.fromDDL(schema)
    field_names = output_schema.names

    @releasing_memory
    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(arrays[0]):
                yield pa.StructArray.from_arrays(
                    compute_fn(*(array[row_slice] for array in arrays)), field_names
                )

    return with_struct_fields(
        limit_arrow_batch_size(df),
        arrow_udf(process_batches, output_schema)(*input_columns),
        field_names,
    )


def with_struct_fields(
    df: DataFrame, struct_column: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns of the same name.

    Using a generator function prevents the optimizer from re-evaluating the struct for each filter on a field.
    """
    passthrough_columns = [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*passthrough_columns, inline_outer(F.array(struct_column)))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text to a string. Nulls become empty strings and invalid UTF-8 becomes the replacement character."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 64
) -> Iterator[dict]:
    """Yield a partition's rows as dicts, converting only ``chunk_size`` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def dictionary_encode_parts(
    data: bytes, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split ``data`` at ``offsets`` and dictionary-encode the parts. Return each part's index and the dictionary."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def flatten_bytes(parts: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all parts and their offsets in the result."""
    offsets = np.frombuffer(
        parts.buffers()[1], np.int64, len(parts) + 1, 8 * parts.offset
    )
    return (
        parts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )
