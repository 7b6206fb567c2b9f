"""Tests for limiting Python worker memory usage."""

from __future__ import annotations

import atexit
import mmap
import os
from pathlib import Path

import pyarrow as pa

from quotemill.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    slice_by_size,
    with_arrow_columns,
)


def test_slices_cover_all_rows_and_split_after_oversized_row():
    texts = pa.array(["ab", None, "", "c" * 100, "de", "fgh", "ijklm"])
    assert list(slice_by_size(texts, 5)) == [slice(0, 4), slice(4, 6), slice(6, 7)]
    assert not list(slice_by_size(texts[:0]))


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts = (
        spark.newSession()
        .range(0, 300, 1, 1)
        .selectExpr("repeat(string(id % 10), 100000) AS text")
    )
    assert (
        max(
            limit_arrow_batch_size(texts)
            .mapInArrow(get_batch_sizes, "bytes long")
            .collect()
        ).bytes
        < 1.1 * BATCH_BYTES
    )


def test_worker_releases_freed_memory_to_os(spark):
    def get_rss_bytes(pid: int) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * mmap.PAGESIZE

    def allocate_memory(texts: pa.Array) -> list:
        blocks = [os.urandom(1 << 16) for _ in range(1_024)]
        # Retain a few blocks until the worker exits, like a library cache, so trimming the top of the heap is not enough.
        atexit.register(len, blocks[::-128])
        return [pa.array([os.getpid()]), pa.array([get_rss_bytes(os.getpid())])]

    texts = spark.range(0, 1, 1, 1).selectExpr("string(id) AS text")
    (peak_usage,) = with_arrow_columns(
        texts, ["text"], allocate_memory, "process long, resident long"
    ).collect()
    assert get_rss_bytes(peak_usage.process) < peak_usage.resident - (48 << 20)
