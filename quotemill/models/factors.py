"""Principal factors of returns across all tickers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.models.vectors import get_day_offsets, build_unit_vectors
from quotemill.session import materialize
from quotemill.settings import DateRange

_NUM_SLICES = 256
_SLICE_SCHEMA = "slice int, sums binary"
# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_EPSILON = 1e-12


def principal_factors(
    vectors: DataFrame, date_range: DateRange, num_factors: int = 3
) -> DataFrame:
    """Compute each ticker's ``loading`` on the top right singular vectors of the ticker-by-date matrix.

    The matrix is tall and skinny: tickers are unbounded, dates are not. Spark aggregates the date-by-date Gram matrix,
    whose size depends only on the date range and whose eigenvectors are the factors, in two passes with no iteration.
    """
    vectors = materialize(vectors)
    dates = vectors.selectExpr("explode(full_date) AS day").distinct().toArrow()
    day_offsets = np.sort(get_day_offsets(dates["day"].to_numpy(), date_range))
    gram, totals = _compute_gram_and_totals(vectors, date_range, day_offsets)
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="U")
    top_indices = np.flatnonzero(eigenvalues > _EPSILON * eigenvalues.max(initial=0))[
        ::-1
    ][:num_factors]
    factors = np.zeros((date_range.length, len(top_indices)))
    factors[day_offsets] = eigenvectors[:, top_indices]
    factors *= np.where(totals @ factors[day_offsets] < 0, -1, 1)
    # Every vector has unit norm, so the trace is the number of tickers.
    explained_shares = eigenvalues[top_indices] / max(gram.trace(), 1)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"].take(
                        np.repeat(np.arange(batch.num_rows), len(explained_shares))
                    ),
                    "factor": np.tile(
                        np.arange(1, len(explained_shares) + 1, dtype=np.int32),
                        batch.num_rows,
                    ),
                    "loading": (
                        build_unit_vectors(batch, date_range) @ factors
                    ).ravel(),
                    "explained_share": np.tile(explained_shares, batch.num_rows),
                }
            )

    return vectors.mapInArrow(
        compute_loadings,
        "ticker string, factor int, loading double, explained_share double",
    )


def _compute_gram_and_totals(
    vectors: DataFrame, date_range: DateRange, day_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper triangle of the unit vectors' Gram matrix and their sum, restricted to ``day_offsets``.

    Each task computes partial sums for its tickers and splits them into slices. Shuffling by slice distributes the
    final aggregation, so the driver collects only one copy of the total.
    """

    def to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        sums = pa.array([values.tobytes() for values in slices.values()], pa.binary())
        return pa.record_batch(
            {"slice": pa.array(list(slices), pa.int32()), "sums": sums}
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = totals = 0
        for batch in batches:
            unit_vectors = build_unit_vectors(batch, date_range)[:, day_offsets]
            gram = gram + unit_vectors.T @ unit_vectors
            totals = totals + unit_vectors.sum(axis=0)
        if np.ndim(gram):
            packed = np.concatenate([totals, gram[np.triu_indices(len(day_offsets))]])
            yield to_record_batch(dict(enumerate(np.array_split(packed, _NUM_SLICES))))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = defaultdict(float)
        for batch in batches:
            for slice_id, sums in zip(
                batch["slice"].to_pylist(), batch["sums"].to_pylist()
            ):
                slices[slice_id] = slices[slice_id] + np.frombuffer(sums)
        yield to_record_batch(slices)

    partial_sums = vectors.mapInArrow(compute_partial_sums, _SLICE_SCHEMA)
    slices = sorted(
        partial_sums.repartition("slice")
        .mapInArrow(merge_partial_sums, _SLICE_SCHEMA)
        .collect()
    )
    gram = np.zeros((len(day_offsets), len(day_offsets)))
    if not slices:
        return gram, np.zeros(len(day_offsets))
    packed = np.concatenate([np.frombuffer(row.sums) for row in slices])
    gram[np.triu_indices(len(day_offsets))] = packed[len(day_offsets) :]
    return gram, packed[: len(day_offsets)]
