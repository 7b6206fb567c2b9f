"""Top-k vector search for a set of queries, tiled to bound memory usage.

Queries are hash-partitioned into blocks and vectors into lanes, so duplicate vectors cannot skew a task. Each task
holds one block in memory and streams one lane shard by shard, maintaining a running top-k for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from quotemill.llm.batches import lengths_to_offsets, find_run_starts
from quotemill.operators.groups import get_top_n_per_group

QUERY_KEY = ["query_id", "query_hash"]

_NO_ID = np.iinfo(np.int64).max
_MAX_TASKS = 100_000
_QUERIES_PER_BATCH = 1_024


@dataclass(frozen=True)
class Tiling:
    """Target sizes, in numeric values, of a block (queries and results), a shard (indexed at once) and a whole lane.

    Each vector is replicated once per block, so blocks are as large as memory comfortably allows.
    """

    block_values: int = 1 << 23
    shard_values: int = 1 << 20
    lane_values: int = 1 << 26


class TopK:
    """Track the ``k`` lowest-cost results for each query in a block, breaking ties by the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int) -> None:
        self.query_ids = query_ids
        self.costs = np.full((len(query_ids), k), np.inf)
        self.ids = np.full((len(query_ids), k), _NO_ID)

    @property
    def kth(self) -> np.ndarray:
        """The k-th lowest cost per query, which is the cutoff for new candidates."""
        return self.costs[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, costs: np.ndarray
    ) -> None:
        """Merge candidates into the top-k. Query indices, vector ids and costs must broadcast to one shape."""
        cutoff = self.kth[query_indices]
        is_better = (costs < cutoff) | (
            (costs == cutoff) & (ids < self.ids[query_indices, -1])
        )
        accepted = np.nonzero(is_better & (ids != self.query_ids[query_indices]))
        query_indices, ids, costs = (
            np.broadcast_to(x, is_better.shape)[accepted]
            for x in (query_indices, ids, costs)
        )

        k = self.costs.shape[1]
        affected, counts = np.unique(query_indices, return_counts=True)
        ids, costs = np.append(self.ids[affected], ids), np.append(
            self.costs[affected], costs
        )
        order = np.lexsort(
            (ids, costs, np.append(np.repeat(affected, k), query_indices))
        )
        top_indices = order[lengths_to_offsets(counts + k)[:-1, None] + np.arange(k)]
        self.ids[affected], self.costs[affected] = ids[top_indices], costs[top_indices]


# Indexes a shard's vectors and ids, and returns a search function that takes query vectors and their TopK.
Indexer = Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray, TopK], object]]


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a non-empty vector of finite values."""
    return df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    ).filter(
        "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def search_tiles(
    vectors: DataFrame, queries: DataFrame, indexer: Indexer, k: int, tiling: Tiling
) -> DataFrame:
    """Return each distinct query's top ``k`` by lowest ``cost``: ``query_id``, ``query_hash``, ``rank`` and ``vec_id``.

    Both inputs come from ``select_valid_vectors``. A query only matches vectors of its dimension with a different id.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_query_values = queries.agg(F.sum(size("vector") + 2 * k)).first()[0] or 1
    num_vector_values = vectors.agg(F.sum(size("vector"))).first()[0] or 1
    num_blocks = math.ceil(num_query_values / tiling.block_values)
    num_lanes = max(
        math.ceil(num_vector_values / tiling.lane_values),
        math.ceil(parallelism / num_blocks),
    )

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            "xxhash64(vector) AS hash",
            f"{bucket_col == 'lane'} AS is_candidate",
            f"pmod(xxhash64(id, vector), {num_buckets}) AS {bucket_col}",
            f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}",
        )

    tiled_queries = assign_tiles(
        queries.distinct(), "block", num_blocks, "lane", num_lanes
    )
    matches = (
        tiled_queries.unionByName(
            assign_tiles(vectors, "lane", num_lanes, "block", num_blocks)
        )
        .selectExpr(
            f"block * {num_lanes} + lane AS tile",
            "size(vector) AS length",
            "is_candidate",
            "id",
            "hash",
            "vector",
        )
        .repartitionById(
            min(num_blocks * num_lanes, _MAX_TASKS), expr(f"int(tile % {_MAX_TASKS})")
        )
        .sortWithinPartitions("tile", "length", "is_candidate")
        .mapInArrow(
            lambda batches: _search_partition(batches, indexer, k, tiling.shard_values),
            "query_id long, query_hash long, vec_id long, cost double",
        )
    )
    return get_top_n_per_group(
        matches, QUERY_KEY, [col("cost"), col("vec_id")], k
    ).withColumnRenamed("place", "rank")


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute distances along the last axis, using explicit differences so that identical vectors tie exactly."""
    return np.sqrt(np.square(left - right).sum(-1))


def _search_partition(
    batches: Iterator[pa.RecordBatch], indexer: Indexer, k: int, shard_values: int
) -> Iterator[pa.RecordBatch]:
    for (_, dim), chunks in groupby(
        _split_batches_by_key(batches),
        lambda chunk: (chunk["tile"][0], chunk["length"][0]),
    ):
        chunks_by_role = groupby(chunks, lambda chunk: chunk["is_candidate"][0].as_py())
        has_no_queries, query_chunks = next(chunks_by_role)
        if has_no_queries:
            continue
        block = [
            (batch, TopK(batch["id"].to_numpy(), k))
            for batch in _rebatch(query_chunks, _QUERIES_PER_BATCH)
        ]
        for _, candidate_chunks in chunks_by_role:
            for shard in _rebatch(
                candidate_chunks, math.ceil(shard_values / dim.as_py())
            ):
                search = indexer(_to_matrix(shard), shard["id"].to_numpy())
                for query_batch, top_k in block:
                    search(_to_matrix(query_batch), top_k)
        for query_batch, top_k in block:
            query_indices, ranks = np.nonzero(
                (top_k.ids != _NO_ID) | (top_k.costs < np.inf)
            )
            columns = [
                top_k.query_ids[query_indices],
                query_batch["hash"].to_numpy()[query_indices],
            ]
            columns += [
                top_k.ids[query_indices, ranks],
                top_k.costs[query_indices, ranks],
            ]
            yield pa.record_batch(columns, [*QUERY_KEY, "vec_id", "cost"])


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever ``tile``, ``length`` or ``is_candidate`` changes."""
    for batch in batches:
        keys = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("tile", "length", "is_candidate")
        )
        starts = np.unique(
            np.concatenate([find_run_starts(key) for key in keys])
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end]


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        aligned_length = len(table) - len(table) % batch_size
        yield from (
            table.slice(start, batch_size)
            for start in range(0, aligned_length, batch_size)
        )
        buffer = [
            remainder
            for remainder in table.slice(aligned_length).to_batches()
            if len(remainder)
        ]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
