"""Approximate nearest neighbour search using multiprobe p-stable locality-sensitive hashing (LSH).

Each table hashes a vector to the bucket ``floor((a . x + b) / width)`` over several Gaussian projections (Datar et al.,
2004). A nearby vector outside the query's bucket most likely lies just across a boundary close to the query, so those
buckets are also probed, most likely first (Lv et al., "Multi-Probe LSH", 2007). Candidates from all tables are merged
and ranked by exact distance.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, expr, min_by, xxhash64

from quotemill.llm.batches import concat_ranges, find_run_starts
from quotemill.llm.kd_search import MEASURES, tree_search
from quotemill.llm.vector_tiles import (
    QUERY_KEY,
    TopK,
    Tiling,
    euclidean_distances,
    search_tiles,
    select_valid_vectors,
)
from quotemill.session import materialize, materialize_and_count

_PAIRS_PER_BATCH = 1 << 16
_HASH_BATCH_SIZE = 4_096
_WIDTH_STEP = 1.1


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters shared by every shard. ``probes`` is the number of buckets probed per query across all tables."""

    width: float = 1.0
    tables: int = 16
    projections: int = 14
    probes: int = 2_048
    seed: int = 0

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._locate(vectors)[0]

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, ordered by squared boundary distance."""
        keys, fractions, strides = self._locate(queries)
        result = np.empty(
            (len(queries), min(self.probes, self.tables * len(self._perturbations))),
            np.int64,
        )
        for row, base_keys, fraction in zip(result, keys, fractions):
            boundary_distances = np.concatenate([fraction, 1 - fraction], axis=1)
            sort_idx = np.argsort(boundary_distances, axis=1)
            scores = (
                np.take_along_axis(boundary_distances, sort_idx, 1) ** 2
                @ self._perturbations.T
            )
            key_deltas = np.take_along_axis(
                np.concatenate([-strides, strides], axis=1), sort_idx, 1
            )
            buckets = base_keys[:, None] + key_deltas @ self._perturbations.T
            row[:] = buckets.ravel()[
                np.argsort(scores, axis=None, kind="stable")[: len(row)]
            ]
        return result

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket keys, the fractional positions within the buckets, and each projection's key stride."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        strides = rng.integers(1 << 63, size=shape)
        salts = rng.integers(1 << 63, size=self.tables)
        shifts = rng.random(shape)
        directions = rng.standard_normal((vectors.shape[1], *shape))
        cells, fractions = np.divmod(
            np.tensordot(vectors, directions, 1) / self.width + shifts, 1
        )
        return (
            (np.fmod(cells, 2.0**62).astype(np.int64) * strides).sum(2) + salts,
            fractions,
            strides,
        )

    @cached_property
    def _perturbations(self) -> np.ndarray:
        """Perturbation sets with the best expected scores, as masks of the boundaries to cross, nearest boundary first.

        Sets are generated by shift and expand operations on the last boundary, which visit every set once and in order.
        Each table gets twice its share of probes, so a query can use more in tables where it is near many boundaries.
        """
        m = self.projections
        rank = np.arange(1, m + 1)
        near_scores = rank * (rank + 1) / (4 * (m + 1) * (m + 2))
        expected_scores = np.concatenate(
            [near_scores, (1 - rank / (m + 1) + near_scores)[::-1]]
        )
        perturbations = [()]
        heap = [(expected_scores[0], (0,))]
        while heap and len(perturbations) < 2 * self.probes / self.tables:
            _, boundaries = heapq.heappop(heap)
            if not any(2 * m - 1 - boundary in boundaries for boundary in boundaries):
                perturbations.append(boundaries)
            if boundaries[-1] + 1 < 2 * m:
                for successor in (
                    (*boundaries[:-1], boundaries[-1] + 1),
                    (*boundaries, boundaries[-1] + 1),
                ):
                    heapq.heappush(
                        heap, (expected_scores[list(successor)].sum(), successor)
                    )
        return np.array(
            [
                np.bincount(np.array(boundaries, int), minlength=2 * m)
                for boundaries in perturbations
            ]
        )


def tune_family(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    target_recall: float = 0.96,
    sample_size: int = 200,
    family: HashFamily = HashFamily(),
) -> tuple[HashFamily, float]:
    """Return ``family`` with the smallest bucket width that reaches ``target_recall``, and its measured recall.

    Ground truth comes from an exact search of all vectors for at most ``sample_size`` queries, sampled by hash. Only
    those queries and their ``k`` true neighbours are collected to the driver. If there are no such neighbours,
    ``family`` is returned unchanged.
    """
    if not 0 < target_recall <= 1:
        raise ValueError(f"The recall must lie in (0, 1], not {target_recall}")
    vectors_df, queries_df = (
        select_valid_vectors(df, id_col, vector_col) for df in (vectors_df, queries_df)
    )
    sample_df = materialize(
        queries_df.distinct().orderBy(xxhash64("id", "vector")).limit(sample_size)
    )
    keyed_df = sample_df.selectExpr(
        "id AS query_id", "xxhash64(vector) AS query_hash", "vector AS query"
    )
    ground_truth_df = materialize(
        tree_search(vectors_df, sample_df, k, MEASURES["euclidean"]).join(
            broadcast(keyed_df), QUERY_KEY
        )
    )
    # If several vectors share a neighbour's id, pick the one that matches the neighbour's distance.
    distance_error = "abs(cost - sqrt(aggregate(zip_with(query, vector, (a, b) -> pow(double(a) - b, 2)), 0D, (a, b) -> a + b)))"
    neighbourhoods = (
        vectors_df.join(broadcast(ground_truth_df), col("id") == col("vec_id"))
        .groupBy("query_id", "query", "rank", "cost")
        .agg(min_by("vector", expr(distance_error)).alias("vector"))
        .groupBy("query_id", "query")
        .agg(collect_list("vector").alias("neighbours"), F.max("cost").alias("radius"))
        .filter("radius < double('inf')")
        .collect()
    )
    radii = [row.radius for row in neighbourhoods if row.radius > 0]
    if not radii:
        return family, 1.0

    samples_by_dim: dict[int, list] = {}
    for row in neighbourhoods:
        samples_by_dim.setdefault(len(row.query), []).append(
            (row.query, np.array(row.neighbours, float))
        )

    def measure_recall(width: float) -> float:
        candidate, hits = replace(family, width=width), []
        for group in samples_by_dim.values():
            probes = candidate.probe_keys(
                np.array([query for query, _ in group], float)
            )
            hits += [
                np.isin(candidate.bucket_keys(neighbours), keys).any(1)
                for keys, (_, neighbours) in zip(probes, group)
            ]
        return float(np.concatenate(hits).mean())

    low, high = min(radii), 8 * max(radii)
    while measure_recall(high) < target_recall:
        low, high = high, 2 * high
    while high > _WIDTH_STEP * low:
        mid = low**0.5 * high**0.5
        low, high = (low, mid) if measure_recall(mid) >= target_recall else (mid, high)
    return replace(family, width=high), measure_recall(high)


def approximate_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    family: HashFamily,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tiling: Tiling = Tiling(shard_values=1 << 22),
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Every vector is indexed, and bucket sizes are not capped. The score is the exact Euclidean distance, and ties go to
    the smaller id. Queries with fewer than ``k`` candidates fall back to exact search.

    Rows with a null id are dropped, as are vectors that are null, empty or contain a null or non-finite component. A
    query is compared only with vectors of the same dimension and a different id. Duplicate candidates each get a rank,
    duplicate queries are deduplicated, and different vectors sharing an id are ranked separately. Other columns are
    ignored.
    """
    vectors_df, queries_df = (
        select_valid_vectors(df, id_col, vector_col) for df in (vectors_df, queries_df)
    )
    results_df = materialize(
        search_tiles(
            vectors_df,
            queries_df,
            lambda *shard: HashTables(family, *shard).search,
            k,
            tiling,
        )
    )
    keyed_df = queries_df.selectExpr(
        "*", "id AS query_id", "xxhash64(vector) AS query_hash"
    )
    fallback_df, fallback_count = materialize_and_count(
        keyed_df.join(results_df.filter(col("rank") == k), QUERY_KEY, "left_anti")
    )
    if fallback_count:
        exact_df = tree_search(
            vectors_df, fallback_df.select("id", "vector"), k, MEASURES["euclidean"]
        )
        results_df = results_df.join(fallback_df, QUERY_KEY, "left_anti").unionByName(
            exact_df
        )
    return results_df.select("query_id", "rank", "vec_id", col("cost").alias("score"))


class HashTables:
    """The LSH index for one shard, with all tables stored as a single sorted array of non-empty buckets."""

    def __init__(self, family: HashFamily, points: np.ndarray, ids: np.ndarray) -> None:
        self.family = family
        self.points = points
        self.ids = ids
        batches = np.array_split(points, 1 + len(points) // _HASH_BATCH_SIZE)
        keys = np.concatenate([family.bucket_keys(batch) for batch in batches]).ravel()
        sort_idx = np.argsort(keys)
        self._holders = sort_idx // family.tables
        self._starts = find_run_starts(keys[sort_idx])
        self._buckets, self._sizes = keys[sort_idx[self._starts]], np.diff(
            self._starts, append=len(keys)
        )

    def search(self, queries: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` with candidates from the probed buckets and return the number of pairs evaluated."""
        probes = self.family.probe_keys(queries)
        batch_size = max(_PAIRS_PER_BATCH // len(self.ids), 1)
        num_pairs = 0
        for start in range(0, len(queries), batch_size):
            query_idx, point_idx = self._candidates(probes[start : start + batch_size])
            top_k.offer(
                start + query_idx,
                self.ids[point_idx],
                euclidean_distances(queries[start + query_idx], self.points[point_idx]),
            )
            num_pairs += len(point_idx)
        return num_pairs

    def _candidates(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query index, point index) pairs matched by ``probes``, deduplicated across tables."""
        bucket_idx = np.minimum(
            np.searchsorted(self._buckets, probes), len(self._buckets) - 1
        )
        query_idx, probe_idx = np.nonzero(self._buckets[bucket_idx] == probes)
        starts = self._starts[bucket_idx[query_idx, probe_idx]]
        sizes = self._sizes[bucket_idx[query_idx, probe_idx]]
        is_candidate = np.zeros((len(probes), len(self.ids)), bool)
        is_candidate[
            np.repeat(query_idx, sizes), self._holders[concat_ranges(starts, sizes)]
        ] = True
        return np.nonzero(is_candidate)
