"""Exact top-k vector search with a KD-tree per shard.

Each tree splits its vectors at the median of their widest dimension and stores a tight bounding box for every node.
A block of queries traverses the tree together in best-first order. A branch is pruned for a query once its box cannot
improve on the query's k-th result, which is carried across leaves and shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.llm.vector_tiles import (
    TopK,
    Tiling,
    euclidean_distances,
    search_tiles,
    select_valid_vectors,
)

_DIFFERENCES_PER_BATCH = 1 << 20


class Measure(NamedTuple):
    """A search metric: the pairwise cost to minimise, its lower bound for a box, and the cost-to-score sign."""

    costs: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bound: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    sign: int


def _distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        queries, 1 + len(queries) * points.size // _DIFFERENCES_PER_BATCH
    )
    return np.concatenate(
        [euclidean_distances(batch[:, None], points) for batch in batches]
    )


def _distance_to_box(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return euclidean_distances(queries, np.clip(queries, low, high))


def _negated_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    # Unlike matrix multiplication, einsum sums every pair in the same order, so identical vectors tie exactly.
    return -np.einsum("qd,pd->qp", queries, points)


def _negated_product_bound(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    terms = queries * np.where(queries > 0, high, low)
    rounding_margin = 1e-12 * (np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)))
    return -terms.sum(1) - rounding_margin


MEASURES = {
    "euclidean": Measure(_distances, _distance_to_box, 1),
    "inner_product": Measure(_negated_products, _negated_product_bound, -1),
}


@dataclass(frozen=True)
class Node:
    """A KD-tree node: its row indices in the shard, their bounding box, and its two children (none for a leaf)."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    halves: tuple[Node, ...]


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    measure: str = "euclidean",
    key: str = "vec_id",
    vector: str = "embedding",
    leaf_rows: int = 256,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return the top ``k`` vectors for each query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Results are ranked by ascending ``euclidean`` distance or descending ``inner_product``, in double precision. Ties
    are broken by the smaller id. A query with fewer than ``k`` candidates returns all of them.

    Rows are excluded if the id is null, or if the vector is null, empty or contains a null or non-finite component. A
    query is compared only with vectors of the same dimension and a different id. Duplicate candidates each get a rank,
    duplicate queries are deduplicated, and different vectors with the same id are ranked separately. Other columns
    are ignored.
    """
    valid_dfs = (select_valid_vectors(df, key, vector) for df in (vectors, queries))
    results_df = tree_search(*valid_dfs, k, MEASURES[measure], leaf_rows, tiling)
    return results_df.select(
        "query_id",
        "rank",
        "vec_id",
        (MEASURES[measure].sign * col("cost") + 0.0).alias("score"),
    )


def tree_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    measure: Measure,
    leaf_rows: int = 256,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Run ``search_tiles`` with a KD-tree index for each shard."""

    def build_index(points: np.ndarray, ids: np.ndarray) -> Callable:
        return partial(
            search_tree, build_tree(points, leaf_rows), points, ids, measure=measure
        )

    return search_tiles(vectors, queries, build_index, k, tiling)


def build_tree(
    points: np.ndarray, leaf_rows: int, rows: np.ndarray | None = None
) -> Node:
    """Build a balanced KD-tree. Splitting by rank rather than by value keeps duplicate points from skewing it."""
    rows = np.arange(len(points)) if rows is None else rows
    node_points = points[rows]
    low, high = node_points.min(0), node_points.max(0)
    if len(rows) <= leaf_rows:
        return Node(rows, low, high, ())
    middle = len(rows) // 2
    splits = np.split(
        rows[np.argpartition(node_points[:, np.argmax(high - low)], middle)], [middle]
    )
    return Node(
        rows,
        low,
        high,
        tuple(build_tree(points, leaf_rows, child_rows) for child_rows in splits),
    )


def search_tree(
    root: Node,
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    best: TopK,
    measure: Measure,
) -> int:
    """Search one tree, updating ``best`` in place. Return the number of query-point pairs evaluated."""
    heap: list[tuple] = []
    tiebreaker, n_evaluated = count(), 0

    def enqueue(node: Node, query_indices: np.ndarray) -> None:
        bounds = measure.bound(queries[query_indices], node.low, node.high)
        heapq.heappush(
            heap, (bounds.min(), next(tiebreaker), node, query_indices, bounds)
        )

    enqueue(root, np.arange(len(queries)))
    while heap:
        _, _, node, query_indices, bounds = heapq.heappop(heap)
        # Do not prune on an equal bound, since the box may contain a tie with a smaller id.
        query_indices = query_indices[~(bounds > best.kth[query_indices])]
        if not len(query_indices):
            continue
        for child in node.halves:
            enqueue(child, query_indices)
        if not node.halves:
            best.offer(
                query_indices[:, None],
                ids[node.rows],
                measure.costs(queries[query_indices], points[node.rows]),
            )
            n_evaluated += len(query_indices) * len(node.rows)
    return n_evaluated
