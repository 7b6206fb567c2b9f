"""Pairwise correlations between index members, and clusters of strongly correlated tickers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    greatest,
    least,
    size,
    xxhash64,
)

from quotemill.models.vectors import build_return_matrix
from quotemill.operators.components import connected_components
from quotemill.operators.groups import join_lookup
from quotemill.operators.series import flatten_arrays, pack_series
from quotemill.session import materialize
from quotemill.settings import DateRange

MIN_COMMON_DATES = 60
LINK_CORRELATION = 0.8
BLOCK_TICKERS = 512

# A variance below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4


def member_correlations(
    returns: DataFrame,
    members: DataFrame,
    date_range: DateRange,
    min_dates: int = MIN_COMMON_DATES,
    at_least: float | None = None,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Compute the Pearson correlation of each ticker pair that shares an index, over dates where both have a return.

    A self-join on returns would shuffle one row per pair and day. Instead, each index is partitioned into blocks of
    tickers, and each task correlates a tile of two blocks using a few matrix products. A larger index produces more
    tiles, not larger ones. Each pair is emitted only for its first shared index, so the result needs no
    deduplication shuffle.

    Args:
        returns: Daily returns.
        members: Distinct pairs of ``index_source`` and ``ticker``.
        date_range: Date range covering the returns.
        min_dates: Minimum number of common dates per pair.
        at_least: Optional minimum correlation, applied within each task.
        block_tickers: Average number of tickers per block.
    """

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        observations, correlations = pairwise_correlations(
            build_return_matrix(tile, date_range), min_dates
        )
        blocks = tile["block"].to_numpy()
        on_diagonal = tile["low_block"][0] == tile["high_block"][0]
        pair_mask = (observations >= min_dates) & (
            on_diagonal | (blocks[:, None] != blocks)
        )
        shared_counts, earlier_shared_counts = _count_shared_indices(tile)
        pair_mask &= earlier_shared_counts == 0
        if at_least is not None:
            pair_mask &= correlations >= at_least
        left, right = np.nonzero(np.triu(pair_mask, 1))
        return pa.table(
            {
                "ticker_a": tile["ticker"].take(left),
                "ticker_b": tile["ticker"].take(right),
                "shared_indices": shared_counts[left, right].astype(np.int64),
                "observations": observations[left, right].astype(np.int64),
                "correlation": pa.array(correlations[left, right], from_pandas=True),
            }
        )

    series = pack_series(returns.where("daily_return IS NOT NULL"), ["daily_return"])
    block_counts = members.groupBy("index_source").agg(
        expr(f"int(ceil(count(*) / {block_tickers:d})) AS blocks")
    )
    memberships = members.groupBy("ticker").agg(
        collect_list(xxhash64("index_source")).alias("indices")
    )
    # Materialize the series so Spark can split the skewed join when a ticker appears in many tiles.
    series = materialize(
        series.where(size("daily_return") >= min_dates).join(memberships, "ticker")
    )
    tiles = (
        join_lookup(
            members.select("index_source", "ticker"), block_counts, ["index_source"]
        )
        .selectExpr(
            "*",
            "pmod(hash(ticker), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(
            xxhash64("index_source").alias("index"),
            "low_block",
            "high_block",
            "block",
            "ticker",
        )
        .join(series, "ticker")
    )
    schema = "ticker_a string, ticker_b string, shared_indices bigint, observations bigint, correlation double"
    return tiles.groupBy("index", "low_block", "high_block").applyInArrow(
        correlate_tile, schema
    )


def _count_shared_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Count the indices each ticker pair shares, both in total and among those that sort before the tile's index."""
    index_hashes, lengths = flatten_arrays(tile["indices"])
    unique_hashes, columns = np.unique(index_hashes, return_inverse=True)
    membership = np.zeros((len(lengths), len(unique_hashes)), np.float32)
    membership[np.repeat(np.arange(len(lengths)), lengths), columns] = 1
    earlier_membership = membership[:, unique_hashes < tile["index"][0].as_py()]
    return membership @ membership.T, earlier_membership @ earlier_membership.T


def pairwise_correlations(
    matrix: np.ndarray, min_dates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observation count and correlation of each row pair, over columns where neither is NaN.

    The correlation is NaN if either row is constant, and is only reliable with at least ``min_dates`` observations.
    """
    is_valid = ~np.isnan(matrix)
    indicator = is_valid.astype(float)
    centred = np.where(
        is_valid, matrix - np.nanmean(matrix, axis=1, keepdims=True), 0.0
    )
    counts = indicator @ indicator.T
    sums = centred @ indicator.T
    sum_squares = centred**2 @ indicator.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev = sum_squares - sums**2 / counts
        correlations = (centred @ centred.T - sums * sums.T / counts) / np.sqrt(
            sum_sq_dev * sum_sq_dev.T
        )

    has_variance = np.nanmin(matrix, axis=1) < np.nanmax(matrix, axis=1)
    both_vary = has_variance[:, None] & has_variance
    correlations[~both_vary] = np.nan
    is_unstable = sum_sq_dev <= _CANCELLATION_TOLERANCE * sum_squares
    for i, j in zip(
        *np.nonzero(
            np.triu(
                (is_unstable | is_unstable.T) & both_vary & (counts >= min_dates), 1
            )
        )
    ):
        pair = matrix[[i, j]][:, is_valid[i] & is_valid[j]]
        exact_correlation = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
        correlations[i, j] = correlations[j, i] = exact_correlation
    return counts, correlations


def linked_clusters(links: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each ticker's connected component, the component's size and the ticker's number of direct links."""
    edges = materialize(links.select("ticker_a", "ticker_b"))
    degrees = (
        edges.selectExpr("explode(array(ticker_a, ticker_b)) AS ticker")
        .groupBy("ticker")
        .count()
    )
    assignments = (
        symbols.select("ticker")
        .join(connected_components(edges).toDF("ticker", "component"), "ticker", "left")
        .selectExpr("ticker", "coalesce(component, ticker) AS cluster_id")
    )
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    enriched = join_lookup(
        assignments.join(degrees, "ticker", "left"), cluster_sizes, ["cluster_id"]
    )
    return enriched.selectExpr(
        "ticker", "cluster_id", "cluster_size", "coalesce(count, 0) AS links"
    )
