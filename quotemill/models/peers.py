"""Approximate nearest-neighbour search across all tickers, avoiding an all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, xxhash64

from quotemill.models.vectors import build_unit_vectors
from quotemill.operators.groups import join_lookup, get_top_n_per_group
from quotemill.session import materialize, materialize_and_count
from quotemill.settings import DateRange

BUCKET_TICKERS = 256
_RANDOM_TABLE = -1
# Random shards are oversized by this factor relative to the minimum that gives each ticker enough peers.
_RANDOM_SURPLUS = 6


def nearest_peers(
    vectors: DataFrame,
    date_range: DateRange,
    num_peers: int = 5,
    bucket_tickers: int = BUCKET_TICKERS,
) -> DataFrame:
    """Return each ticker's ``num_peers`` approximate nearest neighbours with their exact cosine similarity.

    Several locality-sensitive hash (LSH) tables bucket similar tickers together, and only tickers in the same bucket
    are compared, for O(n log n) work. Oversized buckets are split into shards of about ``bucket_tickers`` to limit
    skew. An additional table shards all tickers randomly to ensure that each has enough candidates.
    """

    def find_peers_in_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("ticker")
        unit_vectors = build_unit_vectors(shard, date_range)
        similarity = unit_vectors @ unit_vectors.T
        np.fill_diagonal(similarity, -np.inf)
        top_indices = np.argsort(-similarity, axis=1, kind="stable")[
            :, : min(num_peers, len(unit_vectors) - 1)
        ]
        rows = np.repeat(np.arange(len(unit_vectors)), top_indices.shape[1])
        cols = top_indices.ravel()
        names = shard["ticker"]
        return pa.table(
            {
                "ticker": names.take(rows),
                "peer": names.take(cols),
                "similarity": similarity[rows, cols],
            }
        )

    vectors, num_tickers = materialize_and_count(vectors)
    buckets = _buckets(
        vectors,
        date_range,
        bits=math.ceil(math.log2(max(num_tickers / bucket_tickers, 2))),
    )
    shard_size_sql = f"if(table = {_RANDOM_TABLE}, {_RANDOM_SURPLUS * (num_peers + 1):d}, {bucket_tickers:d})"
    shard_counts = buckets.groupBy("table", "bucket").agg(
        expr(f"greatest(bigint(round(count(*) / {shard_size_sql})), 1) AS shards")
    )
    candidates = (
        join_lookup(buckets, shard_counts, ["table", "bucket"])
        .selectExpr(
            "ticker",
            "table",
            "bucket",
            "pmod(xxhash64(ticker, table), shards) AS shard",
        )
        .join(vectors, "ticker")
        .groupBy("table", "bucket", "shard")
        .applyInArrow(
            find_peers_in_shard, "ticker string, peer string, similarity double"
        )
        .repartition("ticker")
        .groupBy("ticker", "peer")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_peers = get_top_n_per_group(
        candidates, ["ticker"], [desc("similarity"), asc("peer")], num_peers
    )
    return top_peers.select("ticker", "place", "peer", "similarity")


def _buckets(vectors: DataFrame, date_range: DateRange, bits: int) -> DataFrame:
    """Assign each ticker a ``bucket`` in each hash ``table``.

    Each bit encodes which of two pivot tickers is closer. These hyperplanes align with the factors that drive
    prices, whereas random projections would mostly split on noise.
    """
    random_table = vectors.selectExpr(
        "ticker", f"{_RANDOM_TABLE} AS table", "0L AS bucket"
    )
    num_tables = 4 + bits // 2
    pivots = build_unit_vectors(
        vectors.orderBy(xxhash64("ticker")).limit(2 * num_tables * bits).toArrow(),
        date_range,
    )
    pivots = np.resize(pivots, (2 * num_tables * bits, date_range.length))
    pivot_pairs = np.random.default_rng(0).permutation(len(pivots)).reshape(2, -1)
    hyperplanes = (pivots[pivot_pairs[0]] - pivots[pivot_pairs[1]]).T

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_bits = (
                build_unit_vectors(batch, date_range) @ hyperplanes > 0
            ).reshape(-1, bits)
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"].take(
                        np.repeat(np.arange(batch.num_rows), num_tables)
                    ),
                    "table": np.tile(
                        np.arange(num_tables, dtype=np.int32), batch.num_rows
                    ),
                    "bucket": hash_bits @ (1 << np.arange(bits, dtype=np.int64)),
                }
            )

    lsh_buckets = vectors.mapInArrow(
        hash_batches, "ticker string, table int, bucket bigint"
    )
    return materialize(lsh_buckets).unionByName(random_table)
