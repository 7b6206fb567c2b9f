"""Exact Jaccard similarity self-join on word shingle sets, using prefix filtering under several global orderings.

Under any global token ordering, two sufficiently similar sets must share a token in their prefixes. Candidates are
generated by joining on the prefixes of one ordering, and are verified only if their prefixes also overlap under all
other orderings. Every ordering sorts frequent shingles last and breaks ties with a different hash.

Document pairs are never emitted within a large group. Identical sets are first deduplicated into one node. Nodes that
share a frequent prefix token form a cluster, which is split into bundles of bounded size. Two bundles are compared by
matrix multiplication, returning only a spanning forest and link counts. Counting all links in a cluster requires
comparing all of its bundles; finding only the connected components does not. Shingles are compared by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quotemill.llm.batches import (
    as_bytes,
    iter_rows,
    limit_arrow_batch_size,
    lengths_to_offsets,
    releasing_memory,
    find_run_starts,
    slice_by_size,
    with_arrow_columns,
)
from quotemill.llm.jaccard_bundles import (
    find_bundle_pairs,
    assign_candidate_clusters,
    select_hub_bundles,
    assign_bundles,
    filter_matchable_nodes,
    prefix_lengths,
    build_shared_postings,
    find_hub_pairs,
    tile_seats,
    with_connected_clusters,
)
from quotemill.llm.jaccard_tiles import Tile
from quotemill.operators.components import connected_components
from quotemill.operators.groups import (
    broadcast_if_small,
    materialize_compactly,
    get_top_n_per_group,
    union_all,
)
from quotemill.session import materialize, shuffles_released

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Short words are the most frequent in any language, so shingles whose words average fewer bytes than this sort later.
_LONG_WORD_BYTES = 6
_SLOT_BITS = 22
_COUNTING_BYTES = 8 << 20


@dataclass(frozen=True)
class _TokenOrderings:
    """Global shingle orderings: by frequency and short-word flag, then by a hash specific to each ordering."""

    commonness: np.ndarray
    multipliers: np.ndarray
    threshold: Fraction

    def prefixes(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's lowest sort keys under each ordering.

        The first prefix is sized for the minimum prefix overlap, and the others for one shared key.
        """
        base_length, extended_length = prefix_lengths(len(shingles), self.threshold)
        keys = (shingles * self.multipliers[:, None]) >> 8
        keys |= (
            2 * self.commonness[shingles >> (64 - _SLOT_BITS)] + (shingles & 1)
        ) << 56
        keys.sort(axis=1)
        return keys[0, :extended_length].astype(np.int64), keys[
            1:, :base_length
        ].astype(np.int32)


def jaccard_components(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
) -> DataFrame:
    """Find the connected components of documents linked by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``width`` words; a shorter text is a single shingle. Text
    is split on ASCII whitespace and only A to Z are lowercased. Null or blank text has an empty set and never matches.

    Returns:
        One row per input row: ``doc_id`` (its key), ``n_shingles``, ``component_id`` (the component's smallest key)
        and ``n_links`` (the number of other rows it is linked to). Rows with equal or null keys are kept separate, so
        duplicate rows are linked to each other. A component with only null keys has a null id.
    """
    grouped_df = _assign_row_groups(
        docs, key, text, width, threshold, orders, count_links=True
    )
    return grouped_df.selectExpr(
        "source.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
) -> DataFrame:
    """Keep the row with the smallest key in each ``jaccard_components`` component, preserving all columns.

    Null keys sort last, and ties are broken by a hash of the text. Duplicate rows are reduced to one copy. Rows with
    null or blank text belong to no component and are always kept.
    """
    duplicates_df = materialize_compactly(
        _assign_row_groups(docs, key, text, width, threshold, orders, count_links=False)
        .where("n_links > 0")
        .groupBy("source", expr("source = leader AS leads"))
        .count()
        .where("NOT leads OR count > 1")
        .drop("count")
    )
    keyed_df = docs.select(_source_id(key, text), struct("*").alias("columns"))
    leader_copies_df = keyed_df.join(
        broadcast_if_small(duplicates_df.where("leads")), "source", "left_semi"
    )
    deduplicated_df = get_top_n_per_group(
        leader_copies_df, ["source"], [xxhash64(to_json("columns"))], 1
    )
    passthrough_df = keyed_df.join(
        broadcast_if_small(duplicates_df), "source", "left_anti"
    )
    return passthrough_df.select("columns.*").union(deduplicated_df.select("columns.*"))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's word shingles. The lowest bit flags short-word shingles."""
    words = text.lower().split()
    n_shingles = max(len(words) - width + 1, 1)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    word_bytes = np.fromiter(map(len, words), np.int64, len(words))
    hashes = word_hashes[:n_shingles].copy()
    lengths = word_bytes[:n_shingles].copy()
    for offset in range(1, min(width, len(words))):
        hashes *= _WORD_MULTIPLIER
        hashes += word_hashes[offset : offset + n_shingles]
        lengths += word_bytes[offset : offset + n_shingles]
    hashes = np.sort(hashes >> 1 << 1 | (lengths < _LONG_WORD_BYTES * width))
    return hashes[find_run_starts(hashes)]


def _source_id(key: str, text: str) -> Column:
    """Build the join key that maps results back to input rows. It sorts by document key, nulls last."""
    fields = (
        isnull(key).alias("keyless"),
        col(key).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
    )
    return struct(*fields).alias("source")


def _assign_row_groups(
    docs: DataFrame,
    key: str,
    text: str,
    width: int,
    threshold: float,
    n_orderings: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``source``, set ``size``, ``n_links`` and ``leader`` (the smallest source in its component).

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    if not 0 < threshold <= 1 or width < 1 or n_orderings < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and the width and the number of orders must be positive"
        )
    texts = limit_arrow_batch_size(docs).select(
        _source_id(key, text), col(text).alias("text")
    )
    multipliers = (
        np.random.default_rng(0).integers(1 << 63, size=n_orderings, dtype=np.uint64)
        * 2
        + 1
    )
    with shuffles_released(docs.sparkSession):
        orders = _TokenOrderings(
            _estimate_document_frequencies(texts, width),
            multipliers,
            Fraction(threshold).limit_denominator(1_000_000),
        )
        profiles_df = materialize(
            _build_set_profiles(texts, width, orders).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        set_groups_df = _group_shingle_sets(
            texts, profiles_df, width, orders.threshold, count_links
        )
    return profiles_df.join(set_groups_df, "fingerprint", "left").selectExpr(
        "source",
        "size",
        "coalesce(leader, source) AS leader",
        "coalesce(n_links, 0) AS n_links",
    )


def _group_shingle_sets(
    texts: DataFrame,
    profiles_df: DataFrame,
    width: int,
    threshold: Fraction,
    count_links: bool,
) -> DataFrame:
    """Return ``leader`` and ``n_links`` per ``fingerprint`` for sets that are duplicated or linked."""
    distinct_sets_df = materialize_compactly(
        profiles_df.where("size > 0")
        .groupBy("fingerprint")
        .agg(F.min(struct("source", "node")).alias("first"), count("*").alias("copies"))
        .select("fingerprint", "first.*", "copies")
    )

    def find_links(pairs: DataFrame, members: DataFrame) -> DataFrame:
        assignments_df = materialize_compactly(
            _apply_prefix_filters(tile_seats(pairs, members), profiles_df, threshold)
        )
        candidates_df = assignments_df.join(
            distinct_sets_df.drop("fingerprint"), "node"
        )
        return materialize_compactly(
            _verify_candidates(candidates_df, texts, width, threshold)
        )

    sets_df = profiles_df.where("size > 0").select("node", "size", "prefix")
    duplicates_df = broadcast_if_small(
        sets_df.select("node").join(distinct_sets_df, "node", "left_anti")
    )
    matchable_df = broadcast_if_small(
        filter_matchable_nodes(
            sets_df.join(duplicates_df, "node", "left_anti"), threshold
        )
    )
    postings_df = build_shared_postings(
        materialize(sets_df.join(matchable_df, "node", "left_semi")), threshold
    )
    members, links = assign_bundles(assign_candidate_clusters(postings_df)), []
    if not count_links and not (hubs_df := select_hub_bundles(members)).isEmpty():
        links.append(
            find_links(
                find_hub_pairs(postings_df, members, hubs_df, threshold), members
            )
        )
        members = assign_bundles(with_connected_clusters(members, links[0]))
    links = union_all(
        [
            *links,
            find_links(find_bundle_pairs(postings_df, members, threshold), members),
        ]
    )

    components_df = connected_components(links.select("node", "root"))
    linked_df = materialize_compactly(
        distinct_sets_df.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .where("copies > 1 OR links > 0")
        .join(components_df, "node", "left")
        .selectExpr(
            "fingerprint",
            "source",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    leaders_df = broadcast_if_small(
        linked_df.groupBy("component").agg(F.min("source").alias("leader"))
    )
    return broadcast_if_small(
        linked_df.join(leaders_df, "component").select(
            "fingerprint", "leader", "n_links"
        )
    )


def _estimate_document_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size table of estimated document frequency per shingle hash slot, stored as a bit length.

    Only shingles that repeat within a few megabytes of adjacent texts are counted, which avoids shuffling the many
    rare ones. Any ordering produces the same links; a better estimate only reduces the number of candidates.
    """

    @releasing_memory
    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch["text"], _COUNTING_BYTES):
                hashes = np.concatenate(
                    [
                        shingle_set(text, width)
                        for text in as_bytes(batch["text"][chunk])
                    ]
                )
                hashes.sort()
                repeated_hashes = hashes[1:][hashes[1:] == hashes[:-1]]
                slots, counts = np.unique(
                    repeated_hashes >> (64 - _SLOT_BITS), return_counts=True
                )
                yield pa.record_batch(
                    {"slot": slots.astype(np.int32), "repeats": counts}
                )

    totals = (
        texts.select("text")
        .mapInArrow(count_repeated_shingles, "slot int, repeats long")
        .groupBy("slot")
        .agg(expr("tinyint(1 + log2(sum(repeats))) AS digits"))
        .toArrow()
    )
    frequencies = np.zeros(1 << _SLOT_BITS, np.uint8)
    frequencies[totals["slot"].to_numpy()] = totals["digits"].to_numpy()
    return frequencies


def _build_set_profiles(
    texts: DataFrame, width: int, orders: _TokenOrderings
) -> DataFrame:
    """Compute each set's size, fingerprint, ``prefix`` (first ordering) and ``filters`` (the other prefixes)."""

    def profile_batch(batch: pa.Array) -> list:
        sets = [shingle_set(text, width) for text in as_bytes(batch)]
        prefixes, filter_prefixes = zip(*map(orders.prefixes, sets))
        offsets = lengths_to_offsets([len(prefix) for prefix in prefixes]).astype(
            np.int32
        )
        filters = [[row.tobytes() for row in rows] for rows in filter_prefixes]
        return [
            pa.array(map(len, sets), pa.int64()),
            pa.array(
                [xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
            ),
            pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)),
            pa.array(filters, pa.list_(pa.binary())),
        ]

    schema = "size long, fingerprint binary, prefix array<long>, filters array<binary>"
    return with_arrow_columns(texts, ["text"], profile_batch, schema).drop("text")


def _map_tiles(
    tile_rows_df: DataFrame,
    func: Callable[[Iterator[Tile]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Repartition the rows by tile, apply ``func`` to each partition's tiles and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @releasing_memory
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = func(Tile.of_rows(iter_rows(batches)))
        while batch_rows := list(islice(rows, 10_000)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch_rows)], schema=arrow_schema
            )

    return (
        tile_rows_df.repartition("tile")
        .sortWithinPartitions("tile", "is_guest", "node")
        .mapInArrow(process_partition, schema)
    )


def _apply_prefix_filters(
    assignments_df: DataFrame, profiles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the tile assignments whose node has a candidate in its tile that passes all remaining prefix filters."""

    def filter_tiles(tiles: Iterator[Tile]) -> Iterator[tuple]:
        for tile in tiles:
            yield from (
                (row["tile"], row["is_guest"], row["node"])
                for row in tile.candidates(threshold)
            )

    tile_rows_df = profiles_df.select("node", "size", "filters").join(
        broadcast_if_small(assignments_df), "node"
    )
    return _map_tiles(
        tile_rows_df,
        filter_tiles,
        "tile struct<host: long, guests: long>, is_guest boolean, node long",
    ).distinct()


def _verify_candidates(
    candidates_df: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each tile's linked nodes, with their ``root`` within the tile and number of matching rows (``links``).

    Shingle sets are recomputed from the texts, which are smaller and do not need to be materialized.
    """

    @releasing_memory
    def deduplicate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_ids = np.array([], np.int64)
        for batch in batches:
            assignment_ids, first_indices = np.unique(
                batch["seat"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices[~np.isin(assignment_ids, seen_ids)])
            seen_ids = np.union1d(seen_ids, assignment_ids)

    def verify_tiles(tiles: Iterator[Tile]) -> Iterator[tuple]:
        for tile in tiles:
            yield from tile.links(
                [shingle_set(row["text"], width) for row in tile.members], threshold
            )

    # The join matches every copy of a duplicate row, so each task deduplicates its output before the shuffle.
    candidates_df = broadcast_if_small(
        candidates_df.withColumn("seat", monotonically_increasing_id())
    )
    tile_rows_df = (
        texts.withColumn("text", col("text").cast("binary"))
        .join(candidates_df, "source")
        .drop("source")
    )
    return _map_tiles(
        tile_rows_df.mapInArrow(deduplicate_assignments, tile_rows_df.schema),
        verify_tiles,
        "node long, root long, links long",
    )
