"""Candidate generation for the Jaccard join, using first-ordering prefixes without enumerating pairs of sets.

A *node* is a distinct set. Nodes that share a frequent prefix token form a *cluster* (the ``crowd`` column), which is
split into *bundles* of bounded size. Any other node is a singleton cluster and bundle with its own non-negative id.

The prefix is extended so that two similar sets share several of its tokens: the *minimum prefix overlap* of the
smaller set. The number of pairs that share an incidental phrase grows quadratically with the corpus, and this minimum
prunes them before any set is shuffled.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from quotemill.operators.components import connected_components
from quotemill.operators.groups import broadcast_if_small, materialize_compactly

# A prefix token that occurs in more than this many nodes groups them into a cluster.
MIN_CLUSTER_SIZE = 8
# Target number of shingles per bundle, and the minimum that each node counts towards it.
BUNDLE_SHINGLES, _LEAST_LOAD = 256_000, 1_000
# Clusters with more bundles than this benefit from being compared against a single hub bundle first.
LARGE_CLUSTER_BUNDLES = 4
# Base value of the minimum prefix overlap, and the number of allowed token misses that raises it by one.
_LEAST_QUORUM, _SPARE_PER_QUORUM = 4, 5


def prefix_lengths(size: int, threshold: Fraction) -> tuple[int, int]:
    """Return the prefix lengths that guarantee any match one shared token and the minimum overlap, respectively."""
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    max_misses = size - min_overlap
    return max_misses + 1, max_misses + min(
        min_overlap, _LEAST_QUORUM + max_misses // _SPARE_PER_QUORUM
    )


def filter_matchable_nodes(nodes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``node`` whose shared prefix tokens reach the minimum overlap for its smallest possible match."""
    slack_sql = f"size(prefix) - {_min_prefix_overlap_sql(_min_overlap_sql('size', threshold), threshold)} AS spare"
    unshared_df = (
        nodes_df.select("node", explode("prefix").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .selectExpr("node", "-1L AS spare")
    )
    slack_df = (
        nodes_df.selectExpr("node", slack_sql)
        .union(unshared_df)
        .groupBy("node")
        .agg(F.sum("spare").alias("spare"))
    )
    return slack_df.filter("spare >= 0").select("node")


def build_shared_postings(nodes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build inverted index postings for each prefix ``token`` that occurs in several nodes (counted by ``holders``).

    ``is_early`` marks tokens that could be the first one the node shares with a match.
    """
    postings_df = nodes_df.select(
        "node", "size", posexplode("prefix").alias("place", "token")
    )
    shared_tokens_df = materialize_compactly(
        postings_df.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    # Positional filter: if this is the first shared token, the number of remaining tokens bounds the other set's size.
    max_size_sql = f"(size - place) * {threshold.numerator + threshold.denominator} div {threshold.numerator} - size AS reach"
    is_early_sql = f"size - place >= {_min_overlap_sql('size', threshold)} AS is_early"
    shared_postings_df = postings_df.join(shared_tokens_df, "token").selectExpr(
        "node", "size", "token", "holders", max_size_sql, is_early_sql
    )
    return materialize_compactly(shared_postings_df)


def assign_candidate_clusters(postings_df: DataFrame) -> DataFrame:
    """Assign each node to the cluster of its most frequent early token, if that token occurs in enough nodes.

    ``common_tokens`` counts the node's prefix tokens that occur in more than ``MIN_CLUSTER_SIZE`` nodes.
    """
    anchors_df = postings_df.groupBy("node", "size").agg(
        F.max(when(col("is_early"), struct("holders", "token"))).alias("anchor"),
        count_if(col("holders") > MIN_CLUSTER_SIZE).alias("common_tokens"),
    )
    cluster_sql = f"if(anchor.holders > {MIN_CLUSTER_SIZE}, {_negative_id_sql('anchor.token')}, node) AS crowd"
    return anchors_df.selectExpr(
        "node", "size", "common_tokens", cluster_sql, "false AS is_connected"
    )


def with_connected_clusters(members: DataFrame, links_df: DataFrame) -> DataFrame:
    """Reassign each connected component of the links to its own cluster, which needs no more internal comparisons."""
    components_df = connected_components(links_df.select("node", "root"))
    components_df = components_df.union(
        components_df.select("component", "component").distinct()
    )
    return members.join(components_df, "node", "left").selectExpr(
        "node",
        "size",
        "common_tokens",
        f"if(component IS NULL, crowd, {_negative_id_sql('component', 'true')}) AS crowd",
        "component IS NOT NULL AS is_connected",
    )


def assign_bundles(nodes_df: DataFrame) -> DataFrame:
    """Hash-partition each cluster's nodes into bundles, choosing the bundle count from the total set size."""
    nodes_df = materialize_compactly(nodes_df)
    n_bundles = ceil(F.sum(greatest("size", lit(_LEAST_LOAD))) / BUNDLE_SHINGLES).alias(
        "parts"
    )
    bundle_counts_df = broadcast_if_small(
        nodes_df.filter("crowd < 0").groupBy("crowd").agg(n_bundles)
    )
    bundle_sql = f"if(crowd < 0, {_negative_id_sql('crowd', 'pmod(xxhash64(node), parts)')}, node)"
    return nodes_df.join(bundle_counts_df, "crowd", "left").withColumn(
        "bundle", expr(bundle_sql)
    )


def find_bundle_pairs(
    postings_df: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all candidate bundle pairs (``left``, ``right``) that still need to be checked for links."""
    pairs = _find_cluster_pairs(postings_df, members, threshold)
    bundles_df = broadcast_if_small(members.select("crowd", "bundle").distinct())
    for side in ("left", "right"):
        pairs = pairs.join(bundles_df.toDF(f"{side}_crowd", side), f"{side}_crowd")
    return materialize_compactly(
        pairs.filter("left_crowd != right_crowd OR left >= right").select(
            "left", "right"
        )
    )


def select_hub_bundles(members: DataFrame) -> DataFrame:
    """Select one bundle from each large cluster as its hub."""
    return broadcast_if_small(
        members.filter(col("parts") > LARGE_CLUSTER_BUNDLES)
        .groupBy("crowd")
        .agg(F.min("bundle"))
    )


def find_hub_pairs(
    postings_df: DataFrame, members: DataFrame, hubs_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the bundle pairs with a hub on the ``right``. They grow linearly but connect most near-duplicates."""
    symmetric_pairs_sql = "stack(2, left_crowd, right_crowd, right_crowd, left_crowd) AS (left_crowd, right_crowd)"
    return materialize_compactly(
        _find_cluster_pairs(postings_df, members, threshold)
        .selectExpr(symmetric_pairs_sql)
        .join(hubs_df.toDF("right_crowd", "right"), "right_crowd")
        .join(
            members.selectExpr("crowd AS left_crowd", "bundle AS left").distinct(),
            "left_crowd",
        )
        .select("left", "right")
        .distinct()
    )


def tile_seats(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each ``node`` to every ``tile`` that needs it.

    A tile's build side (``host``) is one bundle, and its probe side (``guests``) is either another bundle or all the
    singleton nodes paired with it. A task holds the build side in memory and streams the probe side.
    """
    tiles_df = pairs.selectExpr(
        "left", "right", "struct(right AS host, least(left, 0) AS guests) AS tile"
    )
    build_df = tiles_df.selectExpr(
        "tile", "right AS bundle", "false AS is_guest"
    ).distinct()
    probe_df = tiles_df.filter("left != right").selectExpr(
        "tile", "left AS bundle", "true AS is_guest"
    )
    return (
        build_df.union(probe_df)
        .join(members, "bundle")
        .select("tile", "is_guest", "node")
    )


def _find_cluster_pairs(
    postings_df: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the cluster pairs that meet the minimum prefix overlap and pass the positional filter.

    Non-singleton clusters that are not yet connected are also paired with themselves. Singleton nodes are not joined
    on their frequent tokens, which would enumerate all pairs of them. Those tokens are assumed to be shared.
    """
    node_clusters_df = members.selectExpr(
        "node", "crowd", "if(crowd < 0, 0, common_tokens) AS granted"
    )
    index_df = materialize_compactly(
        postings_df.join(broadcast_if_small(node_clusters_df), "node")
        .filter(f"crowd < 0 OR holders <= {MIN_CLUSTER_SIZE}")
        .groupBy("token", "crowd", "granted")
        .agg(
            F.min("size").alias("size"),
            F.max("size").alias("largest"),
            F.max("reach").alias("reach"),
        )
    )
    cross_cluster_df = (
        index_df.alias("a")
        .join(index_df.alias("b"), "token")
        .filter("a.crowd > b.crowd")
        .filter(
            f"a.largest >= {_min_overlap_sql('b.size', threshold)} AND b.largest >= {_min_overlap_sql('a.size', threshold)}"
        )
        .groupBy(
            col("a.crowd").alias("left_crowd"), col("b.crowd").alias("right_crowd")
        )
        .agg(
            expr("any(a.size <= b.reach AND b.size <= a.reach) AS meet_early"),
            expr(
                f"count(*) >= min({_min_prefix_overlap_sql('least(a.size, b.size)', threshold)} - a.granted - b.granted) AS agree"
            ),
        )
        .filter("meet_early AND agree")
        .select("left_crowd", "right_crowd")
    )
    return cross_cluster_df.union(
        members.filter("crowd < 0 AND NOT is_connected").select("crowd", "crowd")
    ).distinct()


def _min_overlap_sql(size: str, threshold: Fraction) -> str:
    """Return SQL for the minimum overlap with a matching set, which is also the minimum size of that set."""
    return f"(({size} * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator})"


def _min_prefix_overlap_sql(size: str, threshold: Fraction) -> str:
    """Return SQL for the minimum prefix overlap guaranteed by ``prefix_lengths``. It is non-decreasing in size."""
    min_overlap = _min_overlap_sql(size, threshold)
    return f"least({min_overlap}, {_LEAST_QUORUM} + ({size} - {min_overlap}) div {_SPARE_PER_QUORUM})"


def _negative_id_sql(*columns: str) -> str:
    return f"xxhash64({', '.join(columns)}) | shiftleft(1L, 63)"
