"""Tests for operators that handle skewed groups, which may be too large for a single task."""

from __future__ import annotations

import mmap
import os
import random
import sys
from collections import defaultdict
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql.functions import col, spark_partition_id

from quotemill.functions.stats import correlation, slope
from quotemill.operators.components import connected_components
from quotemill.operators.groups import (
    broadcast_if_small,
    exact_median,
    join_lookup,
    join_many_to_many,
    materialize_compactly,
    union_all,
    with_rows_below,
    with_running_total,
)
from quotemill.session import create_small_dataframe
from tests.comparing import as_tuples, assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(1)
    keys = rng.choices(["hot", None, "a", "b"], [60, 25, 14, 1], k=600)
    return [
        (key, row_id, rng.choice([None, *range(-20, 20)]))
        for row_id, key in enumerate(keys)
    ]


def test_union_fills_missing_columns_with_nulls(spark):
    dfs = [
        create_small_dataframe(spark, [(1, "x")], "a int, b string"),
        create_small_dataframe(spark, [(0.5, 2)], "c double, a int"),
    ]
    assert_same_rows(union_all(dfs), [(1, "x", None), (2, None, 0.5)])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("row_limit", [100, 1], ids=["broadcast", "salted"])
def test_lookup_join_matches_hot_null_and_rare_keys(
    spark, skewed, monkeypatch, row_limit, how
):
    monkeypatch.setattr("quotemill.operators.groups.BROADCAST_ROW_LIMIT", row_limit)
    monkeypatch.setattr("quotemill.operators.groups.SALTED_KEYS", 2)
    labels = {"hot": 1, None: 2, "b": 3, "unused": 4}
    df = create_small_dataframe(spark, skewed, "key string, number int, value int")
    joined_df = join_lookup(
        df,
        create_small_dataframe(spark, labels.items(), "key string, label int"),
        ["key"],
        how,
    )
    assert_same_rows(
        joined_df,
        [
            (*row, labels.get(row[0]))
            for row in skewed
            if row[0] in labels or how == "left"
        ],
    )


@pytest.mark.parametrize("name_bytes, is_broadcast", [(10, True), (20 << 20, False)])
def test_broadcast_if_small_respects_byte_limit(
    spark, capsys, name_bytes, is_broadcast
):
    broadcast_if_small(
        spark.range(2).selectExpr(f"struct(repeat(string(id), {name_bytes})) AS key")
    ).explain(True)
    assert ("broadcast" in capsys.readouterr().out) == is_broadcast


def test_small_dataframes_are_compacted_to_one_partition_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    edges_df = spark.range(1, 200, 1, 5 * cores).selectExpr("id AS one", "0L AS other")
    for materialized_df in (
        broadcast_if_small(edges_df),
        connected_components(edges_df),
    ):
        assert materialized_df.rdd.getNumPartitions() == cores
        assert_same_rows(materialized_df, [(node, 0) for node in range(1, 200)])


@pytest.mark.parametrize("limit, per_task", [("TASK_ROWS", 10), ("TASK_BYTES", 40)])
def test_materialized_partition_count_scales_with_data_size(
    spark, monkeypatch, limit, per_task
):
    monkeypatch.setattr(f"quotemill.operators.groups.{limit}", per_task)
    cores = spark.sparkContext.defaultParallelism
    materialized_df = materialize_compactly(
        spark.range(0, 30 * cores, 1, 5 * cores).selectExpr("id", "'word' AS text")
    )
    assert materialized_df.rdd.getNumPartitions() == 3 * cores
    assert_same_rows(
        materialized_df, [(row_id, "word") for row_id in range(30 * cores)]
    )


def test_connected_components_releases_freed_jvm_native_memory(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 1 << 16
    blocks = [platform.allocateMemory(block_size) for _ in range(1_024)]

    def count_resident_blocks() -> int:
        with open(
            spark._jvm.java.io.File("/proc/self/pagemap").getCanonicalPath(), "rb"
        ) as pagemap:
            entries = [
                os.pread(
                    pagemap.fileno(), 8, (block + block_size // 2) // mmap.PAGESIZE * 8
                )
                for block in blocks
            ]
        return sum(int.from_bytes(entry, sys.byteorder) >> 63 for entry in entries)

    for block in blocks:
        platform.setMemory(block, 1, block_size)
    # Keep a few blocks allocated so libc cannot release memory just by shrinking the top of the heap.
    for block in set(blocks) - set(blocks[::-16]):
        platform.freeMemory(block)
    assert count_resident_blocks() > 900
    connected_components(create_small_dataframe(spark, [(1, 0)], "one int, other int"))
    assert count_resident_blocks() < 500


def test_many_to_many_join_distributes_all_hot_key_pairs_across_partitions(spark):
    left_df, right_df = (
        spark.range(2_000).selectExpr("if(id < 1990, 0, id) AS key", f"id AS {side}")
        for side in "ab"
    )
    joined_df = join_many_to_many(left_df, right_df.filter("b % 10 = 0"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id().alias("task"))
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 1_990 * 199 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_running_totals_carry_across_range_partitions(spark, skewed):
    rows = [(key, row_id, value or 0) for key, row_id, value in skewed]
    totals, preceding_totals = defaultdict(int), []
    for key, _, value in rows:
        preceding_totals.append(totals[key])
        totals[key] += value
    df = create_small_dataframe(spark, rows, "key string, number int, value int")
    result_df = with_running_total(df, ["key"], ["number"], "value")
    assert_same_rows(
        result_df,
        [(*row, totals[row[0]], total) for row, total in zip(rows, preceding_totals)],
    )


def test_with_rows_below_ranks_ties_equally(spark, skewed):
    def get_expected_counts(key, value):
        group_values = [
            other for group, _, other in skewed if group == key and other is not None
        ]
        return (
            (None, None)
            if value is None
            else (sum(other < value for other in group_values), len(group_values))
        )

    result_df = with_rows_below(
        create_small_dataframe(spark, skewed, "key string, number int, value int"),
        ["key"],
        "value",
    )
    assert_same_rows(
        result_df, [(*row, *get_expected_counts(row[0], row[2])) for row in skewed]
    )


def test_median_is_exact_for_groups_much_larger_than_quantile_sketch(spark):
    key_expr = "CASE WHEN id < 400 THEN int(sqrt(2 * id)) WHEN id % 3 = 0 THEN NULL WHEN id % 7 = 0 THEN -2 ELSE -1 END"
    value_expr = (
        "CASE WHEN id % 101 = 0 THEN NULL WHEN id % 7 = 0 THEN id % 2 ELSE tan(id) END"
    )
    df = spark.range(0, 300_001, 1, 13).selectExpr(
        f"{key_expr} AS key", f"{value_expr} AS value"
    )
    groups = defaultdict(list)
    for group, value in as_tuples(df.dropna(subset="value")):
        groups[group].append(value)
    assert dict(as_tuples(exact_median(df, ["key"], "value"))) == {
        group: median(groups[group]) for group in groups
    }


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = [f"N{i:03d}" for i in range(400)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:397]
    pair = nodes[397:399]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
    ]
    edges += [pair, pair[::-1], (nodes[-1], nodes[-1])]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle, pair)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(
            create_small_dataframe(spark, edges, "one string, other string")
        ),
        expected,
    )


def test_correlation_and_slope_are_null_for_constant_input_across_partitions(spark):
    df = spark.range(0, 20_011, 1, 7).selectExpr(
        "id % 50 AS k", "id % 50 * 0.11D + 5.33D AS x", "sin(id) AS y"
    )
    stats_df = df.groupBy("k").agg(
        correlation("x", "y"), correlation("y", "x"), slope("y", col("x"))
    )
    assert_same_rows(stats_df, [(k, None, None, None) for k in range(50)])
