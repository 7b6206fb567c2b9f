"""Skew-resistant grouped operations that stay parallel when one group holds a large share of the rows."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    octet_length,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from quotemill.session import materialize, release_jvm_memory

# A lookup table at these limits (row count and bytes of variable-length data) takes tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000
BROADCAST_BYTE_LIMIT = 32 << 20
# Salting this many of the most frequent keys ensures that no unsalted key holds more than 0.1% of the rows.
SALTED_KEYS = 1_000
NUM_SALT_BUCKETS = 256
# Target left rows per slice in a many-to-many join. One task joins a slice to all right rows with the same key.
SLICE_ROWS = 64
# Target rows, or bytes of variable-length data, per task when reading a materialized table.
TASK_ROWS, TASK_BYTES = 100_000, 4 << 20

_UNBOUNDED_TYPES = "string|binary|array|map"
_SKETCH_ACCURACY = 10_000
_MEDIAN_MARGIN = 5 / _SKETCH_ACCURACY


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per input task.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"place <= {n:d}")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorting by ``order_by`` descending with nulls last."""
    return get_top_n_per_group(df, keys, [desc(name) for name in order_by], 1).drop(
        "place"
    )


def materialize_compactly(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in a long pipeline without growing session memory at each step.

    A materialized table has one file per shuffle partition regardless of row count, and Spark retains metadata for
    every task that reads one. The result is coalesced to one partition per core, or more if its size requires it.
    """
    materialized, _ = _materialize_and_check_size(df)
    release_jvm_memory(df.sparkSession)
    return materialized


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a table and add a broadcast hint if it is within the broadcast limits."""
    lookup, can_broadcast = _materialize_and_check_size(lookup)
    return broadcast(lookup) if can_broadcast else lookup


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized table, coalesced by the size observed on write, and whether it can be broadcast."""
    var_length_cols = [
        col(name).cast("string")
        for name, dtype in df.dtypes
        if re.search(_UNBOUNDED_TYPES, dtype)
    ]
    observation = Observation()
    metrics = count("*").alias("rows"), F.sum(
        octet_length(concat_ws("", *var_length_cols))
    ).alias("bytes")
    materialized = materialize(df.observe(observation, *metrics))
    num_rows = observation.get["rows"]
    num_bytes = observation.get["bytes"] or 0
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        num_rows // TASK_ROWS,
        num_bytes // TASK_BYTES,
    )
    return (
        materialized.coalesce(num_partitions),
        num_rows <= BROADCAST_ROW_LIMIT and num_bytes <= BROADCAST_BYTE_LIMIT,
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join to a narrow lookup table.

    Intended for joining group aggregates back to their rows, where Spark does not split skewed keys automatically.

    The lookup is measured first and broadcast if it is within the limits. Otherwise both sides are shuffled, with
    hot keys salted by partition ID so that even identical rows are spread across tasks. Only the lookup rows for
    hot keys are replicated; all other keys join as usual.
    """
    lookup, can_broadcast = _materialize_and_check_size(
        lookup.withColumn("_key", struct(*keys)).drop(*keys)
    )
    keyed = df.withColumn("_key", struct(*keys))
    if can_broadcast:
        return keyed.join(broadcast(lookup), "_key", how).drop("_key")

    hot_keys = keyed.groupBy("_key").count().orderBy(desc("count")).limit(SALTED_KEYS)
    salted_keys = broadcast(
        materialize(hot_keys.select("_key", lit(NUM_SALT_BUCKETS).alias("_salts")))
    )

    def with_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_count = side.join(salted_keys, "_key", "left").fillna({"_salts": 1})
        return with_salt_count.withColumn("_salt", expr(salt_expr)).drop("_salts")

    replicated = with_salt(lookup, "explode(sequence(0, _salts - 1))")
    return (
        with_salt(keyed, "spark_partition_id() % _salts")
        .join(replicated, ["_key", "_salt"], how)
        .drop("_key", "_salt")
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may have many rows on both sides, producing far more rows than either input.

    Spark detects skew from a join's input size and would produce all of a key's output in one task. Instead, each
    key's left rows are hashed into slices, its right rows are replicated to each slice, and the slices are spread
    over a fixed number of partitions.
    """
    left = materialize(left)
    slice_counts = broadcast_if_small(
        left.groupBy(*keys).agg(ceil(count("*") / SLICE_ROWS).alias("_slices"))
    )
    sliced = left.join(slice_counts, keys).withColumn(
        "_slice", pmod(xxhash64(*left.columns), "_slices")
    )
    replicated = right.join(slice_counts, keys).withColumn(
        "_slice", expr("explode(sequence(0, _slices - 1))")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced, replicated = (
        side.drop("_slices").repartition(num_partitions, *keys, "_slice")
        for side in (sliced, replicated)
    )
    return sliced.join(replicated.hint("merge"), [*keys, "_slice"]).drop("_slice")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``total_before`` and ``group_total``: the sum of ``weight_col`` over the group's preceding rows and all its rows.

    A plain window would sort each group in one task. Instead, groups are range-partitioned and summed per
    partition, and only the partition totals are combined. Range boundaries come from sampling, so the partitioned
    data is materialized to shared storage before use to keep them stable.
    """
    partitioned = materialize_compactly(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(weight_col).alias("_total"))
        .select(
            *keys,
            "_range",
            (
                F.sum("_total").over(group_window.orderBy("_range")) - col("_total")
            ).alias("_offset"),
            F.sum("_total").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_lookup(partitioned, offsets, [*keys, "_range"])
        .withColumn(
            "total_before",
            col("_offset") + F.sum(weight_col).over(running_window) - col(weight_col),
        )
        .drop("_range", "_offset")
    )


def with_rows_below(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rows_below``, the group's count of lower values, and ``group_rows``, its count of non-null values.

    Ties get the same count, and rows with a null value get null.
    """
    counts = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    ranks = with_running_total(counts, keys, [value_col], "count").select(
        *keys,
        value_col,
        col("total_before").alias("rows_below"),
        col("group_total").alias("group_rows"),
    )
    return join_lookup(df, ranks, [*keys, value_col], how="left")


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values.

    Spark's built-in median holds all distinct values of a group in one task, so values are first clamped to
    approximate percentile bounds around the median. This preserves the median and leaves about 0.1% of the
    distinct values.
    """
    values = df.filter(isnotnull(value_col)).select(*keys, value_col)
    percentiles = [0.5 - _MEDIAN_MARGIN, 0.5 + _MEDIAN_MARGIN]
    bounds = values.groupBy(*keys).agg(
        percentile_approx(value_col, percentiles, _SKETCH_ACCURACY).alias("_bracket")
    )
    clamped = least(greatest(value_col, expr("_bracket[0]")), expr("_bracket[1]"))
    return (
        join_lookup(values, bounds, keys)
        .groupBy(*keys)
        .agg(median(clamped).alias("median"))
    )
