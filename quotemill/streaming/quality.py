"""Streaming data quality checks on prices, aggregated by provider and collection day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.dates import utc_day
from quotemill.operators.quality import RULE_SETS, is_missing, is_not_positive
from quotemill.schemas import RAW_DAILY_PRICE, Table, quarter_of
from quotemill.session import cached
from quotemill.sources.warehouse import Batch, Warehouse
from quotemill.streaming.runner import start_foreach_batch

ALLOWED_DELAY_DAYS = 1

_WINDOW_KEYS = ("source", "collected_day")
_COUNT_COLUMNS = (
    "row_count",
    "missing_rows",
    "outlier_rows",
    "duplicate_rows",
    "late_rows",
)

QUALITY_WINDOWS = Table(
    "quality_windows",
    dict(
        source="string", collected_day="date", **dict.fromkeys(_COUNT_COLUMNS, "bigint")
    ),
    key=_WINDOW_KEYS,
)
SEEN_BARS = Table(
    "seen_bars",
    dict(source="string", collected_day="date", symbol="string", date="date"),
    period=quarter_of("collected_day"),
)


def start_quality_windows(
    raw_prices: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to the stored counts of rows, missing values, outliers, duplicates and late bars.

    Previously seen keys are stored in a state table to detect duplicates across batches. Each batch reads only the
    keys for its own collection days. Counts are committed before keys, so a replayed batch never counts its own
    keys as duplicates.
    """

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        dated_df = batch_df.withColumn("collected_day", utc_day("collected_at"))
        date_bounds = dated_df.selectExpr(
            "min(collected_day)",
            "max(collected_day)",
            f"collect_set({SEEN_BARS.period})",
        )
        first_day, last_day, quarters = date_bounds.first()
        seen = warehouse.read(SEEN_BARS, quarters).filter(
            col("collected_day").between(first_day, last_day)
        )
        key = struct(*SEEN_BARS.columns).alias("key")
        key_counts = (
            _count_per_key(dated_df)
            .select("*", key)
            .join(seen.select(key, lit(True).alias("seen")), "key", "left")
        )
        with cached(key_counts.drop("key")) as flagged_df:
            counts = _sum_per_window(
                flagged_df.withColumn(
                    "duplicate_rows", expr("row_count - int(seen IS NULL)")
                )
            )
            warehouse.merge(
                QUALITY_WINDOWS,
                counts,
                lambda stored, new: _sum_per_window(stored.unionByName(new)),
                batch,
            )
            warehouse.append(SEEN_BARS, flagged_df.filter("seen IS NULL"), batch)

    return start_foreach_batch(
        raw_prices, warehouse, "quality_windows", update_counts, every
    )


def _count_per_key(df: DataFrame) -> DataFrame:
    rules = RULE_SETS[RAW_DAILY_PRICE.name]

    def count_failing_rows(is_invalid, columns):
        return count_if(
            array_contains(array(*(is_invalid(df, name) for name in columns)), True)
        )

    return df.groupBy(*SEEN_BARS.columns).agg(
        count("*").alias("row_count"),
        count_failing_rows(is_missing, rules.required).alias("missing_rows"),
        count_failing_rows(is_not_positive, rules.positive).alias("outlier_rows"),
        count_if(datediff("collected_day", "date") > ALLOWED_DELAY_DAYS).alias(
            "late_rows"
        ),
    )


def _sum_per_window(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WINDOW_KEYS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
