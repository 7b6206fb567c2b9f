"""Build facts from raw measurements: normalize, keep the latest version per day, and filter to dimension entities.

Deduplication runs first and shuffles by entity *and* date, after each task has dropped its local duplicates.
This reduces a frequently polled symbol to one row per day before any shuffle by symbol alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from quotemill.functions.dates import date_key, in_date_range
from quotemill.functions.numbers import effective_price, finite_or_null
from quotemill.functions.text import normalize_code
from quotemill.operators.groups import deduplicate_by_key
from quotemill.settings import DateRange

# Bar measure columns, in tie-break order for versions with the same collection timestamp.
BAR_MEASURES = (
    "close_price",
    "adj_close",
    "open_price",
    "high_price",
    "low_price",
    "volume",
)
# Versions that tie on these columns have the same price, so price-only queries can skip the other measures.
PRICE_MEASURES = BAR_MEASURES[:2]

BAR_PRECEDENCE = ("collected_at", *BAR_MEASURES)
OBSERVATION_PRECEDENCE = ("collected_at", "value")


def normalized_bars(
    raw_prices: DataFrame,
    measures: Sequence[str] = BAR_MEASURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map raw columns to the fact schema, normalize tickers, and replace NaN and infinite values with null.

    A null symbol becomes an empty ticker. Otherwise joins would add a null filter that normalizes each row again.
    """
    ticker = coalesce(normalize_code("symbol"), lit(""))
    values = [
        (
            col(name)
            if name == "volume"
            else finite_or_null(name.removesuffix("_price")).alias(name)
        )
        for name in measures
    ]
    return raw_prices.select(
        ticker.alias("ticker"),
        col("date").alias("full_date"),
        *values,
        "collected_at",
        *keep,
    )


def get_bar_versions(
    raw_prices: DataFrame, days: DateRange, measures: Sequence[str] = BAR_MEASURES
) -> DataFrame:
    """Return all collected bar versions in the date range, including symbols that are not on the roster."""
    return normalized_bars(
        raw_prices.filter(in_date_range("date", days.start, days.end)), measures
    )


def newest_bars(
    raw_prices: DataFrame, days: DateRange, measures: Sequence[str] = BAR_MEASURES
) -> DataFrame:
    """Return the latest bar version per normalized symbol and date, even if its prices are null."""
    return deduplicate_by_key(
        get_bar_versions(raw_prices, days, measures),
        ["full_date", "ticker"],
        ["collected_at", *measures],
    )


def listed_bars(
    raw_prices: DataFrame,
    symbols: DataFrame,
    days: DateRange,
    measures: Sequence[str] = BAR_MEASURES,
) -> DataFrame:
    """Return the latest bars for tickers in the dimension, adding ``symbol_key``, ``date_key`` and ``price``."""
    matched = newest_bars(raw_prices, days, measures).join(
        symbols.select("ticker", "symbol_key"), "ticker"
    )
    return matched.withColumns(
        {"date_key": date_key("full_date"), "price": effective_price()}
    )


def get_observation_versions(raw_indicators: DataFrame, days: DateRange) -> DataFrame:
    """Return all observation versions in the date range that have a finite value.

    Unlike with bars, a newer null never supersedes an older value.
    """
    return raw_indicators.filter(
        in_date_range("date", days.start, days.end)
        & finite_or_null("value").isNotNull()
    ).select(
        normalize_code("indicator_code").alias("indicator_code"),
        col("date").alias("full_date"),
        "value",
        "collected_at",
    )


def listed_observations(
    raw_indicators: DataFrame, indicators: DataFrame, days: DateRange
) -> DataFrame:
    """Return the latest value per date for each indicator in the dimension, adding ``indicator_key`` and ``date_key``."""
    versions = get_observation_versions(raw_indicators, days)
    latest = deduplicate_by_key(
        versions, ["indicator_code", "full_date"], OBSERVATION_PRECEDENCE
    )
    matched = latest.join(
        indicators.select("indicator_code", "indicator_key"), "indicator_code"
    )
    return matched.withColumn("date_key", date_key("full_date"))


def with_loaded_at(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the ``loaded_at`` timestamp shared by all rows of a write."""
    return df.withColumn("loaded_at", lit(loaded_at))


def with_full_date(fact: DataFrame) -> DataFrame:
    """Derive ``full_date`` from ``date_key`` for stored fact rows, avoiding a join to the date dimension."""
    return fact.withColumn(
        "full_date",
        expr("make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)"),
    )


def winning_versions(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    tracked_col: str,
) -> DataFrame:
    """Return the incoming rows to upsert: those with a new key or higher ``precedence`` than the existing row.

    Both inputs must be unique by key. Stale rows are dropped, so merges are idempotent and order-independent.
    ``previous_<tracked_col>`` holds the replaced row's value for that column, or null if the key is new.
    """
    existing_versions = existing.select(*keys, struct(*precedence).alias("rival"))
    return (
        incoming.join(existing_versions, list(keys), "left")
        .filter(isnull("rival") | (struct(*precedence) > col("rival")))
        .withColumn(f"previous_{tracked_col}", col("rival")[tracked_col])
        .drop("rival")
    )
