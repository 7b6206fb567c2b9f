"""Date, symbol and indicator dimensions. As allowlists, they use the roster and catalog, never the fact data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, date_format, explode, expr, lit, struct

from quotemill.functions.dates import (
    calendar_parts,
    date_key,
    date_sequence,
    is_weekday,
)
from quotemill.functions.text import normalize_code, strip, surrogate_key
from quotemill.operators.groups import get_top_n_per_group
from quotemill.schemas import DIM_DATE
from quotemill.settings import DEFAULT_MARKET, DateRange

SYMBOL_ATTRIBUTES = ("company_name", "sector", "market")

_CATALOG_REJECT_REASON_SQL = """
    CASE WHEN indicator_code IS NULL OR indicator_code = '' THEN 'no_code'
         WHEN name IS NULL THEN 'no_name'
         WHEN source IS NULL THEN 'no_source' END
"""


def build_calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    """Build the date dimension from a single row's ``first_day`` to its ``last_day``; empty if they are reversed."""
    dates = bounds.select(
        explode(date_sequence("first_day", "last_day")).alias("full_date")
    )
    attributes = {
        "date_key": date_key("full_date"),
        **calendar_parts("full_date"),
        "day_of_week": date_format("full_date", "EEEE"),
        "is_trading_day": is_weekday("full_date"),
    }
    return dates.withColumns(attributes).select(*DIM_DATE.columns)


def build_date_dimension(spark: SparkSession, days: DateRange) -> DataFrame:
    """Build the date dimension with one row per calendar day in the range, including non-trading days."""
    one_row = spark.range(1, numPartitions=1)
    return build_calendar_from_bounds(
        one_row.withColumns({"first_day": lit(days.start), "last_day": lit(days.end)})
    )


def normalize_roster(roster: DataFrame) -> DataFrame:
    """Drop roster rows with a null or blank ticker and normalize the remaining tickers.

    Blanks are filtered first because Catalyst would propagate a filter on the normalized value to every joined table.
    """
    return roster.filter(strip("ticker") != "").withColumn(
        "ticker", normalize_code("ticker")
    )


def get_roster_tickers(roster: DataFrame) -> DataFrame:
    """Return the roster's distinct normalized tickers."""
    return normalize_roster(roster).select("ticker").distinct()


def build_symbol_dimension(roster: DataFrame) -> DataFrame:
    """Build one dimension row per ticker, resolving conflicting attributes to the minimum for determinism."""
    deduplicated = (
        normalize_roster(roster)
        .fillna({"market": DEFAULT_MARKET})
        .groupBy("ticker")
        .agg(*(F.min(name).alias(name) for name in SYMBOL_ATTRIBUTES))
    )
    return deduplicated.select(surrogate_key("ticker").alias("symbol_key"), "*")


def with_symbol_attributes(
    df: DataFrame, symbols: DataFrame, *attributes: str
) -> DataFrame:
    """Add attributes of the symbol dimension by ticker. Spark broadcasts it only if it measures it to be small."""
    return df.join(symbols.select("ticker", *attributes), "ticker")


def merged_symbols(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The symbol dimension after a new roster: departed tickers stay, inactive, and ``change`` says what happened."""

    def pack_attributes(symbols: DataFrame, alias: str) -> DataFrame:
        return symbols.select(
            "symbol_key", "ticker", struct(*SYMBOL_ATTRIBUTES).alias(alias)
        )

    joined = pack_attributes(stored, "old").join(
        pack_attributes(fresh, "new"), ["symbol_key", "ticker"], "full"
    )
    return joined.selectExpr(
        "symbol_key",
        "ticker",
        *(f"coalesce(new, old).{name} AS {name}" for name in SYMBOL_ATTRIBUTES),
        "old.sector AS previous_sector",
        "new IS NOT NULL AS is_active",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'dropped'
                WHEN old <=> new THEN 'unchanged'
                ELSE 'changed' END AS change""",
    )


def _validate_catalog_entries(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("indicator_code", normalize_code("code")).withColumn(
        "flaw", expr(_CATALOG_REJECT_REASON_SQL)
    )


def build_indicator_dimension(catalog: DataFrame) -> DataFrame:
    """Build one dimension row per indicator code, from its first catalog entry with a name and a source."""
    valid_entries = _validate_catalog_entries(catalog).filter("flaw IS NULL")
    return get_top_n_per_group(
        valid_entries, ["indicator_code"], [asc("entry_id")], 1
    ).select(
        surrogate_key("indicator_code").alias("indicator_key"),
        "indicator_code",
        col("name").alias("indicator_name"),
        "source",
        "unit",
    )


def find_rejected_catalog_entries(catalog: DataFrame) -> DataFrame:
    """Find catalog entries excluded from the dimension, with the rejection ``reason`` and any entry used instead."""
    entries = _validate_catalog_entries(catalog)
    accepted = (
        entries.filter("flaw IS NULL")
        .groupBy("indicator_code")
        .agg(F.min("entry_id").alias("used_entry_id"))
    )
    return (
        entries.join(accepted, "indicator_code", "left")
        .filter("NOT entry_id <=> used_entry_id")
        .selectExpr(
            "entry_id", "code", "coalesce(flaw, 'repeated') AS reason", "used_entry_id"
        )
    )
