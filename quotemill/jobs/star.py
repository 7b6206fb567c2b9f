"""Rebuild the star schema from the raw tables and publish the marts on top of it."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quotemill import schemas
from quotemill.functions.dates import date_key
from quotemill.functions.numbers import effective_price
from quotemill.jobs.marts import MARTS, publish_marts
from quotemill.operators import dimensions, facts
from quotemill.operators.groups import broadcast_if_small, union_all
from quotemill.session import run_concurrently
from quotemill.settings import DateRange, utc_now
from quotemill.sources.inputs import InputFolder
from quotemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Up to this many keys are pushed down as an IN filter, so Parquet can skip pages. Larger sets use a semi join.
_MAX_IN_LIST_KEYS = 1_000


def build_validated_symbol_dimension(roster: DataFrame) -> DataFrame:
    """The symbol dimension, once its keys are known to be distinct.

    Raises:
        ValueError: If two tickers hash to one key, which would silently mix their prices.
    """
    symbols = dimensions.build_symbol_dimension(roster)
    if collision := symbols.groupBy("symbol_key").count().filter("count > 1").first():
        raise ValueError(
            f"Several tickers have the symbol_key {collision.symbol_key}; exclude all but one"
        )
    return symbols


def build_validated_indicator_dimension(catalog: DataFrame) -> DataFrame:
    """Build the indicator dimension and log a warning for each reason that catalog entries were rejected.

    Raises:
        ValueError: If no entry is valid, which would silently empty the indicator fact table.
    """
    indicators = dimensions.build_indicator_dimension(catalog)
    rejections = (
        dimensions.find_rejected_catalog_entries(catalog)
        .groupBy("reason")
        .agg(F.count("*"), F.min("entry_id"))
    )
    is_empty, rejection_counts = run_concurrently(
        catalog.sparkSession, [indicators.isEmpty, rejections.collect]
    )
    for reason, count, first_entry_id in rejection_counts:
        logger.warning(
            "Indicator catalog: %d entries set aside as %s, from entry %d on",
            count,
            reason,
            first_entry_id,
        )
    if is_empty:
        raise ValueError(
            "The indicator catalog has no entry with a code, a name and a source"
        )
    return indicators


def store_price_fact(
    warehouse: Warehouse,
    raw_prices: DataFrame,
    date_range: DateRange,
    loaded_at: datetime | None = None,
) -> None:
    """Replace the price fact, admitting the tickers of the stored symbol dimension."""
    bars = facts.listed_bars(raw_prices, warehouse.read(schemas.DIM_SYMBOL), date_range)
    warehouse.replace(
        schemas.FACT_DAILY_PRICE,
        facts.with_loaded_at(bars, loaded_at or utc_now()),
        is_balanced=True,
    )


def store_indicator_fact(
    warehouse: Warehouse,
    raw_indicators: DataFrame,
    date_range: DateRange,
    loaded_at: datetime | None = None,
) -> None:
    """Overwrite the indicator fact table, including only codes in the stored indicator dimension."""
    observations = facts.listed_observations(
        raw_indicators, warehouse.read(schemas.DIM_INDICATOR), date_range
    )
    warehouse.replace(
        schemas.FACT_ECONOMIC_INDICATOR,
        facts.with_loaded_at(observations, loaded_at or utc_now()),
    )


def rebuild_star(
    warehouse: Warehouse,
    catalog: DataFrame,
    date_range: DateRange,
    raw: Warehouse | InputFolder | None = None,
) -> None:
    """Overwrite the three dimensions, then the two fact tables, and publish the marts. No new data is ingested.

    Each table is replaced atomically, even if the result is empty. Published views keep serving the previous
    build until all five tables are written.

    Args:
        warehouse: The target warehouse.
        catalog: The indicator catalog.
        date_range: The range of the date dimension. Fact rows outside it are excluded.
        raw: The source of the raw tables. Defaults to ``warehouse``.
    """
    spark, raw, date_range, loaded_at = (
        warehouse.spark,
        raw or warehouse,
        date_range.fixed(),
        utc_now(),
    )
    symbols, indicators = run_concurrently(
        spark,
        [
            lambda: build_validated_symbol_dimension(raw.read(schemas.RAW_UNIVERSE)),
            lambda: build_validated_indicator_dimension(catalog),
        ],
    )
    dimension_writes = [
        lambda: warehouse.replace(
            schemas.DIM_DATE, dimensions.build_date_dimension(spark, date_range)
        ),
        lambda: warehouse.replace(schemas.DIM_SYMBOL, symbols),
        lambda: warehouse.replace(schemas.DIM_INDICATOR, indicators),
    ]
    fact_writes = [
        lambda: store_price_fact(
            warehouse, raw.read(schemas.RAW_DAILY_PRICE), date_range, loaded_at
        ),
        lambda: store_indicator_fact(
            warehouse, raw.read(schemas.RAW_ECONOMIC_INDICATOR), date_range, loaded_at
        ),
    ]
    with warehouse.views_held():
        run_concurrently(spark, dimension_writes)
        run_concurrently(spark, fact_writes)
    publish_marts(warehouse)


def read_stored_bars(
    warehouse: Warehouse,
    date_range: DateRange | None = None,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Read the price fact table and add ``full_date`` and ``price``.

    Args:
        date_range: Read only dates in this range. Partitions for other quarters are pruned.
        symbols: Read only tickers whose ``symbol_key`` is in this DataFrame.
    """
    bars = warehouse.read(
        schemas.FACT_DAILY_PRICE,
        date_range and schemas.quarters_between(date_range.start, date_range.end),
    )
    if date_range:
        bars = bars.filter(
            col("date_key").between(
                date_key(lit(date_range.start)), date_key(lit(date_range.end))
            )
        )
    if symbols is not None:
        keys = symbols.select("symbol_key").distinct()
        if len(key_rows := keys.take(_MAX_IN_LIST_KEYS + 1)) <= _MAX_IN_LIST_KEYS:
            bars = bars.filter(
                f"symbol_key IN ({', '.join(f'{key}L' for key, in key_rows) or 'NULL'})"
            )
        else:
            bars = bars.join(broadcast_if_small(keys), "symbol_key", "left_semi")
    return facts.with_full_date(bars).withColumn("price", effective_price())


def read_stored_observations(warehouse: Warehouse) -> DataFrame:
    """Read the indicator fact table and add ``full_date`` and ``indicator_code``."""
    codes = warehouse.read(schemas.DIM_INDICATOR).select(
        "indicator_key", "indicator_code"
    )
    return facts.with_full_date(warehouse.read(schemas.FACT_ECONOMIC_INDICATOR)).join(
        codes, "indicator_key"
    )


def row_counts(dfs_by_name: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return the ``row_count`` of each named DataFrame in a single query."""
    return union_all(
        df.agg(lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, df in dfs_by_name.items()
    )


def star_inventory(warehouse: Warehouse) -> DataFrame:
    """List the five star schema tables and three mart views, each with its ``kind`` and current row count."""
    dfs_by_kind = {
        "dimension": {
            table.name: warehouse.read(table) for table in schemas.DIMENSIONS
        },
        "fact": {table.name: warehouse.read(table) for table in schemas.FACTS},
        "view": {name: warehouse.spark.table(name) for name in MARTS},
    }
    return union_all(
        row_counts(dfs_by_name, "object_name").select(
            "object_name", lit(kind).alias("kind"), "row_count"
        )
        for kind, dfs_by_name in dfs_by_kind.items()
    )
