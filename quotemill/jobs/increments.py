"""Incremental updates of warehouse tables from new rows, without reloading the full history.

Every merge produces the same values as a full rebuild from the existing and new rows combined, and is
idempotent.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, first, isnull, when

from quotemill.functions.numbers import relative_change
from quotemill.jobs.star import (
    build_validated_indicator_dimension,
    read_stored_bars,
    read_stored_observations,
)
from quotemill.operators import facts
from quotemill.operators.collection import filter_requested_entities
from quotemill.operators.dimensions import (
    build_date_dimension,
    merged_symbols,
    build_symbol_dimension,
)
from quotemill.operators.groups import broadcast_if_small, union_all
from quotemill.operators.performance import HORIZONS, RETURN_COLUMNS, with_returns
from quotemill.operators.risk import RISK_METRICS, compute_risk_metrics
from quotemill.operators.series import cumulative_window
from quotemill.schemas import (
    DIM_DATE,
    DIM_INDICATOR,
    DIM_SYMBOL,
    FACT_DAILY_PRICE,
    FACT_ECONOMIC_INDICATOR,
    RAW_DAILY_PRICE,
    RAW_ECONOMIC_INDICATOR,
    Table,
    quarter_of,
    quarters_between,
)
from quotemill.session import materialize, run_concurrently
from quotemill.settings import DateRange, today, utc_now
from quotemill.sources.warehouse import Warehouse

STORED_PERFORMANCE = Table(
    "stored_performance",
    dict(
        ticker="string",
        full_date="date",
        adj_close_used="double",
        **dict.fromkeys(RETURN_COLUMNS, "double"),
    ),
    key=("ticker", "full_date"),
    bookkeeping=dict(first_price="double"),
    period=quarter_of("full_date"),
)
STORED_RISK = Table(
    "stored_risk",
    dict(
        ticker="string", trading_days="bigint", **dict.fromkeys(RISK_METRICS, "double")
    ),
    key=("ticker",),
)

# New dimension members, tracked until the fact tables have been backfilled from previously stored raw rows.
ADMISSIONS = Table(
    "admissions", dict(full_date="date", ticker="string", indicator_code="string")
)

# Enough calendar days to cover the longest return horizon, allowing for holidays.
_LOOKBACK_DAYS = 45
# Return columns widen rows between the shuffle and the sort, so sizing by shuffle bytes yields oversized partitions.
_RETURNS_PER_TASK = 1_500_000


def prepare_new_bars(
    warehouse: Warehouse, raw_prices: DataFrame, date_range: DateRange
) -> DataFrame:
    """Raw rows reduced to one per day and ticker of the stored symbol dimension."""
    return facts.listed_bars(raw_prices, warehouse.read(DIM_SYMBOL), date_range)


def merge_bars(warehouse: Warehouse, bars: DataFrame) -> datetime:
    """Upsert ``prepare_new_bars`` output into the price fact table and return the changed rows' ``loaded_at``.

    Reads only existing rows for the incoming tickers and dates, and writes only the bars that take precedence.
    """
    return _Increment(bars).merge_into(warehouse)


class _Increment:
    """A materialized batch from ``prepare_new_bars`` and the date range it covers."""

    def __init__(self, bars: DataFrame) -> None:
        date_bounds = Observation()
        self.bars = materialize(
            bars.observe(
                date_bounds,
                F.min("full_date").alias("first"),
                F.max("full_date").alias("last"),
            )
        )
        self.days = DateRange(
            *(date_bounds.get[bound] or today() for bound in ("first", "last"))
        )

    def merge_into(self, warehouse: Warehouse) -> datetime:
        fact, loaded_at = FACT_DAILY_PRICE, utc_now()
        base_version = warehouse.version(fact)
        # Bound dates per ticker, so backfilling one does not pull in the history of others that only have recent bars.
        symbol_ranges = self.bars.groupBy("symbol_key").agg(
            F.min("date_key").alias("first"), F.max("date_key").alias("last")
        )
        symbol_ranges = broadcast_if_small(symbol_ranges)
        existing = read_stored_bars(warehouse, self.days, symbol_ranges).join(
            symbol_ranges, "symbol_key"
        )
        existing = existing.filter(col("date_key").between(col("first"), col("last")))
        upserts = facts.winning_versions(
            existing, self.bars, fact.key, facts.BAR_PRECEDENCE, "collected_at"
        )
        warehouse.upsert(fact, facts.with_loaded_at(upserts, loaded_at), base_version)
        return loaded_at


def merge_observations(
    warehouse: Warehouse, raw_indicators: DataFrame, date_range: DateRange
) -> datetime:
    """Upsert raw observations into the indicator fact table and return the changed rows' ``loaded_at``.

    Each response contains the full history of its series, so this table is not partitioned by period.
    """
    fact = FACT_ECONOMIC_INDICATOR
    loaded_at = utc_now()
    base_version = warehouse.version(fact)
    incoming = facts.listed_observations(
        raw_indicators, warehouse.read(DIM_INDICATOR), date_range
    )
    upserts = facts.winning_versions(
        warehouse.read(fact), incoming, fact.key, facts.OBSERVATION_PRECEDENCE, "value"
    )
    warehouse.upsert(fact, facts.with_loaded_at(upserts, loaded_at), base_version)
    return loaded_at


def merge_symbols(warehouse: Warehouse, roster: DataFrame) -> None:
    """Merge a collected roster into the symbol dimension. An empty one leaves the active tickers as they are."""
    existing = warehouse.read(DIM_SYMBOL)
    incoming = (
        existing.filter("is_active IS NOT FALSE")
        if roster.isEmpty()
        else build_symbol_dimension(roster)
    )
    warehouse.merge(DIM_SYMBOL, incoming, merged_symbols)


def extend_star(
    warehouse: Warehouse,
    roster: DataFrame,
    catalog: DataFrame,
    new_prices: DataFrame,
    new_indicators: DataFrame,
    date_range: DateRange,
) -> None:
    """Incrementally update the star schema from newly stored raw rows, producing the same facts as a full rebuild.

    Dimension members are never deleted, so no fact row is orphaned. New members also require a backfill from older
    raw rows. They are recorded before the dimensions change, so the next run can finish an interrupted backfill.
    """
    existing_dims = {
        table: warehouse.read(table) for table in (DIM_DATE, DIM_SYMBOL, DIM_INDICATOR)
    }
    min_date, max_date = (
        existing_dims[DIM_DATE].agg(F.min("full_date"), F.max("full_date")).first()
    )
    date_range = DateRange(
        min(date_range.start, min_date or date.max),
        max(date_range.end, max_date or date.min),
    )
    date_dim = build_date_dimension(warehouse.spark, date_range)
    indicator_dim = build_validated_indicator_dimension(catalog)

    dim_versions = zip(
        ADMISSIONS.columns,
        (date_dim, build_symbol_dimension(roster), indicator_dim),
        existing_dims.values(),
    )
    warehouse.append(
        ADMISSIONS,
        union_all(
            new.select(key).join(old, key, "left_anti")
            for key, new, old in dim_versions
        ),
    )
    retired_indicators = existing_dims[DIM_INDICATOR].join(
        indicator_dim, "indicator_key", "left_anti"
    )
    dimension_updates = [
        partial(warehouse.replace, DIM_DATE, date_dim),
        partial(merge_symbols, warehouse, roster),
        partial(
            warehouse.replace,
            DIM_INDICATOR,
            indicator_dim.unionByName(retired_indicators),
        ),
    ]
    run_concurrently(warehouse.spark, dimension_updates)

    def upsert_prices() -> None:
        raw_prices = union_all(
            [
                new_prices,
                *_read_backfill_rows(warehouse, RAW_DAILY_PRICE, "symbol", "ticker"),
            ]
        )
        merge_bars(warehouse, prepare_new_bars(warehouse, raw_prices, date_range))

    def upsert_indicators() -> None:
        backfill_dfs = _read_backfill_rows(
            warehouse, RAW_ECONOMIC_INDICATOR, "indicator_code", "indicator_code"
        )
        merge_observations(
            warehouse, union_all([new_indicators, *backfill_dfs]), date_range
        )

    run_concurrently(warehouse.spark, [upsert_prices, upsert_indicators])
    warehouse.publish(ADMISSIONS, [])


def _read_backfill_rows(
    warehouse: Warehouse, raw_table: Table, raw_key: str, dim_key: str
) -> list[DataFrame]:
    """Read raw rows for dates and entities pending backfill. The history is not scanned if none are pending."""
    pending = warehouse.read(ADMISSIONS)
    raw_df = warehouse.read(raw_table)
    min_date, max_date, entity_count = pending.agg(
        F.min("full_date"), F.max("full_date"), count(dim_key)
    ).first()
    date_backfills = (
        [raw_df.filter(col("date").between(min_date, max_date))] if min_date else []
    )
    return (
        [*date_backfills, filter_requested_entities(raw_df, raw_key, pending, dim_key)]
        if entity_count
        else date_backfills
    )


def read_enriched_bars(warehouse: Warehouse) -> DataFrame:
    """Read the price fact table, enriched with ``ticker``, ``full_date`` and ``price``."""
    return read_stored_bars(warehouse).join(
        warehouse.read(DIM_SYMBOL).select("symbol_key", "ticker"), "symbol_key"
    )


def read_bar_changes(warehouse: Warehouse, loaded_at: datetime) -> DataFrame:
    """Read the full price fact table with each row's ``change`` type for the merge at ``loaded_at``."""
    upsert_type = expr("if(previous_collected_at IS NULL, 'inserted', 'updated')")
    change_type = when(col("loaded_at") == loaded_at, upsert_type).otherwise("kept")
    return read_enriched_bars(warehouse).withColumn("change", change_type)


def read_observation_changes(warehouse: Warehouse, loaded_at: datetime) -> DataFrame:
    """Read the full indicator fact table with previous values and ``change`` types for the merge at ``loaded_at``."""
    previous_value = when(
        col("loaded_at") == loaded_at, col("previous_value")
    ).otherwise(col("value"))
    change_type = "if(previous_value IS NULL, 'inserted', if(value = previous_value, 'unchanged', 'revised'))"
    return (
        read_stored_observations(warehouse)
        .withColumn("previous_value", previous_value)
        .withColumn("change", expr(change_type))
    )


def store_performance(warehouse: Warehouse) -> None:
    """Overwrite the materialized performance mart with returns computed from the full price fact table."""
    bars = read_stored_bars(warehouse)
    if (
        num_partitions := bars.count() // _RETURNS_PER_TASK
    ) > warehouse.spark.sparkContext.defaultParallelism:
        bars = bars.repartition(num_partitions, "symbol_key")
    returns = with_returns(bars, "symbol_key").withColumn(
        "first_price", _first_price_in_window()
    )
    ticker_returns = returns.join(
        warehouse.read(DIM_SYMBOL).select("symbol_key", "ticker"), "symbol_key"
    )
    warehouse.replace(
        STORED_PERFORMANCE,
        ticker_returns.withColumnRenamed("price", "adj_close_used"),
        is_balanced=True,
    )


def update_performance(
    warehouse: Warehouse, raw_prices: DataFrame, date_range: DateRange
) -> None:
    """Merge raw bars into the price fact table and incrementally update the materialized performance mart.

    A bar only affects returns on or after its own date, so each ticker is rewritten from its earliest new bar
    onward. The only earlier history required is the lookback window for those returns.
    """
    increment = _Increment(prepare_new_bars(warehouse, raw_prices, date_range))
    increment.merge_into(warehouse)
    lookback_range = DateRange(
        increment.days.start - timedelta(_LOOKBACK_DAYS), date_range.end
    )
    affected_symbols = increment.bars.groupBy("symbol_key", "ticker").agg(
        F.min("full_date").alias("changed_from")
    )
    stored_returns = warehouse.read(
        STORED_PERFORMANCE, quarters_between(lookback_range.start, increment.days.end)
    )
    recompute_scope = broadcast_if_small(
        affected_symbols.join(
            _find_recompute_starts(stored_returns, affected_symbols), "ticker", "left"
        )
    )
    history = union_all(
        read_stored_bars(warehouse, read_range, recompute_scope.filter(predicate))
        for read_range, predicate in (
            (lookback_range, "read_from IS NOT NULL"),
            (None, "read_from IS NULL"),
        )
    ).join(recompute_scope, "symbol_key")
    recomputed = (
        with_returns(
            history.filter("read_from IS NULL OR full_date >= read_from"), "symbol_key"
        )
        .withColumn(
            "first_price",
            when(isnull("read_from"), _first_price_in_window()).otherwise(
                col("first_price")
            ),
        )
        .withColumn("cumulative_return", relative_change("price", "first_price"))
        .filter("full_date >= changed_from")
    )
    warehouse.upsert(
        STORED_PERFORMANCE, recomputed.withColumnRenamed("price", "adj_close_used")
    )


def _first_price_in_window() -> Column:
    return first("price").over(cumulative_window("symbol_key"))


def _find_recompute_starts(
    stored_returns: DataFrame, affected_symbols: DataFrame
) -> DataFrame:
    """Return each ticker's recomputation start date and its first price, which predates the change and is unaffected.

    Tickers with too few rows in the lookback window are omitted, so their full history is read.
    """
    return (
        stored_returns.join(affected_symbols, "ticker")
        .filter(datediff("changed_from", "full_date").between(1, _LOOKBACK_DAYS))
        .groupBy("ticker", "first_price")
        .agg(count("*").alias("rows"), F.min("full_date").alias("read_from"))
        .filter(col("rows") >= max(HORIZONS.values()))
        .drop("rows")
    )


def update_risk(
    warehouse: Warehouse, raw_prices: DataFrame, date_range: DateRange
) -> None:
    """Merge raw bars into the price fact table and recompute the stored risk metrics for the affected tickers.

    Running aggregates are not enough: correcting a historical price must also invalidate any peaks it set.
    """
    increment = _Increment(prepare_new_bars(warehouse, raw_prices, date_range))
    increment.merge_into(warehouse)
    risk_metrics = compute_risk_metrics(
        read_stored_bars(warehouse, symbols=increment.bars), ["symbol_key"]
    )
    warehouse.upsert(
        STORED_RISK, risk_metrics.join(warehouse.read(DIM_SYMBOL), "symbol_key")
    )
