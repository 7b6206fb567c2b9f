"""Streaming jobs that update the price fact, risk metrics and latest quotes from raw price bars.

All three only accept tickers present in the warehouse's symbol dimension when a micro-batch runs. An open-ended
date range is capped at each batch's processing date, so future-dated bars are never ingested.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    dense_rank,
    desc,
    get,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.numbers import effective_price, relative_change
from quotemill.jobs.increments import merge_bars, prepare_new_bars, update_risk
from quotemill.operators.facts import PRICE_MEASURES, get_bar_versions
from quotemill.operators.groups import deduplicate_by_key
from quotemill.schemas import DIM_SYMBOL, Table, ddl
from quotemill.session import materialize
from quotemill.settings import DateRange
from quotemill.sources.warehouse import Batch, Warehouse
from quotemill.streaming.runner import start_foreach_batch

_BAR_FIELDS = dict(
    full_date="date",
    collected_at="timestamp",
    **dict.fromkeys(PRICE_MEASURES, "double"),
)
LATEST_QUOTE = Table(
    "latest_quote",
    dict(
        ticker="string",
        last_date="date",
        last_price="double",
        previous_date="date",
        previous_price="double",
        daily_return="double",
        collected_at="timestamp",
    ),
    key=("ticker",),
    bookkeeping=dict(bars=f"array<struct<{ddl(_BAR_FIELDS)}>>"),
)


def start_price_upsert(
    raw_prices: DataFrame,
    warehouse: Warehouse,
    days: DateRange,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the price fact, keeping each bar's latest version regardless of arrival order."""

    def upsert_prices(batch_df: DataFrame, _: Batch) -> None:
        merge_bars(warehouse, prepare_new_bars(warehouse, batch_df, days))

    return _start_price_stream(
        raw_prices, warehouse, "price_upsert", upsert_prices, every
    )


def start_risk_refresh(
    raw_prices: DataFrame,
    warehouse: Warehouse,
    days: DateRange,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert prices like ``start_price_upsert`` and recompute the stored risk metrics for each batch's tickers."""

    def refresh_risk(batch_df: DataFrame, _: Batch) -> None:
        update_risk(warehouse, batch_df, days)

    return _start_price_stream(
        raw_prices, warehouse, "risk_refresh", refresh_risk, every
    )


def start_latest_quotes(
    raw_prices: DataFrame,
    warehouse: Warehouse,
    days: DateRange,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest price and daily return for the tickers in each micro-batch.

    Per-ticker state is limited to the two latest bars, stored with the quote, since older dates cannot affect it.
    """

    def upsert_quotes(batch_df: DataFrame, _: Batch) -> None:
        latest = _get_latest_two_bars(get_bar_versions(batch_df, days, PRICE_MEASURES))
        bars = materialize(
            latest.join(warehouse.read(DIM_SYMBOL), "ticker", "left_semi")
        )
        warehouse.upsert(
            LATEST_QUOTE, _recompute_changed_quotes(warehouse.read(LATEST_QUOTE), bars)
        )

    return _start_price_stream(
        raw_prices, warehouse, "latest_quotes", upsert_quotes, every
    )


def _start_price_stream(
    raw_prices: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Batch], None],
    every: str | None,
) -> StreamingQuery:
    if not warehouse.version(DIM_SYMBOL).folders:
        raise ValueError(
            "Build the symbol dimension first; without it the stream would drop every bar for good"
        )
    return start_foreach_batch(raw_prices, warehouse, name, process_batch, every)


def _get_latest_two_bars(versions: DataFrame) -> DataFrame:
    """Return the latest bar version for each ticker's last two dates. Each task drops older dates before the shuffle."""
    date_rank = dense_rank().over(
        Window.partitionBy("ticker").orderBy(desc("full_date"))
    )
    recent = versions.withColumn("age", date_rank).filter("age <= 2").drop("age")
    return deduplicate_by_key(
        recent, ["ticker", "full_date"], ["collected_at", *PRICE_MEASURES]
    )


def _recompute_changed_quotes(quotes: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Recompute the quotes for tickers that have new bars."""
    stored_bars = quotes.join(new_bars, "ticker", "left_semi").select(
        "ticker", inline("bars")
    )
    last = get("bars", 0)
    previous = get("bars", 1)
    last_price, previous_price = (
        effective_price(bar["adj_close"], bar["close_price"])
        for bar in (last, previous)
    )
    return (
        _get_latest_two_bars(stored_bars.unionByName(new_bars))
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct(*_BAR_FIELDS)), asc=False).alias("bars"))
        .withColumns(
            {
                "last_date": last["full_date"],
                "last_price": last_price,
                "previous_date": previous["full_date"],
                "previous_price": previous_price,
                "daily_return": relative_change(last_price, previous_price),
                "collected_at": last["collected_at"],
            }
        )
    )
