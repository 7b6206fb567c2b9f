"""Returns per ticker and date, and derived views for charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    first,
    lag,
    lit,
    try_sum,
)

from quotemill.functions.dates import calendar_parts
from quotemill.functions.numbers import relative_change
from quotemill.functions.stats import TRADING_DAYS_PER_MONTH, TRADING_DAYS_PER_WEEK
from quotemill.operators.collection import filter_requested_entities
from quotemill.operators.dimensions import with_symbol_attributes
from quotemill.operators.facts import PRICE_MEASURES, listed_bars
from quotemill.operators.groups import join_lookup, get_top_n_per_group
from quotemill.operators.series import date_ordered_window, cumulative_window
from quotemill.session import materialize
from quotemill.settings import DateRange

# Lookback for each return, measured in rows regardless of gaps between dates.
HORIZONS = {
    "daily_return": 1,
    "weekly_return": TRADING_DAYS_PER_WEEK,
    "monthly_return": TRADING_DAYS_PER_MONTH,
}
RETURN_COLUMNS = (*HORIZONS, "cumulative_return")
GRAINS = ("week", "month", "quarter", "year")


def with_daily_return(
    prices: DataFrame, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Add ``daily_return``, relative to the previous row in each series."""
    return prices.withColumn(
        "daily_return",
        relative_change("price", lag("price").over(date_ordered_window(*keys))),
    )


def with_returns(
    prices: DataFrame, key: str = "ticker", horizons: Mapping[str, int] = HORIZONS
) -> DataFrame:
    """Add one return per horizon and ``cumulative_return`` since the first row, using a single sort.

    Null prices are not skipped: a return is null if its base price is null.
    """
    base_prices = {
        name: lag("price", offset).over(date_ordered_window(key))
        for name, offset in horizons.items()
    }
    base_prices["cumulative_return"] = first("price").over(cumulative_window(key))
    return prices.withColumns(
        {name: relative_change("price", base) for name, base in base_prices.items()}
    )


def build_performance_mart(
    bars: DataFrame, symbols: DataFrame, key: str = "ticker"
) -> DataFrame:
    """Build one row per bar with its returns. Symbol attributes are joined after the window to avoid sorting them."""
    returns = with_returns(
        bars.select(key, "full_date", "close_price", "price", "volume"), key
    )
    enriched = returns.join(symbols, key).withColumns(calendar_parts("full_date"))
    return enriched.withColumnRenamed("price", "adj_close_used").select(
        "ticker",
        "company_name",
        "sector",
        "full_date",
        "year",
        "quarter",
        "month",
        "close_price",
        "adj_close_used",
        "volume",
        *RETURN_COLUMNS,
    )


def compute_filtered_returns(
    raw_prices: DataFrame,
    symbols: DataFrame,
    days: DateRange,
    output_range: DateRange,
    sectors: Sequence[str] | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Compute returns for the selected dates, sectors and tickers, with ``range_return`` since the first output date.

    Other tickers and later dates are filtered from the raw rows before any sort. Earlier dates are filtered
    only after the window, because the returns need them for the lookback.
    """
    for column, allowed_values in (("sector", sectors), ("ticker", tickers)):
        if allowed_values is not None:
            symbols = symbols.filter(col(column).isin(list(allowed_values)))
    filtered_prices = filter_requested_entities(raw_prices, "symbol", symbols, "ticker")
    history = listed_bars(
        filtered_prices,
        symbols,
        DateRange(days.start, min(days.end, output_range.end)),
        PRICE_MEASURES,
    )
    range_return = relative_change(
        "price", first("price").over(cumulative_window("ticker"))
    )
    in_range = (
        with_returns(history)
        .filter(col("full_date") >= output_range.start)
        .withColumn("range_return", range_return)
    )
    enriched = with_symbol_attributes(in_range, symbols, "sector")
    return enriched.select(
        "ticker", "sector", "full_date", *RETURN_COLUMNS, "range_return"
    )


def roll_up_bars(bars: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate to one bar per ticker and calendar period, with its period-over-period return.

    A single shuffle by ticker is reused for the aggregation at every grain and for the window.
    """
    bars_by_period = (
        bars.repartition("ticker")
        .withColumn("grain", explode(lit(list(grains))))
        .withColumn("period_start", expr("trunc(full_date, grain)"))
    )

    def get_boundary_value(agg_func: str, column: str):
        return expr(
            f"{agg_func}({column}, if({column} IS NULL, NULL, full_date))"
        ).alias(column)

    aggregated = bars_by_period.groupBy("ticker", "grain", "period_start").agg(
        count("*").alias("bars"),
        get_boundary_value("min_by", "open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        get_boundary_value("max_by", "close_price"),
        try_sum("volume").alias("volume"),
        get_boundary_value("max_by", "price"),
    )
    previous_price = expr(
        "lag(price) OVER (PARTITION BY ticker, grain ORDER BY period_start)"
    )
    return aggregated.withColumn(
        "period_return", relative_change("price", previous_price)
    ).drop("price")


def compute_relative_volume(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compare daily volume with the ticker's average over the previous month of rows and its sector's daily total.

    Sector totals are aggregated and joined back, because a window would put a whole sector-day into one task.
    """
    volumes = materialize(
        with_symbol_attributes(
            bars.select("ticker", "full_date", "volume"), symbols, "sector"
        )
    )
    sector_totals = volumes.groupBy("sector", "full_date").agg(
        expr("sum(double(volume)) AS sector_volume")
    )
    trailing_window = date_ordered_window("ticker").rowsBetween(
        -TRADING_DAYS_PER_MONTH, -1
    )
    with_avg_volume = volumes.withColumn(
        "avg_volume_21", avg("volume").over(trailing_window)
    )
    return join_lookup(
        with_avg_volume, sector_totals, ["sector", "full_date"]
    ).selectExpr(
        "ticker",
        "full_date",
        "volume",
        "avg_volume_21",
        "try_divide(volume, avg_volume_21) AS relative_volume",
        "try_divide(volume, sector_volume) AS sector_share",
    )


def compare_sectors(returns: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute mean daily return and total volume per sector: by quarter, by year and over all time.

    Rows are pre-aggregated map-side by ticker and quarter, so the grouping sets expand only the aggregated rows.
    """
    ticker_quarters = (
        returns.withColumns(calendar_parts("full_date"))
        .groupBy("ticker", "year", "quarter")
        .agg(
            count("daily_return").alias("returns"),
            F.sum("daily_return").alias("return_sum"),
            expr("sum(CAST(volume AS decimal(28, 0))) AS volume"),
        )
    )
    grouping_sets = [["sector", "year", "quarter"], ["sector", "year"], ["sector"]]
    sector_stats = (
        with_symbol_attributes(ticker_quarters, symbols, "sector")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' ELSE 'all' END AS grain"
            ),
            count_distinct("ticker").alias("tickers"),
            F.sum("returns").alias("observations"),
            expr("try_divide(sum(return_sum), sum(returns)) AS avg_daily_return"),
            expr("try_cast(sum(volume) AS bigint) AS total_volume"),
        )
    )
    return sector_stats.select(
        "grain",
        *grouping_sets[0],
        "tickers",
        "observations",
        "avg_daily_return",
        "total_volume",
    )


def get_top_movers(returns: DataFrame, symbols: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` gainers and top ``n`` losers for each market and date."""
    movers = with_symbol_attributes(
        returns.filter("daily_return != 0"), symbols, "market"
    ).selectExpr(
        "market",
        "full_date",
        "if(daily_return > 0, 'gainer', 'loser') AS side",
        "ticker",
        "daily_return",
    )
    top_movers = get_top_n_per_group(
        movers,
        ["full_date", "market", "side"],
        [F.abs("daily_return").desc(), asc("ticker")],
        n,
    )
    return top_movers.select(
        "market", "full_date", "side", "place", "ticker", "daily_return"
    )
