"""Align economic indicators to the trading calendar and relate them to market returns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    trunc,
    when,
)

from quotemill.functions.dates import date_sequence, is_weekday, utc_day, weekday_number
from quotemill.functions.stats import (
    TRADING_DAYS_PER_MONTH,
    TRADING_DAYS_PER_YEAR,
    correlation,
    slope,
)
from quotemill.operators.dimensions import with_symbol_attributes
from quotemill.operators.groups import join_many_to_many, union_all
from quotemill.operators.market import compute_market_returns
from quotemill.operators.risk import PUBLISHED_DECIMALS
from quotemill.operators.series import date_ordered_window, cumulative_window
from quotemill.settings import DateRange

# Maps each headline indicator's column name in charts and models to its indicator code.
HEADLINE_INDICATORS = {"policy_rate": "POLRATE", "price_level": "CONSPRICE"}
LEADS = (-21, -5, -1, 0, 1, 5, 21)

# Monthly changes with a range below this threshold differ only by floating-point noise.
_MIN_SPAN = 1e-9
_PAIR_COLUMNS = ("level", "market_return")


def forward_fill_weekdays(changes: DataFrame, end: date | Column) -> DataFrame:
    """Forward-fill each row over weekdays, from its ``full_date`` until the indicator's next row or ``end``.

    Only the sparse rows are shuffled and sorted, avoiding a join to a full indicator-by-date grid. The partition
    count is fixed because Spark would size partitions for the small input rather than the much larger output.
    """
    num_partitions = 2 * changes.sparkSession.sparkContext.defaultParallelism
    last_day = coalesce(
        lead("full_date").over(date_ordered_window("indicator_code")) - 1, lit(end)
    )
    return (
        changes.repartition(num_partitions, "indicator_code")
        .withColumn("last_day", last_day)
        .withColumn("full_date", explode(date_sequence("full_date", "last_day")))
        .filter(is_weekday("full_date"))
        .drop("last_day")
    )


def compute_indicator_levels(
    observations: DataFrame, end: date | Column, carry_non_trading: bool = False
) -> DataFrame:
    """Return each indicator's ``level`` on every weekday from its first observation to ``end``.

    Levels never expire or look ahead. Weekend observations are dropped by default, even though monthly series are
    dated the 1st regardless of the day of week. With ``carry_non_trading`` they take effect the following Monday.
    """
    included = (
        observations
        if carry_non_trading
        else observations.filter(is_weekday("full_date"))
    )
    return forward_fill_weekdays(
        included.selectExpr("indicator_code", "full_date", "value AS level"), end
    )


def forward_fill_indicators(
    observations: DataFrame, indicators: DataFrame, days: DateRange
) -> DataFrame:
    """Forward-fill every indicator over all weekdays, both excluding and including weekend observations.

    Values are null before the first observation.
    """
    start_rows = indicators.select("indicator_code", lit(days.start).alias("full_date"))
    changes = (
        union_all(
            [observations.select("indicator_code", "full_date", "value"), start_rows]
        )
        .repartition("indicator_code")
        .groupBy("indicator_code", "full_date")
        .agg(F.max("value").alias("observed"))
    )
    is_weekday_observation = is_weekday("full_date") & isnotnull("observed")

    def last_non_null(value: Column) -> Column:
        return last(value, ignorenulls=True).over(cumulative_window("indicator_code"))

    states = changes.select(
        "indicator_code",
        "full_date",
        last_non_null(when(is_weekday_observation, col("observed"))).alias("value"),
        last_non_null(when(is_weekday_observation, col("full_date"))).alias(
            "observation_date"
        ),
        last_non_null(col("observed")).alias("value_with_weekends"),
    )
    return forward_fill_weekdays(states, days.end)


def get_point_in_time_levels(
    versions: DataFrame, indicators: DataFrame, days: DateRange
) -> DataFrame:
    """Return each indicator's latest value known as of each weekday, for backtests without look-ahead bias."""
    daily_updates = (
        versions.select(
            "indicator_code",
            greatest("full_date", utc_day("collected_at")).alias("full_date"),
            F.expr(
                "struct(full_date AS observation_date, collected_at, value) AS known"
            ),
        )
        .filter(col("full_date") <= days.end)
        .groupBy("indicator_code", "full_date")
        .agg(F.max("known").alias("known"))
        .join(indicators.select("indicator_code"), "indicator_code")
    )
    states = daily_updates.withColumn(
        "known", F.max("known").over(cumulative_window("indicator_code"))
    )
    return forward_fill_weekdays(states, days.end).selectExpr(
        "indicator_code",
        "full_date",
        "known.observation_date",
        "known.value",
        "datediff(full_date, known.observation_date) AS age_days",
    )


def join_levels_to_market_returns(levels: DataFrame, returns: DataFrame) -> DataFrame:
    """Inner join indicator levels to market returns by date."""
    return levels.join(broadcast(compute_market_returns(returns)), "full_date")


def build_macro_mart(
    levels: DataFrame, returns: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Build one row per indicator with the correlation between its level and the same-day equal-weight market return."""
    rounded_corr = F.round(correlation("level", "market_return"), PUBLISHED_DECIMALS)
    return (
        join_levels_to_market_returns(levels, returns)
        .groupBy("indicator_code")
        .agg(
            count("*").alias("observations"),
            rounded_corr.alias("corr_with_market_return"),
        )
        .join(indicators, "indicator_code")
        .select(
            "indicator_code",
            "indicator_name",
            "unit",
            "observations",
            "corr_with_market_return",
        )
    )


def compute_lead_lag_correlations(
    levels: DataFrame, returns: DataFrame, leads: Sequence[int] = LEADS
) -> DataFrame:
    """Correlate each indicator's level with the market return ``lead_days`` weekdays later (earlier if negative)."""
    shifted_returns = (
        compute_market_returns(returns.filter(is_weekday("full_date")))
        .withColumn("lead_days", explode(lit(list(leads))))
        .select(
            (weekday_number("full_date") - col("lead_days")).alias("day"),
            "lead_days",
            "market_return",
        )
    )
    return (
        levels.withColumn("day", weekday_number("full_date"))
        .join(broadcast(shifted_returns), "day")
        .groupBy("indicator_code", "lead_days")
        .agg(
            count("*").alias("observations"),
            correlation("level", "market_return").alias("correlation"),
        )
    )


def compute_rolling_correlations(
    pairs: DataFrame, length: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Compute the correlation of level and market return over a trailing window of ``length`` rows.

    Spark recomputes a sliding frame for every row, and subtracting running sums would lose the precision needed
    to distinguish a constant level from a varying one. Instead, the series is split into blocks of ``length`` rows,
    so each window is the tail of one block plus the head of the next. Both are expanding frames, which cost O(1)
    per row, and their moments are pooled exactly.
    """

    def compute_moments(window: WindowSpec) -> Column:
        expanding_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        moment_exprs = {
            "n": "count(*)",
            "x": "avg(level - anchor)",
            "y": "avg(market_return)",
            "xx": "var_pop(level - anchor)",
            "yy": "var_pop(market_return)",
            "xy": "covar_pop(level - anchor, market_return)",
        }
        return struct(
            *(
                F.expr(expr).over(expanding_window).alias(name)
                for name, expr in moment_exprs.items()
            )
        )

    def pooled_moment_sql(a: str, b: str) -> str:
        between_term = (
            f"(head.{a} - tail.{a}) * (head.{b} - tail.{b}) * head.n / {length:d}"
        )
        return f"(head.n * head.{a}{b} + ({length:d} - head.n) * (tail.{a}{b} + {between_term}))"

    date_window = date_ordered_window("indicator_code")
    block_window = Window.partitionBy("indicator_code", "block")
    row_window = Window.partitionBy("indicator_code").orderBy("block", "position")
    position = row_number().over(date_window) - 1
    changes = {
        f"{name}_moved": when(col(name) != lag(name).over(date_window), position)
        for name in _PAIR_COLUMNS
    }
    moments = (
        pairs.withColumns(
            {
                "position": position,
                "anchor": first("level").over(date_window),
                **changes,
            }
        )
        .withColumn("block", F.expr(f"position div {length:d}"))
        .withColumn("tail", compute_moments(block_window.orderBy(desc("position"))))
        .withColumn("head", compute_moments(block_window.orderBy("position")))
        .withColumns(
            {
                "tail": lag("tail", length - 1).over(row_window),
                **{name: F.max(name).over(row_window) for name in changes},
            }
        )
        .filter("tail IS NOT NULL")
    )
    both_vary = " AND ".join(
        f"position - {last_change_col} < {length - 1}" for last_change_col in changes
    )
    pearson = f"try_divide({pooled_moment_sql('x', 'y')}, sqrt({pooled_moment_sql('x', 'x')} * {pooled_moment_sql('y', 'y')}))"
    return moments.selectExpr(
        "indicator_code",
        "full_date",
        *_PAIR_COLUMNS,
        f"if({both_vary}, {pearson}, NULL) AS correlation_{length}",
    )


def pivot_levels_by_date(
    levels: DataFrame, codes: Mapping[str, str] = HEADLINE_INDICATORS
) -> DataFrame:
    """Pivot the selected indicators to columns, with one row per weekday so the result can be broadcast."""
    code_col = col("indicator_code")
    return (
        levels.filter(code_col.isin(list(codes.values())))
        .groupBy("full_date")
        .agg(
            *(
                F.max(when(code_col == code, col("level"))).alias(name)
                for name, code in codes.items()
            )
        )
    )


def join_indicator_levels(
    returns: DataFrame,
    levels: DataFrame,
    codes: Mapping[str, str] = HEADLINE_INDICATORS,
) -> DataFrame:
    """Left join weekday prices and returns to the indicator levels in effect on each date."""
    return (
        returns.filter(is_weekday("full_date"))
        .join(broadcast(pivot_levels_by_date(levels, codes)), "full_date", "left")
        .select("ticker", "full_date", "price", "daily_return", *codes)
    )


def compute_sector_impact(
    observations: DataFrame, returns: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Regress each sector's monthly return on each indicator's month-over-month change."""
    month = trunc("full_date", "month").alias("month")
    sector_returns = (
        with_symbol_attributes(
            returns.filter("daily_return IS NOT NULL"),
            symbols.filter("sector IS NOT NULL"),
            "sector",
        )
        .groupBy("sector", month)
        .agg((avg("daily_return") * TRADING_DAYS_PER_MONTH).alias("sector_return"))
    )
    month_window = Window.partitionBy("indicator_code").orderBy("month")
    is_consecutive_month = add_months(lag("month").over(month_window), 1) == col(
        "month"
    )
    changes = (
        observations.groupBy("indicator_code", month)
        .agg(max_by("value", "full_date").alias("value"))
        .withColumn(
            "change",
            when(is_consecutive_month, col("value") - lag("value").over(month_window)),
        )
        .filter("change IS NOT NULL")
    )
    has_variation = F.max("change") - F.min("change") >= _MIN_SPAN
    return (
        join_many_to_many(changes, sector_returns, ["month"])
        .groupBy("indicator_code", "sector")
        .agg(
            count("*").alias("months"),
            when(has_variation, slope("sector_return", "change")).alias("impact"),
            when(has_variation, correlation("change", "sector_return")).alias(
                "correlation"
            ),
        )
    )
