"""Anomaly detection for raw bars that pass rule-based validation but are probably wrong.

Metrics check each bar for internal consistency and against its ticker's neighbouring days. Each metric's upper tail is
fitted from two outlier-resistant quantiles. Thresholds are learned rather than hard-coded: a weekend date is normal in
a market that trades on weekends, and a spike that is anomalous for low-volatility stocks may not be for volatile ones.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from quotemill.functions.dates import utc_day
from quotemill.operators.dimensions import with_symbol_attributes
from quotemill.operators.facts import BAR_PRECEDENCE, normalized_bars
from quotemill.operators.groups import deduplicate_by_key, with_rows_below
from quotemill.operators.series import date_ordered_window, median_of_five
from quotemill.schemas import FACT_MEASURES
from quotemill.session import materialize, materialize_as_parquet

# Each anomaly threshold is set so that this fraction of bars exceeds it under the fitted tail.
FALSE_ALARM_RATE = 1e-7

_TAIL_SHARE = 0.05
# Rounding tolerances: one cent, and a relative tolerance for currencies quoted in whole units.
_TICK, _RELATIVE_TICK = 0.01, 0.001
# Floor the typical move so that a single tick in a near-constant price is not flagged.
_MIN_TYPICAL_MOVE = 0.002
_MAX_NORMAL_MOVE = 0.3
# Holidays and trading halts can leave a gap of this many days to the nearest bar.
_NORMAL_GAP_DAYS = 30
_BASELINE_COLUMNS = (
    "usual_close",
    "usual_adjustment",
    "usual_volume",
    "days_alone",
    "typical_move",
)


def _scaled_excess_sql(high: str, low: str) -> str:
    """Build SQL for the log ratio of two prices, net of rounding tolerance, in units of the typical daily move."""
    return (
        f"ln(try_divide({high}, {low} * {1 + _RELATIVE_TICK} + {_TICK})) / typical_move"
    )


def _scaled_distance_sql(left: str, right: str) -> str:
    return f"greatest({_scaled_excess_sql(left, right)}, {_scaled_excess_sql(right, left)})"


# SQL expression for each anomaly metric. Negative values are clipped to zero.
ANOMALY_METRICS = {
    "price_spike": _scaled_distance_sql("close_price", "usual_close"),
    "adjustment_spike": _scaled_distance_sql(
        "adj_close", "close_price * usual_adjustment"
    ),
    "volume_spike": "ln(try_divide(volume + 1D, usual_volume + 1D))",
    "open_far_from_close": _scaled_distance_sql("open_price", "close_price"),
    "wide_range": _scaled_excess_sql("high_price", "low_price"),
    "high_below_low": "ln(try_divide(low_price, high_price)) / typical_move",
    "outside_range": f"""if(high_price >= low_price, greatest(
        {_scaled_excess_sql("greatest(open_price, close_price)", "high_price")},
        {_scaled_excess_sql("low_price", "least(open_price, close_price)")}), NULL)""",
    "non_positive_value": "least(open_price, high_price, low_price, adj_close, volume + 1D) <= 0",
    "isolated_date": f"ln(days_alone / {_NORMAL_GAP_DAYS})",
    "weekend_date": "weekday(full_date) >= 5",
    "future_date": "ln(greatest(datediff(full_date, collected_day), 1))",
}


class ExponentialTail(NamedTuple):
    """An exponential tail: a ``share`` of bars exceeds ``start``, decaying tenfold with each additional ``decade``.

    A ``decade`` of 0 means the metric is constant for normal bars, so any excess is anomalous.
    """

    start: float
    decade: float
    share: float

    @property
    def limit(self) -> float:
        """The threshold above which a value is anomalous."""
        return self.start + self.decade * math.log10(_TAIL_SHARE / FALSE_ALARM_RATE)

    def surprise(self, value: Column) -> Column:
        """Estimate a value's surprisal (-log10 probability). If ``decade`` is 0, each unit of excess adds one."""
        tail_surprisal = (value - self.start) / (self.decade or 1) - math.log10(
            self.share
        )
        return when(value > self.start, tail_surprisal).otherwise(
            try_divide(value, lit(self.start))
        )


def detect_anomalous_bars(raw_prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return raw bars of tickers in ``symbols`` that exceed a fitted threshold, ranked by descending anomaly score.

    Thresholds are fitted on each day's latest version, so frequently polled symbols are not overweighted. All versions
    are then checked, including superseded ones. ``score`` is the total surprisal across metrics. ``reason`` is the
    breached metric with the highest surprisal, reported with its ``value`` and ``limit``. Rows that differ only in
    collection time are deduplicated and counted in ``copies``.
    """
    valid_bars = normalized_bars(raw_prices, keep=["source"]).filter(
        "full_date IS NOT NULL AND close_price > 0"
    )
    latest_bars = materialize_as_parquet(_with_baselines(valid_bars, symbols))
    tails = fit_tails(_with_anomaly_metrics(latest_bars))
    versions = _with_anomaly_metrics(
        valid_bars.join(
            latest_bars.select("ticker", "full_date", *_BASELINE_COLUMNS),
            ["ticker", "full_date"],
        )
    )

    dedup_keys = ["ticker", "full_date", "source", *FACT_MEASURES]
    anomalies = (
        versions.filter(
            " OR ".join(f"{name} > {tail.limit!r}D" for name, tail in tails.items())
        )
        .groupBy(*dedup_keys)
        .agg(
            F.max("collected_at").alias("collected_at"),
            count("*").alias("copies"),
            _score_anomalies(tails),
        )
        .withColumn("plausibility", -col("assessed.score"))
    )
    return with_rows_below(materialize(anomalies), [], "plausibility").selectExpr(
        "rows_below + 1 AS rank",
        *dedup_keys,
        "collected_at",
        "copies",
        "assessed.score",
        *(f"assessed.worst.{name}" for name in ("reason", "value", "limit")),
    )


def fit_tails(metrics: DataFrame) -> dict[str, ExponentialTail]:
    """Fit each metric's exponential tail, starting at the 95th percentile and scaled by its gap to the median."""
    probabilities = [1 - 10 * _TAIL_SHARE, 1 - _TAIL_SHARE]
    quantile_row = metrics.agg(
        *(percentile_approx(name, probabilities, 1_000) for name in ANOMALY_METRICS)
    ).first()
    quantiles = {
        name: pair or (0.0, 0.0) for name, pair in zip(ANOMALY_METRICS, quantile_row)
    }
    shares = metrics.agg(
        *(
            (count_if(col(name) > start) + 1) / (count(name) + 2)
            for name, (_, start) in quantiles.items()
        )
    ).first()
    return {
        name: ExponentialTail(high, high - low, share)
        for (name, (low, high)), share in zip(quantiles.items(), shares)
    }


def _with_baselines(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the latest bar per day for each ticker in ``symbols``, with rolling and per-ticker baselines.

    The five-day rolling median tolerates up to two outliers but tracks a stock split immediately. It is null for a bar
    whose date is far from all others.
    """
    latest_bars = with_symbol_attributes(
        deduplicate_by_key(bars, ["full_date", "ticker"], BAR_PRECEDENCE), symbols
    )
    window = date_ordered_window("ticker")
    day = col("full_date")
    close = col("close_price")
    gap_days = least(
        datediff(day, lag(day).over(window)), datediff(lead(day).over(window), day)
    )

    def rolling_median(value: Column) -> Column:
        return when(gap_days <= _NORMAL_GAP_DAYS, median_of_five(value, window, -2))

    baselines = latest_bars.withColumns(
        {
            "usual_close": rolling_median(close),
            "usual_adjustment": rolling_median(col("adj_close") / close),
            "usual_volume": rolling_median(col("volume")),
            "move": F.abs(log(close / lag(close).over(window))),
            "days_alone": gap_days,
        }
    )
    mean_move = avg(when(col("move") < _MAX_NORMAL_MOVE, col("move"))).over(
        Window.partitionBy("ticker")
    )
    return baselines.withColumn(
        "typical_move", greatest(mean_move, lit(_MIN_TYPICAL_MOVE))
    ).drop("move")


def _with_anomaly_metrics(bars: DataFrame) -> DataFrame:
    dated_bars = bars.withColumn("collected_day", utc_day("collected_at"))
    raw_metrics = dated_bars.withColumns(
        {name: expr(sql).cast("double") for name, sql in ANOMALY_METRICS.items()}
    )
    return raw_metrics.withColumns(
        {name: expr(f"if({name} < 0, 0D, {name})") for name in ANOMALY_METRICS}
    )


def _score_anomalies(tails: Mapping[str, ExponentialTail]) -> Column:
    """Aggregate a bar's duplicates to the highest ``score`` and that row's ``worst`` breached metric."""
    surprisals = {
        name: coalesce(tail.surprise(col(name)), lit(0.0))
        for name, tail in tails.items()
    }

    def build_violation(name: str) -> Column:
        value = col(name).alias("value")
        limit = lit(tails[name].limit).alias("limit")
        surprisal = surprisals[name].alias("surprise")
        reason = lit(name).alias("reason")
        return when(value > limit, struct(surprisal, reason, value, limit))

    worst_violation = greatest(*map(build_violation, tails))
    return F.max(
        struct(sum(surprisals.values()).alias("score"), worst_violation.alias("worst"))
    ).alias("assessed")
