"""Tests for star schema rules and mart metrics, using cases small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import length

from quotemill.jobs.star import (
    build_validated_indicator_dimension,
    build_validated_symbol_dimension,
)
from quotemill.operators import dimensions, facts, macro, performance, risk, technical
from quotemill.operators.series import scan_prices
from quotemill.schemas import (
    INDICATOR_CATALOG,
    RAW_DAILY_PRICE,
    RAW_ECONOMIC_INDICATOR,
    RAW_UNIVERSE,
)
from quotemill.session import create_small_dataframe
from quotemill.settings import DateRange
from tests.building import (
    timestamp_at,
    bar,
    make_dataframe,
    make_series_dataframe,
    weekdays,
)
from tests.comparing import as_tuples, assert_same_rows

FIRST = date(2026, 1, 28)
DATE_RANGE = DateRange(date(2026, 1, 1), date(2026, 2, 4))
CLOSE_PRICES = {
    "AAA": [100, 110, 99, 120, 90, 108],
    "BBB": [50, 50, 55, 44, 44, 55],
    "ONE": [10],
    "ZERO": [10, 0, 5],
    "NUL": [None, 10, 12],
    "NEG": [10, -5],
}


def january(day: int) -> date:
    return date(2026, 1, day)


def catalog(spark, *entries: tuple):
    fields = ("code", "name", "source")
    rows = [
        {"entry_id": entry_id, **dict(zip(fields, entry))}
        for entry_id, entry in enumerate(entries)
    ]
    return make_dataframe(spark, INDICATOR_CATALOG, rows[::-1])


def test_date_dimension_has_one_row_per_day(spark):
    rows = as_tuples(
        dimensions.build_date_dimension(
            spark, DateRange(date(2020, 1, 1), date(2026, 7, 8))
        )
    )
    assert len(rows) == len(set(rows)) == 2381
    assert (20260102, january(2), 2026, 1, 1, "Friday", True) in rows
    assert (20260103, january(3), 2026, 1, 1, "Saturday", False) in rows


def test_date_dimension_is_empty_when_end_precedes_start(spark):
    assert dimensions.build_date_dimension(
        spark, DateRange(january(3), january(2))
    ).isEmpty()


def test_symbol_dimension_merges_attributes_independently_with_stable_key(spark):
    listings = [
        dict(ticker=" aaa\t", company_name="Zeta", sector="Banking", market="ZZ"),
        dict(ticker="AAA", company_name="Alpha"),
        dict(ticker="\xa0"),
        dict(ticker=None),
    ]
    ((key, *attributes),) = as_tuples(
        dimensions.build_symbol_dimension(make_dataframe(spark, RAW_UNIVERSE, listings))
    )
    assert attributes == ["AAA", "Alpha", "Banking", "US"]
    assert (
        dimensions.build_symbol_dimension(
            make_dataframe(spark, RAW_UNIVERSE, listings[:1])
        )
        .first()
        .symbol_key
        == key
    )


def test_surrogate_key_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(dimensions, "surrogate_key", length)
    with pytest.raises(ValueError, match="symbol_key 3"):
        build_validated_symbol_dimension(
            make_dataframe(
                spark,
                RAW_UNIVERSE,
                [{"ticker": ticker} for ticker in ("AAA", "BBB", "CC", "cc")],
            )
        )


def test_invalid_catalog_entries_are_logged(spark, caplog):
    catalog_df = catalog(
        spark,
        ("rate", None, "s"),
        (" Rate", "First", "s"),
        ("RATE", "Second", "s"),
        ("", "None", "s"),
    )
    dimension_df = build_validated_indicator_dimension(catalog_df)
    assert_same_rows(
        dimension_df.select("indicator_code", "indicator_name"), [("RATE", "First")]
    )
    assert all(reason in caplog.text for reason in ("no_name", "repeated", "no_code"))


def test_catalog_without_valid_entries_raises(spark):
    with pytest.raises(ValueError, match="no entry"):
        build_validated_indicator_dimension(catalog(spark, ("RATE", "No source", None)))


def test_price_fact_filters_and_deduplicates_bars(spark):
    raw_rows = [
        *(bar(" aaa ", january(2), 185.2, hours=1), bar("AAA", january(2), 190.0)),
        *(bar("AAA", january(5), 7.0), bar("AAA", january(5), math.nan, hours=1)),
        *(
            bar("AAA", january(6), close, volume=volume)
            for close, volume in [(math.inf, 9), (2.0, None), (2.0, 1)]
        ),
        bar("BB-B", january(3), -5.0),
        *(
            bar("BB.B", january(2), 1.0),
            bar("XYZ", january(2), 1.0),
            bar(None, january(2), 1.0),
        ),
        *(bar("AAA", None, 1.0), bar("AAA", date(2025, 12, 31), 1.0)),
    ]
    universe_df = make_dataframe(
        spark, RAW_UNIVERSE, [{"ticker": ticker} for ticker in ("AAA", "aaa", "BB-B")]
    )
    fact_df = facts.listed_bars(
        make_dataframe(spark, RAW_DAILY_PRICE, raw_rows * 2),
        dimensions.build_symbol_dimension(universe_df),
        DATE_RANGE,
    )
    assert_same_rows(
        fact_df.select("ticker", "date_key", "close_price", "volume"),
        [
            ("AAA", 20260102, 185.2, None),
            ("AAA", 20260105, None, None),
            ("AAA", 20260106, 2.0, 1),
            ("BB-B", 20260103, -5.0, None),
        ],
    )


def test_indicator_fact_prefers_older_value_over_newer_null(spark):
    versions = [(1.0, 0), (2.0, 0), (None, 1), (math.nan, 2)]
    raw_rows = [
        dict(
            indicator_code="rate",
            date=FIRST,
            value=value,
            collected_at=timestamp_at(hours),
        )
        for value, hours in versions
    ]
    indicators_df = dimensions.build_indicator_dimension(
        catalog(spark, ("RATE", "Rate", "s"))
    )
    fact_df = facts.listed_observations(
        make_dataframe(spark, RAW_ECONOMIC_INDICATOR, raw_rows),
        indicators_df,
        DATE_RANGE,
    )
    assert_same_rows(fact_df.select("indicator_code", "value"), [("RATE", 2.0)])


def test_returns_use_row_based_lags_and_handle_nulls_and_zeros(spark):
    rows = (
        performance.with_returns(
            make_series_dataframe(spark, "price", CLOSE_PRICES, FIRST)
        )
        .orderBy("full_date")
        .collect()
    )

    def get_values(ticker, column):
        return [row[column] for row in rows if row.ticker == ticker]

    assert get_values("AAA", "daily_return") == pytest.approx(
        [None, 0.1, -0.1, 21 / 99, -0.25, 0.2]
    )
    assert get_values("AAA", "weekly_return") == pytest.approx([*[None] * 5, 0.08])
    assert get_values("AAA", "monthly_return") == [None] * 6
    assert get_values("AAA", "cumulative_return")[-1] == pytest.approx(0.08)
    assert get_values("ZERO", "daily_return") == [None, -1, None]
    assert get_values("NUL", "cumulative_return") == [None] * 3


@pytest.mark.parametrize("scale", [1, 1024])
def test_risk_metrics_are_invariant_to_price_scale(spark, scale):
    scaled_prices = {
        ticker: [close and close * scale for close in closes]
        for ticker, closes in CLOSE_PRICES.items()
    }
    assert_same_rows(
        risk.compute_risk_metrics(
            make_series_dataframe(spark, "price", scaled_prices, FIRST)
        ),
        [
            ("AAA", 6, 3.197, 8.1709, -0.25),
            ("BBB", 6, 2.6084, 7.56, -0.2),
            ("ONE", 1, None, None, 0.0),
            ("ZERO", 3, None, -252.0, -1.0),
            ("NUL", 3, None, 50.4, 0.0),
            ("NEG", 2, None, -378.0, -1.5),
        ],
    )


@pytest.mark.parametrize(
    "carry_non_trading, strength", [(False, 0.1357), (True, 0.0989)]
)
def test_weekend_observations_are_forward_filled_only_when_enabled(
    spark, carry_non_trading, strength
):
    sunday = date(2026, 2, 1)
    observations_df = create_small_dataframe(
        spark,
        [
            ("RATE", FIRST, 1.0),
            ("RATE", sunday, 2.0),
            ("RATE", date(2026, 2, 3), 3.0),
            ("FLAT", FIRST, 5.33),
        ],
        "indicator_code string, full_date date, value double",
    )
    prices_df = make_series_dataframe(
        spark,
        "price",
        {ticker: CLOSE_PRICES[ticker] for ticker in ("AAA", "BBB")},
        FIRST,
    )
    mart_df = macro.build_macro_mart(
        macro.compute_indicator_levels(
            observations_df, DATE_RANGE.end, carry_non_trading
        ),
        performance.with_daily_return(prices_df),
        dimensions.build_indicator_dimension(
            catalog(spark, *((code, "Name", "s") for code in ("RATE", "FLAT", "EMPTY")))
        ),
    )
    assert_same_rows(
        mart_df.drop("indicator_name", "unit"),
        [("RATE", 5, strength), ("FLAT", 5, None)],
    )


def test_rolling_correlation_ignores_large_offset_and_is_null_for_constant_window(
    spark,
):
    levels = [0, 0.25, 0.25, 0.25, 0.25, 0.25, 0.5, 1, 0.75, 0.75]
    rows = [
        (code, day, level + offset, math.sin(i))
        for code, offset in (("LOW", 0.0), ("HIGH", 2.0**40))
        for i, (day, level) in enumerate(zip(weekdays(10), levels))
    ]
    pairs_df = create_small_dataframe(
        spark,
        rows,
        "indicator_code string, full_date date, level double, market_return double",
    )
    result = sorted(as_tuples(macro.compute_rolling_correlations(pairs_df, length=4)))
    shifted_corrs = [row[-1] for row in result[:7]]
    baseline_corrs = [row[-1] for row in result[7:]]
    assert shifted_corrs == pytest.approx(baseline_corrs, abs=1e-12)
    assert [value is None for value in baseline_corrs] == [
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_constant_returns_have_exactly_zero_volatility(spark):
    returns_df = make_series_dataframe(
        spark, "daily_return", {"AAA": [7.0, *[0.013] * 21]}
    ).selectExpr("*", "1D AS price")
    assert (
        risk.compute_daily_risk(returns_df)
        .orderBy("full_date")
        .collect()[-1]
        .volatility_21
        == 0
    )


def test_rsi_edge_cases(spark):
    series = {
        "UP": range(16),
        "DOWN": range(0, -16, -1),
        "FLAT": [None, *[3] * 16],
        "SHORT": range(14),
    }
    rsi_df = (
        technical.compute_rsi(make_series_dataframe(spark, "price", series))
        .dropna()
        .select("ticker", "rsi")
    )
    assert_same_rows(rsi_df, [("UP", 100.0), ("DOWN", 0.0), ("FLAT", 50.0)] * 2)


def test_scan_prices_passes_complete_series_in_bounded_batches(spark):
    def compute_running_total(price):
        return {"total": price.cumsum(axis=0), "cells": np.full_like(price, price.size)}

    tickers_df = spark.range(1_000).selectExpr(
        "string(nullif(id, 7)) AS ticker", "if(id = 500, 12000, 30) AS days"
    )
    ticker_days_df = tickers_df.selectExpr(
        "ticker", "explode(sequence(1, days)) AS step"
    )
    prices_df = ticker_days_df.selectExpr(
        "ticker", "date_from_unix_date(step) AS full_date", "1D AS price"
    )
    result_df = scan_prices(prices_df, compute_running_total, ["total", "cells"])
    row_count, correct_count, max_cells = result_df.selectExpr(
        "count(*)", "count_if(total = unix_date(full_date))", "max(cells)"
    ).first()
    assert row_count == correct_count == 12_000 + 999 * 30
    assert max_cells < 200_000


def test_macd_processes_tickers_in_bounded_batches(spark, monkeypatch):
    def smooth_with_size_limit(values, weight, original_smoothed=technical._smoothed):
        if values.size > 200_000:
            raise MemoryError(f"{values.size} prices at once")
        return original_smoothed(values, weight)

    monkeypatch.setattr(technical, "_smoothed", smooth_with_size_limit)
    ticker_days_df = spark.range(2_000).selectExpr(
        "id", "explode(sequence(1, if(id % 500 = 0, 2000, 5))) AS step"
    )
    prices_df = ticker_days_df.selectExpr(
        "string(id) AS ticker",
        "date_from_unix_date(step) AS full_date",
        "double(id) AS price",
    )
    zero_macd_df = technical.compute_macd(prices_df).filter(
        "ema_26 = double(ticker) AND macd = 0 AND histogram = 0"
    )
    assert zero_macd_df.count() == 4 * 2_000 + 1_996 * 5
