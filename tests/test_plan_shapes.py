"""Test physical plan properties that affect scalability but are not visible in query results."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from quotemill.jobs import increments
from quotemill.jobs.star import store_price_fact, read_stored_bars
from quotemill.operators.audits import find_stale_prices
from quotemill.operators.dimensions import build_symbol_dimension
from quotemill.operators.facts import BAR_PRECEDENCE, winning_versions
from quotemill.plans import collection, macro, models, prices, quality, star
from quotemill.plans.market_data import MarketData
from quotemill.schemas import (
    DIM_SYMBOL,
    FACT_DAILY_PRICE,
    RAW_DAILY_PRICE,
    RAW_UNIVERSE,
)
from quotemill.settings import DEFAULT_DATE_RANGE, DateRange
from tests.building import bar, make_dataframe, make_series_dataframe, weekdays
from tests.comparing import assert_same_rows

QUARTER_DAYS = [date(2022, month, 3) for month in (1, 5, 8, 10)]


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable size-based broadcast joins so that queries are planned as if every table were large."""
    monkeypatch.setattr("quotemill.operators.groups.BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def quarterly_bars(spark, warehouse):
    """Load two tickers into the symbol dimension and return one raw bar per ticker per quarter."""
    warehouse.replace(
        DIM_SYMBOL,
        build_symbol_dimension(
            make_dataframe(spark, RAW_UNIVERSE, [{"ticker": "AAA"}, {"ticker": "BBB"}])
        ),
    )
    return make_dataframe(
        spark,
        RAW_DAILY_PRICE,
        [bar(ticker, day, 1.0) for ticker in ("AAA", "BBB") for day in QUARTER_DAYS],
    )


def get_shuffle_keys(plan: str) -> list[str]:
    return sorted(
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\), ", plan)
    )


def test_risk_reads_five_columns_and_deduplicates_before_shuffling(
    spark, sample_dir, plan_of, nothing_is_small
):
    plan = plan_of(star.mart_risk(spark, sample_dir))
    assert (
        "struct<symbol:string,date:date,close:double,adj_close:double,collected_at:timestamp>"
        in plan
    )
    assert "GreaterThanOrEqual(date,2020-01-01)" in plan
    assert "row_number(), 1, Partial" in plan
    assert get_shuffle_keys(plan) == ["full_date, ticker", "ticker", "ticker", "ticker"]


def test_stored_mart_shuffles_fact_and_dimension_once_each(
    spark, sample_dir, plan_of, nothing_is_small
):
    MarketData(spark, sample_dir).warehouse_with_star()
    for name in ("mart_performance", "mart_risk"):
        assert get_shuffle_keys(plan_of(spark.table(name))) == [
            "symbol_key",
            "symbol_key",
        ]


@pytest.mark.parametrize(
    "query",
    [
        star.mart_performance,
        prices.volume_trend,
        prices.index_weighted_return,
        quality.trading_day_gaps,
    ],
    ids=lambda query: query.__name__,
)
def test_does_not_force_broadcast_of_unbounded_tables(
    spark, sample_dir, plan_of, nothing_is_small, query
):
    plan = plan_of(query(spark, sample_dir))
    broadcast_inputs = {
        re.sub(r"#\d+", "", columns)
        for columns in re.findall(r"BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    }
    assert broadcast_inputs <= {
        "[_key, _salts]"
    }, "only the fixed-length list of salted keys may be broadcast"
    assert bool(broadcast_inputs) == ("Broadcast" in plan)
    assert not re.search("NestedLoop|Cartesian|SinglePartition", plan)


def test_dashboard_slice_pushes_down_filters(spark, sample_dir, plan_of):
    plan = plan_of(prices.returns_dashboard_slice(spark, sample_dir))
    assert "LessThanOrEqual(date,2023-06-30)" in plan
    operators_bottom_up = re.findall(r"(?m)^\(\d+\) (\w+)", plan)
    assert operators_bottom_up.index("BroadcastHashJoin") < operators_bottom_up.index(
        "WindowGroupLimit"
    )


def test_merge_into_empty_table_skips_join(spark, sample_dir, warehouse, plan_of):
    incoming_df = MarketData(spark, sample_dir).bars
    stored_df = warehouse.read(FACT_DAILY_PRICE)
    merged_df = winning_versions(
        stored_df, incoming_df, FACT_DAILY_PRICE.key, BAR_PRECEDENCE, "collected_at"
    )
    assert not re.search("Outer|NestedLoop", plan_of(merged_df))


def test_read_stored_bars_prunes_partitions_and_pushes_down_filters(
    spark, sample_dir, plan_of
):
    data = MarketData(spark, sample_dir)
    date_range = DateRange(date(2023, 9, 1), date(2023, 10, 5))
    bars_df = read_stored_bars(
        data.warehouse_with_star(), date_range, data.symbols.limit(1)
    )
    assert {re.search(r"period=(\d+)", path)[1] for path in bars_df.inputFiles()} == {
        "20233",
        "20234",
    }
    assert re.search(
        r"PushedFilters.*LessThanOrEqual\(date_key,20231005\).*EqualTo\(symbol_key",
        plan_of(bars_df),
    )


def test_bar_and_return_writes_shuffle_once_each(
    warehouse, quarterly_bars, plan_of, monkeypatch
):
    def spy_write(writer, path, original_write=DataFrameWriter.parquet):
        shuffles.append(get_shuffle_keys(plan_of(writer._df)))
        original_write(writer, path)

    shuffles = []
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    store_price_fact(warehouse, quarterly_bars, DEFAULT_DATE_RANGE)
    increments.store_performance(warehouse)
    assert shuffles == [["full_date, ticker"], ["symbol_key"]]
    assert warehouse.read(increments.STORED_PERFORMANCE, [20222]).count() == 2


def test_read_joins_only_patched_partitions(
    spark, warehouse, quarterly_bars, monkeypatch
):
    def spy_join(df, *args, original_join=type(quarterly_bars).join):
        joined_periods.update(
            re.search(r"period=(\d+)", path)[1] for path in df.inputFiles()
        )
        return original_join(df, *args)

    joined_periods = set()
    correction_df = make_dataframe(
        spark, RAW_DAILY_PRICE, [bar("AAA", QUARTER_DAYS[2], 2.0, hours=1)]
    )
    store_price_fact(warehouse, quarterly_bars, DEFAULT_DATE_RANGE)
    increments.merge_bars(
        warehouse,
        increments.prepare_new_bars(warehouse, correction_df, DEFAULT_DATE_RANGE),
    )
    monkeypatch.setattr(type(quarterly_bars), "join", spy_join)
    assert_same_rows(
        warehouse.read(FACT_DAILY_PRICE).select("close_price"), [(1.0,)] * 7 + [(2.0,)]
    )
    assert joined_periods == {"20223"}


@pytest.mark.parametrize("min_rows", [1, 2, 3])
def test_finds_stale_prices_with_one_sort_and_no_aggregation(spark, plan_of, min_rows):
    stale_df = find_stale_prices(
        make_series_dataframe(
            spark, "price", {"AAA": [1, 1, None, 1, 2, 1, 1], "BBB": [1]}
        ),
        min_rows,
    )
    operators = re.findall(r"(?m)^\(\d+\) (\w+)", plan_of(stale_df))
    assert operators.count("Sort") == 1 and not any(
        "Aggregate" in operator for operator in operators
    )
    days = weekdays(7)
    runs = [
        ("AAA", 0, 3, 3, 1.0),
        ("AAA", 4, 4, 1, 2.0),
        ("AAA", 5, 6, 2, 1.0),
        ("BBB", 0, 0, 1, 1.0),
    ]
    expected = [
        (ticker, days[first], days[last], bar_count, price)
        for ticker, first, last, bar_count, price in runs
    ]
    assert_same_rows(stale_df, [run for run in expected if run[3] >= min_rows])


def test_merge_compares_only_incoming_dates_per_ticker(
    spark, warehouse, quarterly_bars, monkeypatch
):
    def spy_winning_versions(stored_df, *args):
        compared_row_counts.append(stored_df.count())
        return winning_versions(stored_df, *args)

    compared_row_counts = []
    incoming_rows = [bar("AAA", day, 2.0, hours=1) for day in QUARTER_DAYS] + [
        bar("BBB", QUARTER_DAYS[3], 0.5)
    ]
    monkeypatch.setattr(
        "quotemill.operators.facts.winning_versions", spy_winning_versions
    )
    store_price_fact(warehouse, quarterly_bars, DEFAULT_DATE_RANGE)
    increments.merge_bars(
        warehouse,
        increments.prepare_new_bars(
            warehouse,
            make_dataframe(spark, RAW_DAILY_PRICE, incoming_rows),
            DEFAULT_DATE_RANGE,
        ),
    )
    assert_same_rows(
        warehouse.read(FACT_DAILY_PRICE).select("close_price"), [(1.0,), (2.0,)] * 4
    )
    assert compared_row_counts == [5]


def test_pairs_are_not_shuffled_after_blocked_correlation(spark, sample_dir, plan_of):
    plan = plan_of(models.index_pair_correlation(spark, sample_dir))
    operators_bottom_up = re.findall(r"(?m)^\(\d+\) (\w+)", plan)
    assert (
        "Exchange"
        not in operators_bottom_up[operators_bottom_up.index("FlatMapGroupsInArrow") :]
    )


def test_indicator_forward_fill_avoids_cross_join(spark, sample_dir, plan_of):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(macro.indicator_forward_fill(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query, parsing_step",
    [
        (collection.parse_quote_json, '"complete":true'),
        (collection.parse_roster_html, "(script|style)"),
    ],
    ids=["json", "html"],
)
def test_response_body_is_parsed_once_without_python_udfs(
    spark, sample_dir, plan_of, query, parsing_step
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count(parsing_step) == 1
    assert not re.search("EvalPython|InArrow|InPandas", plan)
