"""Compare query results with their reference SQL statements on the sample tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.plans import quality, star
from quotemill.plans.catalog import get_reports
from quotemill.plans.sql import has_statement, statement
from tests.comparing import as_tuples, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, request):
    """Yield a function that returns a query's result by name.

    The selected batch queries are submitted up front to run concurrently, because a single query leaves most cores idle.
    """

    def run_query(name):
        return get_reports()[name](spark, sample_dir).toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_equals_its_statement
    ]
    batch_names = [
        name
        for item in selected_tests
        if not (name := item.callspec.params["name"]).startswith("stream_")
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {name: pool.submit(run_query, name) for name in batch_names}
        yield lambda name: (
            futures[name].result() if name in futures else run_query(name)
        )


@pytest.mark.parametrize(
    "name", [name for name in get_reports() if has_statement(name)]
)
def test_query_equals_its_statement(result_of, sample_dir, name):
    result = result_of(name)
    expected = run_sql(sample_dir, statement(name))
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


def select_from_statement(sample_dir, name, columns):
    return run_sql(sample_dir, f"SELECT {columns} FROM ({statement(name)})")


def test_symbol_dimension_and_price_fact(spark, sample_dir):
    symbols = star.dim_symbol(spark, sample_dir).toArrow()
    fact = star.fact_daily_price(spark, sample_dir).toArrow()
    value_columns = (
        "ticker, open_price, high_price, low_price, close_price, adj_close, volume"
    )
    assert_same_rows(
        symbols.drop_columns("symbol_key"),
        select_from_statement(sample_dir, "symbols", "*"),
    )
    assert_same_rows(
        fact.drop_columns("symbol_key"),
        select_from_statement(
            sample_dir,
            "daily_returns",
            f"strftime(full_date, '%Y%m%d')::BIGINT, {value_columns}",
        ),
    )
    ticker_by_key = dict(as_tuples(symbols.select(["symbol_key", "ticker"])))
    assert len(ticker_by_key) == symbols.num_rows
    assert set(as_tuples(fact.select(["symbol_key", "ticker"]))) <= set(
        ticker_by_key.items()
    )


def test_indicator_dimension_and_fact(spark, sample_dir):
    indicators = star.dim_indicator(spark, sample_dir).toArrow()
    fact = star.fact_economic_indicator(spark, sample_dir).toArrow()
    assert_same_rows(
        indicators.drop_columns("indicator_key"),
        select_from_statement(sample_dir, "indicators", "* EXCLUDE entry_id"),
    )
    assert_same_rows(
        fact.drop_columns("indicator_key"),
        select_from_statement(
            sample_dir,
            "newest_observations",
            "strftime(full_date, '%Y%m%d')::BIGINT, indicator_code, value",
        ),
    )
    code_by_key = dict(
        as_tuples(indicators.select(["indicator_key", "indicator_code"]))
    )
    assert len(code_by_key) == indicators.num_rows
    assert set(as_tuples(fact.select(["indicator_key", "indicator_code"]))) <= set(
        code_by_key.items()
    )


def test_quality_report(spark, sample_dir):
    report = quality.quality_report(spark, sample_dir).toArrow()
    assert_same_rows(
        report.drop_columns("detail"),
        select_from_statement(sample_dir, "issue_counts", "*"),
    )
    for row in report.to_pylist():
        assert (
            row["detail"] is None
            if row["result"] == "pass"
            else str(row["issue_count"]) in row["detail"]
        )
