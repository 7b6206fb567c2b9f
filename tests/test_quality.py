"""Test data quality rules and raw row count reconciliation."""

from __future__ import annotations

from datetime import date

from quotemill.operators.coverage import count_bar_dispositions
from quotemill.operators.quality import RuleSet, check_table
from quotemill.schemas import RAW_DAILY_PRICE
from quotemill.session import create_small_dataframe
from quotemill.settings import DEFAULT_DATE_RANGE
from tests.building import bar, make_dataframe
from tests.comparing import assert_same_rows

ISSUE_COUNT_COLUMNS = ("check_type", "target_field", "result", "issue_count")


def test_dirty_table_warns_on_all_four_check_types(spark):
    day = date(2026, 1, 2)
    df = make_dataframe(
        spark,
        RAW_DAILY_PRICE,
        [bar("AAA", day, 1.0)] * 2 + [bar("BBB", day, -5.0), bar(None, day, 50.0)],
    )
    results_df = check_table(
        df,
        "raw_daily_price",
        create_small_dataframe(spark, zip(["AAA", "BBB", "CCC"]), "ticker string"),
    )
    assert_same_rows(
        results_df.select(*ISSUE_COUNT_COLUMNS, "detail"),
        [
            ("missing", "date", "pass", 0, None),
            ("missing", "symbol", "warn", 1, "rows without a value: 1"),
            ("missing", "close", "pass", 0, None),
            ("outlier", "close", "warn", 1, "rows of zero or less: 1"),
            ("duplicate", "symbol+date", "warn", 1, "rows that repeat a key: 1"),
            (
                "completeness",
                "symbol",
                "warn",
                1,
                "expected tickers without rows: 1 (CCC)",
            ),
        ],
    )


def test_checks_raw_values_without_normalization(spark):
    rows = [
        bar("AAA", None, float("nan")),
        bar(" aaa", None, 0.0),
        bar("", None, None),
        *[bar(None, None, 1.0)] * 3,
    ]
    results_df = check_table(
        make_dataframe(spark, RAW_DAILY_PRICE, rows), "raw_daily_price"
    )
    assert_same_rows(
        results_df.select("check_type", "target_field", "issue_count"),
        [
            ("missing", "date", 6),
            ("missing", "symbol", 3),
            ("missing", "close", 2),
            ("outlier", "close", 1),
            ("duplicate", "symbol+date", 2),
        ],
    )


def test_handles_missing_columns_and_numeric_strings(spark):
    df = create_small_dataframe(
        spark, [("a", "-1"), ("a", "junk"), ("b", None)], "name string, amount string"
    )
    rules = RuleSet(
        required=("absent",), key=("name", "absent"), positive=("amount", "absent")
    )
    assert_same_rows(
        check_table(df, "payments", rules=rules).select(*ISSUE_COUNT_COLUMNS),
        [
            ("missing", "absent", "warn", 3),
            ("outlier", "amount", "warn", 1),
            ("duplicate", "name", "warn", 1),
        ],
    )


def test_table_without_rules_has_no_results(spark):
    assert check_table(spark.range(3), "unknown").isEmpty()


def test_empty_table_passes_and_empty_roster_skips_completeness_check(spark):
    results_df = check_table(
        make_dataframe(spark, RAW_DAILY_PRICE, []),
        "raw_daily_price",
        create_small_dataframe(spark, [], "ticker string"),
    )
    assert_same_rows(results_df.select("result", "issue_count"), [("pass", 0)] * 5)


def test_missing_tickers_are_reported_in_roster_order(spark):
    roster_df = create_small_dataframe(
        spark, zip("GFEDCBA", range(7)), "ticker string, position int"
    )
    results_df = check_table(
        make_dataframe(spark, RAW_DAILY_PRICE, [bar("F", None, 1.0)]),
        "raw_daily_price",
        roster_df,
    )
    (completeness_result,) = results_df.filter("check_type = 'completeness'").collect()
    assert (
        completeness_result.detail
        == "expected tickers without rows: 6 (G, E, D, C, B ...)"
    )


def test_dispositions_cover_all_raw_bars_and_count_distinct_symbols(spark):
    day = date(2023, 11, 30)
    out_of_range_day = date(1970, 1, 1)
    rows = [
        bar("AAA", day, 1.0, hours=-1),
        *[bar("aaa", day, 2.0)] * 2,
        bar("AAA", out_of_range_day, 1.0),
    ]
    rows += [
        bar("OFF", day, 1.0),
        bar("OFF", out_of_range_day, 1.0),
        bar(" ", day, 1.0),
    ]
    rows += [bar(None, day, 1.0), bar("AAA", None, 1.0)]
    symbols_df = create_small_dataframe(spark, [("AAA",)], "ticker string")
    november = date(2023, 11, 1)
    december = date(2023, 12, 1)
    assert_same_rows(
        count_bar_dispositions(
            make_dataframe(spark, RAW_DAILY_PRICE, rows), symbols_df, DEFAULT_DATE_RANGE
        ),
        [
            (november, "superseded", 1, 1),
            (december, "superseded", 1, 1),
            (december, "kept", 1, 1),
            (december, "out_of_calendar", 1, 1),
            (december, "off_roster", 3, 1),
            (december, "null_key", 2, 1),
        ],
    )
