"""Data quality checks on raw tables. Checks only report issues: they never modify data or block a load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    format_string,
    inline,
    inline_outer,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from quotemill.functions.numbers import parse_number
from quotemill.operators.groups import union_all
from quotemill.schemas import RAW_DAILY_PRICE, RAW_ECONOMIC_INDICATOR, RAW_UNIVERSE, ddl
from quotemill.session import create_small_dataframe

PREVIEW_LENGTH = 5
RESULT_COLUMNS = dict(
    check_type="string",
    target_table="string",
    target_field="string",
    result="string",
    issue_count="bigint",
    detail="string",
)


@dataclass(frozen=True)
class RuleSet:
    """Data quality rules for a table.

    Attributes:
        required: Columns that should be neither null nor NaN. A missing column produces a warning.
        key: Columns that should form a unique key. Missing columns are dropped from the key.
        positive: Columns that should be greater than zero. Missing columns are skipped.
    """

    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()


# Default rules for each raw table.
RULE_SETS: Mapping[str, RuleSet] = {
    RAW_UNIVERSE.name: RuleSet(required=("ticker",), key=("ticker", "index_source")),
    RAW_DAILY_PRICE.name: RuleSet(
        required=("date", "symbol", "close"),
        key=("symbol", "date"),
        positive=("close",),
    ),
    RAW_ECONOMIC_INDICATOR.name: RuleSet(
        required=("date", "indicator_code", "value"), key=("indicator_code", "date")
    ),
}


class _RowCheck(NamedTuple):
    check_type: str
    field: str
    is_issue: Column
    wording: str
    always_warns: bool = False


def is_missing(rows: DataFrame, name: str) -> Column:
    """Return a condition matching null or NaN values. Empty strings do not count as missing."""
    is_floating_point = dict(rows.dtypes)[name] in ("double", "float")
    return isnull(name) | isnan(name) if is_floating_point else isnull(name)


def is_not_positive(rows: DataFrame, name: str) -> Column:
    """Return a condition matching zero or negative values, parsing string columns as numbers."""
    return (
        parse_number(name) if dict(rows.dtypes)[name] == "string" else col(name)
    ) <= 0


def check_table(
    rows: DataFrame,
    table_name: str,
    expected: DataFrame | None = None,
    rules: RuleSet | None = None,
) -> DataFrame:
    """Run a table's data quality checks and return one result row per check.

    Args:
        rows: The raw rows to check.
        table_name: Table name to report in the results and look up in ``RULE_SETS``.
        expected: Distinct tickers that should have rows, for the optional completeness check.
        rules: Overrides the table's default rules. A table without rules produces no rule results.
    """
    results = check_rules(
        rows, table_name, rules or RULE_SETS.get(table_name, RuleSet())
    )
    if expected is None or "symbol" not in rows.columns:
        return results
    return results.unionByName(check_completeness(rows, table_name, expected))


def check_rules(rows: DataFrame, table_name: str, rules: RuleSet) -> DataFrame:
    """Count missing values, outliers and duplicates by key in one scan and one pre-aggregated shuffle."""
    checks = [
        (
            _RowCheck(
                "missing", name, is_missing(rows, name), "rows without a value: %d"
            )
            if name in rows.columns
            else _RowCheck(
                "missing",
                name,
                lit(True),
                "rows without this column: %d",
                always_warns=True,
            )
        )
        for name in rules.required
    ]
    checks += [
        _RowCheck(
            "outlier", name, is_not_positive(rows, name), "rows of zero or less: %d"
        )
        for name in rules.positive
        if name in rows.columns
    ]
    key_columns = [name for name in rules.key if name in rows.columns]
    counts_by_key = rows.groupBy(*key_columns).agg(
        F.count("*").alias("_copies"),
        *(count_if(check.is_issue).alias(f"_{i}") for i, check in enumerate(checks)),
    )
    results = [
        _build_check_result(
            check.check_type,
            table_name,
            check.field,
            F.sum(f"_{i}"),
            check.wording,
            check.always_warns,
        )
        for i, check in enumerate(checks)
    ]
    if key_columns:
        duplicate_count = expr("sum(_copies - 1)")
        results.append(
            _build_check_result(
                "duplicate",
                table_name,
                "+".join(key_columns),
                duplicate_count,
                "rows that repeat a key: %d",
            )
        )
    if not results:
        return create_small_dataframe(rows.sparkSession, [], ddl(RESULT_COLUMNS))
    return counts_by_key.agg(array(*results).alias("findings")).select(
        inline_outer("findings")
    )


def check_completeness(
    rows: DataFrame, table_name: str, expected: DataFrame, column: str = "symbol"
) -> DataFrame:
    """Count expected tickers with no exact match and list the first few. Return no rows if ``expected`` is empty.

    The list is ordered by the ``position`` column of ``expected`` if present, otherwise alphabetically.
    """
    actual = (
        rows.select(col(column).alias("ticker"))
        .distinct()
        .withColumn("seen", lit(True))
    )
    sort_column = "position" if "position" in expected.columns else "ticker"
    tickers = expected.join(actual, "ticker", "left").selectExpr(
        "seen IS NULL AS absent", f"struct({sort_column} AS place, ticker) AS entry"
    )
    missing_preview = (
        tickers.orderBy(desc("absent"), "entry")
        .limit(PREVIEW_LENGTH)
        .filter("absent")
        .select("entry")
    )
    summary = union_all([tickers.select("absent"), missing_preview]).agg(
        F.count("absent").alias("expected"),
        count_if("absent").alias("absent"),
        expr("array_join(sort_array(collect_list(entry)).ticker, ', ') AS preview"),
    )
    result = _build_check_result(
        "completeness",
        table_name,
        column,
        col("absent"),
        "expected tickers without rows: %d",
    )
    return (
        summary.filter("expected > 0")
        .select("preview", inline(array(result)))
        .withColumn(
            "detail",
            expr(
                f"detail || ' (' || preview || if(issue_count > {PREVIEW_LENGTH}, ' ...)', ')')"
            ),
        )
        .drop("preview")
    )


def _build_check_result(
    check_type: str,
    table_name: str,
    field: str,
    issue_count: Column,
    detail_template: str,
    always_warns: bool = False,
) -> Column:
    count = coalesce(issue_count, lit(0))
    should_warn = lit(True) if always_warns else count > 0
    values = (
        lit(check_type),
        lit(table_name),
        lit(field),
        when(should_warn, "warn").otherwise("pass"),
        count,
        when(should_warn, format_string(detail_template, count)),
    )
    return struct(*values).cast(f"struct<{ddl(RESULT_COLUMNS)}>")
