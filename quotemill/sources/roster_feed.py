"""Parse index members from web pages and fund holdings files, in a single pass inside the JVM.

Every layout is parsed into a 2D array whose first row holds the headers. After that, layouts differ only in
configuration: the header aliases in ``LAYOUTS``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
)

from quotemill.functions.documents import (
    drop_header_row,
    csv_grid,
    find_column,
    parse_html_tables,
)
from quotemill.functions.numbers import parse_number
from quotemill.functions.text import empty_to_null, normalize_ticker, strip
from quotemill.sources.feeds import (
    with_columns_evaluated_once,
    select_rejects,
    with_reject_reason,
)

PAGE_LAYOUTS = ("gics_html", "icb_html")
PREAMBLE_CSV = "preamble_csv"
PLAIN_CSV = "plain_csv"
HOLDINGS_LAYOUTS = (PREAMBLE_CSV, PLAIN_CSV)

# The publishers' header aliases for each field, in priority order. Aliases are matched as case-insensitive
# substrings unless the layout sets "exact".
LAYOUTS = {
    "gics_html": {
        "ticker": ["symbol"],
        "company_name": ["security"],
        "sector": ["gics sector", "sector"],
    },
    "icb_html": {
        "ticker": ["ticker"],
        "company_name": ["company"],
        "sector": ["icb industry", "gics sector", "sector"],
    },
    PREAMBLE_CSV: {
        "exact": True,
        "ticker": ["Ticker"],
        "company_name": ["Name"],
        "sector": ["Sector"],
        "weight": ["Weight (%)"],
        "asset_class": ["Asset Class"],
    },
    PLAIN_CSV: {
        "ticker": ["holding ticker", "ticker"],
        "company_name": ["name", "security"],
        "sector": ["sector"],
        "weight": ["weight"],
    },
}
FIELDS = ("ticker", "company_name", "sector", "weight", "asset_class")

_FROM_HEADER_LINE = r'(?imsd)^"*ticker.*'


def parse_roster_payloads(payloads: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with its parsed content, keeping one row per response.

    ``members`` lists ticker, company name, sector and weight in the publisher's order. It is null if parsing
    fails, in which case ``reason`` and ``message`` describe the error. ``headers`` is the member table's first
    row, ``wordings`` holds the header aliases searched for, and ``places`` holds each field's column index.
    """
    with_grid = with_columns_evaluated_once(
        payloads.withColumn("wordings", _get_header_aliases()),
        grid=_extract_member_table(),
    )
    with_headers = with_grid.withColumn("headers", get("grid", 0))
    field_indices = struct(
        *(_find_field_index(col("headers"), field).alias(field) for field in FIELDS)
    )
    with_indices = with_columns_evaluated_once(with_headers, places=field_indices)
    return with_reject_reason(
        with_indices.withColumn("members", _extract_members()).drop("grid"),
        failed=isnull("places.ticker"),
        has_parser=col("layout").isin(*LAYOUTS),
    )


def explode_roster_members(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per member, with a 1-based ``row_no`` in the publisher's order."""
    exploded = parsed.select(
        "*", posexplode(coalesce("members", array())).alias("row_no", "member")
    )
    return (
        exploded.withColumn("row_no", expr("row_no + 1"))
        .select("*", "member.*")
        .drop("members", "member")
    )


def select_roster_rejects(parsed: DataFrame) -> DataFrame:
    """Return one row per rejected response, in the quarantine schema."""
    return select_rejects(parsed, "roster", "index_source")


def summarize_header_usage(payloads: DataFrame) -> DataFrame:
    """Summarize which header matched each field in non-exact layouts, how often and when, to detect schema drift."""
    non_exact_layouts = [
        name for name, config in LAYOUTS.items() if not config.get("exact")
    ]
    parsed = parse_roster_payloads(
        payloads.filter(col("layout").isin(non_exact_layouts))
    ).filter("reason IS NULL")
    field_structs = ", ".join(
        f"named_struct('field', '{field}', 'sought', wordings.{field} IS NOT NULL, 'column_no', places.{field})"
        for field in FIELDS
    )
    return (
        parsed.selectExpr(
            "layout",
            "index_source",
            "collected_at",
            "headers",
            f"inline(array({field_structs}))",
        )
        .filter("sought")
        .withColumn("header_text", strip(try_element_at("headers", "column_no")))
        .groupBy("layout", "field", "header_text", "column_no")
        .agg(
            count("*").alias("payloads"),
            count_distinct("index_source").alias("indices"),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
        )
    )


def _get_header_aliases() -> Column:
    """Look up the row's entry in ``LAYOUTS``. Return null if the layout has no parser."""
    fields_ddl = ", ".join(f"{field}: array<string>" for field in FIELDS)
    layouts = from_json(
        lit(json.dumps(LAYOUTS)), f"map<string, struct<exact: boolean, {fields_ddl}>>"
    )
    return try_element_at(layouts, "layout")


def _find_field_index(headers: Column, field: str) -> Column:
    return find_column(headers, f"wordings.{field}", exact=col("wordings.exact"))


def _extract_member_table() -> Column:
    """Extract the first HTML table with ticker and name columns, or the CSV content from the header row onward."""

    def is_member_table(grid: Column) -> Column:
        headers = get(grid, 0)
        return (
            _find_field_index(headers, "ticker").isNotNull()
            & _find_field_index(headers, "company_name").isNotNull()
        )

    layout = col("layout")
    csv_text = when(
        layout == PREAMBLE_CSV, regexp_extract("body", _FROM_HEADER_LINE, 0)
    ).when(layout == PLAIN_CSV, col("body"))
    member_table = get(F.filter(parse_html_tables("body"), is_member_table), 0)
    return when(layout.isin(*PAGE_LAYOUTS), member_table).otherwise(csv_grid(csv_text))


def _extract_members() -> Column:
    """Extract the equity rows with a ticker from ``grid``, excluding cash positions, footers and blank lines."""

    def get_cell(cells: Column, field: str) -> Column:
        return try_element_at(cells, f"places.{field}")

    def is_equity(cells: Column) -> Column:
        return isnull("places.asset_class") | lower(
            get_cell(cells, "asset_class")
        ).contains("equity")

    def parse_member(cells: Column) -> Column:
        return struct(
            normalize_ticker(get_cell(cells, "ticker")).alias("ticker"),
            empty_to_null(get_cell(cells, "company_name")).alias("company_name"),
            empty_to_null(get_cell(cells, "sector")).alias("sector"),
            parse_number(get_cell(cells, "weight")).alias("weight"),
        )

    members = transform(F.filter(drop_header_row("grid"), is_equity), parse_member)
    return when(
        isnotnull("places.ticker"),
        F.filter(members, lambda member: member["ticker"] != ""),
    )
