"""Parse responses from the two price providers into daily bars, in a single pass inside the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    col,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    map_from_entries,
    map_keys,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from quotemill.functions.dates import parse_iso_date, in_date_range
from quotemill.functions.documents import (
    drop_header_row,
    parse_json_object,
    last_entries,
    let,
)
from quotemill.functions.numbers import parse_number, parse_whole_number
from quotemill.settings import HISTORY_START
from quotemill.sources.feeds import (
    ParsedFeed,
    with_columns_evaluated_once,
    provider_message,
    with_reject_reason,
)

QUOTE_JSON = "quote_json"
BAR_CSV = "bar_csv"
PROVIDERS = (QUOTE_JSON, BAR_CSV)

BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume")

# The quote provider's JSON keys for the time series, the daily values and error messages.
QUOTE_SERIES = "Time Series (Daily)"
QUOTE_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}
QUOTE_ERROR_FIELDS = ("Note", "Information", "Error Message")

# The CSV provider's headers. Only the adjusted close is optional.
CSV_HEADERS = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}


def validate_providers(providers: Iterable[str] | None) -> tuple[str, ...]:
    """Validate and return the selected providers. ``None`` selects all of them.

    Raises:
        ValueError: If a provider has no parser.
    """
    selected = PROVIDERS if providers is None else tuple(providers)
    unknown = [name for name in selected if name not in PROVIDERS]
    if unknown:
        raise ValueError(
            f"Unknown price provider {', '.join(unknown)}; choose from {', '.join(PROVIDERS)}"
        )
    return selected


def parse_price_payloads(
    payloads: DataFrame, start: date = HISTORY_START, end: date | None = None
) -> ParsedFeed:
    """Parse each response according to its ``source`` into typed bars from ``start`` to the optional ``end``.

    Bars are not cleaned or deduplicated, but unparseable values become null. Malformed responses never fail the job.
    """
    source, body = col("source"), col("body")
    bars = when(source == QUOTE_JSON, _parse_quote_bars(body, start, end)).when(
        source == BAR_CSV, _parse_csv_bars(body, start, end)
    )
    flagged = with_reject_reason(
        with_columns_evaluated_once(payloads, bars=bars),
        failed=isnull("bars"),
        has_parser=source.isin(*PROVIDERS),
        refusal=when(source == QUOTE_JSON, provider_message(body, QUOTE_ERROR_FIELDS)),
    )
    exploded = flagged.select("*", posexplode_outer("bars").alias("record_no", "bar"))
    values = {
        name: (parse_whole_number if name == "volume" else parse_number)(f"bar.{name}")
        for name in BAR_VALUES
    }
    outcomes = exploded.withColumns({"date": col("bar.date"), **values}).drop(
        "bars", "bar"
    )
    return ParsedFeed("price", "symbol", outcomes)


def _build_bar_struct(bar_date: Column, raw_values: Mapping[str, Column]) -> Column:
    """Build the bar struct shared by both providers: a date and the values as unparsed strings."""
    null_string = lit(None).cast("string")
    return struct(
        bar_date.alias("date"),
        *(raw_values.get(name, null_string).alias(name) for name in BAR_VALUES),
    )


def _contains_all(values: Column, required: Iterable[str]) -> Column:
    return array_size(array_except(lit(list(required)), values)).eqNullSafe(0)


def _parse_quote_bars(body: Column, start: date, end: date | None) -> Column:
    """Parse bars from date-keyed JSON. Return null if the series is missing or an in-range entry lacks a field.

    Date keys are compared as strings, so an invalid date still yields a bar for the quality checks to flag.
    """
    series = parse_json_object(body, f"`{QUOTE_SERIES}`: map<string, string>")[
        QUOTE_SERIES
    ]
    entries_in_range = F.filter(
        let(series, last_entries),
        lambda entry: in_date_range(
            entry["key"], start.isoformat(), end and end.isoformat()
        ),
    )

    def parse_bar(entry: Column) -> Column:
        def build_bar(raw_fields: Column) -> Column:
            may_have_duplicates = size(raw_fields) > len(QUOTE_FIELDS)
            fields = when(
                may_have_duplicates, map_from_entries(last_entries(raw_fields))
            ).otherwise(raw_fields)
            raw_values = {name: fields[key] for name, key in QUOTE_FIELDS.items()}
            return when(
                _contains_all(map_keys(raw_fields), QUOTE_FIELDS.values()),
                _build_bar_struct(parse_iso_date(entry["key"]), raw_values),
            )

        return let(from_json(entry["value"], "map<string, string>"), build_bar)

    return let(
        transform(entries_in_range, parse_bar),
        lambda bars: when(forall(bars, isnotnull), bars),
    )


def _parse_csv_bars(body: Column, start: date, end: date | None) -> Column:
    """Parse bars from a CSV response. Return null if a required column is missing or no row has a valid date."""
    headers = split(regexp_extract(body, r"\A[^\r\n]*", 0), ",")
    rows = transform(
        drop_header_row(split(body, r"\r?\n")), lambda line: split(line, ",")
    )
    column_indices = struct(
        *(
            (array_position(headers, header) - 1).cast("int").alias(name)
            for name, header in CSV_HEADERS.items()
        )
    )

    def parse_rows(indices: Column) -> Column:
        def parse_bar(cells: Column) -> Column:
            raw_values = {name: get(cells, indices[name]) for name in CSV_HEADERS}
            return _build_bar_struct(
                parse_iso_date(
                    substring(ltrim(raw_values["date"]), 1, len("yyyy-MM-dd"))
                ),
                raw_values,
            )

        return F.filter(transform(rows, parse_bar), lambda bar: bar["date"].isNotNull())

    def filter_by_date(bars: Column) -> Column:
        return when(
            size(bars) > 0,
            F.filter(bars, lambda bar: in_date_range(bar["date"], start, end)),
        )

    required_headers = [
        header for name, header in CSV_HEADERS.items() if name != "adj_close"
    ]
    return when(
        _contains_all(headers, required_headers),
        let(let(column_indices, parse_rows), filter_by_date),
    )
