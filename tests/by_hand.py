"""Row-by-row, standard-library reference implementations of the Spark parsing and roster jobs.

Parsers return ``None`` for an unparseable payload.
"""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from html.parser import HTMLParser

START = date(2020, 1, 1)
HEADER_ALIASES = {
    "gics_html": {
        "ticker": "symbol",
        "company_name": "security",
        "sector": "gics sector|sector",
    },
    "icb_html": {
        "ticker": "ticker",
        "company_name": "company",
        "sector": "icb industry|gics sector|sector",
    },
    "plain_csv": {
        "ticker": "holding ticker|ticker",
        "company_name": "name|security",
        "sector": "sector",
        "weight": "weight",
    },
}
EXACT_HEADERS = {
    "ticker": "Ticker",
    "company_name": "Name",
    "sector": "Sector",
    "weight": "Weight (%)",
}


def number(text) -> float | None:
    if isinstance(text, str) and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def whole(text) -> int | None:
    value = None if number(text) is None else Decimal(text.strip())
    return (
        int(value)
        if value is not None and value == int(value) and -(2**63) <= value < 2**63
        else None
    )


def day(text) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except (TypeError, ValueError):
        return None


def parse_json_object(body: str | None) -> dict:
    try:
        document = json.loads(
            body or "", parse_float=str, parse_int=str, parse_constant=int
        )
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}


def bars(payload: dict) -> list[tuple] | None:
    parser = {"quote_json": _parse_quote_cells, "bar_csv": _parse_csv_cells}.get(
        payload["source"]
    )
    records = parser(payload["body"]) if parser and payload["body"] else None
    return records and [
        (bar_date, *map(number, cells[:5]), whole(cells[5]))
        for bar_date, cells in records
    ]


def _parse_quote_cells(body: str) -> list[tuple] | None:
    try:
        return [
            (
                day(key),
                [
                    bar["1. open"],
                    bar["2. high"],
                    bar["3. low"],
                    bar["4. close"],
                    None,
                    bar["5. volume"],
                ],
            )
            for key, bar in parse_json_object(body)["Time Series (Daily)"].items()
            if key >= START.isoformat()
        ]
    except (KeyError, TypeError, AttributeError):
        return None


def _parse_csv_cells(body: str) -> list[tuple] | None:
    columns = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]
    header, *lines = [line.split(",") for line in re.split(r"\r?\n", body)]
    records = [dict(zip(header, line)) for line in lines]
    dated_records = [
        (bar_date, record)
        for record in records
        if (bar_date := day(record.get("Date", "").strip()[:10]))
    ]
    if not dated_records or set(columns) - set(header) - {"Adj Close"}:
        return None
    return [
        (bar_date, [record.get(name) for name in columns])
        for bar_date, record in dated_records
        if bar_date >= START
    ]


def observations(payload: dict) -> list[tuple] | None:
    records = parse_json_object(payload["body"]).get("observations")
    if not isinstance(records, list):
        return None
    parsed = [
        (day(record.get("date")), number(record.get("value")))
        for record in records
        if isinstance(record, dict)
    ]
    return [
        (obs_date, value)
        for obs_date, value in parsed
        if obs_date and obs_date >= START and value is not None
    ]


class _HtmlTableParser(HTMLParser):
    def __init__(self, page: str) -> None:
        super().__init__()
        self.tables, self.in_cell = [], False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.tables[-1][-1].append("")
        self.in_cell = tag in ("td", "th") or (
            self.in_cell and tag not in ("table", "tr")
        )

    def handle_endtag(self, tag):
        self.in_cell = self.in_cell and tag not in ("table", "tr", "td", "th")

    def handle_data(self, data):
        if self.in_cell and self.cdata_elem is None:
            self.tables[-1][-1][-1] += data


def extract_member_table(
    payload: dict,
) -> tuple[list[list[str]], dict[str, int | None]] | None:
    """Return the index member table and the column offset of each field."""
    layout = payload["layout"]
    body = payload["body"] or ""
    if layout == "preamble_csv":
        lines = body.split("\n")
        while lines and not lines[0].lstrip('"').lower().startswith("ticker"):
            del lines[0]
        rows = list(csv.reader(io.StringIO("\n".join(lines), newline="")))
        if not rows or "Ticker" not in rows[0]:
            return None
        return rows, {
            field: rows[0].index(name) if name in rows[0] else None
            for field, name in EXACT_HEADERS.items()
        }
    if layout == "plain_csv":
        tables, required_fields = [list(csv.reader(io.StringIO(body, newline="")))], [
            "ticker"
        ]
    elif layout in HEADER_ALIASES:
        tables = [
            [[cell.strip() for cell in row] for row in table]
            for table in _HtmlTableParser(body).tables
        ]
        required_fields = ["ticker", "company_name"]
    else:
        return None
    for rows in filter(None, tables):
        header = [name.lower() for name in rows[0]]
        offsets = {
            field: next(
                (
                    i
                    for alias in aliases.split("|")
                    for i, name in enumerate(header)
                    if alias in name
                ),
                None,
            )
            for field, aliases in HEADER_ALIASES[layout].items()
        }
        if all(offsets[field] is not None for field in required_fields):
            return rows, offsets
    return None


def ticker(text: str | None) -> str:
    return "-".join((text or "").upper().strip().split("."))


def members(payload: dict) -> list[tuple] | None:
    """Parse the ticker, name, sector and weight of each index member."""
    if (member_table := extract_member_table(payload)) is None:
        return None
    (header, *rows), offsets = member_table
    if payload["layout"] == "preamble_csv" and "Asset Class" in header:
        rows = [
            row
            for row in rows
            if "equity" in dict(zip(header, row)).get("Asset Class", "").lower()
        ]
    cells = [
        [
            dict(enumerate(row)).get(offsets.get(field)) or None
            for field in EXACT_HEADERS
        ]
        for row in rows
    ]
    return [
        (ticker(symbol), name, sector, number(weight))
        for symbol, name, sector, weight in cells
        if ticker(symbol)
    ]


def get_latest_payload(payloads: list[dict]) -> dict | None:
    return max(
        payloads,
        key=lambda payload: (payload["collected_at"], payload["payload_id"]),
        default=None,
    )


def select_roster_source(index: dict, payloads: list[dict]) -> tuple[str, dict | None]:
    index_payloads = [
        payload
        for payload in payloads
        if payload["index_source"] == index["index_source"]
    ]
    page = get_latest_payload(
        [
            payload
            for payload in index_payloads
            if payload["layout"] in ("gics_html", "icb_html")
        ]
    )
    candidates = [("page", page)]
    if index["source"] == "etf_holdings":
        holdings = [
            p
            for p in index_payloads
            if p["layout"] in ("preamble_csv", "plain_csv")
            and p["source"] == index["etf"]
        ]
        candidates = [("holdings", get_latest_payload(holdings)), ("fallback", page)]
    return next(
        (c for c in candidates if c[1] and members(c[1]) is not None), ("failed", None)
    )


def roster(
    indices: list[dict], overrides: list[dict], payloads: list[dict]
) -> list[tuple]:
    """Build the ordered roster rows from the enabled indices and manual overrides."""
    enabled = sorted(
        (index for index in indices if index["enabled"]),
        key=lambda index: index["index_id"],
    )
    valid_sources = [
        (index, payload)
        for index in enabled
        if (payload := select_roster_source(index, payloads)[1])
    ]
    rows = [
        (
            symbol,
            name,
            sector,
            index["market"] or "US",
            index["index_source"],
            weight,
            payload["source"],
        )
        for index, payload in valid_sources
        for symbol, name, sector, weight in members(payload)
    ]
    override_lists = defaultdict(dict)
    for override in sorted(overrides, key=lambda override: override["override_id"]):
        override_lists[override["list_name"]][ticker(override["ticker"])] = True
    seen = {"", *(row[0] for row in rows)}
    rows += [
        (symbol, None, None, "US", "EXTRA", None, "manual")
        for symbol in override_lists["include_extra"]
        if symbol not in seen
    ]
    return [
        row for row in rows if valid_sources and row[0] not in override_lists["exclude"]
    ]


def snapshots(payloads: list[dict]) -> dict[str, list[tuple[date, list[tuple]]]]:
    """Return each index's daily membership snapshots in date order, using each day's latest parseable payload."""
    payloads_by_index = defaultdict(lambda: defaultdict(list))
    for payload in payloads:
        if members(payload) is not None:
            payloads_by_index[payload["index_source"]][
                payload["collected_at"].date()
            ].append(payload)
    return {
        index: [
            (as_of, members(get_latest_payload(by_date[as_of])))
            for as_of in sorted(by_date)
        ]
        for index, by_date in payloads_by_index.items()
    }


def compute_membership_periods(payloads: list[dict]) -> list[tuple]:
    periods = []
    for index, history in snapshots(payloads).items():
        open_periods = {}
        for as_of, snapshot_members in [*history, (None, [])]:
            current_symbols = {member[0] for member in snapshot_members}
            for symbol in set(open_periods) - current_symbols:
                days = open_periods.pop(symbol)
                periods.append((index, symbol, days[0], as_of, len(days)))
            for symbol in current_symbols:
                open_periods.setdefault(symbol, []).append(as_of)
    return periods
