"""Tests for parsing provider payloads. The payloads below are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import csv
import html
import io
import json
import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import lit

from quotemill.functions.documents import csv_grid, decode_entities, find_column
from quotemill.functions.numbers import parse_number, parse_whole_number
from quotemill.functions.text import normalize_code, normalize_ticker
from quotemill.jobs.collection import Collector
from quotemill.plans import collection
from quotemill.schemas import (
    INDICATOR_PAYLOADS,
    PAYLOAD_QUARANTINE,
    PRICE_PAYLOADS,
    ROSTER_PAYLOADS,
)
from quotemill.session import create_small_dataframe
from quotemill.settings import RunSettings
from tests import by_hand
from tests.building import make_dataframe, write_input_folder, read_stored_rows
from tests.comparing import as_tuples, assert_same_rows

NUMBERS = [
    *(
        "1",
        "-1.5",
        "+.5",
        "7.",
        "1e3",
        "1.2E+3",
        "1200.0",
        " 9 ",
        "\xa09\t",
        "0012",
        "-0",
        "1e-30",
        "1e400",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "9007199254740993.0",
        "1e99999999999",
    ),
    *("1e-10000", "1e-999999999", "0e999999999", "0." + "0" * 10_000 + "5e10001"),
    *(
        "",
        ".",
        "-",
        "n/a",
        "NaN",
        "Infinity",
        "inf",
        "1,200",
        "12d",
        "1f",
        "0x10",
        "1.2%",
        "1 2",
        "e5",
        "1_0",
        None,
    ),
]


def make_quote_day(close='"10.5"', volume='"1200"') -> str:
    return f'{{"1. open": "9", "2. high": 11, "3. low": " 8.5 ", "4. close": {close}, "5. volume": {volume}}}'


def make_quote_json(*days: tuple[str, str]) -> str:
    return (
        '{"Time Series (Daily)": {'
        + ", ".join(f'"{key}": {values}' for key, values in days)
        + "}}"
    )


GOOD_QUOTE = make_quote_json(
    ("2023-01-03", make_quote_day()),
    ("2023-01-04", make_quote_day('"n/a"', '"1200.0"')),
)
INVALID_QUOTES = [
    *(
        GOOD_QUOTE + '],"x":[1',
        GOOD_QUOTE + '],"complete":true} more',
        GOOD_QUOTE + "]}",
        GOOD_QUOTE + ",{}]}",
    ),
    *(
        make_quote_json(("2023-01-03", make_quote_day(literal)))
        for literal in ("NaN", "-Infinity")
    ),
]
QUOTE_PAYLOADS = [
    *INVALID_QUOTES,
    GOOD_QUOTE,
    f"\n {GOOD_QUOTE}\r\n",
    make_quote_json(
        ("2023-01-03", make_quote_day('"1"')),
        ("2023-01-04", make_quote_day("null")),
        ("2023-01-03", make_quote_day('"2"')),
    ),
    make_quote_json(("2023-01-03", "{}"), ("2023-01-03", make_quote_day())),
    make_quote_json(("2023-01-03", make_quote_day('"1", "4. close": "2"'))),
    make_quote_json(
        ("2023-01-03", make_quote_day("[1]", "true")),
        ("2023-01-04", make_quote_day("1.5e2", "9007199254740993")),
    ),
    make_quote_json(
        ("2023-02-30", make_quote_day()),
        ("2023-1-3", make_quote_day()),
        ("later", make_quote_day()),
    ),
    make_quote_json(
        ("2019-12-31", "{}"),
        ("2019-12-30", '"closed"'),
        ("2020-01-01", make_quote_day()),
    ),
    make_quote_json(
        ("2023-01-03", make_quote_day()), ("2023-01-04", '{"1. open": "9"}')
    ),
    make_quote_json(("2023-01-03", "null")),
    make_quote_json(("2023-01-03", "7"), ("2023-01-04", make_quote_day())),
    make_quote_json(),
    *(
        GOOD_QUOTE[:-1],
        GOOD_QUOTE[:60],
        GOOD_QUOTE + "}",
        GOOD_QUOTE + " trailing",
        GOOD_QUOTE * 2,
    ),
    *(f"[{GOOD_QUOTE}]", f"{GOOD_QUOTE},{GOOD_QUOTE}", GOOD_QUOTE.replace('"', "'")),
    '{"Note": "slow down"}',
    '{"Note": "", "Information": "quota \\u2013 used"}',
    '{"Note": 5, "Error Message": "bad symbol", "Time Series (Daily)": "none"}',
    '{"Note": "fine anyway", "Time Series (Daily)": {}}',
    '{"Note": "cut off"',
    *(
        '{"Time Series (Daily)": []}',
        "{}",
        "null",
        "3",
        " ",
        "",
        None,
        "<html>" + "é" * 300,
    ),
]
BAR_PAYLOADS = [
    "Date,Open,High,Low,Close,Adj Close,Volume\n2023-01-03,1,2,0.5,1.5,1.4,100\n2023-01-03,1,2,0.5,1.5,1.4,100\n",
    "Volume,Close,Low,High,Open,Date\r\nA,A,A,A,A,Ticker\r\n7.5, 3 ,null,,1e1,2023-01-03 00:00:00-05:00\r\n\r\n",
    "Date,Open,High,Low,Close,Volume\n2023-01-03,1\n2023-02-30,1,1,1,1,1\n2023-01-05,1,1,1,1,1,surplus",
    "Date,Open,High,Low,Close,Volume\n2019-12-31,1,1,1,1,1",
    "Date,Open,High,Low,Close,Volume\n",
    "Date,Open,High,Low,Adj Close,Volume\n2023-01-03,1,1,1,1,1",
    "date,open,high,low,close,volume\n2023-01-03,1,1,1,1,1",
    *('{"Note": "not this provider\'s way"}', "", None),
]
INDICATOR_BODIES = [
    json.dumps(
        {
            "observations": [
                {"date": "2020-01-01", "value": value}
                for value in [*NUMBERS, 1.5, True, {}]
            ]
        }
    ),
    json.dumps(
        {
            "observations": [
                {"date": day, "value": "1"}
                for day in ("2019-12-31", "2021-02-29", "2021-1-1", 3)
            ]
        }
    ),
    '{"observations": [null, 3, "x", [], {}, {"date": "2020-05-01", "value": "2", "value": "3"}]}',
    *(
        '{"observations": []}',
        '{"observations": null}',
        '{"observations": {}}',
        '{"observations": "[]"}',
    ),
    *(
        '{"error_message": "quota"}',
        '{"error_message": ""}',
        '{"observations": [{"date": "2020',
        "[]",
        "",
        None,
    ),
]
CONSTITUENT_PAYLOADS = {
    "gics_html": [
        """<table><tr><th>Year</th></tr><tr><td>2026</td></tr></table><table></table>
        <!-- <table><tr><th>Symbol</th><th>Security</th></tr><tr><td>NO</td><td>No</td></tr></table> -->
        <script>show("<table><tr><th>Symbol</th><th>Security</th></tr></table>")</script>
        <TABLE id='a>b'><thead><TR><th>Subsector<th>Symbol</th><th>Security</th><th>GICS&#32;Sector<sup>[3]</sup></TR>
        </thead><tr><td>x</td><td><a href="#" title="a > b">bb.b</a><br></td><td>&nbsp;Beta &amp; Co
        </td><td>R&D &lt;b&gt; &eacute;&#233;&#x1F600;&#150;&apos; &amp;amp; 1 < 2 &unknown;</td></tr>
        <tr><td></td><td>&nbsp;</td><td>No ticker</td></tr><tr></tr>
        <tr><td>x<td>short<tr><td><td>007<td><td></TABLE>""",
        "<table><tr><th>Security symbol</th></tr><tr><td>one</td></tr>",
        "<table><tr><th>Symbol</th><th>Security</th></tr></table>",
        *(
            "<table><tr><th>Symbol</th></tr><tr><td>AAA</td></tr></table>",
            "<h1>Refused</h1>",
            "",
            None,
        ),
    ],
    "icb_html": [
        "<table><tr><td>Sector<td>Company<td> TICKER <td>ICB Industry[15]<tr><td>a<td>구크<td>c.d<td>e</table>"
    ],
    "preamble_csv": [
        'Example Fund\nHoldings as of,"Jan 28\nFund ticker,F\n\n"Ticker","Name","Sector","Asset Class","Weight (%)"\n'
        '"aaa","Alpha, ""A"" Inc."," Tech ","Equity"," 6.5"\n"BB.B","Two\r\nlines","","Preferred EQUITY","-",surplus\n'
        '"USD","Cash","Cash","Money Market","0.2"\nHoldings may change.',
        "Ticker,Weight (%)\r\n007,1\r\n ,2\r\n\r\nA footer\r\n",
        *(
            "Ticker\n",
            "ticker,Name\nAAA,Alpha",
            "Tickers held,3\nTicker\nAAA",
            " Ticker\nAAA",
            "",
            None,
        ),
    ],
    "plain_csv": [
        'Fund Ticker,Security Id,Holding Ticker,Name,Weight\nFND,L1,aaa ,Alpha 5" Ltd,8.1\nFND,L2,bbb,,1.2%\nFND,L3',
        *("ticker", "\nticker\nAAA", "Name,Weight\nAlpha,1", "Service paused", None),
    ],
    "spreadsheet": ["Ticker\nAAA", None],
}


@pytest.fixture(scope="module")
def folder(sample_dir, tmp_path_factory) -> str:
    """Return an input folder containing both the sample and synthetic payloads."""

    def append_to_sample(table, rows):
        return read_stored_rows(sample_dir, table) + [
            {"payload_id": -i, **row} for i, row in enumerate(rows, start=1)
        ]

    by_source = {
        "quote_json": QUOTE_PAYLOADS,
        "bar_csv": BAR_PAYLOADS,
        "tape_text": ["AAA|1", "", '{"Note": "x"}'],
    }
    return write_input_folder(
        tmp_path_factory.mktemp("responses"),
        price_payloads=append_to_sample(
            PRICE_PAYLOADS,
            [
                {"source": source, "body": body}
                for source in by_source
                for body in by_source[source]
            ],
        ),
        indicator_payloads=append_to_sample(
            INDICATOR_PAYLOADS,
            [{"indicator_code": "RATE", "body": body} for body in INDICATOR_BODIES],
        ),
        roster_payloads=append_to_sample(
            ROSTER_PAYLOADS,
            [
                dict(index_source="IX", layout=name, body=body)
                for name in CONSTITUENT_PAYLOADS
                for body in CONSTITUENT_PAYLOADS[name]
            ],
        ),
    )


def evaluate_expressions(spark, texts, *column_funcs) -> list[tuple]:
    return as_tuples(
        create_small_dataframe(spark, zip(texts), "text string").select(
            *(func("text") for func in column_funcs)
        )
    )


def test_code_and_ticker_normalization_differ_only_in_dots(spark):
    assert evaluate_expressions(
        spark,
        [" aaa ", "\xa0bb.b\t", "　é f\n", "\t", None],
        normalize_code,
        normalize_ticker,
    ) == [
        ("AAA", "AAA"),
        ("BB.B", "BB-B"),
        ("É F", "É F"),
        ("", ""),
        (None, None),
    ]


def test_parses_only_plain_finite_numbers(spark):
    expected = [(by_hand.number(text), by_hand.whole(text)) for text in NUMBERS]
    assert (
        evaluate_expressions(spark, NUMBERS, parse_number, parse_whole_number)
        == expected
    )


def test_invalid_character_references_are_left_unchanged(spark):
    texts = ["&#xD800;", "&#1114112;", "&#0;", "&", "a&b"]
    assert evaluate_expressions(spark, texts, decode_entities) == list(zip(texts))


def test_decodes_legacy_entities_without_semicolon(spark):
    texts = ["AT&ampT", "&copy2020", "&notit; &notin;", "&amp"]
    assert evaluate_expressions(spark, texts, decode_entities) == [
        (html.unescape(text),) for text in texts
    ]


def test_json_with_trailing_content_or_non_finite_literals_is_malformed(
    spark, tmp_path
):
    payloads = [
        dict(payload_id=i, source="quote_json", body=body)
        for i, body in enumerate(INVALID_QUOTES)
    ]
    rejects_df = collection.payload_rejects(
        spark, write_input_folder(tmp_path, price_payloads=payloads)
    )
    assert_same_rows(
        rejects_df.select("payload_id", "reason"),
        [(i, "malformed") for i in range(len(payloads))],
    )


def test_find_column_prioritizes_candidate_order_over_column_order(spark):
    headers = lit(["Subsector", "Ticker", "ICB Industry[15]"])
    candidates = (["ticker"], ["icb industry", "sector"], ["weight"])
    assert as_tuples(
        spark.range(1).select(
            *(find_column(headers, lit(aliases)) for aliases in candidates)
        )
    ) == [(2, 3, None)]


def test_csv_round_trip(spark):
    rng = random.Random(1)

    def make_random_record():
        return ["".join(rng.choices('a ,"\n\ré', k=rng.randrange(5))) for _ in range(3)]

    grids = [[make_random_record(), make_random_record()] for _ in range(300)]
    grids.append([["x" * 200_000, '"' * 50_000, ""]])
    buffers = [io.StringIO() for _ in grids]
    for buffer, grid in zip(buffers, grids):
        csv.writer(buffer).writerows(grid)
    parsed = evaluate_expressions(
        spark, [buffer.getvalue() for buffer in buffers], csv_grid
    )
    assert [[row for row in grid if row != [""]] for (grid,) in parsed] == grids


@pytest.mark.parametrize(
    "source, query",
    [
        ("quote_json", collection.parse_quote_json),
        ("bar_csv", collection.parse_bar_csv),
    ],
)
def test_parses_price_bars(spark, folder, source, query):
    payloads = [
        payload
        for payload in read_stored_rows(folder, PRICE_PAYLOADS)
        if payload["source"] == source
    ]
    expected = [
        (payload["payload_id"], payload["symbol"], *bar)
        for payload in payloads
        for bar in by_hand.bars(payload) or []
    ]
    assert_same_rows(query(spark, folder), expected)


def test_parses_indicator_observations(spark, folder):
    expected = [
        (payload["payload_id"], payload["indicator_code"], *observation)
        for payload in read_stored_rows(folder, INDICATOR_PAYLOADS)
        for observation in by_hand.observations(payload) or []
    ]
    assert_same_rows(collection.parse_indicator_json(spark, folder), expected)


@pytest.mark.parametrize(
    "layouts, query, fields",
    [
        (("gics_html", "icb_html"), collection.parse_roster_html, 3),
        (("preamble_csv",), collection.parse_holdings_preamble_csv, 4),
        (("plain_csv",), collection.parse_holdings_plain_csv, 4),
    ],
)
def test_parses_index_constituents(spark, folder, layouts, query, fields):
    expected = [
        (payload["payload_id"], row_no, payload["index_source"], *constituent[:fields])
        for payload in read_stored_rows(folder, ROSTER_PAYLOADS)
        if payload["layout"] in layouts
        for row_no, constituent in enumerate(by_hand.members(payload) or [], start=1)
    ]
    assert_same_rows(query(spark, folder), expected)


def test_reports_header_drift(spark, folder):
    header_usage = defaultdict(list)
    for payload in read_stored_rows(folder, ROSTER_PAYLOADS):
        if payload["layout"] in by_hand.HEADER_ALIASES and (
            extracted := by_hand.extract_member_table(payload)
        ):
            for field, col_index in extracted[1].items():
                header = (
                    (None, None)
                    if col_index is None
                    else (extracted[0][0][col_index].strip(), col_index + 1)
                )
                header_usage[payload["layout"], field, *header].append(
                    (payload["collected_at"], payload["index_source"])
                )
    expected = [
        (*key, len(uses), len({use[1] for use in uses}), min(uses)[0], max(uses)[0])
        for key, uses in header_usage.items()
    ]
    assert_same_rows(collection.roster_header_drift(spark, folder), expected)


def test_quarantines_exactly_the_unparseable_payloads(spark, folder):
    def classify_rejection(payload, has_parser, message_fields):
        body = payload["body"]
        document = json.loads(body) if by_hand.parse_json_object(body) else {}
        messages = [
            text
            for name in message_fields
            if isinstance(text := document.get(name), str) and text
        ]
        if has_parser and messages:
            return "provider_message", messages[0]
        return (
            "unknown_format"
            if not has_parser
            else "malformed" if body else "empty_body"
        ), body and body[:160]

    expected = []
    for row in read_stored_rows(folder, PRICE_PAYLOADS):
        if by_hand.bars(row) is None:
            fields = (
                ["Note", "Information", "Error Message"]
                if row["source"] == "quote_json"
                else []
            )
            is_supported = row["source"] in ("quote_json", "bar_csv")
            expected.append(
                (
                    "price",
                    row["payload_id"],
                    row["symbol"],
                    *classify_rejection(row, is_supported, fields),
                )
            )
    for row in read_stored_rows(folder, ROSTER_PAYLOADS):
        if by_hand.members(row) is None:
            is_supported = row["layout"] in (*by_hand.HEADER_ALIASES, "preamble_csv")
            expected.append(
                (
                    "roster",
                    row["payload_id"],
                    row["index_source"],
                    *classify_rejection(row, is_supported, []),
                )
            )
    for row in read_stored_rows(folder, INDICATOR_PAYLOADS):
        if by_hand.observations(row) is None:
            fields = ["error_message"]
            expected.append(
                (
                    "indicator",
                    row["payload_id"],
                    row["indicator_code"],
                    *classify_rejection(row, True, fields),
                )
            )
    assert_same_rows(collection.payload_rejects(spark, folder), expected)


def test_collector_fails_fast_on_unknown_provider(warehouse):
    with pytest.raises(ValueError, match="tape_text"):
        Collector(warehouse, RunSettings(providers=("tape_text",)))


def test_price_collection_respects_date_range_providers_and_symbol_cap(
    spark, warehouse
):
    body = make_quote_json(
        *((f"2023-01-0{day}", make_quote_day()) for day in (2, 3, 4)),
        ("2023-01-05", "{}"),
    )
    payloads_df = make_dataframe(
        spark,
        PRICE_PAYLOADS,
        [
            dict(payload_id=1, symbol=" aaa", source="quote_json", body=body),
            dict(payload_id=2, symbol="AAA", source="bar_csv", body=BAR_PAYLOADS[0]),
            dict(
                payload_id=3,
                symbol="BBB",
                source="quote_json",
                body='{"Note": "slow down"}',
            ),
            dict(payload_id=4, symbol="CCC", source="quote_json", body=body),
            dict(payload_id=5, symbol=None, source="quote_json", body=body),
        ],
    )
    tickers_df = create_small_dataframe(
        spark, zip(["ccc", "AAA", "aaa ", "BBB", "", None]), "ticker string"
    )
    settings = RunSettings(
        date(2023, 1, 3), date(2023, 1, 4), symbol_cap=2, providers=("quote_json",)
    )
    bars_df = Collector(warehouse, settings).prices(payloads_df, tickers_df)
    assert_same_rows(
        bars_df.select("symbol", "date"),
        [("AAA", date(2023, 1, 3)), ("AAA", date(2023, 1, 4))],
    )
    assert_same_rows(
        warehouse.read(PAYLOAD_QUARANTINE).select("payload_id", "message"),
        [(3, "slow down")],
    )


def test_indicator_collection_requires_only_catalog_code(spark, warehouse):
    body = json.dumps(
        {
            "observations": [
                {"date": f"2023-01-0{day}", "value": "1"} for day in (1, 2, 3)
            ]
        }
    )
    codes = ["rate ", "PRICES", "UNWANTED", " "]
    payloads_df = make_dataframe(
        spark,
        INDICATOR_PAYLOADS,
        [dict(indicator_code=code, body=body) for code in codes],
    )
    catalog_df = create_small_dataframe(
        spark, zip(["RATE", " rate", "prices", " ", None]), "code string"
    )
    day = date(2023, 1, 2)
    observations_df = Collector(warehouse, RunSettings(day, day)).indicators(
        payloads_df, catalog_df
    )
    assert_same_rows(
        observations_df.select("indicator_code", "date"),
        [("RATE", day), ("PRICES", day)],
    )
