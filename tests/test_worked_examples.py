"""Test reports on small synthetic inputs against hand-computed results: ties, nulls, duplicates and edge cases."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from math import sqrt
from typing import NamedTuple

import pytest

from quotemill.plans.catalog import get_reports
from tests.building import timestamp_at, bar, write_input_folder, weekdays
from tests.comparing import assert_same_rows


class Example(NamedTuple):
    """A report's non-empty input tables and its expected rows after applying the ``where`` filter."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


def jan(day: int) -> date:
    """Return a date in January 2023. January 2 is a Monday."""
    return date(2023, 1, day)


def noon(day: int) -> datetime:
    return datetime(2023, 1, day, 12, tzinfo=timezone.utc)


def closes(
    ticker: str, *prices: float | None, first: date = jan(2), **overrides
) -> list[dict]:
    return [
        bar(ticker, day, price, **overrides)
        for day, price in zip(weekdays(len(prices), first), prices)
    ]


def market(*bars: dict, **attributes: dict) -> dict[str, list[dict]]:
    """Build the raw price and universe tables from the bars, with optional attributes keyed by ticker."""
    symbols = dict.fromkeys(row["symbol"] for row in bars)
    universe_rows = [
        {"ticker": symbol, **attributes.get(symbol, {})} for symbol in symbols
    ]
    return {"raw_daily_price": list(bars), "raw_universe": universe_rows}


def observed(
    code: str | None,
    day: date | None,
    value: float | None,
    collected_at: datetime = timestamp_at(),
) -> dict:
    return {
        "indicator_code": code,
        "date": day,
        "value": value,
        "collected_at": collected_at,
    }


def make_indicator_tables(codes: str, *observations: dict) -> dict[str, list[dict]]:
    catalog = [
        dict(entry_id=entry_id, code=code, name=code)
        for entry_id, code in enumerate(codes.split())
    ]
    return {"raw_economic_indicator": list(observations), "indicator_catalog": catalog}


def make_universe_rows(*listings: tuple) -> list[dict]:
    return [
        dict(zip(("ticker", "index_source", "weight"), listing)) for listing in listings
    ]


def stage(
    log_id: str,
    execution_id: str,
    status: str,
    record_count: int | None,
    duration_seconds: float | None,
    hours: float = 0,
) -> dict:
    timestamps = dict(
        started_at=timestamp_at(hours),
        ended_at=(
            None
            if duration_seconds is None
            else timestamp_at(hours) + timedelta(seconds=duration_seconds)
        ),
    )
    return dict(
        log_id=log_id,
        execution_id=execution_id,
        stage="load",
        status=status,
        record_count=record_count,
        **timestamps,
    )


def make_check_result(execution_id: str, hours: float, result: str) -> dict:
    return dict(
        execution_id=execution_id,
        check_type="missing",
        target_table="t",
        result=result,
        checked_at=timestamp_at(hours),
    )


BARS_CSV = "Date,Open,High,Low,Close,Volume\n" + "\n".join(
    [
        "2023-01-03,1,1,1,11,5",
        "2023-01-04,1,1,1,12.5,5",
        "2023-01-06,1,1,1,n/a,5",
        "2023-01-09,1,1,1,15,5",
    ]
)
RATES_JSON = """{"observations": [{"date": "2023-01-02", "value": "1"}, {"date": "2023-01-03", "value": "2.5"},
    {"date": "2023-01-04", "value": "."}, {"date": "2023-01-05", "value": "9"},
    {"date": "2023-01-06", "value": "5"}]}"""

EXAMPLES = {
    "missing_symbols": Example(
        {
            "raw_universe": make_universe_rows(
                ("aaa", "X"),
                (" AAA", "X"),
                ("AAA", "Y"),
                ("BBB", None),
                ("CCC", "X"),
                (" ", "X"),
            ),
            "raw_daily_price": [
                *[bar("aaa\t", jan(2), 1)] * 2,
                bar("CCC", None, None),
                bar(None, jan(2), 1),
            ],
        },
        [("AAA", 2, 2), ("BBB", 0, 0)],
    ),
    "off_roster_symbols": Example(
        {
            "raw_universe": make_universe_rows(("bb-b",), ("AAA",)),
            "raw_daily_price": [
                bar("bb.b", date(1970, 1, 1), 1),
                *[bar("BB.B ", jan(3), 1)] * 2,
                bar("ZZ", None, 1),
            ]
            + [bar(symbol, jan(2), 1) for symbol in (" aaa", " ", None)],
        },
        [("BB.B", 3, date(1970, 1, 1), jan(3), "BB-B"), ("ZZ", 1, None, None, None)],
    ),
    "collection_profile": Example(
        {
            "raw_universe": make_universe_rows(
                ("A", "X"), ("a", "X"), ("A", None), (None, None)
            ),
            "raw_daily_price": [
                bar("A", jan(3), 1),
                bar("", None, 1, hours=2),
                bar("A", jan(2), 1, source="other"),
            ],
            "raw_economic_indicator": [observed("R", None, 1)] * 2,
        },
        [
            ("raw_universe", False, "X", 2, 2, None, None, timestamp_at()),
            ("raw_universe", False, None, 2, 1, None, None, timestamp_at()),
            ("raw_universe", True, None, 4, 2, None, None, timestamp_at()),
            ("raw_daily_price", False, "test", 2, 2, jan(3), jan(3), timestamp_at(2)),
            ("raw_daily_price", False, "other", 1, 1, jan(2), jan(2), timestamp_at()),
            ("raw_daily_price", True, None, 3, 2, jan(2), jan(3), timestamp_at(2)),
            ("raw_economic_indicator", False, "R", 2, 1, None, None, timestamp_at()),
            ("raw_economic_indicator", True, None, 2, 1, None, None, timestamp_at()),
        ],
    ),
    "collection_samples": Example(
        market(
            *(
                bar(symbol, jan(2), 1, hours)
                for symbol, hours in zip(["Z", None, "A", "B", "C"], (0, 1, 1, 1, 2))
            )
        ),
        [
            (
                end,
                symbol,
                jan(2),
                None,
                None,
                None,
                1.0,
                None,
                None,
                "test",
                timestamp_at(hours),
            )
            for end, symbol, hours in [
                ("head", "Z", 0),
                ("head", None, 1),
                ("head", "A", 1),
            ]
            + [("tail", "A", 1), ("tail", "B", 1), ("tail", "C", 2)]
        ],
    ),
    "integrity_audit": Example(
        make_indicator_tables(
            "R",
            observed("r", jan(2), 1),
            observed("R", jan(2), None),
            observed("X", None, 1),
        )
        | {
            "raw_universe": make_universe_rows(("A",)),
            "raw_daily_price": [
                bar("A", jan(2), 0),
                bar(" a", jan(2), -1),
                bar("", date(2099, 1, 1), float("-inf")),
            ]
            + [bar(None, jan(2), 1)] * 2,
        },
        [
            ("raw_daily_price", "null_key", 2, "warn"),
            ("raw_daily_price", "duplicate_key", 1, "warn"),
            ("raw_daily_price", "unknown_entity", 1, "warn"),
            ("raw_daily_price", "unknown_date", 1, "warn"),
            ("raw_daily_price", "non_positive_close", 2, "warn"),
            ("fact_daily_price", "non_positive_close", 1, "warn"),
            ("raw_economic_indicator", "null_key", 1, "warn"),
            ("raw_economic_indicator", "duplicate_key", 1, "warn"),
            ("raw_economic_indicator", "unknown_entity", 1, "warn"),
        ],
        where="violations != 0 OR result != 'pass'",
    ),
    "price_revisions": Example(
        market(
            *(
                bar("A", jan(2), close, hours)
                for close, hours in [(8, 0), (10, 0), (12, 1), (12, 1)]
            ),
            *(
                bar("A", jan(3), close, hours)
                for close, hours in [(5, 0), (None, 1), (float("nan"), 2)]
            ),
            *(bar("A", jan(4), close, hours) for close, hours in [(0, 0), (3, 1)]),
            *(bar("A", jan(5), 7, hours) for hours in (0, 1)),
        ),
        [
            ("A", jan(2), 4, 3, 10.0, 12.0, 0.2, timestamp_at(0), timestamp_at(1)),
            ("A", jan(3), 3, 2, 5.0, None, None, timestamp_at(0), timestamp_at(2)),
            ("A", jan(4), 2, 2, 0.0, 3.0, None, timestamp_at(0), timestamp_at(1)),
        ],
    ),
    "trading_day_gaps": Example(
        market(
            *(bar("A", jan(day), 1) for day in (2, 3, 4, 6, 9, 10, 11)),
            *(bar("B", jan(day), None) for day in (3, 7, 9)),
            bar("K", jan(5), 1),
            K={"market": "KR"},
        ),
        [("B", "US", jan(4), jan(6), 2, False), ("B", "US", jan(10), jan(11), 2, True)],
    ),
    "provider_reconciliation": Example(
        market(*closes("A", 10, 11, 12, 13, None, volume=5), *closes("B", 1))
        | {
            "price_payloads": [
                dict(payload_id=1, symbol="a", source="bar_csv", body=BARS_CSV)
            ]
            * 2
        },
        [("A", jan(3), jan(9), 2, 1, 1, 1, 2 / 3, 0.5)],
    ),
    "return_spikes": Example(
        # A's returns are 10%, 0, -10% and 900%: the median is 5% and the median absolute deviation is 10%.
        market(
            *closes("A", 100, 110, 110, 99, 990, None), *closes("STILL", 1, 1, 1, 1, 50)
        ),
        [("A", jan(6), 990.0, 9.0, 89.5)],
    ),
    "stale_price_runs": Example(
        market(
            *closes("A", 1, 2, 2, None, 2, 2, 2, 3, 2),
            *closes("B", 1, 1, 1, 1),
            bar("B", jan(2), 1),
        ),
        [("A", jan(3), jan(10), 5, 2.0)],
    ),
    "delivery_delays": Example(
        market(
            *(
                bar("A", jan(day), 1, collected_at=noon(collected_day))
                for day, collected_day in [(2, 2), (2, 20), (3, 4), (4, 9)]
            )
        ),
        [("test", jan(1), 3, 1, 2.0, 5)],
    ),
    "run_health_report": Example(
        {
            "execution_log": [
                *(stage(log_id, "r1", "success", 5, 1_800) for log_id in "ab"),
                stage("c", "r1", "failure", None, 1_800.5),
                stage("d", "r2", "warning", 2, None),
                stage("e", "r2", "Skipped", 0, -1),
                stage("f", "r3", "skipped", None, None, hours=-1),
            ]
        },
        [
            (date(2023, 12, 1), "load", 4, 2, 1, 1, 0, 7, 2, 1_800.25, 1),
            (date(2023, 11, 1), "load", 1, 1, 0, 0, 1, 0, 1, None, 0),
        ],
    ),
    "quality_warning_streaks": Example(
        {
            "data_quality_log": [
                make_check_result("a", 0, "warn"),
                make_check_result("a", 9, "pass"),
                make_check_result("c", 1, "fail"),
            ]
            + [
                make_check_result("b", 1, "warn"),
                make_check_result("d", 2, "pass"),
                make_check_result("e", 3, "warn"),
                *[make_check_result("f", 4, "warn")] * 2,
            ]
            + [
                make_check_result("g", 5, "pass"),
                *(make_check_result(execution_id, 6, "warn") for execution_id in "hij"),
            ]
        },
        [
            (
                "missing",
                "t",
                None,
                "a",
                "c",
                timestamp_at(0),
                timestamp_at(1),
                3,
                False,
            ),
            ("missing", "t", None, "h", "j", timestamp_at(6), timestamp_at(6), 3, True),
        ],
    ),
    "merge_indicator_increment": Example(
        make_indicator_tables(
            "R",
            *(observed("R", jan(day), day - 1) for day in (2, 3, 4)),
            observed("R", jan(5), 4, timestamp_at(2)),
        )
        | {
            "indicator_payloads": [
                dict(
                    payload_id=1,
                    indicator_code="r",
                    body=RATES_JSON,
                    collected_at=timestamp_at(1),
                )
            ]
        },
        [
            ("R", jan(2), 1.0, 1.0, timestamp_at(1), "unchanged"),
            ("R", jan(3), 2.5, 2.0, timestamp_at(1), "revised"),
            ("R", jan(4), 3.0, 3.0, timestamp_at(0), "unchanged"),
            ("R", jan(5), 4.0, 4.0, timestamp_at(2), "unchanged"),
            ("R", jan(6), 5.0, None, timestamp_at(1), "inserted"),
        ],
    ),
    "market_return_daily": Example(
        market(*closes("A", 10, 12, 12), *closes("B", 10, 9), bar("B", jan(7), 18)),
        [
            (jan(2), 0, 0, 0, None, 100.0),
            (jan(3), 2, 1, 1, 0.05, 105.0),
            (jan(4), 1, 0, 0, 0.0, 105.0),
            (jan(7), 1, 1, 0, 1.0, 210.0),
        ],
    ),
    "market_beta": Example(
        # The market returns are 50% and then -25%, half of A's returns.
        market(
            *closes("A", 10, 20, 10),
            *closes("FLAT", 5, 5, 5),
            *closes("ONCE", 1, 2, first=jan(9)),
        ),
        [
            ("A", 2, 2.0, 0.0, 1.0),
            ("FLAT", 2, 0.0, 0.0, None),
            ("ONCE", 1, None, None, None),
        ],
    ),
    "index_weighted_return": Example(
        {
            "raw_daily_price": closes("A", 10, 11)
            + closes("B", 10, 15)
            + closes("C", 10, 7),
            "raw_universe": make_universe_rows(
                ("A", "X", 2), ("a", "X", 3), ("B", "X", 1), ("C", "X", -1)
            )
            + make_universe_rows(
                ("C", "PAGE", None), ("A", "EXTRA", 1), ("A", None, 1)
            ),
        },
        [("X", jan(3), 3, 0.1, 4.0, 0.2), ("PAGE", jan(3), 1, -0.3, 0.0, None)],
    ),
    "cross_market_correlation": Example(
        # From Thursday to Monday the US price doubles, halves and doubles, while the KR price does the opposite.
        market(
            *closes("U", 1, 2, 1, 2, first=jan(4)),
            *closes("K", 2, 1, 2, 1, first=jan(4)),
            *closes("NO_SECTOR", 1, 5, 1, 9, first=jan(4)),
            U={"sector": "S"},
            K={"sector": "S", "market": "KR"},
        ),
        [
            ("S", *pair, *metrics)
            for pair in (("US", "KR"), ("KR", "US"))
            for metrics in ((0, 3, -1.0), (1, 2, 1.0))
        ],
    ),
    "drawdown_episodes": Example(
        market(
            *closes("A", 10, 10, 8, 0, 8, 10, 20, None, 15), *closes("RISING", 1, 1, 2)
        ),
        [
            ("A", jan(3), jan(4), jan(9), -0.2, 2),
            ("A", jan(10), jan(12), None, -0.25, 1),
        ],
    ),
    "risk_by_year": Example(
        market(bar("A", date(2022, 12, 30), 1_000), *closes("A", 100, 110, 99, None)),
        [("A", 2022, 1, None, None, 0.0), ("A", 2023, 4, 2.245, 0.0, -0.1)],
    ),
    "period_bars": Example(
        market(
            bar("A", date(2022, 12, 30), 10, high=11, low=-1, volume=1),
            bar("A", jan(1), 12, open=9, high=13, low=8, volume=2, adj_close=6),
            bar("A", jan(2), None),
        ),
        [
            ("A", "week", date(2022, 12, 26), 2, 9.0, 13.0, -1.0, 12.0, 3, None),
            ("A", "week", jan(2), 1, None, None, None, None, None, None),
            *(
                ("A", grain, date(2022, month, 1), 1, None, 11.0, -1.0, 10.0, 1, None)
                for grain, month in (("month", 12), ("quarter", 10), ("year", 1))
            ),
            *(
                ("A", grain, jan(1), 2, 9.0, 13.0, 8.0, 12.0, 2, -0.4)
                for grain in ("month", "quarter", "year")
            ),
        ],
    ),
    "returns_dashboard_slice": Example(
        market(
            *closes("A", 4, 5, 5, 8, 10, 12, first=date(2022, 12, 27)),
            bar("A", date(2023, 7, 3), 1),
            *closes("B", 0, 1),
            *closes("C", 1),
            A={"sector": "Software"},
            B={"sector": "Banking"},
            C={"sector": "software"},
        ),
        [
            ("A", "Software", jan(2), 0.25, None, None, 1.5, 0.0),
            ("A", "Software", jan(3), 0.2, 2.0, None, 2.0, 0.2),
            *(
                ("B", "Banking", jan(day), None, None, None, None, None)
                for day in (2, 3)
            ),
        ],
    ),
    "volume_trend": Example(
        market(
            *(
                bar("A", jan(day), 1, volume=volume)
                for day, volume in [(2, 0), (3, 30), (4, None), (7, 45)]
            ),
            bar("B", jan(3), 1, volume=10),
            bar("C", jan(3), 1, volume=7),
            C={"sector": "S"},
        ),
        [
            ("A", jan(2), 0, None, None, None),
            ("A", jan(3), 30, 0.0, None, 0.75),
            ("A", jan(4), None, 15.0, None, None),
            ("A", jan(7), 45, 15.0, 3.0, 1.0),
            ("B", jan(3), 10, None, None, 0.25),
            ("C", jan(3), 7, None, None, 1.0),
        ],
    ),
    "sector_comparison": Example(
        market(
            *closes("A", 10, 11, volume=2),
            bar("A", date(2023, 4, 3), 22),
            *closes("B", 10, 14, volume=3),
        ),
        [
            ("quarter", None, 2023, 1, 2, 2, 0.25, 10),
            ("quarter", None, 2023, 2, 1, 1, 1.0, None),
            ("year", None, 2023, None, 2, 3, 0.5, 10),
            ("all", None, None, None, 2, 3, 0.5, 10),
        ],
    ),
    "top_movers_daily": Example(
        market(
            *(row for ticker in "ABCDEFGHIJK" for row in closes(ticker, 2, 3)),
            *closes("TOP", 1, 9),
            *closes("FLAT", 1, 1),
            *closes("DOWN", 4, 3),
            DOWN={"market": "KR"},
        ),
        [
            ("US", jan(3), "gainer", 1, "TOP", 8.0),
            *(
                ("US", jan(3), "gainer", rank, ticker, 0.5)
                for rank, ticker in enumerate("ABCDEFGHI", start=2)
            ),
            ("KR", jan(3), "loser", 1, "DOWN", -0.25),
        ],
    ),
    "indicator_forward_fill": Example(
        make_indicator_tables(
            "R OLD",
            *(
                observed("R", jan(day), value)
                for day, value in [(6, 1), (7, 2), (10, 3), (11, None)]
            ),
            observed("OLD", date(2019, 12, 31), 9),
        ),
        [
            ("R", jan(5), None, None, None),
            ("R", jan(6), 1.0, jan(6), 1.0),
            ("R", jan(9), 1.0, jan(6), 2.0),
            ("R", date(2024, 1, 2), 3.0, jan(10), 3.0),
            *(
                ("OLD", day, None, None, None)
                for day in (jan(5), jan(6), jan(9), date(2024, 1, 2))
            ),
        ],
        where="full_date BETWEEN '2023-01-05' AND '2023-01-09' OR full_date >= '2024-01-02'",
    ),
    "indicator_as_known": Example(
        make_indicator_tables(
            "R",
            *(
                observed("R", jan(day), value, noon(collected_day))
                for day, value, collected_day in [
                    (1, 1, 3),
                    (1, 1.5, 4),
                    (1, 1.2, 4),
                    (5, 2, 2),
                    (1, 7, 6),
                ]
            ),
        ),
        [("R", jan(3), jan(1), 1.0, 2), ("R", jan(4), jan(1), 1.5, 3)]
        + [("R", jan(5), jan(5), 2.0, 0), ("R", jan(6), jan(5), 2.0, 1)],
        where="full_date <= '2023-01-08'",
    ),
    "macro_overlay": Example(
        market(
            *(
                bar("A", jan(day), close)
                for day, close in [(5, None), (6, 10), (7, 20), (9, 30)]
            )
        )
        | make_indicator_tables(
            "POLRATE",
            observed("POLRATE", jan(6), 4),
            observed("POLRATE", jan(8), 5),
            observed("CONSPRICE", jan(2), 1),
        ),
        [
            ("A", jan(5), None, None, None, None),
            ("A", jan(6), 10.0, None, 4.0, None),
            ("A", jan(9), 30.0, 0.5, 4.0, None),
        ],
    ),
    "indicator_sector_impact": Example(
        # The sector return is 21 * 10% in February and 21 * 20% in March, while R rises by 1 and then by 3.
        market(
            *(
                bar("A", date(2023, month, 2), close)
                for month, close in [(1, 100), (2, 110), (3, 132)]
            ),
            A={"sector": "S"},
        )
        | make_indicator_tables(
            "R STEADY GAPPY",
            observed("R", date(2023, 2, 1), 99),
            *(
                observed("R", date(2023, month, 4), value)
                for month, value in [(1, 1), (2, 2), (3, 5)]
            ),
            *(
                observed("STEADY", date(2023, month, 1), month / 10)
                for month in (1, 2, 3)
            ),
            *(observed("GAPPY", date(2023, month, 1), month) for month in (1, 3)),
        ),
        [("R", "S", 2, 1.05, 1.0), ("STEADY", "S", 2, None, None)],
    ),
    "indicator_lead_lag": Example(
        # Market returns are 1, 0, 1 from Friday to Tuesday. R is 1, 0, 1 from Thursday to Monday, then stays at 1.
        market(*closes("A", 1, 2, 2, 4, first=jan(5)))
        | make_indicator_tables(
            "R",
            *(
                observed("R", jan(day), value)
                for day, value in [(5, 1), (6, 0), (7, 50), (9, 1)]
            ),
        ),
        [
            ("R", 1, 3, 1.0),
            ("R", 0, 3, -0.5),
            *(("R", lead, 3, None) for lead in (-1, -5, -21)),
        ],
    ),
}
# The scorecard reads the published views, so it cannot run concurrently with another report that publishes them.
SCORECARD_EXAMPLE = Example(
    make_indicator_tables("R")
    | market(
        *(row for ticker in "AB" for row in closes(ticker, 100, 110, 99)),
        *closes("CALM", 5, 5, 5, None),
        *closes("NEW", 7),
        *closes("OTHER", 1, 1, 1),
        OTHER={"sector": "S"},
    ),
    [
        *(
            (ticker, None, jan(4), 99.0, -0.01, round(sqrt(0.02 * 252), 4), -0.1, 1)
            for ticker in "AB"
        ),
        ("CALM", None, jan(5), None, None, 0.0, 0.0, 3),
        ("NEW", None, jan(2), 7.0, 0.0, None, 0.0, None),
        ("OTHER", "S", jan(4), 1.0, 0.0, 0.0, 0.0, 1),
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Map example names to completed futures. Examples run concurrently because one alone leaves most cores idle."""
    folder = tmp_path_factory.mktemp("examples")

    def run_example(name: str):
        return get_reports()[name](
            spark, write_input_folder(folder / name, **EXAMPLES[name].tables)
        ).filter(EXAMPLES[name].where)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda example_name: run_example(example_name).toArrow(), name
            )
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)


def test_scorecard_matches_expected_rows(spark, tmp_path):
    assert_same_rows(
        get_reports()["publish_marts"](
            spark, write_input_folder(tmp_path, **SCORECARD_EXAMPLE.tables)
        ),
        SCORECARD_EXAMPLE.expected,
    )
