"""Tests for roster construction and index membership history."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from quotemill.plans import collection, increments, membership
from quotemill.plans.sql import statement
from quotemill.schemas import INDEX_CONFIG, ROSTER_PAYLOADS, ROSTER_SOURCES
from tests import by_hand
from tests.building import timestamp_at, bar, write_input_folder, read_stored_rows
from tests.comparing import as_tuples, assert_same_rows, run_sql


def page(index: str, members: str | None, hours: float = 0) -> dict:
    """Build an HTML roster payload from members given as ``AAA BBB=Name``; ``None`` gives an unparseable body."""
    rows = "".join(
        "<tr><td>{0}<td>{2}".format(*member.partition("="))
        for member in (members or "").split()
    )
    body = (
        "Refused"
        if members is None
        else f"<table><tr><th>Symbol<th>Security{rows}</table>"
    )
    return dict(
        index_source=index,
        layout="gics_html",
        source="page",
        body=body,
        collected_at=timestamp_at(hours),
    )


def holdings(index: str, fund: str, members: str | None, hours: float = 0) -> dict:
    body = members if members is None else "\n".join(["Ticker", *members.split()])
    return dict(
        index_source=index,
        layout="plain_csv",
        source=fund,
        body=body,
        collected_at=timestamp_at(hours),
    )


def add_sequential_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def index(name: str, fund: str | None = None, **overrides) -> dict:
    return {
        "index_source": name,
        "enabled": True,
        "source": fund and "etf_holdings",
        "etf": fund,
        **overrides,
    }


def make_overrides(**ticker_lists: list[str | None]) -> list[dict]:
    return add_sequential_ids(
        "override_id",
        [
            dict(ticker=ticker, list_name=name)
            for name in ticker_lists
            for ticker in ticker_lists[name]
        ],
    )


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    indices = [
        index("PAGE", market="KR"),
        index("FUND", "F"),
        index("BROKEN_FUND", "F"),
        index("OTHER_FUND", "F"),
        index("NO_FUND", source="etf_holdings"),
        index("EMPTY_FUND", "F"),
        index("BROKEN_PAGE"),
        index("SILENT"),
        index("OFF", enabled=False),
        index("UNSET", enabled=None),
    ]
    payloads = [
        *(
            page("PAGE", "OLD=Alpha BBB= GONE=Gamma", -72),
            page("PAGE", None, -48),
            page("PAGE", "LOST"),
        ),
        *(
            page("PAGE", "BBB AAA=alpha aaa=Alpha TWIN=ALPHA"),
            holdings("PAGE", "F", "OLD", 24),
        ),
        *(
            holdings("FUND", "F", "AAA CCC", -48),
            page("FUND", "", -24),
            holdings("FUND", "F", "AAA CCC"),
        ),
        *(
            holdings("BROKEN_FUND", "F", "NO", -1),
            holdings("BROKEN_FUND", "F", None),
            page("BROKEN_FUND", "FFF", -2),
        ),
        *(holdings("OTHER_FUND", "G", "NO"), page("OTHER_FUND", "GGG")),
        *(holdings("NO_FUND", "F", "NO"), page("NO_FUND", "HHH")),
        *(holdings("EMPTY_FUND", "F", ""), page("EMPTY_FUND", "NO")),
        *(
            page("BROKEN_PAGE", "NO", -1),
            page("BROKEN_PAGE", None),
            page("OFF", "NO"),
            page("UNSET", "NO"),
        ),
    ]
    return write_input_folder(
        tmp_path_factory.mktemp("rosters"),
        raw_universe=[{"ticker": ticker} for ticker in ("AAA", "aaa", "ZZZ")],
        raw_daily_price=[
            bar(
                ticker,
                timestamp_at(24 * day).date(),
                None if (day, ticker) == (1, "AAA") else 10.0 + day * position % 4,
            )
            for position, ticker in enumerate(
                ["AAA", "old", "GONE", "ZZZ", "STRAY", "", None], start=1
            )
            for day in range(-6, 4)
        ],
        index_config=add_sequential_ids("index_id", indices),
        roster_payloads=add_sequential_ids("payload_id", payloads),
        ticker_overrides=make_overrides(
            include_extra=["zzz", "aaa", "d.d", " ZZZ", "EEE", "", None],
            exclude=["ccc", "EEE", None],
        ),
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def compute_expected_universe(folder: str) -> list[tuple]:
    return by_hand.roster(
        *(read_stored_rows(folder, table) for table in ROSTER_SOURCES)
    )


def test_source_fallback(spark, folder):
    payloads = read_stored_rows(folder, ROSTER_PAYLOADS)
    expected = []
    for config in read_stored_rows(folder, INDEX_CONFIG):
        if config["enabled"]:
            outcome, payload = by_hand.select_roster_source(config, payloads)
            details = payload and (
                payload["payload_id"],
                payload["source"],
                len(by_hand.members(payload)),
            )
            expected.append(
                (config["index_source"], outcome, *(details or (None, None, 0)))
            )
    assert_same_rows(collection.roster_source_fallback(spark, folder), expected)


def test_roster(spark, folder):
    assert_same_rows(
        collection.collect_universe(spark, folder), compute_expected_universe(folder)
    )


def test_cap_selects_distinct_tickers_in_roster_order(spark, sample_dir):
    first_index_by_ticker = {}
    for row in compute_expected_universe(sample_dir):
        first_index_by_ticker.setdefault(row[0], row[4])
    expected = [
        (position, *entry)
        for position, entry in enumerate(first_index_by_ticker.items(), start=1)
    ]
    assert_same_rows(collection.cap_symbols(spark, sample_dir), expected[:20])


def test_uncapped_roster_appends_extra_tickers_unless_excluded(spark, awkward_dir):
    selected_df = collection.cap_symbols(spark, awkward_dir, cap=0).select(
        "pick_no", "ticker"
    )
    assert_same_rows(
        selected_df, enumerate("BBB AAA TWIN FFF GGG HHH ZZZ D-D".split(), start=1)
    )


def test_roster_is_empty_with_only_extra_tickers(spark, tmp_path):
    folder = write_input_folder(
        tmp_path,
        index_config=add_sequential_ids("index_id", [index("IX")]),
        roster_payloads=add_sequential_ids("payload_id", [page("IX", None)]),
        ticker_overrides=make_overrides(include_extra=["AAA"]),
    )
    assert collection.collect_universe(spark, folder).isEmpty()


def test_merges_latest_roster_into_symbol_dimension(spark, sample_dir):
    existing = {
        row[0]: row[1:] for row in as_tuples(run_sql(sample_dir, statement("symbols")))
    }
    listings = defaultdict(list)
    for row in compute_expected_universe(sample_dir):
        listings[row[0]].append(row[1:4])
    incoming = {
        ticker: tuple(min(filter(None, values), default=None) for values in zip(*rows))
        for ticker, rows in listings.items()
    }
    expected = [
        (ticker, *incoming[ticker], None, True, "added")
        for ticker in incoming.keys() - existing.keys()
    ]
    expected += [
        (ticker, *existing[ticker], existing[ticker][1], False, "dropped")
        for ticker in existing.keys() - incoming.keys()
    ]
    expected += [
        (
            ticker,
            *incoming[ticker],
            existing[ticker][1],
            True,
            "unchanged" if existing[ticker] == incoming[ticker] else "changed",
        )
        for ticker in existing.keys() & incoming.keys()
    ]
    assert_same_rows(increments.merge_dim_symbol(spark, sample_dir), expected)


def test_membership_history(spark, folder):
    expected = by_hand.compute_membership_periods(
        read_stored_rows(folder, ROSTER_PAYLOADS)
    )
    assert_same_rows(membership.index_membership_history(spark, folder), expected)


def test_turnover(spark, folder):
    expected = []
    for index_name, history in by_hand.snapshots(
        read_stored_rows(folder, ROSTER_PAYLOADS)
    ).items():
        previous = set()
        for day, members in history:
            current = {member[0] for member in members}
            expected.append(
                (
                    index_name,
                    day,
                    len(current),
                    len(current - previous),
                    len(previous - current),
                )
            )
            previous = current
    assert_same_rows(membership.index_turnover(spark, folder), expected)


def test_ticker_changes(spark, folder):
    def get_unmatched_members(members, other_members):
        other_tickers = {member[0] for member in other_members}
        return [
            (ticker, (name or "").strip().lower())
            for ticker, name, *_ in members
            if ticker not in other_tickers
        ]

    ticker_changes = defaultdict(list)
    for index_name, history in by_hand.snapshots(
        read_stored_rows(folder, ROSTER_PAYLOADS)
    ).items():
        for (_, previous), (day, current) in pairwise(history):
            for old_ticker, old_name in get_unmatched_members(previous, current):
                for new_ticker, new_name in get_unmatched_members(current, previous):
                    if old_name and old_name == new_name:
                        ticker_changes[old_ticker, new_ticker].append((day, index_name))
    expected = [
        (*pair, min(events)[0], len({event[1] for event in events}))
        for pair, events in ticker_changes.items()
    ]
    assert_same_rows(membership.ticker_changes(spark, folder), expected)


def test_placeholder_name_cross_joins_removed_and_added_tickers(spark, tmp_path):
    bodies = [
        "\n".join(["Ticker,Name", *(f"{prefix}{number},n/a" for number in range(150))])
        for prefix in "AB"
    ]
    payloads = [
        dict(
            payload_id=day,
            index_source="IX",
            layout="plain_csv",
            body=body,
            collected_at=timestamp_at(24 * day),
        )
        for day, body in enumerate(bodies)
    ]
    expected = [
        (f"A{old}", f"B{new}", timestamp_at(24).date(), 1)
        for old in range(150)
        for new in range(150)
    ]
    assert_same_rows(
        membership.ticker_changes(
            spark, write_input_folder(tmp_path, roster_payloads=payloads)
        ),
        expected,
    )


def test_survivorship_bias(spark, folder):
    return_expr = "price / nullif(lag(price) OVER (PARTITION BY ticker ORDER BY full_date), 0) - 1"
    returns = run_sql(
        folder,
        f"SELECT ticker, full_date, {return_expr} FROM ({statement('newest_bars')})",
    )
    current_tickers = set(run_sql(folder, statement("symbols"))["ticker"].to_pylist())
    membership_periods = defaultdict(set)
    for _, ticker, start, end, _ in by_hand.compute_membership_periods(
        read_stored_rows(folder, ROSTER_PAYLOADS)
    ):
        membership_periods[ticker].add((start, end))

    portfolios_by_day = defaultdict(lambda: ({}, {}))
    for ticker, day, daily_return in as_tuples(returns):
        was_member = any(
            start <= day and (end is None or day < end)
            for start, end in membership_periods[ticker]
        )
        for portfolio, is_included in zip(
            portfolios_by_day[day], (ticker in current_tickers, was_member)
        ):
            if is_included and daily_return is not None:
                portfolio[ticker] = daily_return
    portfolios_by_year = defaultdict(list)
    for day, portfolios in portfolios_by_day.items():
        if all(portfolios):
            portfolios_by_year[day.year].append(portfolios)
    expected = []
    for year, daily_portfolios in portfolios_by_year.items():
        ticker_counts = [
            len(set().union(*history)) for history in zip(*daily_portfolios)
        ]
        annualized_returns = [
            252 * fmean(fmean(portfolio.values()) for portfolio in history)
            for history in zip(*daily_portfolios)
        ]
        expected.append(
            (
                year,
                len(daily_portfolios),
                *ticker_counts,
                *annualized_returns,
                annualized_returns[0] - annualized_returns[1],
            )
        )
    assert_same_rows(
        membership.survivorship_bias(spark, folder), expected, absolute=1e-12
    )
