"""Streaming tests for out-of-order data and for failures between writing a batch and checkpointing it."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill import schemas
from quotemill.cli import main
from quotemill.jobs.increments import STORED_RISK, read_enriched_bars
from quotemill.operators.dimensions import build_symbol_dimension
from quotemill.plans.sql import statement
from quotemill.plans.streams import stream_payload_ingest
from quotemill.schemas import (
    DATA_QUALITY_LOG,
    EXECUTION_LOG,
    PRICE_PAYLOADS,
    RAW_DAILY_PRICE,
)
from quotemill.settings import DEFAULT_DATE_RANGE, TODAY_VARIABLE, utc_now
from quotemill.streaming import alerts, ingest, prices, quality
from quotemill.streaming.runner import read_landing_stream
from tests import by_hand
from tests.building import (
    make_arrow_table,
    timestamp_at,
    bar,
    make_dataframe,
    write_input_folder,
    read_stored_rows,
    weekdays,
)
from tests.comparing import assert_same_rows, run_sql

UNIVERSE_ROWS = [{"ticker": ticker} for ticker in ("AAA", "BBB", "CCC")]
DAYS = weekdays(5, date(2023, 11, 27))
# The second batch has a stale version, a corrected peak price, a timestamp tie, a duplicate and a bar that is years late.
MICRO_BATCHES = (
    [
        bar("AAA", day, close, hours=5)
        for day, close in zip(DAYS, (10.0, 99.0, 12.0, 11.0, 13.0))
    ]
    + [
        bar("BBB", DAYS[0], -1.0),
        bar("CCC", DAYS[1], 3.0),
        bar(None, None, None),
        bar("OFF", DAYS[0], 1.0),
    ],
    [
        bar("AAA", DAYS[4], 77.0, hours=1),
        bar(" aaa", DAYS[1], 9.9, hours=30),
        bar("AAA", DAYS[3], 11.5, hours=5),
    ]
    + [
        bar(None, None, None),
        bar("AAA", date(2020, 3, 2), 20.0, hours=-9000),
        bar("BBB", DAYS[2], None),
    ],
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes rows to a new landing file and returns the table's streaming DataFrame."""

    def land_rows(table, rows):
        folder = Path(tmp_path / "landing" / table.name)
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), folder / f"{uuid.uuid4().hex}.parquet"
        )
        return read_landing_stream(spark, str(folder), table, max_batch_bytes=2**20)

    return land_rows


@pytest.fixture
def run_with_a_stop(warehouse, land, monkeypatch):
    """Return a function that runs a streaming query over two batches with an injected failure.

    The second batch fails right after committing to the ``stop_after`` table, and the query is then restarted.
    """

    def run(table, batches, start_query, stop_after):
        def commit_then_fail(target_table, *args, commit=warehouse._commit):
            commit(target_table, *args)
            if target_table is stop_after:
                raise OSError("power cut")

        start_query(land(table, batches[0])).awaitTermination()
        stream_df = land(table, batches[1])
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patched.setattr(warehouse, "_commit", commit_then_fail)
            start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()

    return run


@pytest.fixture
def expected(spark, warehouse, tmp_path):
    """Seed the symbol dimension and return a function that runs a named SQL statement over both batches combined."""
    warehouse.replace(
        schemas.DIM_SYMBOL,
        build_symbol_dimension(
            make_dataframe(spark, schemas.RAW_UNIVERSE, UNIVERSE_ROWS)
        ),
    )
    folder = write_input_folder(
        tmp_path / "at_once",
        raw_universe=UNIVERSE_ROWS,
        raw_daily_price=MICRO_BATCHES[0] + MICRO_BATCHES[1],
    )
    return lambda name: run_sql(folder, statement(name))


def test_price_fact_and_risk_reflect_corrections(warehouse, run_with_a_stop, expected):
    def start_query(stream_df):
        return prices.start_risk_refresh(stream_df, warehouse, DEFAULT_DATE_RANGE)

    run_with_a_stop(
        RAW_DAILY_PRICE, MICRO_BATCHES, start_query, stop_after=schemas.FACT_DAILY_PRICE
    )
    expected_fact = expected("stream_price_upsert")
    assert_same_rows(
        read_enriched_bars(warehouse).select(expected_fact.column_names), expected_fact
    )
    assert_same_rows(warehouse.read(STORED_RISK), expected("stream_risk_refresh"))


def test_upsert_handles_reversed_micro_batches_in_one_run(
    spark, warehouse, land, expected, tmp_path
):
    for batch in reversed(MICRO_BATCHES):
        land(RAW_DAILY_PRICE, batch)
    path_args = ["--warehouse", warehouse.root, "--landing", str(tmp_path / "landing")]
    assert main(["stream", "upsert", *path_args, "--batch-bytes", "1"], spark) == 0
    expected_fact = expected("stream_price_upsert")
    assert_same_rows(
        read_enriched_bars(warehouse).select(expected_fact.column_names), expected_fact
    )
    assert warehouse.version(schemas.FACT_DAILY_PRICE).number == 2


def test_price_stream_requires_symbol_dimension(warehouse, land):
    with pytest.raises(ValueError, match="symbol dimension"):
        prices.start_price_upsert(
            land(RAW_DAILY_PRICE, MICRO_BATCHES[0]), warehouse, DEFAULT_DATE_RANGE
        )


def test_latest_quotes_reflect_corrections(warehouse, run_with_a_stop, expected):
    def start_query(stream_df):
        return prices.start_latest_quotes(stream_df, warehouse, DEFAULT_DATE_RANGE)

    run_with_a_stop(
        RAW_DAILY_PRICE, MICRO_BATCHES, start_query, stop_after=prices.LATEST_QUOTE
    )
    assert_same_rows(
        warehouse.read(prices.LATEST_QUOTE).drop("bars"),
        expected("stream_latest_quote"),
    )


def test_stream_accepts_bars_up_to_batch_processing_date(
    spark, warehouse, land, expected, tmp_path, monkeypatch
):
    command = [
        "stream",
        "quotes",
        "--warehouse",
        warehouse.root,
        "--landing",
        str(tmp_path / "landing"),
    ]
    for today in (date(2030, 1, 2), date(2030, 1, 3)):
        monkeypatch.setenv(TODAY_VARIABLE, today.isoformat())
        land(
            RAW_DAILY_PRICE,
            [bar("AAA", today, 1.0), bar("AAA", date(2099, 12, 31), 2.0)],
        )
        assert main(command, spark) == 0
        assert_same_rows(
            warehouse.read(prices.LATEST_QUOTE).select("last_date"), [(today,)]
        )


def test_default_date_range_ends_today(monkeypatch):
    monkeypatch.delenv(TODAY_VARIABLE, raising=False)
    assert utc_now().date() <= DEFAULT_DATE_RANGE.end <= utc_now().date()


@pytest.mark.parametrize(
    "stop_after",
    [quality.QUALITY_WINDOWS, quality.SEEN_BARS],
    ids=lambda table: table.name,
)
def test_quality_windows_count_each_row_once(
    warehouse, run_with_a_stop, expected, stop_after
):
    run_with_a_stop(
        RAW_DAILY_PRICE,
        MICRO_BATCHES,
        lambda stream_df: quality.start_quality_windows(stream_df, warehouse),
        stop_after,
    )
    assert_same_rows(
        warehouse.read(quality.QUALITY_WINDOWS), expected("stream_quality_windows")
    )


def test_each_payload_is_ingested_exactly_once(warehouse, run_with_a_stop):
    bar_csv = (
        "Date,Open,High,Low,Close,Volume\n2023-01-03,1,1,1,1,1\n2023-01-04,1,1,1,n/a,1"
    )
    responses = [
        *[("bar_csv", bar_csv)] * 2,
        ("quote_json", '{"Time Series (Daily)": {}}'),
        ("tape_text", "AAA|1"),
    ]
    payloads = [
        dict(payload_id=payload_id, source=source, body=body)
        for payload_id, (source, body) in enumerate(responses)
    ]

    def start_query(stream_df):
        return ingest.start_payload_ingest(stream_df, warehouse)

    run_with_a_stop(
        PRICE_PAYLOADS,
        [payloads[:1], payloads[1:]],
        start_query,
        stop_after=RAW_DAILY_PRICE,
    )
    assert_same_rows(
        ingest.build_ingest_ledger(warehouse).drop("symbol"),
        [
            *(
                (
                    payload_id,
                    "bar_csv",
                    "parsed",
                    2,
                    1,
                    date(2023, 1, 3),
                    date(2023, 1, 4),
                )
                for payload_id in (0, 1)
            ),
            (2, "quote_json", "parsed", 0, 0, None, None),
            (3, "tape_text", "rejected", 0, 0, None, None),
        ],
    )


def test_backfill_records_every_sample_payload(spark, sample_dir):
    expected = []
    for payload in read_stored_rows(sample_dir, PRICE_PAYLOADS):
        parsed_bars = by_hand.bars(payload)
        days = [row[0] for row in parsed_bars or [] if row[0]]
        closes = [row[4] for row in parsed_bars or []]
        stats = (
            len(closes),
            closes.count(None),
            min(days, default=None),
            max(days, default=None),
        )
        status = "rejected" if parsed_bars is None else "parsed"
        expected.append(
            (
                payload["payload_id"],
                payload["symbol"],
                payload["source"],
                status,
                *stats,
            )
        )
    assert_same_rows(stream_payload_ingest(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "stop_after",
    [alerts.RUN_ALERTS, alerts.TROUBLED_ROWS],
    ids=lambda table: table.name,
)
def test_alert_join_emits_each_match_once_regardless_of_arrival_order(
    warehouse, land, run_with_a_stop, stop_after
):
    def make_stage(log_id, execution_id, hours, status="failure"):
        return dict(
            log_id=log_id,
            execution_id=execution_id,
            status=status,
            started_at=timestamp_at(hours),
        )

    def make_check(check_id, execution_id, hours, result="warn"):
        return dict(
            check_id=check_id,
            execution_id=execution_id,
            result=result,
            checked_at=timestamp_at(hours),
        )

    early_stages = [
        make_stage("a", "A", 0),
        make_stage("fine", "A", 0, "success"),
        make_stage("z", "Z", 9000),
    ]
    early_checks = [
        make_check("b0", "B", 0),
        make_check("y", "Y", 9000),
        make_check("passed", "A", 1, "pass"),
    ]
    late_stages = [
        make_stage("b", "B", 0, "warning"),
        make_stage("b again", "B", 0, "warning"),
    ]
    late_checks = [
        make_check("a6", "A", 6),
        make_check("too late", "A", 6.01),
        make_check("too early", "A", -0.01),
    ]
    check_batches = iter([early_checks, late_checks, []])

    def start_query(stages_df):
        return alerts.start_run_alerts(
            stages_df, land(DATA_QUALITY_LOG, next(check_batches)), warehouse
        )

    run_with_a_stop(EXECUTION_LOG, [early_stages, late_stages], start_query, stop_after)
    alerts_df = warehouse.read(alerts.RUN_ALERTS).select("log_id", "check_id")
    assert_same_rows(alerts_df, [("a", "a6"), ("b", "b0"), ("b again", "b0")])
    assert not list(Path(warehouse.root).glob("_streams/*/state"))
