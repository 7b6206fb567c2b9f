"""Tests for warehouse storage: table creation, loads, appends, merges and staged files."""

from __future__ import annotations

import math
import re
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct, lit, raise_error

from quotemill import schemas
from quotemill.cli import main
from quotemill.jobs import increments
from quotemill.jobs.loading import (
    create_tables,
    load_staged_prices,
    load_table,
    stage_prices,
    prepare_for_load,
)
from quotemill.jobs.run_log import RunLog, append_check_results, append_stage_records
from quotemill.operators.dimensions import build_symbol_dimension
from quotemill.plans.sql import statement
from quotemill.schemas import (
    DIM_SYMBOL,
    FACT_DAILY_PRICE,
    RAW_DAILY_PRICE,
    RAW_UNIVERSE,
)
from quotemill.session import (
    run_concurrently,
    get_shared_folder,
    create_small_dataframe,
)
from quotemill.settings import DEFAULT_DATE_RANGE, utc_now
from quotemill.sources.warehouse import Batch, Warehouse
from tests.building import (
    timestamp_at,
    bar,
    make_dataframe,
    write_input_folder,
    weekdays,
)
from tests.comparing import as_tuples, assert_same_rows, run_sql


def roster(spark, *tickers: str):
    return make_dataframe(
        spark, RAW_UNIVERSE, [{"ticker": ticker} for ticker in tickers]
    )


def get_stored_tickers(warehouse) -> list[str]:
    return sorted(row.ticker for row in warehouse.read(RAW_UNIVERSE).collect())


def merge(warehouse, *rows: dict):
    raw_df = make_dataframe(warehouse.spark, RAW_DAILY_PRICE, rows)
    return increments.merge_bars(
        warehouse, increments.prepare_new_bars(warehouse, raw_df, DEFAULT_DATE_RANGE)
    )


@pytest.fixture
def with_symbols(spark, warehouse) -> Warehouse:
    warehouse.replace(DIM_SYMBOL, build_symbol_dimension(roster(spark, "AAA", "BBB")))
    return warehouse


def test_scratch_warehouse_uses_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Warehouse.scratch(spark).root


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_create_tables_applies_schemas_and_preserves_existing_tables(spark, warehouse):
    warehouse.append(RAW_UNIVERSE, roster(spark, "AAA"))
    create_tables(warehouse)
    create_tables(warehouse)
    assert len(schemas.WAREHOUSE_TABLES) == 10
    for table in schemas.WAREHOUSE_TABLES:
        assert warehouse.version(table).number == 1
        assert warehouse.read(table).dtypes == list(table.stored_columns.items())
    assert get_stored_tickers(warehouse) == ["AAA"]


def test_load_overwrites_table_while_existing_readers_keep_their_snapshot(
    spark, warehouse
):
    load_table(warehouse, RAW_UNIVERSE, roster(spark, "OLD"))
    snapshot_df = warehouse.read(RAW_UNIVERSE)
    result = load_table(warehouse, RAW_UNIVERSE, roster(spark, " new", " new"))
    assert (result.status, result.rows) == ("success", 2)
    assert get_stored_tickers(Warehouse(spark, warehouse.root)) == [" new", " new"]
    assert snapshot_df.first().ticker == "OLD"
    assert len(warehouse.unused_folders(RAW_UNIVERSE)) == 1


def test_empty_input_and_failed_write_preserve_stored_rows(spark, warehouse):
    load_table(warehouse, RAW_UNIVERSE, roster(spark, "OLD"))
    empty_join_df = roster(spark, "NEW").join(
        roster(spark, "NEW").distinct(), "ticker", "left_anti"
    )
    for df in (None, roster(spark), empty_join_df):
        assert load_table(warehouse, RAW_UNIVERSE, df).status == "skipped"
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, 'NEW', raise_error('disk full')) AS ticker"
    )
    result = load_table(warehouse, RAW_UNIVERSE, failing_df)
    assert (result.status, result.rows) == (
        "failure",
        0,
    ) and "disk full" in result.error
    assert get_stored_tickers(warehouse) == ["OLD"]


def test_load_warns_on_row_count_mismatch(spark, warehouse, monkeypatch):
    read_folders = warehouse.read_folders
    monkeypatch.setattr(
        warehouse,
        "read_folders",
        lambda *args: read_folders(*args).filter("ticker = 'AAA'"),
    )
    result = load_table(warehouse, RAW_UNIVERSE, roster(spark, "AAA", "BBB"))
    assert (result.status, result.rows) == ("warning", 1)


def test_prepare_for_load_casts_dates_and_adds_collected_at_only_if_missing(spark):
    df = create_small_dataframe(
        spark,
        [("2026-01-02", "soon", "2026-01-02")],
        "date string, ex_date string, update string",
    )
    prepared_df = prepare_for_load(df, timestamp_at(1))
    assert as_tuples(prepare_for_load(prepared_df, timestamp_at(2))) == [
        (date(2026, 1, 2), None, "2026-01-02", timestamp_at(1))
    ]


def test_batch_append_is_idempotent(spark, warehouse):
    for ticker, batch in [
        ("A", Batch("s", 0)),
        ("B", Batch("s", 1)),
        ("AGAIN", Batch("s", 1)),
        ("C", Batch("t", 0)),
    ]:
        warehouse.append(RAW_UNIVERSE, roster(spark, ticker), batch)
    warehouse.compact(RAW_UNIVERSE)
    warehouse.append(RAW_UNIVERSE, roster(spark, "AGAIN"), Batch("t", 0))
    assert (
        get_stored_tickers(warehouse) == ["A", "B", "C"]
        and len(warehouse.version(RAW_UNIVERSE).folders) == 1
    )


def test_concurrent_appends_all_commit(spark, warehouse):
    run_concurrently(
        spark,
        [
            partial(warehouse.append, RAW_UNIVERSE, roster(spark, ticker))
            for ticker in "ABCDEF"
        ],
    )
    assert get_stored_tickers(warehouse) == list("ABCDEF")


def test_append_retries_on_commit_conflict(spark, warehouse, monkeypatch):
    def commit_after_concurrent_append(*args, commit=warehouse._commit):
        monkeypatch.undo()
        Warehouse(spark, warehouse.root).append(RAW_UNIVERSE, roster(spark, "FIRST"))
        commit(*args)

    monkeypatch.setattr(warehouse, "_commit", commit_after_concurrent_append)
    warehouse.append(RAW_UNIVERSE, roster(spark, "SECOND"))
    assert get_stored_tickers(warehouse) == ["FIRST", "SECOND"]


def test_merge_raises_instead_of_overwriting_concurrent_write(spark, warehouse):
    def merge_with_concurrent_append(stored_df, incoming_df):
        Warehouse(spark, warehouse.root).append(RAW_UNIVERSE, roster(spark, "OTHER"))
        return incoming_df

    with pytest.raises(FileExistsError):
        warehouse.merge(
            RAW_UNIVERSE, roster(spark, "LATE"), merge_with_concurrent_append
        )
    assert get_stored_tickers(warehouse) == ["OTHER"]


def test_audit_logs_assign_unique_ids_and_defaults_and_skip_empty_input(
    spark, warehouse
):
    start_time = utc_now()
    records_df = create_small_dataframe(spark, [("run-1",)] * 2, "execution_id string")
    for df in (records_df, records_df, records_df.limit(0)):
        append_stage_records(warehouse, df)
    append_check_results(warehouse, records_df)
    stages, checks = (
        warehouse.read(log).toArrow().to_pydict() for log in schemas.AUDIT_LOGS
    )
    assert len({*stages["log_id"], *checks["check_id"]}) == 6
    assert stages["record_count"] == [0] * 4 and min(stages["started_at"]) >= start_time
    assert len(set(checks["checked_at"])) == 1
    assert warehouse.version(
        schemas.EXECUTION_LOG
    ).number == 2 and not warehouse.unused_folders(schemas.EXECUTION_LOG)


def test_interrupted_run_is_still_logged(warehouse):
    with pytest.raises(KeyboardInterrupt), RunLog(warehouse) as log:
        with log.stage("collect", "first"):
            raise OSError("unreachable")
        with log.stage("load", "second"):
            raise KeyboardInterrupt
    assert re.fullmatch("run-[0-9a-f]{8}", log.execution_id)
    assert_same_rows(
        warehouse.read(schemas.EXECUTION_LOG).select(
            "target", "status", "error_message"
        ),
        [
            ("first", "failure", "unreachable"),
            ("second", "failure", "KeyboardInterrupt"),
        ],
    )


def test_staged_prices_round_trip(spark, warehouse, tmp_path):
    symbols = [None, "", " ", " a\t", "007", '"', '""', 'a,"b"', "\\N", "\\", "%0A"]
    symbols += ["a\r\nb\r", "#x", "\0", "null", "구\xa0"]
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        None,
        math.nan,
        -math.inf,
        1e21,
    ]
    rows = [
        bar(symbol, date(1970, 1, 1), close, volume=2**63 - 1)
        for symbol in symbols
        for close in numbers
    ]
    rows += [bar(None, None, None, source="")] * 2
    stage_prices(make_dataframe(spark, RAW_DAILY_PRICE, rows), str(tmp_path / "parked"))
    assert load_staged_prices(warehouse, str(tmp_path / "parked")).status == "success"

    stored_df = warehouse.read(RAW_DAILY_PRICE).drop("payload_id")
    cleaned_rows = [
        (
            row
            if row["close"] is None or math.isfinite(row["close"])
            else row | {"close": None}
        )
        for row in rows
    ]
    expected_df = make_dataframe(spark, RAW_DAILY_PRICE, cleaned_rows).drop(
        "collected_at"
    )
    assert sorted(map(repr, as_tuples(stored_df.drop("collected_at")))) == sorted(
        map(repr, as_tuples(expected_df))
    )
    assert stored_df.agg(count_distinct("collected_at")).first()[0] == 1


def test_invalid_staged_values_become_null(warehouse, tmp_path):
    header = "symbol,date,open,high,low,close,adj_close,volume,source"
    Path(tmp_path / "bars.csv").write_text(
        f"{header}\nAAA,2023-02-30,n/a,2,,1.5,Infinity,many,manual\n"
    )
    load_staged_prices(warehouse, str(tmp_path / "bars.csv"))
    stored_df = warehouse.read(RAW_DAILY_PRICE).select(header.split(","))
    assert as_tuples(stored_df) == [
        ("AAA", None, None, 2.0, None, 1.5, None, None, "manual")
    ]


def test_merge_writes_only_changed_rows_and_is_idempotent(with_symbols):
    old, (stale, newer, tied, same, added) = date(2020, 1, 2), weekdays(
        5, date(2023, 5, 1)
    )
    merge(
        with_symbols, *(bar("AAA", day, 5.0) for day in (old, stale, newer, tied, same))
    )
    version_before = with_symbols.version(FACT_DAILY_PRICE)
    increment = [
        bar("AAA", stale, 9.0, -1),
        bar("aaa", newer, None, 1),
        bar("AAA", tied, 6.0),
        bar("AAA", same, 5.0),
    ]
    increment.append(bar("BBB", added, 1.0, -9))
    closes = {old: 5.0, stale: 5.0, newer: None, tied: 6.0, same: 5.0, added: 1.0}

    for changes in ({newer: "updated", tied: "updated", added: "inserted"}, {}):
        result_df = increments.read_bar_changes(
            with_symbols, merge(with_symbols, *increment)
        )
        expected = [
            (day, close, changes.get(day, "kept")) for day, close in closes.items()
        ]
        assert_same_rows(
            result_df.select("full_date", "close_price", "change"), expected
        )
    version_after = with_symbols.version(FACT_DAILY_PRICE)
    assert (
        version_after.folders == version_before.folders
        and not with_symbols.unused_folders(FACT_DAILY_PRICE)
    )
    assert [
        with_symbols.read_folders(FACT_DAILY_PRICE, [patch]).count()
        for patch in version_after.patches
    ] == [3, 0]


def test_merging_full_ticker_history_does_not_rewrite_other_rows(spark, warehouse):
    tickers = [f"T{number}" for number in range(30)]
    days = weekdays(1_000)[::10]
    warehouse.replace(DIM_SYMBOL, build_symbol_dimension(roster(spark, *tickers)))
    merge(warehouse, *(bar(ticker, day, 1.0) for day in days for ticker in tickers))
    folder = Path(warehouse.root, FACT_DAILY_PRICE.name)
    old_files = set(folder.rglob("*.parquet"))
    merge(warehouse, *(bar("T7", day, 2.0, hours=1) for day in days))

    written_tables = [
        pq.ParquetFile(path).read()
        for path in set(folder.rglob("*.parquet")) - old_files
    ]
    assert [
        close for table in written_tables for close in table["close_price"].to_pylist()
    ] == [2.0] * len(days)
    for path in folder.rglob("*.parquet"):
        keys = as_tuples(pq.ParquetFile(path).read(list(FACT_DAILY_PRICE.key)))
        assert keys == sorted(keys)

    expected = [
        (ticker, day, 2.0 if ticker == "T7" else 1.0)
        for ticker in tickers
        for day in days
    ]
    for _ in range(2):
        assert_same_rows(
            increments.read_enriched_bars(warehouse).select(
                "ticker", "full_date", "close_price"
            ),
            expected,
        )
        assert main(["compact", "--warehouse", warehouse.root], spark) == 0
        assert not warehouse.version(FACT_DAILY_PRICE).patches


def test_upsert_compacts_patches_to_stay_within_limit(spark, warehouse, monkeypatch):
    monkeypatch.setattr("quotemill.sources.warehouse.MOST_PATCHES", 2)
    for step, tickers in enumerate(["ABCD", "AB", "BC", "CE", "E"]):
        updates_df = create_small_dataframe(
            spark,
            [(ticker, step) for ticker in tickers],
            "ticker string, trading_days long",
        )
        warehouse.upsert(increments.STORED_RISK, updates_df)
        assert len(warehouse.version(increments.STORED_RISK).patches) <= 2
    stored_df = warehouse.read(increments.STORED_RISK).select("ticker", "trading_days")
    assert_same_rows(stored_df, [("A", 1), ("B", 2), ("C", 3), ("D", 0), ("E", 4)])


def test_failed_or_conflicting_upsert_leaves_table_unchanged(with_symbols):
    stale_version = with_symbols.version(FACT_DAILY_PRICE)
    merge(with_symbols, bar("AAA", date(2020, 1, 2), 5.0))
    updates_df = with_symbols.read(FACT_DAILY_PRICE).withColumn("close_price", lit(6.0))
    with pytest.raises(Exception, match="disk full"):
        with_symbols.upsert(
            FACT_DAILY_PRICE, updates_df.withColumn("volume", raise_error("disk full"))
        )
    with pytest.raises(FileExistsError):
        with_symbols.upsert(FACT_DAILY_PRICE, updates_df, stale_version)
    assert with_symbols.read(FACT_DAILY_PRICE).first().close_price == 5.0


def test_late_arriving_first_bar_updates_returns_in_later_years(spark, with_symbols):
    early = date(2020, 1, 2)
    middle = date(2021, 6, 1)
    late = date(2023, 1, 3)
    initial_rows = [
        bar("AAA", middle, 10.0),
        bar("AAA", late, 20.0),
        bar("BBB", late, 1.0),
    ]
    for rows in (initial_rows, [bar("AAA", early, 5.0)], []):
        increments.update_performance(
            with_symbols,
            make_dataframe(spark, RAW_DAILY_PRICE, rows),
            DEFAULT_DATE_RANGE,
        )
    stored_df = with_symbols.read(increments.STORED_PERFORMANCE)
    assert_same_rows(
        stored_df.select("ticker", "full_date", "daily_return", "cumulative_return"),
        [
            ("AAA", early, None, 0.0),
            ("AAA", middle, 1.0, 1.0),
            ("AAA", late, 1.0, 3.0),
            ("BBB", late, None, 0.0),
        ],
    )


def test_out_of_order_increments_match_full_refresh(spark, with_symbols, tmp_path):
    days = weekdays(150)
    initial_rows = [
        bar(ticker, day, 10.0 + index % 17)
        for ticker in ("AAA", "BBB")
        for index, day in enumerate(days[:100])
    ]
    post_halt_bar = bar("BBB", days[149], 3.0)
    corrections = [bar("AAA", days[60], None, 1), bar("BBB", days[0], None, 1)]
    batches = [
        initial_rows,
        [bar("AAA", days[100], 7.0), post_halt_bar],
        corrections,
        [bar("BBB", days[80], 2.0, 2)],
    ]
    for rows in batches:
        increments.update_performance(
            with_symbols,
            make_dataframe(spark, RAW_DAILY_PRICE, rows),
            DEFAULT_DATE_RANGE,
        )
    universe_rows = [{"ticker": "AAA"}, {"ticker": "BBB"}]
    full_input_folder = write_input_folder(
        tmp_path / "at_once",
        raw_daily_price=sum(batches, []),
        raw_universe=universe_rows,
    )
    stored_df = with_symbols.read(increments.STORED_PERFORMANCE).drop("first_price")
    assert_same_rows(
        stored_df,
        run_sql(full_input_folder, statement("refresh_performance_increment")),
    )


def test_merge_symbols_soft_deletes_dropped_tickers_and_ignores_empty_roster(
    spark, with_symbols
):
    def merge_and_get_statuses(*tickers):
        increments.merge_symbols(with_symbols, roster(spark, *tickers))
        return {
            row.ticker: (row.is_active, row.change)
            for row in with_symbols.read(DIM_SYMBOL).collect()
        }

    assert merge_and_get_statuses("aaa", "CCC") == {
        "AAA": (True, "unchanged"),
        "BBB": (False, "dropped"),
        "CCC": (True, "added"),
    }
    assert merge_and_get_statuses() == {
        "AAA": (True, "unchanged"),
        "BBB": (False, "dropped"),
        "CCC": (True, "unchanged"),
    }
