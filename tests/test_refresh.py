"""End-to-end tests for the daily refresh and the CLI."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

import pytest

from quotemill import schemas
from quotemill.cli import main
from quotemill.jobs.collection import Landed
from quotemill.jobs.increments import merge_bars, prepare_new_bars
from quotemill.jobs.refresh import refresh, refresh_incrementally
from quotemill.operators.facts import listed_bars, listed_observations
from quotemill.plans import operations, star
from quotemill.plans.market_data import MarketData
from quotemill.plans.sql import statement
from quotemill.settings import DateRange, RunSettings
from quotemill.sources.inputs import InputFolder
from quotemill.sources.warehouse import Warehouse
from tests.building import (
    SAMPLE_DAY,
    bar,
    write_collected_folder,
    make_dataframe,
    write_input_folder,
    read_stored_rows,
)
from tests.comparing import as_tuples, assert_same_rows, run_sql

SETTINGS = RunSettings(run_day=SAMPLE_DAY)


def responses(
    folder, first_payload_id: int, closes: dict[str, dict[int, float]]
) -> str:
    """Write an input folder for a single index from closing prices keyed by ticker and day of January 2023."""

    def build_bar_csv(closes_by_day):
        lines = (
            f"2023-01-{day:02d},1,1,1,{close},1" for day, close in closes_by_day.items()
        )
        return "\n".join(["Date,Open,High,Low,Close,Volume", *lines])

    holdings = "\n".join(["Ticker", *closes])
    rates = json.dumps({"observations": [{"date": "2023-01-02", "value": "4.25"}]})
    return write_input_folder(
        folder,
        raw_universe=[{"ticker": ticker} for ticker in closes],
        index_config=[
            dict(
                index_id=1,
                index_source="IX",
                enabled=True,
                source="etf_holdings",
                etf="F",
            )
        ],
        roster_payloads=[
            dict(
                payload_id=first_payload_id,
                index_source="IX",
                layout="plain_csv",
                source="F",
                body=holdings,
            )
        ],
        price_payloads=[
            dict(
                payload_id=payload_id,
                symbol=ticker,
                source="bar_csv",
                body=build_bar_csv(closes[ticker]),
            )
            for payload_id, ticker in enumerate(closes, start=first_payload_id)
        ],
        indicator_catalog=[dict(entry_id=1, code="RATE", name="Rate")],
        indicator_payloads=[
            dict(payload_id=first_payload_id, indicator_code="rate", body=rates)
        ],
    )


@pytest.fixture
def first_day(tmp_path) -> str:
    return responses(
        tmp_path / "first",
        10,
        {"BBB": {3: 20, 4: 10}, "AAA": {3: 10, 4: 11}, "BROKEN": {}},
    )


@pytest.fixture
def second_day(tmp_path) -> str:
    return responses(tmp_path / "second", 20, {"AAA": {4: 12, 5: 15}})


def landed(spark, folder) -> Landed:
    return Landed.from_folder(InputFolder(spark, folder))


def get_published_prices(spark) -> list[tuple]:
    return sorted(
        as_tuples(
            spark.sql(
                "SELECT ticker, day(full_date), adj_close_used FROM mart_performance"
            )
        )
    )


def get_star_schema_row_counts(folder) -> dict[str, int]:
    return {
        name: row_count
        for name, _, row_count in as_tuples(
            run_sql(folder, statement("build_star_schema"))
        )
    }


def test_full_refresh_logs_every_stage(spark, sample_dir, tmp_path):
    collected_dir = write_collected_folder(tmp_path, sample_dir)
    row_counts = get_star_schema_row_counts(collected_dir)
    expected = [
        (
            "transform",
            "star_schema",
            "success",
            row_counts["fact_daily_price"] + row_counts["fact_economic_indicator"],
        )
    ]
    for table, stage, check_count in zip(
        schemas.RAW_TABLES, ("universe", "collect", "collect"), (2, 6, 4)
    ):
        row_count = len(read_stored_rows(collected_dir, table))
        stage_counts = {stage: row_count, "validate": check_count, "load": row_count}
        expected += [
            (name, table.name, "success", count) for name, count in stage_counts.items()
        ]
    assert_same_rows(operations.full_refresh_run(spark, sample_dir), expected)


def test_refresh_without_roster_sources_reuses_stored_roster_and_bars(
    spark, sample_dir, tmp_path
):
    expected_dir = write_collected_folder(
        tmp_path, sample_dir, kept=schemas.RAW_TABLES[:2]
    )
    expected = [
        (name, "rebuilt", row_count)
        for name, row_count in get_star_schema_row_counts(expected_dir).items()
    ]
    for table, outcome in zip(schemas.RAW_TABLES, ("kept", "kept", "replaced")):
        expected.append(
            (table.name, outcome, len(read_stored_rows(expected_dir, table)))
        )
    assert_same_rows(operations.refresh_with_cached_roster(spark, sample_dir), expected)


def assert_facts_match_full_rebuild(warehouse) -> None:
    """Assert that each fact table has the same rows as a rebuild from the stored raw tables and dimensions."""
    start_date, end_date = (
        warehouse.read(schemas.DIM_DATE)
        .selectExpr("min(full_date)", "max(full_date)")
        .first()
    )
    fact_specs = zip(
        schemas.FACTS,
        (listed_bars, listed_observations),
        schemas.RAW_TABLES[1:],
        schemas.DIMENSIONS[1:],
    )
    for fact, build_fact, raw_table, dimension in fact_specs:
        columns = [*fact.columns.keys() - {"loaded_at"}, "collected_at"]
        rebuilt_df = build_fact(
            warehouse.read(raw_table),
            warehouse.read(dimension),
            DateRange(start_date, end_date),
        )
        assert_same_rows(
            warehouse.read(fact).select(columns), rebuilt_df.select(columns)
        )


def test_incremental_refresh_matches_full_rebuild(
    spark, sample_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    stages = as_tuples(operations.incremental_refresh_run(spark, sample_dir))
    assert len(stages) == 10 and {stage[2] for stage in stages} == {"success"}
    fact_row_count = sum(warehouse.read(fact).count() for fact in schemas.FACTS)
    assert ("transform", "star_schema", "success", fact_row_count) in stages
    assert_facts_match_full_rebuild(warehouse)


def test_dimensions_never_shrink_and_failed_run_preserves_history(
    spark, warehouse, first_day, second_day, monkeypatch
):
    existing_bars = [
        bar("BBB", date(2022, 6, 1), 7.0),
        bar("BBB", date(2023, 1, 9), 8.0),
        bar("AAA", date(2022, 6, 1), 9.0),
    ]
    warehouse.append(
        schemas.RAW_DAILY_PRICE,
        make_dataframe(spark, schemas.RAW_DAILY_PRICE, existing_bars),
    )
    assert not refresh_incrementally(
        warehouse, landed(spark, second_day), RunSettings(date(2023, 1, 1))
    ).failed
    with monkeypatch.context() as patched:
        patched.setattr("quotemill.jobs.increments.merge_bars", None)
        assert refresh_incrementally(
            warehouse, landed(spark, first_day), SETTINGS
        ).failed

    other_catalog_df = make_dataframe(
        spark, schemas.INDICATOR_CATALOG, [dict(entry_id=1, code="OTHER", name="Other")]
    )
    reduced_inputs = replace(
        landed(spark, first_day), indicator_catalog=other_catalog_df
    )
    refresh_incrementally(
        warehouse, reduced_inputs, RunSettings(date(2023, 1, 3))
    ).raise_on_failure("transform")
    assert [warehouse.read(fact).count() for fact in schemas.FACTS] == [8, 1]
    assert_facts_match_full_rebuild(warehouse)


def test_marts_reflect_rebuilds_and_merges_across_sessions(
    spark, warehouse, first_day, second_day
):
    reader_session = spark.newSession()
    refresh(warehouse, landed(spark, first_day), SETTINGS)
    assert len(get_published_prices(reader_session)) == 4

    writer_warehouse = Warehouse(spark.newSession(), f"file://{warehouse.root}/")
    refresh(writer_warehouse, landed(writer_warehouse.spark, second_day), SETTINGS)
    assert get_published_prices(reader_session) == [("AAA", 4, 12.0), ("AAA", 5, 15.0)]
    for hours, close in ((1, 9.0), (2, 6.0)):
        correction_df = make_dataframe(
            writer_warehouse.spark,
            schemas.RAW_DAILY_PRICE,
            [bar("AAA", date(2023, 1, 5), close, hours)],
        )
        merge_bars(
            writer_warehouse,
            prepare_new_bars(writer_warehouse, correction_df, SETTINGS.calendar),
        )
        assert get_published_prices(reader_session) == [
            ("AAA", 4, 12.0),
            ("AAA", 5, close),
        ]
    assert reader_session.table("mart_risk").first().max_drawdown == -0.5


def test_published_marts_match_computed_marts(spark, sample_dir):
    MarketData(spark, sample_dir).warehouse_with_star()
    for mart in (star.mart_performance, star.mart_risk, star.mart_macro):
        published_df = spark.table(mart.__name__)
        computed_df = mart(spark, sample_dir)
        assert published_df.dtypes == computed_df.dtypes
        assert_same_rows(published_df, computed_df)


def test_rerun_logs_failed_checks_without_duplicating_quarantine_rows(
    spark, warehouse, first_day, caplog
):
    for _ in range(2):
        caplog.clear()
        refresh(warehouse, landed(spark, first_day), SETTINGS)
        assert (
            "completeness check of raw_daily_price" in caplog.text
            and "BROKEN" in caplog.text
        )
        assert warehouse.read(schemas.PAYLOAD_QUARANTINE).count() == 1


def test_partial_collection_preserves_rows_of_other_entities(
    spark, warehouse, first_day
):
    for step, table, entity_column, entity, row_count in [
        ("prices", schemas.RAW_DAILY_PRICE, "symbol", "AAA", 2),
        ("indicators", schemas.RAW_ECONOMIC_INDICATOR, "indicator_code", "RATE", 1),
    ]:
        other_entities = ["BBB", "BROKEN", None]
        warehouse.append(
            table,
            make_dataframe(
                spark,
                table,
                [
                    {entity_column: value}
                    for value in (f" {entity.lower()}", *other_entities)
                ],
            ),
        )
        assert (
            main(
                [
                    step,
                    "--warehouse",
                    warehouse.root,
                    "--inputs",
                    first_day,
                    "--only",
                    entity,
                    "BROKEN",
                ],
                spark,
            )
            == 0
        )
        assert_same_rows(
            warehouse.read(table).select(entity_column),
            zip([entity] * row_count + other_entities),
        )


def test_failed_publish_preserves_marts_and_rerun_completes(
    spark, warehouse, first_day, second_day, monkeypatch
):
    runs = [refresh(warehouse, landed(spark, first_day), SETTINGS)]
    initial_prices = get_published_prices(spark)

    def fail_on_price_fact(table, *args, publish=warehouse.publish, **kwargs):
        if table is schemas.FACT_DAILY_PRICE:
            raise OSError("power cut")
        publish(table, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "publish", fail_on_price_fact)
        runs.append(refresh(warehouse, landed(spark, second_day), SETTINGS))
    assert (
        get_published_prices(spark) == initial_prices
        and warehouse.read(schemas.FACT_DAILY_PRICE).count() == 4
    )

    runs.append(refresh(warehouse, landed(spark, second_day), SETTINGS))
    assert get_published_prices(spark) == [("AAA", 4, 12.0), ("AAA", 5, 15.0)]
    assert [run.failed for run in runs] == [False, True, False]
    stages_df, checks_df = map(warehouse.read, schemas.AUDIT_LOGS)
    assert_same_rows(
        stages_df.filter("status != 'success'").select(
            "execution_id", "stage", "record_count", "error_message"
        ),
        [(runs[1].execution_id, "transform", 0, "power cut")],
    )
    assert_same_rows(
        stages_df.groupBy("execution_id").count(),
        [(run.execution_id, 10) for run in runs],
    )
    assert_same_rows(
        checks_df.groupBy("execution_id").count(),
        [(run.execution_id, 12) for run in runs],
    )
    quarantine_df = warehouse.read(schemas.PAYLOAD_QUARANTINE).select(
        "execution_id", "entity", "reason"
    )
    assert_same_rows(quarantine_df, [(runs[0].execution_id, "BROKEN", "malformed")])


def test_incremental_refresh_preserves_history_and_is_idempotent(
    spark, warehouse, first_day, second_day
):
    for folder in (first_day, second_day, second_day):
        assert not refresh_incrementally(
            warehouse, landed(spark, folder), SETTINGS
        ).failed
    assert get_published_prices(spark) == [
        ("AAA", 3, 10),
        ("AAA", 4, 12),
        ("AAA", 5, 15),
        ("BBB", 3, 20),
        ("BBB", 4, 10),
    ]
    assert warehouse.read(schemas.RAW_DAILY_PRICE).count() == 6


def test_capped_run_checks_completeness_of_requested_tickers_only(
    spark, warehouse, first_day, caplog
):
    command = [
        "run",
        "--warehouse",
        warehouse.root,
        "--inputs",
        first_day,
        "--cap",
        "1",
        "--end",
        "2023-01-03",
    ]
    assert main(command, spark) == 0
    assert (
        get_published_prices(spark) == [("BBB", 3, 20.0)]
        and "leaves out 2 of 3 tickers" in caplog.text
    )
    assert (
        warehouse.read(schemas.DATA_QUALITY_LOG)
        .filter("check_type = 'completeness'")
        .first()
        .result
        == "pass"
    )


def test_cli_runs_each_step_individually(spark, warehouse, first_day, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root]
    input_args = ["--inputs", first_day]
    sql_output_dir = str(tmp_path / "answer")
    report_dir = str(tmp_path / "report")
    commands = [
        ["init", *warehouse_args],
        *(
            [step, *warehouse_args, *input_args]
            for step in ("roster", "prices", "indicators", "rebuild")
        ),
        [
            "sql",
            *warehouse_args,
            "--output",
            sql_output_dir,
            "SELECT ticker, max_drawdown FROM mart_risk",
        ],
        [
            "report",
            "collect_prices",
            *input_args,
            "--start",
            "2023-01-04",
            "--output",
            report_dir,
        ],
    ]
    assert [main(command, spark) for command in commands] == [0] * len(commands)
    assert_same_rows(spark.read.parquet(sql_output_dir), [("AAA", 0.0), ("BBB", -0.5)])
    assert_same_rows(
        spark.read.parquet(report_dir).select("date"), [(date(2023, 1, 4),)] * 2
    )
    assert (
        main(["prices", *warehouse_args, *input_args, "--only", "unknown"], spark) == 1
    )


def test_bars_are_saved_for_retry_when_load_fails(
    spark, warehouse, first_day, tmp_path
):
    broken_warehouse_dir = tmp_path / "blocked"
    retry_dir = str(tmp_path / "parked")
    broken_warehouse_dir.mkdir()
    (broken_warehouse_dir / schemas.RAW_DAILY_PRICE.name).write_text(
        "A file where the table's folder should be"
    )
    command = [
        "prices",
        "--warehouse",
        str(broken_warehouse_dir),
        "--inputs",
        first_day,
        "--only",
        "aaa",
        "--park",
        retry_dir,
    ]
    assert main(command, spark) == 1
    assert main(["unpark", "--warehouse", warehouse.root, retry_dir], spark) == 0
    assert_same_rows(
        warehouse.read(schemas.RAW_DAILY_PRICE).select("symbol", "close"),
        [("AAA", 10.0), ("AAA", 11.0)],
    )
