"""Command-line interface. Run ``python -m quotemill <command>``, or pass the same arguments via ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.jobs.collection import Collector, Landed
from quotemill.jobs.increments import STORED_PERFORMANCE, STORED_RISK
from quotemill.jobs.loading import (
    FAILURE,
    SUCCESS,
    LoadResult,
    create_tables,
    load_staged_prices,
    load_table,
    stage_prices,
)
from quotemill.jobs.marts import publish_marts
from quotemill.jobs.refresh import refresh, refresh_incrementally
from quotemill.jobs.star import rebuild_star, star_inventory
from quotemill.plans.catalog import get_reports
from quotemill.session import build_session, create_small_dataframe
from quotemill.settings import HISTORY_START, DateRange, RunSettings
from quotemill.sources.inputs import InputFolder
from quotemill.sources.price_feed import PROVIDERS
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.alerts import start_run_alerts
from quotemill.streaming.ingest import start_payload_ingest
from quotemill.streaming.prices import (
    LATEST_QUOTE,
    start_latest_quotes,
    start_price_upsert,
    start_risk_refresh,
)
from quotemill.streaming.quality import start_quality_windows
from quotemill.streaming.runner import read_landing_stream


def init(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Create the warehouse tables if they do not exist."""
    create_tables(Warehouse(spark, args.warehouse))
    return True


def run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the daily refresh, from landed responses to marts and audit logs."""
    job = refresh_incrementally if args.incremental else refresh
    run_log = job(
        Warehouse(spark, args.warehouse),
        Landed.from_folder(InputFolder(spark, args.inputs)),
        _build_run_settings(args),
    )
    return not run_log.failed


def roster(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Collect and load only the roster."""
    inputs = InputFolder(spark, args.inputs)
    warehouse = Warehouse(spark, args.warehouse)
    raw_roster = Collector(warehouse).roster(*map(inputs.read, schemas.ROSTER_SOURCES))
    return _report_result(load_table(warehouse, schemas.RAW_UNIVERSE, raw_roster))


def prices(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Collect and load only price bars for the given tickers (default: the stored roster)."""
    warehouse = Warehouse(spark, args.warehouse)
    payloads = InputFolder(spark, args.inputs).read_for_parsing(schemas.PRICE_PAYLOADS)
    tickers = (
        create_small_dataframe(spark, zip(args.only), "ticker string")
        if args.only
        else warehouse.read(schemas.RAW_UNIVERSE)
    )
    raw_prices = Collector(warehouse, _build_run_settings(args)).prices(
        payloads, tickers
    )
    result = load_table(
        warehouse,
        schemas.RAW_DAILY_PRICE,
        raw_prices,
        per="symbol" if args.only else None,
    )
    if result.status == FAILURE and args.park:
        stage_prices(raw_prices, args.park)
    return _report_result(result)


def indicators(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Collect and load only indicator observations for the given codes (default: the full catalog)."""
    inputs = InputFolder(spark, args.inputs)
    warehouse = Warehouse(spark, args.warehouse)
    payloads = inputs.read_for_parsing(schemas.INDICATOR_PAYLOADS)
    codes = (
        create_small_dataframe(spark, zip(args.only), "code string")
        if args.only
        else inputs.read(schemas.INDICATOR_CATALOG)
    )
    raw_indicators = Collector(warehouse, _build_run_settings(args)).indicators(
        payloads, codes
    )
    overwrite_key = "indicator_code" if args.only else None
    return _report_result(
        load_table(
            warehouse, schemas.RAW_ECONOMIC_INDICATOR, raw_indicators, per=overwrite_key
        )
    )


def unpark(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load bars from staged CSV files into the raw price table."""
    return _report_result(
        load_staged_prices(
            Warehouse(spark, args.warehouse), args.folder, args.keep_others
        )
    )


def rebuild(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the star schema from the stored raw tables without ingesting new data."""
    inputs = InputFolder(spark, args.inputs)
    warehouse = Warehouse(spark, args.warehouse)
    rebuild_star(
        warehouse,
        inputs.read(schemas.INDICATOR_CATALOG),
        _build_run_settings(args).calendar,
    )
    star_inventory(warehouse).show(truncate=False)
    return True


def compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compact the patches written by merges and streaming jobs to speed up reads."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (*schemas.FACTS, STORED_PERFORMANCE, STORED_RISK, LATEST_QUOTE):
        if warehouse.version(table).patches:
            warehouse.compact(table)
    return True


def stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job on the files that land in <landing>/<table>/, resuming from its last checkpoint."""
    start_query, *tables = _STREAMS[args.job]
    streams = [
        read_landing_stream(
            spark, f"{args.landing}/{table.name}", table, args.batch_bytes
        )
        for table in tables
    ]
    options = _filter_kwargs(
        start_query, days=DateRange(args.start, args.end), every=args.every
    )
    start_query(
        *streams, Warehouse(spark, args.warehouse), **options
    ).awaitTermination()
    return True


def sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run Spark SQL over the warehouse's tables and marts."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (*schemas.WAREHOUSE_TABLES, schemas.PAYLOAD_QUARANTINE):
        warehouse.read(table).createOrReplaceTempView(table.name)
    publish_marts(warehouse)
    return _write_output(spark.sql(args.statement), args.output)


def report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a predefined report query on an input folder."""
    query = get_reports()[args.name]
    settings = _build_run_settings(args)
    options = _filter_kwargs(
        query, days=settings.calendar, settings=settings, start=args.start
    )
    return _write_output(query(spark, args.inputs, **options), args.output)


_STREAMS = {
    "ingest": (start_payload_ingest, schemas.PRICE_PAYLOADS),
    "upsert": (start_price_upsert, schemas.RAW_DAILY_PRICE),
    "risk": (start_risk_refresh, schemas.RAW_DAILY_PRICE),
    "quotes": (start_latest_quotes, schemas.RAW_DAILY_PRICE),
    "quality": (start_quality_windows, schemas.RAW_DAILY_PRICE),
    "alerts": (start_run_alerts, *schemas.AUDIT_LOGS),
}
_ARGUMENTS = {
    "--warehouse": dict(required=True, help="folder of the stored tables"),
    "--inputs": dict(
        required=True, help="folder with one <table>.parquet per input table"
    ),
    "--start": dict(
        type=date.fromisoformat,
        default=HISTORY_START,
        help="first day (default: %(default)s)",
    ),
    "--end": dict(
        type=date.fromisoformat,
        help="last day, included (default: the day of the run or batch)",
    ),
    "--cap": dict(
        type=int,
        default=0,
        help="collect prices for only this many tickers (default: all)",
    ),
    "--providers": dict(
        nargs="+", choices=PROVIDERS, help="price providers to accept (default: all)"
    ),
    "--incremental": dict(
        action="store_true", help="add to the stored history instead of replacing it"
    ),
    "--only": dict(
        nargs="+",
        metavar="NAME",
        help="the tickers or codes to collect; all others keep their rows",
    ),
    "--keep-others": dict(
        action="store_true", help="keep the stored bars of tickers that were not parked"
    ),
    "--output": dict(
        help="new folder for the whole result as Parquet (default: print the first rows)"
    ),
    "--park": dict(
        metavar="FOLDER",
        help="new folder in which to keep the bars as CSV if the load fails",
    ),
    "--landing": dict(
        required=True,
        help="folder with one subfolder of arriving Parquet files per table",
    ),
    "--every": dict(
        help="time between batches, such as '1 minute' (default: stop once caught up)"
    ),
    "--batch-bytes": dict(
        type=int, help="most bytes of files to take in one batch (default: all)"
    ),
    "job": dict(choices=list(_STREAMS)),
    "folder": dict(help="folder of parked CSV files"),
    "statement": dict(help="the SQL to run"),
    "name": dict(
        choices=list(get_reports()), metavar="name", help="one of: %(choices)s"
    ),
}
_COMMANDS = {
    init: "--warehouse",
    run: "--warehouse --inputs --start --end --cap --providers --incremental",
    roster: "--warehouse --inputs",
    prices: "--warehouse --inputs --start --end --cap --providers --only --park",
    indicators: "--warehouse --inputs --start --end --only",
    unpark: "--warehouse --keep-others folder",
    rebuild: "--warehouse --inputs --start --end",
    compact: "--warehouse",
    stream: "--warehouse --landing --start --end --every --batch-bytes job",
    sql: "--warehouse --output statement",
    report: "--inputs --start --end --output name",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if a stage or load did not succeed, otherwise 0."""
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Market and macroeconomic data on Spark."
    )
    parser.set_defaults(cap=0, providers=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    return 0 if args.command(spark or build_session(), args) else 1


def _build_run_settings(args: argparse.Namespace) -> RunSettings:
    return RunSettings(
        args.start, args.end, args.cap, args.providers and tuple(args.providers)
    )


def _filter_kwargs(func: Callable, **kwargs) -> dict:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(func).parameters
    }


def _report_result(result: LoadResult) -> bool:
    print(f"{result.table}: {result.status}, {result.rows} rows")
    return result.status == SUCCESS


def _write_output(df: DataFrame, output_path: str | None) -> bool:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
    return True
