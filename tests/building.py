"""Builders for small test inputs. All tickers, names and prices in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.schemas import Table
from quotemill.session import create_small_dataframe
from tests import by_hand

# Last date in the sample tables, also used as the as-of date for the tests.
SAMPLE_DAY = date(2024, 1, 2)
INPUT_TABLES = (
    *schemas.RAW_TABLES,
    *schemas.AUDIT_LOGS,
    *schemas.ROSTER_SOURCES,
    schemas.INDICATOR_CATALOG,
    schemas.PRICE_PAYLOADS,
    schemas.INDICATOR_PAYLOADS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` hours after 2023-12-01 00:00 UTC."""
    return datetime(2023, 12, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def weekdays(count: int, start: date = date(2020, 1, 1)) -> list[date]:
    return np.busday_offset(start, range(count), roll="forward").tolist()


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema. Omitted columns are null, except ``source`` and ``collected_at``."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(
        [{"source": "test", "collected_at": timestamp_at(), **row} for row in rows],
        schema,
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_input_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write an input folder with the given tables, leaving all other input tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def read_stored_rows(folder: str, table: Table) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table.name}.parquet").to_pylist()


def write_collected_folder(
    folder: Path, source_dir: str, kept: Sequence[Table] = ()
) -> str:
    """Write an input folder whose raw tables are built from the payloads in ``source_dir`` by the reference parsers.

    Tables listed in ``kept`` are copied from ``source_dir`` instead.
    """
    roster = by_hand.roster(
        *(read_stored_rows(source_dir, table) for table in schemas.ROSTER_SOURCES)
    )
    catalog = read_stored_rows(source_dir, schemas.INDICATOR_CATALOG)

    def parse_payloads(
        payload_table: Table, key_column: str, allowed_keys: Iterable[str | None], parse
    ) -> list[tuple]:
        normalized_keys = {(key or "").strip().upper() for key in allowed_keys} - {""}
        return [
            (key, *record, payload["source"], payload["collected_at"])
            for payload in read_stored_rows(source_dir, payload_table)
            if (key := (payload[key_column] or "").strip().upper()) in normalized_keys
            for record in parse(payload) or []
        ]

    bars = parse_payloads(
        schemas.PRICE_PAYLOADS, "symbol", (row[0] for row in roster), by_hand.bars
    )
    codes = (entry["code"] for entry in catalog)
    observations = parse_payloads(
        schemas.INDICATOR_PAYLOADS, "indicator_code", codes, by_hand.observations
    )
    raw_tables = {
        table.name: (
            read_stored_rows(source_dir, table)
            if table in kept
            else [dict(zip(table.columns, row)) for row in rows]
        )
        for table, rows in zip(schemas.RAW_TABLES, (roster, bars, observations))
    }
    return write_input_folder(folder, indicator_catalog=catalog, **raw_tables)


def bar(
    symbol: str | None,
    day: date | None,
    close: float | None,
    hours: float = 0,
    **overrides,
) -> dict:
    return {
        "symbol": symbol,
        "date": day,
        "close": close,
        "collected_at": timestamp_at(hours),
        **overrides,
    }


def make_series_dataframe(
    spark: SparkSession,
    column: str,
    series: Mapping[str, Sequence[float | None]],
    start: date = date(2020, 1, 1),
) -> DataFrame:
    """Build a DataFrame of each ticker's values on consecutive weekdays. ``None`` becomes null; NaN omits the row."""
    rows = [
        (ticker, day, value if value is None else float(value))
        for ticker, values in series.items()
        for day, value in zip(weekdays(len(values), start), values)
        if value is None or not np.isnan(value)
    ]
    return create_small_dataframe(
        spark, rows, f"ticker string, full_date date, {column} double"
    )
