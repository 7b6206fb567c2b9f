"""Explicit schemas for every table that is read or written. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, schema, key and partitioning.

    Attributes:
        name: Table name, also used as its directory name.
        columns: Published columns in order, with their Spark SQL types.
        key: Primary key columns. Uniqueness is ensured by the jobs, not enforced by storage.
        bookkeeping: Additional nullable metadata columns that only incremental jobs need.
        period: SQL expression for a row's integer partition value. Date range reads use it for
            partition pruning.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    period: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        """Published columns followed by bookkeeping columns."""
        return {**self.columns, **self.bookkeeping}


def ddl(columns: Mapping[str, str]) -> str:
    """Return a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast ``columns`` in order. Missing columns are filled with null and extra columns are dropped."""
    existing_columns = set(df.columns)
    exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in columns
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in columns.items()
        )
    )


# Providers return about 100 days of history, so a daily incremental load touches two or three quarterly partitions.
QUARTER_OF_DATE_KEY = "date_key div 10000 * 10 + (date_key div 100 % 100 + 2) div 3"


def quarter_of(date_column: str) -> str:
    """Return the SQL expression for a date column's quarterly partition value, as the integer yyyyQ."""
    return f"year({date_column}) * 10 + quarter({date_column})"


def quarters_between(start_date: date, end_date: date) -> list[int]:
    """Return the quarterly partition values covering ``start_date`` to ``end_date``, inclusive."""
    start_quarter, end_quarter = (
        day.year * 4 + (day.month - 1) // 3 for day in (start_date, end_date)
    )
    return [
        quarter // 4 * 10 + quarter % 4 + 1
        for quarter in range(start_quarter, end_quarter + 1)
    ]


# Manually maintained reference tables.

INDEX_CONFIG = Table(
    "index_config",
    dict(
        index_id="bigint",
        index_source="string",
        enabled="boolean",
        source="string",
        etf="string",
        market="string",
    ),
)
TICKER_OVERRIDES = Table(
    "ticker_overrides", dict(override_id="bigint", ticker="string", list_name="string")
)
INDICATOR_CATALOG = Table(
    "indicator_catalog",
    dict(
        entry_id="bigint", code="string", name="string", unit="string", source="string"
    ),
)

# Landing layer: unparsed provider responses.

PRICE_PAYLOADS = Table(
    "price_payloads",
    dict(
        payload_id="bigint",
        symbol="string",
        source="string",
        body="string",
        collected_at="timestamp",
    ),
)
ROSTER_PAYLOADS = Table(
    "roster_payloads",
    dict(
        payload_id="bigint",
        index_source="string",
        layout="string",
        source="string",
        body="string",
        collected_at="timestamp",
    ),
)
INDICATOR_PAYLOADS = Table(
    "indicator_payloads",
    dict(
        payload_id="bigint",
        indicator_code="string",
        source="string",
        body="string",
        collected_at="timestamp",
    ),
)

# Raw layer: rows as collected, before any cleaning.

RAW_UNIVERSE = Table(
    "raw_universe",
    dict(
        ticker="string",
        company_name="string",
        sector="string",
        market="string",
        index_source="string",
        weight="double",
        source="string",
        collected_at="timestamp",
    ),
)
RAW_DAILY_PRICE = Table(
    "raw_daily_price",
    dict(
        symbol="string",
        date="date",
        open="double",
        high="double",
        low="double",
        close="double",
        adj_close="double",
        volume="bigint",
        source="string",
        collected_at="timestamp",
    ),
    bookkeeping=dict(payload_id="bigint"),
)
RAW_ECONOMIC_INDICATOR = Table(
    "raw_economic_indicator",
    dict(
        indicator_code="string",
        date="date",
        value="double",
        source="string",
        collected_at="timestamp",
    ),
    bookkeeping=dict(payload_id="bigint"),
)

# Star schema.

DIM_DATE = Table(
    "dim_date",
    dict(
        date_key="bigint",
        full_date="date",
        year="bigint",
        quarter="bigint",
        month="bigint",
        day_of_week="string",
        is_trading_day="boolean",
    ),
    key=("date_key",),
)
DIM_SYMBOL = Table(
    "dim_symbol",
    dict(
        symbol_key="bigint",
        ticker="string",
        company_name="string",
        sector="string",
        market="string",
    ),
    key=("symbol_key",),
    bookkeeping=dict(previous_sector="string", is_active="boolean", change="string"),
)
DIM_INDICATOR = Table(
    "dim_indicator",
    dict(
        indicator_key="bigint",
        indicator_code="string",
        indicator_name="string",
        source="string",
        unit="string",
    ),
    key=("indicator_key",),
)
FACT_MEASURES = dict(
    open_price="double",
    high_price="double",
    low_price="double",
    close_price="double",
    adj_close="double",
    volume="bigint",
)
FACT_DAILY_PRICE = Table(
    "fact_daily_price",
    dict(
        date_key="bigint", symbol_key="bigint", **FACT_MEASURES, loaded_at="timestamp"
    ),
    key=("symbol_key", "date_key"),
    bookkeeping=dict(collected_at="timestamp", previous_collected_at="timestamp"),
    period=QUARTER_OF_DATE_KEY,
)
FACT_ECONOMIC_INDICATOR = Table(
    "fact_economic_indicator",
    dict(
        date_key="bigint", indicator_key="bigint", value="double", loaded_at="timestamp"
    ),
    key=("indicator_key", "date_key"),
    bookkeeping=dict(collected_at="timestamp", previous_value="double"),
)

# Operations layer: append-only audit records of pipeline runs.

EXECUTION_LOG = Table(
    "execution_log",
    dict(
        log_id="string",
        execution_id="string",
        stage="string",
        status="string",
        record_count="bigint",
        error_message="string",
        started_at="timestamp",
        ended_at="timestamp",
    ),
    key=("log_id",),
    bookkeeping=dict(target="string"),
)
DATA_QUALITY_LOG = Table(
    "data_quality_log",
    dict(
        check_id="string",
        execution_id="string",
        check_type="string",
        target_table="string",
        target_field="string",
        result="string",
        detail="string",
        checked_at="timestamp",
    ),
    key=("check_id",),
    bookkeeping=dict(issue_count="bigint"),
)
PAYLOAD_QUARANTINE = Table(
    "payload_quarantine",
    dict(
        feed="string",
        payload_id="bigint",
        entity="string",
        reason="string",
        message="string",
    ),
    bookkeeping=dict(source="string", execution_id="string"),
)

ROSTER_SOURCES = (INDEX_CONFIG, TICKER_OVERRIDES, ROSTER_PAYLOADS)
RAW_TABLES = (RAW_UNIVERSE, RAW_DAILY_PRICE, RAW_ECONOMIC_INDICATOR)
DIMENSIONS = (DIM_DATE, DIM_SYMBOL, DIM_INDICATOR)
FACTS = (FACT_DAILY_PRICE, FACT_ECONOMIC_INDICATOR)
AUDIT_LOGS = (EXECUTION_LOG, DATA_QUALITY_LOG)
WAREHOUSE_TABLES = (*RAW_TABLES, *DIMENSIONS, *FACTS, *AUDIT_LOGS)
