"""Data quality checks, profiling and audits of the collected data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill import schemas
from quotemill.functions.text import normalize_code
from quotemill.jobs.run_log import RunLog
from quotemill.operators import audits, coverage, facts
from quotemill.operators.collection import collect_prices
from quotemill.operators.dimensions import get_roster_tickers
from quotemill.operators.groups import union_all
from quotemill.operators.quality import RESULT_COLUMNS, check_table
from quotemill.plans.market_data import MarketData
from quotemill.settings import DEFAULT_DATE_RANGE, DateRange
from quotemill.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three raw tables, append the results to the quality log as one run, and return the logged rows."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    results = [
        check_table(data.roster, schemas.RAW_UNIVERSE.name),
        check_table(
            data.raw_prices,
            schemas.RAW_DAILY_PRICE.name,
            expected=get_roster_tickers(data.roster),
        ),
        check_table(data.raw_indicators, schemas.RAW_ECONOMIC_INDICATOR.name),
    ]
    with RunLog(warehouse) as log:
        log.record_checks(union_all(results))
    return warehouse.read(schemas.DATA_QUALITY_LOG).select(*RESULT_COLUMNS)


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster tickers with no collected prices, which suggests a delisting, an exhausted quota or a typo."""
    data = MarketData(spark, data_dir)
    return coverage.find_missing_tickers(data.raw_prices, data.roster)


def off_roster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collected symbols that are not in the roster. Their bars are silently dropped from the fact table."""
    data = MarketData(spark, data_dir)
    return coverage.find_unmatched_symbols(data.raw_prices, data.symbols)


def collection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, distinct entities and date ranges per index, provider and indicator, with table totals."""
    data = MarketData(spark, data_dir)
    return union_all(
        [
            coverage.profile_table(
                data.roster, schemas.RAW_UNIVERSE.name, "index_source", "ticker"
            ),
            coverage.profile_table(
                data.raw_prices, schemas.RAW_DAILY_PRICE.name, "source", "symbol"
            ),
            coverage.profile_table(
                data.raw_indicators,
                schemas.RAW_ECONOMIC_INDICATOR.name,
                "indicator_code",
                "indicator_code",
            ),
        ]
    )


def collection_samples(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the earliest and latest collected bars for spot-checking the raw table."""
    raw_prices = MarketData(spark, data_dir).raw_prices
    return coverage.sample_head_and_tail(
        raw_prices, ["collected_at", *raw_prices.drop("collected_at").columns], count
    )


def price_row_disposition(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Count the raw bars loaded into the fact table and those dropped, by reason."""
    data = MarketData(spark, data_dir, days)
    return coverage.count_bar_dispositions(data.raw_prices, data.symbols, days)


def integrity_audit(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Count key and referential integrity violations in the raw prices and indicators and their fact tables."""
    data = MarketData(spark, data_dir, days)
    warehouse = data.warehouse_with_star()
    calendar, symbols, indicators = map(warehouse.read, schemas.DIMENSIONS)

    def audit_raw(
        table: schemas.Table,
        entity_col: str,
        dim_keys: DataFrame,
        close_col: str | None = None,
    ) -> DataFrame:
        key = normalize_code(entity_col), col("date")
        return audits.count_key_violations(
            data.read(table),
            table.name,
            *key,
            dim_keys,
            calendar.select("full_date"),
            close_col,
        )

    def audit_fact(
        table: schemas.Table, dimension: DataFrame, close_col: str | None = None
    ) -> DataFrame:
        entity_col, date_col = table.key
        dim_keys = dimension.select(entity_col), calendar.select(date_col)
        return audits.count_key_violations(
            warehouse.read(table),
            table.name,
            col(entity_col),
            col(date_col),
            *dim_keys,
            close_col,
        )

    return union_all(
        [
            audit_raw(
                schemas.RAW_DAILY_PRICE, "symbol", symbols.select("ticker"), "close"
            ),
            audit_raw(
                schemas.RAW_ECONOMIC_INDICATOR,
                "indicator_code",
                indicators.select("indicator_code"),
            ),
            audit_fact(schemas.FACT_DAILY_PRICE, symbols, "close_price"),
            audit_fact(schemas.FACT_ECONOMIC_INDICATOR, indicators),
        ]
    )


def price_revisions(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Find bars whose close was revised between collections, with the first and latest values."""
    data = MarketData(spark, data_dir, days)
    return audits.find_revised_closes(
        facts.get_bar_versions(data.raw_prices, days), data.symbols
    )


def trading_day_gaps(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Find gaps where a ticker has no bars on its market's trading days, including series that stopped updating."""
    data = MarketData(spark, data_dir, days)
    bar_dates = (
        facts.get_bar_versions(data.raw_prices, days, measures=())
        .select("ticker", "full_date")
        .distinct()
    )
    return coverage.find_session_gaps(bar_dates, data.symbols)


def provider_reconciliation(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Reconcile each ticker's stored bars against the latest provider responses."""
    data = MarketData(spark, data_dir, days)
    fetched = collect_prices(
        data.read_for_parsing(schemas.PRICE_PAYLOADS), data.roster, start=days.start
    ).records
    return audits.reconcile_bars(
        facts.get_bar_versions(data.raw_prices, days), facts.newest_bars(fetched, days)
    )


def return_spikes(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Find outliers in each ticker's daily returns, which suggest bad prices or unadjusted splits."""
    return audits.find_return_outliers(MarketData(spark, data_dir, days).returns)


def stale_price_runs(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Find runs of five or more bars at the same price, which pass all rule-based checks but understate volatility."""
    return audits.find_stale_prices(MarketData(spark, data_dir, days).prices)


def delivery_delays(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Measure data freshness per provider and trading month as the number of days until a bar first arrived."""
    return coverage.delivery_delays(MarketData(spark, data_dir, days).raw_prices, days)


def approx_symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct symbols and bars each provider delivered, per month and overall."""
    return coverage.estimate_provider_coverage(MarketData(spark, data_dir).raw_prices)


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently collected symbols that dominate the raw table and use up provider quota."""
    return coverage.find_frequent_symbols(MarketData(spark, data_dir).raw_prices)
