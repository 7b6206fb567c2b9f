"""The three data marts as Spark catalog views, so SQL clients can query them without this package.

The catalog stores views as SQL text, so the mart logic in ``operators`` is duplicated here; a test verifies that
the two match. The views use surrogate keys and join dimension attributes last, so a query shuffles the fact table once.
"""

from __future__ import annotations

from functools import partial
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill import schemas
from quotemill.functions.stats import TRADING_DAYS_PER_YEAR
from quotemill.operators.groups import with_rows_below
from quotemill.operators.performance import HORIZONS, RETURN_COLUMNS
from quotemill.operators.risk import PUBLISHED_DECIMALS, RISK_METRICS
from quotemill.session import define_view, materialize, run_concurrently
from quotemill.sources.warehouse import Warehouse

_FULL_DATE = "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)"
_HORIZON_RETURN_EXPRS = (
    f"try_divide(price, lag(price, {offset}) OVER series) - 1 AS {name}"
    for name, offset in HORIZONS.items()
)
_RETURNS_SQL = f"""
    SELECT *, {", ".join(_HORIZON_RETURN_EXPRS)},
           try_divide(price, first(price) OVER so_far) - 1 AS cumulative_return,
           try_divide(price, max(price) OVER so_far) - 1 AS drawdown
    FROM (SELECT *, {_FULL_DATE} AS full_date, coalesce(adj_close, close_price) AS price FROM $fact_daily_price)
    WINDOW series AS (PARTITION BY symbol_key ORDER BY full_date),
           so_far AS (PARTITION BY symbol_key ORDER BY full_date ROWS UNBOUNDED PRECEDING)
"""

MARTS = {
    "mart_performance": f"""
        SELECT ticker, company_name, sector, full_date, bigint(year(full_date)) AS year,
               bigint(quarter(full_date)) AS quarter, bigint(month(full_date)) AS month,
               close_price, price AS adj_close_used, volume, {", ".join(RETURN_COLUMNS)}
        FROM ({_RETURNS_SQL}) JOIN $dim_symbol USING (symbol_key)
    """,
    "mart_risk": f"""
        WITH figures AS (
            SELECT symbol_key, count(*) AS trading_days,
                   stddev_samp(daily_return) * sqrt({TRADING_DAYS_PER_YEAR}) AS annualized_volatility,
                   avg(daily_return) * {TRADING_DAYS_PER_YEAR} AS annualized_return,
                   min(drawdown) AS max_drawdown
            FROM ({_RETURNS_SQL})
            GROUP BY symbol_key
        )
        SELECT ticker, company_name, sector, trading_days,
               {", ".join(f"round({name}, {PUBLISHED_DECIMALS}) AS {name}" for name in RISK_METRICS)}
        FROM figures JOIN $dim_symbol USING (symbol_key)
    """,
    "mart_macro": f"""
        WITH market AS (
            SELECT full_date, avg(daily_return) AS market_return
            FROM ({_RETURNS_SQL})
            WHERE daily_return IS NOT NULL AND weekday(full_date) < 5
            GROUP BY full_date
        ), spans AS (
            SELECT indicator_key, value AS level, first_day,
                   coalesce(lead(first_day) OVER (PARTITION BY indicator_key ORDER BY first_day) - 1,
                            (SELECT max(full_date) FROM $dim_date)) AS last_day
            FROM (SELECT *, {_FULL_DATE} AS first_day FROM $fact_economic_indicator)
            WHERE weekday(first_day) < 5
        ), levels AS (
            SELECT indicator_key, level, explode(sequence(first_day, last_day)) AS full_date
            FROM spans
            WHERE first_day <= last_day
        ), figures AS (
            SELECT /*+ BROADCAST(market) */ indicator_key, count(*) AS observations,
                   if(min(level) < max(level) AND min(market_return) < max(market_return),
                      try_divide(covar_pop(level, market_return), stddev_pop(level) * stddev_pop(market_return)),
                      NULL) AS correlation
            FROM levels JOIN market USING (full_date)
            GROUP BY indicator_key
        )
        SELECT indicator_code, indicator_name, unit, observations,
               round(correlation, {PUBLISHED_DECIMALS}) AS corr_with_market_return
        FROM figures JOIN $dim_indicator USING (indicator_key)
    """,
}

_SCORECARD_SQL = """
    SELECT ticker, sector, last_date, last_price, cumulative_return, annualized_volatility, max_drawdown
    FROM mart_risk
    JOIN (
        SELECT ticker,
               max(full_date) AS last_date,
               max_by(adj_close_used, full_date) AS last_price,
               max_by(cumulative_return, full_date) AS cumulative_return
        FROM mart_performance
        GROUP BY ticker
    ) USING (ticker)
"""


def publish_marts(warehouse: Warehouse) -> None:
    """Create or replace the mart views in the session's current database.

    The views store no data and reflect later rebuilds and merges by any session with the same catalog and database.
    They persist after the application exits if that catalog is a shared metastore.
    """
    spark = warehouse.spark
    tables = (*schemas.DIMENSIONS, *schemas.FACTS)
    view_names = {table.name: warehouse.view_name(table) for table in tables}
    run_concurrently(spark, [partial(warehouse.expose, table) for table in tables])
    statements = {
        name: Template(query).substitute(view_names) for name, query in MARTS.items()
    }
    run_concurrently(
        spark, [partial(define_view, spark, *view) for view in statements.items()]
    )


def scorecard(spark: SparkSession) -> DataFrame:
    """Return each ticker's latest price and risk metrics from the published views, ranked by volatility per sector."""
    metrics_df = materialize(spark.sql(_SCORECARD_SQL)).withColumn(
        "calm", -col("annualized_volatility")
    )
    ranked_df = with_rows_below(metrics_df, ["sector"], "calm")
    return ranked_df.selectExpr(
        "* EXCEPT (calm, rows_below, group_rows)", "rows_below + 1 AS volatility_rank"
    )
