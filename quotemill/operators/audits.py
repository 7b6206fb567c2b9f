"""Data quality audits for constraints that storage does not enforce and for revisions between collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    percentile,
    row_number,
    try_divide,
    when,
)

from quotemill.functions.numbers import finite_or_null, relative_change
from quotemill.operators.facts import BAR_PRECEDENCE
from quotemill.operators.groups import join_lookup, deduplicate_by_key
from quotemill.operators.series import date_ordered_window
from quotemill.session import materialize


def count_key_violations(
    df: DataFrame,
    table_name: str,
    entity_col: Column,
    date_col: Column,
    known_entities: DataFrame,
    known_dates: DataFrame,
    close_col: str | None = None,
) -> DataFrame:
    """Count the rows that violate each integrity rule in a single table scan.

    Args:
        df: Raw table or fact table to audit.
        table_name: Table name to report in the result.
        entity_col: Entity part of the composite key.
        date_col: Date part of the composite key.
        known_entities: Single-column DataFrame of the distinct values allowed in ``entity_col``.
        known_dates: Single-column DataFrame with one row per calendar day, so it is small enough to broadcast.
        close_col: Optional column whose values must be positive.
    """
    per_key = df.groupBy(entity_col.alias("entity"), date_col.alias("day")).agg(
        count("*").alias("copies"),
        count_if(finite_or_null(close_col) <= 0 if close_col else lit(False)).alias(
            "bad_closes"
        ),
    )
    key_rules = {
        "null_key": "if(entity IS NULL OR day IS NULL, copies, 0)",
        "duplicate_key": "if(entity IS NULL OR day IS NULL, 0, copies - 1)",
        "unknown_date": "if(day IS NOT NULL AND known_day IS NULL, copies, 0)",
        **({"non_positive_close": "bad_closes"} if close_col else {}),
    }
    per_entity = (
        per_key.join(
            broadcast(known_dates.toDF("known_day")), F.expr("day = known_day"), "left"
        )
        .groupBy("entity")
        .agg(
            F.sum("copies").alias("copies"),
            *(F.expr(f"sum({expr}) AS {rule}") for rule, expr in key_rules.items()),
        )
        .join(
            known_entities.toDF("known_entity"), F.expr("entity = known_entity"), "left"
        )
        .withColumn(
            "unknown_entity",
            F.expr("if(entity IS NOT NULL AND known_entity IS NULL, copies, 0)"),
        )
    )
    rules = [*key_rules, "unknown_entity"]
    totals = per_entity.selectExpr(
        *(f"coalesce(sum({rule}), 0) AS {rule}" for rule in rules)
    )
    return totals.unpivot([], rules, "rule", "violations").select(
        lit(table_name).alias("table_name"),
        "*",
        F.expr("if(violations = 0, 'pass', 'warn') AS result"),
    )


def find_revised_closes(versions: DataFrame, symbols: DataFrame) -> DataFrame:
    """Find bars of roster tickers whose close differs between versions. Null counts as a distinct value."""
    per_close = versions.groupBy("ticker", "full_date", "close_price").agg(
        count("*").alias("copies"),
        F.min("collected_at").alias("first_at"),
        F.max("collected_at").alias("last_at"),
    )
    per_bar = per_close.groupBy("ticker", "full_date").agg(
        F.sum("copies").alias("versions"),
        count("*").alias("distinct_closes"),
        F.expr(
            "max(struct(-unix_micros(first_at) AS age, close_price)).close_price AS first_close"
        ),
        F.expr("max(struct(last_at, close_price)).close_price AS final_close"),
        F.min("first_at").alias("first_collected_at"),
        F.max("last_at").alias("last_collected_at"),
    )
    return (
        per_bar.filter("distinct_closes > 1")
        .join(symbols.select("ticker"), "ticker")
        .select(
            "ticker",
            "full_date",
            "versions",
            "distinct_closes",
            "first_close",
            "final_close",
            relative_change("final_close", "first_close").alias("revision"),
            "first_collected_at",
            "last_collected_at",
        )
    )


def reconcile_bars(versions: DataFrame, fetched: DataFrame) -> DataFrame:
    """Reconcile the latest stored ``versions`` against newly fetched bars and return match statistics per ticker.

    Only each ticker's fetched date range is compared. The rest of the history is filtered out before any shuffle.
    """

    def pack_values(bars: DataFrame, alias: str) -> DataFrame:
        return bars.selectExpr(
            "ticker", "full_date", f"struct(close_price, volume) AS {alias}"
        )

    keys = ["full_date", "ticker"]
    bounds = [
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
    ]
    fetched = materialize(pack_values(fetched, "fetched"))
    with_bounds = join_lookup(
        versions, fetched.groupBy("ticker").agg(*bounds), ["ticker"]
    )
    stored = deduplicate_by_key(
        with_bounds.filter("full_date BETWEEN first_date AND last_date"),
        keys,
        BAR_PRECEDENCE,
    )
    return (
        pack_values(stored, "stored")
        .join(fetched, keys, "full")
        .groupBy("ticker")
        .agg(
            *bounds,
            F.expr("count_if(stored = fetched) AS matched"),
            F.expr("count_if(stored != fetched) AS mismatched"),
            F.expr("count_if(fetched IS NULL) AS only_stored"),
            F.expr("count_if(stored IS NULL) AS only_fetched"),
            F.expr("avg(int(stored = fetched)) AS match_rate"),
            F.expr(
                "max(abs(stored.close_price - fetched.close_price)) AS max_close_diff"
            ),
        )
    )


def find_return_outliers(returns: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Find returns more than ``threshold`` median absolute deviations from their ticker's median return."""
    window = Window.partitionBy("ticker")
    return (
        returns.filter("daily_return IS NOT NULL")
        .withColumn(
            "deviation",
            col("daily_return") - percentile("daily_return", 0.5).over(window),
        )
        .withColumn(
            "score",
            try_divide("deviation", percentile(F.abs("deviation"), 0.5).over(window)),
        )
        .filter(F.abs("score") > threshold)
        .select("ticker", "full_date", "price", "daily_return", "score")
    )


def find_stale_prices(prices: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of unchanged prices, which suggest a trading halt or a stale feed. Null prices are skipped.

    Each run is derived from its first and last rows, because grouping would hold state in memory for nearly every bar.
    """
    window = date_ordered_window("ticker")
    price = col("price")
    flagged = prices.filter("price IS NOT NULL").select(
        "ticker",
        "full_date",
        "price",
        row_number().over(window).alias("place"),
        (~price.eqNullSafe(lag(price).over(window))).alias("opens"),
        (~price.eqNullSafe(lead(price).over(window))).alias("closes"),
    )

    def run_end(column: str) -> Column:
        return when(col("closes"), col(column)).otherwise(lead(column).over(window))

    return (
        flagged.filter("opens != closes" if min_rows > 1 else "opens OR closes")
        .withColumns(
            {
                "last_date": run_end("full_date"),
                "bars": (run_end("place") - col("place") + 1).cast("long"),
            }
        )
        .filter(col("opens") & (col("bars") >= min_rows))
        .select(
            "ticker", col("full_date").alias("first_date"), "last_date", "bars", "price"
        )
    )
