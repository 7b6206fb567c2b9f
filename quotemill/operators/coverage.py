"""Profiling, completeness and timeliness checks for collected data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    trunc,
    xxhash64,
)

from quotemill.functions.dates import (
    date_sequence,
    is_weekday,
    utc_day,
    utc_month,
    weekday_number,
    in_date_range,
)
from quotemill.functions.text import normalize_code
from quotemill.operators.dimensions import normalize_roster, with_symbol_attributes
from quotemill.operators.groups import join_lookup, union_all
from quotemill.operators.series import date_ordered_window
from quotemill.session import materialize
from quotemill.settings import DateRange

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_BUCKETS = 1024


def profile_table(
    df: DataFrame, table_name: str, group_col: str, entity_col: str
) -> DataFrame:
    """Compute row counts, distinct entity counts and date ranges per ``group_col`` value, plus a grand total row."""
    date_col = col("date") if "date" in df.columns else lit(None).cast("date")
    per_entity = df.groupBy(
        col(group_col).alias("group_value"), col(entity_col).alias("entity")
    ).agg(
        count("*").alias("row_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.max("collected_at").alias("last_collected_at"),
    )
    metrics = (
        expr("coalesce(sum(row_count), 0) AS row_count"),
        count_distinct("entity").alias("entities"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("last_collected_at").alias("last_collected_at"),
    )
    per_group = (
        per_entity.groupBy("group_value")
        .agg(*metrics)
        .selectExpr("false AS is_total", "*")
    )
    total = per_entity.agg(*metrics).selectExpr("true AS is_total", "*")
    return union_all([per_group, total]).select(
        lit(table_name).alias("table_name"), "*"
    )


def sample_head_and_tail(
    df: DataFrame, order_by: list[str], num_rows: int = 3
) -> DataFrame:
    """Return the first and last ``num_rows`` rows in sort order as a preview, labelled in the ``sample`` column."""
    head = df.orderBy(*order_by).limit(num_rows).selectExpr("'head' AS sample", "*")
    tail = (
        df.orderBy(*map(desc, order_by))
        .limit(num_rows)
        .selectExpr("'tail' AS sample", "*")
    )
    return head.unionByName(tail)


def _aggregate_by_raw_symbol(raw_prices: DataFrame) -> DataFrame:
    """Aggregate by raw symbol, so each distinct value is normalized once rather than on every row."""
    per_symbol = raw_prices.groupBy("symbol").agg(
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_symbol.withColumn("ticker", coalesce(normalize_code("symbol"), lit("")))


def find_missing_tickers(raw_prices: DataFrame, roster: DataFrame) -> DataFrame:
    """Find roster tickers with no exact symbol match, and count the rows that match only after normalization."""
    expected = (
        normalize_roster(roster)
        .groupBy("ticker")
        .agg(count_distinct("index_source").alias("index_count"))
    )
    collected = (
        _aggregate_by_raw_symbol(raw_prices)
        .groupBy("ticker")
        .agg(
            expr("any(symbol = ticker) AS exact"), F.sum("row_count").alias("row_count")
        )
    )
    return (
        expected.join(collected, "ticker", "left")
        .filter("exact IS NOT TRUE")
        .selectExpr("ticker", "index_count", "coalesce(row_count, 0) AS respelled_rows")
    )


def find_unmatched_symbols(raw_prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """Find collected symbols not on the roster, with any ticker they match after replacing dots with dashes."""
    tickers = symbols.select("ticker")
    unmatched = (
        _aggregate_by_raw_symbol(raw_prices)
        .groupBy("ticker")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter("ticker != ''")
        .join(tickers, "ticker", "left_anti")
        .withColumnRenamed("ticker", "symbol")
    )
    return unmatched.join(
        tickers.toDF("roster_match"),
        expr("roster_match = replace(symbol, '.', '-')"),
        "left",
    )


def count_bar_dispositions(
    raw_prices: DataFrame, symbols: DataFrame, days: DateRange
) -> DataFrame:
    """Count the raw bars loaded into the fact table and those dropped, by collection month and reason.

    Deduplication keeps exactly one version of each bar, and only its collection month matters here. No sort is
    therefore needed: raw rows and each bar's latest collection are both counted per ticker and month.
    """
    versions = raw_prices.select(
        normalize_code("symbol").alias("ticker"),
        "date",
        "collected_at",
        expr("symbol IS NULL OR date IS NULL AS has_null_key"),
        in_date_range("date", days.start, days.end).alias("in_calendar"),
    )
    group_cols = ("ticker", "has_null_key", "in_calendar")
    latest = (
        versions.filter("in_calendar")
        .groupBy(*group_cols, "date")
        .agg(F.max("collected_at").alias("collected_at"))
    )
    counts = (
        union_all(
            [
                versions.withColumn("is_bar", lit(False)),
                latest.withColumn("is_bar", lit(True)),
            ]
        )
        .groupBy(*group_cols, utc_month("collected_at").alias("collected_month"))
        .agg(expr("count_if(NOT is_bar) AS versions"), expr("count_if(is_bar) AS bars"))
        .join(symbols.selectExpr("ticker", "true AS listed"), "ticker", "left")
        .selectExpr(
            "*",
            """CASE WHEN has_null_key THEN 'null_key'
                    WHEN listed IS NULL THEN 'off_roster'
                    WHEN NOT in_calendar THEN 'out_of_calendar'
                    ELSE 'superseded' END AS dropped_as""",
            "if(listed, bars, 0) AS kept",
        )
    )
    return (
        counts.selectExpr(
            "*",
            "stack(2, 'kept', kept, dropped_as, versions - kept) AS (disposition, row_count)",
        )
        .filter("row_count > 0")
        .groupBy("collected_month", "disposition")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("count(DISTINCT nullif(ticker, '')) AS symbols"),
        )
    )


def find_session_gaps(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Find runs of trading sessions where a ticker has no bar but other tickers in its market do.

    A gaps-and-islands approach avoids cross joining tickers and sessions. One pass reduces each ticker to a few
    islands of consecutive weekdays. These define the session calendar, and a gap can only start where an island ends.
    """
    weekdays_skipped = weekday_number("full_date") - row_number().over(
        date_ordered_window("ticker")
    )
    islands = (
        bars.filter(is_weekday("full_date"))
        .withColumn("skipped", weekdays_skipped)
        .groupBy("ticker", "skipped")
        .agg(
            F.min("full_date").alias("began_on"), F.max("full_date").alias("full_date")
        )
        .withColumn("resumed_on", lead("began_on").over(date_ordered_window("ticker")))
    )
    islands = materialize(with_symbol_attributes(islands, symbols, "market"))
    sessions = materialize(_build_session_calendar(islands))
    resume_sessions = sessions.selectExpr(
        "market",
        "full_date AS resumed_on",
        "number AS resumed_number",
        "previous_session AS last_missed",
    )
    gaps = join_lookup(islands, sessions, ["market", "full_date"]).filter(
        "next_session IS NOT NULL AND NOT next_session <=> resumed_on"
    )
    return join_lookup(
        gaps, resume_sessions, ["market", "resumed_on"], how="left"
    ).selectExpr(
        "ticker",
        "market",
        "next_session AS gap_start",
        "coalesce(last_missed, last_session) AS gap_end",
        "coalesce(resumed_number - 1, session_count) - number AS sessions_missed",
        "resumed_on IS NULL AS is_open",
    )


def _build_session_calendar(islands: DataFrame) -> DataFrame:
    """Number the weekdays covered by each market's islands and add the previous and next session dates."""
    longest = islands.groupBy("market", "began_on").agg(
        F.max("full_date").alias("ended_on")
    )
    dates = longest.select(
        "market", explode(date_sequence("began_on", "ended_on")).alias("full_date")
    )
    ordered_window = date_ordered_window("market")
    market_window = Window.partitionBy("market")
    return (
        dates.filter(is_weekday("full_date"))
        .distinct()
        .withColumns(
            {
                "number": row_number().over(ordered_window),
                "previous_session": lag("full_date").over(ordered_window),
                "next_session": lead("full_date").over(ordered_window),
                "session_count": count("*").over(market_window),
                "last_session": F.max("full_date").over(market_window),
            }
        )
    )


def estimate_provider_coverage(raw_prices: DataFrame) -> DataFrame:
    """Estimate distinct symbols and bars per provider and month. Monthly sketches are merged into period ``all``."""
    valid = (
        raw_prices.filter("date IS NOT NULL")
        .withColumn("symbol", normalize_code("symbol"))
        .filter("symbol != ''")
    )
    monthly = valid.groupBy("source", utc_month("collected_at").alias("month")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
        hll_sketch_agg(xxhash64("symbol", "date"), _SKETCH_BITS).alias("bars"),
    )
    return (
        monthly.withColumn(
            "period", expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
        )
        .groupBy("source", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("symbols", "bars")
            ),
        )
    )


def find_frequent_symbols(raw_prices: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every symbol with at least ``min_share`` of all rows, and none with less than half that share.

    A single pass builds fixed-size frequent-items sketches, so the long tail of rare symbols is never shuffled. They
    are merged in two stages so that no task receives every sketch. The estimation error is below a tenth of
    ``min_share``, and the cutoff is midway between the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = 20 * top_k
    sketches = (
        raw_prices.select(coalesce(normalize_code("symbol"), lit("")).alias("symbol"))
        .filter("symbol != ''")
        .withColumn("merger", pmod(spark_partition_id(), lit(_SKETCH_MERGE_BUCKETS)))
        .groupBy("merger")
        .agg(
            count("*").alias("row_count"),
            expr(f"approx_top_k_accumulate(symbol, {max_tracked}) AS sketch"),
        )
    )
    # Without a grouping key an empty partition would yield an empty sketch, which Spark 4.1 fails to serialize.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("row_count").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    return merged.selectExpr(
        f"inline_outer(approx_top_k_estimate(sketch, {top_k})) AS (symbol, estimated_rows)",
        "total_rows",
    ).filter(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))


def delivery_delays(
    raw_prices: DataFrame, days: DateRange, allowed_delay_days: int = 1
) -> DataFrame:
    """Summarize the delay from each bar's trading date to its first collection, per provider and trading month."""
    first_arrivals = (
        raw_prices.filter(in_date_range("date", days.start, days.end))
        .groupBy("source", normalize_code("symbol").alias("ticker"), "date")
        .agg(datediff(utc_day(F.min("collected_at")), "date").alias("delay"))
        .filter("ticker != ''")
    )
    return first_arrivals.groupBy(
        "source", trunc("date", "month").alias("trading_month")
    ).agg(
        count("*").alias("bars"),
        count_if(col("delay") > allowed_delay_days).alias("late_bars"),
        avg("delay").alias("mean_delay_days"),
        F.max("delay").alias("max_delay_days"),
    )
