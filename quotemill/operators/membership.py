"""Index membership history, reconstructed from all past roster fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    lower,
    max_by,
)

from quotemill.functions.dates import utc_day
from quotemill.functions.stats import TRADING_DAYS_PER_YEAR
from quotemill.functions.text import strip
from quotemill.operators.groups import join_many_to_many, deduplicate_by_key
from quotemill.session import materialize
from quotemill.sources.roster_feed import parse_roster_payloads, explode_roster_members


class RosterHistory:
    """Daily index snapshots, using the latest valid fetch per index and UTC day.

    Attributes:
        snapshots: One row per snapshot, numbered per index by ``snapshot_no``, with its ``day`` and the date of
            the index's next snapshot in ``next_day``. Members are excluded to keep sorting by day cheap.
        members: The same snapshots, each with its ``members`` array.
    """

    def __init__(self, payloads: DataFrame) -> None:
        valid_payloads = parse_roster_payloads(payloads).filter("reason IS NULL")
        fetches = materialize(
            valid_payloads.select(
                "payload_id", "index_source", "collected_at", "members"
            )
        )
        fetch_metadata = fetches.drop("members").withColumn(
            "day", utc_day("collected_at")
        )
        day_window = Window.partitionBy("index_source").orderBy("day")
        self.snapshots = deduplicate_by_key(
            fetch_metadata, ["index_source", "day"], ["collected_at", "payload_id"]
        ).select(
            "payload_id",
            "index_source",
            "day",
            F.row_number().over(day_window).alias("snapshot_no"),
            lead("day").over(day_window).alias("next_day"),
        )
        self.members = fetches.select("payload_id", "members").join(
            self.snapshots, "payload_id"
        )

    def periods(self) -> DataFrame:
        """Return one row per index, ticker and run of consecutive snapshots. ``valid_to`` is exclusive, or null if open."""
        return self._stays().drop("first_no", "last_no")

    def renamed_tickers(self) -> DataFrame:
        """Detect renames: one ticker leaves an index as another with the same company name joins it."""
        boundaries = self._stays().selectExpr(
            "index_source",
            "ticker",
            "stack(2, first_no, true, last_no, false) AS (snapshot_no, joined)",
        )
        named_boundaries = materialize(
            explode_roster_members(self.members)
            .withColumn("name", lower(strip("company_name")))
            .filter("name != ''")
            .join(boundaries, ["index_source", "ticker", "snapshot_no"])
            .select("index_source", "snapshot_no", "day", "name", "ticker", "joined")
            .distinct()
        )
        removals = named_boundaries.filter("NOT joined").selectExpr(
            "index_source",
            "snapshot_no + 1 AS snapshot_no",
            "name",
            "ticker AS old_ticker",
        )
        additions = named_boundaries.filter("joined").withColumnRenamed(
            "ticker", "new_ticker"
        )
        return (
            join_many_to_many(
                removals, additions, ["index_source", "snapshot_no", "name"]
            )
            .groupBy("old_ticker", "new_ticker")
            .agg(
                F.min("day").alias("first_seen"),
                count_distinct("index_source").alias("indices"),
            )
        )

    def turnover(self) -> DataFrame:
        """Count each snapshot's members, and the additions and removals since the previous snapshot."""
        changes = (
            self._stays()
            .selectExpr(
                "index_source", "stack(2, valid_from, 1, valid_to, -1) AS (day, step)"
            )
            .groupBy("index_source", "day")
            .agg(
                expr("count_if(step > 0) AS joined"),
                expr("count_if(step < 0) AS departed"),
            )
        )
        return (
            self.snapshots.join(changes, ["index_source", "day"], "left")
            .fillna(0, ["joined", "departed"])
            .selectExpr(
                "index_source",
                "day AS snapshot_day",
                "sum(joined - departed) OVER (PARTITION BY index_source ORDER BY day) AS members",
                "joined",
                "departed",
            )
        )

    def _stays(self) -> DataFrame:
        """Find continuous membership periods using the gaps-and-islands technique.

        Across consecutive snapshots, ``snapshot_no`` minus the ticker's row number is constant.
        """
        memberships = self.members.withColumn(
            "ticker", explode(array_distinct("members.ticker"))
        ).drop("members")
        row_number = F.row_number().over(
            Window.partitionBy("index_source", "ticker").orderBy("snapshot_no")
        )
        return (
            memberships.withColumn("absences", col("snapshot_no") - row_number)
            .groupBy("index_source", "ticker", "absences")
            .agg(
                F.min("day").alias("valid_from"),
                max_by("next_day", "snapshot_no").alias("valid_to"),
                count("*").alias("snapshots"),
                F.min("snapshot_no").alias("first_no"),
                F.max("snapshot_no").alias("last_no"),
            )
            .drop("absences")
        )


def compute_survivorship_bias(
    all_returns: DataFrame, symbols: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compare the return of the current roster with that of the point-in-time index members, per year.

    ``all_returns`` must include symbols that have left the roster. Each ticker's periods across all indices are
    collapsed to one per start date, so the array size is bounded by the calendar and the join does not fan out.
    """
    ticker_periods = (
        periods.groupBy("ticker", "valid_from")
        .agg(expr("max(coalesce(valid_to, DATE '9999-12-31')) AS valid_to"))
        .groupBy("ticker")
        .agg(expr("collect_list(struct(valid_from, valid_to)) AS spans"))
    )
    cohort_returns = (
        all_returns.filter("daily_return IS NOT NULL")
        .join(symbols.selectExpr("ticker", "true AS listed"), "ticker", "left")
        .join(ticker_periods, "ticker", "left")
        .selectExpr(
            "ticker",
            "full_date",
            "if(listed, daily_return, NULL) AS current",
            "if(exists(spans, s -> full_date >= s.valid_from AND full_date < s.valid_to), daily_return, NULL) historic",
        )
    )
    cohorts = ("current", "historic")
    common_days = (
        cohort_returns.groupBy("full_date")
        .agg(*(avg(name).alias(name) for name in cohorts))
        .dropna()
        .withColumn("year", expr("bigint(year(full_date))"))
    )
    annualized_returns = common_days.groupBy("year").agg(
        count("*").alias("days"),
        *(
            (avg(name) * TRADING_DAYS_PER_YEAR).alias(f"{name}_return")
            for name in cohorts
        ),
    )
    ticker_counts = (
        cohort_returns.join(
            broadcast(common_days.select("full_date", "year")), "full_date"
        )
        .groupBy("ticker", "year")
        .agg(*(F.max(name).alias(name) for name in cohorts))
        .groupBy("year")
        .agg(*(count(name).alias(f"{name}_tickers") for name in cohorts))
    )
    return annualized_returns.join(ticker_counts, "year").selectExpr(
        "year",
        "days",
        "current_tickers",
        "historic_tickers",
        "current_return",
        "historic_return",
        "current_return - historic_return AS bias",
    )
