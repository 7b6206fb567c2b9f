"""Build the ticker roster: select a source per enabled index, then apply manual overrides and the ticker limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, coalesce, col, expr, isnotnull, lit, when

from quotemill.functions.text import normalize_ticker
from quotemill.operators.groups import (
    deduplicate_by_key,
    get_top_n_per_group,
    union_all,
    with_running_total,
)
from quotemill.settings import DEFAULT_MARKET
from quotemill.sources.roster_feed import (
    HOLDINGS_LAYOUTS,
    LAYOUTS,
    parse_roster_payloads,
    explode_roster_members,
)

# Roster labels for manually included tickers, and values used in the configuration tables.
EXTRA_INDEX = "EXTRA"
EXTRA_SOURCE = "manual"
HOLDINGS_SOURCE = "etf_holdings"
INCLUDE_LIST = "include_extra"
EXCLUDE_LIST = "exclude"

ROSTER_COLUMNS = (
    "ticker",
    "company_name",
    "sector",
    "market",
    "index_source",
    "weight",
    "source",
)


def parse_candidate_sources(index_config: DataFrame, payloads: DataFrame) -> DataFrame:
    """Parse the latest page of each enabled index and, if configured, its ETF's latest holdings file.

    Older payloads are dropped before parsing and never used as a fallback. An index without payloads gets one row
    with a null payload.
    """
    supported_payloads = payloads.filter(col("layout").isin(*LAYOUTS)).withColumn(
        "fund", when(col("layout").isin(*HOLDINGS_LAYOUTS), col("source"))
    )
    latest_payloads = deduplicate_by_key(
        supported_payloads, ["index_source", "fund"], ["collected_at", "payload_id"]
    )
    indices = index_config.filter("enabled").select(
        "index_id",
        "index_source",
        coalesce("market", lit(DEFAULT_MARKET)).alias("market"),
        col("source").eqNullSafe(HOLDINGS_SOURCE).alias("wants_holdings"),
        "etf",
    )
    join_condition = expr(
        "index_source = fetched_for AND (fund IS NULL OR (wants_holdings AND fund = etf))"
    )
    candidates = indices.join(
        latest_payloads.withColumnRenamed("index_source", "fetched_for"),
        join_condition,
        "left",
    )
    return parse_roster_payloads(candidates).drop(
        "fetched_for", "etf", "wordings", "headers", "places"
    )


def select_roster_sources(candidates: DataFrame) -> DataFrame:
    """Select one source per enabled index, preferring parsed holdings to a parsed page. ``outcome`` records which."""
    flagged = candidates.withColumn("readable", isnotnull("members"))
    return deduplicate_by_key(
        flagged, ["index_source", "index_id"], ["readable", "fund"]
    ).selectExpr(
        "index_id",
        "index_source",
        "market",
        """CASE WHEN NOT readable THEN 'failed'
                WHEN fund IS NOT NULL THEN 'holdings'
                WHEN wants_holdings THEN 'fallback'
                ELSE 'page' END AS outcome""",
        "if(readable, payload_id, NULL) AS payload_id",
        "if(readable, source, NULL) AS source",
        "bigint(if(readable, size(members), 0)) AS member_rows",
        "members",
    )


def assemble_roster(selected_sources: DataFrame, overrides: DataFrame) -> DataFrame:
    """Combine the members of all parsed indices, add manual inclusions not yet present and remove exclusions.

    ``position`` defines the roster order: by index, then source row order, with inclusions last. If no index could be
    parsed, the roster is empty and omits inclusions, so a stored roster is not overwritten by a handful of tickers.
    """
    members = explode_roster_members(selected_sources).withColumn(
        "position", expr("struct(false AS is_extra, index_id AS list_no, row_no)")
    )
    valid_overrides = overrides.withColumn("ticker", normalize_ticker("ticker")).filter(
        "ticker != ''"
    )
    inclusions = (
        valid_overrides.filter(
            (col("list_name") == INCLUDE_LIST)
            & selected_sources.filter("members IS NOT NULL").exists()
        )
        .groupBy("ticker")
        .agg(
            expr(
                "struct(true AS is_extra, min(override_id) AS list_no, 1 AS row_no) AS position"
            )
        )
        .join(members.select("ticker").distinct(), "ticker", "left_anti")
        .withColumns(
            {
                "market": lit(DEFAULT_MARKET),
                "index_source": lit(EXTRA_INDEX),
                "source": lit(EXTRA_SOURCE),
            }
        )
    )
    exclusions = valid_overrides.filter(col("list_name") == EXCLUDE_LIST).select(
        "ticker"
    )
    roster = union_all([members.select(*ROSTER_COLUMNS, "position"), inclusions])
    return roster.join(exclusions, "ticker", "left_anti")


def limit_distinct_tickers(roster: DataFrame, cap: int = 0) -> DataFrame:
    """Deduplicate by ticker, keeping the lowest ``position``, and return the first ``cap`` rows (0 for no limit)."""
    deduplicated = get_top_n_per_group(roster, ["ticker"], [asc("position")], 1).drop(
        "place"
    )
    return deduplicated.orderBy("position").limit(cap) if cap else deduplicated


def rank_selected_tickers(roster: DataFrame, cap: int = 0) -> DataFrame:
    """Return the result of ``limit_distinct_tickers`` with a 1-based row number, ``pick_no``."""
    selected = limit_distinct_tickers(roster, cap)
    if cap:
        return selected.withColumn(
            "pick_no", expr("row_number() OVER (ORDER BY position)")
        )
    running_counts = with_running_total(
        selected.withColumn("one", lit(1)), [], ["position"], "one"
    )
    return running_counts.select(
        *selected.columns, expr("int(total_before + 1) AS pick_no")
    )
