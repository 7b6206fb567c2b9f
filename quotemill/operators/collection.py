"""Filtering of feed payloads to the requested entities before parsing.

The requested keys are counted and, if few enough, broadcast to avoid shuffling the large payloads.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.functions.text import normalize_code
from quotemill.operators.groups import broadcast_if_small
from quotemill.settings import HISTORY_START
from quotemill.sources.feeds import ParsedFeed
from quotemill.sources.indicator_feed import parse_indicator_payloads
from quotemill.sources.price_feed import validate_providers, parse_price_payloads


def collect_prices(
    payloads: DataFrame,
    tickers: DataFrame,
    providers: Iterable[str] | None = None,
    start: date = HISTORY_START,
    end: date | None = None,
) -> ParsedFeed:
    """Parse the payloads for the requested tickers into bars with normalized symbols.

    Args:
        payloads: Landed price responses.
        tickers: Requested tickers in the ``ticker`` column. They are normalized and deduplicated.
        providers: Providers to include. If ``None``, payloads from providers without a parser are rejected.
        start: Start date, inclusive.
        end: Optional end date, inclusive.
    """
    if providers is not None:
        payloads = payloads.filter(col("source").isin(*validate_providers(providers)))
    return parse_price_payloads(
        filter_requested_entities(payloads, "symbol", tickers, "ticker"), start, end
    )


def collect_indicators(
    payloads: DataFrame,
    catalog: DataFrame,
    start: date = HISTORY_START,
    end: date | None = None,
) -> ParsedFeed:
    """Parse the payloads for the catalog's indicators. An entry only needs a ``code`` to be collected."""
    return parse_indicator_payloads(
        filter_requested_entities(payloads, "indicator_code", catalog, "code"),
        start,
        end,
    )


def filter_requested_entities(
    df: DataFrame, entity_col: str, requested: DataFrame, key_col: str
) -> DataFrame:
    """Normalize ``entity_col`` and keep the rows that match a non-blank ``key_col`` value in ``requested``."""
    keys = (
        requested.select(normalize_code(key_col).alias(entity_col))
        .filter(col(entity_col) != "")
        .distinct()
    )
    normalized = df.withColumn(entity_col, normalize_code(entity_col))
    return normalized.join(broadcast_if_small(keys), entity_col, "left_semi").select(
        *df.columns
    )
