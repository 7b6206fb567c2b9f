"""Streaming ingestion of price responses."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.groups import union_all
from quotemill.schemas import PAYLOAD_QUARANTINE, RAW_DAILY_PRICE, Table
from quotemill.session import cached, run_concurrently
from quotemill.sources.price_feed import parse_price_payloads
from quotemill.sources.warehouse import Batch, Warehouse
from quotemill.streaming.runner import start_foreach_batch

# A valid response may contain no bars, in which case its receipt is the only record that it was processed.
PAYLOAD_RECEIPTS = Table(
    "payload_receipts",
    dict(
        payload_id="bigint", symbol="string", source="string", collected_at="timestamp"
    ),
)


def start_payload_ingest(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each response's bars to the raw price table, or quarantine the response, exactly once.

    Each table commits the batch ID atomically with its rows, so when an interrupted batch is replayed, only the
    tables that have not yet committed it are written.
    """
    feed = parse_price_payloads(payloads)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            parsed = replace(feed, outcomes=batch_df)
            append_tasks = [
                partial(warehouse.append, RAW_DAILY_PRICE, parsed.records, batch),
                partial(warehouse.append, PAYLOAD_QUARANTINE, parsed.rejects, batch),
                partial(warehouse.append, PAYLOAD_RECEIPTS, parsed.accepted, batch),
            ]
            run_concurrently(warehouse.spark, append_tasks)

    return start_foreach_batch(
        feed.outcomes, warehouse, "payload_ingest", write_batch, every
    )


def build_ingest_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the ingestion status and bar statistics for each response, based on the warehouse tables."""
    statuses = union_all(
        [
            warehouse.read(PAYLOAD_RECEIPTS).selectExpr(
                "payload_id", "symbol", "source", "'parsed' AS status"
            ),
            warehouse.read(PAYLOAD_QUARANTINE)
            .filter("feed = 'price'")
            .selectExpr(
                "payload_id", "entity AS symbol", "source", "'rejected' AS status"
            ),
        ]
    )
    bar_stats = (
        warehouse.read(RAW_DAILY_PRICE)
        .groupBy("payload_id")
        .agg(
            count("*").alias("bars"),
            expr("count_if(close IS NULL) AS null_closes"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return statuses.join(bar_stats, "payload_id", "left").fillna(
        0, ["bars", "null_closes"]
    )
