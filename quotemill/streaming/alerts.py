"""Streaming alerts from the two audit logs, raised when a stage and a check both fail or warn in the same run.

No match may be lost, however late either row arrives, so state can never be evicted. Failure and warning events are
therefore stored in a warehouse table instead of streaming state, and each batch reads only those close to it in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.groups import join_many_to_many, union_all
from quotemill.schemas import Table
from quotemill.session import materialize
from quotemill.sources.warehouse import Batch, Warehouse
from quotemill.streaming.runner import start_foreach_batch

ALERT_HOURS = 6

# Events are grouped into time buckets of ALERT_HOURS, so a stage's checks fall in the same bucket or the next.
_SPAN_MICROS = ALERT_HOURS * 3_600_000_000
_SPANS_PER_PERIOD = 400
_STAGE_COLUMNS = ("log_id", "stage", "status")
_CHECK_COLUMNS = ("check_id", "check_type", "target_table", "result")

RUN_ALERTS = Table(
    "run_alerts",
    dict.fromkeys(
        (
            "log_id",
            "check_id",
            "execution_id",
            *_STAGE_COLUMNS[1:],
            *_CHECK_COLUMNS[1:],
        ),
        "string",
    ),
)
TROUBLED_ROWS = Table(
    "troubled_rows",
    dict(
        execution_id="string",
        micros="bigint",
        span="bigint",
        **dict.fromkeys((*_STAGE_COLUMNS, *_CHECK_COLUMNS), "string"),
    ),
    period=f"floor(span / {_SPANS_PER_PERIOD})",
)


def troubled_rows(stages: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the stages and checks with a failure or warning, in the ``TROUBLED_ROWS`` schema."""
    event_dfs = [
        stages.filter("status IN ('failure', 'warning')").withColumn(
            "micros", unix_micros("started_at")
        ),
        checks.filter("result IN ('warn', 'fail')").withColumn(
            "micros", unix_micros("checked_at")
        ),
    ]
    bucketed = (
        union_all(event_dfs)
        .filter("micros IS NOT NULL")
        .withColumn("span", expr(f"micros div {_SPAN_MICROS}"))
    )
    return bucketed.select(*TROUBLED_ROWS.columns)


def find_new_alerts(new_events: DataFrame, prior_events: DataFrame) -> DataFrame:
    """Join each stage to its run's checks within the next ``ALERT_HOURS``, keeping pairs where either row is new."""
    events = union_all(
        [
            new_events.withColumn("is_new", lit(True)),
            prior_events.withColumn("is_new", lit(False)),
        ]
    )
    checks = events.filter("result IS NOT NULL").drop(*_STAGE_COLUMNS)
    stages = events.filter("status IS NOT NULL").selectExpr(
        "execution_id",
        *_STAGE_COLUMNS,
        "micros AS started",
        "is_new AS is_new_stage",
        "explode(array(span, span + 1)) AS span",
    )
    pairs = join_many_to_many(checks, stages, ["execution_id", "span"])
    new_alerts = pairs.filter(
        f"(is_new OR is_new_stage) AND micros - started BETWEEN 0 AND {_SPAN_MICROS}"
    )
    return new_alerts.select(*RUN_ALERTS.columns)


def start_run_alerts(
    stages: DataFrame, checks: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that appends each alert to ``RUN_ALERTS`` exactly once.

    Alerts are committed before their source events, so a replayed batch never treats its own rows as prior events.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_events = materialize(batch_df)
        candidate_buckets = new_events.selectExpr(
            "explode(sequence(span - 1, span + 1)) AS span"
        )
        bounds = candidate_buckets.selectExpr(
            "min(span)", "max(span)", f"collect_set({TROUBLED_ROWS.period})"
        )
        min_bucket, max_bucket, periods = bounds.first()
        prior_events = warehouse.read(TROUBLED_ROWS, periods).filter(
            col("span").between(min_bucket, max_bucket)
        )
        warehouse.append(RUN_ALERTS, find_new_alerts(new_events, prior_events), batch)
        warehouse.append(TROUBLED_ROWS, new_events, batch)

    return start_foreach_batch(
        troubled_rows(stages, checks), warehouse, "troubled_runs", process_batch, every
    )
