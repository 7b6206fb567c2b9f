"""Helpers for reading landing folders as streams and running streaming jobs that resume from checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.functions.dates import time_range_conditions
from quotemill.operators.groups import union_all
from quotemill.schemas import Table, ddl
from quotemill.session import run_concurrently, new_scratch_path
from quotemill.sources.files import Folder
from quotemill.sources.inputs import InputFolder
from quotemill.sources.warehouse import Batch, Warehouse

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def read_landing_stream(
    spark: SparkSession, folder: str, table: Table, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder. Files beyond ``max_batch_bytes`` are deferred to a later batch."""
    reader = spark.readStream.schema(ddl(table.columns))
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(folder)


def create_checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, name: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to the warehouse, alongside its output tables.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Batch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch. An interrupted batch is replayed on restart."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a stream with a new checkpoint can safely restart batch IDs at 0.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, Batch(f"{name}/{query_id}", batch_id))

    return (
        create_checkpointed_writer(stream, warehouse, name, every)
        .foreachBatch(on_batch)
        .start()
    )


def backfill(
    inputs: InputFolder,
    arrival_columns: Mapping[Table, str],
    start_query: Callable[..., StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay all rows of stored tables through a streaming job in their original arrival order.

    Rows are split by arrival time into chunks of roughly equal size. After each chunk lands, the job resumes from
    its checkpoint, processes all available data and stops.

    Args:
        inputs: Folder containing the source tables.
        arrival_columns: Maps each table to its non-null arrival timestamp column.
        start_query: Starts the job, given one stream per table.
        num_chunks: Target number of chunks. Rows with the same arrival timestamp stay in the same chunk.
    """
    spark = inputs.spark
    landing_path = new_scratch_path(spark, "landing")
    arrivals = union_all(
        inputs.read(table).select(unix_micros(column).alias("micros"))
        for table, column in arrival_columns.items()
    )
    quantiles = arrivals.approxQuantile(
        "micros", [chunk_id / num_chunks for chunk_id in range(1, num_chunks)], 0.01
    )
    boundaries = {_EPOCH + timedelta(microseconds=micros) for micros in quantiles}

    def stage_chunk(table: Table, chunk_id: int) -> None:
        chunk_df = inputs.read(table).filter(
            time_range_conditions(arrival_columns[table], boundaries)[chunk_id]
        )
        chunk_df.write.parquet(f"{landing_path}/{table.name}/draft-{chunk_id}")

    chunk_ids = range(len(boundaries) + 1)
    run_concurrently(
        spark,
        [
            partial(stage_chunk, table, chunk_id)
            for table in arrival_columns
            for chunk_id in chunk_ids
        ],
    )
    for chunk_id in chunk_ids:
        for table in arrival_columns:
            Folder(spark, f"{landing_path}/{table.name}").reveal(
                f"draft-{chunk_id}", f"wave-{chunk_id}"
            )
        streams = [
            read_landing_stream(spark, f"{landing_path}/{table.name}/wave-*", table)
            for table in arrival_columns
        ]
        start_query(*streams).awaitTermination()
