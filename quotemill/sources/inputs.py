"""Read the input folder, which holds one Parquet file or dataset per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import Table, ddl
from quotemill.sources.files import Folder

# Spark's minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


class InputFolder:
    """Reads input tables with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        """Read the full table."""
        return self.spark.read.schema(ddl(table.columns)).parquet(
            f"{self.path}/{table.name}.parquet"
        )

    def read_for_parsing(self, table: Table) -> DataFrame:
        """Read a payload table with at least one partition per core.

        Responses compress well, so a table too small to split can still be expensive to parse. Only small tables
        are repartitioned; large ones are parsed in their scan partitions without a shuffle.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            Folder(self.spark, self.path).size(f"{table.name}.parquet")
            < num_cores * _MIN_SPLIT_BYTES
        )
        payloads = self.read(table)
        return payloads.repartition(num_cores, "payload_id") if is_small else payloads
