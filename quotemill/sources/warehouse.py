"""Versioned Parquet tables under one root folder, with atomic commits.

Spark's overwrite mode deletes the old files before it writes new ones, so a failed job destroys the table. Here
every write goes to a new folder, and becomes visible only when a numbered version manifest lists it::

    <root>/<table>/data/<random id>/[period=<n>/]part-*.parquet
    <root>/<table>/versions/<number>.json

Readers use the latest version, so they never see partial output from an interrupted write. Upserts are merge-on-read:
each writes only its own rows, as a patch that supersedes existing rows with the same keys until ``compact`` merges it.
Data is never deleted or moved; ``unused_folders`` lists what a retention job may expire. Appends may run concurrently,
but any other change requires exclusive write access to the table.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quotemill.operators.groups import deduplicate_by_key
from quotemill.schemas import Table, conform_to_schema, ddl
from quotemill.session import define_view, new_scratch_path, create_small_dataframe
from quotemill.sources.files import Folder

# At this limit, existing patches are merged into the next one, which caps the number that readers must open.
MOST_PATCHES = 16

_PERIOD = "period"
_PATCH = "patch"


class Batch(NamedTuple):
    """Identifies a micro-batch of a named stream for idempotent writes. A table commits each batch at most once."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """Manifest of a table version: data folders, last committed batch per stream, schema and patches."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    columns: dict[str, str] = field(default_factory=dict)
    patches: list[str] = field(default_factory=list)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number <= self.batches.get(batch.stream, -1)

    def folders_of(self, periods: Collection[int] | None) -> list[str]:
        """Return the folders of the given period partitions, or all folders if ``periods`` is ``None``."""
        if periods is None:
            return self.folders
        suffixes = tuple(f"/{_PERIOD}={period}" for period in periods)
        return [folder for folder in self.folders if folder.endswith(suffixes)]


class Warehouse:
    """Reads and writes the tables under ``root``, which must be on storage shared by all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = Folder(spark, self.root)
        self._committing = threading.RLock()
        self._views_follow = True

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def version(self, table: Table) -> Version:
        """Return the table's current version, or version 0 if the table does not exist."""
        number = self._latest_number(table)
        return (
            Version(
                **json.loads(self._files.read_text(_version_file_path(table, number)))
            )
            if number
            else Version()
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created or written to."""
        return self._files.exists(_version_file_path(table, 1))

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given period partitions. Later writes do not affect the result."""
        return self._read_version(table, self.version(table), periods)

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders of a table, whether or not they are committed."""
        schema = ddl(table.stored_columns)
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{table.name}/{folder}" for folder in folders)
        )

    def stored_column_names(self, table: Table) -> list[str]:
        """Return the column names of the latest version, in order, excluding internal metadata columns."""
        return [
            name
            for name in self.version(table).columns
            if name not in table.bookkeeping
        ]

    def unused_folders(self, table: Table) -> list[str]:
        """List data folder paths not referenced by the current version: superseded data and uncommitted writes.

        A running query or write may still need one, so only those older than the longest job should be expired.
        """
        data_folders = [
            f"data/{name}" for name in self._files.names(f"{table.name}/data")
        ]
        folders = {
            leaf
            for folder in data_folders
            for leaf in self._period_folders(table, folder) or [folder]
        }
        version = self.version(table)
        return [
            f"{self.root}/{table.name}/{name}"
            for name in sorted(folders - {*version.folders, *version.patches})
        ]

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._commit(table, Version(), [])

    def stage(
        self, table: Table, df: DataFrame, is_balanced: bool = False
    ) -> list[str]:
        """Write rows in the table's schema without committing them, and return the new folders.

        Set ``is_balanced`` to skip rebalancing when a shuffle has just distributed the rows evenly. Each task then
        writes one file per period.
        """
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self.root}/{table.name}/{folder}"
        df = conform_to_schema(df, table.stored_columns)
        if table.period is None:
            df.write.parquet(path)
            return [folder]
        with_period = df.withColumn(_PERIOD, expr(table.period))
        if not is_balanced:
            # Rebalancing avoids small files, while still splitting a large period across as many tasks as needed.
            with_period = with_period.hint("rebalance", _PERIOD)
        # Sort by key so that readers can use Parquet statistics for data skipping.
        with_period.sortWithinPartitions(_PERIOD, *table.key).write.partitionBy(
            _PERIOD
        ).parquet(path)
        return self._period_folders(table, folder)

    def publish(
        self,
        table: Table,
        folders: Sequence[str],
        keep_stored: bool = False,
        batch: Batch | None = None,
    ) -> None:
        """Commit staged folders, overwriting the table or appending to it if ``keep_stored`` is set.

        The staged folders do not depend on existing data, so the commit is retried on a write conflict.
        """
        with self._committing:
            while True:
                base = self.version(table)
                retained = base if keep_stored else Version()
                try:
                    return self._commit(
                        table,
                        base,
                        [*retained.folders, *folders],
                        batch,
                        retained.patches,
                    )
                except FileExistsError:
                    if self.version(table).number == base.number:
                        raise

    def replace(self, table: Table, df: DataFrame, is_balanced: bool = False) -> None:
        """Overwrite the table, writing the rows through ``stage``. A failed write leaves existing data intact."""
        self.publish(table, self.stage(table, df, is_balanced))

    def append(self, table: Table, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows without modifying existing data."""
        if batch is None or not self.version(table).holds(batch):
            self.publish(table, self.stage(table, df), keep_stored=True, batch=batch)

    def compact(self, table: Table) -> None:
        """Merge a table's patches and consolidate the small folders left by appends, without changing its rows."""
        base = self.version(table)
        self._commit(table, base, self.stage(table, self._read_version(table, base)))

    def merge(
        self,
        table: Table,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite a small table with ``merge_fn(existing, incoming)``. A failure leaves the table unchanged."""
        base = self.version(table)
        if not base.holds(batch):
            self._commit(
                table,
                base,
                self.stage(table, merge_fn(self._read_version(table, base), incoming)),
                batch,
            )

    def upsert(self, table: Table, df: DataFrame, base: Version | None = None) -> None:
        """Upsert rows by key without rewriting existing data files. Keys must be unique and non-null.

        Raises:
            FileExistsError: If ``base``, the version the rows were derived from, is no longer the latest.
        """
        base = base or self.version(table)
        if not base.folders:
            return self._commit(table, base, self.stage(table, df))
        patch = conform_to_schema(df, table.stored_columns).withColumn(
            _PATCH, lit(base.number + 1)
        )
        prior_patches = base.patches
        if len(prior_patches) >= MOST_PATCHES:
            patch = deduplicate_by_key(
                patch.union(self._read_patches(table, prior_patches)),
                table.key,
                [_PATCH],
            )
            prior_patches = []
        folder = f"data/{uuid.uuid4().hex}"
        patch.sortWithinPartitions(*table.key).write.parquet(
            f"{self.root}/{table.name}/{folder}"
        )
        self._commit(table, base, base.folders, None, [*prior_patches, folder])

    def view_name(self, table: Table) -> str:
        """Return the table's view name in the Spark catalog, which is unique per warehouse."""
        return f"{table.name}_{hashlib.sha256(self._files.address.encode()).hexdigest()[:12]}"

    def expose(self, table: Table) -> None:
        """Register the table as a view in the Spark catalog. Subsequent commits refresh the view."""
        version = self.version(table)
        columns = ", ".join(table.stored_columns)
        key = ", ".join(table.key)

        def format_source(folders: Sequence[str]) -> str:
            return (
                f"parquet.`{self._files.address}/{table.name}/{{{','.join(folders)}}}`"
            )

        query = f"SELECT {columns} FROM {format_source(version.folders)}"
        if version.patches:
            query = f"""
                WITH patches AS (SELECT * FROM {format_source(version.patches)})
                {query} LEFT ANTI JOIN patches USING ({key})
                UNION ALL
                SELECT {columns}
                FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {_PATCH} DESC) AS place FROM patches)
                WHERE place = 1"""
        elif not version.folders:
            null_columns = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in table.stored_columns.items()
            )
            query = f"SELECT {', '.join(null_columns)} WHERE false"
        define_view(self.spark, self.view_name(table), query)

    @contextmanager
    def views_held(self) -> Iterator[None]:
        """Suspend automatic view refresh while updating several tables that must be exposed together."""
        self._views_follow = False
        try:
            yield
        finally:
            self._views_follow = True

    def _read_version(
        self, table: Table, version: Version, periods: Collection[int] | None = None
    ) -> DataFrame:
        folders = patched_folders = version.folders_of(periods)
        if not version.patches:
            return self.read_folders(table, folders)
        patches = self._read_patches(table, version.patches)
        if periods is not None:
            patches = patches.filter(expr(table.period).isin(*periods))
        if table.period is not None and len(folders) > 1:
            # Each key belongs to one period, so partitions without patches can skip the join and its shuffle.
            patched_folders = version.folders_of(
                [
                    row[0]
                    for row in patches.selectExpr(table.period).distinct().collect()
                ]
            )
        unaffected = self.read_folders(
            table, [folder for folder in folders if folder not in patched_folders]
        )
        unmatched = self.read_folders(table, patched_folders).join(
            patches, list(table.key), "left_anti"
        )
        return unaffected.unionByName(unmatched).union(
            deduplicate_by_key(patches, table.key, [_PATCH]).drop(_PATCH)
        )

    def _read_patches(self, table: Table, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(ddl({**table.stored_columns, _PATCH: "int"}))
        return reader.parquet(
            *(f"{self.root}/{table.name}/{folder}" for folder in folders)
        )

    def _period_folders(self, table: Table, folder: str) -> list[str]:
        names = self._files.names(f"{table.name}/{folder}")
        return [f"{folder}/{name}" for name in names if name.startswith(f"{_PERIOD}=")]

    def _commit(
        self,
        table: Table,
        base: Version,
        folders: Sequence[str],
        batch: Batch | None = None,
        patches: Sequence = (),
    ) -> None:
        batches = (
            {**base.batches, batch.stream: batch.number} if batch else base.batches
        )
        version = Version(
            base.number + 1, list(folders), batches, table.stored_columns, list(patches)
        )
        with self._committing:
            self._files.publish_text(
                _version_file_path(table, version.number), json.dumps(asdict(version))
            )
            if self._views_follow and self.spark.catalog.tableExists(
                self.view_name(table)
            ):
                self.expose(table)

    def _latest_number(self, table: Table) -> int:
        """Binary search for the latest version number, to avoid listing a long history. Numbers are contiguous."""
        low, high = 0, 1
        while self._files.exists(_version_file_path(table, high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(_version_file_path(table, mid)):
                low = mid
            else:
                high = mid
        return low


def _version_file_path(table: Table, number: int) -> str:
    return f"{table.name}/versions/{number:08d}.json"
