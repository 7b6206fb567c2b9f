"""SparkSession setup and helpers for shared storage, checkpointing, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BEAN_INVOCATION = "(Ljavax/management/ObjectName;Ljava/lang/String;[Ljava/lang/Object;[Ljava/lang/String;)Ljava/lang/Object;"

# These settings do not affect results; they only improve performance or reduce console output.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run repeats many small plans. The next two settings let runs and restarted streams reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("quotemill").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach. Checkpoints go there too.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not configured_dir and not is_local:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quotemill-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result with its row count, using an observation to avoid a second pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so that later projections and counts of wide data can use column pruning."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_jvm_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the OS, like ``jcmd System.trim_native_heap``.

    Compiling many different plans briefly allocates hundreds of megabytes, which the C allocator then retains
    indefinitely. This is a no-op on JVMs that do not support the command.
    """
    java, javax = spark._jvm.java, spark._jvm.javax
    mbean_server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    # The class of ``mbean_server`` is JDK-internal, so look up the method on the public interface.
    signature = java.lang.invoke.MethodType.fromMethodDescriptorString(
        _BEAN_INVOCATION, None
    )
    interface = java.lang.Class.forName("javax.management.MBeanServer")
    method_handle = java.lang.invoke.MethodHandles.publicLookup().findVirtual(
        interface, "invoke", signature
    )
    with suppress(Py4JJavaError):
        method_handle.invokeWithArguments(
            [mbean_server, mbean_name, "systemTrimNativeHeap", None, None]
        )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection.

    For a chain of ``materialize`` steps, this limits peak disk usage to the largest step rather than the sum of all.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Partitions lost to executor failure are recomputed from lineage."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that small jobs use the cores that large jobs leave idle.

    Wait for all actions to finish, then return their results in order or raise the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a catalog view. ``CREATE OR REPLACE`` would drop it first, breaking concurrent readers."""
    command = (
        "ALTER VIEW" if spark.catalog.tableExists(name) else "CREATE VIEW IF NOT EXISTS"
    )
    spark.sql(f"{command} {name} AS {query}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as stage records. Using Arrow avoids starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
