"""Spark session setup, shared scratch storage and helpers for multi-pass jobs.

The library does not require a specific session configuration: results are the same in any time zone and with
ANSI mode on or off.
"""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType

from tripmarts.functions.columns import alias_columns
from tripmarts.sources.files import SharedPath

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming and iterative jobs checkpoint often and repeatedly run the same generated code.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Listing a few hundred date partitions does not justify a Spark job with one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Each open Parquet file buffers up to one compressed row group.
_OPEN_FILES_PER_TASK = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tripmarts").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def _create_local_temp_dir() -> str:
    """Create a local temporary directory that is deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="tripmarts-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = _create_local_temp_dir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    scratch_dir = (
        SharedPath(spark, _get_shared_dir(spark))
        / f"tripmarts-{purpose}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return str(scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage to truncate lineage and survive executor loss."""
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint an iteration's state and return it with the named aggregates computed over it."""
    rows = checkpoint(rows)
    return rows, rows.agg(*alias_columns(aggregates)).first()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage like ``checkpoint``, but write Parquet so later passes benefit from column pruning."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'rows')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the current SQL and Hadoop settings of ``spark``."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        if cloned_session.conf.isModifiable(key) or not key.startswith("spark."):
            cloned_session.conf.set(key, value)
    return cloned_session


def write_partitioned(rows: DataFrame, path: str, partition_column: str) -> None:
    """Write Parquet partitioned by ``partition_column``, using concurrent file writers to avoid a sort.

    By default Spark first sorts each task's uncompressed rows by partition, even if they all belong to one.
    Here a task keeps one file open per partition and sorts its remaining rows only if it hits the limit.
    """
    # This is only available as a session config, so clone the session to leave the caller's other writes unaffected.
    write_session = _clone_session(rows.sparkSession)
    view_name = f"rows_{uuid.uuid4().hex}"
    write_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK
    )
    rows.createGlobalTempView(view_name)
    try:
        view_df = write_session.table(
            f"{write_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        view_df.write.partitionBy(partition_column).parquet(path)
    finally:
        write_session.catalog.dropGlobalTempView(view_name)


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame of numbers and strings. Unlike ``createDataFrame``, this starts no Python workers."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.tvf.inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))


def run_concurrently[Result](
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently and wait for all; return their results or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
