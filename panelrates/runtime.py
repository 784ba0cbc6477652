"""Spark runtime utilities: shared temporary storage, checkpointing, caching and concurrent jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrates.sources.files import delete, delete_at_exit

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 10
# Delete shuffle files right after a write instead of waiting for garbage collection, and keep Arrow batches small.
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

Result = TypeVar("Result")

_scoped_temp_folders: ContextVar[list[str]] = ContextVar("short_lived_folders")
# Number of active ``frugally`` contexts using each (session, setting) pair.
_low_resource_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_low_resource_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which is accessible to all executors.

    The setting is required except in local mode, which falls back to a new temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlparse(configured_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} share"
        )
    folder = tempfile.mkdtemp(prefix="panelrates-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the shared folder."""
    folder = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_temp_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Checkpoints from ``materialize`` are retained."""
    folders = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            delete(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with partitioning that is stable across actions, without persisting any data.

    Otherwise Spark replans a scan's file partitions for each action, based on the cores available at the time.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


def write_scratch(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet to allow column pruning. The files are deleted on application exit."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, prefix)
    with frugally(spark):
        rows.write.parquet(folder, compression="zstd")
    delete_at_exit(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce disk and memory usage, without overriding explicit session config.

    Contexts may overlap across threads. The settings stay in effect until the last context exits.
    """
    with _low_resource_lock:
        keys = [
            key
            for key in _LOW_RESOURCE_SETTINGS
            if _low_resource_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in keys:
            spark.conf.set(key, _LOW_RESOURCE_SETTINGS[key])
            _low_resource_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _low_resource_lock:
            for key in keys:
                _low_resource_ref_counts[spark, key] -= 1
                if not _low_resource_ref_counts[spark, key]:
                    del _low_resource_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition small inputs to one partition per core for expensive row-wise work. Large inputs are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() * 2 > parallelism
        else rows.repartition(parallelism)
    )


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Convert Python rows to an Arrow table matching a Spark DDL schema."""
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
