"""Helpers for running vectorised Arrow UDFs on the executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.functions.columns import ColumnOrName
from panelrates.runtime import shared_folder
from panelrates.sources.files import write_bytes

Arrays = Iterator[pa.Array]
Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this package so that executors can import it without having it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: ColumnOrName
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF that receives one array per input column."""
    ship_library(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        with _release_arrow_memory_on_exit():
            return func(*arrays)

    return F.arrow_udf(apply, return_type)(*columns)


def apply_arrow_iterator_udf(
    func: Callable[[Arrays], Arrays], return_type: str, column: ColumnOrName
) -> Column:
    """Like ``apply_arrow_udf``, but ``func`` may consume several of a partition's arrays before yielding."""
    ship_library(SparkSession.active())

    def apply(arrays: Arrays) -> Arrays:
        with _release_arrow_memory_on_exit():
            yield from func(arrays)

    return F.arrow_udf(apply, return_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow record batches."""
    ship_library(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        with _release_arrow_memory_on_exit():
            yield from func(batches)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound the group size."""
    ship_library(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply, schema)


@contextmanager
def _release_arrow_memory_on_exit() -> Iterator[None]:
    """Release unused Arrow memory, since reused Python workers would otherwise retain their peak allocation."""
    yield
    pa.default_memory_pool().release_unused()
