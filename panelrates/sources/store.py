"""Versioned Parquet tables that are safe against interrupted or retried jobs.

Every write goes to a new directory, ``<table>/<version>-<attempt>``, and is committed only once an empty marker of
the same name exists in ``<table>/_finished/<version>``. Nothing is overwritten or deleted, so partial writes are
never read, and a table can be rebuilt from its own previous version. Versions are contiguous and start at 0, so the
latest is found by binary search, without listing the others. Each table supports only one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelrates.runtime import run_concurrently, create_dataframe
from panelrates.sources.files import (
    create_marker,
    list_names,
    make_folder,
    move,
    read_bytes,
    write_bytes,
)

_MARKERS = "_finished"
_SCHEMA = "_schema"


@dataclass(frozen=True)
class StoredTable:
    """A directory of versioned writes, read either as snapshots (latest only) or as appended batches (all)."""

    spark: SparkSession
    folder: str

    def n_finished(self) -> int:
        """Return the number of committed versions, which is also the next version number."""
        upper = 1
        while self._folder_of(upper - 1):
            upper *= 2
        return bisect_left(
            range(upper - 1),
            True,
            upper // 2,
            key=lambda version: not self._folder_of(version),
        )

    def finished(self) -> list[str]:
        """Return one path per committed version, in ascending order, even if a version was written twice."""
        return [self._folder_of(version) for version in range(self.n_finished())]

    def latest_folder(self) -> str:
        """Return the path of the latest committed version."""
        if not (count := self.n_finished()):
            raise FileNotFoundError(f"{self.folder} holds no finished write")
        return self._folder_of(count - 1)

    @contextmanager
    def attempt(self, version: int | None = None) -> Iterator[str]:
        """Yield a new path to write to, and commit it if the block succeeds."""
        if version is None:
            version = self.n_finished()
        elif version and not self._folder_of(version - 1):
            raise ValueError(
                f"{self.folder} lacks write {version - 1}, so it cannot take write {version}"
            )
        name = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.folder}/{name}"
        create_marker(self.spark, f"{self.folder}/{_MARKERS}/{version}/{name}")

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next version, or as ``version`` (a streaming batch ID), and read it back."""
        return self.fill(df.write.parquet, df.schema, version)

    def fill(
        self,
        write_files: Callable[[str], None],
        schema: StructType,
        version: int | None = None,
    ) -> DataFrame:
        """Like ``write``, but ``write_files`` supplies the Parquet files. Only the columns in ``schema`` are read."""
        with self.attempt(version) as path:
            write_files(path)
            write_bytes(
                self.spark, f"{path}/{_SCHEMA}", schema.toNullable().toDDL().encode()
            )
        return self.spark.read.schema(schema).parquet(path)

    def read_latest(self, schema: str | None = None) -> DataFrame:
        """Read the latest version. If there is none, return an empty DataFrame when ``schema`` is given, else raise."""
        if schema is not None:
            return self.read_before(self.n_finished(), schema)
        path = self.latest_folder()
        return read_folders(
            self.spark, [path], read_bytes(self.spark, f"{path}/{_SCHEMA}").decode()
        )

    def read_before(self, version: int, schema: str) -> DataFrame:
        """Read the snapshot preceding ``version``, which a micro-batch builds on. Empty for version 0."""
        return read_folders(
            self.spark, [self._folder_of(version - 1)] if version else [], schema
        )

    def read_batches(self, schema: str) -> DataFrame:
        """Read all committed batches."""
        return read_folders(self.spark, self.finished(), schema)

    def _folder_of(self, version: int) -> str | None:
        markers = list_names(self.spark, f"{self.folder}/{_MARKERS}/{version}")
        return f"{self.folder}/{markers[0]}" if markers else None


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_dataframe(spark, [], schema)
    )


def stored_table(spark: SparkSession, output: str, name: str) -> StoredTable:
    """Return the named table in a job's output directory."""
    return StoredTable(spark, f"{output}/{name}")


def write_tables(
    spark: SparkSession, output: str, makers: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write several tables concurrently, and return them as read back from storage."""

    def write(name: str) -> DataFrame:
        return stored_table(spark, output, name).write(makers[name]())

    return dict(
        zip(makers, run_concurrently(spark, (partial(write, name) for name in makers)))
    )


def route_and_write_tables(
    df: DataFrame,
    output: str,
    table: Column,
    table_columns: Mapping[str, Sequence[str]],
    version: int | None = None,
) -> dict[str, DataFrame]:
    """Write each row to its target ``table`` in one pass, and return all tables with their ``table_columns``."""
    spark = df.sparkSession
    staging_dir = f"{output}/_staging/{uuid.uuid4().hex}"
    df.withColumn("routed_to", table).write.partitionBy("routed_to").parquet(
        staging_dir
    )
    staged_names = list_names(spark, staging_dir)

    def move_partition(name: str, path: str) -> None:
        make_folder(spark, f"{output}/{name}")
        if f"routed_to={name}" in staged_names:
            move(spark, f"{staging_dir}/routed_to={name}", path)

    return {
        name: stored_table(spark, output, name).fill(
            partial(move_partition, name), df.select(*columns).schema, version
        )
        for name, columns in table_columns.items()
    }
