"""A table of the latest version of each cell, partitioned so that corrections can be applied incrementally.

A cell's latest version is its report with the latest ``reported_at`` (null is oldest), then the highest
``report_id``. If it has no reports, the panel row with the highest ``row_id`` is used. This is a total ordering, so
upserts are order-independent and idempotent.

Each partition (``part``) holds one year of one hash bucket of areas. An upsert reads and rewrites only the affected
partitions, and each table version has a manifest of all its partition locations. The bucket count doubles whenever
a partition would exceed the size limit.
"""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Set
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrates.functions.columns import all_not_null
from panelrates.panel import PANEL_KEYS
from panelrates.runtime import cached
from panelrates.sources.files import read_bytes, write_bytes
from panelrates.sources.store import StoredTable, read_folders

CELLS_PER_PART = 2_000_000

# Version columns in order of precedence, nulls first. Panel rows only have ``row_id``, so any report is newer.
_VERSION_TYPES = {
    "reported_at": "timestamp_ntz",
    "report_id": "bigint",
    "row_id": "bigint",
}
VERSION = tuple(_VERSION_TYPES)


def add_version_columns(df: DataFrame) -> DataFrame:
    """Add any missing version columns to panel rows or reports as typed nulls."""
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _VERSION_TYPES.items()
        if name not in df.columns
    }
    return df.withColumns(missing)


def get_latest_cells(df: DataFrame) -> DataFrame:
    """Return the latest version of each cell, dropping rows with a null key column.

    Spark keeps only the latest version within each partition before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(*PANEL_KEYS).orderBy(*map(F.desc_nulls_last, VERSION))
    ranked = (
        add_version_columns(df)
        .filter(all_not_null(*PANEL_KEYS))
        .withColumn("_place", F.row_number().over(window))
    )
    return ranked.filter(F.col("_place") == 1).drop("_place")


class UpsertResult(NamedTuple):
    """The new version's ``folder``, the ``rewritten`` partitions, and their cells ``before`` and ``after`` the upsert.

    ``after`` also includes the ``part`` column.
    """

    folder: str
    rewritten: Set[str]
    before: DataFrame
    after: DataFrame


@dataclass(frozen=True)
class _TableManifest:
    """The table's schema and bucket count, plus each partition's version folder and row count upper bound."""

    schema: str
    buckets: int
    writes: Mapping[str, str]
    sizes: Mapping[str, int]


@dataclass(frozen=True)
class CellTable:
    """A versioned table with one row per cell, whose schema is set by the first write."""

    spark: SparkSession
    folder: str

    @property
    def versions(self) -> StoredTable:
        """The underlying store of numbered table versions."""
        return StoredTable(self.spark, self.folder)

    def read(self) -> DataFrame:
        """Read all current cells."""
        manifest = self._layout()
        return self._read(manifest, manifest.writes)

    def read_with_parts(self) -> DataFrame:
        """Read all current cells, including the ``part`` partition column."""
        manifest = self._layout()
        return self._read(manifest, manifest.writes).withColumn(
            "part", _partition_key(manifest.buckets)
        )

    def upsert(self, df: DataFrame, start_anew: bool = False) -> None:
        """Upsert panel rows or reports, preserving each cell's panel ``row_id`` whichever version is latest."""
        with self.upserting(df, start_anew):
            pass

    @contextmanager
    def upserting(
        self, df: DataFrame, start_anew: bool = False
    ) -> Iterator[UpsertResult]:
        """Stage an upsert and commit it together with anything the ``with`` block writes to the version folder."""
        with cached(
            get_latest_cells(df)
        ) as incoming, self.versions.attempt() as folder:
            is_new = start_anew or not self.versions.n_finished()
            previous = (
                _TableManifest(incoming.schema.toNullable().toDDL(), 1, {}, {})
                if is_new
                else self._layout()
            )
            incoming_counts = dict(
                incoming.groupBy(_partition_key(previous.buckets)).count().collect()
            )
            sizes = self._sizes_at_most(previous, incoming_counts)
            max_size = max(sizes.values(), default=1)
            buckets = previous.buckets * 2 ** max(
                math.ceil(math.log2(max_size / CELLS_PER_PART)), 0
            )
            rewritten = {
                part
                for part in previous.writes
                if part in incoming_counts or buckets > previous.buckets
            }

            before = self._read(previous, rewritten)
            _merged(before.unionByName(incoming), buckets).write.partitionBy(
                "part"
            ).parquet(f"{folder}/cells")
            if rewritten:
                after = self.spark.read.schema(
                    f"{previous.schema}, part string"
                ).parquet(f"{folder}/cells")
            else:
                after = incoming.withColumn("part", _partition_key(buckets))
            if buckets > previous.buckets:
                sizes = dict(after.groupBy("part").count().collect())
            writes = dict.fromkeys(sizes, folder.rpartition("/")[2])
            for part in previous.writes.keys() - rewritten:
                writes[part], sizes[part] = previous.writes[part], previous.sizes[part]
            manifest_json = json.dumps(
                asdict(_TableManifest(previous.schema, buckets, writes, sizes))
            )
            write_bytes(self.spark, f"{folder}/layout.json", manifest_json.encode())
            yield UpsertResult(folder, rewritten, before, after)

    def _sizes_at_most(
        self, manifest: _TableManifest, incoming_counts: Mapping[str, int]
    ) -> dict[str, int]:
        """Return an upper bound on each affected partition's size, assuming all incoming cells are inserts.

        Updates inflate these bounds, so partitions that appear to exceed the limit are recounted.
        """
        stored = {
            part: manifest.sizes[part]
            for part in incoming_counts
            if part in manifest.sizes
        }
        if to_recount := [
            part
            for part, n in stored.items()
            if n + incoming_counts[part] > CELLS_PER_PART
        ]:
            stored.update(
                self._read(manifest, to_recount)
                .groupBy(_partition_key(manifest.buckets))
                .count()
                .collect()
            )
        return {part: n + stored.get(part, 0) for part, n in incoming_counts.items()}

    def _layout(self) -> _TableManifest:
        return _TableManifest(
            **json.loads(
                read_bytes(self.spark, f"{self.versions.latest_folder()}/layout.json")
            )
        )

    def _read(self, manifest: _TableManifest, partitions: Iterable[str]) -> DataFrame:
        folders = [
            f"{self.folder}/{manifest.writes[part]}/cells/part={part}"
            for part in sorted(partitions)
        ]
        return read_folders(self.spark, folders, manifest.schema)


def _partition_key(buckets: int) -> Column:
    return F.concat_ws("_", "year", F.pmod(F.xxhash64("area_id"), F.lit(buckets)))


def _merged(versions: DataFrame, buckets: int) -> DataFrame:
    """Keep the latest of at most two versions per cell. The merge and the write share a single shuffle."""
    window = Window.partitionBy("part", *PANEL_KEYS).orderBy(
        *map(F.desc_nulls_last, VERSION)
    )
    ranked = (
        versions.withColumn("part", _partition_key(buckets))
        .repartition("part")
        .withColumns(
            {
                "_place": F.row_number().over(window),
                "row_id": F.greatest("row_id", F.lead("row_id").over(window)),
            }
        )
    )
    return ranked.filter(F.col("_place") == 1).drop("_place")
