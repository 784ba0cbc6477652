"""Exact deduplication using an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979).

Each text is keyed by a hash of its normalised bytes, and a directory maps key prefixes to buckets. An oversized bucket
is split on the next bit, doubling the directory when its local depth already equals the global depth. Each bucket (one
key range) is processed by a single task and written to its own file in a shared folder. Hash collisions are resolved
by chaining and byte comparison, so texts are never treated as duplicates based on their hash alone.

Splitting does not help with a hot key that fills a bucket by itself. Its duplicates are pre-aggregated before the
shuffle and salted across overflow pages, each of which is processed independently.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.llm.arrays import iter_slices
from panelrates.llm.corpus import filter_by_verdict, sanitized_text
from panelrates.operators.joins import broadcast_if_small
from panelrates.runtime import frugally, create_dataframe, scratch_folder, write_scratch
from panelrates.tasks import Batches, apply_arrow_udf, map_batches, map_groups

BUCKET_BYTES = 16 * 2**20
KEY_BITS = 62
# Caps the directory size (one byte per slot). Buckets at this depth grow instead of splitting.
MAX_DEPTH = 26
_ENTRY_OVERHEAD_BYTES = 200
_PREFIX_BITS_PER_PASS = 8
_PAGE_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "page": pa.int64(),
        "key": pa.int64(),
        "text": pa.binary(),
        "members": pa.list_(pa.int64()),
    }
)
_PAGE_SCHEMA = (
    "bucket bigint, page bigint, key bigint, text binary, members array<bigint>"
)


def normalised_text() -> Column:
    """Return the text as UTF-8 bytes, collapsing each run of ASCII whitespace to one space without trimming."""
    return F.regexp_replace(
        sanitized_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    ).cast("binary")


@dataclass(frozen=True)
class HashDirectory:
    """Directory storing the local depth of each slot's bucket. A bucket ID is its key prefix with a leading 1 bit."""

    key_bits: int
    depths: np.ndarray

    @property
    def depth(self) -> int:
        """Global depth: the number of leading key bits used to select a slot."""
        return len(self.depths).bit_length() - 1

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket ID for each key."""
        local_depths = self.depths[keys >> (self.key_bits - self.depth)].astype(
            np.int64
        )
        return (1 << local_depths) | (keys >> (self.key_bits - local_depths))

    def split(self, slots: np.ndarray) -> Self:
        """Return a doubled directory with the buckets at ``slots`` split. Each must occupy exactly one slot."""
        local_depths = self.depths.copy()
        local_depths[slots] += 1
        return HashDirectory(self.key_bits, np.repeat(local_depths, 2))


def plan_directory(
    key_loads: DataFrame, bucket_bytes: int, key_bits: int
) -> HashDirectory:
    """Build a directory by splitting buckets until each one's total ``load`` fits in ``bucket_bytes``.

    Each Spark pass aggregates loads by a longer key prefix, considering only the buckets that were still oversized.
    """
    directory = HashDirectory(key_bits, np.zeros(1, np.uint8))
    max_depth = min(MAX_DEPTH, key_bits)
    while directory.depth < max_depth:
        prefix_bits = min(directory.depth + _PREFIX_BITS_PER_PASS, max_depth)
        prefix_totals = (
            key_loads.groupBy(F.shiftright("key", key_bits - prefix_bits))
            .agg(F.sum("load"))
            .toArrow()
        )
        prefixes, prefix_loads = (column.to_numpy() for column in prefix_totals.columns)
        while directory.depth < prefix_bits:
            slots, slot_indices = np.unique(
                prefixes >> (prefix_bits - directory.depth), return_inverse=True
            )
            oversized_slots = slots[
                np.bincount(slot_indices, prefix_loads) > bucket_bytes
            ]
            if not len(oversized_slots):
                return directory
            directory = directory.split(oversized_slots)
        split_prefixes = broadcast_if_small(
            key_loads.sparkSession.createDataFrame(
                pa.table({"prefix": oversized_slots})
            )
        )
        key_loads = key_loads.join(
            split_prefixes,
            F.shiftright("key", key_bits - prefix_bits + 1) == F.col("prefix"),
            "left_semi",
        )
    return directory


@dataclass(frozen=True)
class TextIndex:
    """Persisted index: ``directory`` stores the hash directory, ``buckets`` the distinct texts and their doc IDs."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> Self:
        """Build an index of ``docs`` and write it to a new folder."""
        keyed = _with_hash_key(docs, key_bits)
        load = F.sum(F.octet_length("text") + _ENTRY_OVERHEAD_BYTES).alias("load")
        key_loads = write_scratch(keyed.groupBy("key").agg(load), "key-loads")
        is_hot_key = F.col("load") > bucket_bytes / 2
        directory = plan_directory(
            key_loads.filter(~is_hot_key), bucket_bytes, key_bits
        )
        hot_keys = key_loads.filter(is_hot_key).select(
            "key", F.ceil(F.col("load") / bucket_bytes).alias("pages")
        )
        overflow_page = F.xxhash64(
            "key", F.spark_partition_id() % F.col("pages")
        ).bitwiseOR(1)
        salted = keyed.join(broadcast_if_small(hot_keys), "key", "left").select(
            F.when(F.col("pages").isNull(), 0).otherwise(overflow_page).alias("page"),
            "key",
            "text",
            F.array("doc_id").alias("members"),
        )
        bucketed = map_batches(
            salted, partial(_assign_buckets, directory), _PAGE_SCHEMA
        )
        entries = map_groups(
            bucketed, ["bucket", "page"], _deduplicate_page, _PAGE_SCHEMA
        )
        index_df = entries.withColumns(
            {"text_sha256": F.sha2("text", 256), "members": F.array_sort("members")}
        )
        with frugally(docs.sparkSession):
            index_df.write.partitionBy("bucket").parquet(f"{folder}/buckets")
        directory_df = create_dataframe(
            docs.sparkSession,
            [(key_bits, directory.depths.tobytes())],
            "key_bits int, depths binary",
        )
        directory_df.write.parquet(f"{folder}/directory")
        return cls(docs.sparkSession, folder)

    def directory(self) -> HashDirectory:
        """Load the hash directory. It is written last, so it exists only if the index is complete."""
        key_bits, depths = self.spark.read.parquet(f"{self.folder}/directory").first()
        return HashDirectory(key_bits, np.frombuffer(depths, np.uint8))

    def entries(self) -> DataFrame:
        """Return one row per page and distinct text. Page 0 is the primary page; all others are overflow pages."""
        return self.spark.read.schema(f"{_PAGE_SCHEMA}, text_sha256 string").parquet(
            f"{self.folder}/buckets"
        )

    def documents(self) -> DataFrame:
        """Return every indexed row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
        members = self._groups().select(
            "keep_id", "group_size", "leads", "text_sha256", F.posexplode("members")
        )
        is_kept = F.col("leads") & (F.col("pos") == 0)
        return members.select(
            F.col("col").alias("doc_id"),
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "text_sha256",
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up ``docs`` by text, returning each ``doc_id`` with ``keep_id`` and ``group_size`` (null if absent)."""
        directory = self.directory()
        bucket = apply_arrow_udf(
            lambda keys: pa.array(directory.buckets(keys.to_numpy())), "bigint", "key"
        )
        probes = _with_hash_key(docs, directory.key_bits).withColumn("bucket", bucket)
        joined = probes.join(
            self._groups().filter("leads"), ["bucket", "key", "text"], "left"
        )
        return joined.select("doc_id", "keep_id", "group_size")

    def _groups(self) -> DataFrame:
        """Return entries with per-text aggregates across all pages. ``leads`` flags the entry with the kept row."""
        group_columns = {
            "keep_id": F.col("members")[0],
            "group_size": F.size("members").cast("bigint"),
            "leads": F.lit(True),
        }
        entries = self.entries().withColumns(group_columns)
        overflow = entries.filter(F.col("page") != 0)
        totals = overflow.groupBy("key", "text").agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.min_by("page", F.struct(F.isnull("keep_id"), "keep_id", "page")).alias(
                "leading_page"
            ),
        )
        merged = overflow.drop(*group_columns).join(totals, ["key", "text"])
        merged = merged.withColumn(
            "leads", F.col("page") == F.col("leading_page")
        ).drop("leading_page")
        return entries.filter(F.col("page") == 0).unionByName(merged)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared by ``normalised_text``, treating null as empty. Exactly one row per duplicate group is kept, even
    if entire rows are repeated: the one with the smallest ID, ordering nulls last.
    """
    return TextIndex.build(
        docs, scratch_folder(docs.sparkSession, "text-index")
    ).documents()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using ``exact_duplicates``, preserving all columns."""
    join_keys = {
        "doc_id": F.col("doc_id"),
        "text_sha256": F.sha2(normalised_text(), 256),
    }
    return filter_by_verdict(docs, exact_duplicates, join_keys)


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), normalised_text().alias("text"))
    return texts.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("text"), 64 - key_bits)
    )


def _assign_buckets(directory: HashDirectory, batches: Batches) -> Batches:
    """Assign rows to buckets and pre-aggregate duplicates within each batch slice."""
    for batch in batches:
        bucketed = batch.add_column(
            0, "bucket", pa.array(directory.buckets(batch["key"].to_numpy()))
        )
        for row_slice in iter_slices(
            pc.binary_length(batch["text"]).to_numpy(), BUCKET_BYTES
        ):
            yield _merge_duplicate_entries([bucketed[row_slice]])


def _deduplicate_page(page: pa.Table) -> pa.Table:
    return pa.table(_merge_duplicate_entries(page.to_batches()))


def _merge_duplicate_entries(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge entries with identical text, resolving hash collisions by chaining and byte comparison."""
    chains = defaultdict(list)
    for batch in batches:
        for entry in batch.to_pylist():
            chain = chains[entry["key"]]
            existing = next(
                (
                    candidate
                    for candidate in chain
                    if candidate["text"] == entry["text"]
                ),
                None,
            )
            if existing is None:
                chain.append(entry)
            else:
                existing["members"] += entry["members"]
    return pa.RecordBatch.from_pylist(
        [merged for key in sorted(chains) for merged in chains[key]], _PAGE_ARROW_SCHEMA
    )
