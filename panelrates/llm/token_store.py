"""Binary storage for a tokenized corpus, with random access to any token without decoding adjacent ones.

A store is a folder containing ``shards``, written by tasks, and a Parquet ``manifest`` that records each shard's
offset in the global token stream. Only shards in the manifest are read, so files orphaned by a failed task are ignored.

A shard is little-endian throughout. It contains the 8 magic bytes ``TOKDAC01``, the section count and each section's
byte size as 64-bit integers, and then the sections, each padded to a multiple of 8 bytes. The sections are the document
ids, their null mask, the documents' token offsets, and the arrays returned by ``addressable_codes.encode``.
"""

import uuid
from dataclasses import dataclass
from functools import partial
from itertools import chain, cycle
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrates.llm import addressable_codes
from panelrates.llm.addressable_codes import AddressableCodes
from panelrates.llm.arrays import to_binary_array, lengths_to_offsets, iter_slices
from panelrates.llm.corpus import select_id_and_text
from panelrates.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    encoder_for,
    broadcast_tokenizer,
)
from panelrates.runtime import write_scratch
from panelrates.sources.files import make_folder, qualify_path
from panelrates.tasks import Batches, map_batches

MAGIC = b"TOKDAC01"
SHARD_TOKENS = 2**21
_LEADING_SECTIONS = ("<i8", "?", "<i8", "<u4")
_LEVEL_SECTIONS = ("u1", "<u8", "<u4")
_MANIFEST_SCHEMA = "shard string, start bigint, n_tokens bigint, n_documents bigint"


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file: document ids, the documents' token offsets, and the tokens."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: AddressableCodes

    @classmethod
    def open(cls, uri: str) -> Self:
        """Memory-map a shard. A file that is not on a mounted file system is downloaded, but stays encoded."""
        file_system, path = FileSystem.from_uri(uri)
        is_local = isinstance(file_system, LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as file:
            content = np.frombuffer(file.read_buffer(), np.uint8)
        if content[:8].tobytes() != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        sizes = content[16:][: 8 * int(content[8:16].view("<i8")[0])].view("<i8")
        starts = 16 + sizes.nbytes + lengths_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(content):
            raise ValueError(f"{uri} has {len(content)} bytes instead of {starts[-1]}")
        dtypes = chain(_LEADING_SECTIONS, cycle(_LEVEL_SECTIONS))
        ids, is_null, bounds, *codes = (
            content[start:][:size].view(dtype)
            for start, size, dtype in zip(starts, sizes, dtypes)
        )
        return cls(pa.array(ids, mask=is_null), bounds, AddressableCodes(*codes))


def write_shard(
    uri: str, doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
) -> None:
    """Write one shard file from the documents' concatenated ``tokens`` and per-document ``lengths``."""
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        lengths_to_offsets(lengths).astype("<i8"),
        *addressable_codes.encode(tokens),
    ]
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_output_stream(path) as file:
        file.write(
            MAGIC
            + np.array(
                [len(sections), *(section.nbytes for section in sections)], "<i8"
            ).tobytes()
        )
        for section in sections:
            file.write(section.tobytes() + bytes(-section.nbytes % 8))


@dataclass(frozen=True)
class TokenStore:
    """A token store in a folder that PyArrow can access from every executor, such as a shared mount, HDFS or S3."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Tokenize ``docs``, append ``end_id`` to each, and write them to a new folder in ascending ``doc_id`` order.

        A null or empty text yields only the end id. Null ids sort first, and rows with duplicate ids are all written,
        ordered by text hash. A shard is closed after the first slice of documents that brings it to ``shard_tokens``.
        """
        spark = docs.sparkSession
        store = cls(docs.sparkSession, folder)
        make_folder(spark, f"{folder}/shards")
        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        write_partition = partial(
            _write_partition_shards,
            store._shards,
            broadcast_tokenizer(spark, tokenizer),
            end_id,
            shard_tokens,
        )
        shards = write_scratch(
            map_batches(
                sorted_docs, write_partition, f"{_MANIFEST_SCHEMA}, range bigint"
            ),
            "shards",
        )
        # The unpartitioned window processes only one row per range partition.
        ranges = shards.groupBy("range").agg(F.sum("n_tokens").alias("total"))
        ranges = ranges.withColumn(
            "before", F.sum("total").over(Window.orderBy("range")) - F.col("total")
        )
        manifest_df = shards.join(ranges, "range").withColumn(
            "start", F.col("before") + F.col("start")
        )
        manifest_df.select("shard", "start", "n_tokens", "n_documents").write.parquet(
            f"{folder}/manifest"
        )
        return store

    @property
    def _shards(self) -> str:
        return qualify_path(self.spark, f"{self.folder}/shards")

    def manifest(self) -> DataFrame:
        """Return one row per ``shard``, with its ``start`` offset in the global token stream."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Read all shards and return each document's ``doc_id``, ``start``, ``n_tokens`` and binary ``ids``."""
        shards = self.manifest().repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), "shard"
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(shards, partial(_read_documents, self._shards), schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each global ``position``. Null and out-of-range positions are dropped."""
        last_position = F.col("start") + F.col("n_tokens") - 1
        buckets = F.sequence(
            F.floor(F.col("start") / SHARD_TOKENS),
            F.floor(last_position / SHARD_TOKENS),
        )
        shards = self.manifest().withColumn("cell", F.explode(buckets))
        position = F.col("position").cast("bigint")
        requested_df = positions.select(
            position, F.floor(position / SHARD_TOKENS).alias("cell")
        )
        matched_df = requested_df.join(shards, "cell").where(
            position.between(F.col("start"), last_position)
        )
        by_shard = (
            matched_df.select("shard", "start", "position")
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
        )
        return map_batches(
            by_shard,
            partial(_read_positions, self._shards),
            "position bigint, token_id bigint",
        )


def _write_partition_shards(
    folder: str, definition: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    """Write one sorted partition as shards, yielding a manifest row for each with a partition-relative start."""
    encoder, start = encoder_for(definition.value), 0
    encoded = (
        (batch["doc_id"][rows], *encoder.encode(batch["text"][rows], end_id))
        for batch in batches
        for rows in iter_slices(
            pc.binary_length(batch["text"]).to_numpy(),
            min(shard_tokens * 2, ENCODING_SLICE_BYTES),
        )
    )
    for first_part in encoded:
        parts, n_tokens = [first_part], len(first_part[1])
        while n_tokens < shard_tokens and (part := next(encoded, None)):
            parts.append(part)
            n_tokens += len(part[1])
        doc_ids, tokens, bounds = zip(*parts)
        name = f"{uuid.uuid4().hex}.dac"
        lengths = np.concatenate([np.diff(part) for part in bounds])
        write_shard(
            f"{folder}/{name}",
            pa.concat_arrays(doc_ids),
            lengths,
            np.concatenate(tokens),
        )
        entry = {
            "shard": name,
            "start": start,
            "n_tokens": n_tokens,
            "n_documents": len(lengths),
        }
        yield pa.RecordBatch.from_pylist(
            [entry | {"range": TaskContext.get().partitionId()}]
        )
        start += n_tokens


def _read_documents(folder: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = Shard.open(f"{folder}/{entry['shard']}")
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids,
                "start": entry["start"] + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": to_binary_array(
                    shard.tokens.run(0, entry["n_tokens"]), shard.bounds
                ),
            }
        )


def _read_positions(folder: str, batches: Batches) -> Batches:
    for batch in batches:
        for (name, start), positions in batch.to_pandas().groupby(["shard", "start"])[
            "position"
        ]:
            ids = Shard.open(f"{folder}/{name}").tokens.at(positions.to_numpy() - start)
            yield pa.record_batch(
                {"position": positions.to_numpy(), "token_id": ids.astype(np.int64)}
            )
