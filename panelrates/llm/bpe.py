"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary join.

Spark splits texts into words, and each distinct word in the corpus is encoded once. Its token ids are then joined back
to every occurrence. The most frequent words are broadcast, up to a fixed byte budget, which keeps hot keys out of the
shuffle. Only occurrences of the remaining words go through a shuffle join with the word table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from panelrates.functions.arrays import to_list_array
from panelrates.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    iter_slices,
)
from panelrates.llm.corpus import select_id_and_text
from panelrates.llm.tasks import apply_to_texts
from panelrates.llm.tokenizing import (
    TOKEN_ID,
    WordSplitter,
    encoder_for,
    broadcast_tokenizer,
    pre_tokenize,
)
from panelrates.runtime import write_scratch
from panelrates.tasks import Batches, map_batches

MAX_BROADCAST_VOCAB_BYTES = 10 * 2**20
_MAX_COMMON_WORD_LENGTH = 256
_SLICE_ITEMS = 2**19
_SLICE_BYTES = 4 * 2**20
# Extra rows cost much more than extra joins, so decoding looks up several ids per row.
_IDS_PER_ROW = 8
# Use a composite key of id and text hash, since ids may be null or duplicated.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_DOCUMENT_SCHEMA = "doc_id bigint, text_hash bigint"


@dataclass(frozen=True)
class _BroadcastVocab:
    """Broadcast subset of the word table. A word's slot is its 1-based row index, or 0 if it is not in the subset."""

    words: pa.Array
    ids: pa.Array

    def slots(self, words: pa.Array) -> np.ndarray:
        """Look up slots for distinct ``words``. The hash table is built on the input, which is the smaller side."""
        input_indices = (
            pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        )
        matched_rows = np.flatnonzero(input_indices >= 0)
        slots = np.zeros(len(words), np.int32)
        slots[input_indices[matched_rows]] = matched_rows + 1
        return slots


def split_words(docs: DataFrame, definition: str) -> DataFrame:
    """Pre-tokenize each document into ``words`` that the given tokenizer encodes independently."""
    return _with_text_hash(docs).select(
        *_DOCUMENT_KEYS, pre_tokenize("text", definition).alias("words")
    )


def word_table(words_df: DataFrame, definition_bc: Broadcast) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and binary token ``ids``."""
    counts_df = (
        words_df.select(F.explode_outer("words").alias("word")).groupBy("word").count()
    )
    ids = apply_to_texts(
        lambda words: encoder_for(definition_bc.value).encode_each(words),
        "binary",
        "word",
    )
    return counts_df.withColumn("ids", ids)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, max_bytes: int = MAX_BROADCAST_VOCAB_BYTES
) -> DataFrame:
    """Encode each document, returning ``doc_id``, token ``ids`` and their binary form, ``id_bytes``.

    No special tokens are added. Null and empty texts produce no ids. ``max_bytes`` caps the broadcast vocabulary size.
    """
    definition_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    vocab_df = write_scratch(
        word_table(split_words(docs, definition_bc.value), definition_bc), "word-table"
    )
    common = docs.sparkSession.sparkContext.broadcast(
        _build_broadcast_vocab(vocab_df, max_bytes)
    )
    texts_df = _with_text_hash(docs)
    splitter = WordSplitter(definition_bc.value)

    extract_rare = partial(_extract_rare_words, splitter, common)
    occurrences_df = map_batches(
        texts_df, extract_rare, f"{_DOCUMENT_SCHEMA}, position long, word string"
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    joined_df = occurrences_df.join(vocab_df.select("word", "ids"), "word")
    rare_df = write_scratch(
        joined_df.groupBy(*_DOCUMENT_KEYS).agg(ordered_ids.alias("rare_ids")),
        "rare-ids",
    )

    slots_df = map_batches(
        texts_df,
        partial(_pack_word_slots, splitter, common),
        f"{_DOCUMENT_SCHEMA}, slots binary",
    )
    join_cond = [slots_df[key].eqNullSafe(rare_df[key]) for key in _DOCUMENT_KEYS]
    merged_df = slots_df.join(rare_df.hint("merge"), join_cond, "left").select(
        slots_df["doc_id"], "slots", "rare_ids"
    )
    return map_batches(
        merged_df,
        partial(_resolve_token_ids, common),
        "doc_id bigint, ids array<int>, id_bytes binary",
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``. Keep special tokens, skip unknown ids and treat null as empty.

    Each document's distinct ids are joined to their tokens. Broadcasting the vocabulary keeps a document's rows
    contiguous, so the original token order can be restored without a shuffle.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    vocab = tokenizer.get_vocab()
    token_lookup = pa.table(
        {"id": pa.array(vocab.values(), pa.int32()), "piece": list(vocab)}
    )
    token_lookup = F.broadcast(
        write_scratch(encoded_df.sparkSession.createDataFrame(token_lookup), "pieces")
    )

    nested_df = encoded_df.drop("text").select(
        F.struct("*").alias("row"), F.array_distinct("ids").alias("distinct")
    )
    start_offsets = F.sequence(
        F.lit(0),
        F.greatest(F.array_size("distinct") - 1, F.lit(0)),
        F.lit(_IDS_PER_ROW),
    )
    joined_df = nested_df.withColumn("first", F.explode_outer(start_offsets))
    id_indices = range(_IDS_PER_ROW)
    for i in id_indices:
        joined_df = joined_df.withColumn(
            f"id_{i}", F.get("distinct", F.col("first") + i)
        )
        joined_df = joined_df.join(
            token_lookup.toDF(f"id_{i}", f"piece_{i}"), f"id_{i}", "left"
        )
    joined_df = joined_df.select(
        F.when(F.col("first") == 0, F.col("row")).alias("row"),
        *(
            F.array(*(f"{name}_{i}" for i in id_indices)).alias(name)
            for name in token_lookup.columns
        ),
    )
    schema = (
        encoded_df.drop("text", "ids")
        .withColumn("text", F.lit(""))
        .schema.toNullable()
        .toDDL()
    )
    return map_batches(joined_df, partial(_assemble_texts, tokenizer.decoder), schema)


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))


def _build_broadcast_vocab(vocab_df: DataFrame, max_bytes: int) -> _BroadcastVocab:
    """Select the most frequent short words, taking whole frequency buckets while words and ids fit in ``max_bytes``."""
    df = vocab_df.filter(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    df = df.withColumn("class", F.floor(8 * F.log2("count")))
    sizes = (
        df.groupBy("class")
        .agg(F.sum(F.octet_length("word") + F.length("ids") + 8))
        .toArrow()
        .sort_by("class")
    )
    buckets, bucket_bytes = (column.to_numpy()[::-1] for column in sizes.columns)
    frequent_df = df.filter(
        F.col("class").isin(buckets[np.cumsum(bucket_bytes) <= max_bytes].tolist())
    )
    words = (
        frequent_df.select("count", "word", "ids")
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return _BroadcastVocab(
        words["word"].combine_chunks().cast(pa.binary()), words["ids"].combine_chunks()
    )


def _iter_word_slices(
    cutter: WordSplitter, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray]]:
    """Yield document keys, dictionary-encoded words and per-document word offsets in size-bounded slices.

    Splitting the texts again here is much cheaper than transferring each word from the JVM.
    """
    for batch in batches:
        for rows in iter_slices(
            pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
        ):
            words, offsets = cutter.cut(batch["text"][rows])
            yield batch.select(_DOCUMENT_KEYS)[rows], pc.dictionary_encode(
                words
            ), offsets


def _extract_rare_words(
    cutter: WordSplitter, common: Broadcast, batches: Batches
) -> Batches:
    for doc_keys, words, offsets in _iter_word_slices(cutter, batches):
        rare_indices = np.flatnonzero(
            (common.value.slots(words.dictionary) == 0)[words.indices.to_numpy()]
        )
        doc_indices = np.searchsorted(offsets, rare_indices, side="right") - 1
        rare_batch = doc_keys.take(doc_indices).append_column(
            "position", pa.array(rare_indices - offsets[doc_indices])
        )
        yield rare_batch.append_column(
            "word", words.take(rare_indices).dictionary_decode().cast(pa.string())
        )


def _pack_word_slots(
    cutter: WordSplitter, common: Broadcast, batches: Batches
) -> Batches:
    """Encode each document's word slots as varints (7 bits per byte), about a third of the size of the text."""
    for doc_keys, words, offsets in _iter_word_slices(cutter, batches):
        slots = common.value.slots(words.dictionary)
        shifted = slots[:, None] >> np.arange(
            0, int(slots.max(initial=1)).bit_length(), 7, dtype=np.int32
        )
        has_next = shifted > 0x7F
        byte_mask = np.column_stack([np.ones(len(slots), bool), has_next[:, :-1]])
        packed = ((shifted & 0x7F).astype(np.uint8) | has_next.view(np.uint8) << 7)[
            byte_mask
        ]
        data, byte_offsets = flatten_bytes(
            to_binary_array(packed, lengths_to_offsets(byte_mask.sum(axis=1))).take(
                words.indices
            )
        )
        yield doc_keys.append_column(
            "slots", to_binary_array(data, byte_offsets[offsets])
        )


def _unpack_slots(encoded_slots: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed, byte_offsets = flatten_bytes(encoded_slots)
    starts = np.concatenate([[0], np.flatnonzero(packed <= 0x7F) + 1])
    shifts = 7 * (np.arange(len(packed)) - np.repeat(starts[:-1], np.diff(starts)))
    return np.diff(
        lengths_to_offsets((packed & 0x7F) << shifts)[starts]
    ), np.searchsorted(starts, byte_offsets)


def _resolve_token_ids(common: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        for rows in iter_slices(
            pc.binary_length(batch["slots"]).to_numpy(), _SLICE_ITEMS
        ):
            slots, word_offsets = _unpack_slots(batch["slots"][rows])
            rare_ids = batch["rare_ids"][rows].flatten()
            slots[slots == 0] = len(common.value.ids) + 1 + np.arange(len(rare_ids))
            id_bytes, id_offsets = flatten_bytes(
                pa.concat_arrays([common.value.ids, rare_ids]).take(slots - 1)
            )
            doc_offsets = id_offsets[word_offsets]
            ids = to_list_array(
                id_bytes.view(TOKEN_ID).astype(np.int32),
                doc_offsets // TOKEN_ID.itemsize,
            )
            encoded = {
                "doc_id": batch["doc_id"][rows],
                "ids": ids,
                "id_bytes": to_binary_array(id_bytes, doc_offsets),
            }
            yield pa.record_batch(encoded)


def _assemble_texts(decoder: Decoder | None, batches: Batches) -> Batches:
    """Decode documents, buffering any that span batches. A non-null ``row`` marks the start of a document."""
    pending = []
    for batch in batches:
        starts = pc.indices_nonzero(batch["row"].is_valid())
        if len(starts):
            last_start = starts[-1].as_py()
            yield from _decode_texts(
                decoder, pa.concat_batches([*pending, batch[:last_start]])
            )
            pending, batch = [], batch[last_start:]
        pending.append(batch)
    if pending:
        yield from _decode_texts(decoder, pa.concat_batches(pending))


def _decode_texts(decoder: Decoder | None, batch: pa.RecordBatch) -> Batches:
    documents = pa.RecordBatch.from_struct_array(batch["row"].drop_null())
    lengths = documents["ids"].value_lengths().fill_null(0).to_numpy()
    for rows in iter_slices(lengths, _SLICE_ITEMS):
        token_indices = pc.index_in(
            documents["ids"][rows].flatten(), value_set=batch["id"].flatten()
        )
        tokens = batch["piece"].flatten().take(token_indices)
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        doc_tokens = to_list_array(
            tokens.drop_null(), valid_offsets[lengths_to_offsets(lengths[rows])]
        )
        texts = (
            pa.array(map(decoder.decode, doc_tokens.to_pylist()))
            if decoder
            else pc.binary_join(doc_tokens, " ")
        )
        yield documents[rows].append_column("text", texts).drop_columns("ids")
