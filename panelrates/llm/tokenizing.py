"""Tokenize texts to exactly the same ids as the ``tokenizers`` library, at a fraction of the cost.

Texts are split at the tokenizer's own pre-tokenization boundaries, and only chunks missing from the worker's cache are
passed to the library. A tokenizer with unknown boundaries receives whole texts. Ids are serialized as binary values of
little-endian unsigned 32-bit integers; read them with ``np.frombuffer(ids, TOKEN_ID)``.
"""

import json
import os
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelrates.functions.columns import ColumnOrName
from panelrates.llm.arrays import to_binary_array, flatten_bytes, iter_text_slices
from panelrates.llm.tasks import apply_to_texts

TOKEN_ID = np.dtype("<u4")
WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

ENCODING_SLICE_BYTES = 4 * 2**20
MEMO_BYTES = 32 * 2**20
# The library allocates hundreds of bytes per output token.
_LIBRARY_SLICE_BYTES = 2**16

# The two pre-tokenization pipelines with known split points: byte-level, and word-level, which drops whitespace.
_BYTE_LEVEL = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_WORD_LEVEL = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# Both pipelines split before any of these punctuation marks when it follows an ASCII letter.
_CLOSING_MARKS = ".,;:!?"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def pre_tokenize(text: ColumnOrName, definition: str) -> Column:
    """Split a text into words whose concatenated token ids equal those of the whole text for the given tokenizer."""
    config = json.loads(definition)
    if _has_compatible_splitting(config, _BYTE_LEVEL):
        return F.split(
            text, rf"(?=[ \n])(?<=[!-~])|(?=[{_CLOSING_MARKS}])(?<=[A-Za-z])"
        )
    if _has_compatible_splitting(config, _WORD_LEVEL):
        # Splitting on a single literal character is several times faster than splitting on a regex.
        single_line = F.replace(text, F.lit("\n"), F.lit(" "))
        return F.split(
            F.regexp_replace(single_line, f"[{_CLOSING_MARKS}](?<=[A-Za-z].)", " $0"),
            " ",
        )
    raise ValueError(
        "Where this tokenizer ends a word is not known; use token_ids instead"
    )


class WordSplitter:
    """Splits texts inside a task into the same words as ``pre_tokenize``, omitting empty words, which have no ids."""

    def __init__(self, definition: str) -> None:
        self._drops_blanks = not _has_compatible_splitting(
            json.loads(definition), _BYTE_LEVEL
        )
        starts = np.zeros((256, 256), bool)
        whitespace = list(b" \n")
        starts[np.ix_(list(ascii_letters.encode()), list(_CLOSING_MARKS.encode()))] = (
            True
        )
        if self._drops_blanks:
            starts[whitespace] = True
        else:
            starts[np.ix_(range(ord("!"), ord("~") + 1), whitespace)] = True
        self._starts = starts.ravel()

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as one flat binary array, and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._starts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[text_offsets] = True
        if not self._drops_blanks:
            starts = np.flatnonzero(is_start)
            return to_binary_array(data, starts), np.searchsorted(starts, text_offsets)
        keep_mask = np.append((data != ord(" ")) & (data != ord("\n")), True)
        words = to_binary_array(
            data[keep_mask[:-1]], np.flatnonzero(is_start[keep_mask])
        )
        return words, np.searchsorted(
            np.flatnonzero(is_start & keep_mask), text_offsets
        )


def _has_compatible_splitting(definition: dict, expected_steps: list[dict]) -> bool:
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    steps = normalizer.get("normalizers", [normalizer]) + pre_tokenizer.get(
        "pretokenizers", [pre_tokenizer]
    )
    steps = [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]
    may_cross_boundary = any(
        any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        or any(
            character.isspace() or character in _CLOSING_MARKS
            for character in token["content"]
        )
        for token in definition["added_tokens"]
    )
    return (
        steps == expected_steps
        and not may_cross_boundary
        and not definition["model"].get("dropout")
    )


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table marking the byte pairs that both known pipelines always split between."""
    can_split = np.zeros((256, 256), bool)
    letters = [byte for byte in range(128) if chr(byte).isalpha()]
    can_split[np.ix_(range(ord("!"), ord("~") + 1), list(b" \n"))] = True
    can_split[np.ix_(letters, list(_CLOSING_MARKS.encode()))] = True
    # Also allow the last byte of a non-ASCII character, unless a whitespace character ends in the same byte.
    whitespace_end_bytes = {
        chr(code).encode()[-1] for code in range(0x80, 0x3001) if chr(code).isspace()
    }
    can_split[
        np.ix_(sorted(set(range(0x80, 0xC0)) - whitespace_end_bytes), list(b" \n"))
    ] = True
    return can_split.ravel()


class CachedEncoder:
    """A tokenizer with a size-bounded cache of encoded chunks. It does not truncate, pad or add special tokens."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        self._cuts = _build_safe_split_table() & any(
            _has_compatible_splitting(config, steps)
            for steps in (_BYTE_LEVEL, _WORD_LEVEL)
        )
        self._chunks = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode_each(self, texts: pa.Array) -> pa.Array:
        """Encode each text directly with the library, bypassing the cache."""
        encoded = [pa.array([], pa.binary())]
        for text_slice in iter_text_slices(texts, _LIBRARY_SLICE_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                text_slice.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            encoded.append(
                to_binary_array(
                    ids.values.to_numpy().astype(TOKEN_ID), ids.offsets.to_numpy()
                )
            )
        return pa.concat_arrays(encoded)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets that delimit the texts."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pc.dictionary_encode(to_binary_array(data, chunk_offsets))
        id_bytes, id_offsets = flatten_bytes(
            self._recall(chunks.dictionary).take(chunks.indices)
        )
        offsets = (
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // TOKEN_ID.itemsize
        )
        return np.insert(
            id_bytes.view(TOKEN_ID), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Look up the token ids of distinct chunks, encoding and caching any cache misses."""
        input_indices = (
            pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self.encode_each(misses.cast(pa.string()))]
        )
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        while self._chunks.nbytes + self._ids.nbytes > MEMO_BYTES:
            retained = np.argsort(self._uses, kind="stable")[len(self._uses) // 4 + 1 :]
            self._chunks, self._ids, self._uses = (
                self._chunks.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )
        return ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachedEncoder:
    """Return this worker's encoder, reused across tasks. It is single-threaded because Spark gives a task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedEncoder(definition)


def token_ids(
    spark: SparkSession, text: ColumnOrName, tokenizer: str, end_id: int
) -> Column:
    """Return a binary column of each text's token ids followed by ``end_id``. A null text is treated as empty."""
    definition = broadcast_tokenizer(spark, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        return to_binary_array(*encoder_for(definition.value).encode(texts, end_id))

    return apply_to_texts(encode, "binary", text, ENCODING_SLICE_BYTES)
