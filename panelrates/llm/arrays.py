"""Texts, their words and their bytes as flat arrays, for code that runs inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some tens of times larger than the text that they describe.
SLICE_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run of ``values`` between two ``bounds``; 0 for an empty run."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def iter_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into consecutive slices that exceed a total size of ``limit`` by less than their last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Whole texts in slices of about ``limit`` bytes, with nulls turned into empty texts."""
    for rows in iter_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit):
        yield texts[rows].fill_null("")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and the boundaries between them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each run of ``values`` as one binary value, without copying them."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    runs = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
    return runs.cast(pa.binary())


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Number the distinct rows of columns of non-negative 32-bit codes in order of appearance."""
    packed = np.zeros(len(columns[0]), np.int64)
    extent = 1
    for column in columns:
        width = int(column.max(initial=0)) + 1
        if extent * width >= 2**63:
            packed, extent = _factorize(packed).astype(np.int64), len(packed)
        packed = packed * width + column
        extent = extent * width
    return _factorize(packed)


def _factorize(values: np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy()


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """True at the first occurrence of each code, for codes that were given out in order of appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


@dataclass(frozen=True)
class TextParts:
    """The words or lines of several texts, end to end: part ``i`` is ``distinct[codes[i]]``, of text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> Self:
        """The runs of characters other than ASCII white space."""
        return cls._non_blank(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> Self:
        """The lines that hold a word."""
        return cls._non_blank(pc.split_pattern(texts, "\n"))

    @classmethod
    def _non_blank(cls, lists: pa.ListArray) -> Self:
        encoded = pc.dictionary_encode(lists.flatten())
        codes = encoded.indices.to_numpy()
        wanted = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[codes]
        owners = np.repeat(
            np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
        )[wanted]
        return cls(
            encoded.dictionary,
            codes[wanted],
            owners,
            np.bincount(owners, minlength=len(lists)),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one value for each of its parts."""
        return segment_sums(values, lengths_to_offsets(self.counts))
