"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length encoding with random access.

Each id is replaced by its frequency rank, which is split into 4-bit chunks, least significant first. Level ``k``
stores chunk ``k`` of each value that has one, plus a continuation bitmap. A value's position in the next level is the
number of set bits before its own, which a rank directory provides in a single lookup.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CHUNK_BITS = 4
_CHUNK_MASK = 2**CHUNK_BITS - 1
# Number of 64-bit bitmap words per rank directory entry.
WORDS_PER_RANK_BLOCK = 8


def encode(ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the distinct ids by descending frequency, then each level's chunks, bitmap and rank directory."""
    counts = np.bincount(ids)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_by_id = np.zeros(len(counts), np.uint32)
    rank_by_id[symbols] = np.arange(len(symbols))
    yield symbols.astype("<u4")
    values = rank_by_id[ids]
    while len(values):
        padded = np.pad(values, (0, -len(values) % (64 * WORDS_PER_RANK_BLOCK)))
        chunks = (padded & _CHUNK_MASK).astype(np.uint8)
        has_next = padded > _CHUNK_MASK
        bitmap = np.packbits(has_next, bitorder="little").view("<u8")
        popcounts = (
            np.bitwise_count(bitmap).reshape(-1, WORDS_PER_RANK_BLOCK).sum(axis=1)
        )
        yield chunks[0::2] | chunks[1::2] << CHUNK_BITS
        yield bitmap
        yield (np.cumsum(popcounts) - popcounts).astype("<u4")
        values = padded[has_next] >> CHUNK_BITS


@dataclass(frozen=True)
class Level:
    """One level of the encoding. Its arrays may be backed by a memory-mapped file."""

    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the chunk at each position."""
        return (
            self.chunks[positions >> 1] >> (positions & 1) * CHUNK_BITS & _CHUNK_MASK
        ).astype(np.uint32)

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the continuation bit is set at each position."""
        return (
            self.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each position."""
        block, word = np.divmod(positions >> 6, WORDS_PER_RANK_BLOCK)
        word_mask = np.arange(WORDS_PER_RANK_BLOCK) < word[:, None]
        word_rank = (
            np.bitwise_count(self.bitmap.reshape(-1, WORDS_PER_RANK_BLOCK)[block])
            * word_mask
        ).sum(1, np.int64)
        bit_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return (
            self.ranks[block]
            + word_rank
            + np.bitwise_count(self.bitmap[positions >> 6] & bit_mask)
        )

    def run(self, start: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks and continuation bits for a contiguous range."""
        packed = self.chunks[start >> 1 : (start + length + 1) >> 1]
        chunks = np.column_stack([packed & _CHUNK_MASK, packed >> CHUNK_BITS]).ravel()
        bits = np.unpackbits(
            self.bitmap.view(np.uint8)[start >> 3 : (start + length + 7) >> 3],
            bitorder="little",
        )
        return chunks[start & 1 :][:length].astype(np.uint32), bits[start & 7 :][
            :length
        ].view(bool)


class AddressableCodes:
    """Random-access reader that decodes ids directly from the arrays produced by ``encode``."""

    def __init__(self, symbols: np.ndarray, *arrays: np.ndarray) -> None:
        self.symbols = symbols
        self.levels = [
            Level(*arrays[start : start + 3]) for start in range(0, len(arrays), 3)
        ]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position. Each lookup takes a few reads per level, regardless of adjacent values."""
        level_positions = np.asarray(positions, np.int64)
        values = np.zeros(len(level_positions), np.uint32)
        pending = np.arange(len(level_positions))
        for depth, level in enumerate(self.levels):
            values[pending] |= level.chunks_at(level_positions) << depth * CHUNK_BITS
            has_next = level.goes_on(level_positions)
            pending = pending[has_next]
            level_positions = level.rank(level_positions[has_next])
        return self.symbols[values]

    def run(self, start: int, length: int) -> np.ndarray:
        """Decode a range of ids. The range is contiguous at every level, so it needs one rank query per level."""
        return self.symbols[self._ranks(0, start, length)]

    def _ranks(self, depth: int, start: int, length: int) -> np.ndarray:
        level = self.levels[depth]
        values, has_next = level.run(start, length)
        if len(pending := np.flatnonzero(has_next)):
            values[pending] |= (
                self._ranks(
                    depth + 1, int(level.rank(np.array([start]))[0]), len(pending)
                )
                << CHUNK_BITS
            )
        return values
