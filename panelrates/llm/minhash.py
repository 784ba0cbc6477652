"""Shingling, MinHash signatures, and candidate pruning with a sequential Bayesian test."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from panelrates.functions.arrays import to_list_array, splitmix64_mix, to_struct_array
from panelrates.llm.arrays import (
    TextParts,
    lengths_to_offsets,
    first_occurrence_mask,
    factorize_rows,
)

# b-bit MinHash (Li and König, 2010): keep one byte per minimum, so a band of eight packs into a 64-bit integer.
HASHES_PER_BAND = 8
_COLLISION_PROBABILITY = 1 / 256
_SIMILARITY_GRID = 2000


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching texts with at least ``min_percent`` Jaccard similarity on ``shingle_words``-word shingles.

    With the defaults, a pair exactly at the threshold has a 1 in 140,000 chance of sharing no band, and a similar
    chance of being pruned. Both false negative rates drop quickly above the threshold. Blocks are limited to roughly
    ``block_rows`` texts or ``block_bytes`` of text.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 64
    bands_per_batch: int = 8
    miss_probability: float = 1e-5
    block_rows: int = 1024
    block_bytes: int = 2 * 2**20
    seed: int = 1

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches a pair needs to avoid pruning, keyed by the number of hashes compared after each batch.

        With fewer matches, the posterior probability that the pair meets the threshold is below the batch's share of
        ``miss_probability`` (Satuluri and Parthasarathy, 2012). Assumes a uniform prior on similarity.
        """
        n_hashes = self.bands * HASHES_PER_BAND
        batch_size = self.bands_per_batch * HASHES_PER_BAND
        batch_ends = [*range(batch_size, n_hashes, batch_size), n_hashes]
        similarity = (np.arange(_SIMILARITY_GRID) + 0.5) / _SIMILARITY_GRID
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        min_matches = {}
        for n_compared in batch_ends:
            n_matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = n_matches * np.log(match_prob) + (
                n_compared - n_matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, similarity >= self.min_percent / 100].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches[n_compared] = min(
                int((tail_prob < self.miss_probability / len(batch_ends)).sum()),
                n_compared,
            )
        return min_matches


def _build_shingle_windows(
    words: TextParts, size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each window's text index and 1-based word codes. Short, non-empty texts get one zero-padded window."""
    padded = np.zeros(len(words.codes) + (size - 1) * len(words.counts), np.int32)
    padded[np.arange(len(words.codes)) + (size - 1) * words.owners] = words.codes + 1
    n_windows = np.maximum(words.counts - size + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(n_windows)), n_windows)
    starts = (
        np.arange(len(text_indices))
        + (lengths_to_offsets(words.counts + size - 1) - lengths_to_offsets(n_windows))[
            text_indices
        ]
    )
    return text_indices, [padded[starts + offset] for offset in range(size)]


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as collision-free integer IDs."""
    text_indices, columns = _build_shingle_windows(
        TextParts.words(pc.ascii_lower(texts)), size
    )
    shingle_ids = factorize_rows(*columns)
    distinct_mask = first_occurrence_mask(factorize_rows(text_indices, shingle_ids))
    return np.split(
        shingle_ids[distinct_mask],
        np.searchsorted(text_indices[distinct_mask], np.arange(1, len(texts))),
    )


def shingle_hashes(size: int, texts: pa.Array) -> pa.ListArray:
    """Return the 64-bit hashes of each text's distinct shingles. Only ASCII letters are lowercased."""
    words = TextParts.words(pc.ascii_lower(texts))
    text_indices, columns = _build_shingle_windows(words, size)
    distinct_indices = np.flatnonzero(
        first_occurrence_mask(factorize_rows(text_indices, *columns))
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, ["", *words.distinct.to_numpy(False)]), np.uint64
    )
    hashes = np.zeros(len(distinct_indices), np.uint64)
    for column in columns:
        hashes = splitmix64_mix(hashes + word_hashes[column[distinct_indices]])
    return to_list_array(
        hashes.view(np.int64),
        lengths_to_offsets(
            np.bincount(text_indices[distinct_indices], minlength=len(texts))
        ),
    )


def sketch(settings: MinHashSettings, texts: pa.Array) -> pa.StructArray:
    """Compute each text's exact ``n_shingles`` and its MinHash ``signature``, packed as one integer per band."""
    shingles = shingle_hashes(settings.shingle_words, texts)
    n_shingles = shingles.value_lengths().to_numpy().astype(np.int64)
    # Multiplying by an odd number modulo 2**32 permutes the odd numbers.
    hashes = shingles.values.to_numpy().astype(np.uint32) | 1
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            2**32, size=settings.bands * HASHES_PER_BAND
        )
        | 1
    )
    starts = lengths_to_offsets(n_shingles)[:-1][n_shingles > 0]
    permuted = np.empty_like(hashes)
    min_hashes = [
        np.minimum.reduceat(np.multiply(hashes, factor, permuted), starts)
        for factor in multipliers.tolist()
    ]

    signatures = np.zeros((len(texts), len(multipliers)), np.uint8)
    signatures[n_shingles > 0] = (np.array(min_hashes) >> 1).astype(np.uint8).T
    bands = to_list_array(
        signatures.view("<i8").ravel(), np.arange(len(texts) + 1) * settings.bands
    )
    return to_struct_array(n_shingles=n_shingles, signature=bands)


def filter_candidates(
    signatures: np.ndarray,
    probe: int,
    candidates: np.ndarray,
    min_matches: dict[int, int],
) -> np.ndarray:
    """Return the ``candidates`` that may be near-duplicates of row ``probe``, pruning after each batch of hashes."""
    hashes = signatures.view(np.uint8)
    n_matches = 0
    start = 0
    for stop, threshold in min_matches.items():
        if not len(candidates):
            break
        n_matches = n_matches + (
            hashes[candidates, start:stop] == hashes[probe, start:stop]
        ).sum(axis=1)
        candidates = candidates[n_matches >= threshold]
        n_matches = n_matches[n_matches >= threshold]
        start = stop
    return candidates
