"""Blocks of binned rows, indexed for vectorized tree traversal.

Rows may be in any order, but sorted input is much faster: adjacent rows are routed together in one bitset word, and
each leaf's rows form a few long contiguous ranges.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Protocol

import numpy as np

N_BINS = 128
_WORD_BITS = 6
_WORD = 2**_WORD_BITS

Thresholds = Sequence[np.ndarray]


def to_bins(points: np.ndarray, thresholds: Thresholds) -> np.ndarray:
    """Return the bin index for each row and feature: the number of thresholds below the value."""
    return np.column_stack(
        [np.searchsorted(*pair) for pair in zip(thresholds, points.T)]
    ).astype(np.uint8)


def get_feature_sort_order(thresholds: Thresholds) -> np.ndarray:
    """Return the feature indices to sort rows by, fewest bins first to maximize run lengths."""
    return np.argsort([-len(edges) for edges in thresholds], kind="stable")[::-1]


def at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather ``values`` at flat indices known to be in range. Skipping the bounds check is about 3x faster."""
    return values.take(indices, mode="wrap")


class _Routable(Protocol):
    depth: int
    nodes: np.ndarray


class TreeRouter:
    """Trees flattened into shared node arrays, for traversal down to an optional ``max_depth``.

    ``questions`` encodes each node's split as ``feature * N_BINS + cut``.
    """

    def __init__(self, *trees: _Routable, max_depth: int | None = None) -> None:
        self.roots = np.cumsum([0, *(len(tree.nodes) for tree in trees[:-1])])
        split_codes = [
            tree.nodes["feature"] * N_BINS + tree.nodes["cut"] for tree in trees
        ]
        self.questions = np.concatenate(split_codes, dtype=np.intp)
        self.lefts = np.concatenate(
            [tree.nodes["left"] + root for tree, root in zip(trees, self.roots)],
            dtype=np.intp,
        )
        depth = max(tree.depth for tree in trees)
        self.depth = depth if max_depth is None else min(depth, max_depth)

    def limits(self, feature: int) -> np.ndarray:
        """Return the half-open range of the feature's bins that can reach each node."""
        (features, cuts), nodes = np.divmod(self.questions, N_BINS), self.roots
        limits = np.repeat([[0], [N_BINS]], len(cuts), axis=1)
        for _ in range(self.depth):
            nodes = nodes[self.lefts[nodes] != nodes]
            lefts = self.lefts[nodes]
            split_nodes = nodes[features[nodes] == feature]
            limits[:, lefts] = limits[:, lefts + 1] = limits[:, nodes]
            limits[1, self.lefts[split_nodes]] = limits[
                0, self.lefts[split_nodes] + 1
            ] = (cuts[split_nodes] + 1)
            nodes = np.concatenate([lefts, lefts + 1])
        return limits


class BoundingBoxes:
    """Boxes spanning ``min_bins`` to ``max_bins`` per feature. A box that straddles a split reaches both children."""

    def __init__(self, min_bins: np.ndarray, max_bins: np.ndarray) -> None:
        self._all = _pack_bits(np.ones(min_bins.shape[1], bool))
        self._partly_above = _build_above_cut_bitsets(max_bins)
        self._partly_below = (
            None if min_bins is max_bins else ~_build_above_cut_bitsets(min_bins)
        )

    def reached(
        self, router: TreeRouter, roots: np.ndarray, mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Route the boxes selected by ``mask`` from ``roots`` and return the (box, leaf) pairs as parallel arrays."""
        n_words = len(self._all)
        nodes = roots.repeat(n_words)
        word_idx = np.tile(np.arange(n_words), len(roots))
        bitsets = at(self._all if mask is None else _pack_bits(mask), word_idx)
        for _ in range(router.depth):
            lefts = at(router.lefts, nodes)
            lookup_idx = at(router.questions, nodes) * n_words + word_idx
            right = bitsets & at(self._partly_above, lookup_idx)
            left = (
                bitsets ^ right
                if self._partly_below is None
                else bitsets & at(self._partly_below, lookup_idx)
            )
            nodes, word_idx, bitsets = map(
                np.concatenate,
                [(lefts, lefts + 1), (word_idx, word_idx), (left, right)],
            )
            (nonempty,) = (bitsets != 0).nonzero()
            nodes = at(nodes, nonempty)
            word_idx = at(word_idx, nonempty)
            bitsets = at(bitsets, nonempty)
        (boxes,) = np.unpackbits(bitsets.view(np.uint8)).view(bool).nonzero()
        bitset_idx = boxes >> _WORD_BITS
        boxes += at((word_idx - np.arange(len(word_idx))) * _WORD, bitset_idx)
        return boxes, at(nodes, bitset_idx)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    bits = np.packbits(flags, axis=-1)
    words = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // _WORD)), np.uint64)
    words.view(np.uint8)[..., : bits.shape[-1]] = bits
    return words


def _build_above_cut_bitsets(bins: np.ndarray) -> np.ndarray:
    """Build a bitset per feature and cut that marks the elements of ``bins`` above the cut."""
    bitsets = np.zeros((len(bins), N_BINS, -(-bins.shape[1] // _WORD)), np.uint64)
    for feature_bitsets, column in zip(bitsets, bins):
        min_bin, max_bin = column.min(), column.max()
        feature_bitsets[:min_bin] = 2**_WORD - 1
        feature_bitsets[min_bin:max_bin] = _pack_bits(
            column > np.arange(min_bin, max_bin, dtype=np.uint8)[:, None]
        )
    return bitsets


class SortedRuns:
    """An index of runs: consecutive rows that match on the leading features of ``order`` and are sorted by the rest.

    The two remaining features are called middle and last. Each run is divided into segments that also match on the
    middle feature, so a run's rows within any bin range can be located without scanning them.
    """

    def __init__(self, bins: np.ndarray, order: np.ndarray) -> None:
        *leading, middle, last = np.zeros_like(bins[0]), *bins[order]
        is_start = np.ones(len(last), bool)
        sort_keys = middle.astype(np.uint16) * N_BINS + last
        is_start[1:] = sort_keys[1:] < sort_keys[:-1]
        for column in leading:
            is_start[1:] |= column[1:] != column[:-1]
        (run_starts,) = is_start.nonzero()
        is_start[1:] |= middle[1:] != middle[:-1]
        (segment_starts,) = is_start.nonzero()

        self.n_runs = len(run_starts)
        self.n_segments = len(segment_starts)
        self.middle_bins = middle
        self.last_bins = last
        self._bins = bins
        self._runs = run_starts
        self._segments = segment_starts

    @cached_property
    def least_bins(self) -> np.ndarray:
        """The minimum bin per feature and run."""
        return np.minimum.reduceat(self._bins, self._runs, axis=1)

    @cached_property
    def boxes(self) -> BoundingBoxes:
        """The bounding box of each run."""
        return BoundingBoxes(
            self.least_bins, np.maximum.reduceat(self._bins, self._runs, axis=1)
        )

    @cached_property
    def first_segments(self) -> np.ndarray:
        """The index of each run's first segment at or above each bin of the middle feature."""
        return _find_bin_offsets(
            self.middle_bins[self._segments],
            np.searchsorted(self._segments, self._runs),
        )

    @cached_property
    def first_rows(self) -> np.ndarray:
        """The index of each segment's first row at or above each bin of the last feature."""
        return _find_bin_offsets(self.last_bins, self._segments)


def _find_bin_offsets(bins: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the lower-bound offset of every bin in each sorted range of ``bins``, indexed by bin and range."""
    offsets = np.zeros((N_BINS + 1, len(starts)), np.min_scalar_type(len(bins)))
    offsets[0] = starts
    range_idx = np.arange(len(starts)).repeat(np.diff(starts, append=len(bins)))
    np.add.at(
        offsets[1:].ravel(),
        bins.astype(np.intp) * len(starts) + range_idx,
        offsets.dtype.type(1),
    )
    for previous, current in zip(offsets, offsets[1:]):
        current += previous
    return offsets


class BinnedRows:
    """A block of binned rows, with ``bins`` stored in feature-major order."""

    def __init__(self, bins: np.ndarray, thresholds: Thresholds) -> None:
        self.n_rows = len(bins)
        self.bins = np.ascontiguousarray(bins.T)
        self._order = get_feature_sort_order(thresholds)

    @cached_property
    def runs(self) -> SortedRuns:
        """The index of the block's sorted runs."""
        return SortedRuns(self.bins, self._order)

    @cached_property
    def boxes(self) -> BoundingBoxes:
        """A single-point bounding box for each row."""
        return BoundingBoxes(self.bins, self.bins)

    def leaves(
        self, router: TreeRouter, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the leaf index for each of ``rows``. The router must hold exactly one tree."""
        (row_idx, nodes), leaves = self.boxes.reached(router, router.roots), np.empty(
            self.n_rows, np.intp
        )
        leaves[row_idx] = nodes
        return leaves[rows]
