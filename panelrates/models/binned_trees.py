"""Per-task forest training on binned features: route rows to leaves, build histograms, and select splits.

All randomness is hash-based and labels are summed as integers, so no state is stored per row and tree, and sums do not
depend on partitioning. Sorted runs are routed through a tree as a unit and aggregated using prefix sums. Rows are
aggregated individually only for the last sort feature, or when runs are short.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from panelrates.functions.arrays import compress_array, decompress_array, splitmix64_mix
from panelrates.models.binned_rows import (
    N_BINS,
    BinnedRows,
    TreeRouter,
    SortedRuns,
    Thresholds,
    at,
    get_feature_sort_order,
    to_bins,
)
from panelrates.models.deep_trees import DRAW_CHANCES, split_features

_DRAW_BITS = 16
_DRAWS = np.searchsorted(
    DRAW_CHANCES, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
).astype(np.uint8)
# Sample counts are accumulated in the low bits of an integer, and label sums in the high bits.
_COUNT_BITS = 20
MAX_BLOCK_ROWS = (2**_COUNT_BITS - 1) // int(_DRAWS.max())
# A row goes to node ``left`` + 1 if its bin exceeds ``cut``. A leaf has the maximum cut and is its own ``left``.
NODE = np.dtype([("feature", "<i4"), ("cut", "u1"), ("left", "<i4"), ("value", "<f8")])
# Trees are batched so that roughly this many (run, tree) pairs are routed at a time.
_RUNS_AT_ONCE = 2**14
_COUNTING = np.arange(MAX_BLOCK_ROWS)


def make_leaf_nodes(start_idx: int, values: np.ndarray) -> np.ndarray:
    """Create leaf nodes with the given values, indexed from ``start_idx``."""
    nodes = np.zeros(len(values), NODE)
    nodes["cut"], nodes["left"], nodes["value"] = (
        N_BINS - 1,
        start_idx + np.arange(len(values)),
        values,
    )
    return nodes


@dataclass(frozen=True)
class Tree:
    """A regression tree: its ``nodes``, root first, and the squared error reduction per feature in ``gains``."""

    thresholds: Thresholds
    key: int
    depth: int
    nodes: np.ndarray
    gains: np.ndarray

    def predict(self, point: Sequence[float]) -> float:
        """Return the prediction for one encoded row."""
        (bins,), node = to_bins(np.array([list(point)]), self.thresholds), self.nodes[0]
        for _ in range(self.depth):
            node = self.nodes[node["left"] + (bins[node["feature"]] > node["cut"])]
        return float(node["value"])

    def deepened(
        self, splits: dict[str, np.ndarray], min_samples: int
    ) -> tuple[Self, np.ndarray]:
        """Apply the positive-gain ``splits``. Returns the new tree and its new leaves with at least ``min_samples``."""
        nodes = self.nodes.copy()
        accepted = {name: column[splits["gain"] > 0] for name, column in splits.items()}
        nodes["value"][splits["node"]] = splits["mean"]
        accepted["left"] = len(nodes) + 2 * np.arange(len(accepted["node"]))
        for name in ("feature", "cut", "left"):
            nodes[name][accepted["node"]] = accepted[name]
        means, counts = (
            np.ravel([accepted[f"left_{name}"], accepted[f"right_{name}"]], "F")
            for name in ("mean", "draws")
        )
        all_nodes = np.concatenate([nodes, make_leaf_nodes(len(nodes), means)])
        gains = self.gains + np.bincount(
            accepted["feature"], accepted["gain"], len(self.gains)
        )
        new_tree = replace(
            self, depth=self.depth + bool(len(means)), nodes=all_nodes, gains=gains
        )
        return new_tree, len(nodes) + np.flatnonzero(counts >= min_samples)


@dataclass(frozen=True)
class Frontier:
    """The splittable leaves of a ``tree``. Each has one histogram cell per bin of each randomly sampled feature."""

    number: int
    tree: Tree
    nodes: np.ndarray
    features_per_split: int

    @cached_property
    def options(self) -> np.ndarray:
        """The candidate split features of each leaf."""
        keys = splitmix64_mix(self.nodes ^ self.tree.key).view(np.int64)
        return split_features(
            keys, len(self.tree.thresholds), self.features_per_split
        ).astype(np.int32)

    def bounds(self) -> np.ndarray:
        """Return the histogram offset of each (leaf, candidate feature) pair, followed by the total cell count."""
        bin_counts = np.array([len(edges) + 1 for edges in self.tree.thresholds])
        return np.concatenate([[0], np.cumsum(bin_counts[self.options])])

    def best_splits(self, sums: np.ndarray, min_samples: float) -> pa.RecordBatch:
        """Find each leaf's best split from per-cell sample counts and label sums. ``gain`` is 0 if no split helps."""
        bounds = self.bounds()
        cum_sums = np.pad(np.cumsum(sums, axis=1), [(0, 0), (1, 0)])
        leaf_offsets = bounds[: -1 : self.options.shape[1]]
        is_candidate = sums[0] > 0
        is_candidate[leaf_offsets] = True
        cells = np.flatnonzero(is_candidate)
        option_idx = np.searchsorted(bounds, cells, side="right") - 1
        starts = np.searchsorted(cells, leaf_offsets)
        cum_start, cum_cut, cum_end = (
            cum_sums.take(i, axis=1)
            for i in (bounds[option_idx], cells + 1, bounds[option_idx + 1])
        )
        left = cum_cut - cum_start
        right = cum_end - cum_cut
        left_mean, right_mean, mean = (
            total / np.maximum(count, 1) for count, total in (left, right, left + right)
        )
        gains = (
            (left_mean - right_mean) ** 2
            * left[0]
            * right[0]
            / np.maximum(left[0] + right[0], 1)
        )
        gains *= np.minimum(left[0], right[0]) >= min_samples
        tied = np.flatnonzero(
            gains
            == np.repeat(
                np.maximum.reduceat(gains, starts), np.diff([*starts, len(cells)])
            )
        )
        best = tied[np.searchsorted(tied, starts)]
        splits = {
            "feature": self.options.take(option_idx),
            "cut": cells - bounds[option_idx],
            "gain": gains,
            "mean": mean,
        }
        splits |= {
            "left_mean": left_mean,
            "right_mean": right_mean,
            "left_draws": left[0],
            "right_draws": right[0],
        }
        leaves = {"tree": np.full(len(best), self.number), "node": self.nodes}
        return pa.record_batch(
            leaves | {name: column[best] for name, column in splits.items()}
        )


class _LeafSegments(NamedTuple):
    """The overlaps between leaves and runs. Each overlap consists of ``n_pieces`` contiguous row ranges.

    The first range's start and end rows are at flat indices ``entry`` and ``entry + width`` of
    ``SortedRuns.first_rows``. ``middle_start`` and ``last_start`` are the leaf's histogram offsets for the last two
    features.
    """

    n_pieces: np.ndarray
    entry: np.ndarray
    width: np.ndarray
    middle_start: np.ndarray
    last_start: np.ndarray


def _concat_ranges(
    starts: np.ndarray, sizes: np.ndarray, before: np.ndarray
) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``. ``before`` is the exclusive prefix sum of ``sizes``."""
    indices = (starts - before).repeat(sizes)
    indices += (
        _COUNTING[: len(indices)]
        if len(indices) <= len(_COUNTING)
        else np.arange(len(indices))
    )
    return indices


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    sums = np.empty(len(values) + 1, values.dtype)
    sums[0] = 0
    np.add.accumulate(values, out=sums[1:])
    return sums


class SplitHistogram:
    """Per-cell sample counts and label sums for one or more frontiers, accumulated one block of rows at a time."""

    def __init__(self, *frontiers: Frontier) -> None:
        trees = [frontier.tree for frontier in frontiers]
        bounds = [frontier.bounds() for frontier in frontiers]
        self._router = TreeRouter(*trees)
        self._multipliers = [np.uint64(tree.key % 2**64 | 1) for tree in trees]
        self._first_cells = np.cumsum([0, *(offsets[-1] for offsets in bounds)])
        # Both sums are packed into one integer and flushed before it can overflow. Non-frontier leaves use dummy cells.
        self._recent = np.zeros(self._first_cells[-1] + N_BINS, np.uint64)
        self._n_recent = [0] * len(trees)
        self._sums = np.zeros((2, self._first_cells[-1]), np.int64)

        # Each node's candidate features and their cell offsets, and the same offsets by feature (-1 if not a candidate).
        order = get_feature_sort_order(trees[0].thresholds)
        n_nodes = len(self._router.lefts)
        self._options = np.zeros(
            (max(frontier.options.shape[1] for frontier in frontiers), n_nodes), np.intp
        )
        self._option_starts = np.full_like(self._options, self._first_cells[-1])
        self._starts = np.full((len(order) + 1, n_nodes), -1)
        for frontier, root, first_cell, offsets in zip(
            frontiers, self._router.roots, self._first_cells, bounds
        ):
            nodes = root + frontier.nodes
            features = frontier.options.T
            self._starts[features, nodes] = starts = (
                first_cell + offsets[:-1].reshape(frontier.options.shape).T
            )
            (
                self._options[: len(features), nodes],
                self._option_starts[: len(features), nodes],
            ) = (features, starts)

        # With only one feature, a dummy serves as the middle feature.
        self._leading, (self._middle, self._last) = (
            order[:-2],
            [len(order), *order][-2:],
        )
        is_candidate = self._starts >= 0
        # Non-frontier leaves get an empty bin range, so they are skipped.
        self._middle_limits = self._router.limits(self._middle) * is_candidate.any(
            axis=0
        )
        self._last_limits = self._router.limits(self._last)
        # Order each tree's leaves into four groups by candidate features: middle only, both, last only, and neither.
        group_keys = np.array([[3, 2], [0, 1]])[
            tuple(is_candidate[[self._middle, self._last]].astype(int))
        ]
        group_keys += 4 * np.arange(len(trees)).repeat(
            [len(tree.nodes) for tree in trees]
        )
        self._turns = group_keys.astype(np.min_scalar_type(group_keys.max()))

    def add(self, block: BinnedRows, hashes: np.ndarray, row_stats: np.ndarray) -> None:
        """Accumulate each tree's bootstrap sample of a block. ``row_stats`` is 1 + 1j * label for each row."""
        if block.n_rows > MAX_BLOCK_ROWS:
            raise ValueError(f"A block takes at most {MAX_BLOCK_ROWS} rows")
        packed_stats = row_stats.imag.astype(
            np.uint64
        ) << _COUNT_BITS | row_stats.real.astype(np.uint64)
        tree_indices = range(len(self._multipliers))
        batch_size = max(_RUNS_AT_ONCE // block.runs.n_runs, 1)
        has_long_runs = 2 * block.runs.n_segments <= block.n_rows
        for batch in (
            tree_indices[start : start + batch_size]
            for start in tree_indices[::batch_size]
        ):
            if not (
                has_long_runs
                and self._add_runs(batch, block.runs, hashes, packed_stats)
            ):
                for tree_idx in batch:
                    self._add_rows(
                        tree_idx, block, self._drawn(tree_idx, hashes, packed_stats)
                    )

    def _drawn(
        self, tree_idx: int, hashes: np.ndarray, packed_stats: np.ndarray
    ) -> np.ndarray:
        """Return each row's packed count and label, multiplied by its bootstrap weight for one tree."""
        weights = hashes * self._multipliers[tree_idx]
        weights >>= 64 - _DRAW_BITS
        weights[:] = at(_DRAWS, weights.view(np.int64))
        return np.multiply(weights, packed_stats, weights)

    def _add_rows(
        self, tree_idx: int, block: BinnedRows, weighted_stats: np.ndarray
    ) -> None:
        """Accumulate one frontier's histogram row by row."""
        self._make_room(tree_idx, weighted_stats.sum())
        rows, nodes = block.boxes.reached(
            self._router,
            self._router.roots[tree_idx : tree_idx + 1],
            weighted_stats != 0,
        )
        weighted_stats = at(weighted_stats, rows)
        for features, starts in zip(self._options, self._option_starts):
            cells = at(starts, nodes)
            flat_idx = at(features, nodes)
            flat_idx *= block.n_rows
            flat_idx += rows
            cells += at(block.bins, flat_idx)
            np.add.at(self._recent, cells, weighted_stats)

    def _add_runs(
        self,
        tree_indices: range,
        index: SortedRuns,
        hashes: np.ndarray,
        packed_stats: np.ndarray,
    ) -> bool:
        """Accumulate a batch of frontiers run by run. Returns False, adding nothing, if ranges would outnumber rows."""
        runs, nodes = index.boxes.reached(
            self._router, self._router.roots[tree_indices]
        )
        seg_starts, seg_ends = at(
            index.first_segments,
            self._middle_limits.take(nodes, axis=1) * index.n_runs + runs,
        )
        (nonempty,) = (seg_ends > seg_starts).nonzero()
        nonempty = at(
            nonempty, at(self._turns, at(nodes, nonempty)).argsort(kind="stable")
        )
        runs, nodes, seg_starts, sizes = (
            np.intp(at(arr, nonempty))
            for arr in (runs, nodes, seg_starts, seg_ends - seg_starts)
        )

        # A leaf/run overlap is a single range unless its segments are truncated or aggregated individually.
        low, high = self._last_limits.take(nodes, axis=1)
        middle_start = at(self._starts[self._middle], nodes)
        last_start = at(self._starts[self._last], nodes)
        n_ranges = np.where((high - low < N_BINS) | (middle_start >= 0), sizes, 1)
        if n_ranges.sum() > len(tree_indices) * len(hashes):
            return False
        width = (high - low) * index.n_segments + sizes - n_ranges
        overlaps = np.array(
            _LeafSegments(
                n_ranges,
                low * index.n_segments + seg_starts,
                width,
                middle_start,
                last_start,
            )
        )

        totals = np.empty(len(runs), np.uint64)
        group_bounds = np.searchsorted(
            at(self._turns, nodes), np.add.outer(4 * np.array(tree_indices), range(5))
        )
        for tree_idx, (start, *group_starts, end) in zip(
            tree_indices, group_bounds.tolist()
        ):
            if end > start:
                tree_overlaps = _LeafSegments(*overlaps[:, start:end])
                weighted_stats = self._drawn(tree_idx, hashes, packed_stats)
                totals[start:end] = self._add_pieces(
                    tree_idx,
                    index,
                    weighted_stats,
                    tree_overlaps,
                    [i - start for i in group_starts],
                )
        for feature in self._leading:
            starts = at(self._starts[feature], nodes)
            (selected,) = (starts >= 0).nonzero()
            np.add.at(
                self._recent,
                starts[selected] + index.least_bins[feature][runs[selected]],
                totals[selected],
            )
        return True

    def _add_pieces(
        self,
        tree_idx: int,
        index: SortedRuns,
        weighted_stats: np.ndarray,
        overlaps: _LeafSegments,
        group_starts: list[int],
    ) -> np.ndarray:
        """Accumulate one tree's histograms for the last two features and return the packed total of each overlap.

        ``group_starts`` holds the offsets in ``overlaps`` of the second, third and fourth leaf groups.
        """
        cum_stats = _prefix_sums(weighted_stats)
        range_offsets = _prefix_sums(overlaps.n_pieces)
        self._make_room(tree_idx, cum_stats[-1])
        lookup_idx = _concat_ranges(
            overlaps.entry, overlaps.n_pieces, range_offsets[:-1]
        )
        starts = at(index.first_rows, lookup_idx).astype(np.intp)
        lookup_idx += overlaps.width.repeat(overlaps.n_pieces)
        ends = at(index.first_rows, lookup_idx).astype(np.intp)
        totals = at(cum_stats, ends) - at(cum_stats, starts)

        both_start, last_only_start, neither_start = group_starts
        if last_only_start:
            cells = overlaps.middle_start[:last_only_start].repeat(
                overlaps.n_pieces[:last_only_start]
            )
            cells += at(index.middle_bins, starts[: len(cells)])
            np.add.at(self._recent, cells, totals[: len(cells)])
        if neither_start > both_start:
            span = slice(range_offsets[both_start], range_offsets[neither_start])
            lengths = ends[span] - starts[span]
            row_offsets = _prefix_sums(lengths)
            rows = _concat_ranges(starts[span], lengths, row_offsets[:-1])
            bounds = row_offsets[
                range_offsets[both_start : neither_start + 1] - span.start
            ]
            cells = overlaps.last_start[both_start:neither_start].repeat(
                bounds[1:] - bounds[:-1]
            )
            cells += at(index.last_bins, rows)
            np.add.at(self._recent, cells, at(weighted_stats, rows))
        cum_totals = at(_prefix_sums(totals), range_offsets)
        return cum_totals[1:] - cum_totals[:-1]

    def _make_room(self, tree_idx: int, packed_total: np.uint64) -> None:
        n_samples = int(packed_total) % 2**_COUNT_BITS
        if self._n_recent[tree_idx] + n_samples >= 2**_COUNT_BITS:
            self._settle(tree_idx)
        self._n_recent[tree_idx] += n_samples

    def _settle(self, tree_idx: int) -> np.ndarray:
        cells = slice(*self._first_cells[tree_idx : tree_idx + 2])
        sums = self._sums[:, cells]
        buffer = self._recent[cells]
        sums[0] += (buffer & 2**_COUNT_BITS - 1).view(np.int64)
        sums[1] += (buffer >> _COUNT_BITS).view(np.int64)
        buffer[:] = self._n_recent[tree_idx] = 0
        return sums

    def packed(self, tree_idx: int = 0) -> tuple[bytes, bytes]:
        """Serialize the histogram of the frontier at ``tree_idx`` for ``add_packed_histogram``.

        Returns a bitmap of the non-empty cells and their compressed sums, with bytes grouped by significance.
        """
        sums = self._settle(tree_idx)
        is_nonempty = sums[0] > 0
        sum_bytes = (
            sums.compress(is_nonempty, axis=1)
            .astype("<i8", copy=False)
            .reshape(-1, 1)
            .view(np.uint8)
        )
        return np.packbits(is_nonempty).tobytes(), compress_array(sum_bytes.T.copy())


def add_packed_histogram(sums: np.ndarray, bitmap: bytes, values: bytes) -> None:
    """Add a serialized histogram in place to ``sums``, whose two rows are sample counts and label sums."""
    cells = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))
    sum_bytes = decompress_array(values, np.uint8, 16 * len(cells)).reshape(8, -1)
    for row, increments in zip(
        sums, np.stack(sum_bytes, axis=1).view("<i8").reshape(2, -1)
    ):
        row[cells] += increments
