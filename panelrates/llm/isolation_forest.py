"""Isolation forest (Liu, Ting and Zhou, 2008): detect anomalies as points isolated by few random splits."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np


def expected_path_length(n_points: int) -> float:
    """Return the average number of splits needed to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in heap order, one per matrix row. Branches that terminate early route all points left."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    points_per_tree: int

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        feature_weights: np.ndarray,
        trees: int,
        points_per_tree: int,
        seed: int,
    ) -> Self:
        """Fit each tree on its own subsample of ``points``, sampling split features by positive ``feature_weights``."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        n_leaves = 2 ** math.ceil(math.log2(max(sample_size, 2)))
        shape = (trees, n_leaves)
        forest = cls(
            np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape), sample_size
        )
        for tree in range(trees):
            forest._split(
                tree,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                feature_weights,
                rng,
            )
        return forest

    @property
    def height(self) -> int:
        """The number of splits between the root and every leaf."""
        return self.cuts.shape[1].bit_length() - 1

    def _split(
        self,
        tree: int,
        node: int,
        points: np.ndarray,
        feature_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        depth = node.bit_length() - 1
        candidates = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self.height or not len(candidates):
            leaf = (node << (self.height - depth)) - 2**self.height
            self.path_lengths[tree, leaf] = depth + expected_path_length(len(points))
            return
        feature = self.features[tree, node] = candidates[
            np.argmin(rng.exponential(1 / feature_weights[candidates]))
        ]
        values = points[:, feature]
        threshold = self.cuts[tree, node] = rng.uniform(values.min(), values.max())
        self._split(tree, 2 * node, points[values <= threshold], feature_weights, rng)
        self._split(
            tree, 2 * node + 1, points[values > threshold], feature_weights, rng
        )

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]. Shorter paths score higher; inliers score about 0.5 or less."""
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), int)
            for _ in range(self.height):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - 2**self.height]
        return 2 ** (
            -total_path_length
            / len(self.cuts)
            / max(expected_path_length(self.points_per_tree), 1)
        )
