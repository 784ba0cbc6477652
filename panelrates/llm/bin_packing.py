"""Best-fit decreasing bin packing for a single pool of items, with lower bounds for checking optimality."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_STAIRCASES = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and offset in the bin. Ties keep input order."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(free_sizes, length)
        if best_fit_index == len(free_sizes):
            free_size, bin_id = capacity, item
        else:
            free_size = free_sizes[best_fit_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        bins[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual feasible function transforms lengths so that any items that fit in a bin still fit. The transformed total
    divided by the capacity is therefore a lower bound. Each function here drops items below a threshold, assigns a
    full bin to items that leave less free space than that, and applies the identity or a step function to the rest.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    # Scale each function by its number of steps to keep all values integral.
    dual_functions = [(1, sizes)] + [
        (
            steps,
            np.where(
                sizes * (steps + 1) % capacity,
                sizes * (steps + 1) // capacity * capacity,
                sizes * steps,
            ),
        )
        for steps in range(1, _STAIRCASES + 1)
    ]
    bound = min(len(lengths), 1)
    for scale, transformed_sizes in dual_functions:
        prefix_sums = np.concatenate([[0], np.cumsum(transformed_sizes * counts)])
        range_sums = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        bound = max(bound, int((full_bins - (-range_sums // (scale * capacity))).max()))
    return bound
