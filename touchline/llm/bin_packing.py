"""Best-fit decreasing bin packing, with lower bounds for estimating the optimality gap."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_STAIRCASE_STEP_COUNTS = range(1, 21)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, assigning items longest first to the fullest bin they fit in."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    assignments = np.empty(len(lengths), np.int64)
    n_bins = 0
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        assignments[item_idx] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return assignments


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function resizes items so that any set that fits in one bin still fits, so the
    resized volume also gives a bound. This evaluates the identity and staircase functions, each
    composed with every threshold function. A threshold function drops items below the threshold
    and rounds up items that leave less free space than the threshold (Fekete and Schepers, "New
    classes of fast lower bounds for bin packing problems", 2001).
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    bound = 0
    for resized in [
        sizes,
        *(_staircase(sizes, capacity, steps) for steps in _STAIRCASE_STEP_COUNTS),
    ]:
        cumulative_volume = np.cumsum(counts * resized)
        medium_volume = (
            cumulative_volume[capacity - thresholds] - cumulative_volume[thresholds - 1]
        )
        bound = max(
            bound, (n_large_items - (-medium_volume // resized[capacity])).max()
        )
    return int(bound)


def _staircase(sizes: np.ndarray, capacity: int, steps: int) -> np.ndarray:
    """Round sizes to multiples of capacity / steps, scaled by `steps` to keep them integers."""
    quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
    return np.where(remainder == 0, sizes * steps, quotient * capacity)
