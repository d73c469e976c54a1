"""Vectorized galloping (exponential) search of one sorted array in another (Bentley and Yao, 1976)."""

import numpy as np

_LANE_SIZE = 32


def galloping_search(targets: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of the first value greater than or equal to each target. No target may exceed the last value.

    Each search resumes from the previous result, so its cost is logarithmic in the distance between the two. Targets
    are split into lanes that advance in lockstep, and each lane's start position is found recursively.
    """
    ranks = np.zeros(len(targets), np.intp)
    cursors = (
        galloping_search(targets[::_LANE_SIZE], sorted_values)
        if len(targets) > 1
        else ranks
    )
    for step in range(min(_LANE_SIZE, len(targets))):
        step_targets = targets[step::_LANE_SIZE]
        cursors = ranks[step::_LANE_SIZE] = _search_from(
            cursors[: len(step_targets)], step_targets, sorted_values
        )
    return ranks


def _search_from(
    cursors: np.ndarray, targets: np.ndarray, sorted_values: np.ndarray
) -> np.ndarray:
    """Double the stride from each cursor until its target is bracketed, then binary search that range."""
    low = cursors + (sorted_values[cursors] < targets)
    high, stride = low.copy(), 1
    lanes = np.flatnonzero(sorted_values[high] < targets)
    while len(lanes):
        low[lanes] = high[lanes] + 1
        high[lanes] = np.minimum(high[lanes] + stride, len(sorted_values) - 1)
        lanes = lanes[sorted_values[high[lanes]] < targets[lanes]]
        stride = 2 * stride
    lanes = np.flatnonzero(low < high)
    while len(lanes):
        middle = (low[lanes] + high[lanes]) // 2
        is_below_target = sorted_values[middle] < targets[lanes]
        low[lanes] = np.where(is_below_target, middle + 1, low[lanes])
        high[lanes] = np.where(is_below_target, high[lanes], middle)
        lanes = lanes[low[lanes] < high[lanes]]
    return low
