"""Vectorized galloping search over many pairs of short and long lists, sorted in ascending order.

See Bentley and Yao, "An Almost Optimal Algorithm for Unbounded Searching" (1976).
"""

from __future__ import annotations

import numpy as np

from tillwork.llm.arrays import expand_list_indices, sizes_to_offsets

# Each search resumes where the previous one ended, which is inherently sequential. To vectorize it,
# lists are split into lanes of this many elements, and all lanes advance in lockstep.
_LANE_SIZE = 32


def galloping_search(
    values: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """For each probe list element, return the index of the first value >= it in the paired list.

    All lists are slices of ``values``. Each probe list, given by ``starts`` and ``sizes``, is looked
    up in the list from ``first`` to ``last`` inclusive, whose last value must be at least as large
    as every probe value.
    """
    list_ids, lanes = expand_list_indices(-(-sizes // _LANE_SIZE))
    lane_offsets = _LANE_SIZE * lanes
    # Sort the longest lanes first so that the active lanes always form a prefix.
    order = np.argsort(
        np.maximum(lane_offsets - sizes[list_ids], -_LANE_SIZE), kind="stable"
    )
    list_ids = list_ids[order]
    lane_offsets = lane_offsets[order]
    read_offsets = starts[list_ids] + lane_offsets
    write_offsets = sizes_to_offsets(sizes)[list_ids] + lane_offsets
    remaining = sizes[list_ids] - lane_offsets
    cursor = first[list_ids]
    last = last[list_ids]

    positions = np.empty(sizes.sum(), np.int64)
    for step in range(_LANE_SIZE):
        n_active = np.count_nonzero(remaining > step)
        cursor = _find_lower_bound(
            values,
            values[read_offsets[:n_active] + step],
            cursor[:n_active],
            last[:n_active],
        )
        positions[write_offsets[:n_active] + step] = cursor
    return positions


def _find_lower_bound(
    values: np.ndarray, targets: np.ndarray, cursor: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Double the stride until each target is reached, then binary search the last interval."""
    low = cursor.copy()
    high = cursor.copy()
    stride = 1
    active = np.flatnonzero(values[high] < targets)
    while len(active):
        low[active] = high[active] + 1
        high[active] = np.minimum(high[active] + stride, last[active])
        active = active[values[high[active]] < targets[active]]
        stride = 2 * stride

    pending = np.flatnonzero(low < high)
    while len(pending):
        middle = (low[pending] + high[pending]) // 2
        is_below = values[middle] < targets[pending]
        low[pending[is_below]], high[pending[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        pending = pending[low[pending] < high[pending]]
    return high
