"""Vectorized NumPy helpers for ragged arrays stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_list_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each element's parent list index and position within that list."""
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - sizes_to_offsets(sizes)[list_indices],
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and rows where any column differs from the prior row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sort_unique_by_group(
    values: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate values within each group. ``group_ids`` must be in ascending order."""
    values = values.copy()
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(group_ids)).tolist(), len(values)]
    ):
        values[start:end].sort()
    is_first = mark_run_starts(group_ids, values)
    return values[is_first], group_ids[is_first]


def count_pairs(group_ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct (group ID, 32-bit value) pairs in sorted order, with their counts."""
    pairs = np.sort(group_ids << 32 | values)
    starts = np.flatnonzero(mark_run_starts(pairs))
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the half-open spans in each group and merge those that overlap or are adjacent."""
    starts = np.sort(group_ids << 32 | starts)
    ends = np.sort(group_ids << 32 | ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def to_list_array(
    values: np.ndarray | Mapping[str, np.ndarray | pa.Array],
    list_indices: np.ndarray,
    n_lists: int,
) -> pa.ListArray:
    """Group values into Arrow lists by ascending ``list_indices``. Named arrays become structs."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(n_lists + 1)), values
    )


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten Arrow lists into values and parent list indices. Null lists are treated as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), sizes)


def get_binary_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    """Return a binary array's byte offsets, including the final end offset, and its data buffer."""
    _, offsets, data = values.buffers()
    if not len(values):
        return np.zeros(1, np.int64), pa.py_buffer(b"")
    return np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset), data


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Encode lists of non-negative integers as unsigned LEB128 varints."""
    sizes = 1 + np.searchsorted(128 ** np.arange(1, 9), values, "right")
    value_idx, byte_idx = expand_list_indices(sizes)
    data = (values[value_idx] >> 7 * byte_idx | 128).astype(np.uint8)
    ends = sizes_to_offsets(sizes)
    data[ends[1:] - 1] &= 127
    buffers = [None, pa.py_buffer(ends[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_varints(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_varints` into flat values and list offsets."""
    byte_offsets, data = get_binary_buffers(lists.cast(pa.large_binary()))
    data = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]]
    ends = np.append(0, np.flatnonzero(data < 128) + 1)
    _, byte_idx = expand_list_indices(np.diff(ends))
    values = np.add.reduceat((data & 127) << 7 * byte_idx, ends[:-1])
    return values, np.searchsorted(ends, byte_offsets - byte_offsets[0])


class Vocabulary:
    """Map 64-bit hashes to IDs in sorted order, using a prefilter to reject most misses cheaply."""

    _SLOT_BITS = 19

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes.view(np.uint64))
        self._slots = np.zeros(1 << self._SLOT_BITS, bool)
        self._slots[self._slot(self.hashes)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and IDs of the hashes found in the vocabulary."""
        positions = np.flatnonzero(self._slots[self._slot(hashes)])
        vocab_ids = np.minimum(
            np.searchsorted(self.hashes, hashes[positions]), len(self) - 1
        )
        is_match = self.hashes[vocab_ids] == hashes[positions]
        return positions[is_match], vocab_ids[is_match]

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._SLOT_BITS)).view(np.int64)
