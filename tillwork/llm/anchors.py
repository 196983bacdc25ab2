"""Anchor selection by winnowing, for seed-and-extend text matching.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwork.llm.arrays import mark_run_starts
from tillwork.llm.words import GOLDEN_RATIO_64, Words, hash_ngrams, mix64


@dataclass(frozen=True)
class Winnowing:
    """Select the minimum-hash n-gram of ``gram`` words as the anchor of each sliding ``window``.

    Selection depends only on the window's contents, so identical windows have the same anchor at
    the same offset. Adjacent windows usually share an anchor, giving about one anchor per
    ``(window - gram) / 2`` words.
    """

    window: int

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a window needs at least two words")

    @property
    def gram(self) -> int:
        return self.window // 2

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of its anchor."""
        return self.window - self.gram

    def picks(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, anchor start index and anchor hash of each window."""
        ngram_hashes = hash_ngrams(words.hashes, self.gram)
        # Pack the index into the low 32 bits so the minimum also gives the leftmost argmin.
        minima = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        window_starts = words.runs(self.window)
        anchor_starts = (minima[window_starts] & 0xFFFFFFFF).view(np.int64)
        return window_starts, anchor_starts, ngram_hashes[anchor_starts].view(np.int64)

    def anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each distinct anchor, ordered by position."""
        _, anchor_starts, hashes = self.picks(words)
        is_first = mark_run_starts(anchor_starts)
        return anchor_starts[is_first], hashes[is_first]

    def flanks(self, words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Pack the hashes of up to ``reach`` context words on either side of each span."""
        steps = np.arange(self.reach)
        positions = np.hstack((starts[:, None] - 1 - steps, ends[:, None] + steps))
        doc_idx = words.owners[starts, None]
        in_bounds = (positions >= words.offsets[doc_idx]) & (
            positions < words.offsets[doc_idx + 1]
        )
        hashes = words.hashes.take(positions, mode="clip") * in_bounds
        binary_type = pa.binary(16 * self.reach)
        return pa.Array.from_buffers(
            binary_type, len(starts), [None, pa.py_buffer(hashes.tobytes())]
        )

    def unpack(self, flanks: pa.Array) -> np.ndarray:
        """Unpack context hashes, indexed by (row, side, distance). Out-of-bounds entries are 0."""
        return np.frombuffer(b"".join(flanks.to_pylist()), np.uint64).reshape(
            -1, 2, self.reach
        )

    def windows(
        self, anchor_hashes: np.ndarray, flanks: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return the row, left context length and hash of every full window around each anchor."""
        hashes = self.unpack(flanks)
        positions = np.arange(2 * self.reach, dtype=np.uint64).reshape(2, self.reach)
        prefix_sums = np.pad(
            np.cumsum(mix64(hashes + positions * GOLDEN_RATIO_64), axis=2),
            ((0, 0), (0, 0), (1, 0)),
        )
        n_left = np.arange(self.reach + 1)
        flank_sizes = np.count_nonzero(hashes, axis=2)
        rows, n_left = np.nonzero(
            (n_left <= flank_sizes[:, :1]) & (self.reach - n_left <= flank_sizes[:, 1:])
        )
        context_hashes = (
            prefix_sums[rows, 0, n_left] + prefix_sums[rows, 1, self.reach - n_left]
        )
        return rows, n_left, anchor_hashes[rows] + context_hashes.view(np.int64)


def extend(flanks_a: np.ndarray, flanks_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right match lengths, in words, for each pair of flanks."""
    match_lengths = np.logical_and.accumulate(
        (flanks_a == flanks_b) & (flanks_a != 0), axis=2
    ).sum(axis=2)
    return match_lengths[:, 0], match_lengths[:, 1]
