"""Exact top-k inner product search using a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from __future__ import annotations

import numpy as np

from tillwork.llm.arrays import expand_list_indices, mark_run_starts

BLOCK_ROWS = 64


class BlockMaxIndex:
    """Posting lists of positive weights, split into row-aligned blocks with per-block maxima."""

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        terms = terms[order]
        starts = np.flatnonzero(mark_run_starts(terms, self._rows // BLOCK_ROWS))
        self._starts = starts
        self._sizes = np.diff(starts, append=len(terms))
        self._terms, self._blocks = terms[starts], self._rows[starts] // BLOCK_ROWS
        self._maxima = np.maximum.reduceat(self._weights, starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows with a positive inner product, and their scores.

        Ties are broken by lowest row index. The block maxima give an upper bound on the score of
        any row in a block. Blocks are scanned in descending order of that bound, doubling the batch
        size each time, until no remaining block can reach the k-th best score.
        """
        term_starts = np.searchsorted(self._terms, terms)
        term_idx, positions = expand_list_indices(
            np.searchsorted(self._terms, terms, "right") - term_starts
        )
        segments = term_starts[term_idx] + positions
        weights = weights[term_idx]
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(blocks, weights * self._maxima[segments])
        block_order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(block_order)[blocks]

        rows, scores = np.empty(0, np.int64), np.empty(0)
        n_scanned = 0
        while n_scanned < np.count_nonzero(upper_bounds):
            if len(rows) == k and upper_bounds[block_order[n_scanned]] < scores[-1]:
                break
            in_batch = (block_ranks >= n_scanned) & (block_ranks < 2 * n_scanned + 4)
            batch_rows, batch_scores = self._read(segments[in_batch], weights[in_batch])
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            n_scanned = 2 * n_scanned + 4
        return rows, scores

    def _read(
        self, segments: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        segment_idx, positions = expand_list_indices(self._sizes[segments])
        postings = self._starts[segments][segment_idx] + positions
        scores = np.bincount(
            self._rows[postings], weights[segment_idx] * self._weights[postings]
        )
        rows = np.flatnonzero(scores)
        return rows, scores[rows]
