"""Banded bit-parallel edit distance.

See Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
"""

from __future__ import annotations


def bounded_edit_distance(source: str, target: str, limit: int) -> int:
    """Return the Levenshtein distance in code points, or ``limit + 1`` if it exceeds ``limit``.

    An alignment within the limit can only use diagonals within ``limit`` of the main diagonal. Each
    column of that band is stored as two bit vectors, the positive and negative vertical deltas. The
    band shifts down one row for each character of ``target``.
    """
    if abs(len(source) - len(target)) > limit:
        return limit + 1
    prefix_length = _common_prefix_length(source, target)
    source = source[prefix_length:][::-1]
    target = target[prefix_length:][::-1]
    suffix_length = _common_prefix_length(source, target)
    source = source[suffix_length:]
    target = target[suffix_length:]

    band_mask = (1 << 2 * limit + 1) - 1
    vert_neg = (1 << limit) - 1
    vert_pos = band_mask ^ vert_neg
    last_diagonal = 1 << limit + len(source) - len(target)
    distance = abs(len(source) - len(target))
    # Maps each character to its bitmask of matching band rows and the column of its last update.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(character: str, column: int) -> int:
        mask, last_column = match_masks.get(character, (0, column))
        return mask >> column - last_column

    for column in range(-limit, len(target)):
        if next_char := source[column + limit : column + limit + 1]:
            match_masks[next_char] = (
                get_match_mask(next_char, column) | 1 << 2 * limit,
                column,
            )
        if column < 0:
            continue
        matches = get_match_mask(target[column], column)
        diag_zero = (
            (matches & vert_pos) + vert_pos ^ vert_pos | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & last_diagonal
        if distance > limit:
            break
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_neg = diag_zero >> 1 & horiz_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
    return distance


def _common_prefix_length(source: str, target: str) -> int:
    """Return the common prefix length. Binary search limits Python iterations on long lines."""
    low, high = 0, min(len(source), len(target))
    while low < high:
        middle = (low + high + 1) // 2
        if source[low:middle] == target[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
