"""Banded alignment of two integer sequences using Ukkonen's furthest-reaching diagonals."""

import numpy as np


def max_allowed_edits(
    max_length: int | np.ndarray, threshold: float
) -> int | np.ndarray:
    """Return the maximum number of edits for which ``1 - edits / max_length`` is at least ``threshold``."""
    return np.floor(max_length * (1 - threshold) + 1e-9).astype(np.int64)


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether the edit similarity of two sequences is at least ``threshold``."""
    return (
        banded_edit_distance(
            left, right, int(max_allowed_edits(max(len(left), len(right)), threshold))
        )
        is not None
    )


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> int | None:
    """Return the edit distance, or ``None`` if it exceeds ``max_edits``. Memory is linear in ``max_edits``.

    At each step, the band contains only the diagonals that are reachable with the edits used so far and
    from which the target diagonal is still reachable with the remaining edits.
    """
    target_diagonal = len(right) - len(left)
    origin = max_edits + 1
    if abs(target_diagonal) > max_edits:
        return None
    if not len(left) or not len(right):
        return abs(target_diagonal)
    diagonals = np.arange(-origin, origin + 1)
    last_rows = np.minimum(len(left), len(right) - diagonals)
    furthest_rows = np.full(len(diagonals), -2)
    furthest_rows[origin] = -1
    for edits in range(max_edits + 1):
        low = origin + max(-edits, target_diagonal - (max_edits - edits), -len(left))
        high = (
            origin + min(edits, target_diagonal + (max_edits - edits), len(right)) + 1
        )
        rows = np.maximum(
            np.maximum(furthest_rows[low:high], furthest_rows[low + 1 : high + 1]) + 1,
            furthest_rows[low - 1 : high - 1],
        )
        rows = np.minimum(rows, last_rows[low:high])
        columns = rows + diagonals[low:high]
        is_match = left.take(rows, mode="clip") == right.take(columns, mode="clip")
        for index in np.flatnonzero(is_match & (rows < last_rows[low:high])):
            rows[index] += _common_prefix_length(
                left[rows[index] :], right[columns[index] :]
            )
        furthest_rows[low:high] = rows
        if furthest_rows[origin + target_diagonal] == len(left):
            return edits
    return None


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length, start = min(len(left), len(right)), 0
    while start < min_length:
        stop = min(4 * start + 256, min_length)
        is_mismatch = left[start:stop] != right[start:stop]
        if is_mismatch[first_mismatch := is_mismatch.argmax()]:
            return start + first_mismatch
        start = stop
    return min_length
