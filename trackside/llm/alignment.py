"""Sequence alignment of a pattern against text, using row-by-row dynamic programming.

Each cell packs its score into the high bits and the alignment's start position into the low bits,
so the best cell also gives the span and no traceback is needed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EDIT_COST = 1 << 32
_MATCH, _POINT = 1 << 30, 1 << 45
MAX_PATTERN_SYMBOLS = _POINT // _MATCH - 1


def find_closest_substring(
    pattern: np.ndarray, text: np.ndarray
) -> tuple[int, int, int]:
    """Return ``(edit_distance, start, end)`` for the substring closest to ``pattern``."""
    columns = np.arange(len(text) + 1)
    row = columns
    insertion_costs = columns * _EDIT_COST
    for symbol in pattern:
        next_row = row + _EDIT_COST
        np.minimum(
            next_row[1:], row[:-1] + (text != symbol) * _EDIT_COST, out=next_row[1:]
        )
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(np.argmin(row // _EDIT_COST))
    return *divmod(int(row[end]), _EDIT_COST), end


class Alignments(NamedTuple):
    """Scores, matched symbol counts and text spans of local alignments."""

    score: np.ndarray
    matched: np.ndarray
    start: np.ndarray
    end: np.ndarray


def banded_alignments(
    pattern: np.ndarray, text: np.ndarray, low: int, high: int
) -> Alignments:
    """Return the best local alignment ending on each diagonal from ``low`` to ``high``.

    Diagonal ``d`` aligns ``pattern[i]`` with ``text[i + d]``. Uses banded Smith-Waterman with a
    match score of 2 and a mismatch or gap penalty of 1.
    """
    positions = np.arange(low, high + len(pattern))
    segment = text.take(positions, mode="clip")
    in_bounds = (positions >= 0) & (positions < len(text))
    columns = np.arange(high - low + 1)
    row, best, end = (np.zeros_like(columns) for _ in range(3))
    gap_costs = columns * _POINT
    for i, symbol in enumerate(pattern):
        band = slice(i, i + len(columns))
        is_match = (segment[band] == symbol) & in_bounds[band]
        next_row = np.maximum(row, columns + i) + np.where(
            is_match, 2 * _POINT + _MATCH, -_POINT
        )
        improved = is_match & (next_row > best)
        best[improved], end[improved] = (
            next_row[improved],
            positions[band][improved] + 1,
        )
        np.maximum(next_row[:-1], row[1:] - _POINT, out=next_row[:-1])
        row = np.maximum.accumulate(next_row + gap_costs) - gap_costs
    return Alignments(best // _POINT, best % _POINT // _MATCH, best % _MATCH + low, end)
