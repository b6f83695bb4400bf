"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and matching between shards."""

from __future__ import annotations

import numpy as np

from trackside.llm.arrays import change_mask, run_bounds
from trackside.llm.blocks import TextBlock, uint64_windows

_LANE_BYTES = 128
_PROBES_AT_ONCE = 4096


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses Larsson-Sadakane prefix doubling. Suffixes with equal prefixes form a group, ranked by its
    first position in the array. Each pass sorts groups of two or more by the rank of the suffix
    after that prefix, which doubles the sorted depth. Fully sorted positions are skipped.
    """
    size = len(data)
    order, slots = np.arange(size), np.arange(size)
    index_bits = (size + 1).bit_length()
    # The first pass sorts by a short prefix. On ties, suffixes that end within it come first.
    prefix_len = min((61 - index_bits) // 8, 7)
    prefixes = uint64_windows(data, ">")[:size] >> np.uint64(64 - 8 * prefix_len)
    keys = prefixes.astype(np.int64) << 3 | np.minimum(size - order, prefix_len)
    suffixes = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    while True:
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        order[slots] = suffixes
        if prefix_len >= depth:
            return order
        is_group_start = change_mask(keys)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        ranks[suffixes] = group_ranks
        tied_idx = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if not len(tied_idx):
            return order
        slots = slots[tied_idx]
        suffixes = suffixes[tied_idx]
        keys = group_ranks[tied_idx] << index_bits | ranks.take(
            suffixes + prefix_len, mode="clip"
        )
        prefix_len *= 2


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, avoiding an argsort when a key and a ``bits``-bit value pack into 64 bits."""
    if int(keys.max(initial=0)).bit_length() + bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], values[order]
    packed = (keys << bits | values).view(np.uint64)
    packed.sort()
    return packed >> np.uint64(bits), packed.view(np.int64) & ((1 << bits) - 1)


def build_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``depth``.

    Uses Kasai's algorithm: the LCP drops by at most one from one text position to the next, so each
    comparison resumes where the last one stopped. For vectorization, the text is split into lanes
    that advance in lockstep and compare eight bytes at a time.
    """
    size = len(data)
    ranks = np.full(size + 2, -1, np.int32)
    predecessor = np.full(size, size)
    ranks[order], predecessor[order[1:]] = np.arange(size), order[:-1]
    # Suffixes tied at the sort depth may swap order one byte later, so those restart from zero.
    can_resume = ranks[predecessor + 1] < ranks[1 : size + 1]
    max_lcp = np.minimum(size - np.maximum(np.arange(size), predecessor), depth)
    u64_windows = uint64_windows(data)
    lcp = np.zeros(size, np.int32)
    position = np.arange(0, size, _LANE_BYTES)
    lane_end = np.minimum(position + _LANE_BYTES, size)
    match_len = np.zeros_like(position)
    while len(position):
        diff_bits = (
            u64_windows[position + match_len]
            ^ u64_windows[predecessor[position] + match_len]
        )
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        limit = max_lcp[position]
        match_len = np.minimum(match_len + equal_bytes, limit)
        lcp[position] = match_len
        match_ended = (equal_bytes < 8) | (match_len == limit)
        match_len = np.maximum(match_len - match_ended, 0) * (
            can_resume[position] | ~match_ended
        )
        position += match_ended
        if not (is_active := position < lane_end).all():
            position = position[is_active]
            lane_end = lane_end[is_active]
            match_len = match_len[is_active]
    return lcp[order]


class SuffixArrayShard:
    """A suffix array over a set of passages that tracks which windows are known duplicates.

    A *window* is ``width`` bytes within one passage. Suffixes with a common prefix of that length
    are adjacent in the array, and the windows among them form an equivalence class. ``examples``
    holds the start offset of one representative window per class, in suffix order.
    """

    def __init__(self, passages: TextBlock, width: int) -> None:
        self._passages = passages
        data, bounds = passages.data, passages.bounds
        order = build_suffix_array(data, width)
        prefix_ids = np.cumsum(build_lcp_array(data, order, width) < width)
        is_window = (
            np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data)) >= width
        )[order]
        self._starts = order[is_window]
        class_starts, class_ends = run_bounds(change_mask(prefix_ids[is_window]))
        self._class_sizes, self.examples = (
            class_ends - class_starts,
            self._starts[class_starts],
        )
        self._repeats = self._class_sizes > 1
        padded = np.concatenate([data, np.zeros(width, np.uint8)])
        self._windows = np.ndarray(len(data), f"S{width}", padded, strides=(1,))

    def merge(self, other: SuffixArrayShard) -> None:
        """Mark the classes common to both shards as duplicates in each, using binary search.

        Evenly spaced pivots split both arrays into matching ranges, which are searched in turn.
        """
        if not len(self.examples) or not len(other.examples):
            return
        pivots = self._windows[self.examples[_PROBES_AT_ONCE::_PROBES_AT_ONCE]]
        for offset in range(0, len(other.examples), _PROBES_AT_ONCE):
            probes = other._windows[other.examples[offset : offset + _PROBES_AT_ONCE]]
            range_ids = np.searchsorted(pivots, probes, "right")
            for low, high in zip(*run_bounds(change_mask(range_ids)), strict=True):
                base = range_ids[low] * _PROBES_AT_ONCE
                candidates = self._windows[self.examples[base : base + _PROBES_AT_ONCE]]
                positions = np.minimum(
                    np.searchsorted(candidates, probes[low:high]), len(candidates) - 1
                )
                matches = np.flatnonzero(candidates[positions] == probes[low:high])
                self._repeats[base + positions[matches]] = other._repeats[
                    offset + low + matches
                ] = True

    def repeated_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return runs of consecutive duplicate windows as (passage index, offset in it, count)."""
        starts = np.sort(self._starts[np.repeat(self._repeats, self._class_sizes)])
        bounds = self._passages.bounds
        passage_idx = np.repeat(
            np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds))
        )
        low, high = run_bounds(
            change_mask(starts - np.arange(len(starts)), passage_idx)
        )
        return passage_idx[low], starts[low] - bounds[passage_idx[low]], high - low
