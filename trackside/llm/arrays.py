"""NumPy helpers for hashes, runs and ranges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(
    symbols: np.ndarray, width: int, base: np.uint64 = GOLDEN_RATIO_64
) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols by repeatedly doubling the window size."""
    if len(symbols) < width:
        return symbols[:0]
    hashes, cur_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-cur_width] * np.uint64(pow(int(base), cur_width, 1 << 64))
            + hashes[cur_width:]
        )
        cur_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * base + symbols[cur_width:]
            cur_width += 1
    return mix64(hashes)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    cur_width = 1
    while cur_width < width:
        step = min(cur_width, width - cur_width)
        minima = np.minimum(minima[:-step], minima[step:])
        cur_width += step
    return (minima & index_mask).view(np.int64)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_bounds(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the runs marked by ``is_start``."""
    bounds = np.append(np.flatnonzero(is_start), len(is_start))
    return bounds[:-1], bounds[1:]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    run_starts, run_ends = run_bounds(is_start)
    return starts[run_starts], ends[run_ends - 1]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive bounds. Empty segments sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def chunk_ranges(bounds: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges that split the items between ``bounds`` into chunks up to ``max_size``.

    An item larger than ``max_size`` gets its own chunk.
    """
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 64-bit hashes, several times faster than a generic argsort.

    Indices are packed into the low bits so that a plain sort can be used. The few hashes that
    differ only in those bits are fixed by a second sort, which is cheap on nearly sorted input.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    presorted = hashes[order]
    return (
        order
        if (presorted[1:] >= presorted[:-1]).all()
        else order[np.argsort(presorted, kind="stable")]
    )


class HashGroups:
    """Array indices grouped by hash value. Groups follow the order of ``keys``."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = argsort_hashes(hashes)
        self._starts, ends = run_bounds(change_mask(hashes[self._order]))
        self.sizes = ends - self._starts
        self.firsts = self._order[self._starts]
        self.keys = hashes[self.firsts]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the integer ``values`` within each group."""
        return segment_sums(values[self._order], np.append(self._starts, len(values)))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast per-group ``values`` back to the original array positions."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(values, self.sizes)
        return result


class InvertedIndex:
    """An inverted index from hashes to positions, with a bitmap filter that rejects most misses."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = argsort_hashes(hashes)
        self._keys = hashes[self._order]
        bits = min(len(hashes).bit_length() + 6, 24)
        self._shift = np.uint64(64 - bits)
        self._seen = np.zeros(1 << bits, bool)
        self._seen[hashes >> self._shift] = True

    def may_hold(self, probes: np.ndarray) -> np.ndarray:
        """Test each probe for membership. False positives are possible; false negatives are not."""
        return self._seen[(probes >> self._shift).view(np.int64)]

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of each matching pair in ``probes`` and in the indexed array."""
        candidates = np.flatnonzero(self.may_hold(probes))
        starts = np.searchsorted(self._keys, probes[candidates])
        counts = np.searchsorted(self._keys, probes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]
