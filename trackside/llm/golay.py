"""Fuzzy hashing with the binary Golay code, so that similar fingerprints share a key.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. Decoding therefore acts as a hash that ignores most small changes. A word on the boundary
of its Hamming sphere also probes adjacent spheres, so single-bit differences are never missed.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3
SEGMENT_BITS = (22, 21, 21)

_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
# Maximum number of Hamming spheres spanned by a word and its single-bit neighbours.
_MAX_SPHERES = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _errors_by_syndrome() -> np.ndarray:
    error_positions = [
        bits for weight in range(4) for bits in combinations(range(_WORD_BITS), weight)
    ]
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return errors[np.argsort(_compute_syndromes(errors))]


_CHECKS = _compute_syndromes(np.arange(1 << _INDEX_BITS) << _CHECK_BITS)
_ERROR_PATTERNS = _errors_by_syndrome()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    syndromes = _CHECKS[words >> _CHECK_BITS] ^ words & (1 << _CHECK_BITS) - 1
    return (words ^ _ERROR_PATTERNS[syndromes]) >> _CHECK_BITS


def nearby_indices(segments: np.ndarray, bits: int) -> np.ndarray:
    """Return up to six codeword indices per segment, padded with -1.

    These are the segment's decoded index and any smaller indices reachable by flipping one bit. Two
    segments that differ in at most one bit always share the smaller of their decoded indices.
    """
    flip_masks = np.array([0, *[1 << bit for bit in range(bits)]])
    indices = decode(segments[:, None] ^ flip_masks)
    indices = np.sort(np.minimum(indices, indices[:, :1]))
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices)[:, -_MAX_SPHERES:]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return about 50 keys per 64-bit fingerprint, and the index of each key's fingerprint.

    Fingerprints within ``MAX_DISTANCE`` bits share a key. By the pigeonhole principle, either all
    three segments differ by at most one bit, or one is identical and another differs by at most one.
    The first case is covered by combining a codeword index from each segment, the second by
    combining one exact segment with a codeword index from another.
    """
    shifts = np.cumsum([0, *SEGMENT_BITS[:-1]])
    layout = zip(shifts, SEGMENT_BITS, strict=True)
    segments = [fingerprints >> shift & (1 << bits) - 1 for shift, bits in layout]
    indices = list(map(nearby_indices, segments, SEGMENT_BITS))
    families = [(np.zeros_like(fingerprints), indices)]
    families += [
        (segments[exact], [indices[fuzzy]])
        for exact, fuzzy in permutations(range(3), 2)
    ]

    all_keys, all_source_indices = [], []
    for family, (keys, parts) in enumerate(families):
        source_indices = np.arange(len(fingerprints))
        for part in parts:
            row, column = np.nonzero(part[source_indices] >= 0)
            source_indices = source_indices[row]
            keys = keys[row] << _INDEX_BITS | part[source_indices, column]
        all_keys.append(keys * len(families) + family)
        all_source_indices.append(source_indices)
    return np.concatenate(all_keys), np.concatenate(all_source_indices)
