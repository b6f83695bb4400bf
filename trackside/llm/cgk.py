"""Locality-sensitive hashing for edit distance with Chakraborty-Goldenberg-Koucky (CGK) embeddings.

A random walk emits the symbol at its pointer, then advances or stays based on a random bit that
depends on the step and the symbol. Two walks misaligned by an edit soon resynchronize and then stay
aligned. This maps a small edit distance to a small Hamming distance, for which bit sampling is a
locality-sensitive hash.
"""

from __future__ import annotations

import warnings

import numpy as np

from trackside.llm.arrays import GOLDEN_RATIO_64, mix64

MAX_REPETITIONS = 1024
# Padding for windows that extend past either end of the text.
PAD_SYMBOL = GOLDEN_RATIO_64
# A signature samples 16 bits from each of four steps, one in each quarter of the walk.
_SAMPLES = 4
_TRIALS = 500


class CgkEmbeddings:
    """Independent CGK embeddings of ``size``-symbol windows, each with its own bit sampling."""

    def __init__(self, size: int, repetitions: int, seed: int) -> None:
        self.size, self.repetitions = size, repetitions
        rng = np.random.default_rng([seed, size])
        # A walk averages two steps per symbol, so output beyond that length is mostly padding.
        quarter_len = -(-2 * size // _SAMPLES)
        shape = (quarter_len * _SAMPLES, MAX_REPETITIONS)
        multipliers = rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1)
        masks = np.zeros(shape, np.uint64)
        bits = 64 // _SAMPLES
        for sample in range(_SAMPLES):
            steps = sample * quarter_len + rng.integers(
                quarter_len, size=MAX_REPETITIONS
            )
            masks[steps, np.arange(MAX_REPETITIONS)] = (
                (1 << bits) - 1
            ) << sample * bits
        self._coins = multipliers[:, :repetitions].copy()
        self._masks = masks[:, :repetitions].copy()

    def signatures(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a signature matrix with one row per window start and one column per repetition."""
        # Pad with 0, which never advances the pointer.
        padded = np.zeros((len(starts), self.size + 1), np.uint64)
        padded[:, :-1] = symbols[starts[:, None] + np.arange(self.size)]
        pointers = np.repeat(
            np.arange(len(starts))[:, None] * (self.size + 1), self.repetitions, 1
        )
        sampled = np.zeros(pointers.shape, np.uint64)
        for multipliers, masks in zip(self._coins, self._masks, strict=True):
            emitted = padded.take(pointers)
            sampled |= emitted & masks
            emitted *= multipliers
            pointers += emitted.view(np.int64) < 0
        return mix64(sampled + self._coins[0])


def estimate_repetitions(size: int, edits: int, recall: float, seed: int) -> int:
    """Estimate the minimum repetitions to reach ``recall`` on windows with ``edits`` random edits.

    Recall is measured by simulation because the theoretical bounds are far too loose. The target
    must be met in two cases. For mixed edits, only the window at the true start is tested. For
    deletions only, the shifts accumulate, so three windows are tested, with the shortened text at
    the start, middle and end. A real search can also match on other windows.
    """
    rng = np.random.default_rng([seed, size, edits])
    word_ids = iter(range(1, 1 << 62))
    originals, edited = [], []
    for _ in range(_TRIALS):
        words = [next(word_ids) for _ in range(size + edits)]
        originals += words[:size]
        for position in sorted(rng.choice(size, edits, replace=False), reverse=True):
            replacements = [next(word_ids)], [next(word_ids), words[position]], []
            words[position : position + 1] = replacements[rng.integers(3)]
        edited += words[:size]
    originals, edited = mix64(np.uint64(originals)), mix64(np.uint64(edited))

    keep_mask = rng.permuted(np.tile(np.arange(size) >= edits, (_TRIALS, 1)), axis=1)
    retained = originals[keep_mask.ravel()].reshape(_TRIALS, size - edits)
    deletion_windows = [
        np.pad(
            retained, [(0, 0), (left_pad, edits - left_pad)], constant_values=PAD_SYMBOL
        ).ravel()
        for left_pad in {0, edits // 2, edits}
    ]

    starts = np.arange(_TRIALS) * size
    repetitions = 16
    while repetitions <= MAX_REPETITIONS:
        embeddings = CgkEmbeddings(size, repetitions, seed)
        expected = embeddings.signatures(originals, starts)
        hits = [
            np.any(
                [
                    embeddings.signatures(window, starts) == expected
                    for window in windows
                ],
                axis=0,
            )
            for windows in ([edited], deletion_windows)
        ]
        mixed_recall, deletion_recall = np.logical_or.accumulate(hits, axis=2).mean(
            axis=1
        )
        worst_recall = np.minimum(mixed_recall, deletion_recall)
        if worst_recall[-1] >= recall:
            return int(np.argmax(worst_recall >= recall)) + 1
        repetitions *= 2
    if mixed_recall[-1] < recall:
        raise ValueError(
            f"A recall of {recall} is out of reach for {edits} edits in {size} words"
        )
    warnings.warn(
        f"Recall is only {worst_recall[-1]} for {edits} deletions in {size} words",
        stacklevel=2,
    )
    return MAX_REPETITIONS
