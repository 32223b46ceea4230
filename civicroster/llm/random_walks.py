"""Locality-sensitive hashing (LSH) for edit distance using the CGK embedding.

Chakraborty, Goldenberg and Koucký (STOC 2016) embed a string with a random walk: each step emits
the current symbol, then advances or stays based on a random bit derived from the step and symbol.
Walks misaligned by an edit soon resynchronise, so a small edit distance gives a small Hamming
distance. A signature samples some coordinates of one embedding. Here the symbols are word hashes.
"""

from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np

from civicroster.llm.arrays import mix64

# Sentinel read past the end of a window. It always hashes to zero, so the walk stops advancing.
PADDING = np.uint64(0)

_MAX_SAMPLES = 3
_TRIALS = 300
_REPETITIONS_PER_TRY = 16
# Above this many repetitions it is cheaper to sample fewer coordinates and verify more candidates.
_REPETITION_BUDGET = 256


class SamplingPlan(NamedTuple):
    """LSH parameters: coordinates per signature, and which independent embeddings to sample."""

    samples: int
    repetitions: range

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Compute one signature per repetition for each row of word hashes.

        A walk takes two steps per word on average. Later steps mostly emit padding, so they are
        neither sampled nor computed.
        """
        n_steps = 2 * windows.shape[1]
        seeds = mix64(np.array(self.repetitions))
        step_multipliers = mix64(
            seeds + mix64(np.arange(n_steps))[:, None]
        ) | np.uint64(1)
        sample_multipliers = mix64(seeds + mix64(-1 - np.arange(self.samples))[:, None])
        sampled_steps = (sample_multipliers >> np.uint64(32)) % np.uint64(n_steps)

        symbols = np.pad(windows, ((0, 0), (0, 1)), constant_values=PADDING)
        positions = np.tile(np.arange(len(windows)) * symbols.shape[1], (len(seeds), 1))
        signatures = np.tile(seeds[:, None], len(windows))
        for step, step_multiplier in enumerate(step_multipliers):
            emitted = symbols.take(positions)
            for sample_multiplier, coordinates in zip(
                sample_multipliers, sampled_steps, strict=True
            ):
                active_reps = np.flatnonzero(coordinates == step)
                if len(active_reps):
                    signatures[active_reps] += emitted[active_reps] * (
                        sample_multiplier[active_reps, None] | np.uint64(1)
                    )
            emitted *= step_multiplier[:, None]
            positions += emitted.view(np.int64) < 0
        return signatures.T


@lru_cache(maxsize=4096)
def sampling_for(length: int, edits: int, recall: float) -> SamplingPlan:
    """Return a plan that achieves ``recall`` on passages of ``length`` words with ``edits`` edits.

    The embedding's theoretical bounds are far too loose for tuning, so edits are simulated.
    """
    if not edits:
        return SamplingPlan(_MAX_SAMPLES, range(1))
    rng = np.random.default_rng(length)
    originals = rng.integers(1, 1 << 64, (_TRIALS, length), np.uint64)
    pairs = np.stack(
        [originals, [_apply_random_edits(words, edits, rng) for words in originals]]
    )
    for n_samples in range(_MAX_SAMPLES, 0, -1):
        missed_pairs = pairs
        for n_reps in count(_REPETITIONS_PER_TRY, _REPETITIONS_PER_TRY):
            if n_reps > _REPETITION_BUDGET and n_samples > 1:
                break
            batch_plan = SamplingPlan(
                n_samples, range(n_reps - _REPETITIONS_PER_TRY, n_reps)
            )
            original_sigs, edited_sigs = np.split(
                batch_plan.signatures(missed_pairs.reshape(-1, length)), 2
            )
            missed_pairs = missed_pairs[:, (original_sigs != edited_sigs).all(axis=1)]
            if missed_pairs.shape[1] <= (1 - recall) * _TRIALS:
                return SamplingPlan(n_samples, range(n_reps))
    raise AssertionError("sampling one coordinate goes on until the recall is reached")


def _apply_random_edits(
    words: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, deletions and insertions, preserving the window length."""
    result = words.tolist()
    new_words = rng.integers(1, 1 << 64, 2 * edits, np.uint64).tolist()
    positions = np.sort(rng.choice(len(words), edits, replace=False))[::-1]
    for position, edit_type in zip(positions, rng.integers(3, size=edits), strict=True):
        n_removed, n_added = ((1, 1), (1, 0), (0, 1))[edit_type]
        result[position : position + n_removed] = [new_words.pop()] * n_added
    return np.array((result + new_words)[: len(words)], np.uint64)


def min_edit_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm (JACM 1999).
    """
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance
