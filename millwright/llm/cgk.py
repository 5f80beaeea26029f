"""Approximate matching of word sequences by edit distance: CGK embedding, LSH keys and exact verification.

The embedding is the random walk of Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and
Computing Edit Distance in the Low Distance Regime" (STOC 2016). Each step emits the symbol under a cursor, and a
random bit derived from the step and that symbol decides whether the cursor advances. Walks over similar sequences
resynchronize after an edit, so a small edit distance becomes a small Hamming distance. Sampling a few
coordinates of the embedding then gives a locality-sensitive hash (LSH).
"""

import math
from functools import cache

import numpy as np

from millwright.llm.words import GOLDEN_RATIO_64

SAMPLED_COORDINATES = 3
TRIALS = 500
MAX_REPETITIONS = 4096


def compute_lsh_keys(
    symbols: np.ndarray, starts: np.ndarray, width: int, repetitions: int
) -> np.ndarray:
    """Return one LSH key per repetition (row) for each window (column) of ``width`` symbols at ``starts``."""
    multipliers, sampled_by_step = _build_random_walks(width, repetitions)
    # Pad the windows so that a walk emits zeros once it runs past the end.
    windows = np.zeros((len(starts), len(multipliers) + 1), np.uint32)
    windows[:, :width] = symbols[starts[:, None] + np.arange(width)]
    cursors = np.tile(np.arange(len(starts)) * windows.shape[1], (repetitions, 1))
    keys = np.tile(
        np.arange(repetitions, dtype=np.uint64)[:, None] + (width << 32), len(starts)
    )
    for multiplier, sampled in zip(multipliers, sampled_by_step, strict=True):
        emitted = windows.take(cursors)
        keys[sampled] = keys[sampled] * GOLDEN_RATIO_64 + emitted[sampled]
        cursors += (emitted * multiplier[:, None]) >> 31
    return keys


@cache
def repetitions_for(width: int, edits: int, recall: float) -> int:
    """Estimate the LSH repetitions needed to reach ``recall`` for windows with ``edits`` random edits.

    The theoretical bounds on the embedding are far too loose to use, so this simulates it on random sequences.
    """
    rng = np.random.default_rng([width, edits])
    originals = rng.integers(1, 1 << 32, (TRIALS, 2 * width), np.uint32)
    edited = np.array(
        [
            _apply_random_edits(rng, row.tolist(), width, edits)[:width]
            for row in originals
        ],
        np.uint32,
    )
    starts, repetitions = np.arange(TRIALS) * width, 1
    while repetitions <= MAX_REPETITIONS:
        keys, edited_keys = (
            compute_lsh_keys(rows.ravel(), starts, width, repetitions)
            for rows in (originals[:, :width], edited)
        )
        if (keys == edited_keys).any(axis=0).mean() >= recall:
            return repetitions
        repetitions = math.ceil(1.4 * repetitions)
    raise ValueError(
        f"a recall of {recall} is out of reach with {edits} edits in {width} words"
    )


def find_closest_passage(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance between ``pattern`` and any passage of ``text``, and that passage's end offset.

    Uses the bit-vector algorithm of Myers (JACM 1999). ``vp`` and ``vn`` hold the positive and negative vertical
    deltas of one column, ``hp`` and ``hn`` the horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp = full_mask
    vn = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = ((match_mask & vp) + vp) ^ vp | match_mask | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


@cache
def _build_random_walks(
    width: int, repetitions: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return, for each step, every repetition's odd hash multiplier and the repetitions that sample the step.

    A walk averages two steps per symbol. It samples one step from each equal-sized stratum of a random span.
    """
    n_steps = 2 * width
    rng = np.random.default_rng([width, repetitions])
    multipliers = rng.integers(0, 1 << 32, (n_steps, repetitions), np.uint32) | 1
    usable_steps = n_steps - math.sqrt(n_steps)
    span = rng.uniform(
        min(4 * SAMPLED_COORDINATES, usable_steps), usable_steps, repetitions
    )
    span_start = rng.uniform(0, usable_steps - span)
    strata_offsets = np.arange(SAMPLED_COORDINATES)[:, None] + rng.random(
        (SAMPLED_COORDINATES, repetitions)
    )
    sampled_steps = (span_start + strata_offsets * span / SAMPLED_COORDINATES).astype(
        int
    )
    return multipliers, [
        np.flatnonzero((sampled_steps == step).any(axis=0)) for step in range(n_steps)
    ]


def _apply_random_edits(
    rng: np.random.Generator, symbols: list[int], width: int, edits: int
) -> list[int]:
    """Apply random substitutions, insertions or deletions to the first ``width`` symbols, in place."""
    for position in sorted(rng.choice(width, edits, replace=False), reverse=True):
        new_symbol = int(rng.integers(1, 1 << 32))
        symbols[position : position + 1] = (
            [new_symbol],
            [new_symbol, symbols[position]],
            [],
        )[rng.integers(3)]
    return symbols
