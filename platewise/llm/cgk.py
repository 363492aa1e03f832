"""Match passages within a small edit distance using a Hamming-space embedding and bit sampling.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký (STOC 2016): at each step, a random walk emits
the current word, and a random bit that depends only on the step and that word decides whether it advances.
After an insertion or deletion, the walks of two strings drift until they realign, and then stay aligned.
Strings a few edits apart therefore agree in many coordinates, and often in a few sampled ones.

Strings are zero-padded rows of word hashes. A passage's *context* extends beyond it by the same margin
on both sides, and each slice of the context with the passage's length is a *window*.
"""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from platewise.llm.arrays import random_odd_multipliers

# The embedding's distortion grows with the number of edits, so longer strings would hardly ever collide.
PASSAGE_WORDS = 64

_SAMPLED_COORDINATES = 2
_REPETITIONS_PER_BATCH = 8
_WALKS_PER_BATCH = 16_384
_TRIALS = 200
_ENDLESS = 100_000
# (words deleted, words inserted) for a deletion, an insertion and a substitution.
_EDITS = (1, 0), (0, 1), (1, 1)


def max_edit_distance(n_words: np.ndarray | int, edit_share: float) -> np.ndarray:
    return np.floor(edit_share * np.asarray(n_words) + 1e-9).astype(np.int64)


def bucket_keys(
    strings: np.ndarray, lengths: np.ndarray, repetitions: range
) -> np.ndarray:
    """Return one LSH key per string and repetition, hashed from a few sampled coordinates of that repetition's walk."""
    multipliers = np.stack(
        [
            random_odd_multipliers(seed, 2 * (_SAMPLED_COORDINATES + PASSAGE_WORDS))
            for seed in repetitions
        ],
        1,
    )
    sample_draws, weights, step_multipliers = np.split(
        multipliers[:, None], [_SAMPLED_COORDINATES, 2 * _SAMPLED_COORDINATES]
    )
    # A walk takes two steps per word on average, and stays on the padding once past the last word.
    padded = np.pad(strings, ((0, 0), (0, 1)))
    positions = np.empty(
        (2 * strings.shape[1], len(strings), len(repetitions)), np.int64
    )
    positions[0] = np.arange(len(strings))[:, None] * padded.shape[1]
    for step in range(1, len(positions)):
        positions[step] = positions[step - 1] + (
            (padded.take(positions[step - 1]) * step_multipliers[step]).view(np.int64)
            < 0
        )
    sampled_steps = (
        (sample_draws >> np.uint64(32)).astype(np.int64) * 2 * lengths[:, None]
    ) >> 32
    return (
        padded.take(np.take_along_axis(positions, sampled_steps, axis=0)) * weights
    ).sum(axis=0)


def repetitions_until_collision(
    passages: np.ndarray,
    lengths: np.ndarray,
    contexts: np.ndarray,
    max_repetitions: int,
) -> np.ndarray:
    """Count the repetitions run until each passage collides with a window of its context; 0 if not within `max_repetitions`.

    A pair only needs to collide once, so later repetitions skip it. Most pairs collide in the middle window.
    """
    windows = sliding_window_view(contexts, passages.shape[1], axis=1)
    n_needed = np.zeros(len(passages), np.int64)

    def record_collisions(candidate_windows: np.ndarray, repetitions: range) -> None:
        pending = np.flatnonzero(n_needed == 0)
        batch_size = _WALKS_PER_BATCH // (
            (candidate_windows.shape[1] + 1) * len(repetitions)
        )
        for start in range(0, len(pending), batch_size):
            rows = pending[start : start + batch_size]
            strings = np.concatenate(
                [passages[rows, None], candidate_windows[rows]], axis=1
            )
            strings *= np.arange(passages.shape[1]) < lengths[rows, None, None]
            keys = bucket_keys(
                np.concatenate(strings),
                np.repeat(lengths[rows], strings.shape[1]),
                repetitions,
            )
            keys = keys.reshape(*strings.shape[:2], -1)
            n_needed[rows[(keys[:, 1:] == keys[:, :1]).any(axis=(1, 2))]] = (
                repetitions.stop
            )

    record_collisions(windows[:, windows.shape[1] // 2, None], range(1))
    n_completed = 0
    while n_completed < max_repetitions and not n_needed.all():
        repetitions = range(
            n_completed,
            min(
                n_completed + min(n_completed + 1, _REPETITIONS_PER_BATCH),
                max_repetitions,
            ),
        )
        record_collisions(windows, repetitions)
        n_completed = repetitions.stop
    return n_needed


@cache
def repetitions_for(edit_share: float, recall: float) -> int:
    """Estimate the repetitions needed to reach `recall` by simulating edited copies of maximum-length passages.

    Each copy has the maximum number of edits, all of one type so that their shifts add up, placed randomly,
    evenly or contiguously. The worst case is doubled to cover the error of the small sample.
    """
    rng = np.random.default_rng(0)
    max_edits = int(max_edit_distance(PASSAGE_WORDS, edit_share))
    worst_case = 1
    scattered = np.sort(
        rng.random((_TRIALS, PASSAGE_WORDS)).argsort(axis=1)[:, :max_edits], axis=1
    )
    evenly_spaced = np.tile(
        np.linspace(0, PASSAGE_WORDS, max_edits + 2, dtype=np.int64)[1:-1], (_TRIALS, 1)
    )
    contiguous = rng.integers(0, PASSAGE_WORDS - max_edits, (_TRIALS, 1)) + np.arange(
        max_edits
    )
    for (n_deleted, n_inserted), edit_positions in product(
        _EDITS, (scattered, evenly_spaced, contiguous)
    ):
        texts = rng.integers(
            1, 2**64, (_TRIALS, PASSAGE_WORDS + 3 * max_edits), np.uint64
        )
        passages = texts[:, max_edits : max_edits + PASSAGE_WORDS]
        columns = np.arange(texts.shape[1])
        for position in max_edits + edit_positions.T[::-1, :, None]:
            source_indices = (
                columns + (n_deleted - n_inserted) * (columns >= position)
            ).clip(0, columns[-1])
            new_word = rng.integers(1, 2**64, position.shape, np.uint64)
            texts = np.where(
                (columns == position) & bool(n_inserted),
                new_word,
                np.take_along_axis(texts, source_indices, axis=1),
            )
        contexts = texts[:, : PASSAGE_WORDS + 2 * max_edits]
        n_needed = repetitions_until_collision(
            passages, np.full(_TRIALS, PASSAGE_WORDS), contexts, _ENDLESS
        )
        worst_case = max(
            worst_case, int(np.quantile(n_needed, recall, method="higher"))
        )
    return 2 * worst_case


def infix_distances(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum Levenshtein distance between the pattern and any substring of the text."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(texts), len(columns)), np.int32)
    distances = np.zeros(len(texts), np.int32)
    lengths = np.count_nonzero(patterns, axis=1)
    for row, words in enumerate(patterns.T, 1):
        costs[:, 1:] = np.minimum(
            costs[:, 1:] + 1, costs[:, :-1] + (texts != words[:, None])
        )
        costs[:, 0] = row
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        distances[lengths == row] = costs[lengths == row].min(axis=1)
    return distances
