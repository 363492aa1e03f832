"""Word n-gram shingling, MinHash LSH banding and exact Jaccard similarity."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from platewise.llm.arrays import (
    lengths_to_offsets,
    random_odd_multipliers,
    concat_ranges,
    run_start_mask,
    mix64,
)
from platewise.llm.words import hash_words

_COLUMNS_PER_BATCH = 4096


class Banding(NamedTuple):
    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding within `max_hashes` that achieves `recall` at the similarity threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for n_rows in range(max_hashes, 0, -1):
            if cls(max_hashes // n_rows, n_rows).recall_at(threshold) >= recall:
                n_bands = (
                    1
                    if threshold == 1
                    else math.log1p(-recall) / math.log1p(-(threshold**n_rows))
                )
                return cls(math.ceil(n_bands), n_rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}."
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated 64-bit n-gram hashes and per-text offsets. A text shorter than `n_words` is one n-gram."""
    word_hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + n_words * np.arange(len(lengths))
    padded = np.zeros(len(word_hashes) + n_words * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes
    sums = sum(
        padded[i : i - n_words] * multiplier
        for i, multiplier in enumerate(random_odd_multipliers(2, n_words))
    )
    counts = np.maximum(lengths - n_words + 1, 1)
    return mix64(sums[concat_ranges(starts, counts)]), lengths_to_offsets(counts)


def build_ngram_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct n-gram hashes as sorted signed integers."""
    ngrams, offsets = hash_shingles(texts, n_words)
    return list(map(np.unique, np.split(ngrams.view(np.int64), offsets[1:-1])))


def compute_band_hashes(
    ngrams: np.ndarray, offsets: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one hash per text and band, combining the band index and its MinHash values."""
    high_bits = (ngrams >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty(len(ngrams), np.uint32)
    multipliers = random_odd_multipliers(3, banding.n_bands * banding.n_rows)
    signatures = np.empty((len(multipliers), len(offsets) - 1), np.uint64)
    for row, multiplier in enumerate(multipliers.astype(np.uint32)):
        signatures[row] = np.minimum.reduceat(
            np.multiply(high_bits, multiplier, out=permuted), offsets[:-1]
        )
    return (
        mix64(signatures + multipliers[:, None])
        .reshape(*banding, -1)
        .sum(axis=1)
        .T.view(np.int64)
    )


def compute_jaccard_similarities(
    ngrams: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the n-gram sets for each pair of texts.

    N-grams shared by multiple texts form the columns of an incidence matrix. Multiplying it by
    its transpose gives all pairwise intersection sizes.
    """
    n_texts = len(offsets) - 1
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_idx = np.repeat(np.arange(n_texts), np.diff(offsets))[order]
    is_first = run_start_mask(ngrams) | run_start_mask(text_idx)
    is_run_start = run_start_mask(ngrams[is_first])
    text_idx = text_idx[is_first]
    set_sizes = np.bincount(text_idx, minlength=n_texts)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    columns = np.cumsum(is_run_start[is_shared]) - 1
    text_idx = text_idx[is_shared]
    intersection_sizes = np.zeros(len(left), np.int64)
    for batch_start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        low, high = np.searchsorted(
            columns, [batch_start, batch_start + _COLUMNS_PER_BATCH]
        )
        incidence = np.zeros((n_texts, columns[high - 1] - batch_start + 1), np.float32)
        incidence[text_idx[low:high], columns[low:high] - batch_start] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right].astype(np.int64)
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )
