"""Bin packing on a histogram of sizes, so that the cost depends on the capacity and not on the number of items.

Uses the reduction from Martello and Toth, "Lower bounds and reduction procedures for the bin packing
problem" (1990). A *feasible set* is a set of items that fits in one bin. It *dominates* another if the
other's items can be grouped to fit into its items. If a set dominates all feasible sets containing some
item, an optimal packing uses it, so it is fixed in the solution.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of `n_bins` identically packed bins, each with `items[size]` items of each size."""

    items: dict[int, int]
    n_bins: int


def plan_bins(histogram: dict[int, int], capacity: int) -> list[BinPattern]:
    """Apply the dominance reduction, then pack the rest with best-fit decreasing. Produces a few patterns per size."""
    fixed_patterns, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: dict[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return the patterns of up to three items that preserve optimality, and the histogram of remaining items."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns: list[BinPattern] = []
    while True:
        n_before = len(fixed_patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (
                dominant_set := _dominating_filling(counts, size, capacity)
            ):
                # Removing items only eliminates alternatives, so the set stays dominant while its items are available.
                items = Counter(dominant_set)
                fixed_patterns.append(
                    BinPattern(
                        dict(items),
                        int(min(counts[item] // n for item, n in items.items())),
                    )
                )
                np.subtract.at(counts, dominant_set, fixed_patterns[-1].n_bins)
        if len(fixed_patterns) == n_before:
            return fixed_patterns, {
                size: int(counts[size]) for size in np.flatnonzero(counts).tolist()
            }


def best_fit_decreasing(histogram: dict[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin that fits it. Identical bins are filled in one step."""
    patterns_by_free_space: list[list[BinPattern]] = [[] for _ in range(capacity)]
    for size, n_remaining in sorted(histogram.items(), reverse=True):
        free_space = size
        while n_remaining:
            while free_space < capacity and not patterns_by_free_space[free_space]:
                free_space += 1
            items, n_bins = (
                patterns_by_free_space[free_space].pop()
                if free_space < capacity
                else BinPattern({}, n_remaining)
            )
            n_per_bin = min(free_space // size, n_remaining)
            n_filled = min(n_bins, n_remaining // n_per_bin)
            patterns_by_free_space[free_space - n_per_bin * size].append(
                BinPattern({**items, size: n_per_bin}, n_filled)
            )
            if items and n_filled < n_bins:
                patterns_by_free_space[free_space].append(
                    BinPattern(items, n_bins - n_filled)
                )
            n_remaining -= n_per_bin * n_filled
    return [pattern for patterns in patterns_by_free_space for pattern in patterns]


def _dominating_filling(
    counts: np.ndarray, size: int, capacity: int
) -> list[int] | None:
    free_space = capacity - size
    sizes = np.arange(free_space + 1)
    candidates = np.repeat(
        sizes, np.minimum(counts[: free_space + 1] - (sizes == size), 3)
    )
    if not len(candidates):
        return [size]
    largest = int(candidates[-1])
    max_extra_items = np.searchsorted(np.cumsum(candidates[:3]), free_space, "right")
    if largest == free_space or max_extra_items == 1:
        return [size, largest]
    if max_extra_items > 2:
        return None
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    if (larger + smaller).max() <= largest:
        return [size, largest]
    if largest + smaller.max() <= free_space:
        return [size, largest, int(smaller.max())]
    return None
