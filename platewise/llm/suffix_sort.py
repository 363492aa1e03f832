"""Build suffix arrays by two-stage sorting (Itoh and Tanaka, SPIRE 1999) and compute their LCP arrays."""

from __future__ import annotations

import numpy as np

from platewise.llm.arrays import (
    lengths_to_offsets,
    uint64_windows,
    concat_ranges,
    run_start_mask,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes, sorted by at least their first `depth` bytes. The data is zero-padded.

    Only S-type suffixes (those smaller than their successor) are sorted directly. The order of the
    remaining L-type suffixes is induced from them.
    """
    if not len(data):
        return np.empty(0, np.int64)
    is_s_type = _smaller_than_successor(data)
    return _induced_sort(
        data, is_s_type, _sort_directly(data, np.flatnonzero(is_s_type), depth)
    )


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous entry, capped at `depth` bytes."""
    words = uint64_windows(data, after=depth)
    lcp = np.zeros(len(suffixes), np.int64)
    pending = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        difference = (
            words[suffixes[pending] + offset] ^ words[suffixes[pending - 1] + offset]
        )
        lcp[pending] += np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        pending = pending[difference == 0]
    min_lengths = len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(lcp, np.minimum(min_lengths, depth))


def _smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Return the S-type mask. A run of equal bytes is classified by the byte after it, and the last run is L-type."""
    run_starts = np.flatnonzero(run_start_mask(data))
    is_s_type_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(data)))


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes a few bytes per pass, refining only the groups that are still tied."""
    words = uint64_windows(data, ">", after=depth)
    tied = np.arange(len(suffixes))
    group = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        n_bits = min(56, (64 - int(group[-1]).bit_length()) // 8 * 8)
        keys = group << np.uint64(n_bits) | words[suffixes[tied] + offset] >> np.uint64(
            64 - n_bits
        )
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        is_group_start = run_start_mask(keys[order])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[is_tied]
        group = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
        offset = offset + n_bits // 8
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Scan the first-byte buckets in ascending order, inserting each suffix's L-type predecessor into its bucket."""
    bounds = lengths_to_offsets(np.bincount(data, minlength=256))
    n_s_type = np.bincount(data[sorted_s_type], minlength=256)
    s_type_starts = bounds[1:] - n_s_type
    next_free = bounds[:-1].copy()
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[concat_ranges(s_type_starts, n_s_type)] = sorted_s_type
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def induce_predecessors(suffixes: np.ndarray) -> None:
        l_type = suffixes[follows_l_type[suffixes]] - 1
        bucket_counts = np.bincount(data[l_type], minlength=256)
        suffix_array[concat_ranges(next_free, bucket_counts)] = l_type[
            np.argsort(data[l_type], kind="stable")
        ]
        next_free[:] += bucket_counts

    induce_predecessors(np.array([len(data)]))
    for byte in range(256):
        scan_start = bounds[byte]
        while scan_start < bounds[byte + 1]:
            scan_end = (
                next_free[byte]
                if next_free[byte] < s_type_starts[byte]
                else bounds[byte + 1]
            )
            induce_predecessors(suffix_array[scan_start:scan_end])
            scan_start = scan_end
    return suffix_array
