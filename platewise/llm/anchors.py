"""Content-defined anchors (minimizers) for matching duplicate substrings without enumerating them all.

A *window* is a string of `width` bytes. Its *anchor* is the minimum hash of its byte n-grams, so identical
windows share an anchor, as do most adjacent ones (Roberts et al., "Reducing storage requirements for
biological sequence comparison", 2004). A *run* is a sequence of consecutive windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from platewise.llm.arrays import (
    uint64_windows,
    random_odd_multipliers,
    concat_ranges,
    run_start_mask,
    mix64,
)

SCAN_BYTES = 1 << 17

_ANCHOR_BYTES = 32
_MAX_WINDOWS = 256
_HASH_MULTIPLIER = random_odd_multipliers(4, 1)[0]


class AnchorRuns(NamedTuple):
    texts: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray


def anchor_bytes(width: int) -> int:
    return max(8, min(_ANCHOR_BYTES, width // 2))


def find_anchor_runs(
    data: np.ndarray, text_offsets: np.ndarray, width: int
) -> Iterator[AnchorRuns]:
    """Yield runs that cover every window of every text once. A duplicated window's anchor appears in at least two runs.

    In periodic text the anchor stays the same even after its n-gram leaves the window. A run ends the first
    time that happens, and the remainder is split into runs of at most `_MAX_WINDOWS` windows.
    """
    for offset in range(0, len(data) - width + 1, SCAN_BYTES):
        hashes = _string_hashes(
            data[offset : offset + SCAN_BYTES + width - 1], anchor_bytes(width)
        )
        anchors = _sliding_minimum(hashes, width - anchor_bytes(width) + 1)
        is_run_start = run_start_mask(anchors)
        is_run_start[
            text_offsets[
                (text_offsets >= offset) & (text_offsets < offset + len(anchors))
            ]
            - offset
        ] = True
        repeat_starts = (
            np.flatnonzero(
                (anchors[:-1] == hashes[: len(anchors) - 1]) & ~is_run_start[1:]
            )
            + 1
        )
        is_run_start[
            repeat_starts[
                run_start_mask(
                    np.searchsorted(np.flatnonzero(is_run_start), repeat_starts)
                )
            ]
        ] = True
        starts = np.flatnonzero(is_run_start) + offset
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], offset + len(anchors)),
            text_offsets[text_indices + 1] - width + 1,
        )

        n_chunks = np.maximum(ends - starts + _MAX_WINDOWS - 1, 0) // _MAX_WINDOWS
        starts = np.repeat(starts, n_chunks) + _MAX_WINDOWS * concat_ranges(0, n_chunks)
        text_indices = np.repeat(text_indices, n_chunks)
        n_windows = np.minimum(np.repeat(ends, n_chunks) - starts, _MAX_WINDOWS)
        yield AnchorRuns(
            text_indices,
            starts - text_offsets[text_indices],
            n_windows,
            anchors[starts - offset].view(np.int64),
        )


def window_min_hashes(
    data: np.ndarray, starts: np.ndarray, width: int, ngram_bytes: int
) -> np.ndarray:
    """Return the minimum hash over all substrings of length `ngram_bytes` in the window at each start."""
    hashes = _string_hashes(data, ngram_bytes)[
        starts[:, None] + np.arange(width - ngram_bytes + 1)
    ]
    return hashes.min(axis=1).view(np.int64)


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes."""
    words = mix64(uint64_windows(data).copy())
    count = len(data) - length + 1
    hashes = words[length - 8 :][:count].copy()
    for offset in range(0, length - 8, 8):
        hashes *= _HASH_MULTIPLIER
        hashes += words[offset : offset + count]
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
