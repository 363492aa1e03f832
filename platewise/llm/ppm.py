"""Static byte-level prediction by partial matching (PPM): escape method C with full exclusion (Moffat, 1990).

An n-gram is a byte and its preceding bytes, packed into an integer after a leading 0x01 length marker.
`ngram >> 8` is therefore its context, i.e. its parent node in the context tree, and 1 is the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from platewise.llm.arrays import uint64_windows, concat_ranges

MAX_ORDER = 6

_PIECE_BYTES = 1 << 19
_ROOT = 1
_LENGTH_MARKERS = 1 << 8 * np.arange(MAX_ORDER + 2)


def iter_longest_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk of `data`, the n-gram ending at each byte and the text offsets relative to the chunk.

    Each n-gram has up to `order` bytes of context and never crosses a text boundary.
    """
    windows = uint64_windows(data, ">", before=7)
    full_marker = int(_LENGTH_MARKERS[order + 1])
    n_short = np.minimum(np.diff(offsets), order)
    short_positions = concat_ranges(offsets[:-1], n_short)
    short_markers = _LENGTH_MARKERS[concat_ranges(1, n_short)]
    for start in range(0, len(data), _PIECE_BYTES):
        end = min(start + _PIECE_BYTES, len(data))
        ngrams = (windows[start:end] & np.uint64(full_marker - 1)).view(
            np.int64
        ) | full_marker
        in_chunk = (short_positions >= start) & (short_positions < end)
        idx = short_positions[in_chunk] - start
        markers = short_markers[in_chunk]
        ngrams[idx] = ngrams[idx] & (markers - 1) | markers
        yield ngrams, offsets.clip(start, end) - start


class ContextTree:
    """Static PPM model for one language, built from the counts of its longest n-grams.

    In a context seen n times and followed by d distinct bytes, a byte seen c times has probability
    c / (n + d). The remaining probability mass goes to the escape to the next shorter context, where the
    excluded bytes no longer count towards n. After escaping the root, all remaining bytes are equally likely.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        levels = [(ngrams, counts)]
        while len(ngrams):
            has_context = ngrams >> 8 != _ROOT
            ngrams, counts = _sum_counts_by_ngram(
                _drop_first_byte(ngrams[has_context]), counts[has_context]
            )
            levels.append((ngrams, counts))
        self._grams, counts = _sum_counts_by_ngram(*map(np.concatenate, zip(*levels)))
        self._contexts, context_idx, n_distinct = np.unique(
            self._grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + n_distinct
        self._gram_bits = np.log2(totals[context_idx] / counts)

        # Any byte seen after a context is also seen after its suffix, so exclusion reduces to one factor per context.
        non_root = context_idx > 0
        excluded_counts = np.bincount(
            context_idx[non_root],
            counts[
                np.searchsorted(self._grams, _drop_first_byte(self._grams[non_root]))
            ],
        )[1:]
        suffix_totals = totals[
            np.searchsorted(self._contexts, _drop_first_byte(self._contexts[1:]))
        ]
        remaining_mass = np.concatenate(
            [[max(1, 256 - n_distinct[0]) / 256], 1 - excluded_counts / suffix_totals]
        )
        self._escape_bits = np.log2(totals / n_distinct * remaining_mass)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            idx, is_seen = _search_sorted(self._grams, ngrams)
            bits[pending[is_seen]] += self._gram_bits[idx[is_seen]]
            pending = pending[~is_seen]
            ngrams = ngrams[~is_seen]
            idx, is_seen = _search_sorted(self._contexts, ngrams >> 8)
            at_root = ngrams >> 8 == _ROOT
            bits[pending] += self._escape_bits[idx] * is_seen + 8 * at_root
            pending = pending[~at_root]
            ngrams = _drop_first_byte(ngrams[~at_root])
        return bits


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Return the n-grams with their first byte removed."""
    markers = _LENGTH_MARKERS[np.searchsorted(_LENGTH_MARKERS, ngrams, "right") - 2]
    return ngrams & (markers - 1) | markers


def _sum_counts_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts)


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return idx, sorted_keys[idx] == values
