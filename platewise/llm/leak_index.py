"""Search a batch of texts for many benchmark items, at a cost that scales with the number of matches.

1. Each item is one *passage*, or several if it is long. A leaked item contains at least one passage within
   its share of the edit budget, and each edit affects at most one of the passage's *anchors*, its rarest
   disjoint n-grams. An inverted index of the anchors therefore finds every candidate window worth embedding.
2. The passage and its candidate windows are repeatedly embedded and sampled until they collide (see `cgk`).
3. Each collision is verified by computing the exact edit distance of the full item to the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from platewise.llm.arrays import (
    lengths_to_offsets,
    random_odd_multipliers,
    concat_ranges,
    run_start_mask,
)
from platewise.llm.cgk import (
    PASSAGE_WORDS,
    max_edit_distance,
    infix_distances,
    repetitions_until_collision,
)

GRAM_WORDS = 3

_GRAM_FACTORS = random_odd_multipliers(1, GRAM_WORDS)
_EXTRA_ANCHORS = 3
_POSTINGS_PER_BATCH = 1 << 18
_WORDS_PER_BATCH = 1 << 17


class HashedWords(NamedTuple):
    """The concatenated word hashes of a batch of texts, and the offsets that delimit each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def grams(self, n_words: int) -> np.ndarray:
        """Return the hash of the n-gram at each position. N-grams may cross text boundaries."""
        padded = np.pad(self.hashes, (0, n_words))
        return sum(padded[i : i - n_words] * _GRAM_FACTORS[i] for i in range(n_words))

    def stretches(
        self, text_idx: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return one row of word hashes per span, zero-padded beyond its length and outside its text."""
        offsets = np.arange(np.max(lengths))
        positions = starts[:, None] + offsets
        in_bounds = (positions >= self.bounds[text_idx, None]) & (
            positions < self.bounds[text_idx + 1, None]
        )
        return self.hashes.take(positions, mode="clip") * (
            in_bounds & (offsets < np.reshape(lengths, (-1, 1)))
        )


class Passages(NamedTuple):
    """Each passage's item index, start offset in the concatenated item words, length and edit budget."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, max_edit_ratio: float) -> Passages:
        sizes = np.diff(offsets)
        counts = -(-sizes // PASSAGE_WORDS)
        item_idx = np.repeat(np.arange(len(sizes)), counts)
        starts, ends = (
            offsets[item_idx]
            + concat_ranges(first, counts) * sizes[item_idx] // counts[item_idx]
            for first in (0, 1)
        )
        return cls(
            item_idx,
            starts,
            ends - starts,
            max_edit_distance(ends - starts, max_edit_ratio),
        )

    def gram_words(self) -> np.ndarray:
        """Return the largest n, up to `GRAM_WORDS`, that gives each passage more disjoint n-grams than allowed edits."""
        return np.minimum(self.lengths // (self.edits + 1), GRAM_WORDS)

    def n_intact(self) -> np.ndarray:
        """Return the number of anchors per passage that are guaranteed to be intact in any leak."""
        return np.minimum(
            self.lengths // self.gram_words() - self.edits, _EXTRA_ANCHORS
        )


def choose_anchors(items: HashedWords, max_edit_ratio: float) -> pa.ListArray:
    """Select each item's anchors: `gram`, its offset `place`, and its passage's offset `passage` and `n_intact`.

    Offsets are relative to the item. Any choice is correct, but the n-grams that are rarest among these
    items avoid matching a shared template.
    """
    passages = Passages.of(items.bounds, max_edit_ratio)
    widths = passages.gram_words()
    n_intact = passages.n_intact()
    counts = passages.lengths // widths
    passage_idx = np.repeat(np.arange(len(counts)), counts)
    ordinals = concat_ranges(0, counts)
    positions = passages.starts[passage_idx] + ordinals * widths[passage_idx]
    all_ngrams = np.stack([items.grams(width + 1) for width in range(GRAM_WORDS)])
    ngrams = all_ngrams[widths[passage_idx] - 1, positions]
    sorted_ngrams = np.sort(all_ngrams, axis=None)
    frequency = np.searchsorted(sorted_ngrams, ngrams, "right") - np.searchsorted(
        sorted_ngrams, ngrams
    )
    selected = np.lexsort([frequency, passage_idx])[
        ordinals < (passages.edits + n_intact)[passage_idx]
    ]
    passage_idx, item_starts = (
        passage_idx[selected],
        items.bounds[passages.items[passage_idx[selected]]],
    )
    fields = {
        "gram": ngrams[selected].view(np.int64),
        "place": positions[selected] - item_starts,
        "passage": passages.starts[passage_idx] - item_starts,
        "n_intact": n_intact[passage_idx],
    }
    offsets = np.searchsorted(passages.items[passage_idx], np.arange(len(items.bounds)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )


class LeakIndex:
    """An inverted index of benchmark items, built from their `item_id`, `words` and `anchors`."""

    def __init__(
        self, items: pa.StructArray, max_edit_ratio: float, n_repetitions: int
    ) -> None:
        self.item_ids, words, anchors = (
            items.field(name) for name in ("item_id", "words", "anchors")
        )
        self._edit_share = max_edit_ratio
        self._n_repetitions = n_repetitions
        self._items = HashedWords(
            words.flatten().to_numpy().view(np.uint64),
            lengths_to_offsets(words.value_lengths().to_numpy()),
        )
        self._passages = Passages.of(self._items.bounds, max_edit_ratio)
        self._gram_words, self._n_intact = (
            np.unique(self._passages.gram_words()).tolist(),
            self._passages.n_intact(),
        )
        ngrams, positions = (
            anchors.flatten().field(name).to_numpy() for name in ("gram", "place")
        )
        order = np.argsort(ngrams.view(np.uint64))
        positions = (
            positions
            + np.repeat(self._items.bounds[:-1], anchors.value_lengths().to_numpy())
        )[order]
        self._grams = ngrams.view(np.uint64)[order]
        self._owners = np.searchsorted(self._passages.starts, positions, "right") - 1
        self._offsets = positions - self._passages.starts[self._owners]
        self._unused_bits = np.uint64(64 - len(ngrams).bit_length() - 5)
        self._may_be_anchor = np.zeros(1 << 64 - int(self._unused_bits), bool)
        self._may_be_anchor[self._grams >> self._unused_bits] = True

    def search(self, texts: HashedWords) -> np.ndarray:
        """Return matches as three rows: text index, item index and edit distance. A pair may have several distances."""
        matches = [np.empty((3, 0), np.int64)]
        for positions, anchor_idx in self._postings(texts):
            matches += self._verify(
                texts,
                *self._collisions(
                    texts, *self._candidates(texts, positions, anchor_idx)
                ),
            )
        return _distinct_rows(*np.concatenate(matches, axis=1))

    def _postings(self, texts: HashedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield anchor occurrences in batches that overlap by more than the maximum length of a leaked passage."""
        hits = [np.empty((3, 0), np.int64)]
        for ngrams in map(texts.grams, self._gram_words):
            positions = np.flatnonzero(
                self._may_be_anchor.take((ngrams >> self._unused_bits).view(np.int64))
            )
            positions = positions[np.argsort(ngrams[positions])]
            lows, highs = (
                np.searchsorted(self._grams, ngrams[positions], side)
                for side in ("left", "right")
            )
            hits.append(np.stack([positions, lows, highs - lows])[:, lows < highs])
        positions, lows, counts = _distinct_rows(*np.concatenate(hits, axis=1))
        for batch in _batch_by_size(counts, _POSTINGS_PER_BATCH):
            batch = slice(
                batch.start,
                np.searchsorted(
                    positions, positions[batch.stop - 1] + 2 * PASSAGE_WORDS
                ),
            )
            yield np.repeat(positions[batch], counts[batch]), concat_ranges(
                lows[batch], counts[batch]
            )

    def _candidates(
        self, texts: HashedWords, positions: np.ndarray, anchor_idx: np.ndarray
    ) -> np.ndarray:
        """Return (passage, text, start) candidates where enough anchors align within the passage's edit budget."""
        hits = np.stack(
            [
                self._owners[anchor_idx],
                texts.owners(positions),
                positions - self._offsets[anchor_idx],
            ]
        )
        passage_idx, text_idx, starts = hits = hits[:, np.lexsort(hits[::-1])]
        last_hit = np.arange(len(positions)) + self._n_intact[passage_idx] - 1
        passage_delta, text_delta, start_delta = (
            hits.take(last_hit, axis=1, mode="clip") - hits
        )
        is_aligned = (
            (last_hit < len(positions)) & (passage_delta == 0) & (text_delta == 0)
        )
        is_aligned &= start_delta <= self._passages.edits[passage_idx]
        return _distinct_rows(
            passage_idx[is_aligned], text_idx[is_aligned], starts[is_aligned]
        )

    def _collisions(
        self,
        texts: HashedWords,
        passage_idx: np.ndarray,
        text_idx: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates that collide, skipping those whose edit distance lower bound exceeds the budget."""
        has_collision = np.zeros(len(passage_idx), bool)
        item_idx, passage_starts, lengths, max_edits = (
            column[passage_idx] for column in self._passages
        )
        for batch in _batch_by_similar_length(lengths):
            words = self._items.stretches(
                item_idx[batch], passage_starts[batch], lengths[batch]
            )
            padding = max_edits[batch].max()
            contexts = texts.stretches(
                text_idx[batch], starts[batch] - padding, words.shape[1] + 2 * padding
            )
            rows = np.flatnonzero(
                _edit_distance_lower_bound(words, contexts) <= max_edits[batch]
            )
            repetitions = repetitions_until_collision(
                words[rows], lengths[batch][rows], contexts[rows], self._n_repetitions
            )
            has_collision[batch[rows]] = repetitions > 0
        return np.stack([passage_idx, text_idx, starts])[:, has_collision]

    def _verify(
        self,
        texts: HashedWords,
        passage_idx: np.ndarray,
        text_idx: np.ndarray,
        starts: np.ndarray,
    ) -> list[np.ndarray]:
        """Verify collisions by exact edit distance, bucketing item starts by edit budget to check nearby ones together."""
        item_idx = self._passages.items[passage_idx]
        offsets = self._items.bounds
        starts = starts - (self._passages.starts[passage_idx] - offsets[item_idx])
        lengths = offsets[item_idx + 1] - offsets[item_idx]
        max_edits = max_edit_distance(lengths, self._edit_share)
        text_idx, item_idx, starts, lengths, max_edits = _distinct_rows(
            text_idx, item_idx, starts - starts % (max_edits + 1), lengths, max_edits
        )
        matches = []
        for batch in _batch_by_similar_length(lengths):
            contexts = texts.stretches(
                text_idx[batch],
                (starts - max_edits)[batch],
                (lengths + 3 * max_edits)[batch],
            )
            distances = infix_distances(
                self._items.stretches(
                    item_idx[batch], offsets[item_idx[batch]], lengths[batch]
                ),
                contexts,
            )
            matches.append(
                np.stack([text_idx[batch], item_idx[batch], distances])[
                    :, distances <= max_edits[batch]
                ]
            )
        return matches


def _edit_distance_lower_bound(
    passages: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return a lower bound on edit distance: the splits needed for every piece of a passage to match some window."""
    n_windows = contexts.shape[1] - passages.shape[1] + 1
    columns = np.ascontiguousarray(contexts.T)
    is_match = np.ones((n_windows, len(passages)), bool)
    n_splits = np.zeros(len(passages), np.int64)
    for position, words in enumerate(np.ascontiguousarray(passages.T)):
        is_match &= columns[position : position + n_windows] == words
        needs_split = ~is_match.any(axis=0)
        is_match |= needs_split
        n_splits += needs_split & (words != 0)
    return n_splits


def _distinct_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the distinct combinations of the column values, sorted lexicographically."""
    rows = np.stack(columns)[:, np.lexsort(columns[::-1])]
    return rows[:, np.any([run_start_mask(row) for row in rows], axis=0)]


def _batch_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split entries into consecutive batches whose size, excluding the last entry, is less than `target_size`."""
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return list(map(slice, batch_starts, [*batch_starts[1:], len(sizes)]))


def _batch_by_similar_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield size-bounded batches of indices, bucketed by length to limit padding."""
    buckets = np.log2(lengths) // 3
    for bucket in np.unique(buckets):
        indices = np.flatnonzero(buckets == bucket)
        batch_size = max(1, _WORDS_PER_BATCH // lengths[indices].max())
        yield from np.split(indices, range(batch_size, len(indices), batch_size))
