"""Top-k cosine similarity search between two blocks of places, run within each `similar_places` task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Words shared by more than this fraction of place pairs are cheaper to score with a dense matrix product.
_COMMON_WORD_FRACTION = 1 / 200
_UNRELATED_SCORE = -1.0


class Block(NamedTuple):
    """Sparse word vectors for ascending `places`, as COO entries (row index, word ID, weight) sorted by row."""

    places: np.ndarray
    rows: np.ndarray
    words: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructScalar) -> Block:
        places, sizes, words, weights = (
            np.asarray(vectors[name].values)
            for name in ("places", "sizes", "words", "weights")
        )
        return cls(places, np.repeat(np.arange(len(places)), sizes), words, weights)

    def part(self, start: int, stop: int) -> Block:
        entries = slice(*np.searchsorted(self.rows, [start, stop]))
        return Block(
            self.places[start:stop],
            self.rows[entries] - start,
            self.words[entries],
            self.weights[entries],
        )


def top_k_neighbors(
    left: Block, right: Block, k: int, batch_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield place, neighbor and cosine columns for each place's top `k` neighbors in the other block.

    The blocks must be identical or disjoint. Ties are broken by the smaller neighbor ID.
    """
    is_same_block = left.places[0] == right.places[0]
    right_candidates = []
    for places, cosines in _cosine_batches(left, right, batch_size):
        cosines[cosines == 0] = _UNRELATED_SCORE
        cosines.round(12, out=cosines)
        if is_same_block:
            cosines[places[:, None] == right.places] = _UNRELATED_SCORE
        else:
            right_candidates.append(_top_k_per_row(places, cosines.T.copy(), k))
        yield _to_pair_columns(places, *_top_k_per_row(right.places, cosines, k))
    if right_candidates:
        yield _to_pair_columns(
            right.places, *_top_k_per_row(*map(np.hstack, zip(*right_candidates)), k)
        )


def _cosine_batches(
    left: Block, right: Block, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of `left` places with their cosine similarity matrix against all of `right`."""
    encoded = pa.chunked_array([left.words, right.words]).dictionary_encode().chunks
    left, right = (
        block._replace(words=chunk.indices.to_numpy())
        for block, chunk in zip((left, right), encoded)
    )
    n_left, n_right = (
        np.bincount(block.words, minlength=len(encoded[-1].dictionary))
        for block in (left, right)
    )
    is_common = n_left * n_right > _COMMON_WORD_FRACTION * len(left.places) * len(
        right.places
    )
    word_to_column = np.cumsum(is_common) - 1

    def to_dense_matrix(block: Block) -> np.ndarray:
        matrix = np.zeros((len(block.places), word_to_column[-1] + 1))
        common_mask = is_common[block.words]
        matrix[block.rows[common_mask], word_to_column[block.words[common_mask]]] = (
            block.weights[common_mask]
        )
        return matrix

    rare_idx = np.flatnonzero(~is_common[right.words])
    rare_idx = rare_idx[np.argsort(right.words[rare_idx])]
    posting_rows = right.rows[rare_idx]
    posting_weights = right.weights[rare_idx]
    n_postings = np.where(is_common, 0, n_right)
    posting_ends = np.cumsum(n_postings)
    right_matrix = to_dense_matrix(right).T
    for start in range(0, len(left.places), batch_size):
        batch = left.part(start, start + batch_size)
        cosines = to_dense_matrix(batch) @ right_matrix
        row_splits = np.flatnonzero(np.diff(batch.rows)) + 1
        for row, words, weights in zip(
            cosines,
            np.split(batch.words, row_splits),
            np.split(batch.weights, row_splits),
        ):
            counts = n_postings[words]
            posting_idx = (posting_ends[words] - counts.cumsum()).repeat(
                counts
            ) + np.arange(counts.sum())
            np.add.at(
                row,
                posting_rows[posting_idx],
                weights.repeat(counts) * posting_weights[posting_idx],
            )
        yield batch.places, cosines


def _top_k_per_row(
    candidates: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` candidates and their scores for each row. Modifies `cosines` in place."""
    rows = np.arange(len(cosines))
    columns = []
    scores = []
    for _ in range(min(k, cosines.shape[1])):
        columns.append(cosines.argmax(axis=1))
        scores.append(cosines[rows, columns[-1]])
        cosines[rows, columns[-1]] = _UNRELATED_SCORE
    return np.broadcast_to(candidates, cosines.shape)[rows, columns].T, np.transpose(
        scores
    )


def _to_pair_columns(
    places: np.ndarray, neighbors: np.ndarray, cosines: np.ndarray
) -> list[np.ndarray]:
    is_related = cosines != _UNRELATED_SCORE
    return [
        places.repeat(is_related.sum(axis=1)),
        neighbors[is_related],
        np.minimum(cosines[is_related], 1),
    ]
