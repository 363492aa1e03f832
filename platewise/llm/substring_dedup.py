"""Exact substring deduplication with sharded suffix arrays, keeping the first occurrence in the corpus.

A *window* is a substring of the minimum match length, and a *fragment* is the bytes of a run of windows that
share an anchor (see `anchors`). Sharding fragments by anchor puts all copies of a window in one suffix array:

1. Count the anchors. A fragment is shuffled only if its anchor could belong to a duplicate.
2. Build a suffix array for each shard. Adjacent suffixes whose common prefix covers a full window are
   copies, and the earliest is that window's first occurrence.
3. Subtract the first occurrences from the candidate windows to get the duplicates.

Hashes only determine where bytes are compared. Equality is always checked on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnull,
    length,
    struct,
    substring,
    when,
    zip_with,
)

from platewise.functions.core import let
from platewise.llm import anchors, arrays
from platewise.llm.documents import DOCUMENT_KEY, doc_id, document_key, whole_text
from platewise.llm.suffix_sort import compute_lcp_array, build_suffix_array
from platewise.operators.skew import HotKeys
from platewise.workspace import materialize, eager_shuffle_cleanup, staging

Batches = Iterator[pa.RecordBatch]

_COMBINE_BYTES = 16 << 20
_SHARD_BYTES = 1 << 19
_FRAGMENT_BATCH_ROWS = 50_000
_SPLIT_BATCH_ROWS = 200
_SKEW_SAMPLE = 0.02

_RUN_SCHEMA = "doc_order bigint, text_hash bigint, start int, n_windows int"
_EARLIEST_FIRST = [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 100, skew_threshold: int = 16_384
) -> DataFrame:
    """Remove duplicate substrings and return each row's `doc_id`, `n_bytes`, removed `spans` and `kept` bytes.

    Spans are byte offsets, end exclusive. A byte is removed if it lies in a substring of `min_bytes`
    UTF-8 bytes that also starts earlier: under a smaller id, or at a lower offset in the same text.
    Matches never cross documents and are computed on the input bytes, so a span may split a character.
    Null, empty and short texts have nothing removed. Rows with the same id and text are treated as one
    document and get the same result. Different texts with the same id are ordered by hash, and null
    ids sort last.

    Anchors with more than `skew_threshold` fragments are sharded per window. This does not affect results.

    Texts are searched in full regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    texts = docs.select(
        doc_id(), *document_key(), whole_text().cast("binary").alias("text")
    )
    with eager_shuffle_cleanup(docs.sparkSession), staging(docs.sparkSession) as keep:
        candidates = materialize(
            _find_candidate_runs(texts.drop("doc_id"), min_bytes, skew_threshold)
        )
        fragments = _extract_fragments(
            texts.drop("doc_id").join(candidates, DOCUMENT_KEY), min_bytes
        )
        spans = keep(
            _find_repeated_spans(
                candidates, _find_first_occurrences(fragments, min_bytes), min_bytes
            )
        )
    return texts.join(spans, DOCUMENT_KEY, "left").select(
        "doc_id",
        length("text").cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        when(isnull("spans"), col("text"))
        .otherwise(_remove_spans(col("text"), col("spans")))
        .alias("kept"),
    )


def _find_candidate_runs(
    texts: DataFrame, width: int, skew_threshold: int
) -> DataFrame:
    """Collect each document's runs whose anchor is not unique. Hot anchors are salted and assumed to repeat."""
    hot_keys = HotKeys.find(
        _find_anchored_runs(texts.sample(_SKEW_SAMPLE, seed=0), width),
        ["anchor"],
        min_rows=100,
    )
    salt = when(hot_keys.is_hot(), F.hash(*DOCUMENT_KEY, "start")).otherwise(0)
    n_fragments = count("*").over(
        Window.partitionBy("anchor", *[salt] * bool(hot_keys))
    )
    counted = _find_anchored_runs(texts, width).withColumn("n_fragments", n_fragments)
    is_skewed = (hot_keys.is_hot() | (col("n_fragments") > skew_threshold)).alias(
        "is_crowded"
    )
    return (
        counted.filter(hot_keys.is_hot() | (col("n_fragments") > 1))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "n_windows", is_skewed)).alias("suspects"))
    )


def _find_anchored_runs(texts: DataFrame, width: int) -> DataFrame:
    def find_anchors(batches: Batches) -> Batches:
        # A text that takes several scan steps gets its own block, so task retries split it identically.
        for block in arrays.split_text_batches(batches, anchors.SCAN_BYTES):
            for runs in anchors.find_anchor_runs(
                *arrays.flat_bytes(block["text"]), width
            ):
                yield _build_run_batch(
                    block, runs.texts, runs.starts, runs.n_windows
                ).append_column("anchor", runs.anchors)

    return texts.mapInArrow(find_anchors, f"{_RUN_SCHEMA}, anchor bigint")


def _extract_fragments(candidate_docs: DataFrame, width: int) -> DataFrame:
    """Extract each candidate run's bytes and assign a `shard`. Map-side deduplication keeps the earliest copy."""

    def slice_fragments(batches: Batches) -> Batches:
        for block in arrays.split_text_batches(batches):
            data, bounds = arrays.flat_bytes(block["text"])
            rows, starts, n_windows = _flatten_runs(block["suspects"])
            runs = _build_run_batch(block, rows, starts, n_windows)
            runs = runs.append_column(
                "is_crowded", block["suspects"].flatten().field("is_crowded")
            )
            for chunk in (
                slice(row, row + _FRAGMENT_BATCH_ROWS)
                for row in range(0, len(runs), _FRAGMENT_BATCH_ROWS)
            ):
                texts = _slice_bytes(
                    data,
                    bounds[rows[chunk]] + starts[chunk],
                    n_windows[chunk] + width - 1,
                )
                yield runs[chunk].append_column("text", texts)

    def assign_shards(fragments: pa.RecordBatch) -> Batches:
        for row in range(0, len(fragments), _SPLIT_BATCH_ROWS):
            chunk = fragments.slice(row, _SPLIT_BATCH_ROWS)
            is_skewed = chunk["is_crowded"]
            chunk = chunk.drop_columns("is_crowded")
            if is_skewed.false_count:
                yield _with_shard(
                    chunk.filter(pc.invert(is_skewed)),
                    width,
                    anchors.anchor_bytes(width),
                )
            if is_skewed.true_count:
                yield _with_shard(
                    _split_into_windows(chunk.filter(is_skewed), width), width, width
                )

    def extract_fragments(batches: Batches) -> Batches:
        for buffered in _buffer_batches(slice_fragments(batches), _COMBINE_BYTES):
            yield from assign_shards(_deduplicate_fragments(buffered))

    return candidate_docs.mapInArrow(
        extract_fragments, f"{_RUN_SCHEMA}, text binary, shard bigint"
    )


def _split_into_windows(fragments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    data, bounds = arrays.flat_bytes(fragments["text"])
    n_windows = fragments["n_windows"].to_numpy()
    rows = np.repeat(np.arange(len(fragments)), n_windows)
    offsets = arrays.concat_ranges(0, n_windows)
    windows = _build_run_batch(
        fragments,
        rows,
        fragments["start"].to_numpy()[rows] + offsets,
        np.ones_like(rows),
    )
    texts = _slice_bytes(data, bounds[rows] + offsets, np.full_like(rows, width))
    return _deduplicate_fragments([windows.append_column("text", texts)])


def _with_shard(
    fragments: pa.RecordBatch, width: int, hashed_bytes: int
) -> pa.RecordBatch:
    data, bounds = arrays.flat_bytes(fragments["text"])
    return fragments.append_column(
        "shard", anchors.window_min_hashes(data, bounds[:-1], width, hashed_bytes)
    )


def _find_first_occurrences(fragments: DataFrame, width: int) -> DataFrame:
    """Return the runs of windows that have no earlier copy. Small shards share one suffix array."""

    def sort_shards(batches: Batches) -> Batches:
        carryover: list[pa.RecordBatch] = []
        for buffered in _buffer_batches(
            arrays.split_text_batches(batches, _SHARD_BYTES), _SHARD_BYTES
        ):
            distinct = _deduplicate_fragments(carryover + buffered)
            in_last_shard = pc.equal(distinct["shard"], buffered[-1]["shard"][-1])
            carryover = [distinct.filter(in_last_shard)]
            yield _first_occurrences_in_suffix_array(
                distinct.filter(pc.invert(in_last_shard)), width
            )
        yield from (
            _first_occurrences_in_suffix_array(last_shard, width)
            for last_shard in carryover
        )

    return (
        fragments.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(sort_shards, _RUN_SCHEMA)
    )


def _first_occurrences_in_suffix_array(
    fragments: pa.RecordBatch, width: int
) -> pa.RecordBatch:
    """Find each window's first occurrence as its lowest position. `fragments` must be sorted earliest first."""
    data, bounds = arrays.flat_bytes(fragments["text"])
    is_window = np.zeros(len(data), bool)
    is_window[arrays.concat_ranges(bounds[:-1], fragments["n_windows"].to_numpy())] = (
        True
    )
    suffixes = build_suffix_array(data, width)
    windows = suffixes[is_window[suffixes]]
    first_offsets = np.sort(
        np.minimum.reduceat(
            windows, np.flatnonzero(compute_lcp_array(data, windows, width) < width)
        )
    )
    run_starts = np.flatnonzero(
        arrays.run_start_mask(first_offsets - np.arange(len(first_offsets)))
    )
    rows = np.searchsorted(bounds, first_offsets[run_starts], "right") - 1
    starts = (
        fragments["start"].to_numpy()[rows] + first_offsets[run_starts] - bounds[rows]
    )
    return _build_run_batch(
        fragments, rows, starts, np.diff(run_starts, append=len(first_offsets))
    )


def _find_repeated_spans(
    candidates: DataFrame, first_occurrences: DataFrame, width: int
) -> DataFrame:
    """Merge candidate windows that aren't first occurrences into maximal spans, omitting documents with none."""

    def subtract_first_occurrences(batches: Batches) -> Batches:
        for batch in batches:
            endpoints, deltas = [], []
            for column, delta in (("suspects", 1), ("firsts", -1)):
                rows, starts, n_windows = _flatten_runs(batch[column])
                endpoints += [(rows << 32) + starts, (rows << 32) + starts + n_windows]
                deltas += [np.full(len(rows), delta), np.full(len(rows), -delta)]
            positions, inverse = np.unique(
                np.concatenate(endpoints), return_inverse=True
            )
            repeated = np.flatnonzero(
                np.cumsum(np.bincount(inverse, np.concatenate(deltas))) > 0
            )
            if len(repeated):
                starts = positions[repeated]
                ends = positions[repeated + 1] + width - 1
                is_gap = starts[1:] > ends[:-1]
                starts = starts[np.append(True, is_gap)]
                ends = ends[np.append(is_gap, True)]
                rows, n_spans = np.unique(starts >> 32, return_counts=True)
                spans = pa.StructArray.from_arrays(
                    [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
                )
                span_lists = pa.ListArray.from_arrays(
                    arrays.lengths_to_offsets(n_spans), spans
                )
                yield batch.select(DOCUMENT_KEY).take(rows).append_column(
                    "spans", span_lists
                )

    first_runs_by_doc = first_occurrences.repartition(*DOCUMENT_KEY).groupBy(
        *DOCUMENT_KEY
    )
    first_runs_by_doc = first_runs_by_doc.agg(
        collect_list(struct("start", "n_windows")).alias("firsts")
    )
    schema = (
        "doc_order bigint, text_hash bigint, spans array<struct<start: int, end: int>>"
    )
    return candidates.join(first_runs_by_doc, DOCUMENT_KEY, "left").mapInArrow(
        subtract_first_occurrences, schema
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def concat_gaps(text: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(text))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    return let(data, concat_gaps)


def _build_run_batch(
    source: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    keys = source.select(DOCUMENT_KEY).take(rows)
    return keys.append_column("start", starts.astype(np.int32)).append_column(
        "n_windows", n_windows.astype(np.int32)
    )


def _flatten_runs(run_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    runs = run_lists.flatten()
    return (
        pc.list_parent_indices(run_lists).to_numpy(),
        runs.field("start").to_numpy(),
        runs.field("n_windows").to_numpy(),
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    return pa.array(
        [
            raw[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )


def _deduplicate_fragments(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Keep the earliest copy of each fragment, in corpus order. Later copies can't contain a first occurrence."""
    fragments = pa.concat_batches(batches).sort_by(_EARLIEST_FIRST)
    codes = fragments["text"].dictionary_encode().indices.to_numpy()
    return fragments.filter(arrays.run_start_mask(np.maximum.accumulate(codes)))


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= n_bytes:
            yield buffered
            buffered, buffered_bytes = [], 0
    if buffered:
        yield buffered
