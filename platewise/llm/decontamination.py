"""Find documents that contain a benchmark item, verbatim or lightly edited.

Executors tokenize the items and choose their anchors (see `leak_index`). A small enough benchmark is then
broadcast, and the corpus is searched in one scan without a shuffle. A larger one stays distributed: a join on
the anchors produces candidate document-item pairs, and a second scan searches only those pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_or,
    call_function,
    col,
    collect_list,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
)

from platewise.llm.arrays import split_text_batches
from platewise.llm.cgk import repetitions_for
from platewise.llm.documents import (
    DOCUMENT_KEY,
    wrap_rows,
    doc_id,
    document_key,
    readable_text,
)
from platewise.llm.leak_index import GRAM_WORDS, LeakIndex, HashedWords, choose_anchors
from platewise.llm.words import hash_words
from platewise.operators.skew import salted_join
from platewise.sources.local import empty_frame
from platewise.workspace import materialize, staging

_DOCUMENT_KEY_SCHEMA = "doc_order bigint, text_hash bigint"
_HITS_SCHEMA = f"{_DOCUMENT_KEY_SCHEMA}, item_id bigint, distance int"
_ITEMS_SCHEMA = """item_id bigint, words array<bigint>,
    anchors array<struct<gram: bigint, place: bigint, passage: bigint, n_intact: bigint>>"""
_ITEMS_PER_SEARCH = 256
_BLOCK_BYTES = 1 << 20
# A bitmap with one bit per 27-bit hash prefix takes 16 MB.
_PREFILTER_BITS = 27


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and search settings for benchmark leak detection.

    Texts are compared word by word, ignoring case and punctuation; in scripts without spaces each character is
    a word. A leak is a document span that matches a whole item with at most `edit_share` insertions, deletions
    and substitutions per item word, regardless of item length. An item of a few words must therefore occur
    verbatim, and a single-word item matches every occurrence of that word.

    Verbatim leaks are always found; `recall` is the minimum recall for leaks with the most edits allowed.
    A benchmark of up to `broadcast_words` words is broadcast. This limit affects performance, never results.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    broadcast_words: int = 2_000_000

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share <= 0.3 and 0 < self.recall < 1):
            raise ValueError(
                "Choose an edit share of 0 to 0.3, and a recall between 0 and 1."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and `leaks`, each an `item_id` with its minimum `distance`.

    `benchmark` needs `item_id` and `text`. Texts of any length are searched in full, though verification is
    quadratic in item length. Texts that are null or have no words never match, on either side. An empty
    benchmark leaves every document clean, and an empty corpus returns no rows. Items with the same id,
    including null, are reported as one. Each document is evaluated on its own text, even if its id is null
    or duplicated. Other columns of either table are ignored.
    """
    joined = docs.select(doc_id(), *document_key()).join(
        _compute_leaks(docs, benchmark, config), DOCUMENT_KEY, "left"
    )
    return joined.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all columns."""
    return (
        wrap_rows(docs, *document_key())
        .join(_compute_leaks(docs, benchmark, config), DOCUMENT_KEY, "anti")
        .select("row.*")
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    texts = docs.select(*document_key(), readable_text())
    with staging(docs.sparkSession) as persist_result:
        items = materialize(_index_benchmark(benchmark, config.edit_share))
        n_words = items.agg(F.sum(size("words"))).first()[0]
        search_params = config.edit_share, repetitions_for(
            config.edit_share, config.recall
        )
        if not n_words:
            hits = empty_frame(docs.sparkSession, _HITS_SCHEMA)
        elif n_words <= config.broadcast_words:
            hits = _search_with_index(
                texts,
                LeakIndex(
                    items.toArrow().to_struct_array().combine_chunks(), *search_params
                ),
            )
        else:
            hits = _search_candidates(
                texts.join(materialize(_find_candidates(texts, items)), DOCUMENT_KEY),
                *search_params,
            )
        min_distances = hits.groupBy(*DOCUMENT_KEY, "item_id").agg(
            F.min("distance").alias("distance")
        )
        leaks = array_sort(collect_list(struct("item_id", "distance")))
        return persist_result(
            min_distances.groupBy(*DOCUMENT_KEY).agg(leaks.alias("leaks"))
        )


def _index_benchmark(benchmark: DataFrame, edit_share: float) -> DataFrame:
    """Return the distinct items with at least one word, each with its `words`, `anchors` and a unique `item_no`."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BLOCK_BYTES):
            words = _words(batch)
            word_lists = pa.ListArray.from_arrays(
                words.bounds, words.hashes.view(np.int64)
            )
            columns = {
                "item_id": batch["item_id"],
                "words": word_lists,
                "anchors": choose_anchors(words, edit_share),
            }
            yield pa.record_batch(columns).filter(np.diff(words.bounds) > 0)

    items = benchmark.select(col("item_id").cast("bigint"), readable_text()).distinct()
    return items.mapInArrow(index_partition, _ITEMS_SCHEMA).withColumn(
        "item_no", monotonically_increasing_id()
    )


def _search_with_index(texts: DataFrame, index: LeakIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(index)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_index = cloudpickle.loads(broadcast_index.value)
        return (
            _search_batch(batch, local_index)
            for batch in split_text_batches(batches, _BLOCK_BYTES)
        )

    return texts.mapInArrow(search_partition, _HITS_SCHEMA)


def _search_candidates(
    candidates: DataFrame, edit_share: float, n_repetitions: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, items in enumerate(batch["items"]):
                yield _search_batch(
                    batch.slice(row, 1),
                    LeakIndex(items.values, edit_share, n_repetitions),
                )

    return candidates.mapInArrow(search_partition, _HITS_SCHEMA)


def _find_candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Pair each document with batches of the `items` for which it matches enough anchors."""
    anchors = items.select("item_no", inline("anchors"))
    anchor_matches = salted_join(
        materialize(_prefilter_ngrams(texts, anchors)),
        anchors,
        ["gram"],
        spread_by=DOCUMENT_KEY,
    )
    passages = (
        anchor_matches.groupBy(*DOCUMENT_KEY, "item_no", "passage", "n_intact")
        .count()
        .filter("count >= n_intact")
    )
    candidate_pairs = materialize(passages.select(*DOCUMENT_KEY, "item_no").distinct())
    item_rank = row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("item_no"))
    batched_pairs = salted_join(
        candidate_pairs, items, ["item_no"], DOCUMENT_KEY
    ).withColumn("lot", floor(item_rank / _ITEMS_PER_SEARCH))
    return batched_pairs.groupBy(*DOCUMENT_KEY, "lot").agg(
        collect_list(struct(*items.columns)).alias("items")
    )


def _prefilter_ngrams(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return each document's distinct n-grams, using a fixed-size bitmap to filter out most non-anchors."""
    hash_prefix = shiftrightunsigned("gram", 64 - _PREFILTER_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (hash_prefix % 64).cast("int")
    )
    bitmap_cells = (
        anchors.groupBy(shiftright(hash_prefix, 6).alias("cell"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << _PREFILTER_BITS - 6, np.int64)
    bitmap[bitmap_cells["cell"].to_numpy()] = bitmap_cells["bits"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BLOCK_BYTES):
            words = _words(batch)
            for ngrams in map(words.grams, range(1, GRAM_WORDS + 1)):
                prefixes = (ngrams >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
                positions = np.flatnonzero(
                    broadcast_bitmap.value[prefixes >> 6] >> (prefixes & 63) & 1
                )
                keys = batch.select(DOCUMENT_KEY).take(words.owners(positions))
                yield keys.append_column(
                    "gram", pa.array(ngrams[positions].view(np.int64))
                )

    return texts.mapInArrow(
        filter_partition, f"{_DOCUMENT_KEY_SCHEMA}, gram bigint"
    ).distinct()


def _words(batch: pa.RecordBatch) -> HashedWords:
    return HashedWords(*hash_words(batch["text"], fine=True))


def _search_batch(batch: pa.RecordBatch, index: LeakIndex) -> pa.RecordBatch:
    row_indices, item_indices, distances = index.search(_words(batch))
    hits = (
        batch.select(DOCUMENT_KEY)
        .take(row_indices)
        .append_column("item_id", index.item_ids.take(item_indices))
    )
    return hits.append_column("distance", pa.array(distances, pa.int32()))
