"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Chunks of equal length are interchangeable, so the bin-packing plan for the whole corpus is computed from
the length histogram. Spark then assigns each chunk to one of the slots planned for its length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
)

from platewise.functions.core import last_where
from platewise.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from platewise.llm.bin_plan import BinPattern, plan_bins
from platewise.llm.documents import wrap_rows, doc_id, readable_text
from platewise.llm.tokenizing import load_encoder, broadcast_tokenizer
from platewise.sources.local import local_frame
from platewise.workspace import materialize

_SLICES_PER_PARTITION = 4
_PLACEMENTS_SCHEMA = "length bigint, runs array<struct<first_rank: bigint, first_sequence: bigint, each: bigint, offset: bigint>>"


def chunk_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize and chunk documents into `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32).

    `end_id` is appended to each document's token ids, so a null or empty text is one token long. Only
    documents longer than `capacity` are split: the first chunk may be shorter and the rest are full.
    Rows with a null or duplicate id are treated like any other document.

    Empty input produces no chunks, and therefore no sequences.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in split_text_batches(batches):
            token_ids, doc_offsets = encoder.encode_with_end(batch["text"], end_id)
            n_full, first_length = np.divmod(np.diff(doc_offsets) - 1, capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_full + 1)
            chunk_idx = concat_ranges(0, n_full + 1)
            lengths = np.where(chunk_idx == 0, first_length[row_idx] + 1, capacity)
            chunk_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[row_idx],
                    "length": lengths,
                    "ids": binary_array(
                        token_ids.astype("<u4", copy=False), chunk_offsets
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(doc_id(), readable_text()).mapInArrow(tokenize_and_chunk, schema)


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, based on its `length`.

    Both start at 0 and leave no gaps. Existing columns with those names are replaced and all others are
    preserved. The order of equal-length chunks is not guaranteed. Raises `ValueError` if a length is null
    or not between 1 and `capacity`.
    """
    length = col("length").cast("bigint")
    row_id = monotonically_increasing_id()
    wrapped = materialize(
        wrap_rows(
            chunks.drop("sequence_id", "offset"),
            length.alias("length"),
            row_id.alias("row_no"),
        )
    )
    histogram = dict(
        wrapped.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    placements = local_frame(
        chunks.sparkSession,
        _compute_placements(plan_bins(histogram, capacity)).items(),
        _PLACEMENTS_SCHEMA,
    )
    assigned = _rank_within_length(wrapped, histogram).join(
        broadcast(placements), "length"
    )
    assigned = assigned.withColumn(
        "run", last_where(col("runs"), lambda run: run["first_rank"] <= col("rank"))
    )
    return assigned.selectExpr(
        "row.*",
        "run.first_sequence + (rank - run.first_rank) DIV run.each AS sequence_id",
        "run.offset + (rank - run.first_rank) % run.each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, and list the chunks' `doc_ids` and `offsets` for attention masks."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate(
        col("parts.ids"), lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts).withColumn("ids", token_ids)
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _compute_placements(
    plan: list[BinPattern],
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Map each chunk length to runs of `(first_rank, first_sequence, each, offset)`.

    A run assigns consecutive ranks to consecutive sequences, `each` adjacent chunks per sequence from `offset`.
    """
    runs = defaultdict(list)
    n_placed = Counter()
    first_sequence = 0
    for length_counts, n_bins in plan:
        offset = 0
        for length, chunks_per_bin in length_counts.items():
            runs[length].append(
                (n_placed[length], first_sequence, chunks_per_bin, offset)
            )
            n_placed[length] += chunks_per_bin * n_bins
            offset += chunks_per_bin * length
        first_sequence += n_bins
    return runs


def _rank_within_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign a zero-based rank within each length. Frequent lengths are salted into slices ranked in parallel.

    There is at most one slice per length plus four per shuffle partition, which bounds the rows collected
    to the driver.
    """
    spark = df.sparkSession
    n_rows = sum(histogram.values())
    max_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    slice_counts = [
        (length, 1 + count * max_slices // n_rows)
        for length, count in histogram.items()
    ]
    salted = df.join(
        broadcast(local_frame(spark, slice_counts, "length bigint, n_slices int")),
        "length",
    )
    salted = salted.withColumn("slice", pmod(F.hash("row_no"), "n_slices"))
    rank_offsets, n_ranked = [], Counter()
    for length, slice_id, count in sorted(
        salted.groupBy("length", "slice").count().collect()
    ):
        rank_offsets.append((length, slice_id, n_ranked[length]))
        n_ranked[length] += count
    rank_in_slice = (
        row_number().over(Window.partitionBy("length", "slice").orderBy("row_no")) - 1
    )
    offsets_df = broadcast(
        local_frame(spark, rank_offsets, "length bigint, slice int, first bigint")
    )
    ranked = salted.withColumn("place", rank_in_slice).join(
        offsets_df, ["length", "slice"]
    )
    return ranked.selectExpr("row", "length", "first + place AS rank")
