"""Compute exact token counts, encoding large documents as overlapping chunks in separate tasks.

Tokenization is unreliable near a chunk's edges. Adjacent chunks are merged at a stable boundary in
their overlap: a token boundary in both chunks that the tokenizer never looks across. From there on,
the later chunk's tokens match those of the full text. If any overlap lacks such a boundary, the
document is retried with wider overlaps, falling back to a single chunk if necessary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    isnull,
    lead,
    lit,
    map_keys,
    octet_length,
    when,
)

from platewise.llm.arrays import split_text_batches
from platewise.llm.documents import (
    DOCUMENT_KEY,
    doc_id,
    document_key,
    readable_text,
    whole_text,
)
from platewise.llm.tokenizing import Encoder, load_encoder, broadcast_tokenizer
from platewise.workspace import materialize, staging

Batches = Iterator[pa.RecordBatch]

_WIDENING_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = 32_768,
    overlap_chars: int = 64,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens` and the number of chunks merged (`n_chunks`).

    The count matches the tokenizer library's count for the full text, regardless of chunk and overlap
    size. Each chunk extends by `overlap_chars` on both sides. Null and empty texts have zero tokens,
    and rows with a null or duplicate id are counted like any other.

    Other columns are ignored, and empty input returns no rows.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    n_bytes = octet_length(whole_text()).cast("bigint").alias("n_bytes")
    texts = docs.select(doc_id(), *document_key(), readable_text(), n_bytes)
    short = texts.filter(col("n_bytes") <= chunk_chars)
    long = texts.filter(col("n_bytes") > chunk_chars)
    with staging(docs.sparkSession) as keep:
        attempts, pending = [], long
        while True:
            chunks = _split_into_chunks(
                pending, max(chunk_chars, 2 * overlap_chars), overlap_chars
            )
            attempts.append(
                materialize(
                    _merge_chunk_counts(
                        _encode_chunks(chunks, tokenizer, overlap_chars)
                    )
                )
            )
            unaligned = attempts[-1].filter("n_tokens IS NULL")
            if unaligned.isEmpty():
                break
            pending, overlap_chars = (
                long.join(unaligned, DOCUMENT_KEY, "semi"),
                overlap_chars * _WIDENING_FACTOR,
            )
        merged = keep(reduce(DataFrame.union, attempts).filter("n_tokens IS NOT NULL"))
    return _count_unchunked(short, tokenizer).unionByName(
        long.join(merged, DOCUMENT_KEY).drop("text", *DOCUMENT_KEY)
    )


def _count_unchunked(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    def count_batch_tokens(batches: Batches) -> Batches:
        encoder = load_encoder(tokenizer)
        for block in split_text_batches(batches):
            yield block.drop_columns("text").append_column(
                "n_tokens", np.diff(encoder.encode(block["text"])[1])
            )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    counts = texts.select("doc_id", "n_bytes", "text").mapInArrow(
        count_batch_tokens, schema
    )
    return counts.withColumn("n_chunks", lit(1).cast("bigint"))


def _split_into_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into deduplicated chunks that start at `offset` and own the characters `own_start` to `own_end`.

    The partition count is explicit because Spark would otherwise coalesce partitions by size,
    ignoring the cost of tokenization.
    """

    def generate_chunks(batches: Batches) -> Batches:
        seen: set[tuple[int, int]] = set()
        for block in split_text_batches(batches):
            rows = {
                (row["doc_order"], row["text_hash"]): row for row in block.to_pylist()
            }
            chunks = [
                row
                | {
                    "text": row["text"][
                        max(0, start - overlap) : start + size + overlap
                    ],
                    "offset": max(0, start - overlap),
                    "own_start": start,
                    "own_end": start + size,
                }
                for key, row in rows.items()
                if key not in seen
                for start in range(0, max(1, len(row["text"]) - overlap), size)
            ]
            seen.update(rows)
            if chunks:
                yield pa.RecordBatch.from_pylist(chunks)

    schema = "doc_order bigint, text_hash bigint, text string, offset bigint, own_start bigint, own_end bigint"
    chunks = texts.select(*DOCUMENT_KEY, "text").mapInArrow(generate_chunks, schema)
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(n_partitions, *DOCUMENT_KEY, "own_start").distinct()


def _encode_chunks(chunks: DataFrame, tokenizer: Broadcast, overlap: int) -> DataFrame:
    """Return each chunk's `n_tokens`, plus `head` and `tail` maps from stable boundary to preceding token count."""

    def encode_chunks(batches: Batches) -> Batches:
        encoder = load_encoder(tokenizer)
        boundary_type = pa.map_(pa.int64(), pa.int64())
        for block in split_text_batches(batches):
            counts, heads, tails = [], [], []
            for chunk in block.to_pylist():
                ends = encoder.token_ends(chunk["text"])
                counts.append(len(ends))
                heads.append(
                    _boundaries_near(encoder, chunk, ends, chunk["own_start"], overlap)
                )
                tails.append(
                    _boundaries_near(encoder, chunk, ends, chunk["own_end"], overlap)
                )
            values = [
                pa.array(counts),
                pa.array(heads, boundary_type),
                pa.array(tails, boundary_type),
            ]
            keys = block.select([*DOCUMENT_KEY, "own_start"])
            yield pa.record_batch(
                [*keys.columns, *values],
                [*keys.column_names, "n_tokens", "head", "tail"],
            )

    schema = """doc_order bigint, text_hash bigint, own_start bigint, n_tokens bigint,
        head map<bigint, bigint>, tail map<bigint, bigint>"""
    return chunks.mapInArrow(encode_chunks, schema)


def _boundaries_near(
    encoder: Encoder, chunk: dict, ends: np.ndarray, split_pos: int, overlap: int
) -> list[tuple[int, int]]:
    local_pos = split_pos - chunk["offset"]
    matches = encoder.stable_boundary.finditer(
        chunk["text"], max(0, local_pos - overlap), local_pos + overlap
    )
    positions = np.array([match.start() for match in matches], np.int64)
    n_before = np.searchsorted(ends, positions, "right")
    is_token_end = n_before > np.searchsorted(ends, positions, "left")
    return list(
        zip(
            (positions[is_token_end] + chunk["offset"]).tolist(),
            n_before[is_token_end].tolist(),
        )
    )


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Aggregate `n_chunks` and `n_tokens` per document. `n_tokens` is null if two adjacent chunks share no boundary."""
    next_head = lead("head").over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("own_start")
    )
    shared_boundary = array_min(
        array_intersect(map_keys("tail"), map_keys("next_head"))
    )
    net_tokens = col("tail")[shared_boundary] - col("next_head")[shared_boundary]
    partial_counts = encoded.withColumn("next_head", next_head).withColumn(
        "share", when(isnull("next_head"), col("n_tokens")).otherwise(net_tokens)
    )
    return partial_counts.groupBy(*DOCUMENT_KEY).agg(
        when(count("share") == count("*"), F.sum("share")).alias("n_tokens"),
        count("*").alias("n_chunks"),
    )
