"""Store token ids as checksummed records for sequential or random access during training.

A store is a folder of shards plus a Parquet `manifest` table that lists them in order. Each shard is
a `<name>.records` file (see `records`) with a `<name>.index` file of offsets. Every task attempt writes
to unique file names, and only shards in the manifest belong to the store. A lost executor therefore
leaves at most orphan files, and a store is complete once its manifest exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from platewise.llm import records
from platewise.llm.arrays import (
    BLOCK_BYTES,
    binary_array,
    lengths_to_offsets,
    run_start_mask,
    split_text_batches,
)
from platewise.llm.documents import DOCUMENT_KEY, doc_id, document_key, readable_text
from platewise.llm.tokenizing import Encoder, load_encoder, broadcast_tokenizer
from platewise.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

_SEQUENCES_SCHEMA = "record_no bigint, start bigint, doc_id bigint, ids binary"


def write_token_store(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    shard_bytes: int = 256 << 20,
) -> None:
    """Write one record per row, containing its token ids followed by `end_id`, in ascending `doc_id` order.

    A null or empty text produces only `end_id`. Duplicate rows are preserved, different texts with
    the same id are ordered by hash, and null ids sort last. Empty input produces a store with no
    shards. An existing store is never overwritten.

    Each text is a single record regardless of length. Other columns are ignored.
    """
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder} already holds a token store.")
    folder.create()
    uri = folder.task_uri()
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def write_shards(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        pending = _iter_framed_records(batches, load_encoder(tokenizer), end_id)
        for shard_no, first_record in enumerate(pending):
            name = f"shard-{TaskContext.get().partitionId():08d}-{shard_no:05d}-{uuid.uuid4().hex[:12]}"
            n_records, n_ids = _write_shard(
                fs, f"{root}/{name}", chain([first_record], pending), shard_bytes
            )
            yield pa.record_batch(
                {"shard": [name], "n_records": [n_records], "n_ids": [n_ids]}
            )

    # The source partition id is only a salt that spreads duplicate rows across tasks.
    texts = docs.select(
        doc_id(), *document_key(), readable_text(), spark_partition_id().alias("origin")
    )
    sorted_texts = texts.repartitionByRange(
        *DOCUMENT_KEY, "origin"
    ).sortWithinPartitions(*DOCUMENT_KEY)
    shards = sorted_texts.mapInArrow(
        write_shards, "shard string, n_records bigint, n_ids bigint"
    )
    # An unpartitioned window is safe here because there is only one small row per shard.
    cumulative_window = Window.orderBy("shard")
    manifest = shards.withColumns(
        {
            "first_record": F.sum("n_records").over(cumulative_window)
            - col("n_records"),
            "first_id": F.sum("n_ids").over(cumulative_window) - col("n_ids"),
        }
    )
    (folder / "manifest").write(manifest, mode="errorifexists")


def read_token_store(folder: Folder, shuffle_seed: int | None = None) -> DataFrame:
    """Read all records as `record_no`, `start` (global token offset), `doc_id` and `ids` (little-endian uint32).

    With `shuffle_seed`, records are returned in a random order determined by the seed and the partition
    count. Only index entries are shuffled, and each record is then fetched by offset. A corrupt or
    missing record fails the read.
    """
    uri = folder.task_uri()
    n_partitions = int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
    shards = folder.spark.read.parquet((folder / "manifest").path).repartitionByRange(
        n_partitions, "shard"
    )

    def read_indexes(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        return (
            _read_index(fs, root, shard)
            for batch in batches
            for shard in batch.to_pylist()
        )

    def fetch_records(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        for entries in batches:
            block_starts = np.flatnonzero(
                run_start_mask(np.cumsum(entries["size"]) // BLOCK_BYTES)
            ).tolist()
            for start, end in zip(block_starts, [*block_starts[1:], len(entries)]):
                yield _fetch_records(fs, root, entries.slice(start, end - start))

    if shuffle_seed is None:
        return shards.mapInArrow(
            lambda batches: fetch_records(read_indexes(batches)), _SEQUENCES_SCHEMA
        )
    index = shards.mapInArrow(
        read_indexes,
        "record_no bigint, start bigint, shard string, offset bigint, size bigint",
    )
    sort_key = xxhash64(lit(shuffle_seed), "record_no")
    return (
        index.repartition(n_partitions, sort_key)
        .sortWithinPartitions(sort_key)
        .mapInArrow(fetch_records, _SEQUENCES_SCHEMA)
    )


def _iter_framed_records(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[tuple[bytes, int]]:
    """Yield the framed record and token count for each row."""
    id_type = "<u2" if max(encoder.n_ids - 1, end_id) < 1 << 16 else "<u4"
    for block in split_text_batches(batches):
        ids, bounds = encoder.encode_with_end(block["text"], end_id)
        for document_id, token_ids in zip(
            block["doc_id"].to_pylist(), np.split(ids.astype(id_type), bounds[1:-1])
        ):
            yield records.frame(records.serialize(document_id, token_ids)), len(
                token_ids
            )


def _write_shard(
    fs: FileSystem, stem: str, framed: Iterable[tuple[bytes, int]], target_bytes: int
) -> tuple[int, int]:
    """Write records until the shard reaches `target_bytes`, then its index. Return the record and token counts."""
    index, offset, n_ids = [], 0, 0
    with fs.open_output_stream(f"{stem}.records", buffer_size=BLOCK_BYTES) as file:
        for record, n_tokens in framed:
            file.write(record)
            index.append((offset, len(record), n_ids))
            offset, n_ids = offset + len(record), n_ids + n_tokens
            if offset >= target_bytes:
                break
    with fs.open_output_stream(f"{stem}.index") as file:
        file.write(np.array(index, records.INDEX_ENTRY).tobytes())
    return len(index), n_ids


def _read_index(fs: FileSystem, root: str, shard: dict) -> pa.RecordBatch:
    with fs.open_input_stream(f"{root}/{shard['shard']}.index") as file:
        content = file.read()
    if len(content) != shard["n_records"] * records.INDEX_ENTRY.itemsize:
        raise ValueError(
            f"The index of {shard['shard']} doesn't list its {shard['n_records']} records."
        )
    index = np.frombuffer(content, records.INDEX_ENTRY)
    return pa.record_batch(
        {
            "record_no": shard["first_record"] + np.arange(len(index)),
            "start": shard["first_id"] + index["ids_before"],
            "shard": pa.repeat(shard["shard"], len(index)),
            "offset": index["offset"],
            "size": index["size"],
        }
    )


def _fetch_records(
    fs: FileSystem, root: str, entries: pa.RecordBatch
) -> pa.RecordBatch:
    """Fetch the records for the given index entries, coalescing contiguous records into a single read."""
    offsets = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    range_keys = list(
        zip(
            entries["shard"].to_pylist(),
            (offsets - lengths_to_offsets(sizes)[:-1]).tolist(),
        )
    )
    sequences = []
    for (shard, _), contiguous_rows in groupby(
        range(len(entries)), range_keys.__getitem__
    ):
        rows = list(contiguous_rows)
        with fs.open_input_file(f"{root}/{shard}.records") as file:
            data = memoryview(file.read_at(sizes[rows].sum(), offsets[rows[0]]))
        for offset, size in zip(offsets[rows].tolist(), sizes[rows].tolist()):
            try:
                sequences.append(records.deserialize(records.unframe(data[:size])))
            except ValueError as error:
                raise ValueError(
                    f"{shard}.records is damaged at byte {offset}: {error}"
                ) from error
            data = data[size:]
    doc_ids, ids = zip(*sequences)
    ids_uint32 = binary_array(
        np.concatenate(ids).astype("<u4"), lengths_to_offsets(list(map(len, ids)))
    )
    batch = entries.select(["record_no", "start"]).append_column(
        "doc_id", pa.array(doc_ids, pa.int64())
    )
    return batch.append_column("ids", ids_uint32)
