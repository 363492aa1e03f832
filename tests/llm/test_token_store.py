"""Tests for token records: binary format, exact round trips, and detection of injected corruption."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from platewise.llm import jobs, records
from platewise.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import (
    make_documents,
    library_ids,
    edge_case_rows,
    random_prose,
    read_table_rows,
)
from tests.support import collect_rows, collect_tuples


def stored_ids(text, end_id=2):
    return np.array([*library_ids(text), end_id], "<u4").tobytes()


def test_record_stores_length_and_payload_with_masked_checksums():
    # The CRC-32 of these nine digits is 0xCBF43926, which becomes 0x724D97E8 when rotated.
    record = records.frame(b"123456789")
    assert struct.unpack("<Q4x9sI", record) == (
        9,
        b"123456789",
        (0x724D97E8 + 0xA282EAD8) % 2**32,
    )
    assert records.unframe(record) == b"123456789"


def test_detects_corruption_and_truncation_at_every_offset():
    record = records.frame(b"payload")
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(ValueError):
                records.unframe(corrupted)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order(spark, out, end_id):
    rows = [
        (doc_id, random_prose(doc_id, doc_id % 40)) for doc_id in range(200, 0, -1)
    ] + edge_case_rows()
    store = out / "a b%"
    write_token_store(
        make_documents(spark, rows), store, end_id=end_id, shard_bytes=3000
    )
    actual = sorted(
        collect_rows(read_token_store(store)), key=lambda row: row["record_no"]
    )
    assert [row["record_no"] for row in actual] == list(range(len(rows)))
    assert [row["doc_id"] for row in actual] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None, None]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(len(row["ids"]) // 4 for row in actual[:-1]),
    ]
    expected = [(doc_id, stored_ids(text, end_id)) for doc_id, text in rows]
    assert sorted(((row["doc_id"], row["ids"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )


def test_shuffled_read_is_a_permutation_determined_by_seed(spark, out):
    write_token_store(
        make_documents(
            spark, [(doc_id, random_prose(doc_id, 9)) for doc_id in range(60)]
        ),
        out,
    )
    unshuffled, shuffled, same_seed, other_seed = (
        collect_rows(read_token_store(out, seed)) for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed and unshuffled != shuffled != other_seed
    assert sorted(shuffled, key=lambda row: row["record_no"]) == unshuffled


def test_read_ignores_failed_attempt_files_and_raises_on_corruption(spark, out):
    write_token_store(make_documents(spark, [(1, "some text")]), out)
    (shard,) = Path(out.path).glob("*.records")
    shard.with_name("shard-00000000-00000-unfinished.records").write_bytes(
        b"half a rec"
    )
    assert collect_tuples(read_token_store(out), "doc_id", "ids") == [
        (1, stored_ids("some text"))
    ]
    shard.write_bytes(shard.read_bytes()[:-5] + b"\xff" * 5)
    with pytest.raises(PythonException, match="damaged at byte 0"):
        read_token_store(out).collect()


def test_empty_store_can_be_read_but_not_overwritten(spark, out):
    write_token_store(make_documents(spark, []), out)
    assert collect_rows(read_token_store(out)) == []
    with pytest.raises(FileExistsError):
        write_token_store(make_documents(spark, [(1, "text")]), out)


def test_job_matches_tokenizer_library(spark, sample_dir):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = stored_ids(row["text"])
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(collect_tuples(jobs.token_records(spark, sample_dir))) == expected
