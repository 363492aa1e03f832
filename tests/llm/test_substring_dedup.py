"""Check suffix sorting against `sorted`, and substring deduplication against a brute-force set of all windows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import jobs, substring_dedup
from platewise.llm.anchors import find_anchor_runs
from platewise.llm.arrays import lengths_to_offsets
from platewise.llm.substring_dedup import remove_repeated_strings
from platewise.llm.suffix_sort import compute_lcp_array, build_suffix_array
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_prose,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        results[doc_id, text] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\1+", duplicate_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        }
    return [results[row] for row in rows]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=120).map(bytes),
    st.sampled_from([3, 8, 21, 200]),
)
def test_suffix_array_is_sorted_and_lcp_array_is_exact(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    expected_lcp = [
        max(
            n
            for n in range(min(len(previous), len(current)) + 1)
            if previous[:n] == current[:n]
        )
        for previous, current in zip([b"", *prefixes], prefixes)
    ]
    assert sorted(suffixes) == list(range(len(text))) and padded == sorted(padded)
    assert compute_lcp_array(data, suffixes, depth).tolist() == expected_lcp


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.text("abc", max_size=30), st.integers(1, 30)),
        min_size=1,
        max_size=3,
    ),
    st.integers(8, 40),
)
def test_anchor_runs_cover_each_window_once_and_expose_all_duplicates(patterns, width):
    texts = [(pattern * n_repeats).encode() for pattern, n_repeats in patterns]
    batches = find_anchor_runs(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
        width,
    )
    runs = [run for batch in batches for run in zip(*batch)]
    positions = []
    anchors_by_window = defaultdict(list)
    for text_index, run_start, n_windows, anchor in runs:
        for start in range(run_start, run_start + n_windows):
            positions.append((text_index, start))
            anchors_by_window[texts[text_index][start : start + width]].append(anchor)
    n_runs = Counter(anchor for *_, anchor in runs)
    assert positions == [
        (index, start)
        for index, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]
    assert all(
        len(set(anchors)) == 1 and (len(anchors) == 1 or n_runs[anchors[0]] > 1)
        for anchors in anchors_by_window.values()
    )


def test_removes_only_later_occurrences_of_a_full_window(spark):
    passage = random_prose(1, 40)[:100]
    rows = [
        (5, f"<{passage}>"),
        (2, f"[{passage}]"),
        (7, f"({passage[:99]})"),
        (8, passage[:50]),
        (9, passage[50:]),
    ]
    docs = make_documents(spark, [*rows, (10, "z" * 101)])
    result = {row["doc_id"]: row for row in collect_rows(remove_repeated_strings(docs))}
    assert (result[5]["spans"], result[5]["kept"]) == (
        [{"start": 1, "end": 101}],
        b"<>",
    )
    assert result[10]["kept"] == b"z"
    assert not any(result[doc_id]["spans"] for doc_id in (2, 7, 8, 9))


@pytest.mark.parametrize("width, crowd", [(100, 16_384), (100, 3), (12, 50)])
def test_concatenated_fragments_and_edge_cases_match_brute_force(
    spark, monkeypatch, width, crowd
):
    monkeypatch.setattr(substring_dedup, "_SHARD_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "_COMBINE_BYTES", 20_000)
    rng = random.Random(width)
    source = random_prose(0, 300, "de")

    def make_fragment():
        start = rng.randrange(len(source))
        return rng.choice(
            [
                source[start : start + rng.randint(80, 260)],
                random_prose(rng.random(), 5),
                "ab" * 70,
            ]
        )

    rows = [
        (doc_id, "".join(make_fragment() for _ in range(4)))
        for doc_id in rng.sample(range(800), 150)
    ]
    rows += [
        *edge_case_rows(),
        (950, random_prose(904, 30_000)[100_000:160_000]),
        (951, "\0" * 500),
        (952, "abc" * 50_000),
    ]
    assert_same_rows(
        collect_rows(
            remove_repeated_strings(make_documents(spark, rows), width, crowd)
        ),
        brute_force(rows, width),
    )


def test_skew_handling_for_a_frequent_passage_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SKEW_SAMPLE", 1.0)
    rows = [
        (
            doc_id,
            f"{random_prose(doc_id, 3)} {random_prose(-1, 20)} {random_prose(doc_id + 0.5, 3)}",
        )
        for doc_id in range(400)
    ]
    assert_same_rows(
        collect_rows(remove_repeated_strings(make_documents(spark, rows))),
        brute_force(rows, 100),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_strings(make_documents(spark, []))) == []


def test_job_matches_brute_force(spark, sample_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force(
            [
                (row["doc_id"], row["text"])
                for row in read_table_rows(sample_dir, "documents")
            ],
            100,
        )
    ]
    assert_same_rows(collect_rows(jobs.suffix_array_dedup(spark, sample_dir)), expected)
