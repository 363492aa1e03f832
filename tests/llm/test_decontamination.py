"""Test leak detection against a reference edit distance, and check its recall on injected benchmark items."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import jobs
from platewise.llm.cgk import infix_distances
from platewise.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from platewise.llm.words import hash_words
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_prose,
    read_table_rows,
)
from tests.support import make_df, collect_rows, collect_tuples

ITEM_SCHEMA = "item_id bigint, text string, distance string"


def min_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_word != text_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=8),
    st.lists(st.integers(1, 3), min_size=1, max_size=14),
)
def test_infix_distances_match_reference(pattern, text):
    assert infix_distances(np.array([pattern]), np.array([text])).tolist() == [
        min_edit_distance(pattern, text)
    ]


def test_meets_recall_target_at_max_edits_without_false_positives(spark):
    items = [
        random_prose(-i - 0.5, length)
        for i, length in enumerate([8, 10, 15, 15, 25, 40, 64])
    ]
    rows, expected = [], {}
    for doc_id in range(1000):
        item = items[doc_id % len(items)]
        max_edits = len(item.split()) // 5
        variant = apply_random_edits(
            item, max_edits if doc_id < 800 else 2 * max_edits + 1, doc_id
        )
        rows.append(
            (
                doc_id,
                f"{random_prose(doc_id, doc_id % 3 * 9)} {variant} {random_prose(doc_id + 0.25, doc_id % 2 * 9)}",
            )
        )
        if (
            distance := min_edit_distance(item.split(), rows[-1][1].split())
        ) <= max_edits:
            expected[doc_id] = [{"item_id": doc_id % len(items), "distance": distance}]
    results = collect_rows(
        find_leaks(
            make_documents(spark, rows), make_df(spark, enumerate(items), ITEM_SCHEMA)
        )
    )
    detected = {row["doc_id"]: row["leaks"] for row in results if row["contaminated"]}
    assert len(results) == len(rows) and all(
        expected.get(doc_id) == leaks for doc_id, leaks in detected.items()
    )
    assert len(detected) >= 0.99 * len(expected)


def test_meets_recall_target_for_each_edit_type(spark):
    rng = random.Random(0)
    items = [random_prose(i + 0.5, 60).split() for i in range(500)]
    rows = []
    for (n_deleted, n_inserted), distribution in product(
        [(1, 0), (0, 1), (1, 1)], ["even", "random", "burst"]
    ):
        for item in items:
            start, variant = rng.randrange(49), list(item)
            positions = {
                "even": range(4, 60, 5),
                "random": rng.sample(range(60), 12),
                "burst": range(start, start + 12),
            }
            for pos in sorted(positions[distribution], reverse=True):
                variant[pos : pos + n_deleted] = [f"new{pos}"] * n_inserted
            rows.append(
                (
                    len(rows),
                    " ".join([random_prose(len(rows), len(rows) % 2 * 20), *variant]),
                )
            )
    result_df = find_leaks(
        make_documents(spark, rows),
        make_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
    )
    hits_by_case = Counter(
        doc_id // 500
        for doc_id, ids in collect_tuples(result_df, "doc_id", "leaks.item_id")
        if ids
    )
    assert len(hits_by_case) == 9 and min(hits_by_case.values()) >= 0.99 * 500


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(broadcast_words=0)]
)
def test_matches_brute_force_across_item_lengths(spark, search):
    items = [
        random_prose(length, length) for length in (1, 2, 3, 4, 5, 7, 64, 65, 640)
    ] + ["a b " * 6, "a a b a a c a"]
    rng, texts = random.Random(0), [" ".join(items[-3].split()[:64])]
    for seed, words in enumerate(map(str.split, items)):
        first_half = " ".join(words[: len(words) // 2])
        variants = [
            first_half,
            *(
                apply_random_edits(items[seed], len(words) // n, seed)
                for n in (999, 6, 2)
            ),
        ]
        texts += [
            f"{random_prose(seed + 0.5, seed % 2 * 30)} {variant}"
            for variant in variants
        ]
    texts += [" ".join(rng.choices("aabc", k=30)) for _ in range(40)]
    expected = {
        (doc_id, item_id, distance)
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        if (distance := min_edit_distance(item.split(), text.split()))
        <= len(item.split()) // 5
    }
    result_df = find_leaks(
        make_documents(spark, enumerate(texts)),
        make_df(spark, enumerate(items), ITEM_SCHEMA),
        search,
    )
    assert (
        set(collect_tuples(result_df.selectExpr("doc_id", "inline(leaks)"))) == expected
    )


def test_searches_highly_repetitive_text_in_batches(spark):
    docs = make_documents(spark, [(1, "a " * 60_000 + "b c")])
    result_df = find_leaks(
        docs, make_df(spark, [(1, "a " * 40), (2, "a " * 30 + "b c")], ITEM_SCHEMA)
    )
    assert collect_tuples(result_df, "leaks.distance") == [([0, 0],)]


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(broadcast_words=100)]
)
def test_handles_edge_case_items_and_documents(spark, search):
    item = random_prose(1, 20, "de")
    long_item = random_prose(2, 500)
    words = item.split()
    items = [
        (1, item),
        (1, item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    rows = [
        (
            1,
            random_prose(3, 30_000)
            + " “"
            + ",\n".join(word.replace("ä", "Ä").replace("e", "E") for word in words)
            + "”",
        ),
        (2, apply_random_edits(long_item, 100, 0)),
        (None, item),
        (4, "this is too short"),
        (7, "short, too"),
        (5, " ".join(words[:10])),
        (6, " ".join(words[10:])),
        *edge_case_rows(),
    ]
    docs = make_documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    benchmark = make_df(spark, items, ITEM_SCHEMA)
    result_df = find_leaks(docs, benchmark, search)
    assert result_df.count() == len(rows)
    expected_leaks = [(1, [1]), (2, [None]), (4, [5]), (None, [1])]
    assert (
        collect_tuples(result_df.filter("contaminated"), "doc_id", "leaks.item_id")
        == expected_leaks
    )
    clean_df = drop_contaminated(docs, benchmark, search)
    assert clean_df.dtypes == docs.dtypes and collect_tuples(
        clean_df, "doc_id", "text"
    ) == sorted(rows[4:], key=repr)


@settings(deadline=None)
@given(
    st.lists(st.text("aÄ맛Ａ🦄のカ一鿿กກក ,。，", max_size=30), min_size=1, max_size=4)
)
def test_fine_tokenization_splits_on_punctuation_and_ideographs(texts):
    words = [re.findall("[のカ一鿿กກក]|[aä맛ａ🦄]+", text.lower()) for text in texts]
    actual = hash_words(pa.array(texts), fine=True)
    expected = hash_words(pa.array(map(" ".join, words), pa.string()))
    assert [part.tolist() for part in actual] == [part.tolist() for part in expected]


@pytest.mark.parametrize(
    "script", [range(0x4E00, 0x5000), range(0x0E01, 0x0E2F)], ids=["Chinese", "Thai"]
)
def test_detects_embedded_items_in_scripts_without_spaces(spark, script):
    def random_chars(seed, length):
        return "".join(map(chr, random.Random(seed).choices(script, k=length)))

    item = random_chars(0, 30)
    variants = [
        item,
        f"{item[:9]}，{item[9:]}！",
        f"{item[:10]}の{item[11:20]}{item[21:]}",
        item[:15],
    ]
    rows = [
        (doc_id, random_chars(1, 50) + variant + random_chars(2, 50))
        for doc_id, variant in enumerate(variants)
    ]
    result_df = find_leaks(
        make_documents(spark, rows), make_df(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert collect_tuples(result_df, "doc_id", "leaks.distance") == [
        (0, [0]),
        (1, [0]),
        (2, [2]),
        (3, []),
    ]


def test_empty_tables(spark):
    assert (
        collect_rows(
            find_leaks(
                make_documents(spark, []),
                make_df(spark, [(1, random_prose(1, 20))], ITEM_SCHEMA),
            )
        )
        == []
    )
    for items in ([], [(1, None)]):
        assert collect_tuples(
            find_leaks(
                make_documents(spark, [(1, None)]), make_df(spark, items, ITEM_SCHEMA)
            )
        ) == [(1, False, [])]


def test_job_detects_all_verbatim_items_and_reports_exact_distances(spark, sample_dir):
    items = {
        row["item_id"]: row["text"] for row in read_table_rows(sample_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }

    def tokenize(text):
        return "".join(char if char.isalnum() else " " for char in text.lower()).split()

    results = collect_rows(jobs.benchmark_leaks(spark, sample_dir))
    assert len(results) == len(texts) and any(row["contaminated"] for row in results)
    for row in results:
        text, leaks = texts[row["doc_id"]], {
            leak["item_id"]: leak["distance"] for leak in row["leaks"]
        }
        assert {item_id for item_id, item in items.items() if item in text} <= set(
            leaks
        )
        assert all(
            min_edit_distance(tokenize(items[item_id]), tokenize(text)) == distance
            for item_id, distance in leaks.items()
        )
