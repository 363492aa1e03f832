"""Check the similarity join against a brute-force pairwise comparison of documents."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import jaccard_links, jobs
from platewise.llm.jobs_sql import SIMILARITY_CLASSES
from platewise.llm.minhash import Banding, compute_band_hashes, hash_shingles
from platewise.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    similarity_classes,
)
from platewise.llm.prefix_filter import find_candidate_groups
from platewise.llm.shared_grams import find_shared_ngrams
from platewise.llm.words import hash_words
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_prose,
)
from tests.support import assert_same_rows, collect_rows, collect_tuples


def five_grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows):
    """Return (doc_id, class_id, n_links) for each row, and a Counter of ids that counts each class once."""
    gram_sets = [five_grams(text) for _, text in rows]
    neighbors = [
        [j for j, b in enumerate(gram_sets) if 5 * len(a & b) >= 4 * len(a | b)]
        for a in gram_sets
    ]
    labels = [(doc_id is None, doc_id, index) for index, (doc_id, _) in enumerate(rows)]
    while (
        new_labels := [min(labels[j] for j in adjacent) for adjacent in neighbors]
    ) != labels:
        labels = new_labels
    classes = [
        (row[0], label[1], len(adjacent) - 1)
        for row, label, adjacent in zip(rows, labels, neighbors)
    ]
    return sorted(classes, key=repr), Counter(label[1] for label in set(labels))


@settings(deadline=None)
@given(st.lists(st.text("aAäÄ맛\0 \n\u3000", max_size=40), min_size=1, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["before", *texts]).slice(1))
    words = [word for text in texts for word in text.lower().split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


def test_word_hashes_ignore_bytes_past_end_of_text():
    followed_by_junk = pa.array([b"word ", b"\xff\xff"]).view(pa.string()).slice(0, 1)
    assert (
        hash_words(followed_by_junk)[0].tolist()
        == hash_words(pa.array(["word"]))[0].tolist()
    )


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert JaccardJoin().banding == Banding(46, 6)
    assert Banding.for_recall(0.8, 0.9999, 192) == Banding(31, 6)
    assert (
        Banding(31, 6).recall_at(0.8)
        >= 0.9999
        > max(Banding(30, 6).recall_at(0.8), Banding(27, 7).recall_at(0.8))
    )
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 20)


def test_band_collision_rate_matches_theory():
    word_lists = [random_prose(seed, 54).split() for seed in range(1500)]
    texts = [
        " ".join(words[start : start + 49]) for words in word_lists for start in (0, 5)
    ]
    hashes = compute_band_hashes(*hash_shingles(pa.array(texts), 5), Banding(31, 6))
    collisions = hashes[::2] == hashes[1::2]
    assert (
        collisions.mean() == pytest.approx(0.8**6, abs=0.01)
        and collisions.any(axis=1).mean() > 0.998
    )


def test_threshold_is_inclusive_and_classes_are_transitive(spark):
    words = random_prose(0, 80).split()
    rows = [
        (doc_id, " ".join(words[start : start + 49]))
        for doc_id, start in [(3, 0), (2, 5), (1, 10), (4, 16)]
    ]
    assert collect_tuples(similarity_classes(make_documents(spark, rows))) == [
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 1),
        (4, 4, 0),
    ]


def test_links_near_duplicates_in_scripts_without_spaces(spark):
    texts = [
        "".join(map(chr, random.Random(0).choices(range(first, first + 40), k=200)))
        for first in (0x4E00, 0x0E01)
    ]
    rows = enumerate([*texts, *(text[:100] + text[101:] for text in texts)])
    assert collect_tuples(similarity_classes(make_documents(spark, rows))) == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 0, 1),
        (3, 1, 1),
    ]


@pytest.mark.parametrize("join", [JaccardJoin(), JaccardJoin(block_texts=16)])
def test_large_groups_and_edge_cases_match_brute_force(splitting_spark, join):
    rows = [
        (doc_id, apply_random_edits(random_prose(-1, 200), 1 + doc_id % 5, doc_id))
        for doc_id in range(100)
    ]
    rows += [
        (doc_id, apply_random_edits(random_prose(doc_id // 3, 60), doc_id % 3, doc_id))
        for doc_id in range(100, 160)
    ]
    rows += [(doc_id, random_prose(-1, 200)) for doc_id in range(200, 240)]
    rows += [
        (doc_id, apply_random_edits(random_prose(-2, 400), 1, doc_id))
        for doc_id in range(300, 360)
    ]
    rows += [
        *edge_case_rows(),
        (500, "Two  WORDS"),
        (501, "two words"),
        (None, random_prose(-1, 201)),
    ]
    docs, (expected_classes, expected_ids) = make_documents(
        splitting_spark, rows
    ), brute_force(rows)
    assert collect_tuples(similarity_classes(docs, join)) == expected_classes
    if join == JaccardJoin():
        deduped_df = drop_near_duplicates(docs, join)
        assert (
            deduped_df.dtypes == docs.dtypes
            and Counter(row["doc_id"] for row in collect_rows(deduped_df))
            == expected_ids
        )


@pytest.fixture
def n_tiled(monkeypatch):
    """Record how many texts each join assigns to tiles, followed by the variant count if it hits an oversized group."""
    counts, original_tiles = [], jaccard_links._tiles

    def spy_tiles(positions):
        counts.append((tiles := original_tiles(positions)).count())
        return tiles

    monkeypatch.setattr(jaccard_links, "_tiles", spy_tiles)
    return counts


def test_links_thousands_of_near_identical_texts_without_pairwise_comparison(
    spark, n_tiled
):
    rows = [
        (doc_id, apply_random_edits(random_prose(-1, 200), 1, doc_id) + f" {doc_id}")
        for doc_id in range(3000)
    ]
    classes = similarity_classes(make_documents(spark, rows))
    assert collect_tuples(classes.groupBy("class_id", "n_links").count()) == [
        (0, 2999, 3000)
    ]
    assert n_tiled == [0]


def test_texts_sharing_only_boilerplate_skip_pairwise_comparison(spark, n_tiled):
    boilerplate = random_prose(5000, 170)
    join = JaccardJoin(block_texts=32)
    # Each pair of texts shares a unique phrase, so other texts cannot be collapsed with them as equivalent.
    rows = [
        (
            doc_id,
            f"{boilerplate} {random_prose(doc_id, 25)} {random_prose(doc_id // 2 + 0.5, 5)}",
        )
        for doc_id in range(3000)
    ]
    with_duplicate = similarity_classes(
        make_documents(spark, [*rows, (3000, rows[7][1] + " more")]), join
    )
    assert collect_tuples(
        with_duplicate.filter("n_links > 0 OR class_id != doc_id")
    ) == [(3000, 7, 1), (7, 7, 1)]
    with_hub = similarity_classes(
        make_documents(spark, [*rows, (3000, boilerplate)]), join
    )
    assert collect_tuples(with_hub.groupBy("class_id", "n_links").count()) == [
        (0, 1, 3000),
        (0, 3000, 1),
    ]
    assert (
        len(n_tiled) == 4
        and sum(n_tiled[:2]) < len(rows)
        and sum(n_tiled[2:]) < 10 * len(rows)
    )


def fill_template(template, positions, doc_id):
    """Replace the template's words at `positions` with words unique to this document."""
    return " ".join(
        f"field{doc_id}x{i}" if i in positions else word
        for i, word in enumerate(template.split())
    )


def test_links_of_equivalent_texts_match_brute_force(splitting_spark):
    template = random_prose(6000, 94)
    unrelated = random_prose(6001, 94)
    # Two texts using the first field set are exactly at the threshold. Those using the second link only to the template.
    fields = [
        (template, (20, 50)),
        (template, (10, 11, 12, 70)),
        (template, (30,)),
        (template, (20, 51)),
        (unrelated, (10, 11, 70)),
    ]
    rows = [
        (doc_id, fill_template(*fields[doc_id % 5], doc_id)) for doc_id in range(400)
    ]
    rows += [
        (400, template),
        (401, rows[5][1]),
        rows[6],
        (402, rows[9][1] + " more"),
        (403, f"{rows[14][1]} {random_prose(1, 22)}"),
    ]
    classes = similarity_classes(
        make_documents(splitting_spark, rows), JaccardJoin(block_texts=4)
    )
    assert collect_tuples(classes) == brute_force(rows)[0]


def test_tiling_of_loosely_similar_texts_scales_with_variants_not_rows(spark, n_tiled):
    template = random_prose(6000, 60)
    n_per_variant = 300
    rows = [
        (doc_id, fill_template(template, [10 + doc_id % 40], doc_id))
        for doc_id in range(40 * n_per_variant)
    ]
    classes = similarity_classes(make_documents(spark, rows))
    # Each text links to those whose field is at the same or an adjacent position.
    expected = [
        (0, 2 * n_per_variant - 1, 2 * n_per_variant),
        (0, 3 * n_per_variant - 1, 38 * n_per_variant),
    ]
    assert collect_tuples(classes.groupBy("class_id", "n_links").count()) == expected
    assert sum(n_tiled) <= 40 * JaccardJoin().banding.n_bands


def test_texts_with_word_substitutions_are_tiled_once_as_deltas_and_match_brute_force(
    spark, n_tiled
):
    rng = random.Random(0)
    words = random_prose(7000, 150).split()
    rows = []
    for doc_id in range(4000):
        substitutions = {
            position: f"other{rng.randrange(5)}"
            for position in rng.sample(range(150), 2)
        }
        rows.append(
            (
                doc_id,
                " ".join(
                    substitutions.get(position, word)
                    for position, word in enumerate(words)
                ),
            )
        )
    gram_sets = [five_grams(text) for _, text in rows]
    column_by_gram = {
        gram: column for column, gram in enumerate(set().union(*gram_sets))
    }
    incidence = np.zeros((len(rows), len(column_by_gram)), np.float32)
    for row, grams in enumerate(gram_sets):
        incidence[row, [column_by_gram[gram] for gram in grams]] = 1
    is_link = 9 * incidence @ incidence.T >= 4 * (
        incidence.sum(axis=1) + incidence.sum(axis=1)[:, None]
    )
    labels = np.arange(len(rows))
    while (
        (new_labels := np.where(is_link, labels, len(rows)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    expected = list(
        zip(range(len(rows)), labels.tolist(), (is_link.sum(axis=1) - 1).tolist())
    )
    assert (
        sorted(collect_tuples(similarity_classes(make_documents(spark, rows))))
        == expected
    )
    assert sum(n_tiled) < 3 * len(rows)


def make_templated_texts(seed, n_texts):
    """Generate texts from one or two shared passages plus up to 40 random words, adding a near-duplicate for some."""
    rng, texts = random.Random(seed), []
    while len(texts) < n_texts:
        passages = [
            random_prose(5000 + passage_id, 60)
            for passage_id in rng.choice([(1,), (1,), (2,), (1, 2)])
        ]
        texts.append(
            " ".join([*passages, random_prose(len(texts), rng.randint(0, 40))])
        )
        if rng.random() < 0.2:
            texts.append(apply_random_edits(texts[-1], rng.randint(1, 2), len(texts)))
    return list(enumerate(texts))


def test_oversized_candidate_groups_match_brute_force(splitting_spark):
    rows = make_templated_texts(0, 400)
    classes = similarity_classes(
        make_documents(splitting_spark, rows), JaccardJoin(block_texts=16)
    )
    assert collect_tuples(classes) == brute_force(rows)[0]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_linked_pairs_share_a_candidate_group(spark, threshold):
    rows = make_templated_texts(1, 300)
    texts = make_documents(spark, rows).selectExpr("doc_id AS node", "text")
    groups_df = find_candidate_groups(texts, find_shared_ngrams(texts, 5), threshold)
    by_node = {row["node"]: row for row in collect_rows(groups_df)}
    grams = [five_grams(text) for _, text in rows]
    links = [
        (a, b)
        for a, b in combinations(by_node, 2)
        if len(grams[a] & grams[b]) / len(grams[a] | grams[b]) >= threshold
    ]
    assert len(by_node) == len(rows) and links
    assert all(by_node[a]["family"] == by_node[b]["family"] for a, b in links)
    assert not any(
        by_node[a]["is_distinctive"] and by_node[b]["is_distinctive"] for a, b in links
    )
    assert any(row["is_distinctive"] for row in by_node.values())


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(similarity_classes(make_documents(spark, []))) == []


def test_job_matches_reference_sql(spark, sample_dir):
    expected = (
        duckdb.connect()
        .read_parquet(f"{sample_dir}/documents.parquet")
        .query("documents", SIMILARITY_CLASSES)
    )
    assert_same_rows(
        collect_rows(jobs.jaccard_join(spark, sample_dir)),
        expected.to_arrow_table().to_pylist(),
    )
