"""Tests for review table maintenance and the review models. All reviews are synthetic."""

from collections import Counter
from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import day, raise_error

from platewise.plans.ratings import predict_review_ratings, site_adjusted_ratings
from platewise.plans.recrawls import append_new_reviews
from platewise.reviews.rating_model import train_model
from platewise.reviews.recrawls import MasterTable
from platewise.reviews.similar_places import most_similar_places
from platewise.reviews.topics import TopicModel
from tests.support import InputTables, make_df, collect_rows, collect_tuples

TOKENIZED_SCHEMA = "review_no bigint, subject string, words array<string>"


def saved(run_id, content, rating="4", **overrides):
    row = {
        "site": "kakaomap",
        "place_id": 1,
        "row_no": 0,
        "saved_at": datetime(2025, 1, 1 + run_id % 28),
    }
    return {**row, "run_id": run_id, "content": content, "rating": rating, **overrides}


def test_merge_is_order_independent_and_failed_merge_leaves_table_intact(spark, out):
    older_df = make_df(
        spark, [saved(1, "a", "2"), saved(1, "gone", row_no=1)], "saved_reviews"
    )
    newer_df = make_df(
        spark, [saved(2, "a", None), saved(2, "a", "5", row_no=1)], "saved_reviews"
    )
    for batch_df in (newer_df, older_df, newer_df):
        MasterTable(out).merge(batch_df)
    with pytest.raises(PySparkException):
        MasterTable(out).merge(
            older_df.repartition(2).withColumn(
                "rating", raise_error("content").cast("string")
            )
        )
    seen_day_cols = day("first_seen"), day("last_seen")
    assert collect_tuples(
        MasterTable(out).read(), "content", "rating", "last_run_id", *seen_day_cols
    ) == [
        ("a", "", 2, 2, 3),
        ("gone", "4", 1, 2, 2),
    ]


def test_new_reviews_are_appended_only_once(spark, tmp_path, out):
    item = {
        "run_id": 9,
        "snapshot_seq": 0,
        "site": "kakaomap",
        "place_id": 1,
        "rating_texts": ["1"],
    }
    items = [
        {**item, "item_pos": n, "content_nodes": [(text, "text")]}
        for n, text in enumerate(["known", "new", "new"])
    ]
    InputTables.create(tmp_path, review_items=items, saved_reviews=[saved(1, "known")])
    for _ in range(2):
        assert collect_tuples(
            append_new_reviews(spark, str(tmp_path), out.path), "content"
        ) == [("new",)]


def test_adjusted_ratings_correct_for_site_bias(spark, tmp_path, out):
    listings = [
        (1, "harsh", "3"),
        (1, "lenient", "5"),
        (2, "harsh", "3.5"),
        (3, "lenient", "4.5"),
    ]
    rows = [
        saved(n, str(n), stars, place_id=place, site=site)
        for n, (place, site, stars) in enumerate(listings * 100)
    ]
    InputTables.create(tmp_path, saved_reviews=rows)
    adjusted = dict(
        collect_tuples(
            site_adjusted_ratings(spark, str(tmp_path), out.path),
            "place_id",
            "adjusted_stars",
        )
    )
    assert adjusted[2] > adjusted[1] > adjusted[3]
    effects = dict(
        collect_tuples(
            spark.read.parquet((out / "site_effects").path), "site", "effect"
        )
    )
    assert effects["lenient"] - effects["harsh"] == pytest.approx(2, abs=0.2)


def test_predictions_ignore_test_labels_and_report_rmse(spark, tmp_path, out):
    train_rows = [
        saved(n, f"{word} dish{n}", stars, date_text="2024.1.1.")
        for n, (word, stars) in enumerate([("good", "5"), ("bad", "1")] * 50)
    ]
    predictions = []
    for test_rating in ("1", "5"):
        InputTables.create(
            tmp_path,
            saved_reviews=[
                *train_rows,
                saved(200, "good", test_rating, date_text="2025.1.1."),
                saved(201, "bad", ""),
            ],
        )
        predictions.append(
            dict(
                collect_tuples(
                    predict_review_ratings(spark, str(tmp_path), out.path),
                    "role",
                    "predicted_stars",
                )
            )
        )
    assert predictions[0] == predictions[1]
    assert predictions[0]["test"] > 4 and predictions[0]["unrated"] < 2
    (metrics,) = collect_rows(spark.read.parquet((out / "rating_errors").path))
    assert metrics == {
        "n_test": 1,
        "model_rmse": pytest.approx(5 - predictions[0]["test"]),
        "mean_rmse": 2.0,
    }


def test_predictions_are_null_without_training_data(spark, tmp_path):
    InputTables.create(tmp_path, saved_reviews=[saved(1, "undated")])
    assert collect_tuples(
        predict_review_ratings(spark, str(tmp_path)), "role", "predicted_stars"
    ) == [("test", None)]


def test_topic_model_recovers_synthetic_topics_and_labels_unseen_reviews(spark):
    rng = Random(0)
    subjects = ["bread", "price", "queue", "staff"]

    def make_review(subject):
        common_words = rng.choices(
            [f"word{n}" for n in range(60)], [1 / (n + 1) for n in range(60)], k=8
        )
        return subject, list(
            {*common_words, *(f"{subject}{rng.randrange(10)}" for _ in range(3))}
        )

    train_df, test_df = (
        make_df(
            spark,
            [(i, *make_review(s)) for i, s in enumerate(subjects * n)],
            TOKENIZED_SCHEMA,
        )
        for n in (300, 50)
    )
    model = TopicModel.fit(train_df, n_topics=4, max_passes=20)
    topic_subjects = [{word[:-1] for word in words} for words in model.top_words[1:]]
    assert sorted(map(sorted, topic_subjects)) == [[subject] for subject in subjects]
    labelled = collect_tuples(model.mixes(test_df), "subject", "mix")
    match_counts = Counter(
        topic_subjects[mix.index(max(mix)) - 1] == {subject}
        for subject, mix in labelled
    )
    assert match_counts[True] >= 0.98 * len(labelled)


def test_topic_model_recovers_rare_word_topic_in_large_vocabulary(spark):
    rng = Random(0)
    common_words = [f"word{n}" for n in range(2000)]
    rare_words = [f"rare{n}" for n in range(10)]
    reviews = [rng.sample(common_words, 12) for _ in range(8000)]
    reviews += [
        rng.sample(common_words, 2) + rng.sample(rare_words, 4) for _ in range(40)
    ]
    words_by_frequency = [
        word
        for word, _ in Counter(
            word for words in reviews for word in words
        ).most_common()
    ]
    assert min(map(words_by_frequency.index, rare_words)) > 1900
    model = TopicModel.fit(
        make_df(
            spark,
            [(n, None, words) for n, words in enumerate(reviews)],
            TOKENIZED_SCHEMA,
        ),
        n_topics=2,
    )
    assert sorted(model.top_words[1]) == rare_words


def test_fit_raises_when_model_does_not_converge(spark):
    rows = [([f"w{n % 7}", f"v{n % 3}"], float(n % 5)) for n in range(40)]
    train_df = make_df(spark, rows, "terms array<string>, stars double")
    assert train_model(train_df, 40).stages[-1].summary.totalIterations > 2
    with pytest.raises(RuntimeError, match="did not reach a tolerance"):
        train_model(train_df, 40, max_passes=2)
    with pytest.raises(RuntimeError, match="still turn"):
        TopicModel.fit(
            make_df(
                spark,
                [(n, None, row[0]) for n, row in enumerate(rows)],
                TOKENIZED_SCHEMA,
            ),
            2,
            max_passes=1,
        )


def test_exact_similarity_search_matches_brute_force(spark):
    term_matrix = np.random.default_rng(0).random((30, 40)) < 0.3
    rows = [
        (place_id, " ".join(f"w{word}" for word in np.flatnonzero(row)))
        for place_id, row in enumerate(term_matrix)
    ]
    weights = term_matrix * np.log(30 / term_matrix.sum(axis=0))
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    neighbors = np.argsort(-(weights @ weights.T))[:, 1:3].tolist()
    result_df = most_similar_places(
        make_df(spark, rows, "place_id bigint, content string"),
        2,
        min_quality=1,
        n_audited=16,
    )
    expected = [
        (place_id, rank + 1, neighbor_id)
        for place_id, ids in enumerate(neighbors)
        for rank, neighbor_id in enumerate(ids)
    ]
    assert (
        sorted(
            collect_tuples(result_df, "place_id", "similar_rank", "similar_place_id")
        )
        == expected
    )


def test_similar_places_are_exact_across_blocks_with_rare_words_and_ties(
    spark, monkeypatch
):
    monkeypatch.setattr("platewise.reviews.similar_places._BLOCK_PLACES", 70)
    term_matrix = (
        np.random.default_rng(0).random((200, 400)) < 0.4 / np.arange(1, 401) ** 0.7
    )
    term_matrix[:12] = term_matrix[12]
    term_matrix = term_matrix[term_matrix.any(axis=1)][:, term_matrix.any(axis=0)]
    rows = [
        (place_id, " ".join(f"w{word}" for word in np.flatnonzero(row)))
        for place_id, row in enumerate(term_matrix)
    ]
    weights = term_matrix * np.log(len(term_matrix) / term_matrix.sum(axis=0))
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    expected = [
        (
            place_id,
            rank + 1,
            neighbor_id,
            pytest.approx(similarities[neighbor_id], abs=1e-11),
        )
        for place_id, similarities in enumerate(
            (weights @ weights.T * (1 - np.eye(len(term_matrix)))).round(12)
        )
        for rank, neighbor_id in enumerate(
            np.argsort(-similarities, kind="stable")[:5].tolist()
        )
        if similarities[neighbor_id] > 0
    ]
    result_df = most_similar_places(
        make_df(spark, rows, "place_id bigint, content string"), n_audited=16
    )
    assert (
        sorted(
            collect_tuples(
                result_df, "place_id", "similar_rank", "similar_place_id", "similarity"
            )
        )
        == expected
    )
