"""Check that approximate, model-based and nondeterministic jobs stay within tolerance of the exact results."""

import json
import math
import string
from collections import Counter

import numpy as np
import pytest

from platewise.plans.commands_sql import COMPLETE_COMMANDS
from platewise.plans.items_sql import KAKAOMAP_ITEMS
from platewise.plans.ratings_sql import SAVED_ROWS
from tests.models import accounts, pages
from tests.support import assert_same_rows, for_job, group_rows, deduplicate_rows, pick


def assert_close_counts(pairs):
    """Assert that at least 99% of estimates are within 5% of the exact count, and all are within 15%.

    Small counts use absolute tolerances of 2 and 3, respectively.
    """
    assert all(
        abs(estimate - exact) <= max(3, 0.15 * exact) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) > max(2, 0.05 * exact) for estimate, exact in pairs
    ) <= 0.01 * len(pairs)


def assert_same_keys(result, expected, columns):
    assert_same_rows(
        [pick(row, columns) for row in result], [pick(row, columns) for row in expected]
    )


@for_job("approx_distinct_reviews")
def test_distinct_review_counts_are_within_tolerance(tables, result):
    expected = tables.query(
        f"""WITH {SAVED_ROWS}
        SELECT place_id, coalesce(r.site, 'all') AS site, count(*) AS n, max(saved_at) AS last_saved_at FROM reviews r
        WHERE r.site IN ('kakaomap', 'navermap', 'diningcode') GROUP BY place_id, ROLLUP (r.site)"""
    )
    assert_same_keys(result, expected, "place_id site last_saved_at")
    pairs = zip(
        deduplicate_rows(result, "place_id site"),
        deduplicate_rows(expected, "place_id site"),
    )
    assert_close_counts(
        [(row["approx_reviews"], expected_row["n"]) for row, expected_row in pairs]
    )


@for_job("approx_active_emails")
def test_active_email_counts_are_within_tolerance(tables, result):
    activity = tables.query(
        f"WITH {COMPLETE_COMMANDS} SELECT DISTINCT issued_at::DATE AS activity_day, email FROM complete"
    )
    assert_same_keys(result, deduplicate_rows(activity, "activity_day"), "activity_day")

    def count_active_emails(last_day, n_days):
        return len(
            {
                row["email"]
                for row in activity
                if 0 <= (last_day - row["activity_day"]).days < n_days
            }
        )

    assert_close_counts(
        [
            (row[f"approx_{n}d"], count_active_emails(row["activity_day"], n))
            for row in result
            for n in (1, 7, 30)
        ]
    )


@for_job("approx_busy_emails")
def test_heavy_hitter_emails_are_within_error_bounds(tables, result):
    logins = tables.query(
        "SELECT DISTINCT seq, email FROM user_commands WHERE op = 'login' AND email IS NOT NULL"
    )
    counts = Counter(row["email"] for row in logins)
    total = len(logins)
    assert {email for email, n in counts.items() if n >= 0.001 * total} <= {
        row["email"] for row in result
    }
    for row in result:
        assert counts[row["email"]] >= 0.0008 * total
        assert abs(row["approx_logins"] - counts[row["email"]]) <= 0.0002 * total
        assert row["n_total"] == total


@for_job("approx_round_wait_quantiles")
def test_wait_quantiles_are_within_rank_error(tables, result):
    expected = tables.query(
        """WITH log AS (SELECT DISTINCT * FROM load_rounds)
        SELECT site, date_trunc('week', b.logged_at)::DATE AS week_start, count(*) AS n_waits,
               list_sort(list(date_diff('microsecond', a.logged_at, b.logged_at) / 1e6)) AS waits
        FROM log a JOIN log b USING (site, run_id)
        WHERE b.snapshot_seq = a.snapshot_seq + 1 AND b.logged_at >= a.logged_at GROUP BY ALL"""
    )
    assert_same_keys(result, expected, "site week_start n_waits")
    for row, exact in zip(
        deduplicate_rows(result, "site week_start"),
        deduplicate_rows(expected, "site week_start"),
    ):
        waits, n = exact["waits"], exact["n_waits"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            max_rank = min(n, math.ceil((quantile + 0.005) * n))
            assert waits[min_rank - 1] <= row[column] <= waits[max_rank - 1]


@for_job("approx_seen_reviews")
def test_seen_reviews_have_no_false_negatives_and_few_false_positives(tables, result):
    collected = tables.query(
        f"WITH {KAKAOMAP_ITEMS} SELECT DISTINCT place_id, date, content FROM kakaomap_items"
    )
    assert_same_keys(result, collected, "place_id date content")
    saved = tables.query(f"WITH {SAVED_ROWS} FROM reviews WHERE site = 'kakaomap'")
    saved_keys = set(group_rows(saved, "place_id date_text content"))
    flagged_keys = set(
        group_rows(
            [row for row in result if row["maybe_seen"] is not False],
            "place_id date content",
        )
    )
    all_keys = set(group_rows(result, "place_id date content"))
    assert all_keys & saved_keys <= flagged_keys
    assert len(flagged_keys - saved_keys) <= 5 + 0.01 * len(all_keys - saved_keys)


@for_job("stream_dedup_reviews")
def test_streaming_deduplication_keeps_a_source_item_rating(tables, result):
    items = tables.query(f"WITH {KAKAOMAP_ITEMS} FROM kakaomap_items")
    assert_same_keys(
        result, deduplicate_rows(items, "run_id date content"), "run_id date content"
    )
    assert set(group_rows(result, "run_id date content rating")) <= set(
        group_rows(items, "run_id date content rating")
    )


@for_job("site_adjusted_ratings")
def test_adjusted_ratings_match_closed_form_ridge_regression(tables, result):
    reviews = tables.query(f"WITH {SAVED_ROWS} FROM reviews WHERE stars IS NOT NULL")
    reviews_by_place = {
        place_id: rows for (place_id,), rows in group_rows(reviews, "place_id").items()
    }
    features = [*reviews_by_place, *{review["site"] for review in reviews}]
    design = np.array(
        [
            [name in (row["place_id"], row["site"]) for name in features]
            for row in reviews
        ],
        float,
    )
    design = design.reshape(len(reviews), len(features))
    stars = np.array([review["stars"] for review in reviews])
    mean = stars.sum() / max(len(stars), 1)
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(features)), design.T @ (stars - mean)
    )
    expected = [
        {
            "place_id": place_id,
            "n_rated": len(rows),
            "avg_stars": sum(row["stars"] for row in rows) / len(rows),
            "adjusted_stars": float(mean + effect),
        }
        for (place_id, rows), effect in zip(reviews_by_place.items(), effects)
    ]
    assert_same_rows(result, expected)


@for_job("predict_review_ratings")
def test_predictions_beat_mean_baseline_on_holdout_set(tables, result):
    reviews = tables.query(
        f"""WITH {SAVED_ROWS} SELECT *, CASE WHEN stars IS NULL THEN 'unrated'
        WHEN review_day < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS role FROM reviews WHERE content <> ''"""
    )
    train_stars = [row["stars"] for row in reviews if row["role"] == "train"]
    rows_to_score = [row for row in reviews if row["role"] != "train"]
    assert_same_keys(
        result, rows_to_score, "site place_id date_text content role stars"
    )
    assert all(0 <= row["predicted_stars"] <= 5 for row in result)
    assert len(group_rows(result, "site content predicted_stars")) == len(
        group_rows(result, "site content")
    )
    test_pairs = np.array(
        [
            (row["stars"], row["predicted_stars"])
            for row in result
            if row["role"] == "test"
        ]
    )
    if len(train_stars) >= 1000 and len(test_pairs) >= 200:
        stars, predicted = test_pairs.T
        assert np.linalg.norm(stars - predicted) <= 0.75 * np.linalg.norm(
            stars - np.mean(train_stars)
        )


@for_job("review_topics")
def test_topic_shares_sum_to_one_per_place(tables, result):
    expected = tables.query(
        rf"""WITH {SAVED_ROWS} SELECT place_id, count(*) AS n FROM reviews
        WHERE regexp_matches(replace(content, '더보기', ''), '[\p{{L}}\p{{Nd}}]') GROUP BY ALL"""
    )
    place_topics = group_rows(result, "place_id")
    assert_same_rows(
        [
            {"place_id": key[0], "n": sum(row["n_reviews"] for row in rows)}
            for key, rows in place_topics.items()
        ],
        expected,
    )
    for rows in place_topics.values():
        assert sum(row["share"] for row in rows) == pytest.approx(1)
        assert all(
            row["top_words"] and -1e-9 <= (row["avg_stars"] or 0) <= 5 + 1e-9
            for row in rows
        )


@for_job("normalize_international_emails")
def test_international_email_normalization_covers_both_request_logs(tables, result):
    expected = accounts.normalize_emails(
        tables, ("intl_requests", "user_requests"), accounts.international
    )
    assert_same_keys(result, expected, "raw_email email n_requests")
    assert all((row["email"] is None) != (row["error"] is None) for row in result)


@for_job("archive_snapshots")
def test_archive_reconstructs_every_page_and_deduplicates_long_spans(tables, result):
    pages.assert_archived(result, tables["snapshots"])


@for_job("infer_site_selectors")
def test_inferred_selectors_match_known_items_and_report_correct_counts(tables, result):
    def extract_item_texts(page, item_css, text_css):
        return {
            el: "".join(el.first(text_css).raw().split())
            for el in (page["tree"].select(item_css) if item_css else [])
        }

    selectors = {
        spec["site"]: (spec["item_selector"], spec["content_selector"])
        for spec in tables["site_specs"]
    }
    selectors |= {
        site: (pages.ITEM_SELECTORS[site], pages.CONTENT_SELECTORS[site])
        for site in pages.ITEM_SELECTORS
    }
    pages_by_site = group_rows(pages.parsed(tables), "site")
    assert sorted((row["site"],) for row in result) == sorted(pages_by_site)
    for row in result:
        site_pages = pages_by_site[row["site"],]
        inferred = [
            extract_item_texts(page, row["item_selector"], row["content_selector"])
            for page in site_pages
        ]
        texts = [text for page in inferred for text in page.values()]
        assert (row["n_pages"], row["n_items"], row["n_texts"]) == (
            len(site_pages),
            len(texts),
            sum(map(bool, texts)),
        )
        ground_truth = [
            extract_item_texts(page, *selectors.get(row["site"], (None, None)))
            for page in site_pages
        ]
        if len({text for page in ground_truth for text in page.values()}) >= 100:
            n_correct = sum(
                len(expected.items() & actual.items())
                for expected, actual in zip(ground_truth, inferred)
            )
            assert n_correct >= 0.95 * sum(map(len, ground_truth)), row
            assert n_correct >= 0.95 * sum(
                len(actual)
                for expected, actual in zip(ground_truth, inferred)
                if expected
            ), row


@for_job("erase_deleted_accounts")
def test_erasure_removes_only_deleted_accounts(tables, result):
    parsed = [
        {**row, "body": json.loads(row["body"])} if row["status"] == "cleaned" else row
        for row in result
    ]
    assert deduplicate_rows(parsed, "file_id") == deduplicate_rows(
        accounts.erase_deleted_accounts(tables), "file_id"
    )
    assert len(result) == len(tables["user_store_files"])


@for_job("similar_places")
def test_similar_places_have_exact_cosine_scores_and_high_recall(tables, result):
    counts = tables.query(rf"""WITH {SAVED_ROWS}, lowered AS (
            SELECT *, translate(content, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text FROM reviews)
        SELECT place_id, word, count(*) AS n
        FROM lowered, unnest(list_distinct(regexp_extract_all(text, '[\p{{L}}\p{{Nd}}]+'))) AS words(word)
        GROUP BY ALL""")
    places, place_indices = np.unique(
        [row["place_id"] for row in counts], return_inverse=True
    )
    words, word_indices = np.unique(
        [row["word"] for row in counts], return_inverse=True
    )
    tfidf = np.zeros((len(places), len(words)))
    tfidf[place_indices, word_indices] = [row["n"] for row in counts]
    tfidf *= np.log(len(places) / (tfidf > 0).sum(axis=0))
    tfidf /= np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)
    similarities = tfidf @ tfidf.T * (1 - np.eye(len(places)))
    neighbors_by_place = group_rows(result, "place_id")
    for place_id, exact_scores in zip(places.tolist(), similarities):
        neighbors = sorted(
            neighbors_by_place[place_id,],
            key=lambda row: (-row["similarity"], row["similar_place_id"]),
        )
        assert [row["similar_rank"] for row in neighbors] == list(
            range(1, 1 + min(5, (exact_scores > 0).sum()))
        )
        exact_scores = exact_scores[
            np.searchsorted(places, [row["similar_place_id"] for row in neighbors])
        ]
        assert [row["similarity"] for row in neighbors] == pytest.approx(
            exact_scores, abs=1e-10
        )
    top_scores = np.sort(similarities)[:, -5:]
    assert sum(row["similarity"] for row in result) >= 0.93 * top_scores.sum()
    thresholds = dict(zip(places.tolist(), top_scores.min(axis=1, initial=1)))
    assert sum(
        row["similarity"] >= thresholds[row["place_id"]] - 1e-9 for row in result
    ) >= 0.9 * len(result)
