"""Test each report on small inputs against hand-computed results. All reviews and accounts are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from platewise.cli import JOBS
from tests.support import InputTables, collect_tuples

MONDAY = datetime(2025, 3, 3, 12)
ANN = {"email": "ann@example.com", "password": "right", "username": "Ann"}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given rows and collects the requested columns."""

    def run_job(job, columns, **rows_by_table):
        return collect_tuples(
            JOBS[job](spark, str(InputTables.create(tmp_path, **rows_by_table).path)),
            *columns.split(),
        )

    return run_job


def saved(*reviews):
    """Build `saved_reviews` rows that default to distinct reviews from a single run."""
    defaults = {"run_id": 1, "site": "kakaomap", "place_id": 1, "saved_at": MONDAY}
    return [
        {**defaults, "row_no": n, "content": f"#{n}", **review}
        for n, review in enumerate(reviews)
    ]


def make_commands(*steps):
    return [
        {**ANN, "seq": seq, "op": op, "issued_at": MONDAY, **fields}
        for seq, (op, fields) in enumerate(steps)
    ]


def after(**offset):
    return {"issued_at": MONDAY + timedelta(**offset)}


def test_median_of_even_count_averages_middle_values(report):
    rows = saved(
        {"rating": "5", "content": "re-rated", "run_id": 0},
        {"rating": "2", "content": "re-rated"},
        *({"rating": rating} for rating in ("3", "4", "5", "45")),
        {"rating": "1", "site": "navermap"},
        {"rating": "1", "site": "other"},
    )
    columns = "site n_reviews n_rated avg_stars median_stars n_low n_high"
    assert report("place_rating_summary", columns, saved_reviews=rows * 2) == [
        ("all", 6, 5, 3.0, 3.0, 2, 2),
        ("kakaomap", 5, 4, 3.5, 3.5, 1, 2),
        ("navermap", 1, 1, 1.0, 1.0, 1, 0),
    ]


def test_three_month_rolling_window_includes_empty_months(report):
    reviews = [
        ("2024.12.31.", "1"),
        ("2025.2.1.", "4"),
        ("2025.2.28.", "4"),
        ("2025.3.1.", ""),
        ("2025.2.29.", "5"),
    ]
    rows = saved(*({"date_text": day, "rating": rating} for day, rating in reviews))
    columns = "review_month avg_stars avg_stars_3m n_reviews_total"
    assert report("monthly_rating_trend", columns, saved_reviews=rows) == [
        (date(2024, 12, 1), 1.0, 1.0, 1),
        (date(2025, 2, 1), 4.0, 3.0, 3),
        (date(2025, 3, 1), None, 4.0, 4),
    ]


def test_missing_visit_tags_form_a_separate_group(report):
    reviews = [("lunch", "5"), (None, "2"), ("", "")]
    rows = saved(
        *(
            {"site": "navermap", "visit_time": tag, "rating": stars}
            for tag, stars in reviews
        ),
        {"rating": "1"},
    )
    cube = report(
        "visit_tag_ratings",
        "grouped_by visit_time wait_time n_reviews avg_stars",
        saved_reviews=rows,
    )
    assert len(cube) == 12 and [
        row for row in cube if row[0] in ("", "visit_time", "wait_time")
    ] == [
        ("", "*", "*", 3, 3.5),
        ("visit_time", "", "*", 2, 2.0),
        ("visit_time", "lunch", "*", 1, 5.0),
        ("wait_time", "*", "", 3, 3.5),
    ]


def test_keyword_requires_five_high_or_low_rated_reviews(report):
    texts = [("4", "Warm warm bread")] * 4 + [
        ("2", "warm"),
        ("1", ""),
        ("3", "bread"),
        ("5", "!"),
    ]
    rows = saved(
        *(
            {"rating": stars, "content": text, "date_text": str(n)}
            for n, (stars, text) in enumerate(texts)
        )
    )
    lift = pytest.approx((5 / 7) / (2 / 4))
    assert report("rating_keywords", "word n_high n_low lift", saved_reviews=rows) == [
        ("warm", 4, 1, lift)
    ]


def test_cross_site_duplicate_requires_twenty_non_whitespace_characters(report):
    rows = saved(
        {"content": "twenty letters are here", "rating": "2", "date_text": "2025.1.9."},
        {
            "content": "twenty\nlettersare　here",
            "site": "diningcode",
            "rating": "5",
            "date_text": "2025.1.2.",
        },
        {"content": "Twenty letters are here", "site": "navermap"},
        {"content": "twenty letters are here", "site": "navermap", "place_id": 2},
        *(
            {"content": "nineteen letters here", "site": site}
            for site in ("kakaomap", "navermap")
        ),
    )
    assert report("cross_site_reviews", "", saved_reviews=rows) == [
        (
            1,
            "twentylettersarehere",
            ["diningcode", "kakaomap"],
            2,
            date(2025, 1, 2),
            2.0,
            5.0,
        )
    ]


def test_recrawl_is_compared_with_previous_crawl_by_save_time(report):
    crawls = [(9, 0, "a4 b4"), (3, 1, "a5 a4 c1"), (4, 1, "a5 b4 c1")]
    rows = saved(
        *(
            {
                "run_id": run_id,
                "saved_at": MONDAY + timedelta(days=day),
                "content": review[0],
                "rating": review[1],
            }
            for run_id, day, reviews in crawls
            for review in reviews.split()
        )
    )
    assert report(
        "recrawl_changes",
        "run_id prev_run_id content change old_rating new_rating",
        saved_reviews=rows,
    ) == [
        (3, 9, "a", "rerated", "4", "5"),
        (3, 9, "b", "removed", "4", None),
        (3, 9, "c", "added", None, "1"),
        (4, 3, "b", "added", None, "4"),
    ]


def test_listing_is_due_for_recrawl_after_more_than_thirty_calendar_days(report):
    ages = [(0, 0), (1, 30.4), (2, 30.6), (3, 50), (4, 50), (5, 31), (0, 99)]
    runs = [
        {
            "run_id": n,
            "site": "kakaomap",
            "place_id": place_id,
            "started_at": MONDAY - timedelta(days=age),
        }
        for n, (place_id, age) in enumerate(ages)
    ]
    columns = "queue_pos place_id days_since n_reviews"
    queue = report(
        "recrawl_due_listings",
        columns,
        crawl_runs=runs,
        saved_reviews=saved({"place_id": 5}) * 2,
    )
    assert queue == [(1, 5, 31, 1), (2, 3, 50, 0), (3, 4, 50, 0), (4, 2, 31, 0)]


def test_drift_alert_does_not_fire_at_exact_threshold(report):
    # Per site: (baseline age in days, today's item count, today's missing count). Each baseline is 10% missing.
    cases = {
        "exact": (7, 10, 4),
        "few": (7, 9, 9),
        "more": (7, 10, 5),
        "stale": (8, 10, 10),
    }
    items = [
        {
            "site": site,
            "run_id": age,
            "item_pos": n,
            "captured_at": MONDAY - timedelta(days=age),
            "rating_texts": [] if n < missing else ["5"],
        }
        for site, (baseline_age, n_items, n_missing) in cases.items()
        for age, total, missing in [(baseline_age, 10, 1), (0, n_items, n_missing)]
        for n in range(total)
    ]
    rows = report(
        "selector_drift_alerts",
        "field capture_day site baseline_share alert",
        review_items=items * 2,
    )
    assert [row[2:] for row in rows if row[:2] == ("rating", MONDAY.date())] == [
        ("exact", 0.1, False),
        ("few", 0.1, False),
        ("more", 0.1, True),
        ("stale", None, False),
    ]


def test_higher_patience_reaches_target_after_stalled_rounds(report):
    log = [
        {"site": "kakaomap", "run_id": run_id, "snapshot_seq": 2 * n, "n_new": n_new}
        for run_id, new_counts in enumerate([[100, 0, None, 400, 7], [5, 0]])
        for n, n_new in enumerate(new_counts)
    ]
    rows = report(
        "stop_rule_tuning",
        "patience n_target n_stalled total_rounds total_yield",
        load_rounds=log * 2,
    )
    assert rows == [
        (1, 0, 2, 4, 105),
        (2, 0, 1, 5, 105),
        *((patience, 1, 0, 6, 505) for patience in range(3, 9)),
    ]


def test_version_numbers_continue_after_account_deletion(report):
    log = make_commands(
        ("update_password", {"new_password": "right"}),
        ("register", {"password": "refused"}),
        ("delete", {}),
        ("update_password", {"new_password": "refused"}),
        ("register", {"password": "anew"}),
    )
    columns = "version_no password from_seq to_seq started_by ended_by"
    assert report(
        "account_history", columns, user_accounts=[ANN], user_commands=log * 2
    ) == [
        (1, "right", None, 0, "initial", "update_password"),
        (2, "right", 0, 2, "update_password", "delete"),
        (3, "anew", 4, None, "register", None),
    ]


def test_retention_weeks_start_on_monday_and_include_inactive_weeks(report):
    bob = {"email": "bob@example.com"}
    cy = {"email": "cy@example.com"}
    log = make_commands(
        ("register", bob),
        ("register", cy | after(days=6, hours=11)),
        ("login", cy | after(days=6, hours=12)),
        ("login", bob | after(days=7) | {"password": "wrong"}),
        ("login", after(days=14)),
    )
    rows = report("signup_retention", "", user_accounts=[ANN], user_commands=log)
    assert rows == [
        (MONDAY.date(), 0, 2, 0, 0.0),
        (MONDAY.date(), 1, 2, 1, 0.5),
        (MONDAY.date(), 2, 2, 0, 0.0),
    ]


def test_failed_login_streak_requires_five_failures(report):
    def bad_logins(passwords):
        return [("login", {"password": password}) for password in passwords]

    log = make_commands(
        *bad_logins("abcd"),
        ("login", {}),
        *bad_logins("aab"),
        ("register", {}),
        *bad_logins("bc"),
        ("login", {}),
    )
    columns = "first_seq last_seq n_failures n_passwords next_outcome"
    assert report(
        "failed_login_streaks", columns, user_accounts=[ANN], user_commands=log * 2
    ) == [(5, 10, 5, 3, "ok")]


def test_change_exactly_thirty_minutes_after_login_is_not_flagged(report):
    change = {"new_password": "right"}
    log = make_commands(
        ("update_password", change),
        ("login", {}),
        ("update_password", change | after(minutes=30)),
        ("login", {"password": "wrong"} | after(minutes=30)),
        ("delete", after(minutes=30, microseconds=1)),
        ("delete", after(days=1)),
    )
    flagged = report(
        "changes_without_login",
        "seq last_login_seq",
        user_accounts=[ANN],
        user_commands=log,
    )
    assert flagged == [(0, None), (4, 1)]


def test_trace_reports_runs_without_rows_and_rows_without_runs(report):
    runs = [{"run_id": run_id, "site": "kakaomap"} for run_id in (1, 2, 3)]
    tables = {
        "crawl_runs": runs[:2],
        "saved_reviews": saved({}, {}),
        "load_rounds": runs[::2],
    }
    assert report("trace_crawl_runs", "run_id status found_in", **tables) == [
        (1, "ok", ["load_rounds", "saved_reviews"]),
        (2, "no_rows", []),
        (3, "not_started", ["load_rounds"]),
    ]


def test_unstable_reviews_include_transient_changes_and_gaps_but_not_stable_duplicates(
    report,
):
    pages = {
        0: "twin5 twin1 wavering4 absent3 lost2",
        2: "twin5 twin1 wavering1 lost2 late3",
        5: "late3 twin5 twin1",
    }
    pages[5] += " wavering4 absent3"
    defaults = {"site": "kakaomap", "run_id": 1}
    items = [
        {
            **defaults,
            "snapshot_seq": seq,
            "item_pos": n,
            "content_nodes": [(item[:-1], "text")],
            "rating_texts": [item[-1]],
        }
        for seq, page in pages.items()
        for n, item in enumerate(page.split())
    ]
    assert report(
        "unstable_kakaomap_reviews",
        "content last_seq rerated vanished",
        review_items=items * 2,
    ) == [
        ("absent", 5, False, True),
        ("lost", 2, False, True),
        ("wavering", 5, True, False),
    ]


def test_eight_character_password_is_not_flagged_as_short(report):
    passwords = {
        "a": "7 chars",
        "b": "8 chars!",
        "c": " " * 8,
        "longname": "LongName",
        "e": "the same",
        "f": "the same",
    }
    users = [
        {"email": f"{name}@example.com", "password": text, "username": "U"}
        for name, text in passwords.items()
    ]
    assert report("weak_password_accounts", "", user_accounts=users) == [
        ("a@example.com", ["short"], 1),
        ("c@example.com", ["blank"], 1),
        ("e@example.com", ["shared"], 2),
        ("f@example.com", ["shared"], 2),
        ("longname@example.com", ["own_name"], 1),
    ]
