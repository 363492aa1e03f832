"""Check the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from platewise.cli import JOBS
from platewise.collection.pages import extract_raw_items
from platewise.collection.sites import BUILT_IN_SITES
from platewise.sources.tables import read_table
from tests.support import InputTables
from tests.unruly import generate_edge_case_tables


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return str(
        InputTables.create(
            tmp_path_factory.mktemp("tables"), **generate_edge_case_tables()
        ).path
    )


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """Return a function that captures the physical plan of a job or DataFrame.

    Jobs are planned with automatic broadcast joins disabled to simulate large tables.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain(query):
        (JOBS[query](session, data_dir) if isinstance(query, str) else query).explain()
        return capsys.readouterr().out

    return explain


def test_pages_are_filtered_at_scan_parsed_once_and_never_shuffled(
    spark, data_dir, plan_of
):
    downstream, upstream = plan_of(
        extract_raw_items(read_table(spark, data_dir, "snapshots"), BUILT_IN_SITES)
    ).split("MapInArrow")
    assert "Exchange" not in upstream and "html" not in downstream
    assert "PushedFilters: [In(site" in upstream and "url" not in upstream


@pytest.mark.parametrize(
    "query, most_shuffles",
    [
        ("audit_review_exports", 0),
        ("audit_user_stores", 1),
        ("clean_navermap_items", 1),
        ("cutoff_on_growth", 2),
        ("changes_without_login", 2),
        ("failed_login_streaks", 2),
        ("approx_round_wait_quantiles", 2),
        ("replay_user_commands", 3),
        ("place_rating_summary", 3),
    ],
)
def test_jobs_avoid_python_udfs_forced_broadcasts_and_extra_shuffles(
    plan_of, query, most_shuffles
):
    plan = plan_of(query)
    assert not re.search(
        "Python|Arrow|Pandas|Broadcast|Cartesian|SinglePartition", plan
    )
    assert plan.count("Exchange") <= most_shuffles


def test_predicate_pushdown_and_column_pruning_apply_through_deduplication(plan_of):
    assert "EqualTo(site,navermap)" in plan_of("visit_tag_ratings")
    assert "visit_time" not in plan_of("monthly_rating_trend")


def test_latest_reviews_apply_window_group_limit_before_shuffle(plan_of):
    plan = plan_of("latest_reviews_per_place")
    assert re.search(
        r"Exchange hashpartitioning\(place_id#\w+, \d+\).*\n.*WindowGroupLimit.*Partial",
        plan,
    )


def test_filters_do_not_duplicate_json_parsing(plan_of):
    assert plan_of("normalize_emails").count("from_json") == plan_of(
        "parse_user_requests"
    ).count("from_json")
    assert plan_of("reconcile_user_stores").count("from_json") == plan_of(
        "audit_user_stores"
    ).count("from_json")


@pytest.mark.parametrize(
    "query", ["place_rating_summary", "monthly_rating_trend", "visit_tag_ratings"]
)
def test_rating_reports_shuffle_content_hashes_instead_of_text(plan_of, query):
    downstream, upstream = plan_of(query).rsplit("Exchange", 1)
    content_attr = re.search(r"FileScan parquet \[.*?(content#\d+)", upstream)[1]
    assert "sha2" in upstream and not re.search(
        rf"{content_attr}\b", downstream + upstream.split("Project")[0]
    )
