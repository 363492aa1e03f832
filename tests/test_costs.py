"""Tests for input size, shuffle volume and job counts, using Spark's event log. All accounts and pages are synthetic."""

import json
from contextlib import contextmanager
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, size

from platewise.collection.collect import Collection, read_pages
from platewise.collection.sites import KAKAOMAP, NAVERMAP
from platewise.operators.skew import SPLIT_ROWS_SETTING
from platewise.plans import collecting, recrawls, streams
from platewise.plans.pages import extract_review_items, ingest_snapshots
from platewise.reviews.recrawls import MasterTable
from platewise.reviews.similar_places import most_similar_places
from platewise.reviews.topics import TopicModel
from tests import markup_samples as samples
from tests.support import (
    InputTables,
    assert_same_rows,
    make_df,
    collect_rows,
    collect_tuples,
    write_rows,
)
from tests.unruly import generate_edge_case_tables


@contextmanager
def measured(spark, folder):
    """Yield the block's job, input, shuffle and memory metrics, set on exit from an event log in a new `folder`."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = SimpleNamespace()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_args = "measured", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *log_args, log_conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = list(map(json.loads, (folder / "measured").read_bytes().splitlines()))
    metrics.n_jobs = sum(event["Event"] == "SparkListenerJobStart" for event in events)
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    metrics.n_rows = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    metrics.n_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    metrics.shuffled_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    metrics.largest_shuffle_read = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )
    metrics.peak_memory = max(task["Peak Execution Memory"] for task in tasks)


@pytest.fixture
def quiet_spark(spark, job_runs):
    """Wait for background jobs started by other tests to finish, then return a new session."""
    for future in job_runs.values():
        future.exception()
    return spark.newSession()


def make_request(seq, op, user):
    body = {
        "email": f"user{user}@example.com",
        "password": "made up",
        "username": str(user),
    }
    return {"seq": seq, "op": op, "body": json.dumps(body)}


def run_account_stream(spark, folder, requests):
    """Run the account stream in `folder` on the requests and return its outcome counts and Spark metrics."""
    write_rows(
        folder / f"inbox/{requests[-1]['seq']}.parquet", "user_requests", requests
    )
    with measured(spark, folder / f"events-{requests[-1]['seq']}") as metrics:
        outcomes = streams.stream_account_service(
            spark, str(folder), str(folder / "out"), str(folder / "inbox")
        )
    return dict(collect_tuples(outcomes.groupBy("outcome").count())), metrics


def test_rows_read_per_batch_do_not_grow_with_history(quiet_spark, tmp_path):
    def count_rows_read(n_accounts):
        folder, n_processed, row_counts = (
            InputTables.create(tmp_path / str(n_accounts)).path,
            n_accounts,
            [],
        )
        run_account_stream(
            quiet_spark,
            folder,
            [make_request(n, "register", n) for n in range(n_accounts)],
        )
        for n_logins in (5, 5000):
            logins = [
                make_request(n_processed + n, "login", n * (n_accounts // n_logins))
                for n in range(n_logins)
            ]
            outcomes, metrics = run_account_stream(
                quiet_spark, folder, [make_request(0, "register", 0), *logins]
            )
            n_processed += n_logins
            assert outcomes == {"ok": n_processed}
            row_counts.append(metrics.n_rows)
        return row_counts

    small_batch_reads, large_batch_reads = count_rows_read(5_000)
    assert count_rows_read(50_000) == [small_batch_reads, large_batch_reads]
    assert 0 < small_batch_reads <= 15 * 5 and large_batch_reads <= 15 * 5000


def test_stream_splits_skewed_email_key(quiet_spark, tmp_path):
    quiet_spark.conf.set(SPLIT_ROWS_SETTING, 500)
    quiet_spark.conf.set("spark.sql.shuffle.partitions", 8)
    quiet_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    requests = [
        make_request(n, "delete" if n % 6 == 3 else "register", n if n % 3 else "hot")
        for n in range(30_000)
    ]
    outcomes, metrics = run_account_stream(
        quiet_spark, InputTables.create(tmp_path).path, requests
    )
    assert outcomes == {"ok": 30_000} and 0 < metrics.largest_shuffle_read < 10_000


def test_infinite_scroll_pages_are_stored_as_deltas(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    items = [samples.kakaomap_item(str(n)) for n in range(200)]
    pages = [
        samples.kakaomap_page(items[n::-1] if n % 2 else items[: n + 1])
        for n in range(200)
    ]
    snapshots = make_df(
        session, samples.run_snapshots("kakaomap", 1, pages), "snapshots"
    ).coalesce(2)
    assert (
        read_pages(snapshots, [KAKAOMAP]).agg(F.sum(size("items"))).first()[0]
        <= 2 * 200
    )
    reviews = Collection(snapshots, [KAKAOMAP]).reviews()
    expected = [(n, 0 if n % 2 else n, str(n)) for n in range(200)]
    assert (
        sorted(collect_tuples(reviews, "snapshot_seq", "item_pos", "content"))
        == expected
    )


def test_long_run_retains_items_for_only_a_few_pages(spark):
    items = list(map(samples.navermap_item, range(200)))
    pages = [samples.navermap_page(items[: n + 1], more=n != 50) for n in range(200)]
    snapshots = make_df(
        spark, samples.run_snapshots("navermap", 1, pages), "snapshots"
    ).coalesce(2)
    assert read_pages(snapshots, [NAVERMAP]).filter(isnotnull("items")).count() == 3
    reviews = Collection(snapshots, [NAVERMAP]).reviews()
    assert sorted(collect_tuples(reviews, "snapshot_seq", "item_pos", "content")) == [
        (199, n, str(n)) for n in range(200)
    ]


def long_pages():
    """Return snapshot rows for one run of 60 pages, with 120 MB of HTML in total."""
    page = samples.kakaomap_page([]) + f"<!--{'x' * 2_000_000}-->"
    return samples.run_snapshots("kakaomap", 1, [page] * 60)


def test_page_health_backfill_does_not_hold_all_html_in_memory(quiet_spark, tmp_path):
    folder = InputTables.create(tmp_path, snapshots=long_pages()).path
    original_conf = quiet_spark.conf.getAll
    with measured(quiet_spark, folder / "events") as metrics:
        health = streams.stream_page_health(
            quiet_spark, str(folder), str(folder / "out")
        )
    assert collect_tuples(health, "n_pages", "n_no_marker") == [(60, 0)]
    assert len(list((folder / "out" / "inbox").iterdir())) == 3
    assert (
        metrics.peak_memory < 100_000_000 and quiet_spark.conf.getAll == original_conf
    )


def test_ingest_does_not_hold_all_html_in_memory(quiet_spark, tmp_path):
    rows = long_pages()
    original_conf = quiet_spark.conf.getAll
    folder = InputTables.create(
        tmp_path,
        snapshots=rows + rows[:1],
        crawl_runs=[{"run_id": 1, "site": "kakaomap"}],
    ).path
    with measured(quiet_spark, folder / "events") as metrics:
        archived = ingest_snapshots(quiet_spark, str(folder), str(folder / "out"))
    assert collect_tuples(archived, "status", "n_copies") == [("ok", 1)] * 59 + [
        ("ok", 2)
    ]
    assert (
        metrics.peak_memory < 100_000_000 and quiet_spark.conf.getAll == original_conf
    )


def test_shuffles_only_items_from_duplicate_pages(quiet_spark, tmp_path):
    texts = [Random(seed).randbytes(10_000).hex() for seed in range(200)]
    pages = [samples.kakaomap_page([samples.kakaomap_item(text)]) for text in texts]
    rows = samples.run_snapshots("kakaomap", 1, pages)
    for part in range(4):
        write_rows(
            tmp_path / "snapshots.parquet" / f"{part}.parquet",
            "snapshots",
            rows[part::4] + rows[:1] * 50,
        )
    with measured(quiet_spark, tmp_path / "events") as metrics:
        items = collect_tuples(
            extract_review_items(quiet_spark, str(tmp_path)),
            "snapshot_seq",
            "content_text",
        )
    assert sorted(items) == list(enumerate(texts))
    assert metrics.shuffled_bytes < sum(map(len, texts)) / 10


def test_job_count_does_not_grow_with_site_count(quiet_spark, tmp_path):
    quiet_spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 1000)
    quiet_spark.conf.set("spark.sql.adaptive.enabled", "false")
    quiet_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def count_jobs(n_sites):
        specs = [
            {"site": f"s{n}", "item_selector": "li", "content_selector": "q"}
            for n in range(n_sites)
        ]
        pages = [
            samples.run_snapshots(f"s{n % n_sites}", n, ["<li><q>a</q>"])[0]
            for n in range(60)
        ]
        folder = InputTables.create(
            tmp_path / str(n_sites), site_specs=specs, snapshots=pages
        ).path
        with measured(quiet_spark, folder / "events") as metrics:
            assert (
                collecting.registered_site_reviews(quiet_spark, str(folder)).count()
                == 60
            )
        return metrics.n_jobs

    assert count_jobs(200) == count_jobs(2)


def test_incremental_load_filters_are_pushed_down(spark, tmp_path, monkeypatch, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    monkeypatch.setattr(MasterTable, "merge", lambda master, batch: batch.explain())
    InputTables.create(
        tmp_path, saved_reviews=generate_edge_case_tables()["saved_reviews"]
    )
    recrawls.merge_recrawled_reviews(session, str(tmp_path))
    middle_batch_filters = (
        capsys.readouterr().out.split("PushedFilters: ")[2].split("]")[0]
    )
    assert (
        "GreaterThan(saved_at" in middle_batch_filters
        and "LessThanOrEqual(saved_at" in middle_batch_filters
    )


def test_place_similarity_avoids_pairwise_shuffle_on_common_words(
    quiet_spark, tmp_path
):
    rng = Random(0)
    common_words = [f"word{n}" for n in range(40)]
    rows = [
        (place_id, " ".join(rng.sample(common_words, 10))) for place_id in range(1000)
    ]
    with measured(quiet_spark, tmp_path / "events") as metrics:
        assert (
            most_similar_places(
                make_df(quiet_spark, rows, "place_id bigint, content string")
            ).count()
            == 5 * 1000
        )
    assert metrics.n_shuffled < 4 * 10 * 1000


def test_topic_model_fit_shuffles_fewer_rows_than_input(
    quiet_spark, tmp_path, monkeypatch
):
    quiet_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(0)
    rows = [
        (n, [f"subject{n % 2}word{word}" for word in rng.sample(range(10), 2 + n % 3)])
        for n in range(30_000)
    ]
    documents = make_df(
        quiet_spark, rows, "review_no bigint, words array<string>"
    ).coalesce(1)
    with measured(quiet_spark, tmp_path / "events") as metrics:
        baseline = TopicModel.fit(documents, n_topics=2)
    assert len(baseline.top_words) == 3 and metrics.n_shuffled < len(rows)
    monkeypatch.setattr("platewise.reviews.topics._BLOCK_USES", 1000)
    assert_same_rows(
        collect_rows(TopicModel.fit(documents, n_topics=2).loadings),
        collect_rows(baseline.loadings),
    )
