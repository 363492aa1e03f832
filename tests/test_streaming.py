"""Streaming tests for restarts, crashes, late data and duplicates. All pages and accounts are synthetic."""

import json
import os
import time
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array_size, size

from platewise.collection.sites import KAKAOMAP
from platewise.plans import streams
from platewise.sources.folders import Folder
from platewise.sources.tables import stream_table
from platewise.sources.versions import Versions
from platewise.streaming import accounts, reviews, runs, traffic
from platewise.streaming.state import MAX_SPLITS_SETTING
from tests import markup_samples as samples
from tests.support import InputTables, make_df, collect_tuples, write_rows

NOON = datetime(2025, 4, 1, 12)
ANN = {"email": "ann@example.com", "password": "old", "username": "Ann"}


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a helper that adds a file to the inbox and starts the job, simulating a process restart."""
    data_dir = InputTables.create(tmp_path / "tables", user_accounts=[ANN]).path
    inbox = tmp_path / "inbox"

    def write_and_run(job, table, rows, days_old=0, **options):
        file = inbox / f"{len(list(inbox.glob('*')))}.parquet"
        write_rows(file, table, rows)
        os.utime(file, (time.time() - days_old * 86_400,) * 2)
        return job(spark, str(data_dir), out.path, str(inbox), **options)

    return write_and_run


@pytest.fixture
def roll_over(spark, tmp_path):
    """Provide a stream rollover helper that returns the new folder, its table row counts and a single-use ingest function."""

    def run_rollover(old_folder):
        new_folder = old_folder.with_suffix("-next")

        def write_and_run(job, table, rows, **options):
            write_rows(Path(f"{new_folder}-inbox/0.parquet"), table, rows)
            return job(
                spark,
                str(tmp_path / "tables"),
                new_folder.path,
                f"{new_folder}-inbox",
                **options,
            )

        return (
            new_folder,
            dict(
                collect_tuples(
                    streams.roll_over_stream(spark, old_folder.path, new_folder.path)
                )
            ),
            write_and_run,
        )

    return run_rollover


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a helper that injects one crash right after a batch commits to the given table and asserts the job fails."""

    def run_with_crash(table, start_job):
        original_commit = Versions.commit

        def commit_then_crash(self, version, write, **metadata):
            original_commit(self, version, write, **metadata)
            if version >= 0 and f"/out/{table}" in self.folder.path:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Versions, "commit", commit_then_crash)
            start_job()

    return run_with_crash


def make_command(seq, op, arrival=0, minute=0, **fields):
    timestamps = {
        "issued_at": NOON + timedelta(minutes=minute),
        "arrived_at": NOON + timedelta(days=arrival),
    }
    return {**ANN, **timestamps, "seq": seq, "op": op, **fields}


def read_state_store(out):
    """Return the keys and values in the stream's state store."""
    return (
        out.spark.read.format("statestore")
        .load((out / "checkpoint").path)
        .select("key.*", "value.*")
    )


def test_run_cutoff_is_emitted_exactly_once_in_its_batch_despite_crash(
    deliver, crash_after_commit
):
    ingest = partial(deliver, streams.stream_run_cutoffs, "load_rounds")
    rounds = [
        {"site": "kakaomap", "run_id": 1, "snapshot_seq": seq, "n_new": 200}
        for seq in range(5)
    ]
    assert ingest(rounds[:2]).count() == 0
    crash_after_commit("runs", lambda: ingest(rounds[1:3]))
    assert collect_tuples(ingest([])) == [("kakaomap", 1, 2, "target")]
    assert collect_tuples(ingest(rounds)) == [("kakaomap", 1, 2, "target")]


def test_dedup_state_and_stall_count_survive_restarts(deliver):
    ingest = partial(deliver, streams.stream_kakaomap_reviews, "snapshots", patience=2)
    pages = [
        samples.kakaomap_page(map(samples.kakaomap_item, texts))
        for texts in ("a", "a", "ab", "", "b", "abc")
    ]
    snapshots = samples.run_snapshots("kakaomap", 1, pages)
    assert collect_tuples(ingest(snapshots[:2]), "snapshot_seq", "content") == [
        (0, "a")
    ]
    assert collect_tuples(ingest(snapshots[1:4]), "snapshot_seq", "content") == [
        (0, "a"),
        (2, "b"),
    ]
    assert collect_tuples(ingest(snapshots), "snapshot_seq", "content") == [
        (0, "a"),
        (2, "b"),
    ]


def test_stopped_run_clears_digests_from_state_and_stays_stopped(
    deliver, out, crash_after_commit
):
    ingest = partial(deliver, streams.stream_kakaomap_reviews, "snapshots", target=4)
    pages = [
        samples.kakaomap_page(map(samples.kakaomap_item, texts))
        for texts in ("ab", "x", "abc", "abcd", "abcde")
    ]
    first_run, second_run = (
        samples.run_snapshots("kakaomap", run_id, pages) for run_id in (1, 2)
    )
    ingest([first_run[0], first_run[2], second_run[0]])
    crash_after_commit("reviews", lambda: ingest([first_run[3], second_run[2]]))
    emitted_df = ingest([*first_run, second_run[1]])
    assert collect_tuples(emitted_df, "run_id", "content") == [
        (1, text) for text in "abcd"
    ] + [(2, text) for text in "abc"]
    assert collect_tuples(
        read_state_store(out), "run_id", array_size("max.row.seen")
    ) == [(1, None), (2, 3)]
    late_rounds_df = runs.late_rounds_table(out).read()
    assert collect_tuples(late_rounds_df, "run_id", "snapshot_seq") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
    ]


def test_redelivered_page_is_ignored_for_site_without_dedup_keys(spark, tmp_path, out):
    snapshots = samples.run_snapshots(
        "kakaomap", 1, [samples.kakaomap_page([samples.kakaomap_item("a")])] * 2
    )
    for n_pages in (1, 2):
        write_rows(
            tmp_path / "inbox" / f"{n_pages}.parquet", "snapshots", snapshots[:n_pages]
        )
        snapshots_df = stream_table(spark, tmp_path / "inbox", "snapshots")
        job = runs.collect_while_loading(
            snapshots_df, out, replace(KAKAOMAP, dedup_keys=())
        )
        job.catch_up()
    assert collect_tuples(job.result(), "snapshot_seq", "content") == [
        (0, "a"),
        (1, "a"),
    ]


def test_stopped_run_is_published_or_recorded_as_lost(spark, deliver, out):
    ingest = partial(deliver, streams.stream_final_page_reviews, "snapshots")
    item = samples.diningcode_item("a")
    successful_run = samples.run_snapshots(
        "diningcode",
        1,
        [samples.diningcode_page([item], more) for more in (True, False)],
    )
    failed_run = samples.run_snapshots(
        "diningcode",
        2,
        [samples.diningcode_page([item], more) for more in (None, False)],
    )
    assert ingest([successful_run[0], failed_run[0]]).count() == 0
    assert collect_tuples(
        ingest(successful_run + failed_run), "run_id", "snapshot_seq", "rating"
    ) == [(1, 1, "5.0")]
    assert collect_tuples(
        spark.read.parquet((out / "lost_runs").path), "run_id", "error"
    ) == [(2, "failed")]


def test_request_is_applied_exactly_once_despite_duplicates_and_crash(
    deliver, crash_after_commit
):
    ingest = partial(deliver, streams.stream_account_service, "user_requests")
    requests = [
        {"seq": seq, "op": op, "body": json.dumps(ANN)}
        for seq, op in enumerate(["delete", "register", "login"])
    ]
    ingest(requests[:1])
    crash_after_commit("accounts", lambda: ingest(requests[1:2]))
    assert collect_tuples(ingest([requests[0], requests[2]]), "seq", "outcome") == [
        (0, "ok"),
        (1, "ok"),
        (2, "ok"),
    ]


def test_out_of_order_request_is_retained_and_distinguished_from_duplicates(
    spark, deliver, out
):
    ingest = partial(deliver, streams.stream_account_service, "user_requests")
    ops = ["login", "delete", "register", "login", "login"]
    requests = [
        {"seq": seq, "op": op, "body": json.dumps(ANN)} for seq, op in enumerate(ops)
    ]
    ingest([requests[1], requests[3]])
    assert collect_tuples(ingest(requests[1:]), "seq", "outcome") == [
        (1, "ok"),
        (3, "not_found"),
        (4, "not_found"),
    ]
    assert collect_tuples(streams.unanswered_commands(spark, out.path)) == [
        (2, "register", *ANN.values(), None)
    ]
    assert collect_tuples(read_state_store(out), "email", "max.row") == [
        (ANN["email"], None)
    ]


def test_micro_batch_sees_changes_from_previous_batch(spark, tmp_path, out):
    (tmp_path / "inbox").mkdir()
    reader = spark.readStream.schema("seq bigint, op string, body string").option(
        "maxFilesPerTrigger", 1
    )
    job = accounts.serve_requests(
        reader.parquet(str(tmp_path / "inbox")),
        out,
        make_df(spark, [ANN], "user_accounts"),
    )
    for seq, op in enumerate(["delete", "register", "register"]):
        file = tmp_path / f"inbox/{seq}.parquet"
        write_rows(
            file, "user_requests", [{"seq": seq, "op": op, "body": json.dumps(ANN)}]
        )
        os.utime(file, (seq + 1, seq + 1))
    job.catch_up()
    assert collect_tuples(job.result(), "seq", "outcome") == [
        (0, "ok"),
        (1, "ok"),
        (2, "exists"),
    ]


def test_file_with_month_old_mtime_is_not_skipped(deliver):
    ingest = partial(deliver, streams.stream_account_service, "user_requests")
    requests = [
        {"seq": seq, "op": op, "body": json.dumps(ANN)}
        for seq, op in enumerate(["delete", "register", "login"])
    ]
    ingest(requests[:1])
    ingest(requests[1:2], days_old=30)
    assert collect_tuples(ingest(requests[2:]), "seq", "outcome") == [
        (0, "ok"),
        (1, "ok"),
        (2, "ok"),
    ]


def test_backlog_is_processed_in_chunks_in_sequence_order(
    spark, tmp_path, out, crash_after_commit
):
    session = spark.newSession()
    session.conf.set(MAX_SPLITS_SETTING, 1)
    requests = [
        {"seq": seq, "op": op, "body": json.dumps(ANN)}
        for seq, op in enumerate(["register", "delete"] * 3)
    ]
    start_job = partial(
        streams.stream_account_service,
        session,
        str(InputTables.create(tmp_path).path),
        out.path,
    )
    for file_index in range(2):
        write_rows(
            tmp_path / f"inbox/{file_index}.parquet",
            "user_requests",
            requests[file_index:5:2],
        )
    crash_after_commit("outcomes", lambda: start_job(str(tmp_path / "inbox")))
    write_rows(tmp_path / "inbox/2.parquet", "user_requests", requests[4:])
    assert collect_tuples(start_job(str(tmp_path / "inbox")), "seq", "outcome") == [
        (seq, "ok") for seq in range(6)
    ]
    assert Versions(out / "outcomes").committed() == [0, 1, 2]


def test_state_partitions_are_set_without_changing_session_config(spark, deliver, out):
    item = {"run_id": 1, "site": "kakaomap", "content_nodes": [("a", "text")]}
    assert (
        deliver(
            streams.stream_dedup_reviews, "review_items", [item], state_partitions=3
        ).count()
        == 1
    )
    assert {"0", "1", "2"} == {
        name for name in (out / "checkpoint/state/0").children() if name.isdigit()
    }
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_late_command_is_detected_after_account_deletion(spark, deliver, out):
    ingest = partial(deliver, streams.stream_late_commands, "user_commands")
    late_command = make_command(3, "register", arrival=1)
    ingest([make_command(5, "delete")])
    ingest([late_command])
    outcomes_df = ingest([late_command, make_command(6, "login", arrival=1)])
    assert collect_tuples(outcomes_df, "seq", "outcome") == [
        (3, "late"),
        (5, "ok"),
        (6, "not_found"),
    ]
    assert collect_tuples(spark.read.parquet((out / "late_commands").path), "seq") == [
        (3,)
    ]


def test_late_delete_makes_rejected_registration_succeed_on_replay(
    deliver, crash_after_commit
):
    ingest = partial(deliver, streams.stream_user_table, "user_commands")
    first_batch = [
        make_command(2, "register", username="Other"),
        make_command(3, "update_password", new_password="new"),
    ]
    assert collect_tuples(ingest(first_batch)) == [(ANN["email"], "new", "Ann", 3)]
    crash_after_commit("journal", lambda: ingest([make_command(1, "delete")]))
    assert collect_tuples(ingest(first_batch)) == [(ANN["email"], "new", "Other", 3)]
    assert collect_tuples(ingest([make_command(4, "delete")])) == []


def test_late_delete_replays_registration_beyond_journal_capacity(deliver, out):
    ingest = partial(deliver, streams.stream_user_table, "user_commands")
    ingest(
        [make_command(seq, "register", username=str(seq)) for seq in range(0, 400, 2)]
    )
    assert collect_tuples(read_state_store(out), size("max.row.commands")) == [(16,)]
    assert collect_tuples(ingest([make_command(301, "delete")])) == [
        (ANN["email"], "old", "302", 302)
    ]


def test_late_arriving_crawl_does_not_overwrite_newer_rating(
    deliver, crash_after_commit
):
    ingest = partial(deliver, streams.stream_place_ratings, "saved_reviews")

    def make_crawl(day, **ratings):
        row = {
            "site": "s",
            "place_id": 1,
            "run_id": day,
            "saved_at": NOON + timedelta(days=day),
        }
        return [
            {**row, "row_no": n, "content": text, "rating": ratings[text]}
            for n, text in enumerate(ratings)
        ]

    ingest(make_crawl(2, a="5", b="1"))
    crash_after_commit(
        "listings", lambda: ingest(make_crawl(3, b="") + make_crawl(2, a="5"))
    )
    assert collect_tuples(ingest(make_crawl(1, a="1", c="2"))) == [
        ("s", 1, 3, 2, 3.5, NOON + timedelta(days=3))
    ]


def test_window_counts_survive_crash_between_write_and_checkpoint(
    deliver, crash_after_commit
):
    ingest = partial(deliver, streams.stream_request_rates, "user_requests")
    requests = [{"seq": seq, "op": "login", "received_at": NOON} for seq in range(3)]
    ingest(requests[:1])
    crash_after_commit("request_rates", lambda: ingest(requests[:2]))
    assert collect_tuples(ingest(requests), "n_requests") == [(3,)] * 4


def test_late_command_merges_two_sessions(deliver, crash_after_commit):
    ingest = partial(deliver, streams.stream_account_sessions, "user_commands")
    commands = [
        make_command(1, "login"),
        make_command(2, "delete", minute=60),
        make_command(3, "login", minute=91),
    ]
    assert ingest(commands).count() == 3
    crash_after_commit(
        "sessions", lambda: ingest([make_command(4, "login", minute=30)])
    )
    sessions_df = ingest(
        [
            commands[0],
            make_command(4, "login", minute=30),
            make_command(5, "login", minute=-30),
        ]
    )
    assert collect_tuples(sessions_df, "n_commands", "n_changes", "started_at") == [
        (1, 0, NOON + timedelta(minutes=91)),
        (4, 1, NOON - timedelta(minutes=30)),
    ]


@pytest.mark.parametrize(
    "build, table, row, counted",
    [
        (
            reviews.dedup_items,
            "review_items",
            {"site": "kakaomap", "content_nodes": [("a", "text")]},
            "run_id",
        ),
        (
            reviews.watch_pages,
            "snapshots",
            {"site": "kakaomap", "snapshot_seq": 0},
            "n_blank",
        ),
        (
            traffic.watch_requests,
            "user_requests",
            {"seq": 1, "op": "login", "received_at": NOON},
            "n_invalid",
        ),
    ],
)
def test_row_redelivered_after_restart_is_counted_once(
    spark, tmp_path, out, build, table, row, counted
):
    results = []
    for name in ("first", "again"):
        write_rows(
            tmp_path / "inbox" / f"{name}.parquet",
            table,
            [{"run_id": 1, "captured_at": NOON, **row}],
        )
        job = build(stream_table(spark, tmp_path / "inbox", table), out)
        job.catch_up()
        results.append(collect_tuples(job.result(), counted))
    assert results[0] == results[1] and set(results[0]) == {(1,)}


def test_page_health_backfill_handles_blank_pages_duplicates_and_null_keys(
    spark, tmp_path
):
    pages = samples.run_snapshots(
        "kakaomap", 1, [None, "", "<p>", samples.kakaomap_page([])]
    )
    null_key_pages = [
        {**pages[3], "snapshot_seq": None},
        {**pages[3], "run_id": None},
        {**pages[3], "run_id": 2, "site": None},
    ]
    data_dir = InputTables.create(tmp_path, snapshots=pages * 2 + null_key_pages).path
    health_df = streams.stream_page_health(spark, str(data_dir))
    assert collect_tuples(
        health_df, "site", "n_pages", "n_blank", "n_no_marker", "alert"
    ) == [("kakaomap", 5, 2, 3, True)]


def test_most_duplicates_are_dropped_before_stateful_operator(spark, tmp_path, out):
    item = {"run_id": 1, "site": "kakaomap", "content_nodes": [("a", "text")]}
    write_rows(tmp_path / "inbox" / "flood.parquet", "review_items", [item] * 30_000)
    job = reviews.dedup_items(
        stream_table(spark, tmp_path / "inbox", "review_items"), out
    )
    query = job.start(every="1 second")
    query.processAllAvailable()
    query.stop()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert job.result().count() == 1
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_reviews_evicted_from_state_are_not_lost_or_duplicated(
    deliver, out, crash_after_commit
):
    ingest = partial(
        deliver, streams.stream_dedup_reviews, "review_items", state_hours=0.1 / 3600
    )

    def make_items(run_id, texts):
        return [
            {"run_id": run_id, "site": "kakaomap", "content_nodes": [(text, "text")]}
            for text in texts
        ]

    ingest(make_items(1, "abca"))
    ingest(make_items(2, "a"))
    assert collect_tuples(read_state_store(out), "run_id") == [(2,)]
    crash_after_commit("reviews", lambda: ingest(make_items(1, "cd"), days_old=30))
    emitted_df = ingest(make_items(1, "ade") + make_items(2, "ab"))
    assert collect_tuples(emitted_df, "run_id", "content") == [
        (1, text) for text in "abcde"
    ] + [(2, "a"), (2, "b")]


def test_rollover_drops_deleted_and_unknown_emails_without_reapplying_requests(
    spark, deliver, out, roll_over
):
    steps = [
        ("register", "bob"),
        ("delete", "ann"),
        ("login", "nobody"),
        ("update_password", "bob"),
    ]
    steps += [("login", "ann"), ("login", "bob")]
    bodies = [
        json.dumps({**ANN, "email": f"{name}@example.com", "new_password": "new"})
        for _, name in steps
    ]
    requests = [
        {"seq": 2 * n, "op": op, "body": bodies[n]} for n, (op, _) in enumerate(steps)
    ]
    deliver(streams.stream_account_service, "user_requests", requests[:4])
    assert read_state_store(out).count() == 3

    second_out, row_counts, ingest = roll_over(out)
    assert row_counts == {"accounts": 1, "answered_earlier": 4}
    assert (
        ingest(
            streams.stream_account_service,
            "user_requests",
            requests[:1],
            state_partitions=2,
        ).count()
        == 0
    )
    assert collect_tuples(
        read_state_store(second_out), "email", "max.row.password"
    ) == [("bob@example.com", "new")]

    third_out, _, ingest = roll_over(second_out)
    outcomes_df = ingest(
        streams.stream_account_service,
        "user_requests",
        [*requests, {**requests[0], "seq": 3}],
    )
    assert sorted(collect_tuples(outcomes_df, "seq", "outcome")) == [
        (8, "not_found"),
        (10, "bad_password"),
    ]
    assert collect_tuples(
        streams.unanswered_commands(spark, third_out.path), "seq"
    ) == [(3,)]


def test_late_command_is_detected_after_rollover(deliver, out, roll_over):
    commands = [
        make_command(5, "delete"),
        make_command(3, "register", arrival=1),
        make_command(6, "login", arrival=1),
    ]
    deliver(streams.stream_late_commands, "user_commands", commands[:1])
    *_, ingest = roll_over(out)
    outcomes_df = ingest(streams.stream_late_commands, "user_commands", commands)
    assert collect_tuples(outcomes_df, "seq", "outcome") == [
        (3, "late"),
        (6, "not_found"),
    ]


def test_rollover_keeps_only_active_runs_in_state_and_does_not_resume_stopped_runs(
    deliver, out, roll_over
):
    job = partial(streams.stream_kakaomap_reviews, target=3)
    pages = [
        samples.kakaomap_page(map(samples.kakaomap_item, texts))
        for texts in ("a", "ab", "abc", "abcd")
    ]
    stopped_run, active_run, new_run = (
        samples.run_snapshots("kakaomap", run_id, pages) for run_id in (2, 3, 1)
    )
    deliver(job, "snapshots", stopped_run[:3] + active_run[:1])

    second_out, row_counts, ingest = roll_over(out)
    assert row_counts == {"runs": 1, "retired_runs": 1}
    assert collect_tuples(
        ingest(job, "snapshots", active_run[:3]), "run_id", "content"
    ) == [(3, "b"), (3, "c")]
    assert collect_tuples(read_state_store(second_out), "run_id") == [(3,)]

    _, row_counts, ingest = roll_over(second_out)
    assert row_counts == {"runs": 0, "retired_runs": 2}
    assert collect_tuples(
        ingest(job, "snapshots", stopped_run + active_run + new_run[:1]),
        "run_id",
        "content",
    ) == [(1, "a")]


def test_rollover_is_atomic_and_validates_preconditions(
    deliver, out, tmp_path, roll_over, crash_after_commit, monkeypatch
):
    ingest = partial(deliver, streams.stream_run_cutoffs, "load_rounds")
    with pytest.raises(ValueError, match="No stream"):
        roll_over(out)
    crash_after_commit(
        "runs",
        lambda: ingest(
            [{"site": "kakaomap", "run_id": 1, "snapshot_seq": 0, "n_new": 1}]
        ),
    )
    with pytest.raises(ValueError, match="unfinished batch"):
        roll_over(out)
    ingest([])
    paths_before = set(tmp_path.iterdir())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "move_to", Mock(side_effect=OSError("power cut")))
        roll_over(out)
    assert set(tmp_path.iterdir()) == paths_before
    assert roll_over(out)[1] == {"runs": 1, "retired_runs": 0}
    with pytest.raises(ValueError, match="exists already"):
        roll_over(out)
