"""Streaming jobs that process all available input and then stop.

Given an `inbox`, a job processes the Parquet files added there since its last run. Otherwise it
backfills by replaying the stored table through the stream in a few batches, stopping and restarting
after each. In both modes, the checkpoint, state and outputs are stored in `out_dir`. All jobs keep keyed
state in Spark's state store, with `state_partitions` setting its partition count; see `stream_session`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from platewise.collection.pages import repartition_pages
from platewise.collection.sites import (
    BUILT_IN_SITES,
    DININGCODE,
    KAKAOMAP,
    NAVERMAP,
    Site,
    filter_by_sites,
)
from platewise.collection.stop_rules import TargetReviewsRule
from platewise.functions.dates import epoch_micros
from platewise.operators.skew import ensure_parallelism
from platewise.sources.folders import Folder
from platewise.sources.tables import read_table, stream_table
from platewise.streaming import accounts, reviews, runs, traffic
from platewise.streaming.backfill import backfill
from platewise.streaming.jobs import StreamJob, stream_session
from platewise.streaming.rollover import roll_over
from platewise.workspace import output_folder, without_write_sorts

_MAX_BATCH_BYTES = 8 << 30


def stream_kakaomap_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    target: int = 500,
    patience: int = 8,
    state_partitions: int = 0,
) -> DataFrame:
    """Extract deduplicated reviews from incoming infinite-scroll pages, up to each run's cutoff."""
    spark = stream_session(spark, state_partitions)
    job = partial(
        runs.collect_while_loading,
        site=replace(KAKAOMAP, stop_rule=TargetReviewsRule(target, patience)),
    )
    return _run(
        spark, data_dir, out_dir, inbox, job, "snapshots", [KAKAOMAP], ordered=True
    ).drop("site")


def stream_final_page_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Publish the reviews of each click-for-more and expand-all run as soon as its stop rule is met."""
    spark = stream_session(spark, state_partitions)
    job = runs.collect_when_stopped
    return _run(
        spark,
        data_dir,
        out_dir,
        inbox,
        job,
        "snapshots",
        [NAVERMAP, DININGCODE],
        ordered=True,
    )


def stream_run_cutoffs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Stream the load-round log and emit one stop signal per run when its stop rule is met."""
    spark = stream_session(spark, state_partitions)
    return _run(
        spark, data_dir, out_dir, inbox, runs.signal_stops, "load_rounds", ordered=True
    )


def stream_dedup_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    state_partitions: int = 0,
    state_hours: float = 0.0,
) -> DataFrame:
    """Deduplicate incoming infinite-scroll items, emitting each non-empty review once per run.

    With `state_hours`, which must be set when the stream first starts, older reviews are evicted from state
    and looked up in the output instead. The result is the same.
    """
    spark = stream_session(spark, state_partitions)
    tiered_dedup = partial(
        reviews.dedup_items_in_tiers, horizon=timedelta(hours=state_hours)
    )
    job = tiered_dedup if state_hours else reviews.dedup_items
    return _run(spark, data_dir, out_dir, inbox, job, "review_items", [KAKAOMAP])


def stream_page_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain daily counts of pages missing review markup, to detect crawler blocking and site redesigns early."""
    # A backfill writes three batches; avoid sorting all the HTML in a split just to partition it by batch.
    spark = without_write_sorts(stream_session(spark, state_partitions), max_files=4)
    return _run(
        spark,
        data_dir,
        out_dir,
        inbox,
        reviews.watch_pages,
        "snapshots",
        BUILT_IN_SITES,
    )


def stream_place_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain each listing's review count and mean rating, deduplicating recrawled reviews."""
    spark = stream_session(spark, state_partitions)
    return _run(spark, data_dir, out_dir, inbox, reviews.rate_listings, "saved_reviews")


def stream_account_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Process raw account requests as they arrive, using the accounts table as the initial state."""
    spark = stream_session(spark, state_partitions)
    job = partial(
        accounts.serve_requests, users=read_table(spark, data_dir, "user_accounts")
    )
    return _run(spark, data_dir, out_dir, inbox, job, "user_requests", ordered=True)


def stream_late_commands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Apply commands in arrival order, rejecting any that arrive after a higher `seq` for the same email."""
    spark = stream_session(spark, state_partitions)
    job = partial(
        accounts.apply_on_arrival, users=read_table(spark, data_dir, "user_accounts")
    )
    return _run(spark, data_dir, out_dir, inbox, job, "user_commands", ordered=True)


def stream_user_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Keep an accounts table in sync with the commands, correcting it when they arrive out of order."""
    spark = stream_session(spark, state_partitions)
    job = partial(
        accounts.mirror_accounts, users=read_table(spark, data_dir, "user_accounts")
    )
    return _run(spark, data_dir, out_dir, inbox, job, "user_commands")


def stream_request_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Monitor request volume and the invalid request rate per operation over a one-hour sliding window."""
    spark = stream_session(spark, state_partitions)
    return _run(
        spark, data_dir, out_dir, inbox, traffic.watch_requests, "user_requests"
    )


def stream_account_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Sessionize commands by email, merging sessions when a late command closes the gap between them."""
    spark = stream_session(spark, state_partitions)
    return _run(
        spark, data_dir, out_dir, inbox, traffic.track_sessions, "user_commands"
    )


def unanswered_commands(spark: SparkSession, out_dir: str) -> DataFrame:
    """List the out-of-order commands that stream_account_service or stream_late_commands left unprocessed."""
    return accounts.read_unprocessed_commands(Folder(spark, out_dir))


def roll_over_stream(spark: SparkSession, out_dir: str, next_dir: str) -> DataFrame:
    """Migrate a stopped, ordered stream to a new folder, keeping state only for existing accounts or open runs.

    Restart it there with a new inbox and any number of state partitions. `out_dir` is not modified.
    """
    return roll_over(Folder(spark, out_dir), Folder(spark, next_dir))


def _run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    inbox: str | None,
    build_job: Callable[[DataFrame, Folder], StreamJob],
    table: str,
    sites: Sequence[Site] | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Run a job on a table's inbox or as a backfill. An `ordered` job needs each delivery in one micro-batch."""
    out = output_folder(spark, out_dir)
    if inbox is None:
        (out / "inbox").create()
    stream = stream_table(
        spark,
        inbox or (out / "inbox").path,
        table,
        None if ordered else _MAX_BATCH_BYTES,
    )
    job = build_job(stream, out)
    if inbox is None:
        history = read_table(spark, data_dir, table)
        history = history if sites is None else filter_by_sites(history, sites)
        backfill(
            job,
            out / "inbox",
            _repartition_for_streaming(history, table),
            _arrival_order(table),
        )
    else:
        job.catch_up()
    return job.result()


def _repartition_for_streaming(history: DataFrame, table: str) -> DataFrame:
    """Repartition a table by its leading columns, since a stream reads each small file in a single task."""
    return (
        repartition_pages(history)
        if table == "snapshots"
        else ensure_parallelism(history, *history.columns[:2])
    )


def _arrival_order(table: str) -> Column:
    """Return a numeric sort key that orders a table's rows by arrival in the stream."""
    if table in ("snapshots", "review_items", "load_rounds"):
        return col("snapshot_seq")
    if table == "user_requests":
        return col("seq")
    return epoch_micros(col("arrived_at" if table == "user_commands" else "saved_at"))
