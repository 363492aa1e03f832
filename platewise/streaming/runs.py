"""Track crawl runs as their pages or log rows arrive.

A run's `snapshot_seq` must increase across batches; order within a batch doesn't matter. A row at or below
the last processed one is a duplicate or out of order, so it is skipped and recorded in `set_aside`.

Each run has one row in Spark's state store (see `streaming.state`). Micro-batches use the same operators
as the batch jobs, so the stop rules are defined once and a long run is still spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    struct,
    when,
)

from platewise.collection.collect import (
    extract_final_page_reviews,
    select_final_pages,
    extract_first_seen_reviews,
    build_page_rounds,
    read_pages,
    truncate_at_run_end,
)
from platewise.collection.items import ITEM_ORDER, get_review_columns
from platewise.collection.page_batches import SMALL_BATCH_CONF
from platewise.collection.sites import (
    BUILT_IN_SITES,
    DININGCODE,
    KAKAOMAP,
    NAVERMAP,
    Site,
    filter_by_sites,
    get_stop_rules,
)
from platewise.collection.stop_rules import (
    RUN_KEY,
    find_run_ends,
    clean_load_rounds,
    plan_run_timeline,
    track_progress,
)
from platewise.functions.core import fingerprint
from platewise.operators.parallel import run_concurrently
from platewise.sources.folders import Folder
from platewise.sources.versions import AppendTable, UpsertTable
from platewise.streaming.jobs import StreamJob
from platewise.streaming.state import StateLookup, with_state
from platewise.workspace import materialize

_RUN_END_SCHEMA = "site string, run_id bigint, stop_seq int, reason string"
_RUN_SCHEMA = f"{_RUN_END_SCHEMA}, n_rounds bigint, n_collected bigint, n_idle bigint, seen array<binary>"
_RETIRED_RUNS_DIR = "retired_runs"

# The result of a batch: the updated run states, and the rows to append to each output table.
BatchUpdates = tuple[DataFrame, dict[AppendTable, DataFrame]]


class RunBatch:
    """A micro-batch of rows together with the prior `states` of their runs.

    A state holds the last processed round, the running counts at that round, the stop reason (or `open`),
    and the digests of the reviews the run has `seen`.
    """

    def __init__(self, df: DataFrame, states: DataFrame, sites: Sequence[Site]) -> None:
        self.states = states
        self.timeline = plan_run_timeline(df)
        self._rules = get_stop_rules(sites)
        self._placed = self._with_prior(df, "stop_seq", "reason")

    def admitted(self) -> DataFrame:
        """Return the rows that start a new run or continue an open one."""
        continues_run = _is_open("prior.reason") & (
            col("snapshot_seq") > col("prior.stop_seq")
        )
        return self._placed.filter(col("prior").isNull() | continues_run).drop("prior")

    def behind(self) -> DataFrame:
        """Return the late or duplicate rows: those at or below `last_seq`, their run's last processed round."""
        return self._placed.withColumn("last_seq", col("prior.stop_seq")).filter(
            "snapshot_seq <= last_seq"
        )

    def ends(self, rounds: DataFrame) -> DataFrame:
        """Return the run states after applying `rounds`, which must be distinct and derived from `admitted`."""

        def add_prior_count(count_col: str) -> Column:
            return col(count_col) + coalesce(col("prior")[count_col], lit(0))

        rounds = self._with_prior(rounds, "n_rounds", "n_collected", "n_idle")
        all_rounds_idle = col("n_idle") == col("n_rounds")
        progress = track_progress(rounds, self._rules, self.timeline).withColumns(
            {
                "n_idle": when(all_rounds_idle, add_prior_count("n_idle")).otherwise(
                    col("n_idle")
                ),
                "n_rounds": add_prior_count("n_rounds"),
                "n_collected": add_prior_count("n_collected"),
            }
        )
        return materialize(find_run_ends(progress, self._rules)).withColumn(
            "seen", lit(None).cast("array<binary>")
        )

    def _with_prior(self, df: DataFrame, *fields: str) -> DataFrame:
        prior_states = self.states.select(*RUN_KEY, struct(*fields).alias("prior"))
        return self.timeline.hot.join(
            df, prior_states, spread_by=["snapshot_seq"], how="left"
        )


def signal_stops(
    load_rounds: DataFrame, out: Folder, sites: Sequence[Site] = BUILT_IN_SITES
) -> StreamJob:
    """Append one row per run to `stops`, in the batch that contains the run's final round."""
    stops = AppendTable(out / "stops", _RUN_END_SCHEMA)

    def compute_updates(batch: RunBatch) -> BatchUpdates:
        new_states = batch.ends(batch.admitted().distinct())
        return new_states, {stops: new_states.filter(~_is_open())}

    return _build_run_stream(
        load_rounds,
        lambda log, _: clean_load_rounds(log, get_stop_rules(sites)),
        out,
        sites,
        compute_updates,
        stops,
    )


def collect_while_loading(
    snapshots: DataFrame, out: Folder, site: Site = KAKAOMAP
) -> StreamJob:
    """Append each review from a cumulative site to `reviews` when first seen in its run, until the run stops.

    An open run's state holds its review digests, bounded by the target count that would stop the run. Once it
    stops, the digests are dropped, and only the stop reason and counts are kept to reject later pages.
    """
    reviews = _review_table(out, [site])
    review_key = [*RUN_KEY, "digest"]
    digest = fingerprint(
        *[col(name).cast("string") for name in site.dedup_keys or ITEM_ORDER]
    )

    def compute_updates(batch: RunBatch) -> BatchUpdates:
        pages = batch.admitted()
        prior_digests = batch.states.select(*RUN_KEY, explode("seen").alias("digest"))
        new_reviews = extract_first_seen_reviews(pages, [site]).withColumn(
            "digest", digest
        )
        new_reviews = materialize(new_reviews.join(prior_digests, review_key, "anti"))
        new_states = batch.ends(build_page_rounds(pages, new_reviews))
        digests = prior_digests.union(new_reviews.select(review_key))
        open_run_digests = batch.timeline.hot.join(
            digests, new_states.filter(_is_open()), spread_by=["digest"], how="semi"
        )
        seen = open_run_digests.groupBy(*RUN_KEY).agg(
            collect_list("digest").alias("seen")
        )
        return new_states.drop("seen").join(seen, RUN_KEY, "left"), {
            reviews: truncate_at_run_end(new_reviews, new_states, batch.timeline)
        }

    return replace(
        _build_run_stream(snapshots, read_pages, out, [site], compute_updates, reviews),
        settings=SMALL_BATCH_CONF,
    )


def collect_when_stopped(
    snapshots: DataFrame, out: Folder, sites: Sequence[Site] = (NAVERMAP, DININGCODE)
) -> StreamJob:
    """When a run stops, append its final page's reviews to `reviews`, or record the run in `lost_runs` on error."""
    reviews = _review_table(out, sites)
    lost_runs = AppendTable(
        out / "lost_runs", "site string, run_id bigint, snapshot_seq int, error string"
    )

    def compute_updates(batch: RunBatch) -> BatchUpdates:
        pages = batch.admitted()
        new_states = batch.ends(build_page_rounds(pages))
        final_pages = materialize(
            select_final_pages(pages, new_states.filter(~_is_open()), sites)
        )
        return new_states, {
            reviews: extract_final_page_reviews(final_pages, sites),
            lost_runs: final_pages.dropna(subset=["error"]),
        }

    return replace(
        _build_run_stream(snapshots, read_pages, out, sites, compute_updates, reviews),
        settings=SMALL_BATCH_CONF,
    )


def late_rounds_table(out: Folder) -> AppendTable:
    """Return the table of pages or log rows that arrived at or below `last_seq`, their run's last processed round."""
    return AppendTable(
        out / "set_aside", "site string, run_id bigint, snapshot_seq int, last_seq int"
    )


def hand_over_runs(old: Folder, new: Folder) -> dict[str, DataFrame]:
    """Migrate a run-tracking stream's state from `old` to `new`, and return the new tables by name.

    Only open runs enter the new state store. Stopped runs are archived in a table sorted by `run_id`.
    """
    runs = materialize(_run_state_table(old).read())
    new_state_table = _run_state_table(new)
    new_state_table.seed(runs.filter(_is_open()))
    stopped = runs.filter(~_is_open()).unionByName(
        (old / _RETIRED_RUNS_DIR).read(_RUN_SCHEMA)
    )
    return {
        "runs": new_state_table.read(),
        _RETIRED_RUNS_DIR: (new / _RETIRED_RUNS_DIR).write(stopped.orderBy("run_id")),
    }


def _build_run_stream(
    source: DataFrame,
    transform: Callable[[DataFrame, Sequence[Site]], DataFrame],
    out: Folder,
    sites: Sequence[Site],
    compute_updates: Callable[[RunBatch], BatchUpdates],
    result_table: AppendTable,
) -> StreamJob:
    """Build a job that applies `transform` to the source and writes the result of `compute_updates` for each batch.

    State lookup keys come from the raw source, so the lookup doesn't parse any pages.
    """
    runs = _run_state_table(out)

    def process_batch(df: DataFrame, batch_id: int, states: DataFrame) -> None:
        batch = RunBatch(
            df, _add_retired_states(states, df, out / _RETIRED_RUNS_DIR), sites
        )
        new_states, rows_by_table = compute_updates(batch)
        rows_by_table[late_rounds_table(out)] = batch.behind()
        append_tasks = [
            partial(table.append, new_rows, batch_id)
            for table, new_rows in rows_by_table.items()
        ]
        run_concurrently(
            out.spark, partial(runs.upsert, new_states, batch_id), *append_tasks
        )

    lookup = StateLookup(runs, filter_by_sites(source, sites))
    return with_state(
        transform(source, sites),
        [lookup],
        out,
        process_batch,
        result_table.read,
        col("snapshot_seq"),
    )


def _run_state_table(out: Folder) -> UpsertTable:
    return UpsertTable(out / "runs", _RUN_SCHEMA, RUN_KEY, merge_every=None)


def _add_retired_states(
    states: DataFrame, df: DataFrame, retired_dir: Folder
) -> DataFrame:
    """Add the states of any retired runs in `df`, so that a late page can't restart them.

    Only the ID range of runs missing from the state store is scanned, which is negligible as long as IDs increase.
    """
    if not retired_dir.exists():
        return states
    missing_runs = materialize(
        df.select(*RUN_KEY).distinct().join(states, RUN_KEY, "anti")
    )
    min_run_id, max_run_id = missing_runs.agg(F.min("run_id"), F.max("run_id")).first()
    in_range = retired_dir.read(_RUN_SCHEMA).filter(
        col("run_id").between(min_run_id, max_run_id)
    )
    return states.unionByName(materialize(in_range.join(missing_runs, RUN_KEY, "semi")))


def _is_open(reason_col: str = "reason") -> Column:
    return col(reason_col) == "open"


def _review_table(out: Folder, sites: Sequence[Site]) -> AppendTable:
    review_fields = ", ".join(
        f"`{column}` string" for column in get_review_columns(sites)
    )
    position_fields = (
        "site string, run_id bigint, snapshot_seq int, item_pos int, place_id bigint"
    )
    return AppendTable(out / "reviews", f"{position_fields}, {review_fields}")
