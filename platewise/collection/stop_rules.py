"""Stop rules that determine where a run's page-loading loop ends.

The rules operate on *rounds*: one row per `snapshot_seq` of a run with `n_items` (items on the page),
`n_new` (newly collected reviews) and `more_visible`. Gaps in `snapshot_seq` are ignored. A run ends at
its first round with a stop reason or, if there is none, at its last round with reason `open`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    when,
)

from platewise.functions.core import switch
from platewise.operators.picks import first_by
from platewise.operators.timeline import Timeline, max_fold, sum_fold

RUN_KEY = ["run_id", "site"]


@dataclass(frozen=True)
class StopRule:
    """Base class for stop rules. The default implementation never stops a run."""

    def is_idle(self) -> Column:
        """Return whether a round made no progress. `n_idle` counts consecutive idle rounds."""
        return lit(False)

    def reason(self) -> Column:
        """Return the round's stop reason, or null. May also read the running `n_collected` and `n_idle`."""
        return lit(None).cast("string")


@dataclass(frozen=True)
class TargetReviewsRule(StopRule):
    """For infinite scrolling: stop at `target` collected reviews, or after `patience` rounds that add none."""

    target: int = 500
    patience: int = 8

    def is_idle(self) -> Column:
        return col("n_new") == 0

    def reason(self) -> Column:
        return when(col("n_collected") >= self.target, "target").when(
            col("n_idle") >= self.patience, "stalled"
        )


@dataclass(frozen=True)
class MinItemsRule(StopRule):
    """For a "more" link: stop at `min_count` items on the page, or after `patience` rounds without the link."""

    min_count: int = 570
    patience: int = 3

    def is_idle(self) -> Column:
        return ~col("more_visible").eqNullSafe(True)

    def reason(self) -> Column:
        return when(col("n_items") >= self.min_count, "target").when(
            col("n_idle") >= self.patience, "stalled"
        )


@dataclass(frozen=True)
class ButtonExhaustedRule(StopRule):
    """For a button that is hidden once all reviews are loaded. A missing button stops the run as `failed`.

    The button's container is used as a proxy for it, unless `needs_button` requires the button itself to be visible.
    """

    max_clicks: int = 1000
    needs_button: bool = False

    def reason(self) -> Column:
        is_button_unavailable = (
            ~col("button_visible").eqNullSafe(True) if self.needs_button else lit(False)
        )
        return (
            when(col("snapshot_seq") >= self.max_clicks, "cap")
            .when(col("more_visible").isNull(), "failed")
            .when(~col("more_visible"), "exhausted")
            .when(is_button_unavailable, "failed")
        )


def clean_load_rounds(
    load_rounds: DataFrame, rules: Mapping[str, StopRule]
) -> DataFrame:
    """Filter the load log to the sites in `rules`, replacing null counts and negative `n_new` with 0."""
    return load_rounds.filter(col("site").isin(list(rules))).select(
        *RUN_KEY,
        "snapshot_seq",
        coalesce("n_items", lit(0)).cast("bigint").alias("n_items"),
        greatest("n_new", lit(0)).cast("bigint").alias("n_new"),
        "more_visible",
    )


def with_may_stop(rounds: DataFrame, rules: Mapping[str, StopRule]) -> DataFrame:
    """Add `may_stop`, which is false for rounds that cannot stop their run regardless of earlier rounds."""
    site, max_count = col("site"), lit(2**63 - 1)
    is_idle = switch(site, rules, lambda rule: rule.is_idle()).cast("boolean")
    worst_case = rounds.withColumns(
        {"n_new": lit(0), "n_collected": max_count, "n_rounds": max_count}
    )
    worst_case = worst_case.withColumn("n_idle", when(is_idle, max_count).otherwise(0))
    reason = switch(site, rules, lambda rule: rule.reason())
    return worst_case.select(*rounds.columns, reason.isNotNull().alias("may_stop"))


def plan_run_timeline(rounds: DataFrame) -> Timeline:
    return Timeline.plan(rounds, RUN_KEY, ["snapshot_seq"])


def track_progress(
    rounds: DataFrame, rules: Mapping[str, StopRule], timeline: Timeline
) -> DataFrame:
    """Add the running counts `n_rounds`, `n_collected` and `n_idle`. `rounds` must already be deduplicated."""
    with_totals = timeline.through(
        rounds, n_rounds=sum_fold(lit(1)), n_collected=sum_fold(col("n_new"))
    )
    is_idle = switch(col("site"), rules, lambda rule: rule.is_idle()).cast("boolean")
    with_last_busy = timeline.through(
        with_totals, last_busy=max_fold(when(is_idle, 0).otherwise(col("n_rounds")))
    )
    return with_last_busy.withColumn("n_idle", col("n_rounds") - col("last_busy")).drop(
        "last_busy"
    )


def find_run_ends(
    progress: DataFrame, rules: Mapping[str, StopRule], **aggregates: Column
) -> DataFrame:
    """Return each run's `stop_seq`, `reason`, counts at that round, and `aggregates` over all its rounds."""
    with_reason = progress.withColumn(
        "reason", switch(col("site"), rules, lambda rule: rule.reason())
    )
    return first_by(
        with_reason, RUN_KEY, [_end_rank(col("reason"))], **aggregates
    ).select(
        *RUN_KEY,
        col("snapshot_seq").alias("stop_seq"),
        coalesce("reason", lit("open")).alias("reason"),
        *("n_items", "n_collected", "n_idle", "n_rounds"),
        *aggregates,
    )


def compute_run_cutoffs(
    load_rounds: DataFrame, rules: Mapping[str, StopRule]
) -> DataFrame:
    """Compute the cutoff of every run in the load log using its site's stop rule."""
    rounds = clean_load_rounds(load_rounds, rules)
    return find_run_ends(
        track_progress(rounds.distinct(), rules, plan_run_timeline(rounds)), rules
    )


def compare_patience_values(
    load_rounds: DataFrame,
    rules: Mapping[str, TargetReviewsRule | MinItemsRule],
    max_patience: int = 8,
) -> DataFrame:
    """Simulate each patience value and report stop reason counts, total rounds and total yield per site.

    The running counts don't depend on the patience, so one pass over the log covers all values.
    """
    rounds = clean_load_rounds(load_rounds, rules)
    progress = track_progress(rounds.distinct(), rules, plan_run_timeline(rounds))

    def get_yield(rule: StopRule) -> Column:
        return (
            col("n_collected")
            if isinstance(rule, TargetReviewsRule)
            else greatest("n_items", lit(0))
        )

    reason = switch(
        col("site"),
        rules,
        lambda rule: replace(rule, patience=col("patience")).reason(),
    )
    round_metrics = {
        "n_target": reason.eqNullSafe("target").cast("int"),
        "n_stalled": reason.eqNullSafe("stalled").cast("int"),
        "total_rounds": col("n_rounds"),
        "total_yield": switch(col("site"), rules, get_yield),
    }
    return (
        progress.withColumn("patience", explode(sequence(lit(1), lit(max_patience))))
        .withColumns({**round_metrics, "rank": _end_rank(reason)})
        .groupBy(*RUN_KEY, "patience")
        .agg(*[min_by(name, "rank").alias(name) for name in round_metrics])
        .groupBy("site", "patience")
        .agg(
            count("*").alias("n_runs"),
            *[F.sum(name).alias(name) for name in round_metrics],
        )
    )


def _end_rank(reason: Column) -> Column:
    """Build a sort key that is lowest for a run's first round with a stop reason or, if none, its last round."""
    position = col("snapshot_seq").cast("bigint")
    return when(reason.isNotNull(), position).otherwise((1 << 32) - position)
