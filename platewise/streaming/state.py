"""Keyed state backed by Spark's state store, for streams whose micro-batches are processed as DataFrames.

A stateful function would receive all rows of a hot key in one Python task. Here the rows bypass the state store,
and only their keys go to a streaming aggregation that holds the latest change for each key of a table. In update
mode it emits only the keys a batch touches, and partial aggregation combines duplicate keys before the shuffle.
Each batch upserts into the table, whose change log is a second source of the same query. Changes therefore reach
the state store with the next batch, before its keys are looked up, and no batch rereads an earlier batch's rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when, zeroifnull

from platewise.operators.batches import batch_limits, batch_number
from platewise.sources.folders import Folder
from platewise.sources.tables import ANY_FILE_AGE
from platewise.sources.versions import CHANGED_IN, DELETED, UpsertTable, Versions
from platewise.streaming.jobs import StreamJob, for_each_batch
from platewise.workspace import scratch_scope

MAX_SPLITS_SETTING = "spark.platewise.maxBatchSplits"


@dataclass(frozen=True)
class StateLookup:
    """A table owned by the job, and the stream of `keys` that each batch looks up in it.

    Deleting a row removes its values from the state store. Its key remains until a `rollover`, as do unmatched keys.
    """

    table: UpsertTable
    keys: DataFrame

    def answers(self) -> DataFrame:
        """Return a stream of every requested or changed key with its latest `change`."""
        change_log = self.table.changes
        change_log.versions.folder.create()
        reader = self.keys.sparkSession.readStream.schema(change_log.schema).options(
            **ANY_FILE_AGE
        )
        change_log_df = reader.parquet(
            change_log.versions.folder.path, recursiveFileLookup=True
        )
        return self._newest(self.keys.select(*self.table.keys), change_log_df)

    def rows(self, lookup_df: DataFrame, pending_versions: Sequence[int]) -> DataFrame:
        """Return the table rows in `lookup_df`, after applying versions that have not reached the state store yet."""
        if pending_versions:
            lookup_df = self._newest(
                lookup_df, self.table.changes.read_versions(pending_versions)
            )
        return lookup_df.filter(isnotnull("change.row")).select(
            *self.table.keys, "change.row.*"
        )

    def _newest(self, keyed_df: DataFrame, change_log_df: DataFrame) -> DataFrame:
        keys = self.table.keys
        row = when(
            ~col(DELETED),
            struct(*[name for name in self.table.columns if name not in keys]),
        )
        changes = change_log_df.select(
            *keys, struct(CHANGED_IN, row.alias("row")).alias("change")
        )
        return (
            changes.unionByName(keyed_df, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(F.max("change").alias("change"))
        )


class _SlicePlan(NamedTuple):
    """The slice boundaries of a batch, and the stream-wide number of its first slice."""

    cuts: list[int]
    first: int

    def numbers(self) -> range:
        return range(self.first, self.first + len(self.cuts) + 1)


def with_state(
    stream: DataFrame,
    lookups: Sequence[StateLookup],
    out: Folder,
    process_batch: Callable[..., object],
    read_result: Callable[[], DataFrame],
    position: Column | None = None,
) -> StreamJob:
    """Build a job that calls `process_batch(df, version, *state_dfs)` for each non-empty batch. Versions start at 0.

    `state_dfs` has one DataFrame per lookup: the table's rows for the batch's keys as of the start of the batch,
    and possibly other rows changed by the previous batch. Spark retries a failed batch with the same `state_dfs`,
    so `process_batch` must write under its version, which the tables in `sources.versions` do idempotently.

    If rows must arrive in ascending `position` order, their source can't split a backlog. A batch with more splits
    than `spark.platewise.maxBatchSplits` (16 per core by default) is then sliced by position, and each slice
    is processed and committed as a separate version.
    """
    parts = [stream, *(lookup.answers() for lookup in lookups)]
    tagged_dfs = [
        df.select(lit(i).alias("part"), struct("*").alias(f"part_{i}"))
        for i, df in enumerate(parts)
    ]

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(out.spark) as scratch:
            batch_df.write.partitionBy("part").parquet((scratch / "batch").path)
            part_dirs = [
                (scratch / "batch").partition("part", str(i)) for i in range(len(parts))
            ]
            if not part_dirs[0].exists():
                return
            input_df, *lookup_dfs = (
                part.read(batch_df.schema).select(f"part_{i}.*")
                for i, part in enumerate(part_dirs)
            )
            plan = _plan_slices(Versions(out / "slices"), input_df, batch_id, position)
            for version, slice_df in zip(
                plan.numbers(),
                _split_batch(input_df, plan, position, scratch / "slices"),
            ):
                state_dfs = [
                    lookup.rows(df, range(plan.first, version))
                    for lookup, df in zip(lookups, lookup_dfs)
                ]
                with scratch_scope(out.spark):
                    process_batch(slice_df, version, *state_dfs)

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    return replace(
        for_each_batch(combined_df, out, run_batch, read_result), feeds_itself=True
    )


def _plan_slices(
    plans: Versions, df: DataFrame, batch_id: int, position: Column | None
) -> _SlicePlan:
    """Return the batch's slice plan, committing it first so that a retry uses the same boundaries and numbers."""
    if not plans.has(batch_id):
        spark, boundaries = df.sparkSession, []
        max_splits = int(
            spark.conf.get(
                MAX_SPLITS_SETTING, str(16 * spark.sparkContext.defaultParallelism)
            )
        )
        if (
            position is not None
            and (n_slices := math.ceil(df.rdd.getNumPartitions() / max_splits)) > 1
        ):
            boundaries = batch_limits(df, position, n_slices)[:-1]
        previous_id = next(filter(plans.has, reversed(range(batch_id))), None)
        first_version = (
            0
            if previous_id is None
            else _SlicePlan(**plans.notes(previous_id)).numbers().stop
        )
        plans.commit(batch_id, Folder.create, cuts=boundaries, first=first_version)
    return _SlicePlan(**plans.notes(batch_id))


def _split_batch(
    df: DataFrame, plan: _SlicePlan, position: Column | None, folder: Folder
) -> list[DataFrame]:
    if not plan.cuts:
        return [df]
    sliced_df = folder.write(
        df.withColumn("slice", zeroifnull(batch_number(position, plan.cuts))), "slice"
    )
    return [
        sliced_df.filter(col("slice") == i).drop("slice")
        for i in range(len(plan.cuts) + 1)
    ]
