"""Skew-tolerant running aggregates per key.

A window sorts each key in a single task. To avoid that, a hot key's rows are range-partitioned into
consecutive slices. Each slice is its own window partition, and its results are combined with a carry
computed from the totals of the preceding slices. Hot rows are materialized once so that computing
carries doesn't rescan the other rows. Without hot keys the plan is a plain window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
)

from platewise.operators.skew import HotKeys
from platewise.workspace import materialize

_SLICE_COLUMN = "_slice"
_UNSLICED = -1
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Fold:
    """An aggregate of `value` that ignores nulls and supports merging partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_fold(value: Column) -> Fold:
    return Fold(value, F.sum, lambda left, right: coalesce(left + right, left, right))


def max_fold(value: Column) -> Fold:
    """Return a max fold. For a struct whose first field is the order column, it selects the latest value."""
    return Fold(value, F.max, greatest)


def min_fold(value: Column) -> Fold:
    """Return a min fold. For a struct whose first field is the order column, it selects the earliest value."""
    return Fold(value, F.min, least)


@dataclass(frozen=True)
class Timeline:
    """A window plan partitioned by non-null keys and ordered by integer columns, nulls first.

    A timeline can be reused for any DataFrame derived from the one it was planned on, and chained
    calls share one shuffle. Results may include a helper column, so select the columns you need.
    """

    hot: HotKeys
    order: tuple[str, ...]
    cuts: list[list[int]]

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Detect hot keys and sample range boundaries that split their rows into roughly equal slices."""
        hot_keys = HotKeys.find(df, keys)
        if not hot_keys:
            return cls(hot_keys, tuple(order), [])
        n_slices = sum(hot_keys.pieces.values())
        sample = (
            df.filter(hot_keys.is_hot())
            .select(_sort_key(order).alias("position"))
            .sample(min(1.0, _SAMPLES_PER_SLICE / hot_keys.piece_rows), seed=0)
            .orderBy("position")
            .take(2 * _SAMPLES_PER_SLICE * n_slices)
        )
        step = max(1, len(sample) // n_slices)
        return cls(hot_keys, tuple(order), [row.position for row in sample[step::step]])

    def through(self, df: DataFrame, **folds: Fold) -> DataFrame:
        """Add a column for each fold over the key's rows up to and including the current row."""
        return self._run(df, folds, asc, Window.currentRow)

    def before(self, df: DataFrame, **folds: Fold) -> DataFrame:
        """Add a column for each fold over the key's preceding rows; null if there are none."""
        return self._run(df, folds, asc, -1)

    def after(self, df: DataFrame, **folds: Fold) -> DataFrame:
        """Add a column for each fold over the key's following rows; null if there are none."""
        return self._run(df, folds, desc, -1)

    def _run(
        self,
        df: DataFrame,
        folds: Mapping[str, Fold],
        direction: Callable[[str], Column],
        frame_end: int,
    ) -> DataFrame:
        partition_cols = (
            [*self.hot.keys, _SLICE_COLUMN] if self.cuts else list(self.hot.keys)
        )
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, self.order)
        )
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        running_aggs = {
            name: fold.aggregate(fold.value).over(frame) for name, fold in folds.items()
        }
        if not self.cuts:
            return df.withColumns(running_aggs)
        if _SLICE_COLUMN not in df.columns:
            hot_rows = materialize(
                df.filter(self.hot.is_hot()).withColumn(_SLICE_COLUMN, self._slice_no())
            )
            df = (
                df.filter(~self.hot.is_hot())
                .withColumn(_SLICE_COLUMN, lit(_UNSLICED))
                .union(hot_rows)
            )
        combined = {
            name: fold.combine(col(name), col("_carry")[name])
            for name, fold in folds.items()
        }
        carries = self._carries(df, folds, direction)
        return (
            df.withColumns(running_aggs)
            .join(carries, partition_cols, "left")
            .withColumns(combined)
            .drop("_carry")
        )

    def _carries(
        self,
        df: DataFrame,
        folds: Mapping[str, Fold],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Return one row per slice of each hot key, with the folds aggregated over all preceding slices."""
        keys = self.hot.keys
        totals = (
            df.filter(col(_SLICE_COLUMN) != _UNSLICED)
            .groupBy(*keys, _SLICE_COLUMN)
            .agg(
                *[
                    fold.aggregate(fold.value).alias(name)
                    for name, fold in folds.items()
                ]
            )
        )
        preceding = (
            Window.partitionBy(*keys)
            .orderBy(direction(_SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = struct(
            *[
                fold.aggregate(col(name)).over(preceding).alias(name)
                for name, fold in folds.items()
            ]
        )
        return materialize(totals.select(*keys, _SLICE_COLUMN, carry.alias("_carry")))

    def _slice_no(self) -> Column:
        """Return the row's slice index: the number of boundaries at or before it, found by binary search."""
        boundaries = from_json(lit(json.dumps(self.cuts)), "array<array<bigint>>")
        steps = lit([1 << bit for bit in reversed(range(len(self.cuts).bit_length()))])
        position = _sort_key(self.order)

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) <= position, index + step
            ).otherwise(index)

        return F.aggregate(steps, lit(0), advance)


def _sort_key(order: Sequence[str]) -> Column:
    return array(*[col(name).cast("bigint") for name in order])
