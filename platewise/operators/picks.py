"""Deduplicate to one row per key, using an aggregate to get partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the minimum `order` for each key, plus any aggregates over all of the key's rows."""
    return _select_row_per_key(df, keys, order, min_by, aggregates)


def last_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the maximum `order` for each key, plus any aggregates over all of the key's rows."""
    return _select_row_per_key(df, keys, order, max_by, aggregates)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    output_cols = dict.fromkeys([*df.columns, *aggregates])
    return deduplicated.select(
        *[f"_row.{name}" if name in value_cols else name for name in output_cols]
    )
