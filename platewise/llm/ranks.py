"""Distributed row numbering within groups of any size.

A window function would sort each group in a single task. Instead, rows are range-partitioned, sorted and
numbered within each partition, and a cumulative sum of the row counts gives each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from platewise.workspace import materialize

# `monotonically_increasing_id` stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based `rank` within each group of `keys`, and the group size as `n_ranked`.

    Null is treated like any other key. Rows that tie on `order_by` get consecutive ranks and are also spread
    across partitions. The ordering is materialized, so ranks are stable across task retries.
    """
    group_key = struct(*keys) if keys else lit(0)
    indexed = materialize(df.withColumn("_place", monotonically_increasing_id()))
    sorted_df = indexed.repartitionByRange(
        *keys, *order_by, "_place"
    ).sortWithinPartitions(*keys, *order_by, "_place")
    numbered = materialize(
        sorted_df.withColumns(
            {"_place": monotonically_increasing_id(), "_group": group_key}
        )
    )
    numbered = numbered.withColumn("_task", shiftright("_place", _ROW_BITS))
    partition_stats = numbered.groupBy("_group", "_task").agg(
        count("*").alias("n_rows"), F.max("_place").alias("last")
    )
    group_window = Window.partitionBy("_group")
    rank_offsets = partition_stats.select(
        "_group",
        "_task",
        (F.sum("n_rows").over(group_window.orderBy("_task")) - 1 - col("last")).alias(
            "_shift"
        ),
        F.sum("n_rows").over(group_window).alias("n_ranked"),
    )
    rank = (col("_place") + col("_shift")).alias("rank")
    return numbered.join(materialize(rank_offsets), ["_group", "_task"]).select(
        *df.columns, rank, "n_ranked"
    )
