"""Exact deduplication that keeps the largest duplicate groups out of the shuffle.

A Misra-Gries summary with k counters captures every digest that occurs in more than 1 / (k + 1) of the rows.
These candidates are counted exactly, and the surviving row of each confirmed heavy hitter is broadcast, so its
duplicates are resolved map-side. The remaining rows, where no group exceeds that fraction, are shuffled by digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    struct,
)

from platewise.llm.documents import wrap_rows, doc_id, doc_order, text_digest
from platewise.llm.removals import apply_removals, list_removals
from platewise.workspace import materialize, staging

DEFAULT_COUNTERS = 1024


def find_exact_duplicates(docs: DataFrame, n_counters: int | None = None) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, a `kept` flag and the text `digest`.

    Texts are compared by SHA-256 without normalization, and null is treated as empty. The row with the largest
    id is kept, with null ids ranked last. If several rows share that id and text, exactly one is `kept`.

    Texts of any length are hashed in full. Other columns are ignored, and an empty table returns no rows.
    """
    return _flag_duplicates(docs, n_counters).drop("is_heavy")


def drop_exact_duplicates(docs: DataFrame, n_counters: int | None = None) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns.

    Heavy hitters are filtered by their broadcast `keep_id`, so only the remaining duplicates are listed for removal.
    """
    flagged = _flag_duplicates(docs, n_counters).select("*", doc_order())
    with staging(docs.sparkSession) as persist_result:
        removals = persist_result(
            list_removals(
                flagged.filter("NOT is_heavy OR doc_id <=> keep_id"),
                flagged.filter("kept"),
            )
        )
    heavy_hitters = flagged.filter("is_heavy AND kept").select(
        "digest", "keep_id", "is_heavy"
    )
    wrapped_rows = wrap_rows(docs, doc_id(), doc_order(), text_digest()).join(
        broadcast(heavy_hitters), "digest", "left"
    )
    return apply_removals(
        wrapped_rows.filter("is_heavy IS NULL OR doc_id <=> keep_id"), removals
    )


def find_heavy_hitters(digests: DataFrame, n_counters: int | None = None) -> DataFrame:
    """Return `group_size`, `keep_id` and `keep_row` for each digest in more than `1 / (n_counters + 1)` of the rows.

    Returns at most `n_counters` digests. The default is large enough to catch every group that would
    fill a quarter of a shuffle partition.
    """
    n_partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summary_size = n_counters or max(DEFAULT_COUNTERS, 4 * n_partitions)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from misra_gries(
            (batch["digest"] for batch in batches), summary_size
        ).to_batches()

    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, weight bigint"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = (
        merged.orderBy(desc("weight"), "digest").limit(summary_size).select("digest")
    )
    verified = (
        digests.join(broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(
            count("*").alias("group_size"),
            F.max(struct("doc_id", "row_no")).alias("winner"),
        )
        .filter(col("group_size") > digests.count() // (summary_size + 1))
    )
    return verified.selectExpr(
        "digest", "group_size", "winner.doc_id AS keep_id", "winner.row_no AS keep_row"
    )


def misra_gries(chunks: Iterable[pa.Array], n_counters: int) -> pa.Table:
    """Return up to `n_counters` values, each with a `weight` that undercounts it by at most n / (n_counters + 1).

    Chunks are merged as in Agarwal et al., "Mergeable Summaries" (PODS 2012): sum the counters, then
    subtract the (n_counters + 1)-th largest weight from all of them.
    """
    counters = pa.table(
        {"digest": pa.array([], pa.binary()), "weight": pa.array([], pa.int64())}
    )
    for chunk in chunks:
        increments = pa.table(
            {"digest": chunk.cast(pa.binary()), "weight": np.ones(len(chunk), np.int64)}
        )
        summed = (
            pa.concat_tables([counters, increments])
            .group_by("digest", use_threads=False)
            .aggregate([("weight", "sum")])
        )
        weights = summed["weight_sum"].to_numpy()
        if len(weights) > n_counters:
            weights = weights - np.partition(weights, -n_counters - 1)[-n_counters - 1]
        counters = pa.table({"digest": summed["digest"], "weight": weights}).filter(
            weights > 0
        )
    return counters


def _flag_duplicates(docs: DataFrame, n_counters: int | None) -> DataFrame:
    """Return the `find_exact_duplicates` columns plus `is_heavy`. Heavy hitters are few enough to broadcast."""
    with staging(docs.sparkSession) as persist_result:
        digests = _digests_with_row_ids(docs)
        flagged = digests.join(
            broadcast(materialize(find_heavy_hitters(digests, n_counters))),
            "digest",
            "left",
        )
        flagged = flagged.withColumn("is_heavy", isnotnull("group_size"))
        heavy_rows = flagged.filter("is_heavy").withColumn(
            "kept", col("row_no") == col("keep_row")
        )
        rank_window = Window.partitionBy("digest").orderBy(
            desc("doc_id"), desc("row_no")
        )
        group_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        non_heavy_rows = flagged.filter("NOT is_heavy").withColumns(
            {
                "keep_id": F.max("doc_id").over(group_window),
                "group_size": count("*").over(group_window),
                "kept": row_number().over(rank_window) == 1,
            }
        )
        return persist_result(
            heavy_rows.unionByName(non_heavy_rows).select(
                "doc_id", "keep_id", "group_size", "kept", "digest", "is_heavy"
            )
        )


def _digests_with_row_ids(docs: DataFrame) -> DataFrame:
    """Return text digests with row ids, materialized so that the ids are stable across task retries."""
    return materialize(
        docs.select(
            doc_id(), text_digest(), monotonically_increasing_id().alias("row_no")
        )
    )
