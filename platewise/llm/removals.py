"""Remove the duplicates found by deduplication from a corpus without sorting its texts.

Far fewer rows are removed than retained, so the corpus is anti-joined with the ids to remove, a materialized
table of eight bytes per row. If it is small enough, Spark broadcasts it and no text is shuffled; otherwise the
texts are shuffled once. Only retained rows that share an id with a removed row need to be disambiguated, using
the digest and a window function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from platewise.llm.documents import dedup_and_unwrap_rows
from platewise.operators.skew import salted_join
from platewise.workspace import materialize

TEXT_KEY = ["doc_order", "digest"]


def find_keys_with_removals(df: DataFrame, retained: DataFrame, key: str) -> DataFrame:
    """Return the `key` values with at least one row in `df` that is not in `retained`, a subset of `df`."""
    deltas = df.select(key, lit(1).alias("surplus")).union(
        retained.select(key, lit(-1))
    )
    return (
        deltas.groupBy(key)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus > 0")
        .select(key)
    )


def list_removals(df: DataFrame, retained: DataFrame) -> DataFrame:
    """Return the ids with rows to remove (with a null `digest`), plus the `TEXT_KEY` of retained rows with those ids.

    `df` holds the `doc_order` of every row in the corpus, and `retained` holds each retained `TEXT_KEY` once.
    """
    removal_ids = materialize(find_keys_with_removals(df, retained, "doc_order"))
    exempt_keys = salted_join(
        retained.select(*TEXT_KEY),
        removal_ids,
        ["doc_order"],
        spread_by=["digest"],
        how="semi",
    )
    return exempt_keys.unionByName(removal_ids, allowMissingColumns=True)


def apply_removals(wrapped: DataFrame, removals: DataFrame) -> DataFrame:
    """Return one document per retained key, with its original columns, from rows wrapped with their `TEXT_KEY`."""
    removal_ids = removals.filter("digest IS NULL").select("doc_order")
    exempt_keys = removals.filter("digest IS NOT NULL")
    unaffected = salted_join(
        wrapped, removal_ids, ["doc_order"], spread_by=["digest"], how="anti"
    ).select("row.*")
    if exempt_keys.isEmpty():
        return unaffected
    return unaffected.union(
        dedup_and_unwrap_rows(wrapped.join(exempt_keys, TEXT_KEY, "semi"), TEXT_KEY)
    )
