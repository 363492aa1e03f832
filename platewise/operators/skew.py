"""Detect hot keys that are too large for one task, and salt joins on them.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
downstream reuses the partitioning. Most joins here involve an aggregate, so they are salted instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

SPLIT_ROWS_SETTING = "spark.platewise.minPieceRows"
DEFAULT_SPLIT_ROWS = 50_000

_SPLITS_PER_PARTITION = 4
_SAMPLES_PER_SPLIT = 100


@dataclass(frozen=True)
class HotKeys:
    """The hot values of `keys`, identified by hash, and the number of splits for each.

    This only affects partitioning. A wrong estimate hurts performance but never changes the result.
    """

    keys: tuple[str, ...]
    pieces: dict[int, int]
    piece_rows: float

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], min_rows: int | None = None
    ) -> HotKeys:
        """Estimate the hot keys from a sample of the key columns.

        A key is hot if its row count exceeds both `min_rows` and a quarter of the average shuffle partition.
        There are therefore at most four hot keys per shuffle partition, regardless of data size.
        """
        conf = df.sparkSession.conf
        min_rows = min_rows or int(
            conf.get(SPLIT_ROWS_SETTING, str(DEFAULT_SPLIT_ROWS))
        )
        max_splits = _SPLITS_PER_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )
        fraction = min(1.0, _SAMPLES_PER_SPLIT / min_rows)
        top_keys = (
            df.select(xxhash64(*keys).alias("key_hash"))
            .sample(fraction, seed=0)
            .rollup("key_hash")
            .agg((F.count("*") / fraction).alias("n_rows"))
            .filter(col("n_rows") > min_rows)
            .orderBy(desc("n_rows"))
            .take(max_splits + 1)
        )
        row_counts = dict(top_keys)
        total_rows = row_counts.pop(None, 0)
        hot_counts = {
            key_hash: count
            for key_hash, count in row_counts.items()
            if count > total_rows / max_splits
        }
        rows_per_split = max(min_rows, sum(hot_counts.values()) / max_splits)
        split_counts = {
            key_hash: math.ceil(count / rows_per_split)
            for key_hash, count in hot_counts.items()
        }
        return cls(tuple(keys), split_counts, rows_per_split)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(list(self.pieces))

    def n_pieces(self) -> Column:
        splits_by_hash = map_from_arrays(
            lit(list(self.pieces)).cast("array<bigint>"),
            lit(list(self.pieces.values())),
        )
        return when(self.is_hot(), splits_by_hash[xxhash64(*self.keys)]).otherwise(1)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join `df` to a `lookup` with few rows per key. Supports inner, left, semi and anti joins.

        A hot key's rows are salted by the `spread_by` columns, which should vary within the key, and its
        lookup rows are replicated once per salt. The salt is a hash, so it is deterministic across task retries.
        """
        if not self:
            return df.join(lookup, list(self.keys), how)
        salted = df.withColumn("_salt", pmod(F.hash(*spread_by), self.n_pieces()))
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), self.n_pieces() - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Detect the hot keys in `df` and apply `HotKeys.join`. `df` should be cheap to scan twice."""
    return HotKeys.find(df, keys).join(df, lookup, spread_by, how)


def ensure_parallelism(df: DataFrame, *spread_by: Column | str) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has too few partitions for the available cores.

    The plan of `df` must not contain a shuffle, because counting its partitions would execute it.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > n_cores
        else df.repartition(n_cores, *spread_by)
    )
