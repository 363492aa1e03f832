"""A blocked Bloom filter stored as a table, so it doesn't have to fit on a single machine.

Each key sets eight bits in a single 256-bit block. Building the filter aggregates by block, and
probing joins on the block. At 16 bits per key, the false positive rate is about 1 in 700.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from platewise.workspace import materialize

_WORD_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")
_KEYS_PER_BLOCK = 16
_MAX_BROADCAST_BLOCKS = 1 << 17


def build_filter(
    df: DataFrame, key_hash: Column, max_blocks: int | None = None
) -> DataFrame:
    """Build the filter blocks from each row's 64-bit `key_hash`, sized by the approximate distinct key count."""
    hashes = df.select(key_hash.alias("key_hash"))
    n_blocks = (
        hashes.agg(approx_count_distinct("key_hash")).first()[0] // _KEYS_PER_BLOCK + 1
    )
    if max_blocks is not None:
        n_blocks = min(n_blocks, max_blocks)
    word_aggs = [
        bit_or(mask).alias(word) for word, mask in _bit_masks(col("key_hash")).items()
    ]
    blocks = hashes.groupBy(pmod("key_hash", n_blocks).alias("block")).agg(*word_aggs)
    return blocks.select(lit(n_blocks).cast("bigint").alias("n_blocks"), "*")


def probe_filter(
    df: DataFrame, key_hash: Column, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, which is true for every key in the filter and for rare false positives."""
    n_blocks = max((block.n_blocks for block in blocks.take(1)), default=1)
    hashed = df.withColumn("key_hash", key_hash).withColumn(
        "block", pmod("key_hash", n_blocks)
    )
    masks = _bit_masks(col("key_hash"))
    all_bits_set = reduce(
        operator.and_,
        (col(word).bitwiseAND(mask) == mask for word, mask in masks.items()),
    )
    return hashed.join(blocks, "block", "left").select(
        *df.columns, all_bits_set.eqNullSafe(True).alias(output_col)
    )


def flag_keys(df: DataFrame, keys: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, true for every row matching `keys` and for some false positives, without shuffling `df`.

    The filter is broadcast, so its bits are capped at 4 MB regardless of the key count. Above two million keys
    the false positive rate rises, reaching about one third at eight million. Matching is null-safe.
    """
    key_hash = xxhash64(*keys.columns)
    blocks = materialize(
        build_filter(materialize(keys), key_hash, _MAX_BROADCAST_BLOCKS)
    )
    return probe_filter(df, key_hash, broadcast(blocks), output_col)


def _bit_masks(key_hash: Column) -> dict[str, Column]:
    """Return a two-bit mask for each word, derived from a second hash so the bits are independent of the block."""
    secondary_hash = xxhash64(key_hash)

    def get_bit_mask(bit_index: int) -> Column:
        position = shiftright(secondary_hash, 6 * bit_index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return {
        word: get_bit_mask(2 * index).bitwiseOR(get_bit_mask(2 * index + 1))
        for index, word in enumerate(_WORD_COLUMNS)
    }
