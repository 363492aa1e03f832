"""Read and write the account service's store: JSON files, each a single object mapping emails to accounts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode_outer,
    format_string,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    raise_error,
    rtrim,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from platewise.functions import json_text
from platewise.functions.core import with_pushdown_barrier, let
from platewise.operators.picks import last_by
from platewise.sources.folders import Folder
from platewise.sources.json_ranges import read_object_parts
from platewise.sources.swaps import SwappableFolder
from platewise.workspace import materialize, scratch_scope

ACCOUNT_COLUMNS = ["email", "password", "username"]
FILE_NOT_FOUND = "File not found"

_CORRUPT_FILE_MESSAGE = "Damaged store file %s: %s"
_ENTRY_OVERHEAD_BYTES = 50
_LARGE_FILE_RANGES = 8


def write_store(
    accounts: DataFrame, store: Folder, shard_bytes: int = 8 << 20, **notes: object
) -> None:
    """Replace the store with `accounts`, as ASCII-only files of roughly `shard_bytes` each.

    Emails are unique and hash-partitioned, so shards are not skewed. Empty input is written as `{}`. The new
    store is swapped in with `notes` as metadata once complete, leaving no entries from the old store behind.
    """
    swappable = SwappableFolder(store)
    if not swappable.is_unfinished():
        swappable.replace(
            partial(_write_files, _build_shards(accounts, shard_bytes)),
            _copy_files,
            **notes,
        )
        return
    # Materialize first: `accounts` may read from the staging folder that is about to be overwritten.
    with scratch_scope(store.spark):
        swappable.replace(
            partial(_write_files, _build_shards(materialize(accounts), shard_bytes)),
            _copy_files,
            **notes,
        )


def read_store(store: Folder, range_bytes: int = 4 << 20) -> DataFrame:
    """Read the accounts from a store file or folder, each with its `store_key`.

    The store is the service's source of truth, so a missing or corrupt one fails the job rather than returning
    stale or partial data. Files larger than eight times `range_bytes`, such as the service's own, are read
    in parallel in parts of about `range_bytes`, and must be accessible to tasks through `pyarrow.fs`.
    """
    swappable = SwappableFolder(store)
    source = swappable.current()
    sizes = source.file_sizes() if source.exists() else {}
    if not sizes:
        raise ValueError(FILE_NOT_FOUND)
    for name in swappable.lost_files():
        raise ValueError(_CORRUPT_FILE_MESSAGE % (name, FILE_NOT_FOUND))
    # Spark would silently skip a file truncated to zero bytes by a crash.
    if not all(sizes.values()):
        raise ValueError(_CORRUPT_FILE_MESSAGE % (min(sizes, key=sizes.get), "empty"))
    split_threshold = _LARGE_FILE_RANGES * range_bytes
    files = store.spark.read.text(source.path, wholetext=True).filter(
        col("_metadata.file_size") <= split_threshold
    )
    entries = parse_stores(
        files.select(
            col("_metadata.file_name").alias("file_id"), col("value").alias("body")
        )
    )
    if large_files := {
        name: size for name, size in sizes.items() if size > split_threshold
    }:
        entries = entries.unionByName(
            _parse_store_parts(
                read_object_parts(source, large_files, range_bytes)
            ).select(entries.columns)
        )
    corruption_error = raise_error(
        format_string(_CORRUPT_FILE_MESSAGE, "file_id", _validation_error())
    )
    is_live = when(_validation_error().isNotNull(), corruption_error).otherwise(
        col("state") == "live"
    )
    return entries.filter(is_live).select("store_key", *ACCOUNT_COLUMNS)


def parse_stores(files: DataFrame) -> DataFrame:
    """Parse each file's `body` into one row per distinct key, or a single null-key row if it has no keys.

    `file_status` indicates whether the body is a JSON object. Duplicate keys are flagged `is_repeated` and keep
    their last value. `state` is *live* for an account whose email equals its key, *absent* for null or `{}`,
    and *bad* otherwise. `rejected` holds the text of an unparseable file or invalid entry. The
    other columns of `files` are passed through. Does not require a shuffle.
    """
    passthrough_cols = files.drop("body").columns
    key = col("entry.key")
    value = col("entry.value")
    is_live = (col("account.email") == key) & col("account.password").isNotNull()
    state = (
        when(key.isNull(), None)
        .when(value.isNull() | value.rlike(r"\A\{\s*\}"), "absent")
        .when(is_live & col("account.username").isNotNull(), "live")
        .otherwise("bad")
    )
    rejected = (
        when(col("state") == "bad", json_text.as_json(value))
        .otherwise(col("body"))
        .alias("rejected")
    )
    return (
        files.withColumn("store", json_text.parse_object(col("body")))
        .withColumn("file_status", col("store.status"))
        .withColumn("body", when(col("file_status") != "ok", col("body")))
        .withColumn(
            "entry", explode_outer(json_text.dedup_members(col("store.members")))
        )
        .withColumn(
            "account",
            with_pushdown_barrier(let(json_text.as_members(value), _account_fields)),
        )
        .withColumn("state", state)
        .select(
            *passthrough_cols,
            "file_status",
            key.alias("store_key"),
            "entry.is_repeated",
            "state",
            "account.*",
            rejected,
        )
    )


def live_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(col("state") == "live")


def store_defects(entries: DataFrame) -> DataFrame:
    """Return unparseable files (null `store_key`) and invalid entries, with their `reason` and `rejected` text."""
    return entries.select(
        "file_id", "store_key", _validation_error().alias("reason"), "rejected"
    ).dropna(subset=["reason"])


def _build_shards(accounts: DataFrame, shard_bytes: int) -> DataFrame:
    entry_bytes = (
        octet_length(concat("email", *ACCOUNT_COLUMNS)) + _ENTRY_OVERHEAD_BYTES
    )
    total_bytes = accounts.agg(F.sum(entry_bytes)).first()[0]
    if total_bytes is None:
        return accounts.sparkSession.range(1, numPartitions=1).select(lit("{}"))
    entries = sort_array(collect_list(struct("email", struct(*ACCOUNT_COLUMNS))))
    body = to_json(
        map_from_entries(entries), {"writeNonAsciiCharacterAsCodePoint": "true"}
    )
    n_shards = total_bytes // shard_bytes + 1
    sharded = accounts.withColumn("shard", pmod(xxhash64("email"), n_shards))
    # Partition by range so the first partition is never empty, as Spark would still write a file for it.
    return (
        sharded.repartitionByRange(n_shards, "shard")
        .groupBy("shard")
        .agg(body)
        .drop("shard")
    )


def _write_files(bodies: DataFrame, folder: Folder) -> None:
    bodies.write.mode("overwrite").option("maxRecordsPerFile", 1).text(folder.path)


def _copy_files(source: Folder, target: Folder) -> None:
    _write_files(
        source.spark.read.text(source.path, wholetext=True).select(
            rtrim("value", lit("\n"))
        ),
        target,
    )


def _parse_store_parts(parts: DataFrame) -> DataFrame:
    """Parse files split at commas, keeping each key's last occurrence and flagging extra commas as malformed."""
    entries = parse_stores(parts)
    has_extra_comma = col("store_key").isNull() & ~col("is_whole")
    entries = entries.withColumn(
        "file_status", when(has_extra_comma, "malformed").otherwise(col("file_status"))
    )
    return last_by(entries, ["file_id", "store_key"], ["part_start"])


def _account_fields(members: Column) -> Column:
    fields = {
        name: json_text.get_member(members, name)["value"] for name in ACCOUNT_COLUMNS
    }
    return struct(
        *[json_text.as_string(value).alias(name) for name, value in fields.items()]
    )


def _validation_error() -> Column:
    return (
        when(col("file_status") == "missing", FILE_NOT_FOUND)
        .when(col("file_status") != "ok", col("file_status"))
        .when(col("state") == "bad", "bad_entry")
    )
