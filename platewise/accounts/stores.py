"""Audit, reconcile and restore saved JSON stores, and incrementally update a checkpointed store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from platewise.accounts.replay import final_accounts
from platewise.operators.picks import last_by
from platewise.sources.folders import Folder
from platewise.sources.swaps import SwappableFolder
from platewise.sources.user_store import (
    ACCOUNT_COLUMNS,
    FILE_NOT_FOUND,
    live_entries,
    read_store,
    write_store,
)
from platewise.workspace import materialize, scratch_scope

_FILE_ORDER = ["saved_at", "file_id"]


def audit_stores(entries: DataFrame) -> DataFrame:
    """Return the status of each file from `parse_stores` and, for JSON objects, its entry counts by state."""
    is_object = col("file_status") == "ok"

    def count_entries(condition: Column) -> Column:
        return when(is_object, count_if(condition))

    counts = entries.groupBy("file_id", "file_status").agg(
        *[
            count_entries(col("state") == state).alias(f"n_{state}")
            for state in ("live", "absent", "bad")
        ],
        count_entries(col("is_repeated")).alias("n_repeated_keys"),
    )
    status = when(col("n_bad") > 0, "bad_entries").otherwise(col("file_status"))
    return counts.withColumn("file_status", status).withColumnRenamed(
        "file_status", "status"
    )


def restore_accounts(entries: DataFrame) -> DataFrame:
    """Return the latest live entry for each email across all store files."""
    live = live_entries(entries).select(*ACCOUNT_COLUMNS, *_FILE_ORDER)
    return last_by(live, ["email"], _FILE_ORDER).select(*ACCOUNT_COLUMNS)


def reconcile_stores(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Compare each email's latest stored record with the accounts table. The output excludes passwords."""
    live = live_entries(entries).select(*ACCOUNT_COLUMNS, *_FILE_ORDER)
    variants = last_by(live, ACCOUNT_COLUMNS, _FILE_ORDER, n_files=count("*"))
    stored_accounts = last_by(
        variants,
        ["email"],
        _FILE_ORDER,
        n_files=F.sum("n_files"),
        n_variants=count("*"),
    )
    table_accounts = users.select(
        "email", struct("password", "username").alias("account")
    )
    password_matches = col("password") == col("account.password")
    username_matches = col("username") == col("account.username")
    status = (
        when(col("account").isNull(), "only_store")
        .when(col("file_id").isNull(), "only_table")
        .when(password_matches & username_matches, "same")
        .when(username_matches, "password_differs")
        .when(password_matches, "username_differs")
        .otherwise("both_differ")
    )
    return (
        stored_accounts.join(table_accounts, "email", "full")
        .select("email", status.alias("status"), "file_id", "n_files", "n_variants")
        .fillna(0, ["n_files", "n_variants"])
    )


class CheckpointedStore:
    """A JSON store that is rewritten by each batch of commands and checkpoints its offset in the log.

    The new store and its offset are committed atomically, so a job interrupted at any point can be
    restarted with the same log. Previous versions of the store aren't retained.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def exists(self) -> bool:
        return SwappableFolder(self._folder).notes() is not None

    def create(self, accounts: DataFrame) -> None:
        self._replace(accounts, applied_through=None)

    def accounts(self) -> DataFrame:
        return read_store(self._folder).select(*ACCOUNT_COLUMNS)

    def applied_through(self) -> int | None:
        """Return the last log `seq` applied to the store."""
        if (metadata := SwappableFolder(self._folder).notes()) is None:
            raise ValueError(FILE_NOT_FOUND)
        return metadata["applied_through"]

    def pending(self, log: DataFrame) -> DataFrame:
        """Return the rows of `log` that haven't been applied to the store yet."""
        last_applied_seq = self.applied_through()
        return (
            log
            if last_applied_seq is None
            else log.filter(col("seq") > last_applied_seq)
        )

    def apply(self, commands: DataFrame, through_seq: int) -> None:
        """Apply pending commands up to and including `through_seq`. Reapplying a committed batch is a no-op."""
        last_applied_seq = self.applied_through()
        if last_applied_seq is None or through_seq > last_applied_seq:
            batch = self.pending(commands).filter(col("seq") <= through_seq)
            self._replace(final_accounts(self.accounts(), batch), through_seq)

    def _replace(self, accounts: DataFrame, applied_through: int | None) -> None:
        with scratch_scope(self._folder.spark):
            write_store(
                materialize(accounts), self._folder, applied_through=applied_through
            )
