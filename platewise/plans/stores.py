"""Jobs that read, audit and update the account service's JSON stores."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewise.accounts import erasure, stores
from platewise.accounts.requests import validate_requests
from platewise.operators.batches import batch_limits
from platewise.operators.parallel import run_concurrently
from platewise.operators.skew import ensure_parallelism
from platewise.sources import user_store
from platewise.sources.local import local_frame
from platewise.sources.tables import read_table, read_tables
from platewise.workspace import materialize, output_folder, scratch_scope

log = logging.getLogger(__name__)


def read_user_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the saved stores into `stored_accounts`; write unreadable files and invalid entries to `store_defects`."""
    out = output_folder(spark, out_dir)
    with scratch_scope(spark):
        entries = materialize(_read_store_entries(spark, data_dir))
        accounts = user_store.live_entries(entries).select(
            "file_id", *user_store.ACCOUNT_COLUMNS, "saved_at"
        )
        return run_concurrently(
            spark,
            partial((out / "stored_accounts").write, accounts),
            partial((out / "store_defects").write, user_store.store_defects(entries)),
        )[0]


def audit_user_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every saved store for data loss, corruption, invalid entries and duplicate keys."""
    return stores.audit_stores(
        user_store.parse_stores(read_table(spark, data_dir, "user_store_files"))
    )


def reconcile_user_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved stores with the accounts table to find missing, extra and mismatched accounts."""
    return stores.reconcile_stores(
        _read_store_entries(spark, data_dir),
        read_table(spark, data_dir, "user_accounts"),
    )


def write_user_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the JSON `store` with the accounts table, then read it back and return it."""
    store = output_folder(spark, out_dir) / "store"
    user_store.write_store(read_table(spark, data_dir, "user_accounts"), store)
    return user_store.read_store(store)


def erase_deleted_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the saved stores and the command log, excluding users who deleted their account.

    Writes `cleaned_stores`, `cleaned_commands` and a counts-only `erasure_report`. Returns the cleaned stores.
    """
    out = output_folder(spark, out_dir)
    users, commands, files = read_tables(
        spark, data_dir, "user_accounts", "user_commands", "user_store_files"
    )
    with scratch_scope(spark):
        erased = materialize(erasure.find_erased_emails(users, commands))
        cleaned_stores, cleaned_commands, n_erased, n_commands = run_concurrently(
            spark,
            lambda: (out / "cleaned_stores").write(
                erasure.redact_stores(ensure_parallelism(files, "file_id"), erased)
            ),
            lambda: (out / "cleaned_commands").write(
                erasure.drop_erased_commands(commands, erased)
            ),
            erased.count,
            commands.select("seq").distinct().count,
        )
    counts = (
        n_erased,
        n_commands - cleaned_commands.count(),
        cleaned_stores.filter("status = 'withheld'").count(),
    )
    schema = (
        "n_erased_emails bigint, n_removed_commands bigint, n_withheld_files bigint"
    )
    (out / "erasure_report").write(local_frame(spark, [counts], schema))
    log.info("Erased %d emails and %d commands; withheld %d files", *counts)
    return cleaned_stores.drop("saved_at")


def account_store_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Restore `working_store` from the saved stores if it is missing, then apply the request log in batches.

    Unreadable files and invalid entries go to `store_defects`. The job is safe to interrupt and
    restart at any point; each batch resumes from the previous batch's checkpoint.
    """
    out = output_folder(spark, out_dir)
    store = stores.CheckpointedStore(out / "working_store")
    if not store.exists():
        with scratch_scope(spark):
            entries = materialize(_read_store_entries(spark, data_dir))
            (out / "store_defects").write(user_store.store_defects(entries))
            store.create(stores.restore_accounts(entries))
    return resume_account_store(spark, data_dir, out.path, n_batches)


def resume_account_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    n_batches: int = 3,
    stop_after: int = 0,
) -> DataFrame:
    """Apply pending requests to an existing `working_store` and return its accounts.

    A positive `stop_after` stops the job after that many batches, leaving the rest for the next run.
    """
    store = stores.CheckpointedStore(output_folder(spark, out_dir) / "working_store")
    pending = store.pending(read_table(spark, data_dir, "user_requests"))
    with scratch_scope(spark):
        commands, upper_bounds = run_concurrently(
            spark,
            partial(
                materialize,
                validate_requests(ensure_parallelism(pending, "seq")).filter("valid"),
            ),
            partial(batch_limits, pending, col("seq"), n_batches),
        )
        for end_seq in upper_bounds[: stop_after or None]:
            store.apply(commands, end_seq)
    return store.accounts()


def _read_store_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_store.parse_stores(
        ensure_parallelism(read_table(spark, data_dir, "user_store_files"), "file_id")
    )
