"""Jobs that apply the typed command log to the accounts table. The updated table is written to `accounts`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.accounts import changes, replay
from platewise.accounts.commands import (
    DELETE,
    LOGIN,
    REGISTER,
    UPDATE_PASSWORD,
    select_commands_by_op,
)
from platewise.sources.tables import read_tables
from platewise.workspace import output_folder

_INPUT_TABLES = ("user_accounts", "user_commands")


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every email from the command log in the accounts table."""
    return changes.lookup_users(*read_tables(spark, data_dir, *_INPUT_TABLES))


def check_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate login commands against the current accounts table."""
    users, commands = read_tables(spark, data_dir, *_INPUT_TABLES)
    return changes.check_logins(users, select_commands_by_op(commands, LOGIN))


def register_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert registrations as one batch, rejecting existing emails and keeping the first per email."""
    return _apply_batch(spark, data_dir, out_dir, REGISTER, changes.register_users)


def update_passwords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply password updates as one batch, keeping the latest per email."""
    return _apply_batch(
        spark, data_dir, out_dir, UPDATE_PASSWORD, changes.update_passwords
    )


def delete_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply deletes as one batch. Only the first delete per email returns the removed account."""
    return _apply_batch(spark, data_dir, out_dir, DELETE, changes.delete_users)


def upsert_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert registrations as full records, keeping the latest per email."""
    users, commands = read_tables(spark, data_dir, *_INPUT_TABLES)
    merged = changes.upsert_users(users, select_commands_by_op(commands, REGISTER))
    return (output_folder(spark, out_dir) / "accounts").write(merged)


def replay_user_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log and return each command's outcome, given the effects of all earlier commands."""
    return replay.command_outcomes(*read_tables(spark, data_dir, *_INPUT_TABLES))


def users_after_commands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the final state of the accounts table by replaying the full log."""
    accounts = replay.final_accounts(*read_tables(spark, data_dir, *_INPUT_TABLES))
    return (output_folder(spark, out_dir) / "accounts").write(accounts)


def account_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write account versions to `account_history` (SCD Type 2) for point-in-time lookups by log position."""
    versions = replay.account_versions(*read_tables(spark, data_dir, *_INPUT_TABLES))
    return (output_folder(spark, out_dir) / "account_history").write(versions)


def _apply_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    op: str,
    apply: Callable[[DataFrame, DataFrame], changes.BatchResult],
) -> DataFrame:
    users, commands = read_tables(spark, data_dir, *_INPUT_TABLES)
    result = apply(users, select_commands_by_op(commands, op))
    (output_folder(spark, out_dir) / "accounts").write(result.users)
    return result.outcomes
