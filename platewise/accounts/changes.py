"""Apply a batch of commands with the same op to the accounts table.

Each function takes the accounts and the output of `select_commands_by_op`, which may contain duplicates.
It first aggregates the commands to one row per email, then joins the result back with a salted join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    lit,
    struct,
    when,
)

from platewise.operators.picks import first_by, last_by
from platewise.operators.skew import HotKeys
from platewise.sources.user_store import ACCOUNT_COLUMNS


class BatchResult(NamedTuple):
    """The accounts after a batch is applied, and the outcome of each command."""

    users: DataFrame
    outcomes: DataFrame


def lookup_users(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Return each email in `commands` with a `found` flag, its account fields and its command count."""
    return (
        count_commands_by_email(commands)
        .join(users.withColumn("found", lit(True)), "email", "left")
        .fillna({"found": False})
        .select("email", "found", "password", "username", "n_commands")
    )


def count_commands_by_email(commands: DataFrame) -> DataFrame:
    return (
        commands.dropna(subset=["email"])
        .groupBy("email")
        .agg(count_distinct("seq").alias("n_commands"))
    )


def check_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Check each login against the current accounts and return its outcome. There is no account lockout."""
    password_matches = col("password") == col("account.password")
    outcome = (
        when(col("account").isNull(), "not_found")
        .when(password_matches, "ok")
        .otherwise("bad_password")
    )
    return _evaluate_commands(
        logins,
        _select_accounts(users),
        outcome,
        username=when(password_matches, col("account.username")),
    )


def register_users(users: DataFrame, registrations: DataFrame) -> BatchResult:
    """Insert accounts for unregistered emails. The first command for each email wins."""
    first_registrations = first_by(registrations, ["email"], ["seq"]).join(
        _select_accounts(users), "email", "left"
    )
    is_new = col("account").isNull()
    stored_accounts = first_registrations.select(
        "email",
        when(is_new, col("seq")).alias("winning_seq"),
        coalesce("account.password", "password").alias("stored_password"),
        coalesce("account.username", "username").alias("stored_username"),
    )
    outcome = when(col("seq") == col("winning_seq"), "ok").otherwise("exists")
    return BatchResult(
        users.unionByName(first_registrations.filter(is_new).select(*ACCOUNT_COLUMNS)),
        _evaluate_commands(
            registrations,
            stored_accounts,
            outcome,
            stored_password=col("stored_password"),
            stored_username=col("stored_username"),
        ),
    )


def update_passwords(users: DataFrame, updates: DataFrame) -> BatchResult:
    """Update passwords without checking the old ones. All updates to existing accounts succeed; last write wins."""
    latest_updates = last_by(updates, ["email"], ["seq"])
    updated = users.join(latest_updates, "email", "left").withColumn(
        "password", coalesce("new_password", "password")
    )
    return BatchResult(
        updated.select(*ACCOUNT_COLUMNS),
        _evaluate_commands(
            updates.select("seq", "email"),
            _select_accounts(
                latest_updates.join(users, "email").withColumn(
                    "password", col("new_password")
                )
            ),
            when(col("account").isNull(), "not_found").otherwise("ok"),
            stored_password=col("account.password"),
            stored_username=col("account.username"),
        ),
    )


def delete_users(users: DataFrame, deletes: DataFrame) -> BatchResult:
    """Delete accounts. The first command for an email returns the deleted account; later ones get `not_found`."""
    first_deletes = deletes.groupBy("email").agg(F.min("seq").alias("winning_seq"))
    is_first_delete = col("seq") == col("winning_seq")
    return BatchResult(
        users.join(first_deletes, "email", "anti"),
        _evaluate_commands(
            deletes,
            first_deletes.join(users, "email"),
            when(is_first_delete, "ok").otherwise("not_found"),
            password=when(is_first_delete, col("password")),
            username=when(is_first_delete, col("username")),
        ),
    )


def upsert_users(users: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert full account records (last write wins) and label each account with its `change` type."""
    combined = users.unionByName(
        records.withColumnRenamed("seq", "last_seq"), allowMissingColumns=True
    )
    merged = last_by(
        combined, ["email"], ["last_seq"], existed=bool_or(col("last_seq").isNull())
    )
    change_type = (
        when(col("last_seq").isNull(), "kept")
        .when(col("existed"), "replaced")
        .otherwise("inserted")
    )
    return merged.select(*ACCOUNT_COLUMNS, "last_seq", change_type.alias("change"))


def _select_accounts(users: DataFrame) -> DataFrame:
    return users.select("email", struct("password", "username").alias("account"))


def _evaluate_commands(
    commands: DataFrame,
    email_lookup: DataFrame,
    outcome: Column,
    **extra_columns: Column,
) -> DataFrame:
    """Deduplicate commands, left join them to `email_lookup`, and compute `outcome` and `extra_columns` for each."""
    joined = HotKeys.find(commands, ["email"]).join(
        commands.distinct(), email_lookup, spread_by=["seq"], how="left"
    )
    return joined.withColumns({"outcome": outcome, **extra_columns}).select(
        "seq", "email", "outcome", *extra_columns
    )
