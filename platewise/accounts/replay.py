"""Replay a log of mixed commands with sequential semantics, without iterating over it.

An account always exists after a register and never after a delete, whether or not the command
succeeded. The latest preceding register or delete therefore determines whether a command finds an
account. That identifies the successful changes, the latest of which give the password and username.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from platewise.accounts.commands import (
    DELETE,
    FIELDS,
    LOGIN,
    REGISTER,
    UPDATE_PASSWORD,
    is_complete,
    is_op,
)
from platewise.operators.timeline import Fold, Timeline, max_fold, min_fold, sum_fold
from platewise.sources.user_store import ACCOUNT_COLUMNS

COMMAND_COLUMNS = ["seq", "op", *FIELDS]


def plan_email_timeline(commands: DataFrame) -> Timeline:
    return Timeline.plan(commands, ["email"], ["seq"])


def as_registrations(users: DataFrame) -> DataFrame:
    """Convert accounts to register commands with a null `seq`, so they sort before the rest of the log."""
    defaults = {
        "seq": lit(None).cast("bigint"),
        "op": lit(REGISTER),
        "new_password": lit(None).cast("string"),
    }
    return users.withColumns(defaults).select(*COMMAND_COLUMNS)


def apply_in_order(
    users: DataFrame, commands: DataFrame, timeline: Timeline
) -> DataFrame:
    """Add `outcome` and, on success, the affected `account`. Commands must be complete and deduplicated.

    `account` is a struct of the password and username after the command (or before it, for a delete).
    The result includes the initial accounts as successful registrations with a null `seq`.
    """
    log = as_registrations(users).unionByName(commands, allowMissingColumns=True)
    log = timeline.before(
        log, presence=_latest(is_op(REGISTER, DELETE), is_op(REGISTER))
    )
    account_existed = col("presence.value").eqNullSafe(True)
    is_insert = is_op(REGISTER) & ~account_existed
    is_update = is_op(UPDATE_PASSWORD) & account_existed
    log = timeline.through(
        log,
        name=_latest(is_insert, col("username")),
        secret=_latest(
            is_insert | is_update,
            when(is_insert, col("password")).otherwise(col("new_password")),
        ),
    )
    outcome = (
        when(is_op(REGISTER), when(account_existed, "exists").otherwise("ok"))
        .when(~account_existed, "not_found")
        .when(is_op(LOGIN) & (col("password") != col("secret.value")), "bad_password")
        .otherwise("ok")
    )
    account = struct(
        col("secret.value").alias("password"), col("name.value").alias("username")
    )
    return (
        log.withColumn("outcome", outcome)
        .withColumn("account", when(succeeded(), account))
        .drop("presence", "name", "secret")
    )


def replay(
    users: DataFrame, commands: DataFrame, *extra_columns: str
) -> tuple[DataFrame, Timeline]:
    """Run `apply_in_order` on a raw log. Also return the timeline so downstream steps can reuse its shuffle."""
    complete = commands.filter(is_complete()).select(*COMMAND_COLUMNS, *extra_columns)
    timeline = plan_email_timeline(complete)
    return apply_in_order(users, complete.distinct(), timeline), timeline


def succeeded(*ops: str) -> Column:
    """Return whether a replayed command succeeded and, if `ops` are given, matches one of them."""
    is_ok = col("outcome") == "ok"
    return is_ok & is_op(*ops) if ops else is_ok


def command_outcomes(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Return each distinct raw command with its outcome and, if ok, its account. Incomplete ones are `invalid`."""
    replayed, _ = replay(users, commands)
    valid = replayed.filter(col("seq").isNotNull()).select(
        "seq", "op", "email", "outcome", "account.*"
    )
    invalid = commands.filter(~is_complete()).select(
        "seq", "op", "email", lit("invalid").alias("outcome")
    )
    return valid.unionByName(invalid.distinct(), allowMissingColumns=True)


def account_versions(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Build each account's version history (SCD Type 2), with the commands that started and ended each version."""
    replayed, timeline = replay(users, commands.filter(~is_op(LOGIN)))
    changes = timeline.through(
        replayed.filter(succeeded()), version_no=sum_fold((~is_op(DELETE)).cast("int"))
    )
    changes = timeline.after(changes, end=min_fold(struct("seq", "op")))
    return changes.filter(~is_op(DELETE)).select(
        "email",
        "version_no",
        "account.*",
        col("seq").alias("from_seq"),
        col("end.seq").alias("to_seq"),
        when(col("seq").isNull(), "initial").otherwise(col("op")).alias("started_by"),
        col("end.op").alias("ended_by"),
    )


def change_commands(commands: DataFrame) -> DataFrame:
    """Filter a raw log to the commands that could change an account."""
    return commands.filter(is_complete() & ~is_op(LOGIN)).select(*COMMAND_COLUMNS)


def flag_effective_changes(changes: DataFrame, timeline: Timeline) -> DataFrame:
    """Add `is_decisive`, which is false for commands that can't affect the final state even if more data arrives.

    These are commands superseded by a later delete, and password updates superseded by a later update.
    """
    flagged = timeline.after(
        changes,
        deleted=max_fold(is_op(DELETE)),
        updated=max_fold(is_op(UPDATE_PASSWORD)),
    )
    is_superseded = col("deleted") | (is_op(UPDATE_PASSWORD) & col("updated"))
    return flagged.select(
        *changes.columns, (~is_superseded.eqNullSafe(True)).alias("is_decisive")
    )


def resolve_account_state(effective_changes: DataFrame) -> DataFrame:
    """Aggregate each email's effective changes into an `exists` flag, the account fields and `last_seq`."""
    update = struct("seq", col("new_password").alias("password"))
    changes_by_email = effective_changes.groupBy("email").agg(
        F.min(when(is_op(REGISTER), struct("seq", "password", "username"))).alias(
            "created"
        ),
        F.max(when(is_op(UPDATE_PASSWORD), update)).alias("updated"),
    )
    last_change = greatest(struct("created.seq", "created.password"), "updated")
    return changes_by_email.select(
        "email",
        last_change["password"].alias("password"),
        "created.username",
        last_change["seq"].alias("last_seq"),
        col("created").isNotNull().alias("exists"),
    )


def final_accounts(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the accounts that exist after applying a raw log, each with the `last_seq` that changed it."""
    changes = change_commands(commands)
    flagged = flag_effective_changes(
        as_registrations(users).unionByName(changes.distinct()),
        plan_email_timeline(changes),
    )
    return (
        resolve_account_state(flagged.filter("is_decisive"))
        .filter(col("exists"))
        .select(*ACCOUNT_COLUMNS, "last_seq")
    )


def _latest(condition: Column, value: Column) -> Fold:
    return max_fold(when(condition, struct("seq", value.alias("value"))))
