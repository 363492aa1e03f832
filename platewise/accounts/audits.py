"""Security audits that detect misuse in the command log. None of these reports exposes passwords."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    min_by,
    size,
    struct,
    substring_index,
    when,
)

from platewise.accounts.changes import count_commands_by_email
from platewise.accounts.commands import DELETE, LOGIN, UPDATE_PASSWORD, is_op
from platewise.accounts.replay import replay, succeeded
from platewise.functions.core import with_pushdown_barrier
from platewise.functions.text import lower_ascii, strip
from platewise.operators.skew import HotKeys, salted_join
from platewise.operators.timeline import max_fold


def detect_password_guessing(
    users: DataFrame, commands: DataFrame, min_failures: int = 5
) -> DataFrame:
    """Find streaks of at least `min_failures` consecutive wrong-password logins, with the next login's outcome.

    A login with any other outcome ends a streak. Grouping by the most recent preceding login of that
    kind therefore puts each streak in the same group as the login that ends it.
    """
    replayed, timeline = replay(users, commands, "issued_at")
    is_bad_password = col("outcome") == "bad_password"
    logins = timeline.before(
        replayed.filter(is_op(LOGIN)),
        series=max_fold(when(~is_bad_password, col("seq"))),
    )
    return (
        logins.groupBy("email", "series")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max(when(is_bad_password, col("seq"))).alias("last_seq"),
            min_by("issued_at", "seq").alias("started_at"),
            count_if(is_bad_password).alias("n_failures"),
            count_distinct(when(is_bad_password, col("password"))).alias("n_passwords"),
            bool_or(when(~is_bad_password, succeeded())).alias("got_in"),
        )
        .filter(col("n_failures") >= min_failures)
        .withColumn(
            "next_outcome", when(col("got_in"), "ok").when(~col("got_in"), "not_found")
        )
        .drop("series", "got_in")
    )


def find_unauthenticated_changes(
    users: DataFrame,
    commands: DataFrame,
    grace_period: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find successful password changes and deletions with no successful login in the preceding `grace_period`."""
    replayed, timeline = replay(users, commands, "issued_at")
    last_login = max_fold(when(succeeded(LOGIN), struct("seq", "issued_at")))
    has_recent_login = col("issued_at") - col("login.issued_at") <= lit(grace_period)
    return (
        timeline.before(replayed, login=last_login)
        .filter(succeeded(UPDATE_PASSWORD, DELETE) & ~has_recent_login.eqNullSafe(True))
        .select(
            *("seq", "op", "email", "issued_at"),
            col("login.seq").alias("last_login_seq"),
            col("login.issued_at").alias("last_login_at"),
        )
    )


def find_case_collisions(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Find accounts whose emails differ only in case. In each group, the one with the most commands is primary."""
    case_folded = users.select(
        "email", lower_ascii("email").alias("folded_email"), "username"
    )
    accounts = case_folded.join(
        count_commands_by_email(commands), "email", "left"
    ).fillna({"n_commands": 0})
    collisions = (
        accounts.groupBy("folded_email")
        .agg(
            count("*").alias("n_accounts"),
            min_by("email", struct(-col("n_commands"), "email")).alias("main"),
        )
        .filter(col("n_accounts") > 1)
    )
    return (
        HotKeys.find(case_folded, ["folded_email"])
        .join(accounts, collisions, spread_by=["email"])
        .withColumn("is_primary", col("email") == col("main"))
        .select(
            "email",
            "folded_email",
            "username",
            "n_accounts",
            "n_commands",
            "is_primary",
        )
    )


def find_weak_passwords(users: DataFrame, min_length: int = 8) -> DataFrame:
    """Find accounts with password `weaknesses`: blank, short, shared, or same as the username, email or local part."""
    password = col("password")
    shared_passwords = (
        users.groupBy("password")
        .agg(count("*").alias("n_sharing"))
        .filter(col("n_sharing") > 1)
    )
    identifiers = [
        lower_ascii(column)
        for column in ("username", "email", substring_index("email", "@", 1))
    ]
    checks = {
        "blank": strip(password) == "",
        "short": length(password) < min_length,
        "own_name": lower_ascii(password).isin(identifiers),
        "shared": col("n_sharing") > 1,
    }
    weaknesses = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return (
        salted_join(
            users, shared_passwords, ["password"], spread_by=["email"], how="left"
        )
        .fillna({"n_sharing": 1})
        .select(
            "email", with_pushdown_barrier(weaknesses).alias("weaknesses"), "n_sharing"
        )
        .filter(size("weaknesses") > 0)
    )


def find_frequent_login_emails(
    commands: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Find emails with at least `min_share` of all logins, using a single frequent-items sketch.

    Each count is off by at most `max_error` times the total, so there are no false negatives, and any
    false positive has a share within `2 * max_error` of the threshold.
    """
    logins = commands.filter(is_op(LOGIN)).select("seq", "email").dropna().distinct()
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    max_items_tracked = math.ceil(3 / max_error)
    summary = logins.agg(
        call_function(
            "approx_top_k", col("email"), lit(top_k), lit(max_items_tracked)
        ).alias("top"),
        count("*").alias("n_total"),
    )
    counts = summary.select(inline("top").alias("email", "approx_logins"), "n_total")
    return counts.filter(
        col("approx_logins") >= (min_share - max_error) * col("n_total")
    )
