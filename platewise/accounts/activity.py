"""Daily and weekly usage metrics for the account service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    hll_union_agg,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from platewise.accounts.commands import (
    DELETE,
    LOGIN,
    REGISTER,
    UPDATE_PASSWORD,
    is_complete,
    is_op,
)
from platewise.accounts.replay import replay, succeeded
from platewise.functions.dates import week_start
from platewise.functions.sketches import distinct_estimate, distinct_sketch


def daily_activity(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Return daily counts of successful commands by op, failed logins, active emails and end-of-day accounts."""
    replayed, _ = replay(users, commands, "issued_at")
    daily_counts = (
        replayed.filter(col("seq").isNotNull())
        .groupBy(to_date("issued_at").alias("activity_day"))
        .agg(
            count_if(succeeded(REGISTER)).alias("n_registered"),
            count_if(succeeded(DELETE)).alias("n_deleted"),
            count_if(succeeded(UPDATE_PASSWORD)).alias("n_password_changes"),
            count_if(succeeded(LOGIN)).alias("n_logins"),
            count_if(is_op(LOGIN) & ~succeeded()).alias("n_failed_logins"),
            count_distinct(when(succeeded(LOGIN), col("email"))).alias("n_active"),
        )
    )
    # An unpartitioned window is safe here: it has one row per calendar day, regardless of log size.
    net_growth = F.sum(col("n_registered") - col("n_deleted")).over(
        Window.orderBy("activity_day")
    )
    return daily_counts.withColumn(
        "n_accounts", users.agg(count("*")).scalar() + net_growth
    )


def weekly_retention(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Group users into cohorts by first registration week and count those who log in each week from then on."""
    replayed, _ = replay(users, commands, "issued_at")
    week = week_start("issued_at")
    # The collections below are bounded to one entry per calendar week.
    new_users = (
        replayed.groupBy("email")
        .agg(
            F.min(
                when(succeeded(REGISTER), struct("seq", week.alias("cohort_week")))
            ).alias("joined"),
            collect_set(when(succeeded(LOGIN), week)).alias("login_weeks"),
        )
        .filter(col("joined.seq").isNotNull())
        .select("joined.cohort_week", "login_weeks")
    )
    # Every user gets a row for their cohort week, so that week's count equals the cohort size.
    cohorts = (
        new_users.withColumn(
            "week", explode(array_union(array("cohort_week"), "login_weeks"))
        )
        .groupBy("cohort_week", "week")
        .agg(
            count("*").alias("n_listed"),
            count_if(array_contains("login_weeks", col("week"))).alias("n"),
        )
        .groupBy("cohort_week")
        .agg(
            F.max("n_listed").alias("n_users"),
            map_from_entries(collect_list(struct("week", "n"))).alias("active"),
        )
    )
    last_week = commands.filter(is_complete()).agg(F.max(week)).scalar()
    n_active = zeroifnull(col("active")[col("week")])
    return (
        cohorts.withColumn(
            "weeks", sequence("cohort_week", last_week, expr("INTERVAL 7 DAYS"))
        )
        .select("*", posexplode("weeks").alias("weeks_since", "week"))
        .select("cohort_week", "weeks_since", "n_users", n_active.alias("n_active"))
        .withColumn("active_share", col("n_active") / col("n_users"))
    )


def daily_email_sketches(commands: DataFrame) -> DataFrame:
    """Build a daily HyperLogLog `sketch` (at most 16 KB) of the emails in complete commands."""
    complete = commands.filter(is_complete())
    return complete.groupBy(to_date("issued_at").alias("activity_day")).agg(
        distinct_sketch("email").alias("sketch")
    )


def estimate_active_emails(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each day with a sketch, estimate the distinct active emails in each trailing window ending that day."""
    age = col("age")
    estimates = [
        distinct_estimate(hll_union_agg(when(age < days, col("sketch")))).alias(
            f"approx_{days}d"
        )
        for days in window_days
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("activity_day", age).alias("activity_day"))
        .agg(F.min(age).alias("age"), *estimates)
        .filter(age == 0)
        .drop("age")
    )
