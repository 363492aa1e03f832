"""Usage and security reports for the account service."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from platewise.accounts import activity, audits
from platewise.sources.tables import read_table, read_tables
from platewise.workspace import output_folder

_INPUT_TABLES = ("user_accounts", "user_commands")


def daily_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sign-ups, deletions, password changes, logins and the number of accounts for each day."""
    return activity.daily_activity(*read_tables(spark, data_dir, *_INPUT_TABLES))


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report login retention for each weekly sign-up cohort, from the sign-up week onward."""
    return activity.weekly_retention(*read_tables(spark, data_dir, *_INPUT_TABLES))


def approx_active_emails(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one sketch per day to `daily_emails` and use them to estimate daily, weekly and monthly active emails."""
    sketches = activity.daily_email_sketches(
        read_table(spark, data_dir, "user_commands")
    )
    return activity.estimate_active_emails(
        (output_folder(spark, out_dir) / "daily_emails").write(sketches)
    )


def failed_login_streaks(
    spark: SparkSession, data_dir: str, min_failures: int = 5
) -> DataFrame:
    """Detect likely password guessing from consecutive wrong passwords, and report the next login's outcome."""
    return audits.detect_password_guessing(
        *read_tables(spark, data_dir, *_INPUT_TABLES), min_failures
    )


def changes_without_login(
    spark: SparkSession, data_dir: str, grace_minutes: int = 30
) -> DataFrame:
    """List password changes and deletions made without a recent login, which the service allows."""
    return audits.find_unauthenticated_changes(
        *read_tables(spark, data_dir, *_INPUT_TABLES), timedelta(minutes=grace_minutes)
    )


def email_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find separate accounts whose emails differ only in case."""
    return audits.find_case_collisions(*read_tables(spark, data_dir, *_INPUT_TABLES))


def weak_password_accounts(
    spark: SparkSession, data_dir: str, min_length: int = 8
) -> DataFrame:
    """List accounts with weak passwords. The service accepts any password, even an empty one."""
    return audits.find_weak_passwords(
        read_table(spark, data_dir, "user_accounts"), min_length
    )


def approx_busy_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails that account for at least 0.1% of all login attempts, using bounded memory."""
    return audits.find_frequent_login_emails(
        read_table(spark, data_dir, "user_commands")
    )
