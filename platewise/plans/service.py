"""Jobs that process raw account service requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewise.accounts.commands import FIELDS
from platewise.accounts.international import with_international_keys
from platewise.accounts.requests import (
    count_raw_emails,
    parse_requests,
    refused_requests,
    validate_requests,
)
from platewise.accounts.service import process_request_log
from platewise.functions.emails import normalize_email
from platewise.operators.parallel import run_concurrently
from platewise.operators.skew import ensure_parallelism
from platewise.sources.folders import Folder
from platewise.sources.tables import SCHEMAS, read_table
from platewise.sources.user_store import read_store
from platewise.workspace import materialize, output_folder, scratch_scope


def account_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hide_passwords: bool = False,
    international: bool = False,
    log: str = "user_requests",
) -> DataFrame:
    """Replay a raw request log using the service's rules and persist the resulting accounts.

    Writes `responses` as JSON lines, `refused_requests` with their errors, and the JSON `store`.
    The service echoes passwords in its responses; `hide_passwords` redacts them there. With
    `international`, Unicode, Punycode and decomposed forms of an address map to the same account.
    """
    users = read_table(spark, data_dir, "user_accounts")
    out = output_folder(spark, out_dir)
    return process_request_log(
        _read_requests(spark, data_dir, log), users, out, hide_passwords, international
    )


def international_account_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hide_passwords: bool = False,
) -> DataFrame:
    """Run account_service on the `intl_requests` log with international email normalization."""
    return account_service(
        spark,
        data_dir,
        out_dir,
        hide_passwords,
        international=True,
        log="intl_requests",
    )


def serve_from_store(
    spark: SparkSession,
    requests: str,
    store: str,
    out_dir: str,
    hide_passwords: bool = False,
    international: bool = False,
) -> DataFrame:
    """Replay a Parquet table of `requests` against the accounts in a JSON `store`, like account_service.

    The store may be the service's own file, or a folder written by a previous run with a different `out_dir`.
    """
    out = Folder(spark, out_dir)
    if (out / "store").holds(Folder(spark, store)):
        raise ValueError(
            "Choose another out_dir: starting again there would apply the same requests twice."
        )
    request_log = spark.read.schema(SCHEMAS["user_requests"]).parquet(requests)
    with scratch_scope(spark):
        users = materialize(read_store(Folder(spark, store)).drop("store_key"))
        return process_request_log(
            ensure_parallelism(request_log, "seq"),
            users,
            out,
            hide_passwords,
            international,
        )


def parse_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON request bodies into typed commands with each operation's fields."""
    return parse_requests(_read_requests(spark, data_dir)).distinct()


def validate_user_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split requests into valid `commands` and `refused_requests`, and report all validation errors."""
    out = output_folder(spark, out_dir)
    with scratch_scope(spark):
        validated = materialize(
            validate_requests(_read_requests(spark, data_dir)).distinct()
        )
        commands, rejected = run_concurrently(
            spark,
            partial(
                (out / "commands").write,
                validated.filter("valid").select("seq", "op", *FIELDS),
            ),
            partial((out / "refused_requests").write, refused_requests(validated)),
        )
    accepted = commands.selectExpr(
        "seq", "op", "true AS valid", "CAST(array() AS array<string>) AS errors"
    )
    return accepted.union(rejected.selectExpr("seq", "op", "false", "errors"))


def normalize_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw email in the requests to its account key, or to null if it is invalid."""
    email_counts = count_raw_emails(_read_requests(spark, data_dir))
    return email_counts.select(
        "raw_email", normalize_email(col("raw_email")).alias("email"), "n_requests"
    )


def normalize_international_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like normalize_emails, but also normalize Unicode, Punycode and decomposed forms, and report errors.

    Reads both the `intl_requests` and `user_requests` logs.
    """
    counts_per_log = [
        count_raw_emails(_read_requests(spark, data_dir, log))
        for log in ("intl_requests", "user_requests")
    ]
    email_counts = (
        DataFrame.union(*counts_per_log)
        .groupBy("raw_email")
        .agg(F.sum("n_requests").alias("n_requests"))
    )
    normalized = with_international_keys(email_counts)
    return normalized.select(
        "raw_email", "email", "ascii_domain", "error", "n_requests"
    )


def _read_requests(
    spark: SparkSession, data_dir: str, log: str = "user_requests"
) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, log).select("seq", "op", "body"), "seq"
    )
