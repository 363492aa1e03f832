"""Parse raw JSON requests, batch or streaming, into typed and validated commands.

These are row-level transformations that don't deduplicate, so only their compact output is
shuffled when duplicates are dropped downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_distinct,
    lit,
    size,
    when,
)

from platewise.accounts.commands import FIELDS, FIELDS_BY_OP, is_op, op_requires_field
from platewise.accounts.international import with_international_keys
from platewise.functions import json_text
from platewise.functions.core import with_pushdown_barrier
from platewise.functions.emails import normalize_email


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace `body` with `body_status` and the op's required fields. Non-string JSON values become null."""
    field_columns = [
        when(op_requires_field(field), _get_string_field(field)).alias(field)
        for field in FIELDS
    ]
    return _with_members(requests).select(
        *requests.drop("body").columns, "body_status", *field_columns
    )


def validate_requests(requests: DataFrame, international: bool = False) -> DataFrame:
    """Add the op's fields, `errors` and `valid`, normalizing the email to an account key (optionally `international`).

    An unknown op or an invalid body produces a single error; otherwise there is at most one per field.
    Only rejected requests keep their `body`.
    """

    def get_field_error(field: str) -> Column:
        error = when(col(field).isNull(), "missing").when(
            _get_string_field(field).isNull(), "not_string"
        )
        if field == "email":
            error = error.when(col("account_key").isNull(), "invalid")
        return when(op_requires_field(field), concat(lit(f"{field}:"), error))

    def get_field_value(field: str) -> Column:
        return when(
            op_requires_field(field),
            col("account_key") if field == "email" else _get_string_field(field),
        ).alias(field)

    errors = (
        when(~is_op(*FIELDS_BY_OP), lit(["op:unknown"]))
        .when(col("body_status") != "ok", lit(["body:invalid"]))
        .otherwise(array_compact(array(*map(get_field_error, FIELDS))))
    )
    parsed = _with_members(requests).withColumn("raw_email", _get_string_field("email"))
    if international:
        keyed = with_international_keys(parsed, key="account_key")
    else:
        keyed = parsed.withColumn("account_key", normalize_email(col("raw_email")))
    return (
        keyed.select(
            *requests.columns,
            *map(get_field_value, FIELDS),
            with_pushdown_barrier(errors).alias("errors"),
        )
        .withColumn("valid", size("errors") == 0)
        .withColumn("body", when(~col("valid"), col("body")))
    )


def refused_requests(validated: DataFrame) -> DataFrame:
    """Return the invalid requests with their original columns and `errors`."""
    return validated.filter(~col("valid")).drop(*FIELDS, "valid")


def count_raw_emails(requests: DataFrame) -> DataFrame:
    """Count distinct requests per raw email string in the request bodies, regardless of op."""
    emails = _with_members(requests).select(
        "seq", with_pushdown_barrier(_get_string_field("email")).alias("raw_email")
    )
    return (
        emails.dropna()
        .groupBy("raw_email")
        .agg(count_distinct("seq").alias("n_requests"))
    )


def _with_members(requests: DataFrame) -> DataFrame:
    """Parse `body`, adding `body_status` and one column per field with its JSON member, or null if absent."""
    members = {
        field: json_text.get_member(col("parsed.members"), field) for field in FIELDS
    }
    parsed = requests.withColumn("parsed", json_text.parse_object(col("body")))
    return parsed.withColumns({"body_status": col("parsed.status"), **members})


def _get_string_field(field: str) -> Column:
    return json_text.as_string(col(field)["value"])
