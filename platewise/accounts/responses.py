"""Build the account service's HTTP response for each request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from platewise.accounts.commands import (
    DELETE,
    FIELDS_BY_OP,
    LOGIN,
    REGISTER,
    UPDATE_PASSWORD,
    is_op,
)
from platewise.accounts.replay import command_outcomes, succeeded

# Maps (op, outcome) to the HTTP status code and message that the service returns.
RESPONSES_BY_OUTCOME = {
    (LOGIN, "ok"): (200, "Login Success."),
    (LOGIN, "not_found"): (400, "User not Found."),
    (LOGIN, "bad_password"): (400, "Invalid ID/PW"),
    (REGISTER, "ok"): (201, "User registration success."),
    (REGISTER, "exists"): (400, "User already Exists."),
    (DELETE, "ok"): (200, "User Deletion Success."),
    (DELETE, "not_found"): (404, "User not Found."),
    (UPDATE_PASSWORD, "ok"): (200, "User password update success."),
    (UPDATE_PASSWORD, "not_found"): (404, "User not Found."),
}
UNKNOWN_OP_RESPONSE = (404, "Not Found")
INVALID_RESPONSE = (422, None)


def request_outcomes(users: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the outcome of each distinct validated request. Rejected ones are `invalid` with null account fields."""
    rejected = (
        validated.filter(~col("valid"))
        .select("seq", "op", lit("invalid").alias("outcome"))
        .distinct()
    )
    return command_outcomes(users, validated.filter("valid")).unionByName(
        rejected, allowMissingColumns=True
    )


def to_responses(outcomes: DataFrame) -> DataFrame:
    """Map outcomes to responses. Successes have `status`, `message` and the account; failures have only `detail`."""

    def as_struct(code: int, text: str | None) -> Column:
        return struct(lit(code).alias("code"), lit(text).cast("string").alias("text"))

    response = when(~is_op(*FIELDS_BY_OP), as_struct(*UNKNOWN_OP_RESPONSE))
    for (op, outcome), (code, text) in RESPONSES_BY_OUTCOME.items():
        response = response.when(
            is_op(op) & (col("outcome") == outcome), as_struct(code, text)
        )
    return outcomes.withColumn(
        "answer", response.otherwise(as_struct(*INVALID_RESPONSE))
    ).select(
        "seq",
        "op",
        "answer.code",
        when(succeeded(), "success").alias("status"),
        when(succeeded(), col("answer.text")).alias("message"),
        when(~succeeded(), col("answer.text")).alias("detail"),
        when(succeeded(), col("email")).alias("email"),
        "password",
        "username",
    )


def to_response_documents(responses: DataFrame) -> DataFrame:
    """Convert responses to the service's JSON body schema, with the account nested under `data`."""
    fields = [
        name for name in ("email", "password", "username") if name in responses.columns
    ]
    data = when(col("status").isNotNull(), struct(*fields))
    return responses.select(
        "seq", "code", "status", data.alias("data"), "message", "detail"
    )
