"""End-to-end batch job for the account service: turns raw requests into responses and an updated store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewise.accounts.replay import final_accounts
from platewise.accounts.requests import refused_requests, validate_requests
from platewise.accounts.responses import (
    request_outcomes,
    to_response_documents,
    to_responses,
)
from platewise.operators.parallel import run_concurrently
from platewise.sources.folders import Folder
from platewise.sources.user_store import write_store
from platewise.workspace import materialize, scratch_scope


def process_request_log(
    requests: DataFrame,
    users: DataFrame,
    output_dir: Folder,
    hide_passwords: bool = False,
    international: bool = False,
) -> DataFrame:
    """Process `requests` in order, starting from the accounts in `users`, and return the saved responses.

    Overwrites `answers` (Parquet), `responses` (JSON Lines), `refused_requests` and the JSON `store` under
    `output_dir`. The service echoes passwords in its responses; set `hide_passwords` to omit them. With
    `international`, addresses follow the rules in `accounts.international`.
    """

    def write_responses() -> DataFrame:
        responses = to_responses(request_outcomes(users, validated))
        responses = (output_dir / "answers").write(
            responses.drop("password") if hide_passwords else responses
        )
        to_response_documents(responses).write.mode("overwrite").json(
            (output_dir / "responses").path
        )
        return responses

    def overwrite_store() -> None:
        write_store(
            materialize(final_accounts(users, validated.filter("valid"))),
            output_dir / "store",
        )

    def write_rejected_requests() -> None:
        (output_dir / "refused_requests").write(refused_requests(validated).distinct())

    with scratch_scope(output_dir.spark):
        validated = materialize(validate_requests(requests, international))
        return run_concurrently(
            output_dir.spark, write_responses, overwrite_store, write_rejected_requests
        )[0]
