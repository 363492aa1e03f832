"""Erase deleted users' data from the saved stores and the command log."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrow_udf,
    col,
    collect_list,
    explode,
    isnull,
    when,
    zeroifnull,
)

from platewise.accounts.commands import REGISTER, select_commands_by_op
from platewise.accounts.replay import final_accounts
from platewise.functions import json_text
from platewise.functions.core import with_pushdown_barrier
from platewise.operators.skew import salted_join
from platewise.workspace import materialize

_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[][{},]'


def find_erased_emails(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Find emails that once had an account but have none at the end of the log, implying a successful delete."""
    ever_registered = (
        users.select("email")
        .union(select_commands_by_op(commands, REGISTER).select("email"))
        .distinct()
    )
    return ever_registered.join(final_accounts(users, commands), "email", "anti")


def drop_erased_commands(commands: DataFrame, erased_emails: DataFrame) -> DataFrame:
    """Drop commands for erased emails and deduplicate the rest, including incomplete ones, by `seq`."""
    return salted_join(
        commands, erased_emails, ["email"], spread_by=["seq"], how="anti"
    ).dropDuplicates(["seq"])


def redact_stores(files: DataFrame, erased_emails: DataFrame) -> DataFrame:
    """Return each store file with a `status`, counts of removed and kept keys, and its redacted `body`.

    A body that isn't a JSON object can't be searched reliably, so it is set to null and marked `withheld`.
    """
    parsed = files.select(
        "file_id",
        with_pushdown_barrier(json_text.parse_object(col("body"))).alias("store"),
    )
    stores = materialize(
        parsed.select(
            "file_id", "store.status", array_distinct("store.members.key").alias("keys")
        )
    )
    keys = stores.select("file_id", explode("keys").alias("email"))
    matched_keys = salted_join(
        keys, erased_emails, ["email"], spread_by=["file_id"], how="semi"
    )
    keys_to_remove = matched_keys.groupBy("file_id").agg(
        collect_list("email").alias("doomed")
    )
    is_object = col("status") == "ok"
    n_removed = zeroifnull(array_size("doomed")).cast("bigint")
    status = (
        when(isnull("body"), "missing")
        .when(~is_object, "withheld")
        .when(n_removed > 0, "cleaned")
        .otherwise("unchanged")
    )
    redactions = stores.select(
        "file_id", "status", array_size("keys").alias("n_keys")
    ).join(keys_to_remove, "file_id", "left")
    return files.join(redactions, "file_id").select(
        "file_id",
        "saved_at",
        status.alias("status"),
        when(is_object, n_removed).alias("n_removed"),
        (col("n_keys") - n_removed).alias("n_kept"),
        _remove_json_members(when(is_object, col("body")), col("doomed")).alias("body"),
    )


def _remove_json_members(body: Column, keys: Column) -> Column:
    """Remove `keys` from a valid JSON object by editing its text, as reserializing could alter numbers and escapes."""

    def remove_members(text: str, keys_to_remove: set[str]) -> str:
        members, depth, key = {}, 0, None
        for token in re.finditer(_JSON_TOKEN_PATTERN, text):
            if depth == 1 and key and token[0] in ",}":
                members[json.loads(key[0])], key = (
                    text[key.start() : token.start()],
                    None,
                )
            elif depth == 1 and not key:
                key = token
            depth += (token[0] in "[{") - (token[0] in "]}")
        return (
            "{"
            + ",".join(
                member for name, member in members.items() if name not in keys_to_remove
            )
            + "}"
        )

    @arrow_udf("string")
    def remove_members_udf(texts: pa.Array, key_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), key_lists.to_pylist())
        return pa.array(
            [
                remove_members(text, set(key_list)) if key_list else text
                for text, key_list in pairs
            ],
            pa.string(),
        )

    return remove_members_udf(body, keys)
