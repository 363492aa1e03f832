"""The four operations of the account service and their required fields."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

REGISTER = "register"
LOGIN = "login"
UPDATE_PASSWORD = "update_password"
DELETE = "delete"

FIELDS = ("email", "password", "username", "new_password")
FIELDS_BY_OP = {
    REGISTER: ("email", "password", "username"),
    LOGIN: ("email", "password"),
    UPDATE_PASSWORD: ("email", "new_password"),
    DELETE: ("email",),
}


def is_op(*ops: str) -> Column:
    return col("op").isin(*ops)


def op_requires_field(field: str) -> Column:
    """Return whether the row's op requires `field`."""
    return is_op(*[op for op, fields in FIELDS_BY_OP.items() if field in fields])


def is_complete() -> Column:
    """Return whether the row's op is known and all of its required fields are non-null."""
    return reduce(
        operator.and_,
        (~op_requires_field(field) | col(field).isNotNull() for field in FIELDS),
        is_op(*FIELDS_BY_OP),
    )


def select_commands_by_op(commands: DataFrame, op: str) -> DataFrame:
    """Select `seq` and the required fields from the complete commands for `op`, without deduplicating."""
    return commands.filter(is_op(op)).select("seq", *FIELDS_BY_OP[op]).dropna()
