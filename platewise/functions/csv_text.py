"""Strict CSV (RFC 4180) parsing for whole files stored in a column.

`from_csv` parses a single record and tolerates misplaced quotes, so it can neither split a file nor
detect that it is malformed. The patterns never backtrack, so parsing is linear in the file size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

BOM = "\N{BYTE ORDER MARK}"

_QUOTED = r'"(?:[^"]++|"")*+"'
_LONE_CR = r"\r(?!\n)"
_FIELD = rf'(?>{_QUOTED}|(?:[^",\r\n]++|{_LONE_CR})*+)'
_RECORD = rf'(?:{_QUOTED}|[^"\r\n]++|{_LONE_CR})++'
_FILE = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"


def strip_bom(text: Column) -> Column:
    """Drop one leading byte order mark."""
    return when(text.startswith(BOM), substr(text, lit(2))).otherwise(text)


def is_well_quoted(text: Column) -> Column:
    """Return whether the text has no misplaced or unclosed quotes."""
    return text.rlike(_FILE)


def split_records(text: Column) -> Column:
    """Split a correctly quoted file into raw records terminated by LF or CRLF, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    return size(_split_raw_fields(record))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    return transform(_split_raw_fields(record), _unquote)


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    inner_text = substr(field, lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)
