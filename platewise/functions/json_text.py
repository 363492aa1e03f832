"""Strict JSON object parsing (RFC 8259) that preserves value types and duplicate keys.

Neither of Spark's parsers does this alone. `from_json` coerces the number 1 to the string "1" and
ignores text after the first value, and `parse_json` rejects duplicate keys. So a prefix is added to every
string literal before `from_json` parses the text. A *member value* is then one of:

* the prefix followed by a decoded string,
* null for JSON null,
* the JSON text of any other value, whose nested strings are still prefixed.

As the RFC allows, Spark's parser has limits: about 1,000 levels of nesting, 1,000 digits in a number,
50,000 characters in a key and 20 million in a string. Input that exceeds them is reported as `malformed`,
and the jobs quarantine the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from platewise.functions.core import last_where, let

_STRING_PREFIX = "s"
_STRING_REST = r'(?:[^"\\]++|\\.)*+"?'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_MEMBERS_TYPE = "map<string, string>"


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a struct of `status` (missing, malformed, not_object or ok) and, if ok, `members`.

    The members are structs of `key` and `value`, in source order and including duplicate keys.
    """

    def build_result(status: Column, members: Column) -> Column:
        return struct(status.alias("status"), members.alias("members"))

    def handle_object(envelope: Column) -> Column:
        is_valid = _is_single_value(envelope)
        members = when(is_valid, _strip_key_prefixes(envelope["document"]["value"]))
        return build_result(when(is_valid, "ok").otherwise("malformed"), members)

    def handle_non_object(envelope: Column) -> Column:
        return build_result(
            when(_is_single_value(envelope), "not_object").otherwise("malformed"),
            lit(None),
        )

    return (
        when(text.isNull(), build_result(lit("missing"), lit(None)))
        .when(
            text.rlike(r"\A\s*+\{"),
            let(_parse_with_envelope(text, _MEMBERS_TYPE), handle_object),
        )
        .otherwise(let(_parse_with_envelope(text, "string"), handle_non_object))
    )


def get_member(members: Column, key: str) -> Column:
    """Return the last member with the given key, or null if there is none."""
    return last_where(members, lambda member: member["key"] == key)


def dedup_members(members: Column) -> Column:
    """Deduplicate members by key, keeping the last. `is_repeated` flags keys that had duplicates."""

    def keep_last(sorted_members: Column) -> Column:
        def emit_if_last(entry: Column, index: Column) -> Column:
            same_as_prev, same_as_next = (
                get(sorted_members, index + step)["key"].eqNullSafe(entry["key"])
                for step in (-1, 1)
            )
            member = struct(
                entry["key"].alias("key"),
                entry["value"].alias("value"),
                same_as_prev.alias("is_repeated"),
            )
            return when(~same_as_next, member)

        return array_compact(transform(sorted_members, emit_if_last))

    def add_index(entry: Column, index: Column) -> Column:
        return struct(
            entry["key"].alias("key"),
            index.alias("index"),
            entry["value"].alias("value"),
        )

    return let(sort_array(transform(members, add_index)), keep_last)


def as_string(value: Column) -> Column:
    """Return the decoded text of a member value, or null if it is not a JSON string."""
    return when(value.startswith(_STRING_PREFIX), _strip_prefix(value))


def as_members(value: Column) -> Column:
    """Return the nested members of a member value, or null if it is not a JSON object."""
    return when(
        value.startswith("{"), _strip_key_prefixes(from_json(value, _MEMBERS_TYPE))
    )


def as_json(value: Column) -> Column:
    """Serialize a member value back to plain JSON."""
    unprefixed = regexp_replace(value, f'(?s)"{_STRING_PREFIX}({_STRING_REST})', '"$1')
    quoted = regexp_extract(to_json(array(as_string(value))), r"(?s)\[(.*)\]", 1)
    return when(~value.startswith(_STRING_PREFIX), unprefixed).otherwise(quoted)


def _parse_with_envelope(text: Column, value_type: str) -> Column:
    prefixed = regexp_replace(text, f'(?s)"({_STRING_REST})', f'"{_STRING_PREFIX}$1')
    enveloped = concat(lit('{"document":{"value":'), prefixed, lit(',"end":{}}}'))
    return from_json(
        enveloped,
        f"document map<string, {value_type}>, broken string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_value(envelope: Column) -> Column:
    """Return whether the input was exactly one JSON value. It cannot spoof the envelope's unprefixed keys."""
    return envelope["broken"].isNull() & (
        map_keys(envelope["document"]) == lit(["value", "end"])
    )


def _strip_prefix(prefixed: Column) -> Column:
    return substr(prefixed, lit(len(_STRING_PREFIX) + 1))


def _strip_key_prefixes(members: Column) -> Column:
    return transform(
        map_entries(members),
        lambda entry: struct(
            _strip_prefix(entry["key"]).alias("key"), entry["value"].alias("value")
        ),
    )
