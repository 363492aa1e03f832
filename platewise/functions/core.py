"""Generic helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat_ws,
    explode_outer,
    get,
    lit,
    octet_length,
    sha2,
    transform,
    try_element_at,
    unhex,
    when,
)

Choice = TypeVar("Choice", bound=Hashable)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once per row, no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` as a top-level column that downstream filters can use without recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference.
    Spark doesn't do that for the output of a generator.
    """
    return explode_outer(array(value))


def first_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies `predicate`, or null."""
    return get(F.filter(values, lambda value: predicate(value)), 0)


def last_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element that satisfies `predicate`, or null."""
    return try_element_at(F.filter(values, lambda value: predicate(value)), lit(-1))


def first_non_null(values: Column) -> Column:
    """Return the first non-null element, or null if there is none."""
    return get(array_compact(values), 0)


def switch(
    key: Column, choices: Mapping[str, Choice], build_expr: Callable[[Choice], Column]
) -> Column:
    """Return `build_expr(choices[key])` for each row, or null for unknown keys. Equal choices share a branch."""
    keys_by_choice: dict[Choice, list[str]] = {}
    for name, choice in choices.items():
        keys_by_choice.setdefault(choice, []).append(name)
    branches = when(lit(False), None)
    for choice, names in keys_by_choice.items():
        branches = branches.when(key.isin(names), build_expr(choice))
    return branches


def fingerprint(*texts: Column | str) -> Column:
    """Hash long strings into a compact SHA-256 key. Lengths are included to keep field boundaries unambiguous."""
    lengths = [coalesce(octet_length(text), lit(-1)) for text in texts]
    return unhex(sha2(concat_ws(":", *lengths, *texts), 256))
