"""Field extraction from the raw text of a review element.

Null arrays are treated as empty and null elements are skipped. A missing text field is '', never null.
Content nodes are structs of `node_text` and `kind`, which is text, hidden, button or br.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    lit,
    regexp_replace,
    replace,
    transform,
    when,
)

from platewise.functions.core import first_non_null, first_where, last_where, let
from platewise.functions.numbers import is_float_text, parse_float
from platewise.functions.text import collapse_white_space, null_to_empty, strip

# Korean keywords used to identify fields on the review pages.
MORE = "더보기"
POINTS = "점"
YEAR = "년"
MONTH = "월"
VISIT = "방문"
RESERVATION = "예약"
WAIT = "대기"

VISIT_COLUMNS = ("visit_time", "reservation", "wait_time")


def first_text(texts: Column) -> Column:
    """Return the first non-null string, stripped."""
    return null_to_empty(strip(first_non_null(texts)))


def first_numeric_text(texts: Column) -> Column:
    """Return the first numeric string, stripped but not cast. This skips labels."""
    return null_to_empty(
        strip(first_where(texts, lambda text: is_float_text(strip(text))))
    )


def pick_full_date(texts: Column) -> Column:
    """Return the first string that contains both the year and month keywords, stripped."""
    return null_to_empty(
        strip(
            first_where(texts, lambda text: text.contains(YEAR) & text.contains(MONTH))
        )
    )


def remove_marker(text: Column, marker: str = MORE) -> Column:
    """Remove every occurrence of the "more" button label and strip the result."""
    return null_to_empty(strip(replace(text, lit(marker))))


def parse_score(text: Column, suffix: str = POINTS) -> Column:
    """Parse a score such as '4.5점' to a double, with no range check. Return null if it is invalid."""
    return parse_float(regexp_replace(strip(text), rf"\Q{suffix}\E\z", ""))


def raw_content(nodes: Column) -> Column:
    """Concatenate the unmodified text of all nodes."""
    return null_to_empty(array_join(nodes["node_text"], ""))


def content_without_button(nodes: Column) -> Column:
    """Concatenate the stripped text of all nodes except the first button, with no separator."""

    def concat_without_button(button_position: Column) -> Column:
        texts = transform(
            nodes["node_text"],
            lambda text, index: when(index + 1 != button_position, strip(text)),
        )
        return array_join(texts, "")

    return null_to_empty(
        let(array_position(nodes["kind"], "button"), concat_without_button)
    )


def rendered_text(nodes: Column) -> Column:
    """Render the visible text: skip hidden nodes, collapse whitespace and convert each br to a newline."""

    def render_node(node: Column) -> Column:
        kind = node["kind"]
        return (
            when(kind == "br", "\n")
            .when(kind == "hidden", "")
            .otherwise(collapse_white_space(node["node_text"]))
        )

    lines = regexp_replace(array_join(transform(nodes, render_node), ""), " {2,}", " ")
    return null_to_empty(strip(regexp_replace(lines, " ?\n ?", "\n")))


def visit_tag_target(tag: Column) -> Column:
    """Return the target column name for a tag (a struct of `span_text` and `em_text`), or null if none matches."""
    return (
        when(tag["em_text"].contains(VISIT), "visit_time")
        .when(tag["em_text"].contains(RESERVATION), "reservation")
        .when(tag["span_text"].contains(WAIT), "wait_time")
    )


def classify_visit_tags(tags: Column) -> dict[str, Column]:
    """Map tags to the three visit columns, using the last matching tag for each even if its value is empty."""

    def get_tag_value(column: str) -> Column:
        return null_to_empty(
            strip(
                last_where(tags, lambda tag: visit_tag_target(tag) == column)["em_text"]
            )
        )

    return {column: get_tag_value(column) for column in VISIT_COLUMNS}
