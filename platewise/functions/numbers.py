"""Number parsing and formatting.

Float syntax follows Python's `float`. Spark's cast differs in both directions: it accepts `4d` and
`0x1p2`, and rejects `1_0`, `-nan` and non-ASCII digits.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    isnan,
    left,
    length,
    lit,
    printf,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from platewise.functions.core import first_where, let
from platewise.functions.text import null_to_empty, strip

_DIGITS = r"\p{Nd}++(?:_\p{Nd}++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
_FLOAT_TEXT = rf"(?i)\A[+-]?(?:{_DECIMAL}|inf(?:inity)?|nan)\z"
_PLAIN_DECIMAL = r"\A[0-9]+(?:\.[0-9]+)?\z"
_DOUBLE_DIGITS = 17


def is_float_text(stripped: Column) -> Column:
    """Return whether an already stripped string is a valid Python float."""
    return stripped.rlike(_FLOAT_TEXT)


def parse_float(text: Column) -> Column:
    """Parse a string to a double using Python's float syntax. Return null if it is invalid."""
    unicode_digits, ascii_digits = _digit_translation_table()

    def to_double(stripped: Column) -> Column:
        normalized = regexp_replace(stripped, r"(?i)\A[+-]nan", "nan")
        return when(
            is_float_text(stripped),
            translate(normalized, unicode_digits + "_", ascii_digits).try_cast(
                "double"
            ),
        )

    return let(strip(text), to_double)


def extract_number(text: Column) -> Column:
    """Extract the first unsigned integer or decimal as a string, or '' if there is none."""
    return null_to_empty(regexp_extract(text, r"\p{Nd}+(?:\.\p{Nd}+)?", 0))


def parse_star_rating(rating: Column) -> Column:
    """Parse a stored rating to a double. Return null unless it is a plain decimal from 0 to 5."""
    value = rating.try_cast("double")
    return when(rating.rlike(_PLAIN_DECIMAL) & (value <= 5), value)


def format_float(number: Column) -> Column:
    """Format `number` as the shortest decimal that round-trips, such as '5.0', or as nan, inf or -inf."""

    def render(value: Column) -> Column:
        default_text = value.cast("string")
        sign = when(value < 0, "-").otherwise("")
        return (
            when(
                value.isNull() | default_text.rlike(r"\A-?[0-9.]{3,15}\z"), default_text
            )
            .when(isnan(value), "nan")
            .when(F.abs(value) == float("inf"), concat(sign, lit("inf")))
            .otherwise(
                concat(sign, let(_shortest_scientific(F.abs(value)), _to_plain_decimal))
            )
        )

    return let(number, render)


def _shortest_scientific(value: Column) -> Column:
    formats = split(
        lit(" ".join(f"%.{precision}e" for precision in range(_DOUBLE_DIGITS))), " "
    )
    candidates = transform(formats, lambda pattern: printf(pattern, value))
    return first_where(candidates, lambda candidate: candidate.cast("double") == value)


def _to_plain_decimal(scientific: Column) -> Column:
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    exponent = substring_index(scientific, "e", -1).cast("int")
    n_integer_digits = greatest(exponent, lit(0)) + 1
    padded = concat(
        repeat(lit("0"), -exponent),
        digits,
        repeat(lit("0"), exponent + 2 - length(digits)),
    )
    return concat(
        left(padded, n_integer_digits), lit("."), substr(padded, n_integer_digits + 1)
    )


@functools.cache
def _digit_translation_table() -> tuple[str, str]:
    """Return the non-ASCII decimal digits (all in the first two Unicode planes) and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)
