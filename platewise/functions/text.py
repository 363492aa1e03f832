"""Text cleaning that handles all Unicode whitespace, unlike Spark's `trim`, which only removes U+0020."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
)

# Unicode White_Space plus the separators U+001C to U+001F; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x1c-\x1f]+"
_WORD = r"[\p{L}\p{Nd}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_white_space(text: Column | str) -> Column:
    """Replace consecutive whitespace with a single space."""
    return regexp_replace(text, _WHITE_SPACE_RUN, " ")


def without_white_space(text: Column | str) -> Column:
    """Remove all whitespace, since copies of a text on different sites differ only in whitespace."""
    return regexp_replace(text, _WHITE_SPACE_RUN, "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of letters and decimal digits, in order, with ASCII letters lowercased."""
    return regexp_extract_all(lower_ascii(text), lit(_WORD), 0)
