"""Date parsing for site text, and date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    format_string,
    lit,
    regexp_extract,
    timestamp_add,
    to_date,
    translate,
    trunc,
    when,
    year,
)

# '2024.09.05.', '2024. 9. 5.' and '2024년 9월 5일'; 년 is "year" and 월 is "month".
_LEADING_DATE = r"\A(?!0000)[0-9]{4}[.년] *[0-9]{1,2}[.월] *[0-9]{1,2}(?![0-9])"
# '9월 5일', where 일 is "day".
_YEARLESS_DATE = r"\A[0-9]{1,2}월 *[0-9]{1,2}(?=일)"
# '3일 전' is "3 days ago", 오늘 "today" and 어제 "yesterday".
_DAYS_AGO = r"\A([0-9]{1,3})일 *전\z"
_TODAY = "오늘"
_YESTERDAY = "어제"


def review_day(date_text: Column | str) -> Column:
    """Parse the date at the start of a string. Return null for relative, yearless and invalid dates."""
    return translate(
        regexp_extract(date_text, _LEADING_DATE, 0), ".년월 ", "---"
    ).try_cast("date")


def parse_relative_date(date_text: Column, today: Column) -> Column:
    """Resolve "today", "yesterday" or "n days ago" to a date. Return null for any other input."""
    days_ago = regexp_extract(date_text, _DAYS_AGO, 1).try_cast("int")
    return date_sub(
        today,
        when(date_text == _TODAY, 0)
        .when(date_text == _YESTERDAY, 1)
        .otherwise(days_ago),
    )


def parse_yearless_date(date_text: Column, today: Column) -> Column:
    """Resolve a month and day to a date in the year ending on `today`. Return null for any other input."""
    month_and_day = translate(regexp_extract(date_text, _YEARLESS_DATE, 0), "월 ", "-")

    def build_date(years_ago: int) -> Column:
        return format_string(
            "%04d-%s", year(today) - years_ago, month_and_day
        ).try_cast("date")

    return (
        when(month_and_day == "", None)
        .when(build_date(0) <= today, build_date(0))
        .otherwise(build_date(1))
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(timestamp), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two timestamps as a decimal number of seconds."""
    return (end - start).cast("decimal(18, 6)")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return (
        seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp) * 1_000_000
    ).cast("bigint")


def from_epoch_micros(micros: int) -> Column:
    """Return the inverse of `epoch_micros` as a constant, so filters on it can be pushed down to the scan."""
    return timestamp_add("MICROSECOND", lit(micros), expr("TIMESTAMP_NTZ '1970-01-01'"))
