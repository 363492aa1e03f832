"""Profile saved ratings and dates that fail to parse, and recover dates where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    convert_timezone,
    count,
    inline_outer,
    lit,
    regexp_replace,
    struct,
    to_date,
    when,
)

from platewise.functions.dates import (
    parse_relative_date,
    review_day,
    parse_yearless_date,
)
from platewise.functions.numbers import parse_star_rating
from platewise.reviews.current import fill_null_text


def summarize_unparsed_formats(saved_reviews: DataFrame) -> DataFrame:
    """Count unparseable values by site, field and pattern (ASCII digits masked as 9), with an example of each."""

    def parse_failure(field: str, parsed: Column) -> Column:
        text = col(field)
        return when(
            parsed.isNull() & (text != ""),
            struct(lit(field).alias("field"), text.alias("text")),
        )

    failures = array(
        parse_failure("rating", parse_star_rating(col("rating"))),
        parse_failure("date_text", review_day("date_text")),
    )
    return (
        saved_reviews.select(
            "run_id", "row_no", "site", "saved_at", inline_outer(failures)
        )
        .dropna(subset=["field"])
        .distinct()
        .groupBy("site", "field", regexp_replace("text", "[0-9]", "9").alias("shape"))
        .agg(
            count("*").alias("n_rows"),
            F.min("text").alias("example"),
            F.min("saved_at").alias("first_saved_at"),
            F.max("saved_at").alias("last_saved_at"),
        )
    )


def resolve_dates(
    saved_reviews: DataFrame, site_timezone: str = "Asia/Seoul"
) -> DataFrame:
    """Resolve each saved row's `review_day` and record the matched format in `basis`: full, relative, yearless or none.

    Sites display recent dates relative to the day the page is viewed, so these are resolved against
    the date the row was saved, in the sites' time zone.
    """
    saved_date = to_date(convert_timezone(lit("UTC"), lit(site_timezone), "saved_at"))
    text = col("date_text")
    candidates = {
        "full": review_day(text),
        "relative": parse_relative_date(text, saved_date),
        "yearless": parse_yearless_date(text, saved_date),
    }
    basis = coalesce(
        *[when(col(name).isNotNull(), name) for name in candidates], lit("none")
    )
    id_columns = ["run_id", "row_no", "site", "place_id", "date_text"]
    return (
        fill_null_text(saved_reviews)
        .select(*id_columns, "saved_at")
        .distinct()
        .withColumns(candidates)
        .select(
            *id_columns, coalesce(*candidates).alias("review_day"), basis.alias("basis")
        )
    )
