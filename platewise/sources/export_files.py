"""Load and validate CSV files stored one per row in a `body` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    lit,
    posexplode,
    size,
    when,
)

from platewise.functions import csv_text
from platewise.functions.core import switch
from platewise.functions.text import null_to_empty

Headers = Mapping[str, tuple[str, ...]]


def validate_exports(export_files: DataFrame, headers: Headers) -> DataFrame:
    """Return each file's `status` and counts, with its encoded `records` if valid or its `body` if not.

    `headers` maps each known site to its expected columns. Does not require a shuffle.
    """
    split_df = export_files.select(
        "*",
        col("body").startswith(csv_text.BOM).eqNullSafe(True).alias("has_bom"),
        csv_text.strip_bom(col("body")).alias("text"),
        _expected_header(headers).alias("header"),
    ).withColumn("lines", csv_text.split_records(col("text")))
    invalid_records = F.filter(
        "records", lambda record: csv_text.count_fields(record) != size("header")
    )
    status = (
        when(col("header").isNull(), "unknown_site")
        .when(col("text").isNull(), "missing")
        .when(~csv_text.is_well_quoted(col("text")), "malformed")
        .when(size("lines") == 0, "empty")
        .when(csv_text.split_fields(get("lines", 0)) != col("header"), "bad_header")
        .when(col("n_misfits") > 0, "bad_record")
        .otherwise("ok")
    )
    has_record_counts = col("status").isin("ok", "bad_record")
    return (
        split_df.withColumn("records", F.slice("lines", 2, array_size("lines")))
        .withColumn("n_misfits", array_size(invalid_records))
        .withColumn("status", status)
        .select(
            *export_files.drop("body").columns,
            "status",
            when(has_record_counts, size("records")).cast("bigint").alias("n_records"),
            when(has_record_counts, col("n_misfits"))
            .cast("bigint")
            .alias("n_bad_records"),
            "has_bom",
            when(col("status") == "ok", col("records")).alias("records"),
            when(col("status") != "ok", col("body")).alias("body"),
        )
    )


def extract_export_records(
    validated_files: DataFrame,
    headers: Headers,
    columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode valid files into one row per record, with its `row_no` and '' for columns its site lacks."""
    header = _expected_header(headers)
    records = validated_files.select(
        "run_id",
        posexplode("records").alias("row_no", "record"),
        "site",
        "place_id",
        *keep,
    )
    return records.withColumn("fields", csv_text.split_fields(col("record"))).select(
        "run_id",
        "row_no",
        "site",
        "place_id",
        *keep,
        *[
            null_to_empty(
                get("fields", array_position(header, name).cast("int") - 1)
            ).alias(name)
            for name in columns
        ],
    )


def _expected_header(headers: Headers) -> Column:
    return switch(col("site"), headers, lambda columns: lit(list(columns)))
