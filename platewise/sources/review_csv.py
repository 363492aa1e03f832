"""Read and write per-site CSV output, `reviews_<site>`, as UTF-8 with a BOM so spreadsheets decode Korean text."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from platewise.functions.csv_text import BOM
from platewise.sources.folders import Folder, escape_name
from platewise.sources.local import local_frame
from platewise.workspace import scratch_scope

# RFC 4180 quoting that preserves text exactly. A CRLF separator would also rewrite line endings inside reviews.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {**_DIALECT, "emptyValue": ""}
_RUN_BUCKET_SIZE = 50_000


def csv_folder(out: Folder, site: str) -> Folder:
    """Return the site's output folder. Special characters are escaped, so it is always a direct child of `out`."""
    return out / f"reviews_{escape_name(site)}"


def write_site_csv(
    reviews: DataFrame,
    out: Folder,
    site: str,
    columns: Sequence[str],
    order: Sequence[str],
) -> None:
    """Overwrite the site's folder with its rows from `reviews`.

    `order` is the run column followed by integer position columns. Records follow that order across
    part files sorted by name, and only very large runs span multiple files. Each file starts with
    the BOM and the header. If there are no records, one file containing only these is written.
    """
    records = (
        _partition_and_sort(reviews.filter(col("site") == site), order)
        .select(*columns)
        .toDF(*_header_with_bom(columns))
    )
    records.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(
        csv_folder(out, site).path
    )


def write_sites_csv(
    reviews: DataFrame,
    out: Folder,
    sites: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
) -> None:
    """Produce the output of `write_site_csv` for multiple sites with the same columns in a single write.

    Spark only supports custom partition locations through a table, so the site folders are registered as
    partitions of an external table that exists in the session catalog for the duration of the write. Spark
    handles task commits and overwrites the folders as it would for any other table.
    """
    spark = out.spark
    table = f"review_csv_{uuid.uuid4().hex}"
    columns_ddl = ", ".join(f"`{name}` string" for name in _header_with_bom(columns))
    options = ", ".join(
        f"{name} {_sql_literal(value)}" for name, value in _WRITE_OPTIONS.items()
    )
    folders = [csv_folder(out, site) for site in sites]
    partitions_ddl = " ".join(
        f"PARTITION (site_no = {n}) LOCATION {_sql_literal(folder.uri())}"
        for n, folder in enumerate(folders)
    )
    indexed_reviews = reviews.join(
        local_frame(spark, enumerate(sites), "site_no int, site string"), "site"
    )
    with scratch_scope(spark, within=out) as scratch:
        spark.sql(
            f"""CREATE TABLE {table} ({columns_ddl}, site_no int) USING csv PARTITIONED BY (site_no)
                OPTIONS ({options}, partitionOverwriteMode 'static') LOCATION {_sql_literal(scratch.uri())}"""
        )
        try:
            spark.sql(f"ALTER TABLE {table} ADD {partitions_ddl}")
            _partition_and_sort(indexed_reviews, order, "site_no").select(
                *columns, "site_no"
            ).write.insertInto(table, overwrite=True)
        finally:
            spark.sql(f"DROP TABLE {table}")
    for folder in folders:
        if not (folder.exists() and folder.file_sizes()):
            folder.put_text(
                "part-00000.csv", ",".join(_header_with_bom(columns)) + "\n"
            )


def read_site_csv(out: Folder, site: str, columns: Sequence[str]) -> DataFrame:
    """Read the output of `write_site_csv`, adding a `site` column and filling empty fields with ''."""
    reader = out.spark.read.schema(
        ", ".join(f"`{column}` string" for column in columns)
    )
    records = reader.options(**_DIALECT, multiLine="true").csv(
        csv_folder(out, site).path
    )
    return records.fillna("").select(lit(site).alias("site"), *columns)


def _partition_and_sort(
    reviews: DataFrame, order: Sequence[str], *group_cols: str
) -> DataFrame:
    run_col, *position_cols = order
    bucket_cols = [
        floor(col(position_col) / _RUN_BUCKET_SIZE)
        for position_col in position_cols[:1]
    ]
    return reviews.repartitionByRange(
        *group_cols, run_col, *bucket_cols
    ).sortWithinPartitions(*group_cols, *order)


def _header_with_bom(columns: Sequence[str]) -> list[str]:
    return [BOM + columns[0], *columns[1:]]


def _sql_literal(text: str) -> str:
    """Quote text as a SQL string literal, also escaping dollar signs to prevent Spark's variable substitution."""
    return (
        "'" + re.sub(r"['\\$\n]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
    )
