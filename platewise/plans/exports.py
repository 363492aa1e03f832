"""Jobs that export saved reviews to CSV, and load and audit the CSV exports of earlier runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewise.collection.items import union_reviews
from platewise.collection.sites import ALL_COLUMNS, BUILT_IN_SITES, Site
from platewise.operators.parallel import run_concurrently
from platewise.operators.skew import ensure_parallelism
from platewise.sources.export_files import extract_export_records, validate_exports
from platewise.sources.review_csv import read_site_csv, write_site_csv
from platewise.sources.tables import read_table
from platewise.workspace import materialize, output_folder, scratch_scope

_HEADERS = {site.name: site.columns for site in BUILT_IN_SITES}


def write_reviews_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the saved reviews to `reviews_<site>` in collection order, and return the rows read back from CSV."""
    out = output_folder(spark, out_dir)
    saved = read_table(spark, data_dir, "saved_reviews").withColumnRenamed(
        "date_text", "date"
    )
    sort_columns = ["run_id", "row_no"]

    def export_site(site: Site) -> DataFrame:
        write_site_csv(
            saved.select("site", *sort_columns, *site.columns).distinct(),
            out,
            site.name,
            site.columns,
            sort_columns,
        )
        return read_site_csv(out, site.name, site.columns)

    return union_reviews(
        run_concurrently(
            spark, *[partial(export_site, site) for site in BUILT_IN_SITES]
        )
    )


def read_review_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid CSV files into `exported_reviews` and quarantine invalid ones in `damaged_exports`."""
    out = output_folder(spark, out_dir)
    export_files = ensure_parallelism(
        read_table(spark, data_dir, "export_files"), "run_id"
    )
    with scratch_scope(spark):
        files = materialize(validate_exports(export_files, _HEADERS))
        invalid_files = files.filter(col("status") != "ok").drop("records")
        records, _ = run_concurrently(
            spark,
            partial(
                (out / "exported_reviews").write,
                extract_export_records(files, _HEADERS, ALL_COLUMNS),
            ),
            partial((out / "damaged_exports").write, invalid_files),
        )
    return records


def audit_review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each exported CSV file, including the reason for any failure."""
    files = validate_exports(read_table(spark, data_dir, "export_files"), _HEADERS)
    return files.select(
        "run_id", "site", "status", "n_records", "n_bad_records", "has_bom"
    )
