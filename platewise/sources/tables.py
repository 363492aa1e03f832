"""Schemas and readers for the input tables. Timestamps are in UTC and stored without a time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "site_specs": """
        site string, item_selector string, rating_selector string, date_selector string,
        content_selector string, drop_empty boolean, dedup_keys array<string>""",
    "crawl_runs": "run_id bigint, site string, place_id bigint, url string, started_at timestamp_ntz",
    "snapshots": """
        run_id bigint, snapshot_seq int, site string, place_id bigint, url string,
        captured_at timestamp_ntz, html string""",
    "review_items": """
        run_id bigint, snapshot_seq int, item_pos int, site string, place_id bigint,
        captured_at timestamp_ntz, rating_texts array<string>, date_texts array<string>,
        content_nodes array<struct<node_text: string, kind: string>>,
        visit_tags array<struct<span_text: string, em_text: string>>""",
    "load_rounds": """
        run_id bigint, snapshot_seq int, site string, logged_at timestamp_ntz,
        n_items int, n_new int, more_visible boolean""",
    "saved_reviews": """
        run_id bigint, row_no int, site string, place_id bigint, saved_at timestamp_ntz,
        rating string, date_text string, content string,
        visit_time string, reservation string, wait_time string""",
    "export_files": """
        run_id bigint, site string, place_id bigint, file_name string, written_at timestamp_ntz,
        body string""",
    "user_accounts": "email string, password string, username string",
    "user_store_files": "file_id bigint, saved_at timestamp_ntz, body string",
    "user_requests": "seq bigint, received_at timestamp_ntz, op string, body string",
    "intl_requests": "seq bigint, received_at timestamp_ntz, op string, body string",
    "user_commands": """
        seq bigint, issued_at timestamp_ntz, arrived_at timestamp_ntz, op string,
        email string, password string, username string, new_password string""",
}

# By default, a file stream silently skips files more than a week older than the newest file it has seen.
ANY_FILE_AGE = {"maxFileAge": "365000d"}


def read_table(
    spark: SparkSession, data_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema.

    With `verify`, mismatched columns or types raise a ValueError instead of being padded with nulls.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if verify:
        expected = set(df.dtypes)
        actual = set(spark.read.parquet(path, mergeSchema=True).dtypes)
        if expected != actual:
            raise ValueError(
                f"{path} doesn't have the schema of {name}: "
                f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, input_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in `input_dir`.

    With `max_batch_bytes`, a backlog is processed in multiple micro-batches. This can split a delivery
    at any point, so use it only for jobs that don't depend on row order.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(**ANY_FILE_AGE)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(str(input_dir), recursiveFileLookup=True)
