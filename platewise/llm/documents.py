"""Corpus table readers and the column expressions that operators use to identify documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from platewise.operators.skew import ensure_parallelism

# Ids may be null or duplicated, so documents are identified by this non-null composite key.
DOCUMENT_KEY = ["doc_order", "text_hash"]

_NULLS_LAST_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it has too few splits for the available cores."""
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_order() -> Column:
    """Return the document id as a sort and join key, with nulls ordered last."""
    return coalesce(doc_id(), lit(_NULLS_LAST_ID)).alias("doc_order")


def whole_text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def readable_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, for operators that decode it."""
    return make_valid_utf8(whole_text()).alias("text")


def text_digest() -> Column:
    return unhex(sha2(whole_text(), 256)).alias("digest")


def document_key() -> list[Column]:
    return [doc_order(), xxhash64(whole_text()).alias("text_hash")]


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Wrap each row in a `row` struct and add helper `columns` alongside it, avoiding name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def dedup_wrapped_rows(
    wrapped_rows: DataFrame, keys: list[str], *order_by: Column
) -> DataFrame:
    """Keep the first wrapped row per key. Rows sharing a key must have equal text; the other columns break ties."""
    window = Window.partitionBy(*keys).orderBy(
        *order_by, to_json(col("row").dropFields("text"))
    )
    return (
        wrapped_rows.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def dedup_and_unwrap_rows(
    wrapped_rows: DataFrame, keys: list[str], *order_by: Column
) -> DataFrame:
    """Deduplicate with `dedup_wrapped_rows` and restore the original columns."""
    return dedup_wrapped_rows(wrapped_rows, keys, *order_by).select("row.*")
