"""Test the heavy-hitter summary against exact counts, and both deduplication paths against reference SQL."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from platewise.llm import jobs
from platewise.llm.documents import text_digest
from platewise.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from platewise.llm.jobs_sql import EXACT_DUPLICATES
from tests.llm.corpus import make_documents, edge_case_rows
from tests.support import assert_same_rows, collect_rows, collect_tuples

SKEWED_ROWS = [
    (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id // 3}")
    for doc_id in range(300)
] + [(297, "hot")]


def run_reference_sql(table):
    return (
        duckdb.connect()
        .from_arrow(table)
        .query("documents", EXACT_DUPLICATES)
        .to_arrow_table()
        .to_pylist()
    )


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(0)
    values = [str(int(rng.paretovariate(0.6))).encode() for _ in range(5000)]
    summary = misra_gries(
        (pa.array(values[start : start + 70]) for start in range(0, 5000, 70)), 9
    )
    estimates = dict(zip(*summary.to_pydict().values()))
    assert len(estimates) <= 9
    assert all(
        count - 500 <= estimates.get(value, 0) <= count
        for value, count in Counter(values).items()
    )


def test_returns_only_verified_heavy_hitters(spark):
    digests_df = make_documents(spark, SKEWED_ROWS).select(
        "doc_id", text_digest(), col("doc_id").alias("row_no")
    )
    assert collect_tuples(
        find_heavy_hitters(digests_df, 20), "group_size", "keep_id"
    ) == [(101, 297)]


@pytest.mark.parametrize("n_counters", [1, 20, None])
def test_both_dedup_paths_match_reference_sql(spark, n_counters):
    docs = make_documents(
        spark, [*SKEWED_ROWS, *edge_case_rows(), (1000, "Hot"), (1001, "hot ")]
    )
    expected = run_reference_sql(docs.select("doc_id", "text").toArrow())
    result_df = find_exact_duplicates(docs, n_counters).withColumn(
        "text_sha256", lower(F.hex("digest"))
    )
    assert_same_rows(collect_rows(result_df.drop("digest")), expected)

    deduped_df = drop_exact_duplicates(docs, n_counters)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row["doc_id"] for row in collect_rows(deduped_df)) == Counter(
        row["doc_id"] for row in expected if row["kept"]
    )


def test_breaks_ties_on_remaining_columns(spark):
    docs = make_documents(
        spark, [(1, "same", "fr"), (1, "same", "de"), (None, "same", "en")]
    )
    assert collect_tuples(drop_exact_duplicates(docs), "doc_id", "lang") == [(1, "de")]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(find_exact_duplicates(make_documents(spark, [])))
        == collect_rows(drop_exact_duplicates(make_documents(spark, [])))
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        spark.read.parquet(f"{sample_dir}/documents.parquet").toArrow()
    )
    assert_same_rows(collect_rows(jobs.exact_dedup(spark, sample_dir)), expected)
