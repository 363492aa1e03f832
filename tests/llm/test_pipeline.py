"""Check that each pipeline stage removes exactly the test rows designed to trigger it."""

from pathlib import Path

import corpus_pipeline
from platewise.workspace import scratch_scope
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    library_ids,
    edge_case_rows,
    random_prose,
)
from tests.support import make_df, collect_rows, collect_tuples

BENCHMARK_ITEM = random_prose(-0.5, 30)


def write_tables(spark, folder, rows):
    (folder / "benchmark.parquet").write(
        make_df(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    )
    return (folder / "documents.parquet").write(make_documents(spark, rows))


def test_each_stage_produces_expected_output(spark, out):
    rows = [
        (doc_id, random_prose(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 20)
    ]
    rows += [
        (50, rows[0][1], None),
        (51, apply_random_edits(rows[1][1], 1, 0), "de"),
        (52, f"{random_prose(52, 90)} {BENCHMARK_ITEM}", "en"),
    ]
    docs = source_df = write_tables(spark, out, rows + edge_case_rows())
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = (out / name).write(stage(spark, docs, out.path))
        assert output_df.dtypes == source_df.dtypes
        removed_ids.append(
            [
                doc_id
                for (doc_id,) in collect_tuples(docs.exceptAll(output_df), "doc_id")
            ]
        )
        docs = output_df
    assert removed_ids == [[-1, -2, -3, 905, None], [0, 900], [51], [52]]

    with scratch_scope(spark) as scratch:
        segments = collect_rows(corpus_pipeline.run(spark, out.path))
        assert len(list(Path(scratch.path).iterdir())) == 1
    assert {segment["doc_id"] for segment in segments} == {
        row["doc_id"] for row in collect_rows(docs)
    }
    assert sum(segment["length"] for segment in segments) == sum(
        len(library_ids(row["text"])) + 1 for row in collect_rows(docs)
    )


def test_empty_corpus_returns_no_rows(spark, out):
    write_tables(spark, out, [])
    assert collect_rows(corpus_pipeline.run(spark, out.path)) == []
