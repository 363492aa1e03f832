"""Test code lengths against a byte-by-byte reference PPM implementation, and predictions on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import jobs, ppm
from platewise.llm.arrays import flat_bytes
from platewise.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_prose,
    read_table_rows,
)
from tests.support import collect_rows, collect_tuples

LABELLED_ROWS = [
    (doc_id, random_prose(doc_id, 80, lang), lang)
    for doc_id, lang in enumerate(["en", "de", "ko"] * 30)
]


def reference_code_length(train_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for sample in train_texts:
        for pos, byte in enumerate(sample):
            for depth in range(min(order, pos) + 1):
                counts_by_context[sample[pos - depth : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for depth in reversed(range(min(order, pos) + 1)):
            if counts := counts_by_context[text[pos - depth : pos]]:
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= math.log2((counts[byte] or len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def build_model(train_texts, order):
    ngrams = np.concatenate(
        [
            chunk
            for chunk, _ in ppm.iter_longest_ngrams(
                *flat_bytes(pa.array(train_texts)), order
            )
        ]
    )
    return LanguageModel(
        order, {"xx": ppm.ContextTree(*np.unique(ngrams, return_counts=True))}
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents(
            spark,
            [*LABELLED_ROWS, (None, None, "fr"), (None, random_prose(0, 500), None)],
        )
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abä\0", min_size=1, max_size=40), min_size=1, max_size=3),
    st.lists(st.text("abäc\0", max_size=30), min_size=1, max_size=4),
    st.integers(0, ppm.MAX_ORDER),
)
def test_code_lengths_match_reference(train_texts, texts, order):
    expected = [
        reference_code_length(
            [sample.encode() for sample in train_texts], text.encode(), order
        )
        for text in texts
    ]
    assert build_model(train_texts, order).code_lengths(pa.array(texts))[
        0
    ] == pytest.approx(expected)


def test_preserves_context_across_chunk_boundaries(monkeypatch):
    model = build_model([random_prose(0, 200)], 4)
    texts = pa.array([random_prose(1, 100), "", random_prose(2, 100)])
    expected = model.code_lengths(texts)
    monkeypatch.setattr(ppm, "_PIECE_BYTES", 37)
    assert model.code_lengths(texts) == pytest.approx(expected)


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    mostly_german = f"{random_prose(1, 3000)} {random_prose(2, 9000, 'de')}"
    rows = [
        (1, mostly_german, "en"),
        (2, "12 + 3½ 🦄"),
        (3, None),
        (3, None),
        (None, random_prose(4, 3, "ko")),
    ]
    assert list(model.trees) == ["de", "en", "ko"]
    assert collect_tuples(identify_languages(make_documents(spark, rows), model)) == [
        (1, "de", pytest.approx(1.0, abs=0.01)),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (3, "und", 0.0),
        (None, "ko", pytest.approx(1.0, abs=0.01)),
    ]


def test_filter_drops_unknown_scripts_and_preserves_schema(spark, model):
    docs = make_documents(spark, [*edge_case_rows(), (1, "совсем другой язык")])
    filtered_df = drop_unidentified(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_tuples(filtered_df, "doc_id") == [
        (900,),
        (900,),
        (901,),
        (901,),
        (904,),
        (None,),
    ]


def test_training_sample_is_bounded_and_independent_of_duplicates_and_partitioning(
    spark,
):
    english_texts = pa.array([text for _, text, lang in LABELLED_ROWS if lang == "en"])
    baseline_model = train_language_model(
        make_documents(spark, LABELLED_ROWS), order=6, sample_bytes=3
    )
    retrained_model = train_language_model(
        make_documents(spark, LABELLED_ROWS[::-1] * 2).repartition(5),
        order=6,
        sample_bytes=3,
    )
    bits = baseline_model.code_lengths(english_texts)
    assert bits == pytest.approx(retrained_model.code_lengths(english_texts))
    assert (bits[1] < 0.7 * np.median(bits[1])).sum() == 1


def test_model_without_labels_predicts_undetermined_and_keeps_prose(spark, model):
    docs = make_documents(spark, [(1, "some words"), (2, "123")])
    empty_model = train_language_model(docs)
    assert collect_tuples(identify_languages(docs, empty_model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_tuples(drop_unidentified(docs, empty_model), "doc_id") == [(1,)]
    assert collect_rows(identify_languages(make_documents(spark, []), model)) == []


def test_job_matches_reference_and_lowers_confidence_for_mixed_languages(
    spark, tmp_path
):
    rows = [
        (doc_id, random_prose(doc_id, 20, lang), lang)
        for doc_id, _, lang in LABELLED_ROWS[:30]
    ]
    rows += [
        (100 + n, f"{random_prose(n + 0.5, 20)} {random_prose(n + 0.5, n, 'de')}", None)
        for n in range(5, 20)
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), names=["doc_id", "text", "lang"]),
        tmp_path / "documents.parquet",
    )
    held_out = {}
    train_texts = defaultdict(list)
    expected = []
    for doc_id, text, lang in rows:
        held_out[doc_id] = zlib.crc32(str(doc_id).encode()) % 3 == 1
        if lang and not held_out[doc_id]:
            train_texts[lang].append(text.encode())
    for doc_id, text, _ in rows:
        n_bytes = len(text.encode())
        bits_per_byte = {
            lang: reference_code_length(samples, text.encode(), 4) / n_bytes
            for lang, samples in train_texts.items()
        }
        best_lang = min(bits_per_byte, key=bits_per_byte.get)
        score = 1 / sum(
            2 ** (8 * (bits_per_byte[best_lang] - bits))
            for bits in [*bits_per_byte.values(), 8]
        )
        expected.append((doc_id, held_out[doc_id], best_lang, pytest.approx(score)))
    predictions = sorted(collect_tuples(jobs.language_id(spark, str(tmp_path))))
    assert predictions == expected and min(score for *_, score in predictions) < 0.9


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = collect_rows(jobs.language_id(spark, sample_dir))
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )
