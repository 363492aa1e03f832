"""Check cached and chunked encoding against the tokenizer libraries' output for the full text."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from platewise.llm import jobs, tokenizing
from platewise.llm.token_counts import count_tokens
from tests.llm.corpus import (
    make_documents,
    library_ids,
    edge_case_rows,
    random_prose,
    read_table_rows,
    tokenizer_path,
)
from tests.support import collect_rows, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'|<>_1²aé맛。\x1c\x85\xa0\u2003\u3000🦄",
    "  ",
    "'s",
    "'ll",
    "the",
    "...",
    "<|endoftext|>",
]
NORMALIZATION_SENSITIVE_CHARS = "\u0130\u03a3\u0301\u0323\u1100\u1161\u0958"
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)


def opened(path):
    return tokenizing.load_encoder(
        SimpleNamespace(value=(path, Path(path).read_bytes()))
    )


@pytest.fixture(scope="module")
def encoder():
    return opened(tokenizer_path())


@pytest.fixture(scope="module")
def word_encoder():
    return opened(tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None, max_examples=1500)
@given(st.lists(TEXTS | st.text(max_size=8), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["before", *texts]).slice(1))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


@settings(deadline=None, max_examples=1000)
@given(TEXTS)
def test_splitting_at_stable_boundary_preserves_token_ids(encoder, text):
    for match in encoder.stable_boundary.finditer(text):
        assert library_ids(text[: match.start()]) + library_ids(
            text[match.start() :]
        ) == library_ids(text)


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*EDGE_CASE_FRAGMENTS, *NORMALIZATION_SENSITIVE_CHARS, *["a "] * 9]
        ),
        max_size=14,
    ).map("".join)
)
def test_normalization_does_not_cross_word_boundaries(word_encoder, text):
    for match in word_encoder.stable_boundary.finditer(text):
        prefix_ids = word_encoder.ids(text[: match.start()])
        suffix_ids = word_encoder.ids(text[match.start() :])
        assert prefix_ids + suffix_ids == word_encoder.ids(text)
        assert (word_encoder.token_ends(text) <= match.start()).sum() == len(prefix_ids)


def test_full_cache_and_multi_block_text_preserve_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 50)
    monkeypatch.setattr(tokenizing, "BLOCK_BYTES", 160)
    texts = [random_prose(1, 500), "", random_prose(2, 300, "ko"), ""]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    if name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    else:

        def encode(text):
            return library_ids(text, name)

    mixed_text = "".join(
        np.random.default_rng(0).choice(EDGE_CASE_FRAGMENTS + [" word "] * 5, 900)
    )
    rows = [
        *edge_case_rows(),
        (1, mixed_text),
        (2, random_prose(2, 200, "ko")),
        (3, "x" * 3000),
        (4, f"a{' ' * 700}b " + random_prose(4, 900)),
    ]
    counts = count_tokens(
        make_documents(spark, rows),
        tokenizer_path(name),
        chunk_chars=200,
        overlap_chars=16,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert collect_tuples(counts, "doc_id", "n_bytes", "n_tokens") == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunk_overlap_grows_only_for_documents_that_need_it(spark, name):
    rows = [
        (1, "word " * 400),
        (2, "word " * 190 + "x" * 100 + " word" * 190),
        (3, "x" * 2000),
    ]
    counts = count_tokens(
        make_documents(spark, rows),
        tokenizer_path(name),
        chunk_chars=100,
        overlap_chars=10,
    )
    assert collect_tuples(counts, "doc_id", "n_chunks") == [(1, 20), (2, 12), (3, 1)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(count_tokens(make_documents(spark, []))) == []


def test_job_matches_tokenizer_library(spark, sample_dir):
    counts = [
        (row["doc_id"], len(library_ids(row["text"])))
        for row in read_table_rows(sample_dir, "documents")
    ]
    expected = sorted(
        ((doc_id, count, count > 1024) for doc_id, count in counts), key=repr
    )
    assert (
        collect_tuples(
            jobs.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
        )
        == expected
    )
