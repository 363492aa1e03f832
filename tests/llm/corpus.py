"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

import os
import random
from functools import cache

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.support import make_df

# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "row digest doc_order text_hash n_bytes spans kept start length ids offset sequence_id node class_id n_links "
    "prediction score place group_size keep_id leaks findings n_tokens lot row_no"
).split()
SCHEMA = "doc_id bigint, text string, lang string, `odd.name` string, " + ", ".join(
    f"`{n}` string" for n in COLLIDING_COLUMNS
)

_SYLLABLES = {
    "en": "th he in er an re on at en ing ly wh sh ou".split(),
    "de": "sch ein ich ung der ge ver ber lich ä ü ß tz pf".split(),
    "ko": "맛 있 어 요 친 절 해 서 좋 았 습 니 다 집".split(),
}


def random_prose(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply `n_edits` random word-level insertions, deletions or substitutions to `text`."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = [f"new{seed}x{i}"] * n_inserted
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, empty and long texts, duplicate IDs and duplicate rows."""
    return [
        (-3, None),
        (-2, ""),
        (-1, " \n\u00a0"),
        (900, random_prose(900, 60)),
        (900, random_prose(900, 60)),
        (901, random_prose(901, 60)),
        (901, random_prose(902, 60)),
        (None, random_prose(903, 60)),
        (None, None),
        (904, random_prose(904, 30_000)),
        (905, "🦄 맛집 İstanbul\x00<|endoftext|> it's  ok\r\n"),
    ]


def make_documents(spark, rows):
    """Build a multi-partition DataFrame with extra columns from (doc_id, text) or (doc_id, text, lang) rows."""
    extras = dict.fromkeys(["odd.name", *COLLIDING_COLUMNS], "extra")
    return make_df(
        spark,
        [dict(zip(("doc_id", "text", "lang"), row)) | extras for row in rows],
        SCHEMA,
    ).repartition(3)


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def library_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
