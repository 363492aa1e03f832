"""Check that removing duplicates leaves each retained document exactly once, regardless of join strategy."""

import random

import pytest

from platewise.llm.documents import wrap_rows, doc_order, text_digest
from platewise.llm.exact_dedup import drop_exact_duplicates
from platewise.llm.near_duplicates import drop_near_duplicates
from platewise.llm.removals import apply_removals, list_removals
from platewise.operators.skew import SPLIT_ROWS_SETTING
from platewise.workspace import materialize
from tests.llm.corpus import make_documents, random_prose
from tests.support import collect_tuples


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_keeps_retained_rows_that_share_an_id_with_removed_rows(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set(SPLIT_ROWS_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(0)
    rows = [
        (rng.choice([None, rng.randrange(80)]), f"text {rng.randrange(30)}")
        for _ in range(200)
    ]
    rows_to_keep = [row for row in dict.fromkeys(rows) if rng.random() < 0.7]

    docs = make_documents(session, rows)
    keyed_df = wrap_rows(docs, doc_order(), text_digest())
    removals = list_removals(
        keyed_df,
        make_documents(session, rows_to_keep).select(doc_order(), text_digest()),
    )
    retained_df = apply_removals(keyed_df, materialize(removals))
    assert retained_df.dtypes == docs.dtypes
    assert collect_tuples(retained_df, "doc_id", "text") == sorted(
        rows_to_keep, key=repr
    )


@pytest.mark.parametrize(
    "drop, survivors",
    [(drop_exact_duplicates, range(5, 30)), (drop_near_duplicates, range(25))],
)
def test_texts_with_unique_ids_are_not_shuffled(spark, capsys, drop, survivors):
    deduped_df = drop(
        materialize(
            make_documents(
                spark, [(doc_id, random_prose(doc_id % 25, 40)) for doc_id in range(30)]
            )
        )
    )
    deduped_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(doc_id for (doc_id,) in collect_tuples(deduped_df, "doc_id")) == list(
        survivors
    )
