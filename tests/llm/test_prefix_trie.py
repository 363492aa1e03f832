"""Tests for the conversation trie and its radix trees. All chat turns are synthetic."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from platewise.llm import jobs, radix_tree
from platewise.llm.prefix_trie import (
    TriePartitioning,
    numbered_turns,
    prefix_trie,
    with_last_turns,
)
from platewise.operators.skew import SPLIT_ROWS_SETTING
from tests.llm.corpus import read_table_rows
from tests.llm.models import group_conversations, sha256, build_expected_trie
from tests.support import assert_same_rows, make_df, collect_rows, collect_tuples

TURN_COLUMNS = ("conv_id", "turn", "role", "text")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, key int, slot int, depth int, id int, rank int"


def make_turns(spark, rows):
    return make_df(spark, rows, SCHEMA).repartition(3)


def expected_trie(rows, turnless=()):
    return build_expected_trie(
        dict.fromkeys(turnless, ())
        | group_conversations([dict(zip(TURN_COLUMNS, row)) for row in rows])
    )


def subtree_keys(node, prefix=b""):
    entries = {} if node.value is None else {prefix + node.path: node.value}
    for child in node.children:
        assert child.value is not None or len(child.children) > 1
        entries |= subtree_keys(child, prefix + node.path)
    return entries


@given(st.lists(st.lists(st.sampled_from([0, 1, 128, 255]), max_size=6).map(bytes)))
def test_radix_tree_stores_sorted_keys_with_path_compression(keys):
    tree = radix_tree.Node()
    for index, key in enumerate(keys):
        tree.insert(key, index)
    assert list(subtree_keys(tree).items()) == sorted(
        {key: index for index, key in enumerate(keys)}.items()
    )


def test_node_uses_smallest_capacity_that_fits_its_children():
    tree = radix_tree.Node()
    insert_order = Random(0).sample(range(256), 256)
    for count, byte in enumerate(insert_order, 1):
        assert tree.children.get(byte) is None
        tree.insert(bytes([byte, 7]), byte)
        assert tree.children.capacity == min(
            size for size in (4, 16, 48, 256) if size >= count
        )
        assert [child.value for child in tree.children] == sorted(insert_order[:count])
        assert all(
            tree.children.get(inserted).value == inserted
            for inserted in insert_order[:count]
        )


def test_small_trie_matches_hand_computed_result(spark):
    rows = [(conv_id, 0, "user", "hi") for conv_id in (9, 10, 2)] + [
        (9, 1, "bot", "yes"),
        (3, 5, "bot", "hi"),
    ]
    turns = make_turns(spark, rows)
    assert collect_tuples(with_last_turns(prefix_trie(turns), turns)) == [
        (2, 0, None, 4, 2, 2, 4, sha256(""), None, None),
        (2, 1, 2, 3, 1, 1, 4, sha256("2,10"), "user", "hi"),
        (3, 1, 2, 1, 0, 1, 0, sha256("3"), "bot", "hi"),
        (9, 2, 2, 1, 0, 1, 0, sha256("9"), "bot", "yes"),
    ]


@pytest.mark.parametrize(
    "cuts",
    [
        TriePartitioning(9, 1, 1),
        TriePartitioning(2, 7, 9),
        TriePartitioning(1),
        TriePartitioning(),
    ],
)
def test_trie_is_independent_of_partitioning(spark, cuts):
    rng = Random(cuts.layer_turns)
    ids = rng.sample(range(-300_000, 300_000), 600)
    rows = [
        (
            conv_id,
            3 * turn,
            rng.choice(["user", "user", "bot"]),
            rng.choice(["a", "a", "🦄 bb", str(conv_id)]),
        )
        for conv_id in ids
        for turn in range(rng.randrange(6))
    ]
    conv_ids = make_df(spark, [(conv_id,) for conv_id in ids], "conv_id bigint")
    nodes = prefix_trie(make_turns(spark, rows), conv_ids, cuts)
    assert_same_rows(collect_rows(nodes), expected_trie(rows, turnless=ids))


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, None, None),
        (2, 0, "", ""),
        (3, 0, "a", "bc"),
        (4, 0, "ab", "c"),
        (5, 0, "", ""),
    ]
    rows += [(5, 1, "user", text) for text in "zyxxw"] + [
        (6, 1, "user", "w"),
        (6, None, None, ""),
        (6, 1, "bot", "z"),
    ]
    rows += [
        (None, 0, "", ""),
        (None, 1, "user", "alone"),
        (7, 0, "", long_text + "a"),
        (8, 0, "", long_text + "b"),
    ]
    rows += [
        (conv_id, turn, "user", "again")
        for conv_id in (2**63 - 1, 11)
        for turn in range(300 + conv_id % 5)
    ]
    assert_same_rows(
        collect_rows(
            prefix_trie(make_turns(spark, rows), cuts=TriePartitioning(100, 3))
        ),
        expected_trie(rows),
    )


@pytest.mark.parametrize("large_id", [7, None])
def test_skewed_conversation_is_numbered_across_multiple_partitions(spark, large_id):
    session = spark.newSession()
    session.conf.set(SPLIT_ROWS_SETTING, 100)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (100 + n % 200 if n % 3 else large_id, n // 600 or None, None, str(n % 50))
        for n in range(3000)
    ]
    numbered = collect_rows(
        numbered_turns(make_turns(session, rows)).withColumn(
            "task", spark_partition_id()
        )
    )
    expected = group_conversations([dict(zip(TURN_COLUMNS, row)) for row in rows])
    assert (
        len({(row["conv_id"], row["depth"]) for row in numbered if row["depth"] > 0})
        == len(numbered)
        == len(rows)
    )
    assert all(
        expected[row["conv_id"]][row["depth"] - 1] == (row["role"], row["text"])
        for row in numbered
    )
    assert len({row["task"] for row in numbered if row["conv_id"] == large_id}) > 1


def test_empty_input_has_no_root_node(spark):
    assert prefix_trie(make_turns(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    expected = build_expected_trie(
        group_conversations(read_table_rows(sample_dir, "conversations"))
    )
    assert_same_rows(collect_rows(jobs.conversation_trie(spark, sample_dir)), expected)
