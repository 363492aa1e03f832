"""Check that the generic operators return exact results and split skewed keys."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, when, xxhash64

from platewise.operators.batches import batch_limits, batch_number
from platewise.operators.bloom import build_filter, flag_keys, probe_filter
from platewise.operators.components import connected_components
from platewise.operators.skew import HotKeys, ensure_parallelism
from platewise.operators.timeline import Timeline, max_fold, min_fold, sum_fold
from tests.support import make_df, collect_tuples


def make_skewed_df(spark, n_rows):
    """Build a DataFrame with a third of its rows on key 0 and unevenly distributed positions."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).otherwise(row_id % (n_rows // 4))
    value = when(row_id % 7 > 4, F.hash(row_id) % 100)
    return spark.range(n_rows).select(
        key.alias("key"), (row_id * row_id - 50).alias("position"), value.alias("value")
    )


def test_small_keys_are_not_split(spark):
    assert not Timeline.plan(make_skewed_df(spark, 3000), ["key"], ["position"]).cuts


def test_hot_key_is_split_into_balanced_slices(spark):
    df = make_skewed_df(spark, 1_500_000)
    timeline = Timeline.plan(df, ["key"], ["position"])
    sliced_df = timeline.through(df.filter("key = 0"), n=sum_fold(lit(1)))
    slice_stats = (
        sliced_df.groupBy("_slice")
        .agg(count("*").alias("size"), F.max("n").alias("n"))
        .collect()
    )
    assert len(timeline.hot.pieces) == 1
    assert max(row.size for row in slice_stats) < 100_000
    assert max(row.n for row in slice_stats) == 500_000


@pytest.mark.parametrize(
    "direction, start, end",
    [
        ("through", Window.unboundedPreceding, 0),
        ("before", Window.unboundedPreceding, -1),
        ("after", 1, Window.unboundedFollowing),
    ],
)
def test_sliced_aggregates_match_plain_window(splitting_spark, direction, start, end):
    df = make_skewed_df(splitting_spark, 600)
    timeline = Timeline.plan(df, ["key"], ["position"])
    df = df.union(
        make_df(
            splitting_spark,
            [(0, None, 7), (1, None, 8)],
            "key bigint, position bigint, value int",
        )
    )
    value = col("value")
    window = Window.partitionBy("key").orderBy("position").rowsBetween(start, end)
    expected_df = df.select(
        "*",
        *[
            aggregate(value).over(window).alias(aggregate.__name__)
            for aggregate in (F.sum, F.max, F.min)
        ],
    )
    actual_df = getattr(timeline, direction)(
        df, sum=sum_fold(value), max=max_fold(value), min=min_fold(value)
    )
    assert len(timeline.cuts) > 5
    assert collect_tuples(actual_df, *expected_df.columns) == collect_tuples(
        expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(splitting_spark, how):
    df = make_skewed_df(splitting_spark, 600)
    lookup_df = splitting_spark.range(0, 150, 2).select(
        col("id").alias("key"), (-col("id")).alias("label")
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert max(hot_keys.pieces.values()) > 5
    assert collect_tuples(
        hot_keys.join(df, lookup_df, ["position"], how)
    ) == collect_tuples(df.join(lookup_df, "key", how))


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    df = spark.range(0, 100, 1, 16)
    assert ensure_parallelism(df, "id") is df
    assert (
        ensure_parallelism(df.coalesce(1), "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("chunk_edges", [1, 1000])
def test_connected_components_of_chain_star_and_ring_graphs(spark, chunk_edges):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", chunk_edges)
    nodes = Random(0).sample(range(-500, 500), 180)
    chain = nodes[:100]
    star = nodes[100:170]
    ring = nodes[170:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
        (900, 900),
    ]
    components_df = connected_components(
        make_df(session, edges + edges[:9], "a bigint, b bigint"), chunk_edges
    )
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    ]
    assert collect_tuples(components_df) == sorted(expected, key=repr)


def test_size_capped_broadcast_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("platewise.operators.bloom._MAX_BROADCAST_BLOCKS", 16)
    unmatched_ids = collect_tuples(
        flag_keys(spark.range(2000), spark.range(1000), "listed").filter("NOT listed"),
        "id",
    )
    assert min(unmatched_ids) >= (1000,) and 500 < len(unmatched_ids) < 900


def test_bloom_filter_table_has_no_false_negatives_and_few_false_positives(spark):
    blocks_df = build_filter(spark.range(100_000), xxhash64("id"))
    probed_df = probe_filter(spark.range(200_000), xxhash64("id"), blocks_df, "passes")
    hits_by_membership = dict(
        probed_df.groupBy(col("id") < 100_000).agg(count_if("passes")).collect()
    )
    assert hits_by_membership[True] == 100_000
    assert hits_by_membership[False] < 400
    assert blocks_df.count() < 8000


def test_batches_cover_all_rows_and_keep_equal_positions_together(spark):
    df = spark.range(900)
    position = floor(col("id") / 100)
    boundaries = batch_limits(df, position, 3)
    assert collect_tuples(df.groupBy(batch_number(position, boundaries)).count()) == [
        (0, 300),
        (1, 300),
        (2, 300),
    ]
    assert batch_limits(df, lit(5), 3) == [5]
    assert batch_limits(df.limit(0), position, 3) == []
