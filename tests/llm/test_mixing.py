"""Check source targets against iterative redistribution, and Pareto sampling against its definition. Texts are synthetic."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from platewise.llm import jobs
from platewise.llm.mixing import (
    MixConfig,
    sample_mix,
    build_mixed_corpus,
    with_source_targets,
)
from platewise.llm.ranks import with_rank
from tests.llm.corpus import edge_case_rows, read_table_rows
from tests.llm.models import nulls_last
from tests.support import make_df, group_rows, collect_rows, collect_tuples

SCHEMA = "doc_id bigint, text string, source string, score double, size int, copies int, origin int, `odd.name` int"
MIX = MixConfig((5, 2, 1), budget=1.5, max_copies=2)


def expected_targets(sizes, weights, budget, max_copies):
    targets = dict.fromkeys(sizes, Fraction(0))
    uncapped_sources = {name for name in sizes if weights[name]}
    excess = Fraction(budget) * sum(sizes.values())
    while excess and uncapped_sources:
        share = excess / sum(weights[name] for name in uncapped_sources)
        excess = 0
        for name in list(uncapped_sources):
            targets[name] += share * weights[name]
            if targets[name] > max_copies * sizes[name]:
                excess += targets[name] - max_copies * sizes[name]
                targets[name] = max_copies * sizes[name]
                uncapped_sources.remove(name)
    return {name: float(target) for name, target in targets.items()}


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def assert_valid_mix(result, rows):
    """Assert that `result` is a valid sample of the (doc_id, text, source) `rows` under `MIX`."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    targets = expected_targets(
        sizes,
        dict(zip(sorted(sizes, key=nulls_last), cycle(MIX.weights))),
        MIX.budget,
        MIX.max_copies,
    )
    actual = Counter(
        (row["doc_id"], row["size"], row["source"], row["source_size"])
        for row in result
    )
    assert actual == Counter(
        (doc_id, count_words(text), source, sizes[source])
        for doc_id, text, source in rows
    )
    for (source,), group in group_rows(result, "source").items():
        rate = targets[source] / max(sizes[source], 1)
        assert all(
            row["target"] == pytest.approx(targets[source], rel=1e-12) for row in group
        )
        assert all(
            row["taken"]
            in (math.floor(rate) * row["size"], math.ceil(rate) * row["size"])
            for row in group
        )
        assert (
            abs(sum(row["taken"] for row in group) - targets[source])
            <= max(row["size"] for row in group) / 2 + 1
        )


def test_ranks_are_contiguous_across_partitions_with_null_keys_and_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (key, n // 3)
        for key, size in [(None, 500), ("a", 1), ("b", 40)]
        for n in range(size)
    ]
    ranked_df = with_rank(
        make_df(session, rows, "key string, value int").repartition(3),
        ["key"],
        ["value"],
    )
    expected = [
        (key, n // 3, n, size)
        for key, size in [(None, 500), ("a", 1), ("b", 40)]
        for n in range(size)
    ]
    assert collect_tuples(ranked_df) == sorted(expected, key=repr)


@pytest.mark.parametrize("budget", [0, 0.5, 1.9, 5])
def test_targets_match_iterative_redistribution(spark, budget):
    rng = Random(1)
    sizes = {
        name: rng.choice([0, 1, 10, 1000]) * rng.randrange(50)
        for name in [None, *"abcdefghijklmnop"]
    }
    weights = {name: rng.randrange(4) for name in sizes}
    nonzero = {name: weight for name, weight in weights.items() if weight}
    result = with_source_targets(
        make_df(spark, sizes.items(), "source string, source_size bigint"),
        MixConfig(nonzero, budget, 2),
    )
    assert dict(collect_tuples(result, "source", "target")) == pytest.approx(
        expected_targets(sizes, weights, budget, 2)
    )


def test_sample_covers_edge_case_rows_and_is_deterministic(spark, splitting_spark):
    sources = [None, "", "Z", "a", "￿", "🦄"]
    rows = [(*row, source) for source in sources[:3] for row in edge_case_rows()] + [
        (7, "same words", "a")
    ] * 300
    rows += [
        (n, "w " * (n % 90), source) for source in sources for n in range(1000, 1600)
    ] + [(1, None, "blank")]
    sample_df = sample_mix(make_df(spark, rows, SCHEMA), MIX)
    assert_valid_mix(collect_rows(sample_df), rows)
    assert collect_tuples(sample_df) == collect_tuples(
        sample_mix(make_df(splitting_spark, rows[::-1], SCHEMA).repartition(5), MIX)
    )


def test_pareto_sampling_selects_fixed_count_with_lowest_odds_ratios(spark):
    scores = [1.0, 2.0, 4.0, 64.0, None]
    docs = make_df(
        spark,
        [(n, "ten words " * 5, "web", scores[n % 5]) for n in range(5000)],
        SCHEMA,
    )
    samples = []
    for seed in (0, 1):
        rows = collect_rows(
            sample_mix(docs, MixConfig(budget=0.48, seed=seed), priority=col("score"))
        )
        hashes = dict(
            collect_tuples(
                docs.select("doc_id", xxhash64(lit(seed), "doc_id", xxhash64("text")))
            )
        )
        probs = {n: [0.2, 0.4, 0.8, 1, 0][n % 5] for n in hashes}
        uniforms = {n: hashes[n] % 2**64 / 2**64 for n in hashes if 0 < probs[n] < 1}
        by_odds_ratio = sorted(
            uniforms,
            key=lambda n: uniforms[n] / (1 - uniforms[n]) / (probs[n] / (1 - probs[n])),
        )
        samples.append({row["doc_id"] for row in rows if row["copies"]})
        assert {row["doc_id"]: row["inclusion"] for row in rows} == pytest.approx(
            probs, abs=1e-9
        )
        assert samples[-1] == {*by_odds_ratio[:1400], *range(3, 5000, 5)}
        assert Counter(n % 5 for n in samples[-1]) == pytest.approx(
            {0: 200, 1: 400, 2: 800, 3: 1000}, abs=45
        )
    assert samples[0] != samples[1]


def test_mixed_corpus_repeats_each_row_by_its_sampled_copy_count(spark):
    rows = [
        (n % 50 or None, "w " * (n % 50), [None, "a"][n % 2], 0.5, 1, 2, 3, 4)
        for n in range(120)
    ]
    docs = make_df(spark, rows, SCHEMA)
    expected = Counter()
    for row in collect_rows(sample_mix(docs, MIX)):
        expected[rows[row["size"]]] += row["copies"]
    assert Counter(collect_tuples(build_mixed_corpus(docs, MIX))) == expected


def test_empty_input_returns_empty_mix(spark):
    assert sample_mix(make_df(spark, [], SCHEMA), MIX).count() == 0


@pytest.mark.parametrize(
    "options",
    [{"weights": ()}, {"weights": {"a": -1}}, {"budget": -1}, {"max_copies": 0}],
)
def test_rejects_invalid_mix_config(options):
    with pytest.raises(ValueError):
        MixConfig(**options)


def test_job_meets_every_source_target(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    result = collect_rows(jobs.source_mix(spark, sample_dir))
    assert_valid_mix(result, rows)
    for group in group_rows(result, "source").values():
        assert sum(row["taken"] for row in group) == pytest.approx(
            group[0]["target"], rel=0.05
        )
