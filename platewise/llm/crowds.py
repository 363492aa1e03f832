"""Compare texts in hot buckets, such as spun spam and form letters, by delta-encoding them against a consensus.

N-grams that two texts share with the consensus cancel out, and an n-gram unique to one text only enlarges the
union. A text's size, its unique n-gram count and its few remaining differences from the consensus therefore
determine its exact similarity to every other text. Texts that agree in all three form an *equivalence group*,
and only the group's smallest node, the *proxy*, is compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    size,
    sort_array,
    xxhash64,
)

from platewise.llm.arrays import concat_ranges
from platewise.llm.prefix_filter import find_candidate_groups
from platewise.llm.shared_grams import find_shared_ngrams
from platewise.operators.skew import salted_join
from platewise.workspace import materialize, staging

_SHAPE_KEY = ["family", "core", "is_distinctive", "size", "n_own", "shape"]


def encode_variants(
    hot_members: DataFrame, n_words: int, threshold: float
) -> DataFrame:
    """Delta-encode hot-bucket members, dropping `text` and any node that shares no n-gram with another.

    Each node gets `family` and `is_distinctive` (see `prefix_filter`), `size`, `n_own` and `difference`,
    plus the `proxy` and total copy count (`all_copies`) of its equivalence group.
    """
    with staging(hot_members.sparkSession) as persist_result:
        shared_ngrams = materialize(find_shared_ngrams(hot_members, n_words))
        ngram_sets = shared_ngrams.groupBy("node", "size").agg(
            collect_list("gram").alias("shared")
        )
        candidates = hot_members.select("node", "core", "n_copies", "load").join(
            find_candidate_groups(hot_members, shared_ngrams, threshold), "node"
        )
        candidates = materialize(candidates.join(ngram_sets, "node"))
        consensus = coalesce("consensus", array())
        difference = sort_array(
            concat(array_except("shared", consensus), array_except(consensus, "shared"))
        )
        variants = materialize(
            salted_join(
                candidates,
                materialize(_consensus_ngrams(candidates)),
                ["family"],
                spread_by=["node"],
                how="left",
            )
            .withColumns(
                {"difference": difference, "n_own": col("size") - size("shared")}
            )
            .withColumn("shape", xxhash64("difference"))
            .drop("shared", "consensus")
        )
        equivalence_groups = variants.groupBy(*_SHAPE_KEY).agg(
            F.min("node").alias("proxy"), F.sum("n_copies").alias("all_copies")
        )
        return persist_result(
            salted_join(
                variants,
                materialize(equivalence_groups),
                _SHAPE_KEY,
                spread_by=["node"],
            )
        )


def compare_variants(
    tile: pa.Table, group_labels: np.ndarray, threshold: float
) -> pa.Table:
    """Return the linked proxies across a tile's two blocks: `node`, a `neighbour` in its component, and `n_links`.

    Only rows with different `group_labels` are compared. Each is looked up in an inverted index of the other block.
    """
    low, high = (tile[name][0].as_py() for name in ("low", "high"))
    nodes, blocks, sizes, copy_counts = (
        tile[name].to_numpy() for name in ("node", "block", "size", "all_copies")
    )
    differences = tile["difference"].combine_chunks()
    high_rows = np.flatnonzero(blocks == high)
    delta_sizes = differences.value_lengths().to_numpy() + tile["n_own"].to_numpy()
    high_differences = differences.take(high_rows)
    order = np.argsort(high_differences.flatten())
    ngrams = high_differences.flatten().to_numpy()[order]
    postings = high_differences.value_parent_indices().to_numpy()[order]
    n_links = np.zeros(len(tile), np.int64)
    component_labels = np.arange(len(tile))
    for row in np.flatnonzero(blocks == low):
        starts, ends = (
            np.searchsorted(ngrams, differences[row].values, side)
            for side in ("left", "right")
        )
        n_common = np.bincount(
            postings[concat_ranges(starts, ends - starts)], minlength=len(high_rows)
        )
        n_different = delta_sizes[row] + delta_sizes[high_rows] - 2 * n_common
        n_total = sizes[row] + sizes[high_rows]
        linked = high_rows[
            (n_total - n_different) / (n_total + n_different) >= threshold
        ]
        linked = linked[
            (group_labels[linked] != group_labels[row])
            & ((linked > row) | (low != high))
        ]
        n_links[row] += copy_counts[linked].sum()
        n_links[linked] += copy_counts[row]
        if (component_labels[linked] != component_labels[row]).any():
            is_merged = (
                np.bincount(
                    component_labels[np.append(linked, row)], minlength=len(tile)
                )
                > 0
            )
            component_labels[is_merged[component_labels]] = is_merged.argmax()
    return pa.table(
        {"node": nodes, "neighbour": nodes[component_labels], "n_links": n_links}
    ).filter(n_links > 0)


def propagate_proxy_links(variants: DataFrame, links: DataFrame) -> DataFrame:
    """Copy each linked proxy's `n_links` to the rest of its equivalence group, connecting them to its component."""
    proxy_link_counts = materialize(
        links.groupBy(col("node").alias("proxy")).agg(F.sum("n_links").alias("n_links"))
    )
    propagated = salted_join(
        variants.filter("node != proxy"),
        proxy_link_counts,
        ["proxy"],
        spread_by=["node"],
    )
    return propagated.selectExpr("node", "proxy AS neighbour", "n_links")


def intra_group_links(variants: DataFrame, threshold: float) -> DataFrame:
    """Return the links within equivalence groups. In each group, either all pairs are linked or none are."""
    similarity = (col("size") - col("n_own")) / (col("size") + col("n_own"))
    linked = variants.filter(
        (col("all_copies") > col("n_copies")) & (similarity >= threshold)
    )
    return linked.selectExpr(
        "node", "proxy AS neighbour", "all_copies - n_copies AS n_links"
    )


def _consensus_ngrams(candidates: DataFrame) -> DataFrame:
    """Return the majority n-grams of each `family`. There are at most twice as many as in an average member."""
    ngram_counts = (
        candidates.select("family", explode("shared").alias("gram"))
        .groupBy("family", "gram")
        .count()
    )
    group_sizes = candidates.groupBy("family").agg(count("*").alias("n_members"))
    majority_ngrams = salted_join(
        materialize(ngram_counts), group_sizes, ["family"], spread_by=["gram"]
    ).filter("2 * count > n_members")
    return majority_ngrams.groupBy("family").agg(
        collect_list("gram").alias("consensus")
    )
