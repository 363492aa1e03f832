"""Find exact Jaccard links among the candidates in an LSH bucket (the `circle` column) of any size.

Jaccard distance is a metric, so all texts within half the allowed distance of one set are linked to each
other. In a large bucket, the texts near its consensus form a *core*, whose links are simply counted. Any
number of near duplicates therefore costs one comparison each.

The other candidates are verified pairwise. A bucket is hash-partitioned into blocks, and each pair of blocks
forms a *tile* of bounded size, unless both belong to the core. A candidate pair is counted in only one tile,
in the bucket of the first band in which the two collide.

Looser duplicates and boilerplate fill many hot buckets with the same texts. These texts are pooled, and each
bucket treats them as a single core. Links among them are found once, within candidate groups that no link can
cross (see `prefix_filter`), using tiles that hold small deltas instead of full texts (see `crowds`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from platewise.llm.arrays import split_text_batches
from platewise.llm.crowds import (
    encode_variants,
    compare_variants,
    propagate_proxy_links,
    intra_group_links,
)
from platewise.llm.minhash import (
    build_ngram_sets,
    hash_shingles,
    compute_jaccard_similarities,
)
from platewise.operators.skew import salted_join
from platewise.workspace import materialize

_LINKS_SCHEMA = "node bigint, neighbour bigint, n_links bigint"
_NO_CORE = -1
# Distinctive texts are partitioned like a core: they never link to each other, so their pairs can also be skipped.
_DISTINCTIVE = -2
_HOT_BUCKET = -3
# Above this many blocks, counting a bucket's n-grams shuffles less data than replicating each text to all its tiles.
_HOT_BUCKET_BLOCKS = 8
# A block fits this many variants in place of each full text, up to this many delta n-grams in total.
_VARIANTS_PER_TEXT = 16
_BLOCK_GRAMS = 1 << 18
# Any set is a valid centre. A majority vote over a small sample only makes it a more effective one.
_CONSENSUS_SAMPLE_SIZE = 15


def verify_candidate_buckets(
    members: DataFrame, n_words: int, threshold: float
) -> DataFrame:
    """Return rows of `node`, a `neighbour` in its component, and a partial `n_links` weighted by linked nodes' copy counts.

    `members` has `node`, `text`, `n_copies`, `leaders`, `circles` and `load`, the fraction of a block the member fills.
    """
    memberships = _explode_buckets(members).select("node", "load", "circle")
    large_buckets = materialize(
        memberships.groupBy("circle")
        .agg(F.sum("load").alias("size"))
        .filter("size > 1")
    )
    if large_buckets.isEmpty():
        unsplit_buckets = _explode_buckets(members).withColumn("core", lit(_NO_CORE))
        return _verify(
            unsplit_buckets.withColumns(
                dict.fromkeys(("block", "low", "high"), lit(0))
            ),
            n_words,
            threshold,
        )

    core_assignments = salted_join(
        memberships, large_buckets, ["circle"], spread_by=["node"]
    ).groupBy("node")
    core_assignments = core_assignments.agg(
        F.max(struct("size", "circle"))["circle"].alias("core")
    )
    core_members = materialize(
        _filter_near_consensus(
            materialize(members.join(core_assignments, "node")),
            n_words,
            (1 - threshold) / 2,
        )
    )
    core_totals = core_members.groupBy("core").agg(
        F.min("node").alias("neighbour"), F.sum("n_copies").alias("all_copies")
    )
    members_with_totals = salted_join(
        core_members, materialize(core_totals), ["core"], spread_by=["node"]
    )
    members_with_core = materialize(
        members.join(core_members.drop("n_copies"), "node", "left").fillna(
            {"core": _NO_CORE}
        )
    )
    intra_core_links = members_with_totals.selectExpr(
        "node", "neighbour", "all_copies - n_copies AS n_links"
    )
    return intra_core_links.union(
        _find_cross_core_links(members_with_core, n_words, threshold)
    )


def _find_cross_core_links(
    members: DataFrame, n_words: int, threshold: float
) -> DataFrame:
    """Return the links whose endpoints are not in the same core."""
    hot_members = _find_hot_bucket_members(members)
    if hot_members is None:
        return _verify(_tiles(_explode_buckets(members)), n_words, threshold)
    relabelled = materialize(
        members.join(hot_members, "node", "anti").unionByName(
            hot_members.withColumn("core", lit(_HOT_BUCKET))
        )
    )
    return _verify(_tiles(_explode_buckets(relabelled)), n_words, threshold).union(
        _find_hot_bucket_links(hot_members, n_words, threshold)
    )


def _find_hot_bucket_links(
    hot_members: DataFrame, n_words: int, threshold: float
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        cores = tile["core"].to_numpy()
        return compare_variants(
            tile,
            np.where(cores == _NO_CORE, _HOT_BUCKET - np.arange(len(tile)), cores),
            threshold,
        )

    variants = encode_variants(hot_members, n_words, threshold)
    has_no_core = col("core") == _NO_CORE
    delta_load = least(size("difference") / _BLOCK_GRAMS, lit(1))
    proxies = variants.filter("node = proxy").withColumns(
        {
            "circle": col("family"),
            "core": when(has_no_core & col("is_distinctive"), _DISTINCTIVE).otherwise(
                col("core")
            ),
            "load": greatest(col("load") / _VARIANTS_PER_TEXT, delta_load),
        }
    )
    proxy_links = materialize(
        _apply_per_tile(
            _tiles(proxies), ["all_copies", "size", "n_own", "difference"], compare_tile
        )
    )
    return proxy_links.union(propagate_proxy_links(variants, proxy_links)).union(
        intra_group_links(variants.filter(has_no_core), threshold)
    )


def _explode_buckets(members: DataFrame) -> DataFrame:
    """Return one row per member and bucket (`circle`)."""
    return members.withColumn("circle", explode("circles")).drop("circles")


def _filter_near_consensus(
    candidates: DataFrame, n_words: int, radius: float
) -> DataFrame:
    """Keep the members within `radius` of their candidate `core`'s consensus, the majority n-grams of a sample."""

    def compute_consensus(sample: pa.Table) -> pa.Table:
        sample_ngrams = np.concatenate(
            build_ngram_sets(sample["text"].combine_chunks(), n_words)
        )
        ngrams, counts = np.unique(sample_ngrams, return_counts=True)
        return pa.table(
            {
                "core": sample["core"][:1],
                "centre": [ngrams[2 * counts > len(sample)].tobytes()],
            }
        )

    def filter_within_radius(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            is_near = []
            for ngrams, centre in zip(
                build_ngram_sets(batch["text"], n_words), batch["centre"]
            ):
                centre = np.frombuffer(centre.as_py(), np.int64)
                n_common = len(np.intersect1d(ngrams, centre, assume_unique=True))
                is_near.append(
                    1 - n_common / (len(ngrams) + len(centre) - n_common)
                    < radius - 1e-9
                )
            yield batch.select(["node", "core", "n_copies"]).filter(is_near)

    sample_rank = row_number().over(
        Window.partitionBy("core").orderBy(xxhash64("node"))
    )
    sample = candidates.select("core", "text", sample_rank.alias("lot")).filter(
        col("lot") <= _CONSENSUS_SAMPLE_SIZE
    )
    centres = materialize(
        sample.groupBy("core").applyInArrow(
            compute_consensus, "core bigint, centre binary"
        )
    )
    joined = salted_join(
        candidates.select("node", "core", "n_copies", "text"),
        centres,
        ["core"],
        spread_by=["node"],
    )
    return joined.mapInArrow(
        filter_within_radius, "node bigint, core bigint, n_copies bigint"
    )


def _find_hot_bucket_members(members: DataFrame) -> DataFrame | None:
    """Return the members of hot buckets and of any cores that overlap them, or None if no bucket is hot."""
    memberships = _explode_buckets(members)
    hot_buckets = materialize(
        _plan_blocks(memberships)
        .filter(col("n_outer") > _HOT_BUCKET_BLOCKS)
        .select("circle")
    )
    if hot_buckets.isEmpty():
        return None
    group_key = struct(
        "core", when(col("core") == _NO_CORE, col("node")).alias("node")
    ).alias("party")
    hot_memberships = salted_join(
        memberships.select("node", "circle", group_key),
        hot_buckets,
        ["circle"],
        spread_by=["node"],
    )
    hot_groups = materialize(hot_memberships.select("party").distinct())
    return materialize(
        salted_join(
            members.select("*", group_key), hot_groups, ["party"], spread_by=["node"]
        ).drop("party")
    )


def _plan_blocks(places: DataFrame) -> DataFrame:
    """Count the blocks of each bucket with pairs to compare: `n_inner` for its `main_core` and `n_outer` for the rest."""
    core_load = when(col("core") != _NO_CORE, col("load"))
    return (
        places.groupBy("circle", "core")
        .agg(F.sum("load").alias("load"), count("*").alias("n_members"))
        .groupBy("circle")
        .agg(
            F.sum("n_members").alias("n_members"),
            max_by("core", core_load).alias("main_core"),
            ceil(F.sum("load") - zeroifnull(F.max(core_load))).alias("n_outer"),
            ceil(zeroifnull(F.max(core_load))).alias("n_inner"),
        )
        .filter("n_members > 1 AND n_outer > 0")
    )


def _tiles(places: DataFrame) -> DataFrame:
    """Replicate each member to every tile it belongs to. A bucket's largest core occupies its last blocks."""
    is_inner = col("core").eqNullSafe(col("main_core"))
    n_outer = col("n_outer")
    node_hash = xxhash64("node")
    n_paired_blocks = when(is_inner, n_outer).otherwise(n_outer + col("n_inner"))
    return (
        salted_join(
            places, materialize(_plan_blocks(places)), ["circle"], spread_by=["node"]
        )
        .withColumn(
            "block",
            when(is_inner, n_outer + pmod(node_hash, "n_inner")).otherwise(
                pmod(node_hash, n_outer)
            ),
        )
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )


def _verify(tiles: DataFrame, n_words: int, threshold: float) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right = _tile_candidate_pairs(tile)
        if len(left):
            candidate_rows, (left_indices, right_indices) = np.unique(
                np.stack([left, right]), return_inverse=True
            )
            ngrams, offsets = hash_shingles(
                tile["text"].take(candidate_rows).combine_chunks(), n_words
            )
            is_link = (
                compute_jaccard_similarities(
                    ngrams, offsets, left_indices, right_indices
                )
                >= threshold
            )
            left, right = left[is_link], right[is_link]
        nodes = tile["node"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        np.add.at(n_links, src, tile["n_copies"].to_numpy()[dst])
        component_roots = nodes[_min_component_labels(len(tile), src, dst)]
        return pa.table(
            {"node": nodes, "neighbour": component_roots, "n_links": n_links}
        ).filter(n_links > 0)

    return _apply_per_tile(tiles, ["n_copies", "leaders", "text"], verify_tile)


def _apply_per_tile(
    tiles: DataFrame, columns: list[str], find_links: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    tile_key = ["circle", "low", "high"]
    projected = tiles.select(*tile_key, "block", "node", "core", *columns)
    # Without a repartition, Spark would reuse the join's partitioning by `circle` and run all of a bucket's tiles in one task.
    return (
        projected.repartition(*tile_key)
        .groupBy(*tile_key)
        .applyInArrow(find_links, _LINKS_SCHEMA)
    )


def _tile_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs across the tile's blocks that do not share a core and that first collide in this bucket."""
    bucket, low, high = (tile[name][0].as_py() for name in ("circle", "low", "high"))
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    cores = tile["core"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    collisions = leaders[low_rows, None, :] == leaders[None, high_rows, :]
    is_candidate = collisions.any(axis=2) & (
        leaders[low_rows[:, None], collisions.argmax(axis=2)] == bucket
    )
    is_candidate &= (cores[low_rows, None] != cores[high_rows]) | (
        cores[high_rows] == _NO_CORE
    )
    left, right = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    return low_rows[left], high_rows[right]


def _min_component_labels(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    labels = np.arange(n_rows)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[src], labels[dst])
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
