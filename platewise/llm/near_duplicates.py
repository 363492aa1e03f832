"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding with exact verification.

1. Identical texts are collapsed into one weighted *node*, and nodes are shuffled into buckets by band hash.
2. A bucket's minimum node id is its `leader`. Buckets with the same leader form one candidate group (the
   `circles` column), so a text is shuffled once per leader rather than once per band or candidate pair.
3. The candidates in each group are verified on their full n-gram sets (see `jaccard_links`), which
   emits rows per node, never per pair.
4. The similarity classes are the connected components of the verified links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
)

from platewise.llm.arrays import split_text_batches
from platewise.llm.documents import (
    wrap_rows,
    doc_id,
    doc_order,
    readable_text,
    text_digest,
)
from platewise.llm.jaccard_links import verify_candidate_buckets
from platewise.llm.minhash import Banding, compute_band_hashes, hash_shingles
from platewise.llm.removals import TEXT_KEY, apply_removals, list_removals
from platewise.operators.components import connected_components
from platewise.operators.skew import salted_join
from platewise.workspace import materialize, staging

_SIGNATURE_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking documents whose `n_words`-gram sets have a Jaccard similarity of at least `threshold`.

    Text is lowercased and split on whitespace. In scripts without spaces, each character counts as a word.
    A text shorter than `n_words` is a single n-gram, so all null, empty and blank texts match each other.
    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher
    probability. There are no false positives. `block_texts` and `block_bytes` only control the size of the
    blocks that a task compares.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 288
    block_texts: int = 256
    block_bytes: int = 2 << 20

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def similarity_classes(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return each row's `doc_id`, `class_id` and `n_links` (the number of other rows linked to it).

    A class is a connected component of the link graph, identified by its minimum `doc_id`. Duplicate rows are
    linked like any other identical texts. `class_id` is null if every id in the class is null.

    Texts are compared in full regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    with staging(docs.sparkSession) as persist_result:
        signatures = materialize(_compute_signatures(docs, join))
        text_classes = materialize(
            _cluster_texts(docs, signatures, join).select(
                "digest", "class_id", "n_links"
            )
        )
        doc_classes = salted_join(
            signatures.select("doc_id", "digest"),
            text_classes,
            ["digest"],
            spread_by=["doc_id"],
        )
        return persist_result(doc_classes.drop("digest"))


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the lowest id in each similarity class, breaking ties by digest. All columns are preserved."""
    with staging(docs.sparkSession) as persist_result:
        signatures = materialize(_compute_signatures(docs, join))
        retained_keys = materialize(
            _cluster_texts(docs, signatures, join).filter("is_first").select(*TEXT_KEY)
        )
        removals = persist_result(
            list_removals(signatures.select(doc_order()), retained_keys)
        )
    return apply_removals(wrap_rows(docs, doc_order(), text_digest()), removals)


def _compute_signatures(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    banding, n_words = join.banding, join.n_words

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SIGNATURE_BATCH_BYTES):
            hashes = compute_band_hashes(
                *hash_shingles(batch["text"], n_words), banding
            )
            bands = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * banding.n_bands, hashes.ravel()
            )
            yield batch.drop_columns("text").append_column("bands", bands)

    texts = docs.select(doc_id(), text_digest(), readable_text()).withColumn(
        "n_bytes", octet_length("text")
    )
    return texts.mapInArrow(
        hash_batches, "doc_id bigint, digest binary, n_bytes int, bands array<bigint>"
    )


def _cluster_texts(
    docs: DataFrame, signatures: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return each distinct text's key, `class_id`, `n_links` and `is_first` (whether it represents its class)."""
    distinct_texts = signatures.groupBy("digest", "n_bytes", "bands").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n_copies")
    )
    nodes = materialize(
        distinct_texts.select(
            "*", doc_order(), monotonically_increasing_id().alias("node")
        )
    )
    texts = docs.select(doc_order(), text_digest(), readable_text())
    candidates = texts.join(
        materialize(_find_candidate_nodes(nodes, join)), TEXT_KEY
    ).drop(*TEXT_KEY)
    verified = materialize(
        verify_candidate_buckets(
            materialize(candidates.dropDuplicates(["node"])),
            join.n_words,
            join.threshold,
        )
    )

    link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(verified.select("node", "neighbour"))
    linked = (
        nodes.select("node", "doc_id", *TEXT_KEY)
        .join(link_counts, "node")
        .join(components, "node", "left")
    )
    linked = materialize(linked.withColumn("root", coalesce("root", "node")))
    representatives = linked.groupBy("root").agg(
        F.min(struct(*TEXT_KEY, "doc_id")).alias("first")
    )
    classes = salted_join(
        linked.select("node", "root", "n_links"),
        representatives,
        ["root"],
        spread_by=["node"],
    )
    return nodes.join(classes, "node", "left").selectExpr(
        *TEXT_KEY,
        "coalesce(first.doc_id, doc_id) AS class_id",
        "n_copies - 1 + coalesce(n_links, 0) AS n_links",
        "first IS NULL OR first.digest = digest AS is_first",
    )


def _find_candidate_nodes(nodes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node.

    Each has its per-band `leaders`, its candidate groups (`circles`) and the fraction of a block it fills (`load`).
    """
    entries = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    collisions = salted_join(
        entries,
        materialize(buckets.filter("size > 1").drop("size")),
        ["bucket"],
        spread_by=["node"],
    )
    band_leaders = collisions.groupBy("node").agg(
        map_from_entries(collect_list(struct("band", "leader"))).alias("led")
    )
    leaders = array(
        *[coalesce(col("led")[band], "node") for band in range(join.banding.n_bands)]
    )
    return nodes.join(band_leaders, "node").select(
        "node",
        *TEXT_KEY,
        "n_copies",
        leaders.alias("leaders"),
        array_distinct(map_values("led")).alias("circles"),
        greatest(
            lit(1 / join.block_texts), least(col("n_bytes") / join.block_bytes, lit(1))
        ).alias("load"),
    )
