"""Build a Merkle manifest: a root digest that commits to a dataset, and an inclusion proof for each row.

The rows of each group are the leaves of one tree, and the groups' subroots are the leaves of a top-level tree.
Trees are built bottom-up, with one aggregation per level. Proofs are built by pointer jumping: each node initially
points to its parent, with its siblings as the proof segment. A self-join appends the ancestor's segment and
follows the ancestor's pointer, doubling the distance covered, until every node points to the root.
No node points to a leaf, so leaves are excluded from the iteration and joined once at the end.

Digests are lower-case hexadecimal SHA-256, and are hashed as text. No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    nvl,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from platewise.llm.documents import doc_id
from platewise.llm.ranks import with_rank
from platewise.operators.skew import salted_join
from platewise.workspace import iterate, materialize, staging

_PROOF = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class MerkleTreeSpec:
    """The `fields` hashed into each leaf, the `group` column (one tree per value), and the `fanout` of each node."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fanout: int = 8

    def __post_init__(self) -> None:
        if not self.fields or self.fanout < 2:
            raise ValueError(
                "A tree needs at least one field and two children per node."
            )


def build_manifest(
    docs: DataFrame,
    spec: MerkleTreeSpec = MerkleTreeSpec(),
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `leaf` digest, group `subroot`, `root` and `proof`, plus any `extra_columns`.

    A proof has one step per level from the leaf upwards, holding the siblings `before` and `after` the node.
    While a level has multiple nodes, every `fanout` consecutive nodes are hashed into a parent; the last parent
    may have fewer children, even just one. A single-node tree uses that node as its root and adds no proof step.

    Leaves are sorted by id (nulls last), then by digest. Every row becomes a leaf, including duplicates.
    Groups are sorted by their UTF-8 bytes, with the null group first. Null and empty fields hash
    differently, and texts are never truncated. Other columns are ignored. Empty input has
    no root and returns no rows.
    """
    aliased_columns = [
        value.alias(name) for name, value in (extra_columns or {}).items()
    ]
    leaves = docs.select(
        col(spec.group).cast("string").alias("tree"),
        leaf_digest(spec.fields).alias("digest"),
        struct(doc_id(), *aliased_columns).alias("node"),
    )
    with staging(docs.sparkSession) as persist_result:
        levels = _build_levels(
            with_rank(leaves, ["tree"], [asc_nulls_last("node.doc_id"), "digest"]),
            0,
            spec.fanout,
        )
        subroot_level = len(levels)
        subroots = with_rank(levels[-1].select("tree", "digest", "node"), [], ["tree"])
        levels += _build_levels(
            subroots.withColumn("tree", lit(None).cast("string")),
            subroot_level,
            spec.fanout,
        )
        root = levels[-1].agg(F.max("digest")).first()[0]
        paths = _paths_to_root(levels[1:], subroot_level).select(
            "node", "subroot", col("segment").alias("onward")
        )
        leaf_parents = persist_result(
            levels[0]
            .select("node", "children", "is_lone")
            .join(paths, "node")
            .drop("node")
        )
    return _with_proof_segments(leaf_parents).select(
        "child.node.doc_id",
        col("child.digest").alias("leaf"),
        "subroot",
        lit(root).cast("string").alias("root"),
        concat("segment", "onward").alias("proof"),
        *[col("child.node")[name].alias(name) for name in extra_columns or {}],
    )


def verify_copies(
    docs: DataFrame,
    field_overrides: Mapping[str, Column],
    spec: MerkleTreeSpec = MerkleTreeSpec(),
) -> DataFrame:
    """Run `build_manifest` and verify a copy of each row, with `field_overrides` replacing the original fields.

    Adds `folded_root`, computed from the copy's leaf and the row's proof, and `verified`, true if it matches `root`.
    """
    copy_digest = leaf_digest([field_overrides.get(name, name) for name in spec.fields])
    manifest = build_manifest(docs, spec, {"copy": copy_digest}).withColumn(
        "folded_root", compute_root_from_proof("copy", "proof")
    )
    return manifest.withColumn("verified", col("folded_root") == col("root")).drop(
        "copy"
    )


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Hash the fields as strings, each prefixed with its UTF-8 length and a colon. Nulls are encoded as `-`."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*[coalesce(text, lit("-")) for text in length_prefixed]), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. This is enough to verify a row against a trusted root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof, level by level from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _build_levels(nodes: DataFrame, base_level: int, fanout: int) -> list[DataFrame]:
    """Build levels above the ranked `nodes` until every tree has a single root. Always builds at least one level."""
    max_width = nodes.agg(F.max("n_ranked")).first()[0] or 0
    levels = []
    while not levels or max_width > fanout ** len(levels):
        nodes = materialize(
            _build_parent_level(nodes, base_level + len(levels) + 1, fanout)
        )
        levels.append(nodes)
    return levels


def _build_parent_level(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """Build one parent per `fanout` nodes. A tree's only node (`is_lone`) keeps its digest, so tree heights match."""
    parent_index = expr(f"rank DIV {fanout}").alias("run")
    children = sort_array(collect_list(struct("rank", "digest", "node"))).alias(
        "children"
    )
    concatenated_digests = array_join("children.digest", "")
    is_singleton = col("n_ranked") == 1
    parents = nodes.groupBy("tree", "n_ranked", parent_index).agg(children)
    return parents.select(
        "tree",
        col("run").alias("rank"),
        expr(f"(n_ranked + {fanout - 1}) DIV {fanout}").alias("n_ranked"),
        struct(lit(level).alias("level"), "tree", "run").alias("node"),
        when(is_singleton, concatenated_digests)
        .otherwise(sha2(concatenated_digests, 256))
        .alias("digest"),
        is_singleton.alias("is_lone"),
        "children",
    )


def _with_proof_segments(parents: DataFrame) -> DataFrame:
    """Explode parents into one row per `child`, with the proof `segment` from that child to its parent."""
    digests = col("children.digest")
    position = col("place")
    step = struct(
        array_join(F.slice(digests, 1, position), "").alias("before"),
        array_join(F.slice(digests, position + 2, size(digests)), "").alias("after"),
    )
    segment = when(col("is_lone"), array().cast(_PROOF)).otherwise(array(step))
    return parents.select(
        "*", posexplode("children").alias("place", "child")
    ).withColumn("segment", segment)


def _paths_to_root(upper_levels: list[DataFrame], subroot_level: int) -> DataFrame:
    """Return the proof `segment` from each intermediate `node` to the root, and the `subroot` on that path."""
    pointers = _with_proof_segments(reduce(DataFrame.union, upper_levels)).select(
        "child.node",
        col("node").alias("ancestor"),
        "segment",
        when(col("child.node.level") == subroot_level, col("child.digest")).alias(
            "subroot"
        ),
    )
    points_to_root = col("ancestor.level") == len(upper_levels) + 1
    distance = 1

    def jump_pointers(current: DataFrame) -> DataFrame | None:
        nonlocal distance
        if distance >= len(upper_levels):
            return None
        distance *= 2
        ancestor_pointers = current.select(
            col("node").alias("ancestor"),
            struct("ancestor", "segment", "subroot").alias("on"),
        )
        # Salt the join: key skew grows with each iteration, until a whole group points to one ancestor.
        joined = salted_join(
            current.filter(~points_to_root),
            ancestor_pointers,
            ["ancestor"],
            spread_by=["node"],
        )
        updated = joined.select(
            "node",
            "on.ancestor",
            concat("segment", "on.segment"),
            nvl("subroot", "on.subroot"),
        )
        return current.filter(points_to_root).union(updated)

    return iterate(pointers, jump_pointers)
