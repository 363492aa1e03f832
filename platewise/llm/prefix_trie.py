"""Build a trie of shared conversation prefixes, so a trainer stores and computes each prefix only once.

A turn's id is a 128-bit big-endian integer taken from the SHA-256 of its role and text, which avoids
shuffling the text. The distinct id sequences are sorted and split into equal-sized ranges regardless of
prefix. Tasks build bounded-size adaptive radix trees from them (see `trie_lots`), and the few nodes that
span a boundary are aggregated afterwards.

The trie is also partitioned by depth into *layers*, so no conversation has to fit in a single task. A
conversation has one *segment* per layer, whose first id identifies the entire prefix up to that point. If the
conversation continues, the segment ends in a *stub*, a placeholder for its root node in the next layer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    row_number,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    substr,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.functions.core import fingerprint
from platewise.functions.text import null_to_empty
from platewise.llm.ranks import with_rank
from platewise.llm.trie_lots import TURN_ID_BYTES, Path, build_batch_nodes, batch_paths
from platewise.operators.skew import HotKeys
from platewise.workspace import materialize, staging

EMPTY_DIGEST = hashlib.sha256().hexdigest()

_COUNT_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_SUM_COLUMNS = ["n_convs", "more_leaves", "more_saved"]
_PATHS_SCHEMA = f"""key binary, first_depth bigint, lengths array<int>, first_conv bigint,
    {", ".join(f"{name} bigint" for name in _SUM_COLUMNS)}, ends_sha256 string"""
_PARTIAL_NODES_SCHEMA = f"""lot bigint, name binary, parent_name binary, step int, conv_id bigint, depth bigint,
    parent_conv_id bigint, {", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)}, ends_sha256 string"""
_ID_DIGITS = 2 * TURN_ID_BYTES
_ID_BLOCK_BITS = 16
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class TriePartitioning:
    """Partitioning settings for building the trie. They never affect the result.

    `layer_turns` is the depth of a layer, `range_paths` the number of distinct segments per range, and
    `lot_turns` the approximate number of turns per radix tree.
    """

    layer_turns: int = 1024
    range_paths: int = 2048
    lot_turns: int = 32_768


def prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    cuts: TriePartitioning = TriePartitioning(),
) -> DataFrame:
    """Return one row per distinct conversation prefix in `turns` (conv_id, turn, role, text), including the empty one.

    A node is identified by its `depth` and `conv_id`, the minimum id of the conversations with that prefix.
    The other columns are `parent_conv_id` (null at the root), `n_convs`, `n_children`, `n_leaves` (leaves in
    the node's subtree), `saved_tokens` (code points saved by prefix sharing in the subtree, including the node)
    and `ends_sha256` (a digest of the ascending, comma-separated ids of the conversations that end at the node).

    `conv_ids` may list additional conversations that have no turns. Turns are ordered by `turn`, nulls first,
    with ties broken by role and text. A null role or text is treated as empty, texts are compared in full
    regardless of length, and a duplicate row counts as another turn. Rows with a null `conv_id` form one
    conversation, whose id sorts last and is excluded from digests. Other columns are ignored. If there are
    no conversations, there is no root.
    """
    with staging(turns.sparkSession) as persist_result:
        segments = materialize(
            _build_segments(_build_steps(turns, conv_ids), cuts.layer_turns)
        )
        deep_segments = segments.where("first_depth > 0")
        if deep_segments.isEmpty():
            nodes = _build_layer_nodes(segments, cuts)
        else:
            nodes = _merge_layers(
                materialize(
                    _build_layer_nodes(
                        _with_subtree_totals(
                            segments, _build_layer_nodes(deep_segments, cuts)
                        ),
                        cuts,
                    )
                ),
                cuts,
            )
        ends_digest = coalesce("ends_sha256", lit(EMPTY_DIGEST)).alias("ends_sha256")
        return persist_result(
            nodes.select(
                "conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS, ends_digest
            )
        )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each `prefix_trie` node's last turn. Both are null at the root.

    The result contains all conversation text, with each shared prefix stored once.
    """
    texts = numbered_turns(turns).select(
        struct("conv_id", "depth").alias("node"), "role", "text"
    )
    return (
        nodes.withColumn("node", struct("conv_id", "depth"))
        .join(texts, "node", "left")
        .drop("node")
    )


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, `role`, `text` and one-based `depth`, in the order defined by `prefix_trie`.

    Conversations too large for one task are range-partitioned and sorted. The rest use a window function.
    """
    normalized = _normalize_turns(turns)
    order_by = ["turn", "role", "text"]
    hot_keys = HotKeys.find(normalized, ["conv_id"])
    conv_window = Window.partitionBy("conv_id").orderBy(*order_by)
    numbered = normalized.where(~hot_keys.is_hot()).withColumn(
        "depth", row_number().over(conv_window).cast("bigint")
    )
    if hot_keys:
        hot_turns = with_rank(
            normalized.where(hot_keys.is_hot()), ["conv_id"], order_by
        )
        numbered = numbered.union(
            hot_turns.select(*normalized.columns, col("rank") + 1)
        )
    return numbered.drop("turn")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    string_cols = [
        null_to_empty(col(name).cast("string")).alias(name) for name in ("role", "text")
    ]
    return turns.select(col("conv_id").cast("bigint"), "turn", *string_cols)


def _build_steps(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return the `depth`, hexadecimal `id` and `length` of each turn, plus a root row per conversation.

    Text is shuffled only for turns with a duplicate turn number, where it is needed as a tie-breaker.
    """
    normalized = _normalize_turns(turns).withColumn("slot", struct("conv_id", "turn"))
    ties = materialize(
        normalized.groupBy("slot").agg(count("*").alias("n_tied")).where("n_tied > 1")
    )
    steps = normalized.join(ties, "slot", "left").select(
        "conv_id",
        "turn",
        when(col("n_tied") > 1, struct("role", "text")).alias("tie_break"),
        F.hex(substring(fingerprint("role", "text"), 1, TURN_ID_BYTES)).alias("id"),
        length("text").alias("length"),
    )
    numbered = with_rank(steps, ["conv_id"], ["turn", "tie_break"]).withColumn(
        "depth", col("rank") + 1
    )
    all_conv_ids = (
        normalized.select("conv_id")
        if conv_ids is None
        else normalized.select("conv_id").union(conv_ids.select("conv_id"))
    )
    roots = all_conv_ids.distinct().select(
        "conv_id", lit(0), lit("0" * _ID_DIGITS), lit(0)
    )
    return numbered.select("conv_id", "depth", "id", "length").union(roots)


def _build_segments(steps: DataFrame, layer_turns: int) -> DataFrame:
    """Return one row per conversation and layer, with `first_depth`, the concatenated ids (`key`) and text `lengths`."""
    first_depth = (col("depth") - col("depth") % layer_turns).alias("first_depth")
    sorted_steps = sort_array(collect_list(struct("depth", "id", "length"))).alias(
        "steps"
    )
    turn_ids = array_join("steps.id", "")
    first_id = col("steps.id")[0]
    conv_window = Window.partitionBy("conv_id").orderBy("first_depth")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hashes = [
        bit_xor(xxhash64(lit(seed), "first_depth", turn_ids)).over(preceding_window)
        for seed in range(2)
    ]
    prefix_id = substring(
        sha2(concat_ws(":", *prefix_hashes, first_id), 256), 1, _ID_DIGITS
    )
    key = unhex(
        concat_ws(
            "",
            prefix_id,
            substr(turn_ids, lit(_ID_DIGITS + 1)),
            lead(first_id).over(conv_window),
        )
    )
    segments = steps.groupBy("conv_id", first_depth).agg(sorted_steps)
    zero_totals = dict.fromkeys(["more_leaves", "more_saved"], lit(0))
    columns = {"key": key, "lengths": array_append("steps.length", 0), **zero_totals}
    return segments.withColumns(columns).drop("steps")


def _build_layer_nodes(segments: DataFrame, cuts: TriePartitioning) -> DataFrame:
    """Build each layer's nodes. `step` is the depth within the layer, and equals `layer_turns` for a stub."""
    return _merge_partial_nodes(
        materialize(
            _build_partial_nodes(
                with_rank(_deduplicate_paths(segments), [], ["key"]), cuts
            )
        )
    )


def _with_subtree_totals(segments: DataFrame, deep_nodes: DataFrame) -> DataFrame:
    """Propagate each layer root's subtree totals, net of its stub, to the segments in shallower layers.

    Totals are attributed to the root's minimum `conv_id`, which has a segment in every one of those layers.
    """
    join_key = struct("conv_id", "first_depth").alias("place")
    layer_roots = deep_nodes.where("step = 0").withColumnRenamed("depth", "first_depth")
    deltas = layer_roots.select(
        join_key,
        (col("n_leaves") - 1).alias("more_leaves"),
        col("saved_tokens").alias("more_saved"),
    )
    deeper_window = (
        Window.partitionBy("conv_id")
        .orderBy(desc("first_depth"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        name: zeroifnull(F.sum(name).over(deeper_window))
        for name in ("more_leaves", "more_saved")
    }
    return (
        segments.drop(*totals)
        .select("*", join_key)
        .join(deltas, "place", "left")
        .withColumns(totals)
    )


def _merge_layers(nodes: DataFrame, cuts: TriePartitioning) -> DataFrame:
    """Replace each stub with the matching root of the next layer, keeping the stub's `parent_conv_id`."""
    keyed_nodes = nodes.withColumn("node", struct("conv_id", "depth"))
    stubs = keyed_nodes.where(col("step") == cuts.layer_turns).select(
        "node", "parent_conv_id"
    )
    layer_roots = (
        keyed_nodes.where("step = 0").drop("parent_conv_id").join(stubs, "node", "left")
    )
    return keyed_nodes.where(col("step") % cuts.layer_turns > 0).unionByName(
        layer_roots
    )


def _deduplicate_paths(segments: DataFrame) -> DataFrame:
    """Collapse identical segments into one path, with the minimum, count and digest of their conversation ids.

    Partial SHA-256 digests can't be merged. A path's ids are therefore sorted and concatenated in blocks,
    in parallel, and only the finished blocks are streamed through the single task that hashes them.
    """
    schema = to_arrow_schema(StructType.fromDDL(_PATHS_SCHEMA))

    def merge_blocks(blocks: Iterator[dict]) -> dict:
        path = next(blocks)
        hasher = hashlib.sha256(path["ids"].encode())
        for block in blocks:
            path |= {name: path[name] + block[name] for name in _SUM_COLUMNS}
            hasher.update(f",{block['ids']}".encode() if block["ids"] else b"")
        return {**path, "ends_sha256": hasher.hexdigest()}

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (
            merge_blocks(blocks)
            for _, blocks in groupby(_iter_rows(batches), itemgetter("key"))
        )
        for path_batch in batched(paths, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(path_batch, schema)

    blocks = segments.groupBy(
        "key", shiftright("conv_id", _ID_BLOCK_BITS).alias("block")
    ).agg(
        *[first(name).alias(name) for name in ("first_depth", "lengths")],
        *[F.sum(name).alias(name) for name in ("more_leaves", "more_saved")],
        F.min("conv_id").alias("first_conv"),
        count("*").alias("n_convs"),
        array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids"),
    )
    sorted_blocks = blocks.repartition("key").sortWithinPartitions(
        "key", asc_nulls_last("block")
    )
    return sorted_blocks.mapInArrow(merge_partition, _PATHS_SCHEMA)


def _build_partial_nodes(paths: DataFrame, cuts: TriePartitioning) -> DataFrame:
    """Build the nodes for each batch of paths. A range's first and last paths are replicated to the adjacent ranges."""
    schema = to_arrow_schema(StructType.fromDDL(_PARTIAL_NODES_SCHEMA))

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path_batch in batch_paths(
            (Path(**row) for row in _iter_rows(batches)), cuts.lot_turns
        ):
            yield pa.RecordBatch.from_pylist(build_batch_nodes(path_batch), schema)

    def range_id_at(rank_offset: int) -> Column:
        return expr(
            f"least(greatest(rank + {rank_offset}, 0), n_ranked - 1) DIV {cuts.range_paths}"
        )

    replicated = paths.withColumn(
        "range", explode(sequence(range_id_at(-1), range_id_at(1)))
    )
    n_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_paths = replicated.repartition(n_partitions, "range").sortWithinPartitions(
        "range", "rank"
    )
    return (
        sorted_paths.withColumn("own", col("range") == range_id_at(0))
        .select(*Path._fields)
        .mapInArrow(build_partition_nodes, _PARTIAL_NODES_SCHEMA)
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Aggregate nodes that span batches, and set their children's `parent_conv_id` to the merged minimum `conv_id`.

    The join key includes the batch id (`lot`), so the root's children don't all end up in one partition.
    """
    shared_nodes = partial_nodes.where(isnotnull("name"))
    merged_nodes = shared_nodes.groupBy("name", "parent_name", "step", "depth").agg(
        *[F.min(name).alias(name) for name in ("lot", "conv_id", "ends_sha256")],
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
    )
    min_conv_id = F.min("conv_id").over(Window.partitionBy("name"))
    parents = materialize(
        shared_nodes.select(
            "lot", col("name").alias("parent_name"), min_conv_id.alias("least")
        )
    )
    nodes = partial_nodes.where(isnull("name")).unionByName(
        merged_nodes, allowMissingColumns=True
    )
    joined = nodes.join(parents, ["lot", "parent_name"], "left")
    return joined.withColumn("parent_conv_id", coalesce("least", "parent_conv_id"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()
