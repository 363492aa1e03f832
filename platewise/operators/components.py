"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and the number of iterations is logarithmic in the length of a chain. Between
iterations each task also contracts its local edges, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from platewise.operators.skew import salted_join
from platewise.workspace import iterate, materialize


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two bigint columns. Each task holds about `edges_per_chunk` edges in memory at a time.
    """

    def step(current: DataFrame) -> DataFrame | None:
        if _is_star_forest(current):
            return None
        return _contract_local_components(
            _small_star(materialize(_large_star(current))), edges_per_chunk
        )

    return iterate(
        _contract_local_components(_canonicalize_edges(edges), edges_per_chunk), step
    ).toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `neighbour`, dropping duplicates and self-loops."""
    endpoint_cols = edges.columns
    oriented = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("neighbour")
    )
    return oriented.filter(col("node") != col("neighbour")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.toDF("neighbour", "node")
    joined = salted_join(
        reversed_edges,
        _min_neighbours(edges),
        ["node"],
        spread_by=["neighbour"],
        how="left",
    )
    return _canonicalize_edges(
        joined.select("neighbour", coalesce("least", "node").alias("least"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = salted_join(
        edges, _min_neighbours(edges), ["node"], spread_by=["neighbour"]
    )
    member = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return _canonicalize_edges(joined.select(member.alias("member"), "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    neighbour_bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.max("neighbour").alias("most"))
    )
    return neighbour_bounds.filter(
        (col("least") < col("node")) & (col("least") != col("most"))
    ).isEmpty()


def _contract_local_components(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract each component within a chunk of edges into a star rooted at its smallest node."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        pairs = indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while pairs.size:
            np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            pairs = parent[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        is_leaf = nodes != nodes[parent]
        return pa.record_batch(
            {"node": nodes[is_leaf], "neighbour": nodes[parent[is_leaf]]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return edges.mapInArrow(
        contract_partition, "node bigint, neighbour bigint"
    ).distinct()
