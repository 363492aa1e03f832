"""Compute trust and distrust on a host graph with personalised PageRank, using only DataFrame operations.

Trust propagates along links, as in Gyöngyi et al., "Combating Web Spam with TrustRank" (VLDB 2004). Distrust
propagates in reverse, as in Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank" (AIRWeb 2006):
a host is penalised for its outbound links, not its inbound links.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from platewise.operators.skew import HotKeys
from platewise.workspace import iterate, materialize, staging

_SENDER_KEY = ["is_trust", "host"]
_STEPS_PER_TABLE = 5


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.5, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from the seeds.

    `edges` has `source` and `target`; duplicates, self-loops and edges with a null endpoint are dropped. `seeds`
    has `host`, `trust` and `distrust`. Each score solves `s = (1 - damping) * seed + damping * inflow(s)`,
    where a host splits its score evenly over its neighbours. Seeds aren't normalised to sum to one, so
    scores are comparable across graph sizes. The total error is below `tolerance` times the sum of the seeds.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("Damping and tolerance must lie between 0 and 1.")
    with staging(edges.sparkSession) as persist_result:
        distinct_edges = materialize(
            edges.select("source", "target").filter("source != target").distinct()
        )
        transitions = distinct_edges.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (is_trust, host, receiver)"
        )
        hot_keys = HotKeys.find(transitions, _SENDER_KEY)
        edge_weights = transitions.groupBy(*_SENDER_KEY).agg(
            (damping / count("*")).alias("share")
        )
        transitions = materialize(
            hot_keys.join(transitions, edge_weights, ["receiver"])
        )
        seed_scores = seeds.selectExpr(
            "host", "stack(2, true, trust, false, distrust) AS (is_trust, seed)"
        )
        seed_scores = seed_scores.filter("seed > 0").select(
            *_SENDER_KEY, ((1 - damping) * col("seed")).alias("score")
        )
        restart_scores = materialize(seed_scores)
        rounds = iter(range(math.ceil(math.log(tolerance, damping) / _STEPS_PER_TABLE)))

        def propagate_scores(scores: DataFrame) -> DataFrame | None:
            if next(rounds, None) is None:
                return None
            for _ in range(_STEPS_PER_TABLE):
                contributions = hot_keys.join(
                    transitions, scores, ["receiver"]
                ).selectExpr("is_trust", "receiver", "score * share")
                scores = (
                    restart_scores.union(contributions)
                    .groupBy(*_SENDER_KEY)
                    .agg(F.sum("score").alias("score"))
                )
            return scores

        # Round to mask floating-point differences caused by nondeterministic summation order.
        score_columns = [
            F.round(
                F.sum(when(col("is_trust") == is_trust, col("score")).otherwise(0.0)),
                12,
            ).alias(name)
            for name, is_trust in (("trust", True), ("distrust", False))
        ]
        return persist_result(
            iterate(restart_scores, propagate_scores)
            .groupBy("host")
            .agg(*score_columns)
        )
