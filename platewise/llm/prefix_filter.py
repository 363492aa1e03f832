"""Prefix filtering: prune candidates that collide only on common boilerplate, without pairwise comparison.

Sort each text's n-grams by ascending document frequency. The overlap of two texts lies entirely in the suffix
starting at their first shared n-gram. For a similarity of t, that suffix must cover at least a fraction t of
the larger text and 2t / (1 + t) of the smaller (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", WWW 2008).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull

from platewise.operators.components import connected_components
from platewise.operators.skew import salted_join
from platewise.workspace import materialize, staging

# N-grams are ranked by document frequency, then by the minimum node id that contains them.
_RANK_COLUMNS = ["n_texts", "first_node"]


def find_candidate_groups(
    texts: DataFrame, shared_ngrams: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate group (`family`) and an `is_distinctive` flag for each `node` in `texts`.

    `shared_ngrams` is the output of `find_shared_ngrams` for these texts. Two texts whose similarity reaches
    `threshold` are always in the same group and are never both distinctive. A distinctive text has too many
    unique n-grams to be the smaller text of such a pair.
    """
    in_index_prefix = col("rest") >= 2 * threshold / (1 + threshold) - 1e-9
    with staging(texts.sparkSession) as persist_result:
        probe_prefixes = _shared_prefixes(shared_ngrams, threshold)
        index_prefixes = probe_prefixes.filter(in_index_prefix)
        edges = salted_join(
            probe_prefixes,
            index_prefixes.select(*_RANK_COLUMNS).distinct(),
            _RANK_COLUMNS,
            spread_by=["node"],
            how="semi",
        )
        return persist_result(
            texts.select("node")
            .join(
                connected_components(edges.select("node", "first_node")), "node", "left"
            )
            .join(index_prefixes.groupBy("node").count(), "node", "left")
            .select(
                "node",
                coalesce("root", "node").alias("family"),
                isnull("count").alias("is_distinctive"),
            )
        )


def _shared_prefixes(shared_ngrams: DataFrame, threshold: float) -> DataFrame:
    """Return the n-gram ranks at which each node can first overlap with a similar text.

    `rest` is the fraction of the node's n-grams at or after that rank.
    """
    frequency_desc_window = Window.partitionBy("node").orderBy(
        *map(desc, _RANK_COLUMNS)
    )
    suffix_fraction = (F.sum("count").over(frequency_desc_window) / col("size")).alias(
        "rest"
    )
    ranked = (
        shared_ngrams.groupBy("node", "size", *_RANK_COLUMNS)
        .count()
        .select("node", *_RANK_COLUMNS, suffix_fraction)
    )
    return materialize(ranked.filter(col("rest") >= threshold))
