"""Find each place's nearest neighbors by review text similarity.

Nearly all pairs of places share common words, so a self-join on word would shuffle a row per pair and word.
Instead, place vectors are materialized in blocks of bounded size. Tasks read and multiply pairs of blocks,
and only each place's top-k neighbors are shuffled. Compute cost is quadratic in the number of places.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from platewise.functions.text import words
from platewise.operators.skew import salted_join
from platewise.reviews import cosines
from platewise.workspace import materialize, staging

cloudpickle.register_pickle_by_value(cosines)

_PAIR = ["place_id", "similar_place_id"]
_BLOCK_PLACES = 4096
_BLOCK_WEIGHTS = 1 << 20


def most_similar_places(
    reviews: DataFrame, top_k: int = 5, min_quality: float = 0.95, n_audited: int = 256
) -> DataFrame:
    """Return up to `top_k` neighbors per place, ranked by the exact cosine similarity of their TF-IDF vectors.

    Neighbors must share a word with nonzero IDF. Every place is compared with all others, in batches of
    `n_audited`. The search is exhaustive, so it always meets the minimum recall, `min_quality`.
    """
    if top_k < 1 or not 0 <= min_quality <= 1:
        raise ValueError("Ask for at least one place, and for a quality from 0 to 1.")
    with staging(reviews.sparkSession) as persist_result:
        pairs = _top_k_by_block(_build_vector_blocks(reviews), top_k, max(n_audited, 1))
        rank = row_number().over(
            Window.partitionBy("place_id").orderBy(
                desc("similarity"), "similar_place_id"
            )
        )
        ranked = pairs.select(*_PAIR, rank.alias("similar_rank"), "similarity")
        return persist_result(ranked.where(col("similar_rank") <= top_k))


def _build_vector_blocks(reviews: DataFrame) -> DataFrame:
    """Materialize one row per `block`, with its TF-IDF `vectors` in the layout that `cosines.Block.of` expects."""
    tokens = reviews.select(
        "place_id", explode(array_distinct(words("content"))).alias("word")
    )
    term_counts = materialize(tokens.groupBy("place_id", "word").count())
    n_places = term_counts.select("place_id").distinct().count()
    doc_freqs = (
        term_counts.groupBy("word")
        .agg(count("*").alias("n_holders"))
        .where(col("n_holders") < n_places)
    )
    columns = {
        "rarity": log(n_places / col("n_holders")),
        "word_no": monotonically_increasing_id(),
    }
    vocabulary = materialize(doc_freqs.withColumns(columns))
    n_weights = (
        vocabulary.where("n_holders > 1").agg(zeroifnull(F.sum("n_holders"))).first()[0]
    )
    n_blocks = max(n_places // _BLOCK_PLACES, n_weights // _BLOCK_WEIGHTS) + 1
    vectors = struct(
        col("members.place_id").alias("places"),
        transform("members.words", lambda word_ids: size(word_ids)).alias("sizes"),
        *[flatten(f"members.{name}").alias(name) for name in ("words", "weights")],
    )
    return materialize(
        _unit_vectors(term_counts, vocabulary)
        .withColumn("block", pmod(xxhash64("place_id"), n_blocks).cast("int"))
        .repartitionById(n_blocks, col("block"))
        .groupBy("block")
        .agg(
            sort_array(collect_list(struct("place_id", "words", "weights"))).alias(
                "members"
            )
        )
        .select("block", vectors.alias("vectors"))
    )


def _unit_vectors(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each place's shared word IDs (`words`) and their TF-IDF `weights`, L2-normalized over its full vector."""
    terms = salted_join(
        term_counts.where(isnotnull("place_id")),
        vocabulary,
        ["word"],
        spread_by=["place_id"],
    )
    shared_terms = collect_list(when(col("n_holders") > 1, struct("word_no", "weight")))
    weights = transform("shared.weight", lambda weight: weight / col("norm"))
    return (
        terms.withColumn("weight", col("count") * col("rarity"))
        .groupBy("place_id")
        .agg(expr("sqrt(sum(weight * weight)) AS norm"), shared_terms.alias("shared"))
        .where(size("shared") > 0)
        .select(
            "place_id", col("shared.word_no").alias("words"), weights.alias("weights")
        )
    )


def _top_k_by_block(blocks: DataFrame, top_k: int, batch_size: int) -> DataFrame:
    """Find each place's top-k neighbors per block. Each block pair is compared once, re-read instead of shuffled."""
    place_id = col("vectors.places")[0]
    schema = blocks.select(
        *map(place_id.alias, _PAIR), lit(0.0).alias("similarity")
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_pair in zip(batch["vectors"], batch["partner_vectors"]):
                for neighbors in cosines.top_k_neighbors(
                    *map(cosines.Block.of, block_pair), top_k, batch_size
                ):
                    yield pa.record_batch(neighbors, schema=arrow_schema)

    right_blocks = blocks.toDF("partner_block", "partner_vectors").hint(
        "shuffle_replicate_nl"
    )
    block_pairs = blocks.join(right_blocks, col("block") <= col("partner_block"))
    return block_pairs.mapInArrow(compare_blocks, schema)
