"""Topic modeling for reviews.

Reviews are too short, and contain too many common words, for latent Dirichlet allocation to separate
their topics. Here a topic is a set of words that co-occur more often than expected by
chance (Yan et al., "Learning Topics in Short Texts by Non-negative Matrix Factorization on Term
Correlation Matrix", SDM 2013). The co-occurrence matrix is never materialized. Multiplying by it is a sum
over each review's words followed by a sum over each word's reviews, and the factors stay in a DataFrame
with one row per word. Reviews are packed into blocks, so each iteration shuffles a word's factors
once per block instead of once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    avg,
    col,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from platewise.functions.core import with_pushdown_barrier
from platewise.functions.review_fields import remove_marker
from platewise.functions.text import words
from platewise.operators.skew import salted_join
from platewise.sources.local import empty_frame
from platewise.workspace import iterate, materialize

# A word belongs to a topic if its loading is at least this fraction of the topic's maximum loading.
_MIN_LOADING = 0.1
# Twice as many factors as topics are randomly initialized and fitted. Those at least this cosine-similar are merged.
_TOPIC_SIMILARITY_THRESHOLD = 0.4
_N_TOP_WORDS = 10
_EPSILON = 1e-150
_BLOCK_USES = 1 << 21


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Materialize `place_id`, `stars`, distinct `words` and a unique `review_no` for current reviews with tokens."""
    tokens = array_distinct(words(remove_marker(col("content"))))
    tokenized = reviews.select(
        "place_id", "stars", with_pushdown_barrier(tokens).alias("words")
    ).filter(size("words") > 0)
    return materialize(tokenized.withColumn("review_no", monotonically_increasing_id()))


@dataclass(frozen=True)
class TopicModel:
    """A DataFrame of `word`, `topic` and `loading` for topics 1 to n, and each topic's top words.

    Topic 0 is the fallback for reviews with no words from any other topic. Its top words are the most frequent overall.
    """

    loadings: DataFrame
    top_words: list[list[str]]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_topics: int,
        tolerance: float = 0.003,
        max_passes: int = 1000,
        seed: int = 0,
    ) -> TopicModel:
        """Fit on all words from `tokenize_reviews` until successive factors are within `tolerance` cosine distance."""
        most_frequent = (
            _explode_words(documents)
            .groupBy("word")
            .count()
            .orderBy(desc("count"), "word")
            .take(_N_TOP_WORDS)
        )
        factors = _factorize(
            documents.filter(size("words") > 1),
            2 * n_topics,
            tolerance,
            max_passes,
            seed,
        )
        if factors is None:
            loadings = empty_frame(
                documents.sparkSession, "word string, topic int, loading double"
            )
        else:
            loadings = materialize(_strongest_topics(factors, 2 * n_topics, n_topics))
        rank = row_number().over(
            Window.partitionBy("topic").orderBy(desc("loading"), "word")
        )
        top_ranked = loadings.select("topic", rank.alias("place"), "word").filter(
            col("place") <= _N_TOP_WORDS
        )
        top_words = {0: [row.word for row in most_frequent]}
        for topic, _, word in sorted(top_ranked.collect()):
            top_words.setdefault(topic, []).append(word)
        return cls(loadings, list(top_words.values()))

    def mixes(self, documents: DataFrame) -> DataFrame:
        """Replace each review's `words` with its topic distribution, `mix`."""
        group_columns = documents.drop("words").columns
        word_loadings = salted_join(
            _explode_words(documents),
            self.loadings,
            ["word"],
            spread_by=["review_no"],
            how="left",
        )
        total = F.sum("loading")
        shares = [
            F.sum(when(col("topic") == n, col("loading"))) / total
            for n in range(1, len(self.top_words))
        ]
        distribution = array(total.isNull().cast("double"), *map(zeroifnull, shares))
        return word_loadings.groupBy(*group_columns).agg(distribution.alias("mix"))

    def place_mixes(self, documents: DataFrame) -> DataFrame:
        """Aggregate by place and topic: mean `share`, count of reviews where it is dominant, and weighted mean stars."""
        weight, stars = col("weight"), col("stars")
        is_dominant = col("topic") + 1 == array_position("mix", array_max("mix"))
        return (
            self.mixes(documents)
            .select("*", posexplode_outer("mix").alias("topic", "weight"))
            .groupBy("place_id", "topic")
            .agg(
                avg(weight).alias("share"),
                count_if(is_dominant).alias("n_reviews"),
                try_divide(
                    F.sum(weight * stars), F.sum(when(stars.isNotNull(), weight))
                ).alias("avg_stars"),
            )
            .filter(col("share") > 0)
            .withColumn(
                "top_words",
                lit(self.top_words).cast("array<array<string>>")[col("topic")],
            )
        )


class _FactorStats(NamedTuple):
    """Vocabulary-wide aggregates needed for one iteration. Their size depends only on the number of factors."""

    norms: np.ndarray
    cosines: np.ndarray
    by_chance: np.ndarray
    turn: float

    @classmethod
    def of(cls, factors: DataFrame, n_factors: int) -> _FactorStats:
        value = col("value")
        operands = [
            col("before")[col("factor")],
            col("n_uses") / col("scale"),
            *_array_elements("factors", n_factors),
        ]
        by_factor = factors.select(
            "*", posexplode("factors").alias("factor", "value")
        ).groupBy("factor")
        dot_products = np.array(
            sorted(
                by_factor.agg(
                    *[F.sum(value * operand) for operand in operands]
                ).collect()
            )
        )
        norms = np.maximum(np.sqrt(dot_products[:, 3:].diagonal()), _EPSILON)
        cosine_distance = (norms - dot_products[:, 1])[
            norms > _EPSILON
        ].sum() / norms.sum()
        return cls(
            norms,
            dot_products[:, 3:] / np.outer(norms, norms),
            dot_products[:, 2],
            cosine_distance,
        )


def _explode_words(documents: DataFrame) -> DataFrame:
    return documents.select(
        *documents.drop("words").columns, explode("words").alias("word")
    )


def _array_elements(column: str, length: int) -> list[Column]:
    return [col(column)[index] for index in range(length)]


def _factorize(
    documents: DataFrame, n_factors: int, tolerance: float, max_passes: int, seed: int
) -> DataFrame | None:
    """Fit non-negative `factors` per word whose dot products approximate co-occurrence in excess of chance.

    A review's weight is linear in its length, not quadratic. Returns None if no words co-occur.
    """
    tokens = _explode_words(
        documents.select(
            "review_no", "words", (1 / (size("words") - 1)).alias("weight")
        )
    )
    vocabulary = materialize(
        tokens.groupBy("word").agg(
            F.count("*").alias("n_uses"), F.sum("weight").alias("own")
        )
    )
    n_tokens, mean_doc_freq = vocabulary.agg(F.sum("n_uses"), avg("n_uses")).first()
    if n_tokens is None:
        return None
    blocks = _build_review_blocks(documents)
    iterations = count()

    def run_iteration(factors: DataFrame) -> DataFrame | None:
        stats = _FactorStats.of(factors, n_factors)
        if stats.turn < tolerance:
            return None
        if (iteration := next(iterations)) == max_passes:
            raise RuntimeError(
                f"After {max_passes} passes the topics still turn by {stats.turn:.2g}, not {tolerance}"
            )
        cooccurrence_sums = _sum_cooccurring_factors(blocks, factors, n_factors)
        return _update_factors(
            factors.drop("before").join(cooccurrence_sums, "word"),
            stats,
            n_tokens,
            iteration,
        )

    # Let a few words dominate each initial factor, so that the factors start out distinct.
    initial_factors = [
        F.pow(xxhash64("word", lit(seed), lit(index)) / 2.0**63, 8)
        for index in range(n_factors)
    ]
    # Smooth the scale with the mean frequency, so chance co-occurrences of rare words don't look like topics.
    columns = {
        "scale": sqrt(col("n_uses") + mean_doc_freq),
        "factors": array(*initial_factors),
    }
    return iterate(
        vocabulary.withColumns(columns | {"before": array_repeat(lit(0.0), n_factors)}),
        run_iteration,
    )


def _build_review_blocks(documents: DataFrame) -> DataFrame:
    """Materialize one row per `block` of reviews: its `vocabulary`, review `sizes` and vocabulary indices (`slots`)."""

    def encode_block(chunks: list[pa.Array]) -> pa.RecordBatch:
        tokens = (
            pa.chunked_array([chunk.flatten() for chunk in chunks])
            .dictionary_encode("encode")
            .combine_chunks()
        )
        sizes = np.concatenate([chunk.value_lengths() for chunk in chunks]).astype(
            np.int32
        )
        token_ids = tokens.indices.to_numpy().astype(
            np.min_scalar_type(len(tokens.dictionary))
        )
        vocabulary = pa.ListArray.from_arrays(
            [0, len(tokens.dictionary)], tokens.dictionary
        )
        return pa.record_batch(
            {
                "vocabulary": vocabulary,
                "sizes": [sizes.tobytes()],
                "slots": [token_ids.tobytes()],
            }
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, n_tokens = [], 0
        for batch in batches:
            chunks.append(batch["words"])
            n_tokens += len(batch["words"].flatten())
            if n_tokens >= _BLOCK_USES:
                yield encode_block(chunks)
                chunks, n_tokens = [], 0
        if n_tokens:
            yield encode_block(chunks)

    blocks = documents.select("words").mapInArrow(
        pack_blocks, "vocabulary array<string>, sizes binary, slots binary"
    )
    return materialize(
        blocks.withColumns(
            {"block": monotonically_increasing_id(), "n_words": size("vocabulary")}
        )
    )


def _sum_cooccurring_factors(
    blocks: DataFrame, factors: DataFrame, n_factors: int
) -> DataFrame:
    """For each word, compute the weighted sum of the scaled factors of all words in its reviews, including itself."""

    def multiply_block(block: pa.Table, word_factors: pa.Table) -> pa.Table:
        n_words = block["n_words"][0].as_py()
        word_ids = word_factors["slot"].to_numpy()
        sizes = np.frombuffer(block["sizes"][0].as_py(), np.int32)
        token_ids = np.frombuffer(
            block["slots"][0].as_py(), np.min_scalar_type(n_words)
        ).astype(np.intp)
        review_offsets = np.cumsum(sizes) - sizes
        sums = np.zeros((n_factors, n_words))
        sums[:, word_ids] = (
            word_factors["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_factors)
            .T
        )
        for factor in sums:
            review_sums = np.add.reduceat(factor[token_ids], review_offsets) / (
                sizes - 1
            )
            factor[:] = np.bincount(token_ids, np.repeat(review_sums, sizes), n_words)
        values = sums.T[word_ids].ravel()
        offsets = np.arange(0, values.size + 1, n_factors)
        return pa.table(
            {
                "word": word_factors["word"],
                "sums": pa.ListArray.from_arrays(offsets, values),
            }
        )

    scaled = factors.select(
        "word",
        array(*[x / col("scale") for x in _array_elements("factors", n_factors)]).alias(
            "sums"
        ),
    )
    block_words = blocks.select(
        col("block").alias("wanted_by"), posexplode("vocabulary").alias("slot", "word")
    )
    cogrouped = (
        blocks.drop("vocabulary")
        .groupBy("block")
        .cogroup(block_words.join(scaled, "word").groupBy("wanted_by"))
    )
    partial_sums = cogrouped.applyInArrow(
        multiply_block, "word string, sums array<double>"
    )
    return partial_sums.groupBy("word").agg(
        array(*map(F.sum, _array_elements("sums", n_factors))).alias("company")
    )


def _update_factors(
    df: DataFrame, stats: _FactorStats, n_tokens: int, iteration: int
) -> DataFrame:
    """Run one coordinate descent step per word, fitting each factor to the residual left by the others.

    The random initialization only provides directions, so the first step starts from zero. All words are updated
    simultaneously, so the step size must be small and decay over time, or factors on one topic would oscillate forever.
    """
    norms, cosines, chance_sums, _ = stats
    step_size = 5 / max(iteration, 10)

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freq, self_weight, scale = (
                batch[name].to_numpy()[:, None] for name in ("n_uses", "own", "scale")
            )
            factors, cooccurrence_sums = (
                batch[name].flatten().to_numpy().reshape(-1, len(norms))
                for name in ("factors", "company")
            )
            scaled = factors / scale
            excess = (
                (
                    cooccurrence_sums
                    - self_weight * scaled
                    - doc_freq * (chance_sums - doc_freq * scaled) / n_tokens
                )
                / scale
                / norms
            )
            current = factors if iteration else np.zeros_like(factors)
            fitted = current.copy()
            for index, similarities in enumerate(cosines):
                fitted[:, index] = np.maximum(
                    0, fitted[:, index] + excess[:, index] - fitted @ similarities
                )
            result = batch.drop_columns(["factors", "company"])
            for name, values in (
                ("factors", current + step_size * (fitted - current)),
                ("before", factors / norms),
            ):
                offsets = np.arange(0, values.size + 1, len(norms))
                result = result.append_column(
                    name, pa.ListArray.from_arrays(offsets, values.ravel())
                )
            yield result

    return df.mapInArrow(
        update_batches, df.withColumnRenamed("company", "before").schema
    )


def _strongest_topics(factors: DataFrame, n_factors: int, n_topics: int) -> DataFrame:
    stats, groups = _FactorStats.of(factors, n_factors), []
    for index in np.argsort(-stats.norms)[
        : np.count_nonzero(stats.norms > _EPSILON)
    ].tolist():
        if matching_group := next(
            (
                group
                for group in groups
                if stats.cosines[group[0], index] >= _TOPIC_SIMILARITY_THRESHOLD
            ),
            None,
        ):
            matching_group.append(index)
        else:
            groups.append([index])
    groups = sorted(groups, key=lambda group: -stats.norms[group].sum())[:n_topics]
    merged = array(
        lit(0.0), *[sum(col("factors")[index] for index in group) for group in groups]
    )
    loadings = factors.select(
        "word", posexplode(merged).alias("topic", "loading")
    ).filter("loading > 0")
    max_loadings = [
        loading
        for _, loading in sorted(loadings.groupBy("topic").max("loading").collect())
    ]
    return loadings.filter(
        col("loading") >= _MIN_LOADING * lit([0.0, *max_loadings])[col("topic")]
    )
