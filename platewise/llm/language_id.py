"""Identify a text's language by choosing the PPM model that encodes it in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    least,
    lit,
    octet_length,
    when,
    xxhash64,
)

from platewise.llm.arrays import flat_bytes, split_text_batches
from platewise.llm.documents import wrap_rows, doc_id, readable_text, whole_text
from platewise.llm.ppm import MAX_ORDER, ContextTree, iter_longest_ngrams
from platewise.workspace import materialize, scratch_scope

UNDETERMINED = "und"

_SCORE_NORMALIZATION_BYTES = 8
_SLOTS = 64


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, with contexts of up to `order` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits, one row per language. Each distinct n-gram is scored once."""
        bits = np.zeros((len(self.trees), len(texts)))
        for ngrams, offsets in iter_longest_ngrams(*flat_bytes(texts), self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            rows = np.flatnonzero(np.diff(offsets))
            distinct, inverse = np.unique(encoded.dictionary, return_inverse=True)
            ngram_indices = inverse[encoded.indices]
            for lang_bits, tree in zip(bits, self.trees.values()):
                lang_bits[rows] += np.add.reduceat(
                    tree.code_lengths(distinct).take(ngram_indices), offsets[rows]
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros((2, len(texts)))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.trees:
            bits = self.code_lengths(texts)
            n_bytes = pc.binary_length(texts).to_numpy()
            candidate_bits = np.vstack([bits, 8.0 * n_bytes])
            labels[has_letter] = np.array(list(self.trees), object)[
                bits.argmin(axis=0)
            ][has_letter]
            for score_row, weight in zip(
                scores,
                (
                    _SCORE_NORMALIZATION_BYTES
                    / np.maximum(n_bytes, _SCORE_NORMALIZATION_BYTES),
                    1,
                ),
            ):
                odds = np.exp2(weight * (candidate_bits.min(axis=0) - candidate_bits))
                score_row[has_letter] = (odds[:-1].max(axis=0) / odds.sum(axis=0))[
                    has_letter
                ]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), *scores],
            ["lang_pred", "score", "posterior"],
        )


def train_language_model(
    labelled_docs: DataFrame, order: int = 4, sample_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a model on a sample of rows with `text` and `lang`. Rows missing either value are skipped.

    `sample_bytes` bounds the model size. It is split evenly across languages, but each gets at least one
    text and texts are never truncated. Texts are deduplicated and sampled by hash, so the sample is
    independent of partitioning and duplicates. If no rows are usable, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for lang in batch["lang"].unique():
                for ngrams, _ in iter_longest_ngrams(
                    *flat_bytes(batch["text"].filter(pc.equal(batch["lang"], lang))),
                    order,
                ):
                    distinct, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(distinct)),
                            "gram": distinct,
                            "n": counts,
                        }
                    )

    with scratch_scope(labelled_docs.sparkSession):
        partial_counts = _sample_training_texts(labelled_docs, sample_bytes).mapInArrow(
            count_ngrams, "lang string, gram bigint, n bigint"
        )
        counts = (
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
        )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, returning `doc_id`, `lang_pred` and `score`.

    Over a full text, even a small per-byte margin saturates the posterior. The score is therefore the
    posterior normalized to eight bytes, with a "no language" baseline of eight bits per byte as an extra
    candidate. Ties go to the first language by name. Texts that are null or contain no letters get `und`
    and a score of 0, as do all texts if the model has no languages.

    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    predictions = docs.select(doc_id(), _prediction_column(docs.sparkSession, model))
    return predictions.select("doc_id", "prediction.lang_pred", "prediction.score")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_posterior: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language has a full-text posterior of at least `min_posterior`.

    All columns are preserved. A model with no languages can't score texts, so it only drops those without letters.
    """
    if not model.trees:
        return docs.filter(whole_text().rlike(r"\p{L}"))
    is_identified = (col("prediction.lang_pred") != UNDETERMINED) & (
        col("prediction.posterior") >= min_posterior
    )
    return (
        wrap_rows(docs, _prediction_column(docs.sparkSession, model))
        .filter(is_identified)
        .select("row.*")
    )


def _sample_training_texts(labelled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample each language's distinct texts with the lowest hashes, up to its share of `sample_bytes`."""
    rows = labelled_docs.select(col("lang").cast("string"), readable_text()).filter(
        "lang IS NOT NULL AND text != ''"
    )
    rows = rows.withColumns({"lot": xxhash64("text"), "n_bytes": octet_length("text")})
    hashes = materialize(rows.drop("text").distinct())
    lang_stats = materialize(
        hashes.groupBy("lang").agg(
            F.sum("n_bytes").alias("all_bytes"), F.min("lot").alias("first_lot")
        )
    )
    bytes_per_lang = sample_bytes / max(1, lang_stats.count())
    # Bucket the hash range expected to hold twice a language's budget, so the window only scans a few aggregated rows.
    bucket = floor(
        (col("lot") / 2.0**64 + 0.5) * col("all_bytes") / (2 * bytes_per_lang) * _SLOTS
    )
    buckets = hashes.join(lang_stats, "lang").groupBy(
        "lang", "first_lot", least(bucket, lit(_SLOTS)).alias("slot")
    )
    buckets = buckets.agg(F.sum("n_bytes").alias("n_bytes"), F.max("lot").alias("lot"))
    within_budget = (
        F.sum("n_bytes").over(Window.partitionBy("lang").orderBy("slot"))
        <= bytes_per_lang
    )
    bucket_cutoffs = buckets.withColumn(
        "lot", when(within_budget, col("lot")).otherwise(col("first_lot"))
    )
    lang_cutoffs = materialize(
        bucket_cutoffs.groupBy("lang").agg(F.max("lot").alias("last_lot"))
    )
    return (
        rows.join(lang_cutoffs, "lang")
        .filter("lot <= last_lot")
        .select("lang", "text")
        .distinct()
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def predict(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = cloudpickle.loads(broadcast_model.value)
        for batch in split_text_batches(
            pa.record_batch({"text": texts}) for texts in chunks
        ):
            yield local_model.predict(batch["text"])

    predict_udf = arrow_udf(predict, "lang_pred string, score double, posterior double")
    # Mark the UDF as nondeterministic so the optimizer doesn't duplicate the call in a filter on its result.
    return predict_udf.asNondeterministic()(readable_text()).alias("prediction")
