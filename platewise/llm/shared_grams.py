"""Compute n-gram document frequencies to find the n-grams shared by multiple texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from platewise.llm.arrays import split_text_batches
from platewise.llm.minhash import build_ngram_sets
from platewise.operators.skew import salted_join
from platewise.workspace import materialize


def find_shared_ngrams(texts: DataFrame, n_words: int) -> DataFrame:
    """Return one row per (`node`, `gram`) pair whose n-gram also occurs in another input text.

    `size` is the node's total number of distinct n-grams, `n_texts` is the number of texts containing
    the n-gram, and `first_node` is the smallest node among those texts.
    """

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            sets = build_ngram_sets(block["text"], n_words)
            sizes = np.array([len(ngram_set) for ngram_set in sets])
            rows = np.repeat(np.arange(len(block)), sizes)
            yield pa.record_batch(
                {
                    "node": block["node"].take(rows),
                    "size": sizes[rows],
                    "gram": np.concatenate(sets),
                }
            )

    ngrams = materialize(
        texts.select("node", "text").mapInArrow(
            explode_ngrams, "node bigint, size bigint, gram bigint"
        )
    )
    counts = ngrams.groupBy("gram").agg(
        count("*").alias("n_texts"), F.min("node").alias("first_node")
    )
    return salted_join(
        ngrams, materialize(counts.filter("n_texts > 1")), ["gram"], spread_by=["node"]
    )
