"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last only filter `docs`, preserving its schema and values. Each stage's operator documents how it handles
null ids and texts, ties and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from platewise.llm.decontamination import drop_contaminated
from platewise.llm.documents import read_corpus_table, read_documents
from platewise.llm.exact_dedup import drop_exact_duplicates
from platewise.llm.language_id import drop_unidentified, train_language_model
from platewise.llm.near_duplicates import drop_near_duplicates
from platewise.llm.packing import chunk_documents, pack_chunks
from platewise.workspace import iterate


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the `lang` labels and drop documents that match none of its languages."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (word 5-gram Jaccard threshold of 0.8) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a 1,024-token sequence."""
    return pack_chunks(chunk_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` in `sf_dir`. Each result is kept as Parquet until the next is written."""
    stages = (stage for _, stage in STAGES)

    def run_next_stage(docs: DataFrame) -> DataFrame | None:
        stage = next(stages, None)
        return None if stage is None else stage(spark, docs, sf_dir)

    return iterate(run_next_stage(read_documents(spark, sf_dir)), run_next_stage)
