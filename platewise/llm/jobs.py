"""Jobs that run each operator on the tables in a data directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from platewise.llm.decontamination import find_leaks
from platewise.llm.documents import read_corpus_table, read_documents
from platewise.llm.exact_dedup import find_exact_duplicates
from platewise.llm.language_id import identify_languages, train_language_model
from platewise.llm.merkle import build_manifest
from platewise.llm.mixing import MixConfig, sample_mix
from platewise.llm.near_duplicates import similarity_classes
from platewise.llm.packing import chunk_documents, pack_chunks
from platewise.llm.prefix_trie import prefix_trie
from platewise.llm.secret_rules import BASE_RULES
from platewise.llm.secret_scan import scan_for_secrets
from platewise.llm.substring_dedup import remove_repeated_strings
from platewise.llm.token_counts import count_tokens
from platewise.llm.token_store import read_token_store, write_token_store
from platewise.llm.url_filter import classify_urls, build_rule_table
from platewise.workspace import output_folder

SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)

# Each rule is (action, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Report how much of each document repeats an earlier substring of at least `min_bytes`, with a digest of the rest."""
    n_removed = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_strings(read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    chunks = chunk_documents(
        read_documents(spark, data_dir), SEQUENCE_TOKENS, tokenizer_path
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to the trust and distrust propagated to its host."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which member of its exact-duplicate group is kept."""
    flagged = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return flagged.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the sequence length."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    over_limit = (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that each document contains, verbatim or lightly edited."""
    leaks = find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id", "contaminated", size("leaks").cast("bigint").alias("n_items"), "leaks"
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and summarize each record."""
    store_dir = output_folder(spark, out_dir)
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"), store_dir, tokenizer_path
    )
    return read_token_store(store_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return similarity_classes(read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked `held_out` and excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Pass the `ledger_dir` of an earlier run to scan incrementally."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_for_secrets(
        read_corpus_table(spark, data_dir, "documents"),
        output_folder(spark, ledger_dir),
    ).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return how many times each document is sampled, with source weights cycling through 5, 2 and 1."""
    return sample_mix(
        read_corpus_table(spark, data_dir, "documents"),
        MixConfig(SOURCE_WEIGHTS, budget, max_copies, seed),
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with its members and the amount of text saved by sharing it."""
    return prefix_trie(read_corpus_table(spark, data_dir, "conversations"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf in the corpus Merkle tree and its inclusion proof."""
    return build_manifest(read_corpus_table(spark, data_dir, "documents"))
