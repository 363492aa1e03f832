"""Mix sources to target weights by Pareto order sampling. No Python runs on the executors.

Each source's target is split into full copies of all its documents and a remainder. For the remainder, each
document has an inclusion probability proportional to its priority, and is always selected if that reaches 1.
The others are ranked by the ratio of their random odds to their inclusion odds, and a fixed number with the
lowest ratios are selected (Rosén, "On Sampling with Probability Proportional to Size", 1997).

Document lengths vary by orders of magnitude, so a single sample per source would miss its target by many words.
Sampling is therefore stratified by length class, with each stratum's sample size fixed in advance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    nanvl,
    regexp_count,
    rint,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from platewise.llm.documents import (
    DOCUMENT_KEY,
    wrap_rows,
    doc_id,
    document_key,
    dedup_wrapped_rows,
    whole_text,
)
from platewise.llm.ranks import with_rank
from platewise.operators.skew import salted_join
from platewise.workspace import materialize, staging

_WORD = r"[^\x20\x09-\x0D]+"
_CLASSES_PER_DOUBLING = 4
_PRIORITIES_PER_DOUBLING = 64
_PRIORITY_RANGE = 1e-12, 1e12
_RANDOM_BITS = 52
_CELL_KEY = ["origin", "length_class", "priority"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much to sample from each source.

    Attributes:
        weights: a mapping from source name to weight, where unlisted sources get zero; or a sequence
            assigned round-robin to the sources in code point order, nulls last.
        budget: the word count of the mix, as a multiple of the corpus word count.
        max_copies: the maximum copies per document. Any resulting shortfall is redistributed to other sources by weight.
        seed: the random seed. The same seed gives the same mix, regardless of row order or partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    budget: float = 1.0
    max_copies: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "A mix needs weights, no negative weight or budget, and at least one copy."
            )


def sample_mix(
    docs: DataFrame, config: MixConfig, priority: Column | None = None
) -> DataFrame:
    """Return the sampled `copies` and their word count, `taken`, for each row of `docs` (doc_id, source, text).

    Also returns `doc_id`, `source`, `size` in words, the source's `source_size` and `target`, and the `inclusion`
    probability of one copy beyond the full copies. This scales with `priority` (e.g. a quality score), which
    defaults to the size. Priorities are quantized to about 1%; null, NaN, zero and negative values rank lowest.

    Words are split on ASCII whitespace, and texts are never truncated. Null or blank texts have size 0 and
    are never sampled. A null source is treated as a regular source. Every input row appears in the output, even
    with a null or duplicate id; identical rows have equal odds, and the sample size determines how many are
    selected. Other columns are ignored, and empty input returns no rows.
    """
    with staging(docs.sparkSession) as persist_result:
        sampled = _sample_copies(docs, config, priority).withColumn(
            "taken", col("copies") * col("size")
        )
        return persist_result(
            sampled.select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "origin.source",
                "copies",
                "inclusion",
            )
        )


def build_mixed_corpus(
    docs: DataFrame, config: MixConfig, priority: Column | None = None
) -> DataFrame:
    """Repeat each row of `docs` as many times as `sample_mix` selects it, preserving all columns.

    Rows with the same id, source and text are deduplicated to one representative, and their copies are summed.
    """
    key_columns = ["origin", *DOCUMENT_KEY]
    with staging(docs.sparkSession) as persist_result:
        sampled = _sample_copies(docs, config, priority).filter("copies > 0")
        copy_counts = persist_result(
            sampled.groupBy(*key_columns).agg(F.sum("copies").alias("copies"))
        )
    rows = dedup_wrapped_rows(
        wrap_rows(docs, _null_safe_source_key(), *document_key()), key_columns
    ).join(copy_counts, key_columns)
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def with_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count to a DataFrame of `source` and `source_size`.

    Uses water-filling: every source gets the same number of words per unit of weight, up to its capacity. That
    number starts at zero and rises as exhausted sources' shortfall is redistributed, until no more are exhausted.
    """
    sources = materialize(_with_weights(source_sizes, config.weights))
    capacity = config.max_copies * col("source_size")
    weight = col("weight")
    words_per_weight, prev_n_exhausted = 0.0, None
    while True:
        is_exhausted = capacity < words_per_weight * weight
        n_exhausted, remaining_budget, remaining_weight = sources.agg(
            count_if(is_exhausted),
            config.budget * F.sum("source_size")
            - F.sum(when(is_exhausted, capacity).otherwise(0)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        if n_exhausted == prev_n_exhausted or not remaining_weight:
            return sources.select(
                *source_sizes.columns,
                least(capacity.cast("double"), words_per_weight * weight).alias(
                    "target"
                ),
            )
        words_per_weight = max(words_per_weight, remaining_budget / remaining_weight)
        prev_n_exhausted = n_exhausted


def _with_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return source_sizes.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight_index = (col("rank") % len(weights)).cast("int")
    weight_array = lit([float(weight) for weight in weights])
    return with_rank(source_sizes, [], [asc_nulls_last("source")]).withColumn(
        "weight", weight_array[weight_index]
    )


def _sample_copies(
    docs: DataFrame, config: MixConfig, priority: Column | None
) -> DataFrame:
    sized_docs = materialize(_with_size_and_cell(docs, priority))
    cells = materialize(
        sized_docs.groupBy(*_CELL_KEY).agg(
            count("*").alias("n_docs"), F.sum("size").alias("words")
        )
    )
    source_sizes = cells.groupBy("origin.source").agg(
        F.sum("words").alias("source_size")
    )
    targets = with_source_targets(source_sizes, config).select(
        _null_safe_source_key(), "source_size", "target"
    )
    cells = _with_inclusion_probability(cells.join(targets, "origin"))
    sampling_plan = materialize(
        cells.join(
            _compute_sample_sizes(cells), ["origin", "length_class"], "left"
        ).drop("n_docs", "words")
    )

    random_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), *DOCUMENT_KEY), 64 - _RANDOM_BITS
    )
    odds_ratio = _odds((random_bits + 0.5) / 2**_RANDOM_BITS) / _odds(col("inclusion"))
    rows = salted_join(sized_docs, sampling_plan, _CELL_KEY, DOCUMENT_KEY).withColumn(
        "ratio", when(_has_fractional_inclusion(), odds_ratio)
    )
    rows = with_rank(
        rows, ["origin", "length_class"], [asc_nulls_last("ratio"), *DOCUMENT_KEY]
    )
    is_sampled = (col("inclusion") == 1) | (col("rank") < zeroifnull("n_drawn"))
    return rows.withColumn("copies", col("whole_copies") + is_sampled.cast("bigint"))


def _with_size_and_cell(docs: DataFrame, priority: Column | None) -> DataFrame:
    """Compute each document's `size` and cell key. The number of cells per source is bounded regardless of its size."""
    size = regexp_count(whole_text(), lit(_WORD)).cast("bigint").alias("size")
    priority_columns = (
        []
        if priority is None
        else [nanvl(priority.cast("double"), lit(0.0)).alias("given")]
    )
    min_priority, max_priority = map(lit, _PRIORITY_RANGE)
    log_priority = log2(
        least(
            greatest(col("given" if priority_columns else "size"), min_priority),
            max_priority,
        )
    )
    quantized_priority = F.pow(
        2.0, rint(log_priority * _PRIORITIES_PER_DOUBLING) / _PRIORITIES_PER_DOUBLING
    )
    length_class = floor(log2(col("size") + 1) * _CLASSES_PER_DOUBLING)
    rows = docs.select(
        doc_id(), *document_key(), _null_safe_source_key(), size, *priority_columns
    )
    return rows.withColumns(
        {"length_class": length_class, "priority": quantized_priority}
    ).drop("given")


def _with_inclusion_probability(cells: DataFrame) -> DataFrame:
    """Add `whole_copies` for each cell's documents, and the `inclusion` probability of one extra copy.

    The probability is min(1, scale * priority), scaled so that the expected word count equals the remainder.
    Fixing any number of top priorities at probability 1 gives a lower bound on the scale; the largest bound is exact.
    """
    words = col("words")
    priority = col("priority")
    whole_copies = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - whole_copies * col("source_size")
    source_window = Window.partitionBy("origin")
    cumulative_window = source_window.orderBy("priority", "length_class")
    guaranteed_words = col("source_size") - F.sum(words).over(cumulative_window)
    scale_lower_bound = try_divide(
        remainder - guaranteed_words, F.sum(words * priority).over(cumulative_window)
    )
    inclusion = least(F.max("bound").over(source_window) * priority, lit(1.0))
    return cells.withColumn("bound", scale_lower_bound).withColumns(
        {
            "whole_copies": when(words > 0, whole_copies).otherwise(0),
            "inclusion": when(words > 0, inclusion).otherwise(0.0),
        }
    )


def _compute_sample_sizes(cells: DataFrame) -> DataFrame:
    """Compute the sample size `n_drawn` per source and length class by rounding the expected document count.

    The rounding error, in words, carries over to the next shorter class, which can correct it more precisely.
    """
    inclusion = col("inclusion")
    strata = (
        cells.filter(_has_fractional_inclusion())
        .groupBy("origin", "length_class")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum(inclusion * col("words")).alias("expected_words"),
            (F.sum(inclusion * col("words")) / F.sum(inclusion * col("n_docs"))).alias(
                "mean_size"
            ),
        )
    )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = stratum["expected_words"] + zeroifnull(
            try_element_at(acc, lit(-1))["owed"]
        )
        sample_size = greatest(
            least(rint(target_words / stratum["mean_size"]), stratum["n_docs"]), lit(0)
        )
        carryover = (target_words - sample_size * stratum["mean_size"]).alias("owed")
        allocation = struct(
            stratum["length_class"].alias("length_class"),
            sample_size.cast("bigint").alias("n_drawn"),
            carryover,
        )
        return array_append(acc, allocation)

    longest_first = sort_array(
        collect_list(struct(*strata.drop("origin").columns)), asc=False
    )
    initial_acc = array().cast(
        "array<struct<length_class: bigint, n_drawn: bigint, owed: double>>"
    )
    allocations = strata.groupBy("origin").agg(
        aggregate(longest_first, initial_acc, allocate_stratum).alias("classes")
    )
    return allocations.select("origin", inline("classes")).drop("owed")


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to use it as a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _has_fractional_inclusion() -> Column:
    return (col("inclusion") > 0) & (col("inclusion") < 1)


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
