"""Jobs that analyze crawl runs and their load-round logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.collection import monitoring
from platewise.collection.sites import DININGCODE, KAKAOMAP, NAVERMAP, get_stop_rules
from platewise.collection.stop_rules import (
    ButtonExhaustedRule,
    TargetReviewsRule,
    MinItemsRule,
    compare_patience_values,
    compute_run_cutoffs,
)
from platewise.sources.tables import read_table, read_tables


def cutoff_on_growth(
    spark: SparkSession, data_dir: str, target: int = 500, patience: int = 8
) -> DataFrame:
    """Compute each infinite-scroll run's cutoff: the target is reached or no new reviews load."""
    cutoffs = compute_run_cutoffs(
        read_table(spark, data_dir, "load_rounds"),
        {KAKAOMAP.name: TargetReviewsRule(target, patience)},
    )
    return cutoffs.select("run_id", "stop_seq", "reason", "n_collected", "n_rounds")


def cutoff_on_loaded(
    spark: SparkSession, data_dir: str, min_count: int = 570, patience: int = 3
) -> DataFrame:
    """Compute each click-for-more run's cutoff: enough items are loaded or the load-more link stays hidden."""
    cutoffs = compute_run_cutoffs(
        read_table(spark, data_dir, "load_rounds"),
        {NAVERMAP.name: MinItemsRule(min_count, patience)},
    )
    return cutoffs.select("run_id", "stop_seq", "reason", "n_items", "n_rounds")


def cutoff_on_exhausted(
    spark: SparkSession, data_dir: str, max_clicks: int = 1000
) -> DataFrame:
    """Compute each expand-all run's cutoff: the button is hidden or missing, or the click limit is reached."""
    cutoffs = compute_run_cutoffs(
        read_table(spark, data_dir, "load_rounds"),
        {DININGCODE.name: ButtonExhaustedRule(max_clicks)},
    )
    return cutoffs.select("run_id", "stop_seq", "reason", "n_items", "n_rounds")


def stop_rule_tuning(
    spark: SparkSession, data_dir: str, max_patience: int = 8
) -> DataFrame:
    """Compare the number of load rounds and the review yield across patience values."""
    rules = get_stop_rules([KAKAOMAP, NAVERMAP])
    return compare_patience_values(
        read_table(spark, data_dir, "load_rounds"), rules, max_patience
    )


def approx_round_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load-time quantiles per site and week, to tune waits and detect throttling."""
    return monitoring.wait_quantiles(read_table(spark, data_dir, "load_rounds"))


def run_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved reviews per started run, including runs with no reviews."""
    return monitoring.count_reviews_by_run(
        *read_tables(spark, data_dir, "crawl_runs", "saved_reviews")
    )


def trace_crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that contain each run, to find runs with no output and orphaned rows."""
    table_names = (
        "export_files",
        "load_rounds",
        "review_items",
        "saved_reviews",
        "snapshots",
    )
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return monitoring.reconcile_runs(read_table(spark, data_dir, "crawl_runs"), tables)


def recrawl_due_listings(
    spark: SparkSession, data_dir: str, max_age_days: int = 30
) -> DataFrame:
    """Build a per-site queue of listings due for a recrawl, ordered by descending review count."""
    return monitoring.build_recrawl_queue(
        *read_tables(spark, data_dir, "crawl_runs", "saved_reviews"), max_age_days
    )
