"""Ingest snapshot deliveries into a deduplicated archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from platewise.collection.sites import BUILT_IN_SITES
from platewise.collection.stop_rules import RUN_KEY
from platewise.functions.text import null_to_empty
from platewise.operators.bloom import flag_keys
from platewise.operators.skew import HotKeys
from platewise.sources.folders import Folder
from platewise.sources.tables import SCHEMAS
from platewise.workspace import materialize, scratch_scope

_SNAPSHOT_KEY = ["run_id", "snapshot_seq"]
_ARCHIVE_SCHEMA = f"{SCHEMAS['snapshots']}, n_copies bigint, status string, area string"


def read_archive(archive: Folder) -> DataFrame:
    """Read all archived snapshots. `area` is 'accepted' when `status` is 'ok', otherwise 'quarantine'."""
    # Partition directories don't distinguish an empty site from null.
    return archive.read(_ARCHIVE_SCHEMA).withColumn("site", null_to_empty("site"))


def archive_snapshots(
    delivery: DataFrame, crawl_runs: DataFrame, site_specs: DataFrame, archive: Folder
) -> None:
    """Append new snapshots to the archive in a single commit, partitioned by area and site.

    Checks against sites, runs and earlier loads use only key columns, so most HTML is written without a shuffle.
    Read a large `delivery` in a session from `without_write_sorts`, or Spark will sort it before writing.
    """
    keys = delivery.select(*_SNAPSHOT_KEY, "site")
    new_keys = (
        keys.groupBy(*keys.columns)
        .agg(count("*").alias("n_copies"))
        .join(read_archive(archive), _SNAPSHOT_KEY, "anti")
    )
    started_runs = crawl_runs.select(*RUN_KEY, lit(True).alias("is_started"))
    registered_sites = site_specs.select(
        "site", lit(True).alias("is_registered")
    ).distinct()
    new_keys = HotKeys.find(keys, ["site"]).join(
        new_keys, registered_sites, spread_by=_SNAPSHOT_KEY, how="left"
    )
    is_known_site = (
        col("site").isin([site.name for site in BUILT_IN_SITES])
        | col("is_registered").isNotNull()
    )
    key_statuses = (
        HotKeys.find(keys, RUN_KEY)
        .join(new_keys, started_runs, spread_by=["snapshot_seq"], how="left")
        .select(
            *_SNAPSHOT_KEY,
            "n_copies",
            when(~is_known_site, "unknown_site")
            .when(col("is_started").isNull(), "unknown_run")
            .alias("status"),
        )
    )
    page_status = when(null_to_empty("html") == "", "no_html").otherwise("ok")
    with scratch_scope(archive.spark):
        new_pages = (
            _select_new_pages(
                delivery, materialize(key_statuses), read_archive(archive)
            )
            .withColumn("status", coalesce("status", page_status))
            .withColumn(
                "area", when(col("status") == "ok", "accepted").otherwise("quarantine")
            )
        )
        archive.write(new_pages, "area", "site", mode="append")


def _select_new_pages(
    delivery: DataFrame, key_statuses: DataFrame, archived: DataFrame
) -> DataFrame:
    """Return the deduplicated pages missing from `archived`, with their validation status.

    New, non-duplicate pages from started runs bypass the join. The rest are shuffled once, evenly by page key.
    Pages of custom sites are also shuffled, as there may be more such sites than a task can keep files open for.
    """
    duplicate_or_invalid = (
        key_statuses.groupBy(*_SNAPSHOT_KEY)
        .agg(F.sum("n_copies").alias("n_copies"), count("status").alias("n_faults"))
        .filter("n_copies > 1 OR n_faults > 0")
        .select(*_SNAPSHOT_KEY)
    )
    redelivered = archived.select(*_SNAPSHOT_KEY).join(
        delivery.select(*_SNAPSHOT_KEY).distinct(), _SNAPSHOT_KEY, "semi"
    )
    flagged = flag_keys(
        delivery.dropna(subset=_SNAPSHOT_KEY),
        duplicate_or_invalid.union(redelivered),
        "needs_verdict",
    )
    can_skip_join = null_to_empty("site").isin(
        [site.name for site in BUILT_IN_SITES]
    ) & ~col("needs_verdict")
    fast_path_pages = flagged.filter(can_skip_join).select(
        *delivery.columns, lit(1).alias("n_copies")
    )
    joined_pages = (
        flagged.filter(~can_skip_join)
        .select(*delivery.columns)
        .join(key_statuses, _SNAPSHOT_KEY)
        .dropDuplicates(_SNAPSHOT_KEY)
    )
    return fast_path_pages.unionByName(joined_pages, allowMissingColumns=True)
