"""Infer the CSS selectors for a site's review items and review text from its pages alone.

Review text is assumed to be at the tag path whose elements contain the most prose.
A class or id is added to a step of that path only if nearly all of that prose is nested under it, which excludes
both lookalike elements and names that only some reviews have. Reviews repeat within a page, so the item is the
step with the highest fan-out of matching elements. All statistics are summed over the site's pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode_outer,
    forall,
    inline,
    isnotnull,
    lag,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from platewise.collection import layouts, outlines
from platewise.collection.page_batches import SMALL_BATCH_CONF, in_slices
from platewise.collection.pages import PAGE_KEY
from platewise.functions.core import last_where
from platewise.functions.text import null_to_empty
from platewise.operators.picks import last_by
from platewise.operators.skew import HotKeys, salted_join
from platewise.workspace import materialize, staging, with_settings

cloudpickle.register_pickle_by_value(outlines)

_PAGE_KEY_SCHEMA = "run_id bigint, site string, snapshot_seq int"
_COUNTS_TYPE = "array<struct<digest: binary, n_elements: bigint, prose: bigint>>"
_CHAINS_TYPE = (
    "array<struct<digest: binary, tags: array<string>, names: array<array<string>>>>"
)
_SELECTABLE_TAG = r"\A[\w-]+\z"
_NEAR_TIE_RATIO = 0.98


def propose_selectors(snapshots: DataFrame, min_share: float = 0.8) -> DataFrame:
    """Propose an `item_selector` and `content_selector` for each `site` with repeated elements containing prose.

    A class or id is used if it covers at least `min_share` of the prose and is close to the top share at its step.
    """
    with staging(snapshots.sparkSession) as persist_result:
        paths = materialize(_aggregate_tag_paths(snapshots))
        prose_by_tags = paths.groupBy("site", "tags").agg(
            F.sum("prose").alias("all_prose")
        )
        candidates = prose_by_tags.where(
            (col("all_prose") > 0)
            & forall("tags", lambda tag: tag.rlike(_SELECTABLE_TAG))
        )
        best_paths = last_by(
            candidates, ["site"], ["all_prose", "tags"]
        ).withColumnRenamed("tags", "chosen")
        hot_sites = HotKeys.find(paths, ["site"])
        prefix_paths = hot_sites.join(paths, best_paths, ["names"]).where(
            "slice(chosen, 1, size(tags)) = tags"
        )
        prefix_paths = materialize(prefix_paths)
        steps = materialize(
            _select_path_steps(prefix_paths.where("tags = chosen"), min_share)
        )
        matches_steps = forall(
            zip_with("names", "steps", _has_names), lambda is_match: is_match
        )
        matching_paths = hot_sites.join(prefix_paths, steps, ["names"]).where(
            matches_steps
        )
        depth = col("item_depth")
        return persist_result(
            _infer_item_depths(matching_paths)
            .join(steps, "site")
            .select(
                "site",
                concat_ws(
                    " > ", _selector(1, depth - 1), _selector(depth, depth)
                ).alias("item_selector"),
                _selector(depth + 1, size("steps")).alias("content_selector"),
            )
        )


def count_matches(snapshots: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return each site's proposal, if any, with `n_pages`, matched `n_items` and non-blank `n_texts`."""

    def create_parser(item_selector: str, content_selector: str) -> layouts.PageParser:
        item_tag = re.match(r"[\w-]*", item_selector.rpartition(" ")[2])[0]
        return layouts.PageParser(
            layouts.Layout(item_selector, content_selector, seam=f"</{item_tag}>")
        )

    def count_partition_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(in_slices, batches)):
            get_parser = cache(create_parser)
            pages = zip(
                batch["item_selector"].to_pylist(),
                batch["content_selector"].to_pylist(),
                batch["html"],
            )
            page_items = (
                get_parser(item, content).read(html.as_py())[-1] if item else []
                for item, content, html in pages
            )
            counts = [
                (len(items), sum(bool(text) for _, _, text, _ in items))
                for items in page_items
            ]
            yield batch.select(PAGE_KEY).append_column(
                "counts", pa.array(counts, pa.list_(pa.int64()))
            )

    pages = salted_join(
        _select_utf8_html(snapshots),
        proposals,
        ["site"],
        ["run_id", "snapshot_seq"],
        "left",
    )
    page_counts = pages.mapInArrow(
        count_partition_matches, f"{_PAGE_KEY_SCHEMA}, counts array<bigint>"
    ).distinct()
    totals = [
        F.sum(col("counts")[index]).alias(name)
        for index, name in enumerate(["n_items", "n_texts"])
    ]
    return proposals.join(
        page_counts.groupBy("site").agg(count("*").alias("n_pages"), *totals),
        "site",
        "right",
    )


def to_site_specs(proposals: DataFrame) -> DataFrame:
    """Convert proposals to site_specs rows that drop empty reviews and have no ratings, dates or dedup keys."""
    null_string = lit(None).cast("string")
    return proposals.select(
        "site",
        "item_selector",
        null_string.alias("rating_selector"),
        null_string.alias("date_selector"),
        "content_selector",
        lit(True).alias("drop_empty"),
        array().cast("array<string>").alias("dedup_keys"),
    )


def _select_utf8_html(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        *PAGE_KEY, make_valid_utf8(null_to_empty("html")).alias("html")
    )


def _aggregate_tag_paths(snapshots: DataFrame) -> DataFrame:
    """Sum element and prose counts by tag path over each site's distinct pages.

    Pages share most paths, so counts are keyed by digest. A full path is emitted only on its first occurrence in a batch.
    """
    counts_type, paths_type = (
        to_arrow_type(DataType.fromDDL(ddl)) for ddl in (_COUNTS_TYPE, _CHAINS_TYPE)
    )

    def extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(in_slices, batches)):
            counts, paths, seen = [], [], set()
            with closing(outlines.Outliner()) as outliner:
                for html in batch["html"]:
                    outline = outliner.outline(html.as_py())
                    counts.append(
                        [
                            (path.digest, n_elements, prose)
                            for path, n_elements, prose in outline
                        ]
                    )
                    paths.append(
                        [
                            (path.digest, path.tags, path.names)
                            for path, _, _ in outline
                            if path not in seen
                        ]
                    )
                    seen.update(path for path, _, _ in outline)
            counts_batch = batch.select(PAGE_KEY).append_column(
                "counts", pa.array(counts, counts_type)
            )
            yield counts_batch.append_column("chains", pa.array(paths, paths_type))

    with with_settings(snapshots.sparkSession, SMALL_BATCH_CONF):
        schema = f"{_PAGE_KEY_SCHEMA}, counts {_COUNTS_TYPE}, chains {_CHAINS_TYPE}"
        pages = materialize(
            _select_utf8_html(snapshots).mapInArrow(extract_outlines, schema)
        )
    sums = [F.sum(name).alias(name) for name in ("n_elements", "prose")]
    path_counts = (
        pages.drop("chains").dropDuplicates(PAGE_KEY).select("site", inline("counts"))
    )
    path_lookup = pages.select(inline("chains")).distinct()
    return (
        path_counts.groupBy("site", "digest")
        .agg(*sums)
        .join(path_lookup, "digest")
        .drop("digest")
    )


def _select_path_steps(content_paths: DataFrame, min_share: float) -> DataFrame:
    """Return the `steps` of each site's selected path: 1-based `depth`, `tag` and dominant class and id `names`."""
    levels = content_paths.select(
        "site", "tags", "prose", "all_prose", posexplode("names").alias("level", "own")
    )
    step_columns = [
        "site",
        (col("level") + 1).alias("depth"),
        col("tags")[col("level")].alias("tag"),
    ]
    shares = (
        levels.withColumn("name", explode_outer("own"))
        .groupBy(*step_columns, "name")
        .agg(
            (F.sum(when(isnotnull("name"), col("prose"))) / F.max("all_prose")).alias(
                "share"
            )
        )
    )
    candidates = collect_list(when(col("share") >= min_share, struct("name", "share")))
    dominant = F.filter(
        candidates,
        lambda candidate: candidate["share"] >= _NEAR_TIE_RATIO * F.max("share"),
    )
    steps = shares.groupBy("site", "depth", "tag").agg(
        sort_array(dominant["name"]).alias("names")
    )
    return steps.groupBy("site").agg(
        sort_array(collect_list(struct("depth", "tag", "names"))).alias("steps")
    )


def _has_names(names: Column, step: Column) -> Column:
    return names.isNull() | (size(array_except(step["names"], names)) == 0)


def _infer_item_depths(matching_paths: DataFrame) -> DataFrame:
    """Find each site's depth of highest fan-out above the content element. Sites with no fan-out are omitted."""
    ancestors = matching_paths.where("tags != chosen").groupBy(
        "site", size("tags").alias("item_depth")
    )
    counts = ancestors.agg(F.sum("n_elements").alias("n_elements"))
    n_parents = lag("n_elements").over(Window.partitionBy("site").orderBy("item_depth"))
    fan_out = counts.withColumn("growth", col("n_elements") / n_parents).where(
        "growth > 1"
    )
    return last_by(fan_out, ["site"], ["growth", "item_depth"])


def _selector(min_depth: Column | int, max_depth: Column) -> Column:
    """Build a CSS selector from the steps in a depth range, starting at the deepest step with a class or id, if any."""
    steps = F.filter("steps", lambda step: step["depth"].between(min_depth, max_depth))
    start_depth = zeroifnull(
        last_where(steps, lambda step: size(step["names"]) > 0)["depth"]
    )
    selector_steps = F.filter(steps, lambda step: step["depth"] >= start_depth)
    return array_join(
        transform(
            selector_steps, lambda step: concat_ws("", step["tag"], step["names"])
        ),
        " > ",
    )
