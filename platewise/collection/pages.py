"""Parse captured pages in the scan stage, so that only the extracted text is shuffled."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, posexplode, shiftright, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from platewise.collection import layouts, markup
from platewise.collection.page_batches import SMALL_BATCH_CONF, in_slices
from platewise.collection.sites import Site, filter_by_sites
from platewise.operators.bloom import flag_keys
from platewise.operators.skew import salted_join, ensure_parallelism
from platewise.workspace import materialize, with_settings

# Pickle both helper modules by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(layouts)

PAGE_KEY = ["run_id", "site", "snapshot_seq"]

_PAGE_STATS_SCHEMA = (
    "has_marker boolean, n_items bigint, more_visible boolean, button_visible boolean"
)
_ITEMS_SCHEMA = """items array<struct<
    rating_texts: array<string>, date_texts: array<string>, content_text: string,
    visit_tags: array<struct<span_text: string, em_text: string>>>>, item_places array<int>"""


def parse_pages(
    snapshots: DataFrame,
    sites: Sequence[Site],
    keep: Sequence[str] = (),
    with_items: bool = True,
    skip_superseded: bool = False,
    as_differences: Sequence[Site] = (),
) -> DataFrame:
    """Parse batch or streaming snapshots of `sites` into one row each, replacing `html` with the extracted fields.

    The output has the page key, the columns in `keep`, `has_marker`, `n_items`, `more_visible` and
    `button_visible`. `with_items` adds the raw texts of the `items` and `has_later`, which is true if the
    same Arrow batch contains a later page of the run. Null `html` is treated as an empty page.
    Duplicate rows are preserved, since deduplicating first would shuffle all the HTML.
    With `skip_superseded`, pages that have such a later page are dropped before parsing.

    For the sites in `as_differences`, a page omits items that the task has just seen, unchanged, on an earlier
    page of the run. `item_places` holds the positions of the remaining items, and is null for a full page.

    A task parses a few megabytes of pages at a time. `SMALL_BATCH_CONF` applies the same limit to its input batches.
    """
    layout_by_site = {site.name: site.layout for site in sites}
    diff_sites = {site.name for site in as_differences}
    site_snapshots = snapshots.where(col("site").isin(list(layout_by_site))).select(
        *PAGE_KEY, *keep, "html"
    )
    parsed_schema = StructType.fromDDL(
        f"{_PAGE_STATS_SCHEMA}, {_ITEMS_SCHEMA}" if with_items else _PAGE_STATS_SCHEMA
    )
    arrow_type = to_arrow_type(parsed_schema)

    def flag_superseded(batch: pa.RecordBatch) -> pa.Array:
        run_keys = list(zip(batch["run_id"].to_pylist(), batch["site"].to_pylist()))
        seqs = batch["snapshot_seq"]
        last_row_by_run = {
            run_keys[row]: row for row in pc.sort_indices(seqs).to_pylist()
        }
        return pc.less(
            seqs, seqs.take([last_row_by_run[run_key] for run_key in run_keys])
        ).fill_null(False)

    def drop_seen_items(
        batch: pa.RecordBatch, parsed: list[tuple], prev_first_seen: dict[tuple, dict]
    ) -> dict[tuple, dict]:
        """Drop already seen items in place. Return each item's first `snapshot_seq` per run, for the next batch."""
        rows = zip(
            *(batch[name].to_pylist() for name in ("snapshot_seq", "run_id", "site")),
            count(),
        )
        first_seen = defaultdict(dict)
        for seq, run_id, site, row in sorted(
            row for row in rows if row[2] in diff_sites and None not in row
        ):
            *page_stats, items, _ = parsed[row]
            first_seqs, prev_first_seqs = first_seen[run_id, site], prev_first_seen.get(
                (run_id, site), {}
            )
            for item in set(items).difference(first_seqs):
                first_seqs[item] = min(prev_first_seqs.get(item, seq), seq)
            positions = [
                position
                for position, item in enumerate(items)
                if first_seqs[item] == seq
            ]
            parsed[row] = (
                *page_stats,
                [items[position] for position in positions],
                positions,
            )
        return first_seen

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.append_column("has_later", flag_superseded(batch))
            yield from in_slices(
                batch.filter(pc.invert(batch["has_later"]))
                if skip_superseded
                else batch
            )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_seen = {}
        for batch in slice_batches(batches):
            site_names = batch.column("site").to_pylist()
            parsers = {
                name: layouts.PageParser(layout_by_site[name], with_items)
                for name in set(site_names)
            }
            pages = (
                (html.as_py() or b"").decode(errors="replace")
                for html in batch.column("html")
            )
            parsed = [
                (*parsers[name].read(page), None)[: len(arrow_type)]
                for name, page in zip(site_names, pages)
            ]
            first_seen = drop_seen_items(batch, parsed, first_seen)
            result = batch.drop_columns(["html", "has_later"])
            for field, column in zip(
                arrow_type, pa.array(parsed, arrow_type).flatten()
            ):
                result = result.append_column(field, column)
            yield (
                result.append_column("has_later", batch["has_later"])
                if with_items
                else result
            )

    schema = StructType(
        site_snapshots.drop("html").schema.fields + parsed_schema.fields
    )
    schema = schema.add("has_later", "boolean") if with_items else schema
    return site_snapshots.withColumn("html", col("html").cast("binary")).mapInArrow(
        parse_batches, schema
    )


def repartition_pages(snapshots: DataFrame) -> DataFrame:
    """Repartition a snapshot scan to use all cores. Adjacent pages of a run are similar, so they stay colocated."""
    return ensure_parallelism(snapshots, "run_id", shiftright("snapshot_seq", 6))


def explode_items(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per item, with its `item_pos` in document order and the `item` struct."""
    items = pages.select(
        *pages.drop("items").columns, posexplode("items").alias("item_pos", "item")
    )
    if "item_places" in pages.columns:
        items = items.withColumn(
            "item_pos", coalesce(get("item_places", "item_pos"), "item_pos")
        )
    return items.drop("item_places")


def check_pages(snapshots: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Return whether each page has its site's review markup, along with its item count and load-more visibility."""
    return parse_pages(snapshots, sites, with_items=False).distinct()


def check_buttons(
    snapshots: DataFrame, site: Site, max_clicks: int = 1000
) -> DataFrame:
    """Return the `state` of the load-more block on each page of an expand-all site, and its effect on collection.

    A page is `reached` if it is within `max_clicks` and all earlier pages were ready to be clicked. `loses_run`
    flags a reached page that is not exhausted but has no clickable button.
    """
    more_visible = col("more_visible")
    button_visible = col("button_visible")
    seq = col("snapshot_seq")
    state = (
        when(more_visible.isNull(), "no_block")
        .when(~more_visible, "exhausted")
        .when(button_visible.isNull(), "no_button")
        .when(~button_visible, "hidden_button")
        .otherwise("ready")
    )
    with with_settings(snapshots.sparkSession, SMALL_BATCH_CONF):
        pages = materialize(
            check_pages(snapshots, [site]).select("run_id", seq, state.alias("state"))
        )
    stops = (
        pages.where("state != 'ready'")
        .groupBy("run_id")
        .agg(F.min(seq).alias("stop_seq"))
    )
    reached = (seq < max_clicks) & (seq <= coalesce("stop_seq", seq))
    loses_run = reached & ~col("state").isin("ready", "exhausted")
    pages_with_stop = salted_join(
        pages, stops, ["run_id"], spread_by=["snapshot_seq"], how="left"
    )
    return pages_with_stop.select(
        "run_id", seq, "state", reached.alias("reached"), loses_run.alias("loses_run")
    )


def split_duplicate_snapshots(
    snapshots: DataFrame, sites: Sequence[Site]
) -> tuple[DataFrame, DataFrame]:
    """Split the snapshots of `sites` into known unique rows and possible duplicates. Only page keys are shuffled."""
    site_snapshots = filter_by_sites(snapshots, sites)
    duplicate_keys = (
        site_snapshots.groupBy(*PAGE_KEY).count().where("count > 1").select(*PAGE_KEY)
    )
    flagged = flag_keys(site_snapshots, duplicate_keys, "may_repeat")
    return flagged.where("NOT may_repeat").drop("may_repeat"), flagged.where(
        "may_repeat"
    ).drop("may_repeat")


def extract_raw_items(
    snapshots: DataFrame, sites: Sequence[Site], may_repeat: bool = True
) -> DataFrame:
    """Extract every item of every page with its raw text, so that cleaning can be rerun later.

    If `may_repeat` is set, pages are deduplicated by page key, which shuffles their items.
    """
    raw_sites = [
        replace(site, layout=replace(site.layout, reading="raw", content_without=None))
        for site in sites
    ]
    pages = parse_pages(snapshots, raw_sites).select(*PAGE_KEY, "items")
    if may_repeat:
        pages = pages.dropDuplicates(PAGE_KEY)
    return explode_items(pages).select(
        "site",
        "run_id",
        "snapshot_seq",
        "item_pos",
        "item.rating_texts",
        "item.date_texts",
        "item.content_text",
        col("item.visit_tags.span_text").alias("tag_texts"),
    )
