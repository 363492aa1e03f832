"""Tests for the page archive, review consolidation and site spec inference. All pages are synthetic."""

from datetime import datetime
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from platewise.collection.diff_archive import DiffArchive
from platewise.collection.page_diffs import difference
from platewise.plans import pages
from platewise.reviews.consolidation import consolidate
from platewise.sources.tables import SCHEMAS
from tests import markup_samples as samples
from tests.models.pages import assert_archived, assert_valid_delta
from tests.support import (
    InputTables,
    assert_same_rows,
    make_df,
    collect_rows,
    collect_tuples,
)

MARKUP = st.lists(
    st.sampled_from(
        ["a", "🍞", "ab" * 40, "<li>" * 17, *(f"<p>{n}</p>" * 9 for n in range(4))]
    )
)


@given(MARKUP.map("".join), MARKUP.map("".join))
def test_delta_reconstructs_page(base, page):
    assert_valid_delta(page, difference(base, page), base)


def test_long_run_is_archived_in_delta_chains_and_restored_exactly(spark, out):
    items = [samples.kakaomap_item(f"🍞 {n}") for n in range(60)]
    html_pages = [
        None if n < 9 or 20 < n < 41 else samples.kakaomap_page(items[:n]) * (n % 7 > 0)
        for n in range(60)
    ]
    rows = samples.run_snapshots(
        "kakaomap", 1, html_pages, first_seq=-3
    ) + samples.run_snapshots("any", 2, ["a", "a"])
    snapshots = make_df(spark, rows + rows[::5], "snapshots").repartition(3)
    archive = DiffArchive(out)
    archive.write(snapshots, chain_pages=8)
    archive.verify(snapshots)
    assert_archived(collect_rows(archive.pages()), rows)
    assert_same_rows(
        collect_rows(archive.restore(run_id=1)),
        collect_rows(snapshots.filter("run_id = 1").distinct()),
    )
    assert (
        archive.pages()
        .groupBy("run_id", "chain")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2 * 8
    )
    with pytest.raises(ValueError, match="page 1 of run 2"):
        archive.verify(snapshots.filter("run_id = 1 OR snapshot_seq = 0"))
    (out / "key_pages").write(make_df(spark, [], "run_id bigint"))
    with pytest.raises(PySparkException, match="of run 1 is damaged"):
        archive.verify(snapshots)


def test_consolidation_is_idempotent_and_quarantines_rejects(spark, out):
    item = samples.diningcode_item("warm", "2025년 7월 3일")
    place = {"site": "diningcode", "place_id": 7}
    runs = {
        1: samples.diningcode_page([item]),
        2: samples.diningcode_page([item], more=None),
    }
    snapshots = [
        {**samples.run_snapshots("diningcode", run, [html])[0], **place}
        for run, html in runs.items()
    ]
    bodies = {
        3: "rating,date,content\n2,2025년 7월 3일,warm\n",
        4: 'rating,date,content\n1,,"open',
    }
    files = [
        {**place, "run_id": run, "written_at": datetime(2030, 1, 1), "body": body}
        for run, body in bodies.items()
    ]
    tables = {"snapshots": snapshots, "export_files": files, "saved_reviews": []}
    sources = [make_df(spark, rows, name) for name, rows in tables.items()]
    for _ in range(2):
        published = consolidate(*sources, out)
        assert collect_tuples(
            published, "stars", "last_run_id", "n_runs", "sources"
        ) == [(2, 3, 2, ["export", "pages"])]
    rejects = spark.read.parquet((out / "quarantine").path)
    assert collect_tuples(rejects, "source", "run_id", "reason") == [
        ("export", 4, "malformed"),
        ("pages", 2, "failed"),
    ]
    assert out.children() == ["published_reviews", "quarantine"]


def test_infers_draft_spec_for_unknown_markup(spark, tmp_path, out):
    rng = Random(0)

    def make_review_html(index):
        text = " ".join(rng.choices(["crisp", "warm", "salty", "slow", "lovely"], k=12))
        extra_class = " top" if index % 2 else ""
        return f'<div class="k1{extra_class} 2x" id="r{index}"><p class=k2>Kim<p class="k3 a:b">{text}<br>so</div>'

    html = [
        "<main>"
        + "".join(map(make_review_html, range(n)))
        + "<div class=ad><p class=k3>Buy</div>"
        for n in range(5, 15)
    ]
    rows = samples.run_snapshots("new", 1, html) + samples.run_snapshots(
        "blank", 2, [None, "<p>closed"]
    )
    report = pages.infer_site_selectors(
        spark, str(InputTables.create(tmp_path, snapshots=rows * 2).path), out.path
    )
    assert collect_tuples(report) == [
        ("blank", None, None, 2, 0, 0),
        ("new", "main > div.k1", "p.k3", 10, 95, 95),
    ]
    drafts = (out / "draft_site_specs").read(SCHEMAS["site_specs"])
    assert collect_tuples(drafts) == [
        ("new", "main > div.k1", None, None, "p.k3", True, [])
    ]
