"""Tests for review collection stop rules, error handling and outputs. All pages are synthetic."""

import logging
from dataclasses import replace
from pathlib import Path
from unittest.mock import ANY

import pytest
from pyspark.sql.functions import lit, upper

from platewise.collection.collect import Collection
from platewise.collection.items import MalformedItemError
from platewise.collection.layouts import Layout
from platewise.collection.outputs import collect_reviews
from platewise.collection.pages import check_pages
from platewise.collection.sites import (
    BUILT_IN_SITES,
    DININGCODE,
    KAKAOMAP,
    Site,
    choose_sites,
    plain_fields,
)
from platewise.collection.stop_rules import (
    ButtonExhaustedRule,
    TargetReviewsRule,
    MinItemsRule,
    compute_run_cutoffs,
)
from platewise.plans import collecting, items, pages
from platewise.sources.page_files import write_page_files
from tests import markup_samples as samples
from tests.models.exports import BOM
from tests.support import InputTables, make_df, collect_tuples

VISIT_TAGS = [
    "<em>점심에 방문</em>",
    "<em>예약 없이 이용</em>",
    "대기 시간 <em>10분 이내</em>",
]
GOOD = samples.diningcode_item("warm <br> bread")
BAD = samples.diningcode_item("cold", rating="4점점")
SNAPSHOTS = [
    *samples.run_snapshots(
        "kakaomap",
        1,
        [None, samples.kakaomap_page([samples.kakaomap_item("warm <br> bread")])],
    ),
    *samples.run_snapshots(
        "navermap",
        2,
        [
            samples.navermap_page(
                [samples.navermap_item("warm 더보기", tags=VISIT_TAGS)]
            )
        ],
    ),
    *samples.run_snapshots("diningcode", 3, [samples.diningcode_page([GOOD])]),
    *samples.run_snapshots("diningcode", 4, [samples.diningcode_page([BAD, GOOD])]),
    *samples.run_snapshots(
        "diningcode", 5, [samples.diningcode_page([GOOD], more=None)]
    ),
    *samples.run_snapshots(
        "notes", 6, ["<li><q>a</q>", "<li><q>b</q><li><q>b</q><li><q></q>"]
    ),
    *samples.run_snapshots("stray", 7, ["<p>"]),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_spec = {
        "item_selector": "li",
        "content_selector": "q",
        "drop_empty": True,
        "dedup_keys": ["content"],
    }
    specs = [
        {**base_spec, "site": "notes"},
        {**base_spec, "site": "fancy", "date_selector": "a[href]"},
    ]
    base_item = {
        "run_id": 1,
        "snapshot_seq": 0,
        "site": "diningcode",
        "rating_texts": ["5점"],
        "date_texts": [""],
    }
    review_items = [
        {**base_item, "item_pos": 0},
        {**base_item, "item_pos": 1, "date_texts": [None]},
    ]
    runs = [{"run_id": 1, "site": "kakaomap"}]
    folder = tmp_path_factory.mktemp("tables")
    return str(
        InputTables.create(
            folder,
            snapshots=SNAPSHOTS,
            site_specs=specs,
            review_items=review_items,
            crawl_runs=runs,
        ).path
    )


def csv_text(out, site):
    return "".join(
        file.read_text()
        for file in sorted(Path(out.path, f"reviews_{site}").glob("*.csv"))
    )


@pytest.mark.parametrize(
    "rule, column, values, end",
    [
        (TargetReviewsRule(target=5), "n_new", [3, 3, 3], (1, "target", 6)),
        (
            TargetReviewsRule(patience=2),
            "n_new",
            [1, 0, 1, None, -1, 4],
            (4, "stalled", 2),
        ),
        (
            MinItemsRule(),
            "more_visible",
            [False, False, True, False, None, False, True],
            (5, "stalled", 0),
        ),
        (MinItemsRule(patience=1), "n_items", [570], (0, "target", 0)),
        (MinItemsRule(), "more_visible", [True] * 9, (8, "open", 0)),
        (
            ButtonExhaustedRule(),
            "more_visible",
            [True, True, False, True],
            (2, "exhausted", 0),
        ),
        (
            ButtonExhaustedRule(max_clicks=1),
            "more_visible",
            [True, None],
            (1, "cap", 0),
        ),
    ],
)
def test_stop_rules(spark, rule, column, values, end):
    load_rounds = [
        {"site": "s", "run_id": 1, "snapshot_seq": seq, column: value}
        for seq, value in enumerate(values)
    ]
    cutoffs = compute_run_cutoffs(
        make_df(spark, load_rounds * 2, "load_rounds"), {"s": rule}
    )
    assert collect_tuples(cutoffs, "stop_seq", "reason", "n_collected") == [end]


def test_parses_page_truncated_mid_character(spark):
    truncated_html = lit('<ul class="list_review"><li>빵'.encode()[:-1]).cast("string")
    snapshots = make_df(spark, SNAPSHOTS[:1], "snapshots").withColumn(
        "html", truncated_html
    )
    assert collect_tuples(
        check_pages(snapshots, [KAKAOMAP]), "has_marker", "n_items"
    ) == [(True, 1)]


def test_choose_sites():
    assert choose_sites("kakaomap", all_sites=False) == [KAKAOMAP]
    assert choose_sites("kakaomap", all_sites=True) == list(BUILT_IN_SITES)
    with pytest.raises(ValueError, match=r"^No crawlers\.$"):
        choose_sites(None, all_sites=False)
    with pytest.raises(ValueError, match="Unknown site"):
        choose_sites("Kakaomap", all_sites=True)


def test_writes_per_site_outputs_and_overwrites_only_selected_site(
    spark, data_dir, out, caplog
):
    with caplog.at_level(logging.INFO, "platewise"):
        collecting.collect_all_sites(spark, data_dir, out.path)
    expected = {
        "kakaomap": f"{BOM}rating,date,content\n4.0,2025.07.03.,warmbread\n",
        "navermap": f"{BOM}rating,date,content,visit_time,reservation,wait_time\n"
        "4.5,2025년 7월 3일,warm,점심에 방문,예약 없이 이용,10분 이내\n",
        "diningcode": f'{BOM}rating,date,content\n5.0,2025년 7월 3일,"warm\nbread"\n',
    }
    assert {site: csv_text(out, site) for site in expected} == expected
    assert "kakaomap: 1 runs start on a page without the review markup" in caplog.text
    assert "navermap: saved 1 reviews" in caplog.text

    navermap_files = sorted(Path(out.path, "reviews_navermap").iterdir())
    assert (
        collecting.collect_sites(spark, data_dir, out.path, site="kakaomap").count()
        == 1
    )
    assert {site: csv_text(out, site) for site in expected} == expected
    assert sorted(Path(out.path, "reviews_navermap").iterdir()) == navermap_files
    assert collect_tuples(spark.read.parquet((out / "reviews").path), "site") == [
        (site,) for site in sorted(expected)
    ]
    assert collect_tuples(
        spark.read.parquet((out / "lost_runs").path), "run_id", "error"
    ) == [(4, "bad_score"), (5, "failed")]


def test_clears_outputs_when_site_has_no_rows(spark, out):
    snapshots = make_df(spark, SNAPSHOTS, "snapshots")
    collect_reviews(snapshots, [DININGCODE, KAKAOMAP], out.path)
    assert (
        collect_reviews(snapshots.filter("run_id = 1"), [DININGCODE], out.path).count()
        == 0
    )
    for table, expected in (("reviews", [(1,)]), ("runs", [(1,)]), ("lost_runs", [])):
        assert (
            collect_tuples(spark.read.parquet((out / table).path), "run_id") == expected
        )


def test_missing_load_more_button_drops_run_only_when_button_is_required(spark):
    html_pages = [
        samples.diningcode_page([GOOD], more=True, button=None),
        samples.diningcode_page([GOOD]),
    ]
    snapshots = make_df(
        spark, samples.run_snapshots("diningcode", 1, html_pages), "snapshots"
    )
    strict_site = replace(DININGCODE, stop_rule=ButtonExhaustedRule(needs_button=True))
    assert [
        Collection(snapshots, [site]).reviews().count()
        for site in (DININGCODE, strict_site)
    ] == [1, 0]


def test_drop_row_mode_preserves_item_positions(spark):
    collection = Collection(
        make_df(spark, SNAPSHOTS, "snapshots"), [DININGCODE], on_error="drop_row"
    )
    assert collect_tuples(collection.reviews(), "run_id", "item_pos") == [
        (3, 0),
        (4, 1),
    ]


def test_strict_modes_fail_and_write_nothing(spark, data_dir, out):
    with pytest.raises(MalformedItemError, match="Run 4 .* bad_score"):
        collecting.diningcode_reviews(spark, data_dir, out.path, on_error="fail")
    with pytest.raises(MalformedItemError, match="Run 1 .* no_date"):
        items.clean_diningcode_items(spark, data_dir, out.path, strict=True)
    assert not out.exists()
    with pytest.raises(MalformedItemError, match="Run 1 .* no_date"):
        items.reject_malformed_runs(spark, data_dir, strict=True)


def test_malformed_stored_items_are_quarantined(spark, data_dir, out):
    assert collect_tuples(
        items.clean_diningcode_items(spark, data_dir, out.path), "item_pos", "rating"
    ) == [(0, 5.0)]
    assert collect_tuples(
        spark.read.parquet((out / "malformed_items").path), "item_pos", "error"
    ) == [(1, "no_date")]


def test_rejected_specs_and_unknown_sites_are_reported(spark, data_dir, out):
    collecting.registered_site_reviews(spark, data_dir, out.path, specs_per_pass=1)
    assert csv_text(out, "notes") == f"{BOM}rating,date,content\n,,b\n"
    assert collect_tuples(spark.read.parquet((out / "refused_specs").path)) == [
        ("fancy", "Unsupported selector 'a[href]'")
    ]
    assert collect_tuples(spark.read.parquet((out / "unknown_sites").path)) == [
        ("stray", 1)
    ]


def test_collects_custom_site_alongside_built_in_site(spark, out):
    def extract_fields(item):
        return {**plain_fields(item), "shout": upper(item["content_text"])}

    custom_site = Site(
        "notes",
        Layout("li", "q"),
        columns=("content", "shout"),
        fields=extract_fields,
        cumulative=True,
        drop_empty=True,
    )
    early_stop_site = replace(KAKAOMAP, stop_rule=TargetReviewsRule(patience=1))
    collect_reviews(
        make_df(spark, SNAPSHOTS * 2, "snapshots"),
        [custom_site, early_stop_site],
        out.path,
    )
    assert csv_text(out, "notes") == f"{BOM}content,shout\na,A\nb,B\nb,B\n"
    assert csv_text(out, "kakaomap") == f"{BOM}rating,date,content\n"


def test_reviews_are_collected_from_html_files(spark, out):
    write_page_files(make_df(spark, SNAPSHOTS, "snapshots"), out / "pages")
    reviews = collecting.collect_page_files(
        spark, (out / "pages").path, out.path, site="kakaomap"
    )
    assert collect_tuples(reviews, "run_id", "snapshot_seq", "content") == [
        (1, 1, "warmbread")
    ]


def test_deduplicates_items_from_duplicate_and_null_key_snapshots(spark, tmp_path):
    html = [samples.kakaomap_page([samples.kakaomap_item(text)]) for text in "abc"]
    a, b, c, *blank_rows = samples.run_snapshots("kakaomap", 1, [*html, "", None])
    null_key_rows = (
        [{**a, "snapshot_seq": None}] * 2
        + [{**b, "run_id": None}] * 2
        + [{**c, "run_id": None}]
    )
    rows = [
        a,
        b,
        b,
        c,
        {**c, "html": html[0]},
        {**a, "site": None},
        *blank_rows * 2,
        *null_key_rows,
    ]
    items = pages.extract_review_items(
        spark, str(InputTables.create(tmp_path, snapshots=rows).path)
    )
    keyed_items = [(1, 0, "a"), (1, 1, "b"), (1, 2, "c")]
    null_key_items = [(1, None, "a"), (None, 1, "b"), (None, 2, "c")]
    assert (
        collect_tuples(items, "run_id", "snapshot_seq", "content_text")
        == keyed_items + null_key_items
    )


def test_ingest_is_idempotent(spark, data_dir, out):
    first_result = collect_tuples(pages.ingest_snapshots(spark, data_dir, out.path))
    assert (
        collect_tuples(pages.ingest_snapshots(spark, data_dir, out.path))
        == first_result
    )
    accepted = spark.read.parquet(
        (out / "snapshots" / "area=accepted" / "site=kakaomap").path
    )
    assert collect_tuples(accepted, "html") == [(SNAPSHOTS[1]["html"],)]


def test_ingest_deduplicates_overlapping_batches_with_invalid_rows(
    spark, tmp_path, out
):
    a, b, c, d, empty, null, late = samples.run_snapshots(
        "kakaomap", 1, [*["<p>"] * 4, "", None, "<p>"]
    )
    duplicates = [b, {**c, "site": None}, {**d, "html": None}]
    invalid_rows = [
        {**a, "snapshot_seq": None},
        {**a, "run_id": None},
        {**a, "run_id": 2},
        {**a, "run_id": 3, "site": None},
    ]
    unknown_site_rows = [
        {**a, "run_id": run_id, "site": f"site{run_id}"} for run_id in range(40, 60)
    ]
    batch = [a, b, c, d, empty, null, *duplicates, *invalid_rows, *unknown_site_rows]
    runs = [{"run_id": 1, "site": "kakaomap"}]
    for name, rows in {"first": batch, "second": [*batch, late]}.items():
        folder = InputTables.create(
            tmp_path / name, snapshots=rows, crawl_runs=runs
        ).path
        archived = pages.ingest_snapshots(spark, str(folder), out.path)
    assert collect_tuples(
        archived, "run_id", "snapshot_seq", "site", "status", "n_copies", "n_bytes"
    ) == [
        (1, 0, "kakaomap", "ok", 1, 3),
        (1, 1, "kakaomap", "ok", 2, 3),
        (1, 2, "kakaomap", ANY, 1, 3),
        (1, 3, "kakaomap", "ok", 2, 3),
        (1, 4, "kakaomap", "no_html", 1, 0),
        (1, 5, "kakaomap", "no_html", 1, None),
        (1, 6, "kakaomap", "ok", 1, 3),
        (2, 0, "kakaomap", "unknown_run", 1, 3),
        (3, 0, "", "unknown_run", 1, 3),
        *[
            (row["run_id"], 0, row["site"], "unknown_site", 1, 3)
            for row in unknown_site_rows
        ],
    ]
