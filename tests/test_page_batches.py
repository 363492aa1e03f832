"""Check Arrow batch sizes in the Python tasks that process HTML. All pages are synthetic."""

import pytest
from pyspark.sql.functions import col, length

from platewise.collection.pages import parse_pages
from platewise.collection.sites import KAKAOMAP
from platewise.plans import collecting, pages, streams
from platewise.sources.tables import read_table
from tests import markup_samples as samples
from tests.support import InputTables, collect_tuples

ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BYTES = 5 << 20
N_PAGES = 60
PADDING = f"<!--{'x' * 400_000}-->"
PAGE_NUMBER_ROWS = sorted((str(n),) for n in range(N_PAGES))


@pytest.fixture
def largest_batch(spark, tmp_path, monkeypatch):
    """Return an instrumented session and a function reporting its largest "in" or "out" Arrow batch in bytes."""
    df_class = type(spark.range(0))
    session = spark.newSession()
    log_dir = tmp_path / "batches"
    map_in_arrow = df_class.mapInArrow
    log_dir.mkdir()

    def log_batch_sizes(batches, direction):
        for batch in batches:
            with open(log_dir / direction, "a") as log:
                log.write(f"{batch.nbytes}\n")
            yield batch

    def map_in_arrow_spy(df, func, schema):
        if df.sparkSession is not session:
            return map_in_arrow(df, func, schema)
        return map_in_arrow(
            df,
            lambda batches: log_batch_sizes(
                func(log_batch_sizes(batches, "in")), "out"
            ),
            schema,
        )

    def get_max_batch_bytes(direction):
        assert session.conf.get(ARROW_BYTES_SETTING, None) is None
        return max(map(int, (log_dir / direction).read_text().split()))

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    return session, get_max_batch_bytes


def write_run(base_dir, site, html_pages):
    snapshots = samples.run_snapshots(site, 1, [page + PADDING for page in html_pages])
    return str(InputTables.create(base_dir / "tables", snapshots=snapshots).path)


def write_scrolling_run(base_dir):
    items = [samples.kakaomap_item(str(n)) for n in range(N_PAGES)]
    return write_run(
        base_dir,
        "kakaomap",
        [samples.kakaomap_page(items[: n + 1]) for n in range(N_PAGES)],
    )


def test_parse_pages_limits_output_batch_size(largest_batch, tmp_path):
    session, get_max_batch_bytes = largest_batch
    html_pages = [
        samples.kakaomap_page([samples.kakaomap_item(f"{n:04}" * 50_000)])
        for n in range(N_PAGES)
    ]
    parsed_df = parse_pages(
        read_table(session, write_run(tmp_path, "kakaomap", html_pages), "snapshots"),
        [KAKAOMAP],
    )
    actual = collect_tuples(
        parsed_df, "snapshot_seq", length(col("items")[0]["content_text"]), "has_later"
    )
    assert sorted(actual) == [(n, 200_000, n < N_PAGES - 1) for n in range(N_PAGES)]
    assert get_max_batch_bytes("out") < MAX_BYTES


def test_scrolling_page_stream_limits_input_batch_size(largest_batch, tmp_path):
    session, get_max_batch_bytes = largest_batch
    assert (
        collect_tuples(
            streams.stream_kakaomap_reviews(session, write_scrolling_run(tmp_path)),
            "content",
        )
        == PAGE_NUMBER_ROWS
    )
    assert get_max_batch_bytes("in") < MAX_BYTES


def test_final_page_stream_limits_input_batch_size(largest_batch, tmp_path):
    session, get_max_batch_bytes = largest_batch
    items = list(map(samples.navermap_item, range(N_PAGES)))
    html_pages = [
        samples.navermap_page(items[: n + 1], more=n < N_PAGES - 3)
        for n in range(N_PAGES)
    ]
    reviews_df = streams.stream_final_page_reviews(
        session, write_run(tmp_path, "navermap", html_pages)
    )
    assert collect_tuples(reviews_df, "content") == PAGE_NUMBER_ROWS
    assert get_max_batch_bytes("in") < MAX_BYTES


def test_review_collection_limits_input_batch_size(largest_batch, tmp_path):
    session, get_max_batch_bytes = largest_batch
    assert (
        collect_tuples(
            collecting.kakaomap_reviews(session, write_scrolling_run(tmp_path)),
            "content",
        )
        == PAGE_NUMBER_ROWS
    )
    assert get_max_batch_bytes("in") < MAX_BYTES


def test_check_more_buttons_limits_input_batch_size(largest_batch, tmp_path):
    session, get_max_batch_bytes = largest_batch
    html_pages = [
        '<div id="div_more_review"><a class="More__Review__Button">more</a></div>'
    ] * N_PAGES
    buttons_df = pages.check_more_buttons(
        session, write_run(tmp_path, "diningcode", html_pages)
    )
    assert collect_tuples(buttons_df, "state", "reached") == [("ready", True)] * N_PAGES
    assert get_max_batch_bytes("in") < MAX_BYTES
