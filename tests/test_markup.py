"""Test the HTML page parser without Spark. The malformed markup is synthetic."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.collection import outlines
from platewise.collection.layouts import Layout, PageParser
from platewise.collection.markup import is_selector, split_page
from platewise.collection.sites import BUILT_IN_SITES, DININGCODE, KAKAOMAP, NAVERMAP
from tests import markup_samples as samples


def extract_contents(html, item="li", content="p", reading="raw"):
    *_, items = PageParser(Layout(item, content, reading=reading)).read(html)
    return [text for _, _, text, _ in items]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<ul><li><p>a<li><p>b</ul><p>c", ["a", "b"]),
        ("<li><p>a<p>b</li>", ["a"]),
        ("<li><p>a<div>b</div></p></li>", ["a"]),
        ("<li><ul><li><p>inner</p></li></ul><p>outer</p></li>", ["inner", "inner"]),
        ("<li><p>a<b>b</p>c</li>", ["ab"]),
        ("<li><p>open to the end", ["open to the end"]),
        ('<li><p>cut in a tag<a href="x>y', ["cut in a tag"]),
        (
            "<li><p>a<!-- <li> --><script>'</p><li>'</script><STYLE>p>b{}</STYLE>b</p></li>",
            ["ab"],
        ),
        ("<li><p>a<!-- never closed </p></li><li>", ["a"]),
        ("<template><li><p>a</p></li></template><textarea><li></textarea>", []),
        (
            "<LI><P title=\"a > b\" data-x='<li>'>1 < 2 &amp;amp; &#x27;&nbsp</P></LI>",
            ["1 < 2 &amp; '\xa0"],
        ),
        ("<li><p>a<img><br/><span/>b</p>c</li>", ["ab"]),
        ("<li><p>a\r\nb\rc</p></li>", ["a\nb\nc"]),
        ("<body><li><p>a</body></html>b", ["ab"]),
        (f"<li><p>&#{'9' * 5000};</p></li>", ["\N{REPLACEMENT CHARACTER}"]),
        ('<svg><title /><style type="text/css"/><path/></svg><li><p>a</p></li>', ["a"]),
        ("<li><p>a<style />b</style>c</p></li>", ["ac"]),
        ("<li><p><svg><title>4.5</title><style>g{}</style></svg></p></li>", ["4.5"]),
        (
            "<li><p>a<textarea>&lt;<b></p></TEXTAREA>c</p></li><title><li>",
            ["a<<b></p>c"],
        ),
        ("<li></li>", [None]),
        ("", []),
    ],
    ids=lambda value: str(value)[:40],
)
def test_parsing_matches_browser_behavior(html, expected):
    assert extract_contents(html) == expected


def test_deep_nesting_is_parsed_in_linear_time():
    assert extract_contents("<div>" * 50_000 + "</i>" * 50_000 + "<li><p>a") == ["a"]


def test_table_cells_are_implicitly_closed():
    assert extract_contents(
        "<table><tr><td>a<td>b<tr><td>c</table>d", item="tr", content="td"
    ) == ["a", "c"]


def test_omitted_tbody_and_tr_elements_are_inserted():
    html = "<table><tr><td>a<tr><td>b<tbody><td>c</table><table><thead><th>head</thead><td>d</table>"
    assert extract_contents(html, item="table > tbody > tr", content="td") == [
        "a",
        "b",
        "c",
        "d",
    ]
    assert extract_contents(html, item="tbody", content="tr") == ["a", "c", "d"]
    assert extract_contents(html, item="table > tr", content="td") == []


@pytest.mark.parametrize(
    "reading, expected",
    [("raw", " a  b  c\xa0d "), ("stripped", "abcd"), ("rendered", "a\nb d")],
)
def test_text_extraction_modes(reading, expected):
    html = '<li><p> a <br> b <i style="color: red;DISPLAY :None"> c\xa0</i>d </p></li>'
    assert extract_contents(html, reading=reading) == [expected]


def test_text_nodes_split_on_comments_but_not_unmatched_end_tags():
    assert extract_contents(
        "<li><p>a </i> b <!----> c</p></li>", reading="stripped"
    ) == ["a  bc"]


def test_rendered_text_excludes_hidden_line_breaks_and_subtrees():
    assert extract_contents(
        "<li><p>a<br hidden>b<i hidden><br></i>c</p></li>", reading="rendered"
    ) == ["abc"]
    assert extract_contents(
        "<div hidden><li><p>a<br>b</p></li></div>", reading="rendered"
    ) == [""]


@pytest.mark.parametrize(
    "item, n_items",
    [
        ("div p", 2),
        ("div > p", 1),
        ("DIV#a.b.c>p", 1),
        (".B p", 0),
        ("#a .b", 0),
        (".c section p", 1),
    ],
)
def test_css_selector_matching(item, n_items):
    html = '<div id=a class="c  b" class="ignored"><p></p><section class="bc"><p></p></section></div><p></p>'
    assert len(extract_contents(html, item=item)) == n_items


@pytest.mark.parametrize(
    "text",
    [
        "",
        " ",
        "*",
        "a,b",
        "a + b",
        "a ~ b",
        "a[href]",
        "li:first-child",
        "> a",
        "a >",
        "a >> b",
        ".1",
    ],
)
def test_unsupported_selectors_are_rejected(text):
    assert not is_selector(text)


def test_only_first_button_is_excluded_from_content():
    buttons = (
        '<span class="btn_more">더<b>보기</b></span><span class="btn_more">접기</span>'
    )
    page = samples.kakaomap_page([samples.kakaomap_item(f"warm <br> bread{buttons}")])
    assert PageParser(KAKAOMAP.layout).read(page) == (
        True,
        1,
        None,
        None,
        [(("별점", "4.0"), ("2025.07.03.",), "warmbread접기", ())],
    )


@pytest.mark.parametrize("more", [True, False, None])
def test_detects_load_more_button_state(more):
    assert PageParser(NAVERMAP.layout).read(samples.navermap_page([], more))[2] is bool(
        more
    )
    assert (
        PageParser(DININGCODE.layout).read(samples.diningcode_page([], more))[2] is more
    )


HTML_FRAGMENTS = [
    *(
        samples.kakaomap_item("a"),
        samples.navermap_item("b"),
        samples.diningcode_item("c"),
        '<ul class="list_review">',
    ),
    *(
        "<li>",
        "</li>",
        "</ul>",
        "<div>",
        "</div>",
        "<div hidden>",
        '<div id="div_more_review">',
        "<a>",
        "</a>",
        "더보기",
    ),
    *(
        '<li class="place_apply_pui EjjAW latter-graph">',
        '<p class="desc_review review_contents">',
    ),
    *(
        " x ",
        "<br>",
        "\r",
        "<!--",
        "-->",
        "<script>",
        "</script>",
        '<i title="',
        '">',
        "<",
        "&amp",
    ),
    *(
        "<svg>",
        "</svg>",
        "<title/>",
        "<title>",
        "</title>",
        "<style />",
        "<table>",
        "<td>",
        "</table>",
    ),
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join), max_size=4
    ),
    st.sampled_from(BUILT_IN_SITES),
)
def test_parsing_is_independent_of_chunking_and_previous_pages(pages, site):
    parser = PageParser(site.layout)
    for page in pages:
        assert parser.read(page) == PageParser(replace(site.layout, seam="")).read(page)


def extract_outline(outliner, html):
    return [
        (path.tags, path.names, n_elements, text_chars)
        for path, n_elements, text_chars in outliner.outline(html)
    ]


def test_growing_page_is_outlined_incrementally(monkeypatch):
    parsed, outliner = [], outlines.Outliner()
    monkeypatch.setattr(
        outlines,
        "split_page",
        lambda html, context: parsed.append(html) or split_page(html, context),
    )
    items = [
        f"<li class=review><b>by</b><p>{n} crisp and warm</p></li>" for n in range(1000)
    ]
    for n in range(20, 1001, 20):
        assert extract_outline(outliner, f"<ul>{''.join(items[:n])}</ul>") == [
            (("ul",), ((),), 1, 0),
            (("ul", "li"), ((), (".review",)), n, 0),
            (("ul", "li", "b"), ((), (".review",), ()), n, 2),
            (("ul", "li", "p"), ((), (".review",), ()), n, 12 * n),
        ]
    assert sum(map(len, parsed)) < 3 * sum(map(len, items))


EDGE_CASE_MARKUP = """<div> </div> <li> <p> </p> <table> <td> </td> <svg> </svg> <title> </title> <script> </script>
    <!-- --> " > </ </br> text""".split() + [
    '<a class="',
    "<div>" * 40,
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_MARKUP), max_size=30).map("".join),
        max_size=4,
    )
)
def test_outline_is_independent_of_chunk_size(pages):
    def build_outlines(chunk_chars):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(outlines, "_PIECE_CHARS", chunk_chars)
            outliner = outlines.Outliner()
            return [extract_outline(outliner, html) for html in pages]

    assert build_outlines(1) == build_outlines(1_000_000)
