"""Reference model for the page jobs. Extracts reviews from each run page by page, using a full DOM tree."""

from __future__ import annotations

import math
import re
from collections import Counter
from decimal import Decimal
from functools import cache
from hashlib import sha256
from html.parser import HTMLParser

from tests.support import group_rows, deduplicate_rows, pick

ITEM_SELECTORS = {
    "kakaomap": "ul.list_review > li",
    "navermap": "li.place_apply_pui.EjjAW",
    "diningcode": ".latter-graph",
}
MARKER_SELECTORS = {
    "kakaomap": "ul.list_review",
    "navermap": ITEM_SELECTORS["navermap"],
    "diningcode": "#div_more_review",
}
CONTENT_SELECTORS = {
    "kakaomap": "p.desc_review",
    "navermap": "div.pui__vn15t2",
    "diningcode": ".review_contents",
}
TAG_SELECTOR = "div.pui__-0Ter1 span.pui__V8F9nN"
NO_VISIT = {"visit_time": "", "reservation": "", "wait_time": ""}
REVIEW_COLUMNS = "run_id snapshot_seq item_pos place_id rating date content"


class Element:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.names = {
            tag,
            f"#{attributes.get('id')}",
            *(f".{name}" for name in (attributes.get("class") or "").split()),
        }
        style = "".join((attributes.get("style") or "").lower().split()).split(";")
        self.hidden = bool(parent and parent.hidden) or "hidden" in attributes
        self.hidden |= "display:none" in style or "visibility:hidden" in style

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def matches(self, steps):
        if not steps[-1] <= self.names:
            return False
        if len(steps) == 1:
            return True
        if not steps[-2]:
            return self.parent.matches(steps[:-2])
        ancestor = self.parent
        while ancestor and not ancestor.matches(steps[:-1]):
            ancestor = ancestor.parent
        return ancestor is not None

    def select(self, selector):
        parts = [
            re.findall(r"[.#]?[\w-]+", step)
            for step in selector.replace(">", " > ").split()
        ]
        steps = [
            {name if name[0] in ".#" else name.lower() for name in names}
            for names in parts
        ]
        return [element for element in self.descendants() if element.matches(steps)]

    def first(self, selector):
        """Return the first element matching `selector`, or an empty element if there is no match."""
        return next(
            iter(self.select(selector) if selector else []), Element("", {}, None)
        )

    def nodes(self, without=None):
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child is not without:
                yield from child.nodes(without)

    def raw(self):
        return "".join(self.nodes())

    def stripped(self, without=None):
        return "".join(node.strip() for node in self.nodes(without))

    def shown(self):
        if self.hidden or self.tag == "br":
            return "" if self.hidden else "\0"
        return "".join(
            child if isinstance(child, str) else child.shown()
            for child in self.children
        )

    def rendered(self):
        return re.sub(" ?\0 ?", "\n", re.sub(r"\s+", " ", self.shown())).strip()


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Element("", {}, None)
        self.feed(re.sub("\r\n?", "\n", html or ""))
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs), self.open)
        self.open.children.append(element)
        if tag not in ("br", "img", "meta"):
            self.open = element

    def handle_endtag(self, tag):
        element = self.open
        while element and element.tag != tag:
            element = element.parent
        self.open = element.parent if element else self.open

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.children.append(data)


@cache
def parsed(tables):
    rows = deduplicate_rows(tables["snapshots"], "run_id snapshot_seq")
    return [{**row, "tree": TreeBuilder(row["html"]).root} for row in rows]


@cache
def built_in_pages(tables):
    pages = [page for page in parsed(tables) if page["site"] in ITEM_SELECTORS]
    return [
        {**page, "items": page["tree"].select(ITEM_SELECTORS[page["site"]])}
        for page in pages
    ]


def as_float(text):
    try:
        return float(text.strip())
    except ValueError:
        return None


def as_text(number):
    formatted = format(Decimal(repr(number)), "f")
    return (
        repr(number)
        if not math.isfinite(number)
        else formatted if "." in formatted else formatted + ".0"
    )


def more_visible(page):
    if page["site"] == "navermap":
        return any(
            "더보기" in link.raw() and not link.hidden
            for link in page["tree"].select("a")
        )
    controls = (
        page["tree"].select("#div_more_review") if page["site"] == "diningcode" else []
    )
    return not controls[0].hidden if controls else None


def ratings_and_dates(site, item):
    if site == "kakaomap":
        return item.first("span.starred_grade").select("span.screen_out"), item.select(
            "span.txt_date"
        )
    if site == "navermap":
        return item.select("div.pui__6abRMf"), item.first(
            "div.Vk05k span.pui__gfuUIT"
        ).select("span.pui__blind")
    return item.select(".total_score"), item.select(".date")


def extract_fields(site, item):
    (ratings, dates), content = ratings_and_dates(site, item), item.first(
        CONTENT_SELECTORS[site]
    )
    if site == "kakaomap":
        return {
            "rating": next(
                (r.stripped() for r in ratings if as_float(r.stripped()) is not None),
                "",
            ),
            "date": dates[0].stripped() if dates else "",
            "content": content.stripped(without=content.first("span.btn_more")),
        }
    if site == "diningcode":
        score = (
            as_float(ratings[0].rendered().removesuffix("점"))
            if ratings and dates
            else None
        )
        if score is None:
            return None
        return {
            "rating": as_text(score),
            "date": dates[0].rendered(),
            "content": content.rendered(),
        }
    fields = {
        "rating": re.search(r"\d+(\.\d+)?|$", ratings[0].raw())[0] if ratings else "",
        "date": next(
            (date.raw().strip() for date in dates if {"년", "월"} <= set(date.raw())),
            "",
        ),
        "content": content.raw().replace("더보기", "").strip(),
    }
    for tag in item.select(TAG_SELECTOR):
        value = tag.first("em").raw().strip()
        matches = {
            "visit_time": "방문" in value,
            "reservation": "예약" in value,
            "wait_time": "대기" in tag.raw(),
        }
        fields.update(
            {
                column: value
                for column in [name for name in matches if matches[name]][:1]
            }
        )
    return fields


def make_item_row(page, item_pos, fields):
    return {
        **pick(page, "site run_id snapshot_seq place_id"),
        "item_pos": item_pos,
        **fields,
    }


def extract_page_reviews(page):
    """Return one review row per item on the page, with None for malformed items."""
    item_fields = [extract_fields(page["site"], item) for item in page["items"]]
    return [
        make_item_row(page, pos, NO_VISIT | fields) if fields else None
        for pos, fields in enumerate(item_fields)
    ]


def add_new_reviews(page, reviews_by_key):
    initial_count = len(reviews_by_key)
    for review in extract_page_reviews(page):
        if review["content"]:
            reviews_by_key.setdefault((review["date"], review["content"]), review)
    return len(reviews_by_key) - initial_count


def replay_run(pages):
    site = pages[0]["site"]
    reviews_by_key = {}
    idle_flags = []
    for page in pages:
        if site == "kakaomap":
            idle_flags.append(add_new_reviews(page, reviews_by_key) == 0)
            stop_conditions = {
                "target": len(reviews_by_key) >= 500,
                "stalled": idle_flags[-8:] == [True] * 8,
            }
        elif site == "navermap":
            idle_flags.append(not more_visible(page))
            stop_conditions = {
                "target": len(page["items"]) >= 570,
                "stalled": idle_flags[-3:] == [True] * 3,
            }
        else:
            visible = more_visible(page)
            stop_conditions = {
                "cap": page["snapshot_seq"] >= 1000,
                "failed": visible is None,
                "exhausted": not visible,
            }
        reason = next(
            (name for name, is_met in stop_conditions.items() if is_met), "open"
        )
        if reason != "open":
            break
    reviews = (
        list(reviews_by_key.values())
        if site == "kakaomap"
        else extract_page_reviews(page)
    )
    is_lost = reason == "failed" or None in reviews
    reviews = (
        []
        if is_lost
        else [review for review in reviews if review["content"] or site == "diningcode"]
    )
    return reviews, {
        **pick(page, "site run_id"),
        "stop_seq": page["snapshot_seq"],
        "reason": reason,
        "n_reviews": len(reviews),
        "lost": is_lost,
        "n_snapshots": len(pages),
        "n_after_stop": sum(
            snapshot["snapshot_seq"] > page["snapshot_seq"] for snapshot in pages
        ),
    }


@cache
def followed_runs(tables):
    return [
        replay_run(pages)
        for pages in group_rows(built_in_pages(tables), "site run_id").values()
    ]


def crawl_run_report(tables):
    return [report for _, report in followed_runs(tables)]


def collect_all_sites(tables, site=None):
    return [
        review
        for reviews, _ in followed_runs(tables)
        for review in reviews
        if site in (None, review["site"])
    ]


def kakaomap_reviews(tables):
    return [
        pick(review, REVIEW_COLUMNS) for review in collect_all_sites(tables, "kakaomap")
    ]


def navermap_reviews(tables):
    return [
        pick(review, " ".join([REVIEW_COLUMNS, *NO_VISIT]))
        for review in collect_all_sites(tables, "navermap")
    ]


def diningcode_reviews(tables):
    return [
        {**pick(row, REVIEW_COLUMNS), "rating": float(row["rating"])}
        for row in collect_all_sites(tables, "diningcode")
    ]


def stopped_final_page_reviews(tables):
    stopped_run_reviews = [
        reviews
        for reviews, run in followed_runs(tables)
        if run["site"] != "kakaomap" and run["reason"] != "open"
    ]
    return [review for reviews in stopped_run_reviews for review in reviews]


def snapshot_progress(tables):
    for (site, _), pages in group_rows(built_in_pages(tables), "site run_id").items():
        seen = {}
        for page in pages if site == "kakaomap" else []:
            counts = {
                "n_items": len(page["items"]),
                "n_new": add_new_reviews(page, seen),
                "n_collected": len(seen),
            }
            yield {**pick(page, "run_id snapshot_seq"), **counts}


def check_review_pages(tables):
    for page in built_in_pages(tables):
        yield {
            **pick(page, "site run_id snapshot_seq"),
            "has_marker": bool(page["tree"].select(MARKER_SELECTORS[page["site"]])),
            "n_items": len(page["items"]),
            "more_visible": more_visible(page),
        }


def check_more_buttons(tables):
    for pages in group_rows(
        [page for page in parsed(tables) if page["site"] == "diningcode"], "run_id"
    ).values():
        is_paginating = True
        for page in pages:
            block = page["tree"].first("#div_more_review")
            button = block.first(".More__Review__Button")
            conditions = {
                "no_block": not block.tag,
                "exhausted": block.hidden,
                "no_button": not button.tag,
            }
            state = next(
                (name for name in conditions if conditions[name]),
                "hidden_button" if button.hidden else "ready",
            )
            reached = is_paginating and page["snapshot_seq"] < 1000
            is_paginating &= state == "ready"
            loses_run = reached and state in ("no_block", "no_button", "hidden_button")
            yield {
                **pick(page, "run_id snapshot_seq"),
                "state": state,
                "reached": reached,
                "loses_run": loses_run,
            }


def page_health(tables):
    pages_with_day = [
        {**page, "day": page["captured_at"].date()} for page in built_in_pages(tables)
    ]
    for (site, day), pages in group_rows(pages_with_day, "site day").items():
        n_no_marker = sum(
            not page["tree"].select(MARKER_SELECTORS[site]) for page in pages
        )
        yield {
            "site": site,
            "capture_day": day,
            "n_pages": len(pages),
            "n_blank": sum(not page["html"] for page in pages),
            "n_no_marker": n_no_marker,
            "alert": n_no_marker > len(pages) / 2,
        }


def extract_review_items(tables):
    for page in built_in_pages(tables):
        for item_pos, item in enumerate(page["items"]):
            ratings, dates = ratings_and_dates(page["site"], item)
            yield {
                **pick(page, "site run_id snapshot_seq"),
                "item_pos": item_pos,
                "rating_texts": [element.raw() for element in ratings],
                "date_texts": [element.raw() for element in dates],
                "content_text": next(
                    (
                        element.raw()
                        for element in item.select(CONTENT_SELECTORS[page["site"]])
                    ),
                    None,
                ),
                "tag_texts": [
                    element.raw()
                    for element in item.select(TAG_SELECTOR)
                    if page["site"] == "navermap"
                ],
            }


def registered_site_reviews(tables):
    specs = {
        spec["site"]: spec
        for spec in tables["site_specs"]
        if re.fullmatch(r"[\w\s.#>-]+", spec["item_selector"])
    }
    for (site, _), pages in group_rows(parsed(tables), "site run_id").items():
        spec, reviews_by_key = specs.get(site), {}
        for pos, item in enumerate(
            pages[-1]["tree"].select(spec["item_selector"]) if spec else []
        ):
            fields = {
                name: item.first(spec[f"{name}_selector"]).stripped()
                for name in ("rating", "date", "content")
            }
            dedup_key = (
                tuple(
                    fields[name]
                    for name in fields
                    if name in (spec["dedup_keys"] or [])
                )
                or pos
            )
            if fields["content"] or not spec["drop_empty"]:
                reviews_by_key.setdefault(
                    dedup_key, make_item_row(pages[-1], pos, fields)
                )
        yield from reviews_by_key.values()


def checksum(html):
    return None if html is None else sha256(html.encode()).hexdigest()


def scan_snapshot_files(tables):
    for page in deduplicate_rows(tables["snapshots"], "run_id snapshot_seq"):
        if page["site"] in ITEM_SELECTORS and (html := page["html"]):
            yield {
                **pick(page, "site run_id snapshot_seq"),
                "n_chars": len(html),
                "html_sha256": checksum(html),
            }


def ingest_snapshots(tables):
    key_counts = Counter(
        (page["run_id"], page["snapshot_seq"]) for page in tables["snapshots"]
    )
    known_sites = {*ITEM_SELECTORS, *(spec["site"] for spec in tables["site_specs"])}
    runs = group_rows(tables["crawl_runs"], "site run_id")
    for page in deduplicate_rows(tables["snapshots"], "run_id snapshot_seq"):
        site, html = page["site"], page["html"]
        error_conditions = {
            "unknown_site": site not in known_sites,
            "unknown_run": (site, page["run_id"]) not in runs,
            "no_html": not html,
        }
        yield {
            **pick(page, "run_id snapshot_seq site"),
            "status": next(
                (name for name, is_met in error_conditions.items() if is_met), "ok"
            ),
            "n_copies": key_counts[page["run_id"], page["snapshot_seq"]],
            "n_bytes": None if html is None else len(html.encode()),
            "html_sha256": checksum(html),
        }


def assert_valid_delta(html, pieces, base):
    """Assert that the delta `pieces` reconstruct `html` from `base`.

    Each piece is (literal text, copy offset, copy length). Every piece except the last must copy at least
    32 characters, and no literal may contain a 128-character substring that could have been copied from `base`.
    """
    assert (
        "".join(
            literal + base[start : start + length] for literal, start, length in pieces
        )
        == html
    )
    assert all(0 <= start <= start + length <= len(base) for _, start, length in pieces)
    assert all(length >= 32 for _, _, length in pieces[:-1]) and bool(pieces) == bool(
        html
    )
    assert not any(
        literal[i : i + 128] in base
        for literal, _, _ in pieces
        for i in range(len(literal) - 127)
    )


def assert_archived(archived_rows, snapshots):
    originals = deduplicate_rows(snapshots, "run_id snapshot_seq")
    base_by_run = {}
    assert len(archived_rows) == len(originals)
    for row, page in zip(
        deduplicate_rows(archived_rows, "run_id snapshot_seq"), originals
    ):
        base = base_by_run.get(page["run_id"], {"snapshot_seq": None, "html": ""})
        html = page["html"]
        assert pick(row, "run_id snapshot_seq site") == pick(
            page, "run_id snapshot_seq site"
        )
        assert (row["base_seq"], row["pieces"] is None) == (
            base["snapshot_seq"],
            html is None,
        )
        assert row["html_sha256"] == (None if html is None else checksum(html))
        assert_valid_delta(
            html or "",
            [tuple(piece.values()) for piece in row["pieces"] or []],
            base["html"],
        )
        base_by_run[page["run_id"]] = page if html else base
