"""Review site definitions: page layouts, field extractors and stop rules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, when

from platewise.collection.layouts import Layout
from platewise.collection.markup import is_selector
from platewise.collection.stop_rules import (
    StopRule,
    ButtonExhaustedRule,
    TargetReviewsRule,
    MinItemsRule,
)
from platewise.functions import review_fields as fields
from platewise.functions.core import first_non_null
from platewise.functions.numbers import extract_number, format_float
from platewise.functions.text import null_to_empty

BASIC_COLUMNS = ("rating", "date", "content")
ALL_COLUMNS = (*BASIC_COLUMNS, *fields.VISIT_COLUMNS)


def plain_fields(item: Column) -> dict[str, Column]:
    return {
        "rating": fields.first_text(item["rating_texts"]),
        "date": fields.first_text(item["date_texts"]),
        "content": null_to_empty(item["content_text"]),
    }


def no_error(item: Column) -> Column:
    return lit(None).cast("string")


@dataclass(frozen=True)
class Site:
    """Collection configuration for one review site.

    Attributes:
        fields: builds a string expression for each column from an item's `rating_texts`, `date_texts`,
            `content_text` and `visit_tags`.
        item_error: returns the error code for a malformed item, or null for a valid one.
        cumulative: whether to read reviews from every page up to the run's cutoff or only from the cutoff page.
        dedup_keys: the columns used to deduplicate reviews within a run, keeping the first occurrence.
    """

    name: str
    layout: Layout
    columns: tuple[str, ...] = BASIC_COLUMNS
    fields: Callable[[Column], dict[str, Column]] = plain_fields
    item_error: Callable[[Column], Column] = no_error
    stop_rule: StopRule = StopRule()
    cumulative: bool = False
    drop_empty: bool = False
    dedup_keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for selector in sorted(self.layout.selectors()):
            if not is_selector(selector):
                raise ValueError(f"Unsupported selector {selector!r}")
        if not set(self.dedup_keys) <= set(self.columns):
            raise ValueError(
                f"The duplicate key {self.dedup_keys} is not among the columns {self.columns}"
            )


def _kakaomap_fields(item: Column) -> dict[str, Column]:
    return {
        **plain_fields(item),
        "rating": fields.first_numeric_text(item["rating_texts"]),
    }


def _navermap_fields(item: Column) -> dict[str, Column]:
    return {
        "rating": extract_number(first_non_null(item["rating_texts"])),
        "date": fields.pick_full_date(item["date_texts"]),
        "content": fields.remove_marker(item["content_text"]),
        **fields.classify_visit_tags(item["visit_tags"]),
    }


def _diningcode_fields(item: Column) -> dict[str, Column]:
    return {
        **plain_fields(item),
        "rating": format_float(
            fields.parse_score(first_non_null(item["rating_texts"]))
        ),
    }


def _diningcode_error(item: Column) -> Column:
    score = first_non_null(item["rating_texts"])
    return (
        when(score.isNull(), "no_score")
        .when(first_non_null(item["date_texts"]).isNull(), "no_date")
        .when(fields.parse_score(score).isNull(), "bad_score")
    )


# The selectors below are the tags and class names that each site uses in its review pages.
KAKAOMAP = Site(
    name="kakaomap",
    layout=Layout(
        item="ul.list_review > li",
        rating_within="span.starred_grade",
        rating="span.screen_out",
        date="span.txt_date",
        content="p.desc_review",
        content_without="span.btn_more",
        marker="ul.list_review",
        reading="stripped",
        seam="</li>",
    ),
    fields=_kakaomap_fields,
    stop_rule=TargetReviewsRule(),
    cumulative=True,
    drop_empty=True,
    dedup_keys=("date", "content"),
)

NAVERMAP = Site(
    name="navermap",
    layout=Layout(
        item="li.place_apply_pui.EjjAW",
        rating="div.pui__6abRMf",
        date_within="div.Vk05k span.pui__gfuUIT",
        date="span.pui__blind",
        content="div.pui__vn15t2",
        tag="div.pui__-0Ter1 span.pui__V8F9nN",
        tag_value="em",
        more="a",
        more_label=fields.MORE,
        reading="raw",
        seam="</li>",
    ),
    columns=ALL_COLUMNS,
    fields=_navermap_fields,
    stop_rule=MinItemsRule(),
    drop_empty=True,
)

DININGCODE = Site(
    name="diningcode",
    layout=Layout(
        item=".latter-graph",
        rating=".total_score",
        date=".date",
        content=".review_contents",
        marker="#div_more_review",
        more="#div_more_review",
        more_button=".More__Review__Button",
        reading="rendered",
        seam="</div>",
    ),
    fields=_diningcode_fields,
    item_error=_diningcode_error,
    stop_rule=ButtonExhaustedRule(),
)

BUILT_IN_SITES = (DININGCODE, KAKAOMAP, NAVERMAP)


def filter_by_sites(df: DataFrame, sites: Sequence[Site] = BUILT_IN_SITES) -> DataFrame:
    return df.filter(col("site").isin([site.name for site in sites]))


def get_stop_rules(sites: Sequence[Site]) -> dict[str, StopRule]:
    return {site.name: site.stop_rule for site in sites}


def choose_sites(
    name: str | None, all_sites: bool, known_sites: Sequence[Site] = BUILT_IN_SITES
) -> list[Site]:
    """Return all known sites if `all_sites` is set, otherwise the site matching `name`."""
    matching_sites = [site for site in known_sites if site.name == name]
    if name is not None and not matching_sites:
        raise ValueError(
            f"Unknown site {name!r}. Choose from {', '.join(site.name for site in known_sites)}."
        )
    if not all_sites and not matching_sites:
        raise ValueError("No crawlers.")
    return list(known_sites) if all_sites else matching_sites


def register_sites(specs: Iterable[Row]) -> tuple[list[Site], dict[str, str]]:
    """Build sites from site_specs rows. Return the valid sites and an error message for each rejected spec."""
    sites, errors = [], {}
    for spec in specs:
        layout = Layout(
            spec.item_selector,
            spec.content_selector,
            spec.rating_selector,
            spec.date_selector,
        )
        dedup_keys = tuple(
            column for column in BASIC_COLUMNS if column in (spec.dedup_keys or ())
        )
        try:
            sites.append(
                Site(
                    spec.site, layout, drop_empty=spec.drop_empty, dedup_keys=dedup_keys
                )
            )
        except ValueError as exc:
            errors[spec.site] = str(exc)
    return sites, errors
