"""Reference model for the published review table. Consolidates the observations of each review across sources."""

import re
from datetime import date

from tests.models import exports, pages
from tests.support import group_rows, pick

TEXT_COLUMNS = "rating date_text content visit_time reservation wait_time"


def parse_stars(rating):
    return (
        float(rating)
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", rating) and float(rating) <= 5
        else None
    )


def parse_day(text):
    match = re.match(r"([0-9]{4})[.년] *([0-9]{1,2})[.월] *([0-9]{1,2})(?![0-9])", text)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def review_observations(tables):
    def make_observation(row, source, observed_at, *position_columns):
        fields = {
            name: {"date_text": row.get("date"), **row}[name] or ""
            for name in TEXT_COLUMNS.split()
        }
        recency = (
            observed_at,
            row["run_id"],
            source,
            [-row[name] for name in position_columns],
        )
        return {
            **pick(row, "site place_id run_id"),
            **fields,
            "source": source,
            "time": observed_at,
            "recency": recency,
        }

    written_at = {file["run_id"]: file["written_at"] for file in tables["export_files"]}
    captured_at = {
        (page["run_id"], page["snapshot_seq"]): page["captured_at"]
        for page in tables["snapshots"]
    }
    for row in tables["saved_reviews"]:
        yield make_observation(row, "saved", row["saved_at"], "row_no")
    for row in exports.read_review_exports(tables):
        yield make_observation(row, "export", written_at[row["run_id"]], "row_no")
    for row in pages.collect_all_sites(tables):
        yield make_observation(
            row,
            "pages",
            captured_at[row["run_id"], row["snapshot_seq"]],
            "snapshot_seq",
            "item_pos",
        )


def consolidate_reviews(tables):
    for observations in group_rows(
        review_observations(tables), "site place_id date_text content"
    ).values():
        latest = max(observations, key=lambda row: row["recency"])
        yield {
            **pick(latest, f"site place_id {TEXT_COLUMNS}"),
            "stars": parse_stars(latest["rating"]),
            "review_day": parse_day(latest["date_text"]),
            "last_run_id": latest["run_id"],
            "first_seen": min(row["time"] for row in observations),
            "last_seen": latest["time"],
            "n_runs": len({row["run_id"] for row in observations}),
            "sources": sorted({row["source"] for row in observations}),
        }
