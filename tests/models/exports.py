"""Reference model for the CSV export jobs. Parses files character by character."""

import re

from tests.support import deduplicate_rows, pick

BOM = "\N{BYTE ORDER MARK}"
COLUMNS = ["rating", "date", "content", "visit_time", "reservation", "wait_time"]
HEADERS = {"kakaomap": COLUMNS[:3], "navermap": COLUMNS, "diningcode": COLUMNS[:3]}


def read_csv(text):
    """Parse CSV text into records. Return None if a quote is misplaced or unterminated."""
    records = []
    fields = []
    field = []
    state = "start"
    for char in [*re.findall(r"(?s)\r\n|.", text), "\n"]:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            field += [char] if char != '"' else []
        elif char == '"' and state != "plain":
            field += ['"'] if state == "closed" else []
            state = "quoted"
        elif char in (",", "\n", "\r\n"):
            if char == "," or fields or state != "start":
                fields.append("".join(field))
            if char != "," and fields:
                records.append(fields)
                fields = []
            field, state = [], "start"
        elif char == '"' or state == "closed":
            return None
        else:
            field.append(char)
            state = "plain"
    return None if state == "quoted" else records


def validate_export(file):
    header = HEADERS.get(file["site"])
    if header is None or file["body"] is None:
        return "unknown_site" if header is None else "missing", None
    records = read_csv(file["body"].removeprefix(BOM))
    if not records:
        return "malformed" if records is None else "empty", None
    if records[0] != header:
        return "bad_header", None
    return (
        "ok" if all(len(record) == len(header) for record in records) else "bad_record"
    ), records[1:]


def audit_review_exports(tables):
    for file in tables["export_files"]:
        status, records = validate_export(file)
        n_bad_records = sum(
            len(record) != len(HEADERS[file["site"]]) for record in records or []
        )
        yield {
            **pick(file, "run_id site"),
            "status": status,
            "n_records": None if records is None else len(records),
            "n_bad_records": None if records is None else n_bad_records,
            "has_bom": (file["body"] or "").startswith(BOM),
        }


def read_review_exports(tables):
    for file in tables["export_files"]:
        status, records = validate_export(file)
        for row_no, record in enumerate(records if status == "ok" else []):
            yield {
                **pick(file, "run_id site place_id"),
                "row_no": row_no,
                **dict(zip(COLUMNS, record + [""] * 3)),
            }


def write_reviews_csv(tables):
    for row in deduplicate_rows(tables["saved_reviews"], "run_id row_no"):
        if row["site"] in HEADERS:
            fields = {
                name: row["date_text" if name == "date" else name] or ""
                for name in HEADERS[row["site"]]
            }
            yield {"site": row["site"], **dict.fromkeys(COLUMNS, ""), **fields}
