"""Check findings against reference regexes, and that the ledger avoids rescans. All secrets are fake test values."""

import hashlib
import re
import time
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import jobs
from platewise.llm.secret_rules import BASE_RULES, DEFAULT_RULES
from platewise.llm.secret_scan import LEDGER_SCHEMA, scan_for_secrets
from platewise.sources.versions import AppendTable
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_prose,
    read_table_rows,
)
from tests.support import make_df, collect_rows, collect_tuples

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP" * 2
TOKEN_PARTS = ["eyJ", "eyJmade-up-", ".eyJmade-up-.", "made_up_" * 2, *"-. "]
VERSION_SCHEMA = "path string, revision int, text string"


def base_spans(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assign_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def finding_spans(row):
    return [tuple(finding.values()) for finding in row["findings"]]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TOKEN_PARTS), max_size=12).map("".join))
def test_detects_only_complete_jwts(text):
    (rule,) = (rule for rule in DEFAULT_RULES if rule.kind == "web_token")
    expected_matches = re.finditer(r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}", text)
    assert rule.spans(text) == [match.span() for match in expected_matches]


@pytest.mark.parametrize(
    "near_miss",
    ["eyJ-", "eyJmade-up-.eyJ.", "://a:", "token   ", "-----BEGIN ", f"{HEX[1:]} "],
)
def test_repeated_near_misses_do_not_cause_excessive_backtracking(near_miss):
    start_time = time.process_time()
    assert not any(rule.spans(near_miss * 100_000) for rule in DEFAULT_RULES)
    assert time.process_time() - start_time < 10


def test_edge_cases_match_reference_regexes(splitting_spark, out):
    texts = [
        f'🦄맛 API_Key" = "{HEX}" {ACCESS}',
        f"{ACCESS[:-1]} {HEX[:-1]} {HEX.upper()} password=seven77 password\t=eight888",
        "token=secret = hidden-by-a-failing-match",
        "to\u212aen=kelvin-sign \u017fecret=long-letter",
        f"{random_prose(0, 30_000)} passwd:{ACCESS}",
    ]
    rows = [
        *enumerate(texts),
        *((doc_id, texts[0]) for doc_id in range(100, 140)),
        *edge_case_rows(),
    ]
    actual = [
        (row["doc_id"], finding_spans(row))
        for row in collect_rows(
            scan_for_secrets(make_documents(splitting_spark, rows), out)
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, base_spans(text or "")) for doc_id, text in rows), key=repr
    )
    assert dict(actual)[0] == [("assign", 3, 47), ("hex", 15, 47), ("access", 49, 65)]


def test_detects_well_known_secret_formats(spark, out):
    text = "-----BEGIN RSA PRIVATE KEY----- db://me:madeup@host eyJmadeup00.eyJmadeup00.madeupmadeupmadeup"
    (row,) = collect_rows(scan_for_secrets(make_documents(spark, [(1, text)]), out))
    assert finding_spans(row) == [
        ("private_key", 0, 31),
        ("url_password", 34, 47),
        ("web_token", 52, 94),
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, out):
    ledger = AppendTable(out, LEDGER_SCHEMA)

    def scan(history, rules):
        findings_df = scan_for_secrets(
            make_df(spark, history, VERSION_SCHEMA), out, ["path", "revision"], rules
        )
        return collect_tuples(findings_df, "path", "revision", "findings.kind")

    def read_applied_rules(batch_id):
        return [
            row["applied"] for row in collect_rows(ledger.read_versions([batch_id]))
        ]

    history = [("a", 1, HEX), ("a", 2, "cleaned up"), ("copy", 1, HEX)]
    assert scan(history, BASE_RULES) == [
        ("a", 1, ["hex"]),
        ("a", 2, []),
        ("copy", 1, ["hex"]),
    ]
    assert read_applied_rules(0) == [[rule.version for rule in BASE_RULES]] * 2

    assert scan([("moved", 3, HEX)], BASE_RULES) == [("moved", 3, ["hex"])]
    assert ledger.versions.committed() == [0]

    ledger.versions[1].write(
        make_df(spark, [(b"left by a scan that broke off", [], [])], LEDGER_SCHEMA)
    )
    stricter_rule = replace(BASE_RULES[2], min_chars=40)
    assert scan(history, [*BASE_RULES[:2], stricter_rule]) == [
        ("a", 1, []),
        ("a", 2, []),
        ("copy", 1, []),
    ]
    assert read_applied_rules(1) == [[stricter_rule.version]] * 2


def test_blobs_with_different_pending_rules_are_each_scanned_once(splitting_spark, out):
    def scan(rows, rules):
        findings_df = scan_for_secrets(
            make_documents(splitting_spark, rows), out, rules=rules
        )
        return collect_tuples(findings_df, "doc_id", "findings.kind")

    scan([(0, f"0 {HEX}")], BASE_RULES[:2])
    rows = [(i if i < 20 else None, f"{i} {HEX}") for i in range(40)]
    rows += [(None, f"1 {HEX}"), (50, f"2 {HEX}"), (3, f"3 {HEX}")]
    assert scan(rows, BASE_RULES) == sorted(
        ((doc_id, ["hex"]) for doc_id, _ in rows), key=repr
    )
    new_entries = collect_rows(AppendTable(out, LEDGER_SCHEMA).read_versions([1]))
    assert sorted(len(row["applied"]) for row in new_entries) == [1] + [3] * 39


def test_empty_input_returns_no_rows(spark, out):
    assert collect_rows(scan_for_secrets(make_documents(spark, []), out)) == []


def test_job_matches_reference_regexes(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(sample_dir, "documents")
    }
    report = collect_rows(jobs.secret_scan(spark, sample_dir))
    assert len(report) == len(texts) and any(row["spans"] for row in report)
    for row in report:
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in base_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{rule.kind}"]
            == sum(span.startswith(rule.kind) for span in expected_spans)
            for rule in BASE_RULES
        )
