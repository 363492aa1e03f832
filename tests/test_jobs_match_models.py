"""Compare each HTML, CSV or JSON job with a sequential reference implementation on the same input tables."""

from functools import partial

import pytest

from tests.models import accounts, exports, pages, reviews
from tests.support import assert_same_rows

MODEL_BY_JOB = {
    "kakaomap_reviews": pages.kakaomap_reviews,
    "navermap_reviews": pages.navermap_reviews,
    "diningcode_reviews": pages.diningcode_reviews,
    "collect_all_sites": pages.collect_all_sites,
    "registered_site_reviews": pages.registered_site_reviews,
    "crawl_run_report": pages.crawl_run_report,
    "snapshot_progress": pages.snapshot_progress,
    "check_review_pages": pages.check_review_pages,
    "check_more_buttons": pages.check_more_buttons,
    "extract_review_items": pages.extract_review_items,
    "ingest_snapshots": pages.ingest_snapshots,
    "scan_snapshot_files": pages.scan_snapshot_files,
    "stream_kakaomap_reviews": pages.kakaomap_reviews,
    "stream_final_page_reviews": pages.stopped_final_page_reviews,
    "stream_page_health": pages.page_health,
    "consolidate_reviews": reviews.consolidate_reviews,
    "write_reviews_csv": exports.write_reviews_csv,
    "read_review_exports": exports.read_review_exports,
    "audit_review_exports": exports.audit_review_exports,
    "parse_user_requests": accounts.parse_user_requests,
    "validate_user_requests": accounts.validate_user_requests,
    "normalize_emails": accounts.normalize_emails,
    "account_service": accounts.account_service,
    "international_account_service": partial(
        accounts.account_service, log="intl_requests"
    ),
    "replay_user_commands": accounts.replay_user_commands,
    "read_user_stores": accounts.read_user_stores,
    "audit_user_stores": accounts.audit_user_stores,
    "reconcile_user_stores": accounts.reconcile_user_stores,
    "write_user_store": accounts.write_user_store,
    "account_store_restart": accounts.account_store_restart,
    "stream_account_service": accounts.request_outcomes,
    "stream_request_rates": accounts.request_rates,
}


@pytest.mark.parametrize("job", MODEL_BY_JOB)
def test_job_matches_model(job, tables, result):
    assert_same_rows(result, MODEL_BY_JOB[job](tables))
