"""Compare each job that has a SQL equivalent with DuckDB's result on the same input tables."""

import pytest

from platewise.cli import JOBS
from platewise.plans import (
    commands_sql,
    items_sql,
    ratings_sql,
    recrawls_sql,
    runs_sql,
    streams_sql,
    usage_sql,
)
from tests.support import assert_same_rows

SQL_BY_JOB = {
    **{
        name.lower(): sql
        for module in (
            commands_sql,
            items_sql,
            ratings_sql,
            recrawls_sql,
            runs_sql,
            usage_sql,
        )
        for name, sql in vars(module).items()
        if name.lower() in JOBS
    },
    "stream_run_cutoffs": streams_sql.RUN_STOPS,
    "stream_place_ratings": streams_sql.LISTING_RATINGS,
    "stream_late_commands": streams_sql.OUTCOMES_ON_ARRIVAL,
    "stream_user_table": commands_sql.USERS_AFTER_COMMANDS,
    "stream_account_sessions": streams_sql.ACCOUNT_SESSIONS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(job, tables, result):
    assert_same_rows(result, tables.query(SQL_BY_JOB[job]))
