"""DuckDB SQL for the final results of some `streams` jobs, run on the input tables as a reference in tests."""

from platewise.plans.commands_sql import COMPLETE_COMMANDS, build_replay_ctes
from platewise.plans.ratings_sql import SAVED_ROWS
from platewise.plans.runs_sql import RUN_ENDS

RUN_STOPS = f"WITH {RUN_ENDS} SELECT site, run_id, stop_seq, reason FROM run_ends WHERE reason <> 'open'"

LISTING_RATINGS = f"""
WITH {SAVED_ROWS}
SELECT site, place_id, count(*) AS n_reviews, count(stars) AS n_rated, avg(stars) AS avg_stars,
       max(saved_at) AS last_saved_at
FROM reviews GROUP BY ALL"""

OUTCOMES_ON_ARRIVAL = f"""
WITH {COMPLETE_COMMANDS}, late AS (
    SELECT * FROM complete QUALIFY seq < max(seq) OVER (PARTITION BY email ORDER BY arrived_at, seq)
), on_time AS (
    SELECT * FROM complete ANTI JOIN late USING (seq)
), {build_replay_ctes("on_time")}
SELECT seq, op, email, outcome FROM replayed WHERE seq IS NOT NULL
UNION ALL
SELECT seq, op, email, 'late' FROM late"""

ACCOUNT_SESSIONS = f"""
WITH {COMPLETE_COMMANDS}, marked AS (
    SELECT *, issued_at > lag(issued_at) OVER (PARTITION BY email ORDER BY issued_at) + INTERVAL 30 MINUTES AS opens
    FROM complete
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY email ORDER BY issued_at) AS session_no FROM marked
)
SELECT email, min(issued_at) AS started_at, max(issued_at) AS ended_at, count(*) AS n_commands,
       count(*) FILTER (op = 'login') AS n_logins, count(*) FILTER (op <> 'login') AS n_changes
FROM numbered GROUP BY email, session_no"""
