"""DuckDB SQL equivalents of the exact `usage` reports, run on the input tables as a reference in tests."""

from platewise.plans.commands_sql import REPLAYED_LOG
from platewise.plans.items_sql import SPACE

DAILY_ACCOUNT_ACTIVITY = f"""
WITH {REPLAYED_LOG}, days AS (
    SELECT issued_at::DATE AS activity_day,
           count(*) FILTER (outcome = 'ok' AND op = 'register') AS n_registered,
           count(*) FILTER (outcome = 'ok' AND op = 'delete') AS n_deleted,
           count(*) FILTER (outcome = 'ok' AND op = 'update_password') AS n_password_changes,
           count(*) FILTER (outcome = 'ok' AND op = 'login') AS n_logins,
           count(*) FILTER (outcome <> 'ok' AND op = 'login') AS n_failed_logins,
           count(DISTINCT email) FILTER (outcome = 'ok' AND op = 'login') AS n_active
    FROM replayed WHERE seq IS NOT NULL GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM user_accounts)
           + sum(n_registered - n_deleted) OVER (ORDER BY activity_day))::BIGINT AS n_accounts
FROM days"""

SIGNUP_RETENTION = f"""
WITH {REPLAYED_LOG}, weekly AS (
    SELECT *, date_trunc('week', issued_at)::DATE AS monday FROM replayed WHERE seq IS NOT NULL
), new_users AS (
    SELECT email, arg_min(monday, seq) AS cohort_week FROM weekly ANTI JOIN user_accounts USING (email)
    WHERE op = 'register' AND outcome = 'ok' GROUP BY email
), user_weeks AS (
    SELECT *, unnest(range(((SELECT max(monday) FROM weekly) - cohort_week) // 7 + 1))::INT AS weeks_since
    FROM new_users
), logins AS (
    SELECT DISTINCT email, monday FROM weekly WHERE op = 'login' AND outcome = 'ok'
)
SELECT cohort_week, weeks_since, count(*) AS n_users, count(monday) AS n_active, n_active / n_users AS active_share
FROM user_weeks u LEFT JOIN logins l ON l.email = u.email AND monday = cohort_week + 7 * weeks_since
GROUP BY cohort_week, weeks_since"""

FAILED_LOGIN_STREAKS = f"""
WITH {REPLAYED_LOG}, logins AS (
    SELECT *, lead(outcome) OVER account AS following,
           row_number() OVER account - row_number() OVER (PARTITION BY email, outcome ORDER BY seq) AS series
    FROM replayed WHERE op = 'login' WINDOW account AS (PARTITION BY email ORDER BY seq)
)
SELECT email, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(issued_at, seq) AS started_at,
       count(*) AS n_failures, count(DISTINCT password) AS n_passwords, last(following ORDER BY seq) AS next_outcome
FROM logins WHERE outcome = 'bad_password' GROUP BY email, series HAVING count(*) >= 5"""

CHANGES_WITHOUT_LOGIN = f"""
WITH {REPLAYED_LOG}
SELECT c.seq, c.op, c.email, c.issued_at, l.seq AS last_login_seq, l.issued_at AS last_login_at
FROM (SELECT * FROM replayed WHERE outcome = 'ok' AND op IN ('update_password', 'delete')) c
ASOF LEFT JOIN (SELECT * FROM replayed WHERE outcome = 'ok' AND op = 'login') l ON c.email = l.email AND c.seq > l.seq
WHERE l.seq IS NULL OR c.issued_at > l.issued_at + INTERVAL 30 MINUTES"""

EMAIL_CASE_COLLISIONS = """
WITH accounts AS (
    SELECT email, translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_email,
           a.username, count(DISTINCT seq) AS n_commands
    FROM user_accounts a LEFT JOIN user_commands USING (email) GROUP BY ALL
)
SELECT email, folded_email, username, count(*) OVER alike AS n_accounts, n_commands,
       row_number() OVER (alike ORDER BY n_commands DESC, email) = 1 AS is_primary
FROM accounts WINDOW alike AS (PARTITION BY folded_email) QUALIFY n_accounts > 1"""

WEAK_PASSWORD_ACCOUNTS = f"""
WITH accounts AS (
    SELECT *, count(*) OVER (PARTITION BY password) AS n_sharing,
           [translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR text IN [password, username, email, split_part(email, '@', 1)]] AS folded
    FROM user_accounts
)
SELECT email,
       [flaw FOR flaw IN [if(regexp_full_match(password, '{SPACE}*'), 'blank', NULL),
                          if(length(password) < 8, 'short', NULL),
                          if(list_contains(folded[2:], folded[1]), 'own_name', NULL),
                          if(n_sharing > 1, 'shared', NULL)] IF flaw IS NOT NULL] AS weaknesses,
       n_sharing
FROM accounts WHERE len(weaknesses) > 0"""
