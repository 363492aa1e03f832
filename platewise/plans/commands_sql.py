"""DuckDB SQL reference queries for the `commands` jobs. Tests compare both on the same input tables."""

COMPLETE_COMMANDS = """
complete AS (
    SELECT DISTINCT * FROM user_commands WHERE email IS NOT NULL AND CASE op
        WHEN 'register' THEN password IS NOT NULL AND username IS NOT NULL
        WHEN 'login' THEN password IS NOT NULL
        WHEN 'update_password' THEN new_password IS NOT NULL
        WHEN 'delete' THEN true END
)"""


def build_replay_ctes(commands: str) -> str:
    """Build CTEs that compute the outcome and account state for each row of `commands` and each initial account."""
    return f"""
log AS (
    SELECT *, 'register' AS op FROM user_accounts UNION ALL BY NAME SELECT * FROM {commands}
), looked_up AS (
    SELECT *, coalesce(lag(CASE WHEN op IN ('register', 'delete') THEN op END IGNORE NULLS)
                       OVER (PARTITION BY email ORDER BY seq NULLS FIRST) = 'register', false) AS existed
    FROM log
), carried AS (
    SELECT *, last_value(CASE WHEN op = 'register' AND NOT existed THEN password
                              WHEN op = 'update_password' AND existed THEN new_password END IGNORE NULLS)
                  OVER account AS account_password,
           last_value(CASE WHEN op = 'register' AND NOT existed THEN username END IGNORE NULLS)
               OVER account AS account_username
    FROM looked_up WINDOW account AS (PARTITION BY email ORDER BY seq NULLS FIRST)
), replayed AS (
    SELECT *, CASE WHEN op = 'register' THEN if(existed, 'exists', 'ok') WHEN NOT existed THEN 'not_found'
                   WHEN op = 'login' AND password <> account_password THEN 'bad_password' ELSE 'ok' END AS outcome
    FROM carried
)"""


REPLAYED_LOG = f"{COMPLETE_COMMANDS}, {build_replay_ctes('complete')}"

LOOKUP_USERS = """
SELECT email, a.email IS NOT NULL AS found, a.password, a.username, count(DISTINCT seq) AS n_commands
FROM user_commands LEFT JOIN user_accounts a USING (email) WHERE email IS NOT NULL GROUP BY ALL"""

CHECK_LOGINS = f"""
WITH {COMPLETE_COMMANDS}
SELECT seq, email,
       CASE WHEN a.email IS NULL THEN 'not_found' WHEN a.password = c.password THEN 'ok'
            ELSE 'bad_password' END AS outcome,
       if(outcome = 'ok', a.username, NULL) AS username
FROM complete c LEFT JOIN user_accounts a USING (email) WHERE op = 'login'"""

REGISTER_USERS = f"""
WITH {COMPLETE_COMMANDS}
SELECT seq, email, if(a.email IS NULL AND row_number() OVER batch = 1, 'ok', 'exists') AS outcome,
       coalesce(a.password, first(c.password) OVER batch) AS stored_password,
       coalesce(a.username, first(c.username) OVER batch) AS stored_username
FROM complete c LEFT JOIN user_accounts a USING (email) WHERE op = 'register'
WINDOW batch AS (PARTITION BY email ORDER BY seq)"""

UPDATE_PASSWORDS = f"""
WITH {COMPLETE_COMMANDS}
SELECT seq, email, if(a.email IS NULL, 'not_found', 'ok') AS outcome,
       if(a.email IS NULL, NULL, first(new_password) OVER (PARTITION BY email ORDER BY seq DESC)) AS stored_password,
       a.username AS stored_username
FROM complete LEFT JOIN user_accounts a USING (email) WHERE op = 'update_password'"""

DELETE_USERS = f"""
WITH {COMPLETE_COMMANDS}, deletes AS (
    SELECT seq, email, row_number() OVER (PARTITION BY email ORDER BY seq) AS attempt FROM complete WHERE op = 'delete'
)
SELECT seq, d.email, if(a.email IS NULL, 'not_found', 'ok') AS outcome, password, username
FROM deletes d LEFT JOIN user_accounts a ON a.email = d.email AND attempt = 1"""

UPSERT_USERS = f"""
WITH {COMPLETE_COMMANDS}, records AS (
    SELECT * FROM complete WHERE op = 'register' QUALIFY seq = max(seq) OVER (PARTITION BY email)
)
SELECT email, coalesce(r.password, a.password) AS password, coalesce(r.username, a.username) AS username,
       seq AS last_seq,
       CASE WHEN seq IS NULL THEN 'kept' WHEN a.email IS NULL THEN 'inserted' ELSE 'replaced' END AS change
FROM records r FULL JOIN user_accounts a USING (email)"""

REPLAY_USER_COMMANDS = f"""
WITH {REPLAYED_LOG}
SELECT DISTINCT seq, c.op, c.email, coalesce(r.outcome, 'invalid') AS outcome,
       if(r.outcome = 'ok', account_password, NULL) AS password,
       if(r.outcome = 'ok', account_username, NULL) AS username
FROM user_commands c LEFT JOIN replayed r USING (seq)"""

USERS_AFTER_COMMANDS = f"""
WITH {REPLAYED_LOG}
SELECT email, account_password AS password, account_username AS username, seq AS last_seq
FROM replayed WHERE outcome = 'ok' AND op <> 'login'
QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq DESC NULLS LAST) = 1 AND op <> 'delete'"""

ACCOUNT_HISTORY = f"""
WITH {REPLAYED_LOG}
SELECT email, count(*) FILTER (op <> 'delete') OVER account AS version_no,
       account_password AS password, account_username AS username, seq AS from_seq, lead(seq) OVER account AS to_seq,
       if(seq IS NULL, 'initial', op) AS started_by, lead(op) OVER account AS ended_by
FROM replayed WHERE outcome = 'ok' AND op <> 'login'
WINDOW account AS (PARTITION BY email ORDER BY seq NULLS FIRST) QUALIFY op <> 'delete'"""
