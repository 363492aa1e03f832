"""DuckDB SQL equivalents of the `runs` jobs, run on the input tables as a reference in tests."""

RUN_ENDS = """
rounds AS (
    SELECT DISTINCT site, run_id, snapshot_seq, more_visible,
           coalesce(n_items, 0)::BIGINT AS n_items, greatest(coalesce(n_new, 0), 0) AS n_new
    FROM load_rounds WHERE site IN ('kakaomap', 'navermap', 'diningcode')
), counted AS (
    SELECT *, row_number() OVER run AS n_rounds, (sum(n_new) OVER run)::BIGINT AS n_collected,
           count(*) FILTER (n_new = 0) OVER (run ROWS 7 PRECEDING) = 8 AS no_growth,
           count(*) FILTER (more_visible IS NOT TRUE) OVER (run ROWS 2 PRECEDING) = 3 AS no_link
    FROM rounds WINDOW run AS (PARTITION BY site, run_id ORDER BY snapshot_seq)
), decided AS (
    SELECT *, CASE site
        WHEN 'kakaomap' THEN CASE WHEN n_collected >= 500 THEN 'target' WHEN no_growth THEN 'stalled' END
        WHEN 'navermap' THEN CASE WHEN n_items >= 570 THEN 'target' WHEN no_link THEN 'stalled' END
        ELSE CASE WHEN snapshot_seq >= 1000 THEN 'cap' WHEN more_visible IS NULL THEN 'failed'
                  WHEN NOT more_visible THEN 'exhausted' END
    END AS stop
    FROM counted
), run_ends AS (
    SELECT site, run_id, snapshot_seq AS stop_seq, coalesce(stop, 'open') AS reason, n_items, n_collected, n_rounds
    FROM decided WINDOW run AS (PARTITION BY site, run_id)
    QUALIFY snapshot_seq = coalesce(min(snapshot_seq) FILTER (stop IS NOT NULL) OVER run, max(snapshot_seq) OVER run)
)"""

CUTOFF_ON_GROWTH = f"""
WITH {RUN_ENDS} SELECT run_id, stop_seq, reason, n_collected, n_rounds FROM run_ends WHERE site = 'kakaomap'"""

CUTOFF_ON_LOADED = f"""
WITH {RUN_ENDS} SELECT run_id, stop_seq, reason, n_items, n_rounds FROM run_ends WHERE site = 'navermap'"""

CUTOFF_ON_EXHAUSTED = f"""
WITH {RUN_ENDS} SELECT run_id, stop_seq, reason, n_items, n_rounds FROM run_ends WHERE site = 'diningcode'"""

STOP_RULE_TUNING = f"""
WITH {RUN_ENDS}, trials AS (
    SELECT site, run_id, n_rounds, patience::INT AS patience,
           if(site = 'kakaomap', n_collected, greatest(n_items, 0)) AS gained,
           gained >= if(site = 'kakaomap', 500, 570) AS on_target,
           count(*) FILTER (if(site = 'kakaomap', n_new = 0, more_visible IS NOT TRUE))
               OVER (PARTITION BY site, run_id, patience ORDER BY snapshot_seq ROWS patience - 1 PRECEDING)
               = patience AS stalled
    FROM (SELECT *, unnest(range(1, 9)) AS patience FROM counted WHERE site <> 'diningcode')
), trial_ends AS (
    SELECT * FROM trials WINDOW trial AS (PARTITION BY site, run_id, patience)
    QUALIFY n_rounds = coalesce(min(n_rounds) FILTER (on_target OR stalled) OVER trial, max(n_rounds) OVER trial)
)
SELECT site, patience, count(*) AS n_runs, count(*) FILTER (on_target) AS n_target,
       count(*) FILTER (stalled AND NOT on_target) AS n_stalled,
       sum(n_rounds)::BIGINT AS total_rounds, sum(gained)::BIGINT AS total_yield
FROM trial_ends GROUP BY ALL"""

RUN_REVIEW_COUNTS = """
SELECT run_id, r.site, r.place_id, count(DISTINCT row_no) AS n_reviews,
       count(DISTINCT row_no) FILTER (rating <> '') AS n_rated
FROM crawl_runs r LEFT JOIN saved_reviews USING (run_id) GROUP BY ALL"""

RECRAWL_DUE_LISTINGS = """
WITH last_runs AS (
    SELECT site, place_id, run_id AS last_run_id, url,
           ((max(started_at) OVER ())::DATE - started_at::DATE)::INT AS days_since
    FROM crawl_runs QUALIFY row_number() OVER (PARTITION BY site, place_id ORDER BY started_at DESC, run_id DESC) = 1
), counts AS (
    SELECT site, place_id, count(DISTINCT (coalesce(date_text, ''), coalesce(content, ''))) AS n
    FROM saved_reviews GROUP BY ALL
)
SELECT last_runs.*, coalesce(n, 0) AS n_reviews,
       row_number() OVER (PARTITION BY site ORDER BY coalesce(n, 0) DESC, days_since DESC, place_id) AS queue_pos
FROM last_runs LEFT JOIN counts USING (site, place_id) WHERE days_since > 30"""

TRACE_CRAWL_RUNS = """
WITH mentions AS (
    SELECT site, run_id, 'export_files' AS name FROM export_files
    UNION SELECT site, run_id, 'load_rounds' FROM load_rounds
    UNION SELECT site, run_id, 'review_items' FROM review_items
    UNION SELECT site, run_id, 'saved_reviews' FROM saved_reviews
    UNION SELECT site, run_id, 'snapshots' FROM snapshots
), traces AS (
    SELECT site, run_id, list(name ORDER BY name) AS holders FROM mentions GROUP BY ALL
)
SELECT site, run_id,
       CASE WHEN started_at IS NULL THEN 'not_started' WHEN holders IS NULL THEN 'no_rows' ELSE 'ok' END AS status,
       coalesce(holders, []) AS found_in
FROM crawl_runs FULL JOIN traces USING (site, run_id)"""
