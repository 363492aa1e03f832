"""DuckDB SQL equivalents of the exact `recrawls` jobs, run on the input tables as a reference in tests."""

from platewise.plans.items_sql import KAKAOMAP_ITEMS
from platewise.plans.ratings_sql import SAVED_ROWS

APPEND_NEW_REVIEWS = f"""
WITH {KAKAOMAP_ITEMS}
SELECT place_id, date, content, rating, run_id, captured_at FROM kakaomap_items i
WHERE NOT EXISTS (
    SELECT 1 FROM saved_reviews s WHERE s.site = 'kakaomap' AND s.place_id = i.place_id
    AND coalesce(s.date_text, '') = i.date AND s.content = i.content)
QUALIFY row_number() OVER (PARTITION BY place_id, date, content
                           ORDER BY captured_at, run_id, snapshot_seq, item_pos) = 1"""

MERGE_RECRAWLED_REVIEWS = f"""
WITH {SAVED_ROWS}
SELECT site, place_id, date_text, content, rating, run_id AS last_run_id, first_seen, saved_at AS last_seen
FROM reviews"""

RECRAWL_CHANGES = f"""
WITH {SAVED_ROWS}, pairs AS (
    SELECT site, place_id, run_id,
           lag(run_id) OVER (PARTITION BY site, place_id ORDER BY max(saved_at), run_id) AS prev_run_id
    FROM saved GROUP BY site, place_id, run_id QUALIFY prev_run_id IS NOT NULL
), crawled AS (
    SELECT site, place_id, run_id AS seen_in, date_text, content, arg_min(rating, row_no) AS rating
    FROM saved GROUP BY ALL
), newer AS (
    SELECT pairs.*, date_text, content, rating AS new_rating
    FROM pairs JOIN crawled USING (site, place_id) WHERE seen_in = run_id
), older AS (
    SELECT pairs.*, date_text, content, rating AS old_rating
    FROM pairs JOIN crawled USING (site, place_id) WHERE seen_in = prev_run_id
)
SELECT site, place_id, run_id, date_text, content, prev_run_id,
       CASE WHEN old_rating IS NULL THEN 'added' WHEN new_rating IS NULL THEN 'removed' ELSE 'rerated' END AS change,
       old_rating, new_rating
FROM newer FULL JOIN older USING (site, place_id, run_id, prev_run_id, date_text, content)
WHERE old_rating IS DISTINCT FROM new_rating"""

TYPED_REVIEWS = f"""
WITH {SAVED_ROWS}
SELECT run_id, row_no, site, place_id, stars, review_day,
       CASE WHEN rating = '' THEN 'missing' WHEN stars IS NULL THEN 'unreadable' ELSE 'ok' END AS rating_status,
       CASE WHEN date_text = '' THEN 'missing' WHEN review_day IS NULL THEN 'unreadable' ELSE 'ok' END AS date_status,
       content
FROM saved"""

UNREADABLE_REVIEW_VALUES = f"""
WITH {SAVED_ROWS}, unreadable AS (
    SELECT site, saved_at, 'rating' AS field, rating AS text FROM saved WHERE stars IS NULL
    UNION ALL
    SELECT site, saved_at, 'date_text', date_text FROM saved WHERE review_day IS NULL
)
SELECT site, field, translate(text, '012345678', '999999999') AS shape, count(*) AS n_rows, min(text) AS example,
       min(saved_at) AS first_saved_at, max(saved_at) AS last_saved_at
FROM unreadable WHERE text <> '' GROUP BY ALL"""

RESOLVE_REVIEW_DATES = f"""
WITH {SAVED_ROWS}, readings AS (
    SELECT *, (saved_at + INTERVAL 9 HOURS)::DATE AS visit_day,
           visit_day - CASE date_text WHEN '오늘' THEN 0 WHEN '어제' THEN 1
               ELSE try_cast(regexp_extract(date_text, '^([0-9]{{1,3}})일 *전$', 1) AS INT) END AS counted_back,
           regexp_extract(date_text, '^([0-9]{{1,2}})월 *([0-9]{{1,2}})일', ['m', 'd']) AS md
    FROM saved
), completed AS (
    SELECT *, try_cast(concat_ws('-', year(visit_day), md.m, md.d) AS DATE) AS this_year,
           if(this_year <= visit_day, this_year,
              try_cast(concat_ws('-', year(visit_day) - 1, md.m, md.d) AS DATE)) AS with_year
    FROM readings
)
SELECT run_id, row_no, site, place_id, date_text, coalesce(c.review_day, counted_back, with_year) AS review_day,
       CASE WHEN c.review_day IS NOT NULL THEN 'full' WHEN counted_back IS NOT NULL THEN 'relative'
            WHEN with_year IS NOT NULL THEN 'yearless' ELSE 'none' END AS basis
FROM completed c"""
