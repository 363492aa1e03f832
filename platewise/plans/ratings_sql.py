"""DuckDB SQL reference queries for the `ratings` reports. Tests compare both on the same input tables."""

from platewise.plans.items_sql import SPACE

SAVED_ROWS = r"""
saved_texts AS (
    SELECT DISTINCT run_id, row_no, site, place_id, saved_at,
           coalesce(COLUMNS(['rating', 'date_text', 'content', 'visit_time', 'reservation', 'wait_time']), '')
    FROM saved_reviews
), saved AS (
    SELECT * EXCLUDE (ymd),
           CASE WHEN regexp_full_match(rating, '[0-9]+(\.[0-9]+)?') AND try_cast(rating AS DOUBLE) <= 5
                THEN try_cast(rating AS DOUBLE) END AS stars,
           try_cast(nullif(ymd.y, '0000') || '-' || ymd.m || '-' || ymd.d AS DATE) AS review_day
    FROM (SELECT *, regexp_extract(date_text, '^([0-9]{4})[.년] *([0-9]{1,2})[.월] *([0-9]{1,2})(?:[^0-9]|$)',
                                   ['y', 'm', 'd']) AS ymd FROM saved_texts)
), reviews AS (
    SELECT *, min(saved_at) OVER review AS first_seen FROM saved
    WINDOW review AS (PARTITION BY site, place_id, date_text, content)
    QUALIFY row_number() OVER (review ORDER BY saved_at DESC, run_id DESC, row_no) = 1
)"""

PLACE_RATING_SUMMARY = f"""
WITH {SAVED_ROWS}
SELECT place_id, coalesce(reviews.site, 'all') AS site, count(*) AS n_reviews, count(stars) AS n_rated,
       avg(stars) AS avg_stars, median(stars) AS median_stars,
       count(*) FILTER (stars <= 2) AS n_low, count(*) FILTER (stars >= 4) AS n_high
FROM reviews WHERE reviews.site IN ('kakaomap', 'navermap', 'diningcode') GROUP BY place_id, ROLLUP (reviews.site)"""

MONTHLY_RATING_TREND = f"""
WITH {SAVED_ROWS}, months AS (
    SELECT place_id, date_trunc('month', review_day)::DATE AS review_month, count(*) AS n_reviews,
           count(stars) AS n_rated, avg(stars) AS avg_stars, sum(stars) AS all_stars
    FROM reviews WHERE review_day IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (all_stars), sum(all_stars) OVER recent / sum(n_rated) OVER recent AS avg_stars_3m,
       (sum(n_reviews) OVER (PARTITION BY place_id ORDER BY review_month))::BIGINT AS n_reviews_total
FROM months WINDOW recent AS (PARTITION BY place_id ORDER BY review_month RANGE INTERVAL 2 MONTHS PRECEDING)"""

VISIT_TAG_RATINGS = f"""
WITH {SAVED_ROWS}
SELECT concat_ws(',', if(grouping(r.visit_time) = 0, 'visit_time', NULL),
                 if(grouping(r.reservation) = 0, 'reservation', NULL),
                 if(grouping(r.wait_time) = 0, 'wait_time', NULL)) AS grouped_by,
       coalesce(r.visit_time, '*') AS visit_time, coalesce(r.reservation, '*') AS reservation,
       coalesce(r.wait_time, '*') AS wait_time, count(*) AS n_reviews, count(stars) AS n_rated, avg(stars) AS avg_stars
FROM reviews r WHERE site = 'navermap' GROUP BY CUBE (r.visit_time, r.reservation, r.wait_time) HAVING count(*) > 0"""

LATEST_REVIEWS_PER_PLACE = f"""
WITH {SAVED_ROWS}
SELECT place_id,
       (row_number() OVER (PARTITION BY place_id ORDER BY review_day DESC, site, content, date_text))::INT
           AS review_rank,
       site, review_day, stars, content
FROM reviews WHERE content <> '' AND review_day IS NOT NULL QUALIFY review_rank <= 10"""

CROSS_SITE_REVIEWS = f"""
WITH {SAVED_ROWS}
SELECT place_id, regexp_replace(content, '{SPACE}', '', 'g') AS text_key, list(DISTINCT site ORDER BY site) AS sites,
       count(*) AS n_reviews, min(review_day) AS first_day, min(stars) AS min_stars, max(stars) AS max_stars
FROM reviews WHERE length(text_key) >= 20 GROUP BY ALL HAVING count(DISTINCT site) > 1"""

RATING_KEYWORDS = rf"""
WITH {SAVED_ROWS}, totals AS (
    SELECT site, count(*) FILTER (stars >= 4) AS all_high, count(*) FILTER (stars <= 2) AS all_low
    FROM reviews GROUP BY site
), counts AS (
    SELECT site, word, count(*) FILTER (stars >= 4) AS n_high, count(*) FILTER (stars <= 2) AS n_low
    FROM (SELECT site, stars, unnest(list_distinct(regexp_extract_all(
              translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{{L}}\p{{Nd}}]+'
          ))) AS word FROM reviews)
    GROUP BY ALL
)
SELECT counts.*, ((n_high + 1) / (all_high + 2)) / ((n_low + 1) / (all_low + 2)) AS lift
FROM counts JOIN totals USING (site) WHERE n_high + n_low >= 5"""

LINKED_PLACE_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT place_id, regexp_replace(content, '{SPACE}', '', 'g') AS text_key FROM saved_reviews
), shared AS (
    SELECT place_id, min(place_id) OVER (PARTITION BY text_key) AS hub FROM uses WHERE length(text_key) >= 20
    QUALIFY count(*) OVER (PARTITION BY text_key) > 1
), links AS (
    SELECT place_id AS one, hub AS other FROM shared UNION SELECT hub, place_id FROM shared
), reached (place_id, origin) AS (
    SELECT DISTINCT place_id, place_id FROM uses
    UNION
    SELECT other, origin FROM reached JOIN links ON one = place_id WHERE origin < other
), members AS (
    SELECT place_id, min(origin) AS group_id FROM reached GROUP BY place_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM shared WHERE shared.place_id = members.place_id) AS n_shared_texts
FROM members"""
