"""DuckDB SQL reference queries for the `items` jobs. Tests compare both on the same input tables."""

import unicodedata

SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"

_DIGITS = r"\p{Nd}(_?\p{Nd})*"
_FLOAT = rf"(?i)[+-]?(({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})(e[+-]?{_DIGITS})?|inf|infinity|nan)"
_ALL_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x20000))))
_DIGIT_VALUES = "".join(str(unicodedata.decimal(digit)) for digit in _ALL_DIGITS)


def _strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def _normalize_whitespace(text: str) -> str:
    return _strip(f"regexp_replace({text}, '{SPACE}+', ' ', 'g')")


_ITEMS = """
items AS (
    SELECT DISTINCT * REPLACE (
        [t FOR t IN coalesce(rating_texts, []) IF t IS NOT NULL] AS rating_texts,
        [t FOR t IN coalesce(date_texts, []) IF t IS NOT NULL] AS date_texts,
        [n FOR n IN coalesce(content_nodes, []) IF n IS NOT NULL] AS content_nodes,
        [t FOR t IN coalesce(visit_tags, []) IF t IS NOT NULL] AS visit_tags)
    FROM review_items
)"""

KAKAOMAP_ITEMS = f"""{_ITEMS},
kakaomap_items AS (
    SELECT run_id, snapshot_seq, item_pos, place_id, captured_at,
           coalesce([{_strip("t")} FOR t IN rating_texts
                     IF regexp_full_match({_strip("t")}, '{_FLOAT}')][1], '') AS rating,
           coalesce({_strip("date_texts[1]")}, '') AS date,
           coalesce(list_aggr(
               [{_strip("n.node_text")} FOR n, i IN content_nodes IF i IS DISTINCT FROM button], 'string_agg', ''
           ), '') AS content
    FROM (SELECT *, list_position([n.kind FOR n IN content_nodes], 'button') AS button FROM items)
    WHERE site = 'kakaomap' AND content <> ''
)"""

_DININGCODE_ITEMS = f"""{_ITEMS},
diningcode_items AS (
    SELECT *, {_strip("without_points")} AS score,
           CASE WHEN len(rating_texts) = 0 THEN 'no_score' WHEN len(date_texts) = 0 THEN 'no_date'
                WHEN NOT regexp_full_match(score, '{_FLOAT}') THEN 'bad_score' END AS error
    FROM (SELECT *, regexp_replace({_strip("rating_texts[1]")}, '점$', '') AS without_points FROM items)
    WHERE site = 'diningcode'
)"""

DEDUP_KAKAOMAP_ITEMS = f"""
WITH {KAKAOMAP_ITEMS}
SELECT run_id, snapshot_seq, item_pos, rating, date, content, count(*) OVER review AS n_seen
FROM kakaomap_items WINDOW review AS (PARTITION BY run_id, date, content)
QUALIFY row_number() OVER (review ORDER BY snapshot_seq, item_pos) = 1"""

UNSTABLE_KAKAOMAP_REVIEWS = f"""
WITH {KAKAOMAP_ITEMS}, shown AS (
    SELECT DISTINCT ON (run_id, date, content, snapshot_seq) * FROM kakaomap_items ORDER BY item_pos
), pages AS (
    SELECT DISTINCT run_id, snapshot_seq FROM review_items WHERE site = 'kakaomap'
), firsts AS (
    SELECT run_id, date, content, min(snapshot_seq) AS first_seq FROM shown GROUP BY ALL
), expected AS (
    SELECT firsts.*, snapshot_seq FROM firsts JOIN pages USING (run_id) WHERE snapshot_seq >= first_seq
)
SELECT run_id, date, content, first_seq, max(snapshot_seq) FILTER (rating IS NOT NULL) AS last_seq,
       arg_min(rating, snapshot_seq) AS first_rating, arg_max(rating, snapshot_seq) AS last_rating,
       count(DISTINCT rating) > 1 AS rerated, bool_or(rating IS NULL) AS vanished
FROM expected LEFT JOIN shown USING (run_id, date, content, snapshot_seq)
GROUP BY ALL HAVING rerated OR vanished"""

_TAG_TARGET = """
CASE WHEN contains(t.em_text, '방문') THEN 'visit_time' WHEN contains(t.em_text, '예약') THEN 'reservation'
     WHEN contains(t.span_text, '대기') THEN 'wait_time' ELSE 'none' END"""


def _last_tag(column: str) -> str:
    return f"coalesce([{_strip('t.em_text')} FOR t IN visit_tags IF {_TAG_TARGET} = '{column}'][-1], '') AS {column}"


CLEAN_NAVERMAP_ITEMS = rf"""
WITH {_ITEMS}
SELECT run_id, snapshot_seq, item_pos,
       coalesce(regexp_extract(rating_texts[1], '\p{{Nd}}+(\.\p{{Nd}}+)?'), '') AS rating,
       coalesce([{_strip("t")} FOR t IN date_texts IF contains(t, '년') AND contains(t, '월')][1], '') AS date,
       {_strip("unmarked")} AS content,
       {_last_tag("visit_time")}, {_last_tag("reservation")}, {_last_tag("wait_time")}
FROM (SELECT *, replace(list_aggr([n.node_text FOR n IN content_nodes], 'string_agg', ''), '더보기', '') AS unmarked
      FROM items)
WHERE site = 'navermap' AND content <> ''"""

CLEAN_DININGCODE_ITEMS = f"""
WITH {_DININGCODE_ITEMS}, nodes AS (
    SELECT *, count(*) FILTER (node.kind = 'br')
                  OVER (PARTITION BY run_id, snapshot_seq, item_pos ORDER BY node_no) AS line_no
    FROM (SELECT run_id, snapshot_seq, item_pos, unnest(content_nodes) AS node,
                 generate_subscripts(content_nodes, 1) AS node_no FROM diningcode_items)
), lines AS (
    SELECT run_id, snapshot_seq, item_pos, line_no,
           coalesce(string_agg(if(node.kind IN ('br', 'hidden'), '', node.node_text), '' ORDER BY node_no), '') AS line
    FROM nodes GROUP BY ALL
), texts AS (
    SELECT run_id, snapshot_seq, item_pos, string_agg({_normalize_whitespace("line")}, chr(10) ORDER BY line_no) AS shown
    FROM lines GROUP BY ALL
)
SELECT run_id, snapshot_seq, item_pos,
       try_cast(translate(score, '{_ALL_DIGITS}_', '{_DIGIT_VALUES}') AS DOUBLE) AS rating,
       {_normalize_whitespace("date_texts[1]")} AS date, coalesce({_strip("shown")}, '') AS content
FROM diningcode_items LEFT JOIN texts USING (run_id, snapshot_seq, item_pos) WHERE error IS NULL"""

REJECT_MALFORMED_RUNS = f"""
WITH {_DININGCODE_ITEMS}
SELECT run_id, snapshot_seq, item_pos, error, count(error) OVER run AS n_bad, count(*) OVER run AS n_items
FROM diningcode_items WINDOW run AS (PARTITION BY run_id)
QUALIFY error IS NOT NULL AND row_number() OVER (run ORDER BY error IS NULL, snapshot_seq, item_pos) = 1"""

SELECTOR_DRIFT_ALERTS = """
WITH daily AS (
    SELECT site, captured_at::DATE AS capture_day, field, count(*) AS n_items,
           count(*) FILTER (coalesce(size, 0) = 0) AS n_missing
    FROM (SELECT site, captured_at, unnest(['rating', 'date', 'content']) AS field,
                 unnest([len(rating_texts), len(date_texts), len(content_nodes)]) AS size
          FROM (SELECT DISTINCT * FROM review_items))
    GROUP BY ALL
), compared AS (
    SELECT *, sum(n_items) OVER week AS past_items, sum(n_missing) OVER week AS past_missing FROM daily
    WINDOW week AS (PARTITION BY site, field ORDER BY capture_day
                    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT site, capture_day, field, n_items, n_missing, n_missing / n_items AS missing_share,
       past_missing / past_items AS baseline_share,
       coalesce(n_items >= 10 AND 10 * (n_missing * past_items - past_missing * n_items) > 3 * n_items * past_items,
                false) AS alert
FROM compared"""

VISIT_TAG_VOCABULARY = f"""
WITH {_ITEMS}, tags AS (
    SELECT place_id, coalesce({_strip("t.span_text")}, '') AS span_text, coalesce({_strip("t.em_text")}, '') AS em_text,
           {_TAG_TARGET} AS target,
           tag_no < max(tag_no) OVER (PARTITION BY run_id, snapshot_seq, item_pos, target) AS is_followed
    FROM (SELECT *, unnest(visit_tags) AS t, generate_subscripts(visit_tags, 1) AS tag_no
          FROM items WHERE site = 'navermap')
)
SELECT span_text, em_text, target, count(*) AS n_tags, count(DISTINCT place_id) AS n_places,
       count(*) FILTER (is_followed AND target <> 'none') AS n_overridden
FROM tags GROUP BY ALL"""
