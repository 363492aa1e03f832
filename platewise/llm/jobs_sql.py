"""Brute-force DuckDB reference queries that define the expected output of two corpus jobs."""

from platewise.llm.words import UNSPACED_SCRIPT_RANGES

_WORD = rf"[{UNSPACED_SCRIPT_RANGES}]|[^{UNSPACED_SCRIPT_RANGES}\pZ\t-\r\x1c-\x1f\x85]+"

EXACT_DUPLICATES = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""

# Assumes that document ids are unique.
SIMILARITY_CLASSES = f"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '{_WORD}') AS words FROM documents
),
grams AS (
    SELECT DISTINCT doc_id, words[place : place + 4] AS gram
    FROM words, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS places(place)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other USING (gram)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(partner) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
