"""Brute-force DuckDB SQL versions of the exact corpus jobs, used as references in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate({{}}, '{ascii_uppercase}', '{ascii_lowercase}')".format

REPEATED_LINE_REPORT = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS nth FROM split),
keyed AS (
    SELECT *,
        regexp_replace({_LOWERED("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY nth) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[i], words[i + 1], words[i + 2])
        FOR i IN generate_series(1, greatest(len(words) - 2, 1))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, dst FROM reach JOIN links ON other = src
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
