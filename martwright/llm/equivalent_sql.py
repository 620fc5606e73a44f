"""DuckDB reference queries that the tests compare job output against."""

SIMILAR_DOCUMENT_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT DISTINCT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)),
reached(one, other) AS (
    SELECT * FROM links
    UNION SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, coalesce(n, 0) AS n_shingles,
    coalesce((SELECT min(other) FROM reached WHERE one = doc_id), doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id)
"""
