"""Independent reference implementations of selected corpus queries in DuckDB SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda n: array_to_string(words[n : n + 4], ' ')
    )) AS shingle
    FROM worded
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents
"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT doc_id, item_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda n: array_to_string(words[n : n + 4], ' ')
    )) AS shingle
    FROM worded
    WHERE len(words) > 0
), wanted AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size
    FROM shingles
    WHERE doc_id IS NULL
), leaks AS (
    SELECT doc_id, wanted.item_id, count(*) / size AS containment
    FROM shingles JOIN wanted USING (shingle)
    GROUP BY doc_id, wanted.item_id, size
    HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    first(item_id ORDER BY containment DESC, item_id) AS item_id, max(containment) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        unnest(list_transform(
            range(1, len(words) - 33), lambda n: array_to_string(words[n : n + 34], ' ')
        )) AS passage
    FROM worded
), counted AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeats
    FROM placed
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
