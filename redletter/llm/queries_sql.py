"""Naive DuckDB reference queries for exact, near-duplicate and substring deduplication."""

_TEXT = "coalesce(text, '')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWERED = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DEDUP_SQL = rf"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(spaced) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace({_TEXT}, '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents
)
WINDOW copies AS (PARTITION BY spaced)
"""

NEAR_DEDUP_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
               range(least(len(words), greatest(len(words) - 2, 1))),
               lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3]))) AS shingles
    FROM split
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, a.size, b.doc_id, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id
FROM sets JOIN reach USING (doc_id) GROUP BY ALL
"""

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
              AS is_repeat
    FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
