"""Brute-force DuckDB reference SQL defining the expected results of the queries with the same names."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPLIT_ON_WHITESPACE = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_SPLIT_ON_PUNCTUATION = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATES = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_SPLIT_ON_WHITESPACE} AS words FROM documents),
numbered AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
sets AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ')
           OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM numbered QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN sets USING (doc_id) GROUP BY ALL),
common AS (SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM sets a JOIN sets b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

CONTAMINATION = f"""
WITH
items AS (SELECT item_id, {_SPLIT_ON_PUNCTUATION} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, words[first : first + size - 1] AS wanted
    FROM items, range(1, len(words) - size + 2) AS firsts(first) WHERE size > 0),
split AS (SELECT doc_id, {_SPLIT_ON_PUNCTUATION} AS words FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next
    FROM numbered),
runs AS (SELECT doc_id, place, next[1 : size] AS wanted FROM ahead, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM runs JOIN windows USING (wanted)),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_hit, n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= len(words) AS contaminated
FROM split JOIN totals USING (doc_id)
"""
