"""Brute-force DuckDB reference implementations of the corpus queries."""

_WORDS_SQL_TEMPLATE = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{}'
)"""
_WHITESPACE_SPLIT_WORDS = _WORDS_SQL_TEMPLATE.format(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_WORDS = _WORDS_SQL_TEMPLATE.format(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, words[i:i + 12] AS gram
    FROM items, range(1, greatest(len(words) - 11, 2)) AS starts(i) WHERE len(words) > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
        unnest(list_transform(range(1, len(words) - n + 2), lambda i: words[i:i + n - 1])) AS gram
    FROM docs, (SELECT DISTINCT len(gram) AS n FROM windows)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + len(gram))) AS place
    FROM runs JOIN windows USING (gram)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
