"""DuckDB reference SQL for the corpus queries that have an exactly defined result.

The queries read views named after the tables and favour a direct implementation over performance.
"""

_LOWER_CASE_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   for i in generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0
),
stretches AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   for i in generate_series(1, len(words) - width + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
    FROM stretches JOIN windows USING (phrase)
),
per_text AS (
    SELECT doc_id, list_distinct(list(word)) AS hit, list_sort(list_distinct(list(item))) AS found
    FROM hits GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(len(hit), 0) AS n_hit,
       coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       hit IS NOT NULL AS contaminated,
       coalesce(len([word for word in hit if NOT list_contains(hit, word - 1)]), 0) AS n_spans
FROM texts LEFT JOIN per_text USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
sets AS (
    SELECT doc_id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([words[i] || ' ' || words[i + 1] for i in range(1, len(words))])
           END AS shingles
    FROM texts
),
elements AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT r.doc_id, l.other_id FROM reachable r JOIN links l ON l.doc_id = r.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(other_id) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
