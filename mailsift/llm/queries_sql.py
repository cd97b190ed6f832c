"""DuckDB reference SQL, using plain joins, for the queries with exactly specified results."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

ARCHIVE_PAGES = f"""
WITH payload AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
record AS (
    SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS digits,
        max(page_id) OVER (PARTITION BY html) AS response
    FROM payload
)
SELECT page_id, payload_bytes,
    array_to_string([
        substr('{ascii_uppercase}234567',
            1 + (('0x' || substr(digits, 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) % 32, 1)
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM record
"""

_WINDOWS = """
    size, unnest(range(len(words) - size + 1)) AS first_word,
    unnest([array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)])
        AS passage
"""

BENCHMARK_LEAKS = f"""
WITH document AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
item AS (
    SELECT *, least(len(words), 10) AS size
    FROM (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark)
    WHERE len(words) > 0
),
hit AS (
    SELECT doc_id, item_id, unnest(range(seen.first_word, seen.first_word + seen.size)) AS word
    FROM (SELECT doc_id, {_WINDOWS} FROM document, (SELECT DISTINCT size FROM item)) AS seen
    JOIN (SELECT item_id, {_WINDOWS} FROM item) USING (passage)
),
leak AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated
FROM document LEFT JOIN leak USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE document AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[n + 1:n + 5], ' ')
        FOR n IN range(greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM document),
link AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN link ON link.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM document
JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""
