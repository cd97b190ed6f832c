"""DuckDB reference queries for `datasets`. Random split assignment is not covered."""

from mailsift.plans.cleaning_sql import (
    CLEAN_MESSAGES,
    clean_bodies_sql,
    normalize_text_sql,
)
from mailsift.plans.ingestion_sql import (
    INGEST_SOURCES,
    NUMBERED_EXPORTS,
    RELABEL_MESSAGES,
)

DEDUP_PARTITION = "PARTITION BY coalesce(subject, ''), body_clean"
IS_PREFERRED_COPY = f"""row_number() OVER ({DEDUP_PARTITION} ORDER BY
    label IS NULL, source_type IS DISTINCT FROM 'email',
    list_position(['mail', 'analyst', 'export'], source_dataset), row_no) = 1"""

MESSAGES_TO_SPLIT = f"""
SELECT * FROM ({CLEAN_MESSAGES}) WHERE label IS NOT NULL QUALIFY {IS_PREFERRED_COPY}
"""

RELABELLED_MESSAGES_TO_SPLIT = f"""
SELECT * FROM (SELECT * EXCLUDE (label) FROM ({CLEAN_MESSAGES}))
JOIN (SELECT source_dataset, row_no, label, old_label, fix_no FROM ({RELABEL_MESSAGES}))
USING (source_dataset, row_no)
QUALIFY {IS_PREFERRED_COPY}
"""

_THREE_SOURCES = f"""{INGEST_SOURCES} UNION ALL
SELECT 'export', row_no, id, 'email', subject, body, false, label FROM ({NUMBERED_EXPORTS})"""

THREE_SOURCE_MESSAGES_TO_SPLIT = f"""
SELECT * EXCLUDE (body) FROM ({clean_bodies_sql(_THREE_SOURCES)})
WHERE label IS NOT NULL AND length(body_clean) <= 5000
QUALIFY {IS_PREFERRED_COPY}
"""

MARKUP_MESSAGES_TO_SPLIT = f"""
SELECT source_dataset, row_no, id, body_is_html, body_clean, label
FROM (SELECT *, {normalize_text_sql("coalesce(body, '')")} AS body_clean FROM ({INGEST_SOURCES}))
WHERE label IS NOT NULL AND length(body_clean) BETWEEN 1 AND 5000
QUALIFY {IS_PREFERRED_COPY}
"""

MERGE_DEDUP = f"""
SELECT source_dataset, row_no, id, subject, body_clean, label, count(*) OVER ({DEDUP_PARTITION}) AS n_copies
FROM ({CLEAN_MESSAGES})
QUALIFY {IS_PREFERRED_COPY}
"""

MERGE_INTO_CORPUS = f"""
SELECT 'corpus' AS origin, msg_no AS row_no, id, label, split FROM corpus
UNION ALL
SELECT source_dataset, row_no, id, label, NULL FROM ({MERGE_DEDUP}) AS offered
WHERE label IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM corpus
    WHERE coalesce(corpus.subject, '') = coalesce(offered.subject, '')
      AND coalesce(corpus.body_clean, '') = offered.body_clean)
"""

READ_SPLIT = "SELECT * FROM corpus WHERE split = 'test'"

CORPUS_CSV_ROUND_TRIP = """
SELECT msg_no, nullif(id, '') AS id, nullif(source_dataset, '') AS source_dataset,
       nullif(source_type, '') AS source_type, nullif(subject, '') AS subject, body_is_html,
       nullif(body_clean, '') AS body_clean, label, nullif(split, '') AS split
FROM corpus
"""

VALIDATE_CORPUS = """
WITH checks AS (
    SELECT msg_no,
           source_dataset NOT IN ('mail', 'analyst') AS source_dataset,
           source_type IS NULL OR source_type NOT IN ('email', 'text') AS source_type,
           body_is_html IS NULL AS body_is_html,
           body_clean IS NULL OR length(body_clean) > 5000 AS body_clean,
           label IS NULL OR label NOT IN (0, 1) AS label,
           split NOT IN ('train', 'val', 'test') AS split,
           count(*) OVER (PARTITION BY corpus.id) > 1 AS id,
           count(*) OVER (
               PARTITION BY coalesce(subject, ''), coalesce(corpus.body_clean, '')) > 1 AS duplicate
    FROM corpus
)
SELECT msg_no, rule
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (msg_no)) INTO NAME rule VALUE broken)
WHERE broken
"""
