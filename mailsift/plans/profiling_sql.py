"""DuckDB SQL equivalents of the queries in `profiling`, plus exact baselines for its estimates."""

from mailsift.plans.cleaning_sql import (
    CLEAN_MESSAGES,
    CLEANED_OF_ANY_LENGTH,
    HAS_HTML,
    NUMBER_PATTERN,
    replaced,
)
from mailsift.plans.datasets_sql import (
    DEDUP_PARTITION,
    IS_PREFERRED_COPY,
    MESSAGES_TO_SPLIT,
)
from mailsift.plans.ingestion_sql import INGEST_SOURCES, class_name_sql

DATASET_STATISTICS = """
SELECT scope AS split, count(msg_no) AS n,
       100 * avg(label) FILTER (label IN (0, 1)) AS pct_phishing,
       sum(length(coalesce(body_clean, ''))) / nullif(n, 0) AS avg_length,
       100 * count(*) FILTER (body_is_html) / nullif(n, 0) AS pct_html,
       (n - count(DISTINCT coalesce(body_clean, ''))) / nullif(n, 0) AS duplicate_rate
FROM (VALUES ('train'), ('val'), ('test'), ('all')) AS scopes(scope)
LEFT JOIN corpus ON scope = split OR scope = 'all'
GROUP BY scope
"""

SPLIT_BALANCE = """
WITH cells AS (
    SELECT cell AS split, source_dataset, label, count(*) FILTER (corpus.split = cell) AS n
    FROM corpus, unnest(['train', 'val', 'test']) AS splits(cell)
    WHERE corpus.split IN ('train', 'val', 'test') AND label IN (0, 1)
    GROUP BY ALL
)
SELECT *, (sum(n) OVER (PARTITION BY split))::BIGINT AS split_size,
       n / sum(n) OVER (PARTITION BY source_dataset, label) AS share_of_stratum,
       n / nullif(sum(n) OVER (PARTITION BY split), 0) AS share_of_split
FROM cells
"""

PREPROCESS_FUNNEL = f"""
WITH delivered AS (
    SELECT 'mail' AS source_dataset, count(*) AS n_delivered FROM mail_feed
    UNION ALL SELECT 'analyst', count(*) FROM analyst_feed
),
fates AS (
    SELECT source_dataset,
           CASE WHEN length(body_clean) > 5000 THEN 'too long' WHEN label IS NULL THEN 'unlabelled'
                WHEN kept THEN 'kept' ELSE 'duplicate' END AS fate
    FROM ({CLEANED_OF_ANY_LENGTH})
    LEFT JOIN (SELECT source_dataset, row_no, true AS kept FROM ({MESSAGES_TO_SPLIT}))
    USING (source_dataset, row_no)
)
SELECT source_dataset, n_delivered, n_delivered - count(fate) AS n_repeated,
       count(*) FILTER (fate = 'too long') AS n_too_long,
       count(*) FILTER (fate = 'unlabelled') AS n_unlabelled,
       count(*) FILTER (fate = 'duplicate') AS n_duplicates,
       count(*) FILTER (fate = 'kept') AS n_kept,
       n_duplicates / nullif(n_duplicates + n_kept, 0) AS duplicate_rate
FROM delivered LEFT JOIN fates USING (source_dataset)
GROUP BY source_dataset, n_delivered
"""

CLASS_BALANCE = f"""
SELECT source_dataset, {class_name_sql("label")} AS class_name, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY source_dataset) AS share
FROM ({INGEST_SOURCES})
GROUP BY source_dataset, class_name
"""

LENGTH_HISTOGRAM = f"""
WITH bins AS (
    SELECT source_dataset, (length(body_clean) // 100 * 100)::INT AS bin_start, count(*) AS n,
           count(*) FILTER (label = 1) AS n_phishing, count(*) FILTER (label = 0) AS n_legitimate
    FROM ({CLEANED_OF_ANY_LENGTH})
    GROUP BY ALL
)
SELECT *, sum(n) OVER (PARTITION BY source_dataset ORDER BY bin_start)
          / sum(n) OVER (PARTITION BY source_dataset) AS cumulative_share
FROM bins
"""

HTML_PREVALENCE = f"""
SELECT source_dataset, {class_name_sql("label")} AS class_name, count(*) AS n,
       count(*) FILTER (body_is_html) AS n_flagged, count(*) FILTER ({HAS_HTML}) AS n_detected,
       count(*) FILTER (body_is_html OR {HAS_HTML}) AS n_html, 100 * n_html / n AS pct_html
FROM ({INGEST_SOURCES})
GROUP BY source_dataset, class_name
"""

DUPLICATE_REPORT = f"""
SELECT source_dataset, row_no, count(*) OVER copies AS n_copies,
       (count(DISTINCT source_dataset) OVER copies)::INT AS n_sources,
       count(*) FILTER (label = 1) OVER copies AS n_phishing,
       count(*) FILTER (label = 0) OVER copies AS n_legitimate,
       count(*) FILTER (label IS NULL) OVER copies AS n_unlabelled,
       n_phishing > 0 AND n_legitimate > 0 AS label_conflict
FROM ({CLEAN_MESSAGES})
WINDOW copies AS ({DEDUP_PARTITION})
QUALIFY n_copies > 1 AND {IS_PREFERRED_COPY}
"""

DEDUP_KEY_COMPARISON = f"""
WITH names(key_name) AS (
    VALUES ('id'), ('body'), ('body_clean'), ('subject_body'), ('subject_body_masked')
),
grouped AS (
    SELECT key_name, count(*) AS n, count(DISTINCT label) = 2 AS mixed
    FROM ({CLEANED_OF_ANY_LENGTH}), names
    WHERE length(body_clean) <= 5000
    GROUP BY key_name, CASE key_name
        WHEN 'id' THEN [id] WHEN 'body' THEN [coalesce(body, '')]
        WHEN 'body_clean' THEN [body_clean]
        WHEN 'subject_body' THEN [coalesce(subject, ''), body_clean]
        ELSE [coalesce(subject, ''), {replaced("body_clean", NUMBER_PATTERN, "<number>")}] END
)
SELECT key_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_groups,
       coalesce(max(n), 0) AS largest_group, count(*) FILTER (mixed) AS n_conflicts
FROM names LEFT JOIN grouped USING (key_name)
GROUP BY key_name
"""

EXACT_DISTINCT_MESSAGES = f"""
SELECT scope, count(row_no) AS n,
       count(DISTINCT [coalesce(subject, ''), body_clean]) FILTER (row_no IS NOT NULL) AS n_distinct
FROM (VALUES ('mail'), ('analyst'), ('all')) AS scopes(scope)
LEFT JOIN ({CLEAN_MESSAGES}) ON scope = source_dataset OR scope = 'all'
GROUP BY scope
"""
