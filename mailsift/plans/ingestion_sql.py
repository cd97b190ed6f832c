"""DuckDB reference queries for `ingestion`."""

# The characters with the Unicode property White_Space, for use inside a character class.
SPACES = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def lower_sql(text: str) -> str:
    """Build a full Unicode lowercase expression; DuckDB lacks dotted I and final sigma rules."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}\p{Cf}\p{Lm}\p{Sk}''.:’·"
    final_sigma = (
        rf"([{cased}][{ignorable}]*)Σ([{ignorable}]*(?:[^{cased}{ignorable}]|$))"
    )
    dotted_i_expr = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '{final_sigma}', '\1ς\2', 'g'))"


def trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^[{SPACES}]+|[{SPACES}]+$', '', 'g')"


def map_label_sql(raw_label: str) -> str:
    return f"""CASE {lower_sql(trim_sql(raw_label))}
        WHEN 'phishing' THEN 1 WHEN '1' THEN 1 WHEN 'legitimate' THEN 0 WHEN '0' THEN 0 END"""


def class_name_sql(label: str) -> str:
    return f"CASE {label} WHEN 1 THEN 'phishing' WHEN 0 THEN 'legitimate' ELSE 'unlabelled' END"


MESSAGE_ID = "coalesce(nullif(id, ''), sha1(coalesce(body, '')))"

INGEST_SOURCES = f"""
SELECT 'mail' AS source_dataset, row_no, {MESSAGE_ID} AS id, 'email' AS source_type,
       subject, body, false AS body_is_html, {map_label_sql("label")} AS label
FROM mail_feed
UNION ALL
SELECT DISTINCT 'analyst', row_no, {MESSAGE_ID}, source_type, subject, body,
       coalesce(body_is_html, false), CASE WHEN label IN (0, 1) THEN label END
FROM analyst_feed
"""

# Match each field with its trailing delimiter. A line break is appended to terminate the last one.
_EXPORT_RECORD_CTES = r"""
texts AS (
    SELECT *, regexp_replace(coalesce(file_text, ''), '^\x{FEFF}', '') || E'\r\n' AS text
    FROM export_files
),
cut AS (
    SELECT *, regexp_extract_all(
        text, '(?:"(?:[^"]|"")*")?(?:,|\r?\n|[^",\n][^,\n]*?(?:,|\r?\n))') AS pieces
    FROM texts
),
pieces AS (
    SELECT file_no, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM cut
),
fields AS (
    SELECT file_no, place, regexp_replace(piece, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (NOT ends_with(piece, ',')) OVER (
               PARTITION BY file_no ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM pieces
),
records AS (
    SELECT file_no, row_number() OVER (PARTITION BY file_no ORDER BY line_no) - 1 AS record_no,
           list(CASE WHEN starts_with(field, '"')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                     || regexp_replace(field, '^"(?:[^"]|"")*"', '')
                ELSE field END ORDER BY place) AS vals
    FROM fields
    GROUP BY file_no, line_no
    HAVING list(field) <> ['']
),
files AS (
    SELECT cut.file_no, file_name, vals AS header,
           CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
                WHEN coalesce(file_text, '') = '' THEN 'empty_file'
                WHEN array_to_string(pieces, '') <> text THEN 'unclosed_quote'
                WHEN vals IS NULL OR NOT list_has_all(vals, ['body', 'label'])
                THEN 'missing_column' END AS reason
    FROM cut LEFT JOIN records ON records.file_no = cut.file_no AND record_no = 0
)"""

NUMBERED_EXPORTS = f"""
WITH {_EXPORT_RECORD_CTES},
accepted AS (
    SELECT file_no, record_no,
           nullif(vals[list_position(header, 'id')], '') AS id,
           nullif(vals[list_position(header, 'subject')], '') AS subject,
           nullif(vals[list_position(header, 'body')], '') AS body,
           vals[list_position(header, 'label')] AS label
    FROM files JOIN records USING (file_no)
    WHERE reason IS NULL AND record_no > 0 AND len(vals) = len(header)
)
SELECT row_number() OVER (ORDER BY file_no, record_no) - 1 AS row_no,
       file_no, {MESSAGE_ID} AS id, subject, body, {map_label_sql("label")} AS label
FROM accepted
"""

INGEST_CSV_EXPORTS = f"SELECT * EXCLUDE (row_no) FROM ({NUMBERED_EXPORTS})"

EXPORT_REJECTIONS = f"""
WITH {_EXPORT_RECORD_CTES}
SELECT file_no, file_name, NULL::INT AS record_no, reason FROM files WHERE reason IS NOT NULL
UNION ALL
SELECT file_no, file_name, record_no::INT, 'wrong_field_count'
FROM files JOIN records USING (file_no)
WHERE reason IS NULL AND len(vals) <> len(header)
"""

_MESSAGES_WITH_FIXES = f"""
WITH deciding AS (
    SELECT id, fix_no, {map_label_sql("verdict")} AS verdict FROM label_fixes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY decided_at DESC NULLS LAST, fix_no DESC) = 1
)
SELECT source_dataset, row_no, id, label AS old_label,
       CASE WHEN fix_no IS NULL THEN label ELSE verdict END AS label, fix_no
FROM ({INGEST_SOURCES}) LEFT JOIN deciding USING (id)
"""

RELABEL_MESSAGES = f"SELECT * FROM ({_MESSAGES_WITH_FIXES}) WHERE label IS NOT NULL"

LABEL_FIX_IMPACT = f"""
SELECT source_dataset, {class_name_sql("old_label")} AS old_class,
       {class_name_sql("label")} AS new_class, count(*) AS n
FROM ({_MESSAGES_WITH_FIXES}) WHERE fix_no IS NOT NULL
GROUP BY ALL
"""

LABEL_MAPPING_AUDIT = f"""
SELECT 'mail' AS source_dataset, label AS raw_label, {map_label_sql("label")} AS label,
       count(*) AS n
FROM mail_feed GROUP BY ALL
UNION ALL
SELECT 'analyst', label::VARCHAR, CASE WHEN label IN (0, 1) THEN label END, count(DISTINCT row_no)
FROM analyst_feed GROUP BY ALL
"""
