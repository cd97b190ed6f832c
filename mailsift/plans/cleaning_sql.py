"""DuckDB reference SQL for the `cleaning` queries."""

from mailsift.plans.ingestion_sql import INGEST_SOURCES, SPACES, lower_sql

TAG_PATTERN = "<[A-Za-z/!][^>]*>"
URL_PATTERN = rf"(?:[Hh][Tt][Tt][Pp][Ss]?://|[Ww]{{3}}\.)[^{SPACES}]+"
EMAIL_PATTERN = r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
NUMBER_PATTERN = "[0-9]+(?:[.,][0-9]+)*"
# DuckDB has no lookbehind, so capture the character before '@' and restore it in the replacement.
_HANDLE_PATTERN = r"(^|[^\p{L}\p{N}_])@[\p{L}\p{N}_]+"


def replaced(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"


def _element_pattern(tag_name: str) -> str:
    name_pattern = "".join(f"[{letter}{letter.upper()}]" for letter in tag_name)
    return rf"(?s)<{name_pattern}(?:\W.*?)??</{name_pattern}[\t-\r ]*>"


def _decode_entities_sql(text: str) -> str:
    code_point = """coalesce(
        try_cast(nullif(regexp_extract(piece, '^&#0*([0-9]+);$', 1), '') AS INT),
        try_cast('0x' || nullif(regexp_extract(piece, '^&#[xX]0*([0-9a-fA-F]{1,6});$', 1), '')
                 AS INT))"""
    return f"""array_to_string(list_transform(
        regexp_extract_all({text}, '&#?[0-9A-Za-z]+;|[^&]+|&'),
        lambda piece: CASE
            WHEN piece = '&amp;' THEN '&' WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>'
            WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN ''''
            WHEN piece = '&nbsp;' THEN chr(160) WHEN piece = '&copy;' THEN chr(169)
            WHEN piece = '&middot;' THEN chr(183)
            WHEN {code_point} BETWEEN 1 AND 55295 OR {code_point} BETWEEN 57344 AND 1114111
            THEN chr({code_point})
            ELSE piece END), '')"""


def _strip_html_sql(body: str) -> str:
    text = f"coalesce({body}, '')"
    for pattern in (
        "(?s)<!--.*?-->",
        _element_pattern("script"),
        _element_pattern("style"),
        TAG_PATTERN,
    ):
        text = replaced(text, pattern, " ")
    return _decode_entities_sql(text)


def _normalize_whitespace_sql(text: str) -> str:
    return f"trim({replaced(text, f'[{SPACES}]+', ' ')}, ' ')"


def normalize_text_sql(text: str) -> str:
    """Build a SQL expression that masks URLs and email addresses and normalizes whitespace."""
    return _normalize_whitespace_sql(
        replaced(replaced(text, URL_PATTERN, "<url>"), EMAIL_PATTERN, "<email>")
    )


HAS_HTML = f"regexp_matches(coalesce(body, ''), '{TAG_PATTERN}')"

STRIP_HTML = f"""
SELECT DISTINCT row_no, {_strip_html_sql("body")} AS text,
       coalesce(body_is_html, false) OR {HAS_HTML} AS body_is_html
FROM analyst_feed
"""

DECODE_ENTITIES = f"""
SELECT DISTINCT row_no, {_decode_entities_sql("coalesce(body, '')")} AS text FROM analyst_feed
"""

NORMALIZE_TEXT = f"""
SELECT row_no, {normalize_text_sql(lower_sql("coalesce(body, '')"))} AS text FROM mail_feed
"""

MASK_PLACEHOLDERS = f"""
WITH passes AS (
    SELECT row_no, coalesce(body, '') AS raw,
           {replaced("raw", URL_PATTERN, "<url>")} AS no_urls,
           {replaced("no_urls", EMAIL_PATTERN, "<email>")} AS no_emails,
           {replaced("no_emails", _HANDLE_PATTERN, r"\1<user>")} AS no_users
    FROM mail_feed
)
SELECT row_no, {_normalize_whitespace_sql(replaced("no_users", NUMBER_PATTERN, "<number>"))} AS text,
       len(regexp_extract_all(raw, '{URL_PATTERN}'))::INT AS n_urls,
       len(regexp_extract_all(no_urls, '{EMAIL_PATTERN}'))::INT AS n_emails,
       len(regexp_extract_all(no_emails, '{_HANDLE_PATTERN}'))::INT AS n_users,
       len(regexp_extract_all(no_users, '{NUMBER_PATTERN}'))::INT AS n_numbers
FROM passes
"""


def clean_bodies_sql(messages_sql: str) -> str:
    """Build a query that adds `body_clean` to unified-schema messages, with no length filter."""
    return f"""
SELECT source_dataset, row_no, id, source_type, subject, body,
       body_is_html OR {HAS_HTML} AS body_is_html,
       {normalize_text_sql(lower_sql(_strip_html_sql("body")))} AS body_clean, label
FROM ({messages_sql})
"""


CLEANED_OF_ANY_LENGTH = clean_bodies_sql(INGEST_SOURCES)

CLEAN_MESSAGES = f"""
SELECT * EXCLUDE (body) FROM ({CLEANED_OF_ANY_LENGTH}) WHERE length(body_clean) <= 5000
"""
