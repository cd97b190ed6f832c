"""Parse CSV files stored as column values.

`from_csv` reads one record per value and silently repairs malformed quoting, whereas an export
must be split into records first and rejected if it was truncated inside a quoted field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_FILE_START = r"\A\x{FEFF}?+"
_LINE_ENDS = r"(?:\r?\n)*+"


def quotes_are_closed(text: Column) -> Column:
    """Check that the whole text parses as CSV records; only an unclosed quote makes this fail."""
    return text.rlike(rf"{_FILE_START}(?>{_RECORD})(?:\r?\n{_RECORD})*+\z")


def split_csv_records(text: Column) -> Column:
    """Split text into raw records, header first, skipping the byte-order mark and empty lines."""
    pattern = rf"\G(?:{_FILE_START})?+{_LINE_ENDS}(?!\z)({_RECORD})"
    return regexp_extract_all(text, lit(pattern), 1)


def parse_csv_fields(record: Column) -> Column:
    """Parse one record into an array of unquoted field values."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*+)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    trailing = regexp_extract(field, pattern, 2)
    return when(field.startswith('"'), concat(unescaped, trailing)).otherwise(field)
