"""Normalize message text: lowercase it, mask variable values and collapse whitespace."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, lit, regexp_count, regexp_replace, trim, when

from mailsift.functions.common import null_to_empty, replace_matches

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"

# A Java lookbehind steps by whole code points only if it contains a character above U+FFFF.
# The one added here is a letter, so it does not change the character class.
_ALPHANUMERIC = r"\p{L}\p{N}" + "\N{LINEAR B SYLLABLE B008 A}"
_LOCAL_PART_CHAR = rf"[{_ALPHANUMERIC}._%+-]"
_DOMAIN_PART = r"[\p{L}\p{N}-]++"
# Only attempt a match where a run of local-part characters starts or the previous match ended;
# otherwise a 100,000-character inline image would be scanned 100,000 times.
_ADDRESS = rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_PART}(?:\.{_DOMAIN_PART})++"
# Skip ahead to the word containing the next '@' before attempting a match.
_TEXT_BEFORE_ADDRESS = r"(?s)\G(?=[^@]*+@)((?:[^@]* )?+.*?)"
_HANDLE = rf"@(?<![{_ALPHANUMERIC}_]@)[{_ALPHANUMERIC}_]++"


@dataclass(frozen=True)
class Placeholder:
    """A masking rule for values, such as URLs, that vary between copies of the same message.

    `telltale` is a prefilter substring found in every match; texts without it skip the regex.
    """

    name: str
    pattern: str
    replacement: str
    telltale: str = ""

    def replace(self, text: Column) -> Column:
        """Replace every match in the text with the placeholder."""
        return replace_matches(text, self.pattern, self.replacement, [self.telltale])

    def count(self, text: Column) -> Column:
        """Count the replacements that `replace` would make."""
        match_count = regexp_count(text, lit(self.pattern))
        return when(text.contains(self.telltale), match_count).otherwise(0)


URL = Placeholder("url", rf"(?i:https?://|www\.){NOT_SPACE}++", "<url>")
EMAIL = Placeholder("email", _TEXT_BEFORE_ADDRESS + _ADDRESS, "$1<email>", telltale="@")
USER = Placeholder("user", _HANDLE, "<user>", telltale="@")
NUMBER = Placeholder("number", r"[0-9]++(?:[.,][0-9]++)*+", "<number>")

# Order matters: URLs can contain emails, emails can contain handles, and all can contain numbers.
ALL_PLACEHOLDERS = (URL, EMAIL, USER, NUMBER)
DEFAULT_PLACEHOLDERS = (URL, EMAIL)


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules. Plain `lower` depends on the executor's locale."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Plain `trim` only removes U+0020."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, rf"{SPACE}(?:{SPACE}++|(?<! ))", " "))


def normalize_text(
    body: Column | str,
    lower: bool = True,
    placeholders: Sequence[Placeholder] = DEFAULT_PLACEHOLDERS,
) -> Column:
    """Optionally lowercase, apply placeholders in order and collapse whitespace. Never null."""
    text = lower_case(null_to_empty(body)) if lower else null_to_empty(body)
    for placeholder in placeholders:
        text = placeholder.replace(text)
    return collapse_whitespace(text)
