"""Extract text from HTML. All patterns take linear time, even on truncated or malicious markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract_all,
    split,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from mailsift.functions.common import bind_once, null_to_empty, replace_matches

# Supported named entities and the characters they decode to.
NAMED_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": "\N{NO-BREAK SPACE}",
    "copy": "\N{COPYRIGHT SIGN}",
    "middot": "\N{MIDDLE DOT}",
}

_ENTITY = (
    rf"&(?:{'|'.join(NAMED_ENTITIES)}|#0*+[0-9]{{1,7}}|#[xX]0*+[0-9a-fA-F]{{1,6}});"
)


def _next_element_pattern(opener: str, rest: str) -> str:
    """Build a regex for the text up to the next '<' + `opener` (group 1) and the element it starts.

    `\\G` anchors each match to the end of the previous one. If an element is never closed, no later
    one is either, so matching stops there instead of rescanning the remaining text for each.
    """
    return rf"(?is)\G((?:[^<]++|<(?!{opener}))*+)<{opener}{rest}"


_TAG = _next_element_pattern("[a-z/!]", "[^>]*+>")
# Strip scripts and styles before tags: their content may look like tags and must be removed too.
_STRIP_PASSES = (
    (_next_element_pattern("!--", ".*?-->"), ["<!--"]),
    (
        _next_element_pattern(r"script(?!\w)", r".*?</script\s*+>"),
        ["</sc", "</sC", "</S"],
    ),
    (
        _next_element_pattern(r"style(?!\w)", r".*?</style\s*+>"),
        ["</st", "</sT", "</S"],
    ),
    (_TAG, ["<"]),
)


def has_markup(body: Column | str) -> Column:
    """Check whether the text contains a tag: '<' plus a letter, '/' or '!', and a later '>'."""
    text = null_to_empty(body)
    return text.contains("<") & text.rlike(_TAG)


def strip_html(body: Column | str) -> Column:
    """Replace each comment, script, style and tag with a space, then decode entities.

    Entities are decoded last so that an escaped '&lt;b&gt;' is not stripped as a tag.
    """
    text = null_to_empty(body)
    for pattern, prefilters in _STRIP_PASSES:
        text = replace_matches(text, pattern, "$1 ", prefilters)
    return decode_entities(text)


def decode_entities(body: Column | str) -> Column:
    """Decode named and numeric entities in a single pass, so '&amp;lt;' becomes '&lt;'."""

    def decode(text: Column) -> Column:
        segments = zip_with(
            split(text, _ENTITY),
            regexp_extract_all(text, lit(_ENTITY), 0),
            lambda plain_text, entity: concat_ws(
                "", plain_text, _decode_entity(entity)
            ),
        )
        return when(text.contains("&"), array_join(segments, "")).otherwise(text)

    return bind_once(null_to_empty(body), decode)


def _decode_entity(entity: Column) -> Column:
    """Decode one entity, leaving numeric entities with invalid code points unchanged."""
    entity_map = map_from_arrays(
        lit([f"&{name};" for name in NAMED_ENTITIES]),
        lit(list(NAMED_ENTITIES.values())),
    )
    digits = btrim(entity, lit("&#xX;"))
    is_hexadecimal = entity.substr(3, 1).isin("x", "X")
    code_point = (
        when(is_hexadecimal, conv(digits, 16, 10)).otherwise(digits).cast("int")
    )
    decoded = coalesce(bind_once(code_point, _code_point_to_char), entity)
    return when(entity.startswith("&#"), decoded).otherwise(
        try_element_at(entity_map, entity)
    )


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to its character, or null if it is out of range or a surrogate."""
    is_valid = (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    # Prepend a byte-order mark (BOM) so the decoder does not consume a literal U+FEFF as the BOM.
    encoded = concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0"))
    return when(is_valid, F.decode(unhex(encoded), "UTF-32"))
