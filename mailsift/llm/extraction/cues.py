"""Heuristics for inferring an HTML element's role from its tag name and attribute tokens."""

from __future__ import annotations

import re

# Maps each role to its semantic tags and the attribute tokens (class, id, etc.) that suggest it.
# A trailing * makes a token a prefix match.
ROLES = {
    "article": ("article", "article* post entry story prose hentry blogpost"),
    "main": ("main", "main* content* text body primary"),
    "title": ("h1", "title headline heading"),
    "header": ("header", "header* masthead topbar logo brand* hdr head top"),
    "menu": (
        "nav menu",
        "nav* menu* breadcrumb* crumb* pagination pager toc skip links tabs",
    ),
    "footer": (
        "footer",
        "footer* foot ftr copyright legal colophon contentinfo bottom imprint",
    ),
    "sidebar": ("aside", "side* aside widget* rail complementary secondary"),
    "related": ("", "related* recommend* teaser* popular trending more"),
    "advert": (
        "",
        "ad ads adv advert* adsby* adslot adbox sponsor* promo* banner* commercial",
    ),
    "notice": (
        "dialog",
        "cookie* consent gdpr notice* notification alert* modal popup overlay",
    ),
    "comments": (
        "",
        "comment comments commentlist reply replies respon* discuss* disqus feedback",
    ),
    "form": (
        "form button label select fieldset",
        "form search* login signin signup subscri* newsletter* cta",
    ),
    "social": ("", "share* sharing social* follow tags byline meta toolbar"),
}
ROLE_BITS = {role: 1 << i for i, role in enumerate(ROLES)}
CONTENT_MASK = ROLE_BITS["article"] | ROLE_BITS["main"]
BOILERPLATE_MASK = sum(ROLE_BITS.values()) - CONTENT_MASK - ROLE_BITS["title"]
HIDDEN_BIT = 1 << len(ROLES)

TAG_CUES = {
    tag: ROLE_BITS[role] for role, (tags, _) in ROLES.items() for tag in tags.split()
}

_TOKEN_ROLE = re.compile(
    "|".join(
        f"(?P<{role}>{'|'.join(tokens.replace('*', '.*').split())})"
        for role, (_, tokens) in ROLES.items()
    )
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}


def attribute_cues(attributes: str) -> int:
    """Return a bitmask of the roles a tag's attributes suggest, plus `HIDDEN_BIT` if they hide it."""
    cues = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _NAMING_ATTRIBUTES:
            for token in _TOKEN.findall(value):
                if match := _TOKEN_ROLE.fullmatch(token.lower()):
                    cues |= ROLE_BITS[match.lastgroup]
        elif name == "hidden" or name == "style" and _INVISIBLE.search(value):
            cues |= HIDDEN_BIT
    return cues
