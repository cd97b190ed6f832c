"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

from mailsift.llm.extraction.cues import HIDDEN_BIT, attribute_cues

TEXT_NODE = "#text"

# Tags grouped by HTML parsing and rendering behaviour.
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var
    wbr meta link""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = set("audio canvas datalist object svg template video".split())
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
# Open elements that each start tag implicitly closes. By default, a block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
    "button": set(),
    "label": set(),
    "select": set(),
}
_DEFAULT_IMPLIED_END_TAGS = {"p"}

# Unterminated markup extends to the end of the page, which keeps matching linear in time.
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(?P<raw>{_RAW_TEXT_TAGS})(?![^\s/>]).*?(?:</(?P=raw)(?![^\s/>])[^>]*+>?|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_OVERLONG_NUMBER = re.compile(r"&#(?:0+(?=[0-9])|([1-9][0-9]{7})[0-9]+)")


class _OpenElement(NamedTuple):
    """A parser stack entry: the block that owns the element's text, plus inherited inline state."""

    tag: str
    block: int
    in_link: bool
    cues: int


class BlockTrees:
    """Block trees for a batch of pages, stored as parallel node lists in document order.

    Each page's root has parent -1, and the subtree of node `i` ends at `end[i]` (exclusive). A
    `TEXT_NODE` leaf is a run of text and inline elements, ended by a block boundary or line break.
    Scripts, styles, comments and the text of hidden elements are discarded.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self.tag: list[str] = []
        self.parent: list[int] = []
        self.end: list[int] = []
        self.cues: list[int] = []
        self.text: list[str] = []
        self.link_chars: list[int] = []
        self._known_cues: dict[str, int] = {}
        self._pieces: list[tuple[str, _OpenElement]] = []
        for html in pages:
            self._parse(html)

    def _parse(self, html: str) -> None:
        self._stack = [_OpenElement("", self._add("#root", -1, 0), False, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        position = int(html.startswith("\ufeff"))
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._take_text(html[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._take_text(html[position:])
        self._end_block()
        self._close_from(0)

    def _add(
        self, tag: str, parent: int, cues: int, text: str = "", link_chars: int = 0
    ) -> int:
        self.tag.append(tag)
        self.parent.append(parent)
        self.end.append(len(self.tag))
        self.cues.append(cues)
        self.text.append(text)
        self.link_chars.append(link_chars)
        return len(self.tag) - 1

    def _take_text(self, text: str) -> None:
        if not self._stack[-1].cues & HIDDEN_BIT:
            self._pieces.append(
                (_decode_entities(text) if "&" in text else text, self._stack[-1])
            )

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join([fragment for fragment, _ in fragments]).split()):
            cues, link_chars = -1, 0
            for fragment, element in fragments:
                if visible_chars := len(fragment.strip()):
                    cues &= element.cues
                    link_chars += visible_chars * element.in_link
            self._add(
                TEXT_NODE, self._stack[-1].block, cues, text, min(link_chars, len(text))
            )

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if attributes not in self._known_cues:
            self._known_cues[attributes] = attribute_cues(attributes)
        cues = self._known_cues[attributes] | HIDDEN_BIT * (tag in _NON_RENDERED_TAGS)
        is_block = tag not in _INLINE_TAGS
        if is_block:
            self._end_block()
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        if tag == "a":
            self._end_tag("a")
        tags_to_close = (
            _IMPLIED_END_TAGS.get(tag, _DEFAULT_IMPLIED_END_TAGS) if is_block else ()
        )
        while (current_tag := self.tag[self._stack[-1].block]) in tags_to_close:
            self._close_from(self._depths[current_tag][-1])
        _, block, in_link, inherited_cues = self._stack[-1]
        if is_block:
            block = self._add(tag, block, cues)
            cues = (cues | inherited_cues) & HIDDEN_BIT
        else:
            cues |= inherited_cues
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, block, in_link or tag == "a" and "href" in attributes, cues
            )
        )

    def _end_tag(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag not in _INLINE_TAGS and (depths or tag in ("p", "br")):
            self._end_block()
        # An inline end tag does not close the blocks that were opened inside its element.
        in_current_block = (
            depths and self._stack[depths[-1]].block == self._stack[-1].block
        )
        if in_current_block or depths and tag not in _INLINE_TAGS:
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._depths[element.tag].pop()
            self.end[element.block] = len(self.tag)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric references to avoid Python's int digit limit."""
    while (truncated := _OVERLONG_NUMBER.sub(r"&#\1", text)) != text:
        text = truncated
    return unescape(text)
