"""Generate synthetic training pages with known main text, for use when no labelled data exists.

Pages are assembled at random from common components. Roles are marked with semantic HTML5 tags,
with class names, or not at all, so that a model has to learn structure as well as names.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterator
from functools import partial

from mailsift.llm.extraction.cues import ROLES

_NEUTRAL_NAMES = "wrap container row col inner box page grid section block".split()
# Class names for article wrappers that could be mistaken for boilerplate.
_MISLEADING_NAMES = (
    "has-sidebar with-nav ad-free comments-open below-header share-enabled".split()
)


def generate_example_pages(n_pages: int, seed: int = 42) -> Iterator[tuple[str, str]]:
    """Yield an (HTML, main text) pair for each synthetic page."""
    rng = random.Random(seed)
    word_lengths = rng.choices(range(2, 11), k=5000)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=length))
        for length in word_lengths
    ]
    for _ in range(n_pages):
        page = _PageGenerator(rng, vocabulary)
        yield page.html(), "\n".join(page.main_blocks)


class _PageGenerator:
    def __init__(self, rng: random.Random, vocabulary: list[str]) -> None:
        self.draws, self.vocabulary = rng, vocabulary
        self.declares = rng.choice([0, 0, 0.5, 1])
        self.names = rng.choice([0, 0.6, 0.9, 1])
        self.in_tables = not self.declares and self.chance(0.15)
        self.main_blocks: list[str] = []

    def html(self) -> str:
        content = self.some(0.97, self.main)
        if self.chance(0.05):
            return content
        if self.chance(0.15):
            depth = self.draws.randint(1, 12)
            content = "<div>" * depth + content + "</div>" * depth
        content += self.some(0.35, self.comments, self.related, self.advert, self.form)
        if self.chance(0.5):
            content = self.part(
                "main", self.some(0.2, self.menu, self.advert) + content
            )
        content = self.some(0.2, self.sidebar) + content + self.some(0.5, self.sidebar)
        top = self.some(0.7, self.header, self.menu) + self.some(
            0.35, self.notice, self.advert
        )
        bottom = self.some(0.85, self.footer) + self.some(0.2, self.notice)
        body = self.wrapped(top + self.wrapped(content) + bottom)
        if self.in_tables:
            # Merge adjacent tables into rows or cells of a single table.
            table_boundary = "</tr></table><table><tr>(?=<td class)"
            body = re.sub(
                table_boundary, lambda _: self.draws.choice(["", "</tr><tr>"]), body
            )
        if self.chance(0.02):
            body = f"<form>{body}</form>"
        return f"<html><body>{body}</body></html>"

    def chance(self, probability: float) -> bool:
        return self.draws.random() < probability

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        shuffled = self.draws.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self.chance(probability))

    def several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self.draws.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.draws.random())
        return " ".join(self.draws.choices(self.vocabulary, k=count))

    def prose(self, max_sentences: int) -> str:
        return self.several(1, max_sentences, lambda: f"{self.words(3, 25)}. ").strip()

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def any_of(self, tags: str, inner: str) -> str:
        """Wrap `inner` in a random tag from `tags`; the tag '-' leaves it unwrapped."""
        tag = self.draws.choice(tags.split())
        return inner if tag == "-" else f"<{tag}>{inner}</{tag}>"

    def part(self, role: str, inner: str, named: bool = False) -> str:
        tags, tokens = (spec.replace("*", "").split() for spec in ROLES[role])
        tag = tags[0] if tags and self.chance(self.declares) else "div"
        use_role_class = named or self.chance(
            self.names if tag == "div" else self.names / 2
        )
        css_class = self.draws.choice(tokens if use_role_class else _NEUTRAL_NAMES)
        if use_role_class and self.chance(0.15):
            css_class += self.draws.choice(["-content", "-main", " post", "-text"])
        if self.in_tables:
            return f'<table><tr><td class="{css_class}">{inner}</td></tr></table>'
        return f'<{tag} class="{css_class}">{inner}</{tag}>'

    def wrapped(self, inner: str) -> str:
        while self.chance(0.35):
            css_class = self.draws.choice(
                _MISLEADING_NAMES if self.chance(0.1) else _NEUTRAL_NAMES
            )
            inner = f'<div class="{css_class}">{inner}</div>'
        return inner

    def kept(self, tag: str, text: str) -> str:
        """Record `text` as a main-text block and render it as HTML, sometimes with a link."""
        self.main_blocks.append(text)
        if self.chance(0.15):
            *link_words, rest = text.split(" ", self.draws.randint(1, 6))
            text = f'<a href="/">{" ".join(link_words)}</a> {rest}'
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def main(self) -> str:
        title_tag = self.draws.choice(["h1"] * 6 + ["h2"] + [""] * 3)
        title_html = self.kept(title_tag, self.words(1, 14)) if title_tag else ""
        if title_tag == "h1" and self.chance(0.2):
            title_html = self.part("header", title_html + self.some(0.4, self.social))
        tag = self.draws.choice(["p"] * 4 + ["div", "br"])
        max_sentences = self.draws.choice([1, 3, 6, 12])
        n_wrappers = self.draws.choice([0] * 12 + [1, 2])
        inset_prob = self.draws.choice([0, 0.1, 0.3])
        boilerplate_prob = self.draws.choice([0, 0, 0.08])

        def build_paragraph() -> str:
            text = (
                self.words(1, 200) if self.chance(0.15) else self.prose(max_sentences)
            )
            blocks = "<div>" * n_wrappers + self.kept(tag, text) + "</div>" * n_wrappers
            blocks += self.some(inset_prob, self.inset)
            return blocks + self.some(
                boilerplate_prob, self.interruption, self.related, self.form
            )

        def build_section() -> str:
            heading = self.kept("h2", self.words(1, 8)) if self.chance(0.7) else ""
            return self.any_of(
                "section div", heading + self.several(1, 4, build_paragraph)
            )

        if self.chance(0.15):
            body = self.several(2, 5, build_section)
        else:
            body = self.several(1, self.draws.choice([1, 3, 8, 8, 25]), build_paragraph)
        if self.chance(0.3):
            body = f'<div class="{"content" if self.chance(self.names) else "inner"}">{body}</div>'
        body += self.some(0.1, self.social, self.related, self.comments, self.footer)
        if self.chance(0.1):
            return title_html + self.part("article", body)
        return (
            title_html + body
            if self.chance(0.08)
            else self.part("article", title_html + body)
        )

    def inset(self) -> str:
        def build_row() -> str:
            return f"<tr>{self.several(2, 3, lambda: self.kept('td', self.words(1, 5)))}</tr>"

        match self.draws.choice(
            ["h2", "h3", "list", "list", "quote", "pre", "table", "figure"]
        ):
            case "list":
                return f"<ul>{self.several(2, 6, lambda: self.kept('li', self.words(2, 30)))}</ul>"
            case "quote" if self.chance(0.5):
                return f"<blockquote>{self.kept('p', self.prose(3))}</blockquote>"
            case "quote":
                return self.kept("blockquote", self.prose(3))
            case "table":
                return f"<table>{self.several(1, 3, build_row)}</table>"
            case "figure":
                return f"<figure><img>{self.kept('figcaption', self.words(3, 15))}</figure>"
            case tag:
                return self.kept(tag, self.words(1, 40 if tag == "pre" else 10))

    def heading(self) -> str:
        return self.any_of("h2 h3 h4 div", self.words(1, 4)) if self.chance(0.6) else ""

    def links(self, max_words: int) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(2, 6, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        return self.any_of(
            "- div p", self.several(2, 8, lambda: f"{self.link(max_words)}| ")
        )

    def blurb(self, max_sentences: int = 2) -> str:
        return self.any_of(
            "- p p div", f"{self.prose(max_sentences)} {self.some(0.4, self.link)}"
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def header(self) -> str:
        site_name = self.any_of(
            "div div p h1", self.link(3) if self.chance(0.6) else self.words(1, 4)
        )
        return self.part(
            "header", site_name + self.some(0.35, self.menu, self.form, self.blurb)
        )

    def footer(self) -> str:
        build_blurb = partial(self.blurb, self.draws.choice([1, 2, 5]))
        return self.part(
            "footer", self.some(0.4, self.menu) + self.several(1, 2, build_blurb)
        )

    def sidebar(self) -> str:
        about = self.heading() + self.several(0, 2, lambda: self.blurb(5))
        return self.part(
            "sidebar", about + self.some(0.4, self.related, self.advert, self.form)
        )

    def related(self) -> str:
        def build_teaser() -> str:
            return self.any_of(
                "div article li", f"<h3>{self.link(9)}</h3>{self.blurb()}"
            )

        items = self.several(2, 3, build_teaser) if self.chance(0.3) else self.links(9)
        return self.part("related", self.heading() + items)

    def advert(self) -> str:
        return self.part("advert", self.link(12) if self.chance(0.3) else self.blurb())

    def interruption(self) -> str:
        role = self.draws.choice(["advert", "advert", "notice", "sidebar"])
        return self.part(role, self.blurb(3), named=True)

    def notice(self) -> str:
        return self.part("notice", self.blurb(3) + self.several(0, 2, self.button))

    def button(self) -> str:
        return f"<button>{self.words(1, 2)}</button>"

    def form(self) -> str:
        fields = self.several(0, 2, lambda: f"<label>{self.words(1, 8)}</label><input>")
        form = f"<form>{self.some(0.4, self.blurb)}{fields}{self.button()}</form>"
        return self.part("form", self.heading() + form) if self.chance(0.4) else form

    def social(self) -> str:
        return self.part(
            "social", self.links(1) if self.chance(0.6) else self.words(2, 8), True
        )

    def comments(self) -> str:
        tag = self.draws.choice(["div", "div", "li", "article"])
        max_sentences = self.draws.choice([2, 8])
        css_class = "comment" if self.chance(self.names) else "box"
        has_author = self.chance(0.7)
        has_reply_link = self.chance(0.5)

        def build_comment() -> str:
            author = self.link() if self.chance(0.5) else self.words(1, 6)
            text = self.several(1, 2, lambda: f"<p>{self.prose(max_sentences)}</p>")
            inner = (
                f"<div>{author}</div>" * has_author
                + text
                + self.link(1) * has_reply_link
            )
            return f'<{tag} class="{css_class}">{inner}</{tag}>'

        needs_role_class = css_class == "box" and not has_author and not has_reply_link
        return self.part(
            "comments",
            self.heading() + self.several(1, 5, build_comment),
            needs_role_class,
        )
