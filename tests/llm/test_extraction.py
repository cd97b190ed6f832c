"""Test main-text extraction on synthetic pages and check its components against brute force."""

import random
import time
from itertools import product

import numpy as np
import pytest

from mailsift.llm.extraction.boosting import fit_boosted_trees
from mailsift.llm.extraction.dom import BlockTrees
from mailsift.llm.extraction.layouts import generate_example_pages
from mailsift.llm.extraction.main_text import (
    decode,
    extract_main_text,
    fit_content_model,
    layout_model,
    extract_main_text_batch,
)
from mailsift.runtime import create_local_df
from tests.llm.support import LONG_TEXT, collect_sorted

BLOCKS = [
    "The harbour reopens",
    "After four months of repairs, the harbour opened again on Monday. Boats queued from dawn, and "
    "the market was busy by noon. The mayor called it a good day for the town.",
    "Not all agree.",
    "The new quay is narrower than the old one, say the crews, and fees have doubled. A meeting "
    "is planned for next week. Until then, the old rates apply to all local boats.",
    "Work on the second pier starts in spring, weather permitting. It should take a year.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
)
READER_COMMENT = "<p>I was there on Monday and it was not busy at all. Who writes this stuff, really?</p>"
COOKIE_NOTICE = (
    "We use cookies to improve your visit. By staying here, you agree to that."
)
PAGES = {
    "declared": f"""<header><h1>Daily Post</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header>{TITLE}</header>{BODY}<aside>{READER_COMMENT}</aside><form><p>{COOKIE_NOTICE}</p></form>
        <section id=comments><h2>Comments</h2>{f"<article>{READER_COMMENT}</article>" * 9}</section>
        </article></main><footer><p>{COOKIE_NOTICE}</p></footer>""",
    "named": f"""<div class=cookie-bar>{COOKIE_NOTICE}</div><div id=mainMenu><ul>{LINKS}</ul></div>
        <div class="page has-sidebar"><div class=post>{TITLE}<div class=entry-content>{BODY}
        <div class=ad-slot>Buy two boats, get one free.</div></div></div>
        <div class=sidebar><h3>About</h3>{READER_COMMENT * 2}</div></div>
        <div class=comment-list>{f"<div class=comment-body>{READER_COMMENT}</div>" * 3}</div>""",
    "unnamed": f"""<div class=x1><ul>{LINKS}</ul></div><div class=x2>{COOKIE_NOTICE}</div>
        <div><div class=x3>{TITLE}{BODY}</div><div class=x4><h3>More</h3><ul>{LINKS}</ul></div>
        </div><div>{f"<div><div>Sam</div>{READER_COMMENT}</div>" * 2}</div><div>(c) Daily Post</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{TITLE}{"<br><br>".join(BLOCKS[1:])}
        <tr><td>(c) Daily Post <a href=/c>Contact</a></table>""",
    "in a form": f"<form><ul>{LINKS}</ul><div>{TITLE}{BODY}</div><footer>{COOKIE_NOTICE}</footer></form>",
    "wrapped": f"<ul>{LINKS}</ul><div>{''.join(f'<div><p>{b}</p></div>' for b in BLOCKS)}</div>",
    "line breaks": f"<ul>{LINKS}</ul><div>{'<br>'.join(BLOCKS)}</div><div>(c) Daily Post</div>",
    "bare": TITLE + BODY,
}


@pytest.mark.parametrize("html", PAGES.values(), ids=PAGES)
def test_extracts_article_from_each_layout(html):
    assert extract_main_text_batch([html], layout_model())[0].split("\n") == BLOCKS


def test_held_out_layouts():
    pages, expected_texts = zip(*generate_example_pages(300, seed=1))
    actual = {
        (n, b)
        for n, t in enumerate(extract_main_text_batch(pages, layout_model()))
        for b in t.split("\n")
    }
    expected = {
        (n, block)
        for n, text in enumerate(expected_texts)
        for block in text.split("\n")
    }
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a<b>b </b>\n c<p>d<br>e", ["ab c", "d", "e"]),
        ("&amp;lt; &#x1F600;&eacute;&nbsp;1 < 2", ["&lt; 😀é 1 < 2"]),
        ('<title>t</title><script>x="</p>"</script>a<!-- <p>b -->c<style>', ["ac"]),
        (
            '<a title="a>b" href=x>a</a><div hidden><p>no</div><p style="display: none">no',
            ["a"],
        ),
        ("<svg><text>no</text></svg></div></span>a<b><p>b</b>c", ["a", "bc"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
    ],
    ids=["blocks", "references", "raw text", "hidden", "misnested", "long numbers"],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [text for text in BlockTrees([html]).text if text] == blocks


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", '<a b="', "<div>x", "<b></i>", "<script", "<li><p>"]
)
def test_pathological_markup_takes_linear_time(piece):
    model, start = layout_model(), time.process_time()
    extract_main_text_batch([piece * 30_000], model)
    assert time.process_time() - start < 10


def test_decode_matches_brute_force_optimum():
    rng = random.Random(2)
    for _ in range(50):
        parents = [-1, *(rng.randrange(-1, node) for node in range(1, 8))]
        log_odds = [rng.gauss(0, 1) for _ in parents]
        valid_masks = [
            mask
            for mask in product([False, True], repeat=len(parents))
            if all(
                parent < 0 or mask[parent]
                for selected, parent in zip(mask, parents)
                if selected
            )
        ]
        assert tuple(decode(parents, log_odds)) == max(
            valid_masks, key=lambda mask: np.dot(mask, log_odds)
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4, 3000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = fit_boosted_trees(features[:, :2000], labels[:2000])
    assert np.mean((trees.log_odds(features[:, 2000:]) > 0) == labels[2000:]) > 0.95


def test_edge_case_pages(spark):
    htmls = [
        None,
        "",
        "<html></html>",
        PAGES["named"],
        PAGES["named"],
        f"<article><p>{LONG_TEXT}",
    ]
    pages_df = create_local_df(
        spark, enumerate(htmls), "page_id bigint, html string"
    ).coalesce(2)
    rows = collect_sorted(
        extract_main_text(pages_df.selectExpr("*", "0 AS text")), "page_id"
    )
    assert [row.text for row in rows] == [
        "",
        "",
        "",
        *["\n".join(BLOCKS)] * 2,
        LONG_TEXT,
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_fits_content_model_on_labelled_pages(spark):
    rows = [
        (f"<article>story {n}</article><aside>no {n}</aside>", f"no {n}")
        for n in range(60)
    ]
    labelled_df = create_local_df(
        spark, [*rows, (None, None)], "html string, text string"
    )
    model = fit_content_model(labelled_df)
    assert extract_main_text_batch(
        ["<article>story x</article><aside>note x</aside>"], model
    ) == ["note x"]
