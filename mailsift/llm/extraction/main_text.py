"""Extract a page's article, removing menus, sidebars, notices, adverts, forms and comments.

Gradient-boosted trees predict the log odds that each node contains main text. Decoding then selects
the most likely set of nodes, subject to the constraint that a node's parent is also selected.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from mailsift.llm.batches import add_computed_columns
from mailsift.llm.extraction.boosting import BoostedTrees, fit_boosted_trees
from mailsift.llm.extraction.dom import BlockTrees
from mailsift.llm.extraction.features import subtree_has_marked, node_features
from mailsift.llm.extraction.layouts import generate_example_pages
from mailsift.runtime import share

_N_EXAMPLE_PAGES = 1500


def extract_main_text(
    pages: DataFrame, model: BoostedTrees | None = None, html_col: str = "html"
) -> DataFrame:
    """Add or replace a `text` column holding the article's blocks in document order, one per line.

    HTML entities are decoded and whitespace within a block is collapsed. Null HTML or a page with
    no main text yields an empty string. Each row is parsed in full and independently, without a
    shuffle. If no `model` is given, one is trained on synthetic pages.
    """
    broadcast_model = share(pages.sparkSession, model or layout_model())

    def extract_batch(batch: pa.Array) -> list:
        return [extract_main_text_batch(batch.to_pylist(), broadcast_model.value)]

    return add_computed_columns(pages, extract_batch, "text string", html_col)


def extract_main_text_batch(pages: Iterable[str], model: BoostedTrees) -> list[str]:
    trees, articles = BlockTrees(pages), []
    keep_mask = decode(trees.parent, model.log_odds(node_features(trees)).tolist())
    for parent, text, keep in zip(trees.parent, trees.text, keep_mask):
        if parent < 0:
            articles.append([])
        elif keep and text:
            articles[-1].append(text)
    return ["\n".join(blocks) for blocks in articles]


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximises total log odds while including each kept node's parent.

    Parents must precede their children, and a root's parent is -1.
    """
    gain = list(log_odds)
    for node in reversed(range(len(parents))):
        if gain[node] > 0 and parents[node] >= 0:
            gain[parents[node]] += gain[node]
    keep_mask = []
    for parent, node_gain in zip(parents, gain):
        keep_mask.append(node_gain > 0 and (parent < 0 or keep_mask[parent]))
    return keep_mask


def fit_content_model(labelled_pages: DataFrame, max_pages: int = 1000) -> BoostedTrees:
    """Train a model on pages (`html`) labelled with their main `text`, one block per line.

    At most `max_pages` rows are sampled by a hash of the HTML. Rows with a null in either column
    are dropped. If none remain, the model trained on synthetic pages is returned.
    """
    sample = (
        labelled_pages.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html"))
        .take(max_pages)
    )
    return _fit(sample) if sample else layout_model()


@cache
def layout_model() -> BoostedTrees:
    """Return the default model, trained on synthetic pages. It is deterministic across processes."""
    return _fit(list(generate_example_pages(_N_EXAMPLE_PAGES)))


def _fit(examples: list[tuple[str, str]]) -> BoostedTrees:
    trees = BlockTrees(html for html, _ in examples)
    main_blocks = [set(text.split("\n")) - {""} for _, text in examples]
    page_numbers = accumulate(int(parent < 0) for parent in trees.parent)
    is_main = np.array(
        [text in main_blocks[n - 1] for n, text in zip(page_numbers, trees.text)]
    )
    return fit_boosted_trees(node_features(trees), subtree_has_marked(trees, is_main))
