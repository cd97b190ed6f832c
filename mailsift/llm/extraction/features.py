"""Compute numeric features for each node in the block trees."""

from __future__ import annotations

import numpy as np

from mailsift.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    reduce_lists,
    run_bounds,
    run_starts,
)
from mailsift.llm.extraction.cues import (
    CONTENT_MASK,
    BOILERPLATE_MASK,
    ROLE_BITS,
    TAG_CUES,
)
from mailsift.llm.extraction.dom import TEXT_NODE, BlockTrees

_TAG_KINDS = {
    "paragraph": "p",
    "heading": "h1 h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tr td th caption",
    "inset": "blockquote pre figure figcaption",
}
_KIND_OF_TAG = {
    tag: n for n, tags in enumerate(_TAG_KINDS.values()) for tag in tags.split()
}


class _TreeAggregator:
    """Vectorised aggregations over all nodes of the block trees."""

    def __init__(self, trees: BlockTrees) -> None:
        self.node = np.arange(len(trees.end))
        self.end = np.array(trees.end)
        is_root = np.array(trees.parent) < 0
        self.parent = np.where(is_root, self.node, trees.parent)
        self.pages = run_bounds(is_root)
        self.page = parent_indices(self.pages)
        self.root = self.pages[self.page]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = lengths_to_bounds(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the preceding nodes of the same page, in document order."""
        prefix_sums = lengths_to_bounds(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def outermost_alike(self, values: np.ndarray) -> np.ndarray:
        """Return the highest node reachable from each node through parents with the same value."""
        ancestor = np.where(values[self.parent] == values, self.parent, self.node)
        while not np.array_equal(ancestor, next_ancestor := ancestor[ancestor]):
            ancestor = next_ancestor
        return ancestor

    def over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.node != self.root), len(values))

    def of_adjacent_siblings(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of each node's previous and next siblings, or -1 where there is none."""
        order = np.argsort(self.parent, kind="stable")
        is_sibling_pair = ~run_starts(self.parent[order])[1:] & (
            order[:-1] != self.root[order[:-1]]
        )
        left = order[:-1][is_sibling_pair]
        right = order[1:][is_sibling_pair]
        prev_values, next_values = np.full((2, len(values)), -1.0)
        prev_values[right], next_values[left] = values[left], values[right]
        return prev_values, next_values


def node_features(trees: BlockTrees) -> np.ndarray:
    """Build the feature matrix, with shape (n_features, n_nodes)."""
    agg = _TreeAggregator(trees)
    is_text = np.array([tag == TEXT_NODE for tag in trees.tag])
    element = np.where(is_text, agg.parent, agg.node)
    kind = np.array([_KIND_OF_TAG.get(tag, -1) for tag in trees.tag])
    tag_cues = np.array([TAG_CUES.get(tag, 0) for tag in trees.tag])
    cues = tag_cues | np.array(trees.cues)
    node_chars = np.array(list(map(len, trees.text)))
    node_link_chars = np.array(trees.link_chars)
    node_punctuation = np.array(
        [text.count(".") + text.count(",") for text in trees.text]
    )

    n_chars = agg.below(node_chars)
    n_blocks = agg.below(is_text)
    # Collapse wrappers so that sibling features do not depend on how a page nests its paragraphs.
    outer_node = agg.outermost_alike(n_blocks)
    container = agg.parent[outer_node]
    link_density = agg.below(node_link_chars) / n_chars.clip(1)
    is_title = tag_cues == ROLE_BITS["title"]
    # Treat ancestors of the title, such as class="has-sidebar" or a page-wide form, as wrappers.
    is_wrapper = (agg.below(is_title) > 0) & (
        tag_cues & BOILERPLATE_MASK & ~ROLE_BITS["form"] == 0
    )
    is_boilerplate = (cues & BOILERPLATE_MASK > 0) & ~is_wrapper
    node_prose_chars = (node_chars - node_link_chars) * (agg.above(is_boilerplate) == 0)
    prose_chars = agg.below(node_prose_chars)
    prose_fraction = prose_chars / prose_chars[agg.root].clip(1)
    # The top candidate has the most prose directly in it or in its paragraphs, lists and headings.
    in_flow = (kind >= 0) & (kind != _KIND_OF_TAG["table"])
    direct_prose = agg.over_children(prose_chars * (in_flow | (n_blocks == 1)))
    is_top_candidate = (
        direct_prose == reduce_lists(direct_prose, agg.pages, np.maximum)[agg.page]
    ) & (direct_prose > 0)
    n_siblings = agg.over_children(np.ones(len(n_chars)))[container]

    density_features = [
        n_chars,
        n_blocks,
        link_density,
        n_chars / n_blocks.clip(1),
        n_chars / (agg.end - agg.node),
        agg.below(node_punctuation) / n_chars.clip(1),
        n_chars / n_chars[agg.root].clip(1),
        prose_fraction,
        agg.below(is_top_candidate),
    ]
    markup_features = [
        is_text,
        *(kind[element] == kind_id for kind_id in range(len(_TAG_KINDS))),
        *(agg.above(cues & bit > 0) > 0 for bit in ROLE_BITS.values()),
        cues[element] & BOILERPLATE_MASK > 0,
        cues[container] & CONTENT_MASK > 0,
        agg.above(is_boilerplate),
        agg.above(is_boilerplate & (cues & BOILERPLATE_MASK != ROLE_BITS["header"])),
        agg.above(tag_cues == ROLE_BITS["article"]),
        agg.below(tag_cues == ROLE_BITS["article"]),
        agg.below(tag_cues == ROLE_BITS["article"])[agg.root],
        agg.below(cues & CONTENT_MASK > 0),
        agg.below(is_title)[element],
        agg.below(is_title)[container],
    ]
    position_features = [
        agg.above(np.ones(len(n_chars))),
        agg.above(is_top_candidate),
        agg.above(agg.below(is_top_candidate) == 0) - is_text,
        agg.above((agg.below(is_top_candidate) == 0) & (kind < 0) & ~is_text),
        agg.above((agg.below(is_title) == 0) & ~in_flow & ~is_text),
        agg.above(agg.over_children(is_title) > 0),
        agg.before(is_title),
        agg.before(node_prose_chars) / prose_chars[agg.root].clip(1),
        n_blocks[agg.root] - agg.before(is_text) - n_blocks,
    ]
    sibling_features = [
        n_siblings,
        n_chars[container] / n_siblings.clip(1),
        n_chars / n_chars[container].clip(1),
        agg.over_children(kind == 0)[container] / n_siblings.clip(1),
        link_density[container],
        prose_fraction[container],
        prose_fraction[container[container]],
        is_top_candidate[container],
        n_blocks[container] / n_blocks[agg.root].clip(1),
        agg.over_children(n_blocks == 1)[container] / n_siblings.clip(1),
        *(values[outer_node] for values in agg.of_adjacent_siblings(prose_fraction)),
        *(values[outer_node] for values in agg.of_adjacent_siblings(link_density)),
    ]
    return np.array(
        [*density_features, *markup_features, *position_features, *sibling_features],
        np.float32,
    )


def subtree_has_marked(trees: BlockTrees, marked: np.ndarray) -> np.ndarray:
    """Return whether each node's subtree contains a marked node."""
    return _TreeAggregator(trees).below(marked) > 0
