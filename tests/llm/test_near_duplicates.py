"""Test near-duplicate groups against brute-force pairwise comparison of synthetic texts."""

import random
from itertools import combinations

import pytest

from mailsift.llm import bridges
from mailsift.llm.components import connected_components
from mailsift.llm.lsh_forest import find_neighbours
from mailsift.llm.near_duplicates import near_duplicate_groups
from mailsift.llm.shingles import JaccardSimilarity
from mailsift.runtime import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    VOCABULARY,
    collect_sorted,
    documents,
    plain_shingles,
)


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def reference_groups(texts, threshold_percent):
    shingle_sets = list(map(plain_shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (n := len(a & b)) and 100 * n >= threshold_percent * (len(a) + len(b) - n)
    ]
    components = reference_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), min_id, min_id == n)
        for n, min_id in components.items()
    ]


def make_edge_case_texts():
    """Generate a near-threshold cluster, a chain, texts sharing a passage, and borderline pairs."""
    rng, texts = random.Random(7), []
    base, chain, passage = (rng.sample(VOCABULARY, n) for n in (120, 400, 70))
    for _ in range(300):
        words = base.copy()
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(words))
            words[start : start + rng.randint(1, 3)] = rng.sample(
                ["x", "y"], rng.randint(0, 1)
            )
        texts.append(words)
    texts += [chain[start : start + 100] for start in range(0, 300, 7)]
    texts += [passage + rng.sample(VOCABULARY, rng.randint(1, 40)) for _ in range(80)]
    for n_shared in (84, 85, 86) * 10:
        words = rng.sample(VOCABULARY, 104)
        texts += [words, [word.upper() for word in words[: n_shared + 4]]]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


def test_groups_match_brute_force(spark):
    texts = [*make_edge_case_texts(), *EDGE_CASE_TEXTS, "X", f"{LONG_TEXT} more"]
    df = documents(spark, texts).selectExpr(
        "*", "0 AS component", "0 AS shingles", "0 AS kept"
    )
    groups_df = near_duplicate_groups(df, JaccardSimilarity(85), block_shingles=30_000)
    assert list(map(tuple, collect_sorted(groups_df))) == reference_groups(texts, 85)


def test_handles_null_and_duplicate_ids_without_broadcast(
    spark, nothing_fits_broadcast
):
    similar_texts = [" ".join(VOCABULARY[:n]) for n in (50, 51)]
    texts = [
        "twin",
        "twin",
        "twin",
        similar_texts[0],
        similar_texts[1],
        "alone",
        *["copy"] * 30,
    ]
    rows = collect_sorted(
        near_duplicate_groups(documents(spark, texts, [None, -4, 2, 2, *range(3, 35)]))
    )
    assert [row.component_id for row in rows] == [None, -4, -4, -4, -4, 4, *[5] * 30]
    assert [row.doc_id for row in rows if row.kept] == [None, -4, 4, 5]


def test_variants_that_cannot_reach_threshold_are_pruned(spark, monkeypatch):
    shared_shingles = list(range(1000, 1090))
    tiled_ids = []
    make_tiles = bridges._tiles
    rows = [
        (n, shared_shingles + [-10 * n - offset for offset in range(1, 11)], n)
        for n in range(200)
    ]
    rows += [(n, [*shared_shingles, *range(2000, 2009), 9 * n], n) for n in (300, 301)]

    def spy_on_tiles(grouped_df, block_shingles):
        tiled_ids.extend(row.doc_id for row in grouped_df.collect())
        return make_tiles(grouped_df, block_shingles)

    monkeypatch.setattr(bridges, "_tiles", spy_on_tiles)
    shingles_df = create_local_df(
        spark, rows, "doc_id long, shingles array<long>, component long"
    )
    assert list(
        map(
            tuple,
            bridges.find_bridging_edges(shingles_df, JaccardSimilarity(85)).collect(),
        )
    ) == [(301, 300)]
    assert sorted(tiled_ids) == [300, 301]


def test_neighbour_has_longest_common_prefix_and_greatest_depth(spark):
    paths = ["1" * 15, "1" * 14 + "2", "113" + "0" * 12, "114" + "0" * 12, "2" * 15]
    rows = [(n, [8], [int(path, 16)]) for n, path in enumerate(paths)] + [(9, [9], [0])]
    paths_df = create_local_df(
        spark, rows, "doc_id long, branches array<long>, paths array<long>"
    )
    actual = [
        (row.depth, row.neighbour) for row in collect_sorted(find_neighbours(paths_df))
    ]
    assert actual == [(19, 1), (19, 0), (7, 0), (7, 0), (5, 0), (0, None)]


@pytest.mark.parametrize("max_task_links", [60, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, max_task_links):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, n) for n in range(300, 400)]
        + [(-1, -1)]
    )
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(50)]
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), max_task_links
    )
    assert dict(components_df.collect()) == reference_components(
        {n for edge in edges for n in edge}, edges
    )
