"""Test the suffix automaton and leak detection against brute force, using synthetic benchmarks."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailsift.llm.benchmark_index import LeakThresholds, LeakBloomFilter
from mailsift.llm.decontamination import find_leaks, remove_leaks
from mailsift.llm.suffix_automaton import SuffixAutomaton
from mailsift.llm.words import ALPHANUMERIC, split_words
from mailsift.runtime import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    plain_words,
)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def reference_leaks(text, items, thresholds):
    """Return the positions of the leaked words and the IDs of the leaked benchmark items."""
    ngram_index = {}
    for item_id, item in items:
        item_words = plain_words(item)
        size = thresholds.window(len(item_words))
        for i in range(len(item_words) - size + 1):
            ngram_index.setdefault(tuple(item_words[i : i + size]), set()).add(item_id)
    words = plain_words(text)
    positions = set()
    leaked_ids = set()
    for size in set(map(len, ngram_index)):
        for i in range(len(words) - size + 1):
            if matching_ids := ngram_index.get(tuple(words[i : i + size])):
                positions.update(range(i, i + size))
                leaked_ids |= matching_ids
    return sorted(positions), sorted(map(str, leaked_ids - {None}))


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_longest_matches(items, text):
    automaton = SuffixAutomaton([item.encode() for item in items])
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in ["", *items])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.longest_matches(text.encode())
    ] == expected


@pytest.mark.parametrize(
    ("limits", "max_index_chars"),
    [
        (LeakThresholds(), 1 << 20),
        (LeakThresholds(12, 0.7), 1 << 20),
        (LeakThresholds(), 250),
    ],
    ids=["length", "coverage", "several automata"],
)
def test_find_leaks_matches_brute_force(spark, limits, max_index_chars):
    rng = random.Random(4)

    def make_text(n_words, words=("a", "B")):
        return "".join(
            w + rng.choice([" ", ", ", "\n"]) for w in rng.choices(words, k=n_words)
        )

    items = [(n, make_text(rng.randint(6, 16))) for n in range(12)]
    items += [
        items[0],
        (3, "x"),
        (20, None),
        (21, "?"),
        (None, "école"),
        (22, LONG_TEXT[-90:]),
    ]
    texts = [
        make_text(rng.randint(0, 60), "aaAbbBc") for _ in range(150)
    ] + EDGE_CASE_TEXTS
    name_collision_df = documents(spark, texts).selectExpr(
        "*", "'old' AS n_hit", "1 AS item_id"
    )
    rows = collect_sorted(
        find_leaks(name_collision_df, benchmark(spark, items), limits, max_index_chars)
    )
    for text, row in zip(texts, rows, strict=True):
        positions, leaked_ids = reference_leaks(text, items, limits)
        assert [i for span in row.spans for i in range(*span)] == positions
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(plain_words(text)),
            len(positions),
            leaked_ids,
        )
        assert (row.clean_text == text) == (not positions)
    assert (
        20 < sum(row.n_hit > 0 for row in rows) < 140 and rows[-1].longest_match >= 15
    )


@pytest.mark.parametrize(
    "max_index_chars", [100, 15], ids=["one automaton", "one per item"]
)
def test_removes_all_leaks_and_drops_mostly_contaminated_documents(
    spark, max_index_chars
):
    items_df = benchmark(spark, [(1, "red green blue"), (2, "one two")])
    texts = [
        "É x y z. One RED, green blue two! u v",
        "red green blue sky",
        "clean",
        None,
    ]
    texts.append("a red one two green blue b")
    name_collision_df = documents(spark, texts).selectExpr("*", "7 AS coverage")
    rows = collect_sorted(
        remove_leaks(name_collision_df, items_df, max_index_chars=max_index_chars)
    )
    expected = {0: "É x y z. ! u v", 2: "clean", 3: None, 4: "a  b"}
    assert list(map(tuple, rows)) == [
        (doc_id, text, 7) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize("n_bytes", [1, 4096], ids=["overfull", "roomy"])
def test_bloom_filter_has_no_false_negatives(n_bytes):
    items = [("1", LONG_TEXT[:3000]), ("2", "left right"), ("3", "?")]
    texts = [LONG_TEXT[i : i + 150] for i in range(0, 9000, 110)] + [
        "left",
        "right",
        "",
        "?",
    ]
    bloom_filter = LeakBloomFilter(
        [items[:1], [], items[1:]], LeakThresholds(), n_bytes
    )
    is_candidate = bloom_filter.suspects(
        split_words(pa.array(texts), ALPHANUMERIC)
    ).tolist()
    has_leak = [
        bool(reference_leaks(text, items, LeakThresholds())[0]) for text in texts
    ]
    long_enough = [len(plain_words(text)) >= 2 for text in texts]
    assert any(has_leak) and is_candidate == (long_enough if n_bytes == 1 else has_leak)


def test_scans_documents_twice_regardless_of_automaton_count(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    docs_df = documents(spark, [f"text w{n}" for n in range(20)])
    items_df = benchmark(spark, [(n, f"w{n}") for n in range(5)])
    leaks_df = find_leaks(
        docs_df.mapInArrow(count_rows, docs_df.schema), items_df, max_index_chars=3
    )
    assert [row.n_hit for row in collect_sorted(leaks_df)] == [1] * 5 + [0] * 15
    assert n_read.value == 2 * 20


def test_empty_tables(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, [(1, "a")])).isEmpty()
    row = find_leaks(documents(spark, ["a b"]), benchmark(spark, [])).first()
    assert (row.n_words, row.n_hit, row.clean_text) == (2, 0, "a b")
