"""Detect and remove benchmark contamination in training documents.

The normalised words of the benchmark items are indexed in a generalised suffix automaton. Streaming
a document through it gives, for each word, the longest match with any item that ends at that word.
A match counts as a leak once it reaches a length threshold or covers enough of the item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from mailsift.functions.common import safe_divide, temp_column_name
from mailsift.llm.batches import add_computed_columns, flatten_struct
from mailsift.llm.benchmark_index import (
    BenchmarkIndex,
    LeakMatches,
    BenchmarkItems,
    LeakThresholds,
    LeakBloomFilter,
)
from mailsift.llm.words import ALPHANUMERIC, Words, split_words
from mailsift.runtime import materialize, share

MAX_INDEX_CHARS = 8 << 20
MAX_BLOOM_FILTER_BYTES = 128 << 20

_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
_MATCHES_SCHEMA = f"longest_match bigint, item_ids array<string>, spans {_SPANS_TYPE}"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, {_MATCHES_SCHEMA}, clean_text string"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_index_chars: int = MAX_INDEX_CHARS,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its benchmark (`item_id`, `text`) matches and its cleaned text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    The following columns are added, replacing any existing columns of the same name:

    - `n_words`: the document's word count.
    - `spans`: the ranges of leaked words.
    - `n_hit`, `coverage`: the count and fraction of leaked words.
    - `longest_match`: the most consecutive words that a leak shares with a single item.
    - `item_ids`: the ids of the leaked items, sorted as strings.
    - `clean_text`: the text with all leaks removed, including any created by removing a span.

    Null texts have no words. Items are deduplicated, and an item with a null id is matched but not
    listed. Each document row is processed independently, and an empty benchmark yields no matches.

    Each index holds at most `max_index_chars` characters, or one oversized item, and uses about
    15 bytes per character. A larger benchmark is sharded, and each task loads one index. Documents
    are then read twice, and only those flagged by a Bloom filter over all items are searched.
    """
    spark = documents.sparkSession
    iter_shards = partial(_shard_benchmark, benchmark, max_index_chars)
    indexes = [
        share(spark, BenchmarkIndex(items, thresholds)) for items in iter_shards()
    ]
    if len(indexes) == 1:
        annotated = add_computed_columns(
            documents,
            partial(_decontaminate_with_index, indexes[0]),
            _RESULT_SCHEMA,
            text_col,
        )
    else:
        n_bytes = min(len(indexes) * max_index_chars, MAX_BLOOM_FILTER_BYTES)
        bloom_filter = share(spark, LeakBloomFilter(iter_shards(), thresholds, n_bytes))
        annotated = _decontaminate_with_prefilter(
            documents, text_col, bloom_filter, indexes
        )
    return annotated.withColumns(
        {
            "clean_text": coalesce("clean_text", text_col),
            "coverage": safe_divide("n_hit", "n_words"),
        }
    )


def remove_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_coverage: float = 0.5,
    max_index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Remove the leaks detected by `find_leaks` from each document's `text`.

    A document is dropped if its fraction of leaked words exceeds `max_coverage`. Documents without
    leaks and all other columns are unchanged.
    """
    nested = documents.select(struct("*").alias("document"), "text")
    annotated = find_leaks(nested, benchmark, thresholds, max_index_chars)
    cleaned = col("document").withField("text", col("clean_text")).alias("document")
    return (
        annotated.filter(col("coverage") <= max_coverage)
        .select(cleaned)
        .select("document.*")
    )


def _shard_benchmark(benchmark: DataFrame, max_chars: int) -> Iterator[BenchmarkItems]:
    """Yield the deduplicated items in size-bounded shards. Always yields at least one shard."""
    items = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    shard, size = [], 0
    for item_id, text in items.distinct().toLocalIterator():
        if shard and size + len(text) > max_chars:
            yield shard
            shard, size = [], 0
        shard.append((item_id, text))
        size += len(text) + 1
    yield shard


def _decontaminate_with_prefilter(
    documents: DataFrame,
    text_col: str,
    bloom_filter: Broadcast,
    indexes: Sequence[Broadcast],
) -> DataFrame:
    """Add the result columns, materializing and shuffling only the Bloom filter's candidates."""

    def prefilter_batch(texts: pa.Array) -> list:
        words = split_words(texts, ALPHANUMERIC)
        return [words.counts, bloom_filter.value.suspects(words)]

    nested = documents.select(struct("*").alias("document"))
    document_text = col("document")[text_col]
    flagged = add_computed_columns(
        nested, prefilter_batch, "n_words bigint, suspect boolean", document_text
    )
    with_row_ids = flagged.filter("suspect").withColumn(
        "row_no", monotonically_increasing_id()
    )
    candidates = materialize(with_row_ids)
    leaks = _decontaminate_until_clean(
        candidates.select("row_no", document_text.alias("text")), indexes
    )
    annotated = candidates.join(leaks, "row_no", "left").unionByName(
        flagged.filter("NOT suspect"), allowMissingColumns=True
    )
    result = struct(
        "n_words",
        *(coalesce(name, lit(0)).alias(name) for name in ("n_hit", "longest_match")),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
        "clean_text",
    )
    result_col = temp_column_name("result")
    return flatten_struct(
        annotated.select("document.*", result.alias(result_col)), result_col
    )


def _decontaminate_until_clean(
    texts: DataFrame, indexes: Sequence[Broadcast]
) -> DataFrame:
    """Return the contaminated rows of `texts` (`row_no`, `text`), cleaned until no index matches."""
    passes = [_run_removal_pass(texts, indexes)]
    while not passes[-1].isEmpty():
        passes.append(
            _run_removal_pass(
                passes[-1].selectExpr("row_no", "clean_text AS text"), indexes
            )
        )
    shortest = min_by("clean_text", length("clean_text")).alias("clean_text")
    cleaned = reduce(DataFrame.union, passes).groupBy("row_no").agg(shortest)
    return passes[0].drop("clean_text").join(cleaned, "row_no")


def _run_removal_pass(texts: DataFrame, indexes: Sequence[Broadcast]) -> DataFrame:
    shard_matches = [
        add_computed_columns(
            texts, partial(_search_index, index), _MATCHES_SCHEMA, "text"
        )
        for index in indexes
    ]
    item_ids = array_distinct(flatten(collect_list("item_ids")))
    matches = (
        reduce(DataFrame.union, shard_matches)
        .filter("longest_match > 0")
        .groupBy("row_no")
        .agg(
            F.max("longest_match").alias("longest_match"),
            sort_array(item_ids).alias("item_ids"),
            flatten(collect_list("spans")).alias("spans"),
        )
    )
    schema = f"n_hit bigint, spans {_SPANS_TYPE}, clean_text string"
    cleaned = add_computed_columns(
        matches.join(texts, "row_no"), _remove_spans_batch, schema, "text", "spans"
    )
    return materialize(cleaned.drop("text"))


def _search_index(index: Broadcast, texts: pa.Array) -> list:
    """The findings of one automaton."""
    matches_by_row: dict[int, LeakMatches] = {}
    index.value.search(split_words(texts, ALPHANUMERIC), matches_by_row)
    return _matches_to_columns(matches_by_row, len(texts))


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> list:
    """Return the removed word counts, merged spans and cleaned texts. Input spans may overlap."""
    words = split_words(texts, ALPHANUMERIC)
    merged = [
        _merge_spans((span["start"], span["end"]) for span in row_spans)
        for row_spans in spans.to_pylist()
    ]
    clean_texts = [
        _remove_spans(words, row_idx, row_spans)
        for row_idx, row_spans in enumerate(merged)
    ]
    return [list(map(_count_span_words, merged)), merged, clean_texts]


def _decontaminate_with_index(index: Broadcast, texts: pa.Array) -> list:
    """Compute the result columns from a single index; `clean_text` is null for unchanged texts."""
    words = split_words(texts, ALPHANUMERIC)
    matches_by_row = {}
    index.value.search(words, matches_by_row)
    longest_match, item_ids, spans = _matches_to_columns(matches_by_row, len(texts))
    cleaned = _clean_texts(index.value, words, matches_by_row)
    n_hit = list(map(_count_span_words, spans))
    clean_texts = list(map(cleaned.get, range(len(texts))))
    return [words.counts, n_hit, longest_match, item_ids, spans, clean_texts]


def _matches_to_columns(matches_by_row: dict[int, LeakMatches], n_texts: int) -> list:
    rows = [(0, [], [])] * n_texts
    for row_idx, matches in matches_by_row.items():
        rows[row_idx] = (
            matches.longest_match,
            sorted(matches.item_ids - {None}),
            _merge_spans(matches.spans),
        )
    return list(zip(*rows))


def _clean_texts(
    index: BenchmarkIndex, words: Words, matches_by_row: dict[int, LeakMatches]
) -> dict[int, str]:
    """Remove leaks from the contaminated texts, including new leaks created by removing a span."""
    cleaned, original_indices = {}, range(len(words.counts))
    while matches_by_row:
        original_indices = [original_indices[row_idx] for row_idx in matches_by_row]
        texts = [
            _remove_spans(words, row_idx, matches.spans)
            for row_idx, matches in matches_by_row.items()
        ]
        cleaned.update(zip(original_indices, texts))
        words, matches_by_row = split_words(pa.array(texts), ALPHANUMERIC), {}
        index.search(words, matches_by_row)
    return cleaned


def _remove_spans(words: Words, row_idx: int, spans: Iterable[tuple[int, int]]) -> str:
    first_word = words.bounds[row_idx]
    position = words.text_offsets[row_idx]
    segments = []
    for start, end in _merge_spans(spans):
        segments.append(words.data[position : words.start[first_word + start]])
        position = words.end[first_word + end - 1]
    segments.append(words.data[position : words.text_offsets[row_idx + 1] - 1])
    return b"".join(segments).decode(errors="replace")


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _count_span_words(spans: Iterable[tuple[int, int]]) -> int:
    return sum(end - start for start, end in spans)
