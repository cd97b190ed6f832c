"""Per-task benchmark indexes: a suffix automaton for a shard, or a Bloom filter for all items."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa

from mailsift.llm.arrays import (
    lengths_to_bounds,
    mix64,
    concat_ranges,
    reduce_lists,
    run_bounds,
    run_starts,
)
from mailsift.llm.suffix_automaton import ROOT, SuffixAutomaton
from mailsift.llm.words import ALPHANUMERIC, Words, split_words, window_hashes

# (item id, text) pairs.
BenchmarkItems = list[tuple[str | None, str]]

_PAIR_SLOTS_PER_WORD = 16
_BLOOM_PROBES = 12


@dataclass(frozen=True)
class LeakThresholds:
    """Minimum contiguous match for a leak: `length` words or a `coverage` fraction of the item."""

    length: int = 10
    coverage: float = 1.0

    def window(self, n_item_words: int) -> int:
        return max(1, min(self.length, math.ceil(self.coverage * n_item_words)))


@dataclass
class LeakMatches:
    """Leaks found in one text. Spans are ranges of word offsets and may overlap."""

    longest_match: int = 0
    item_ids: set[str] = field(default_factory=set)
    spans: list[tuple[int, int]] = field(default_factory=list)


class BenchmarkIndex:
    """A suffix automaton over benchmark items, with the states of minimum-length leaks marked."""

    def __init__(self, items: BenchmarkItems, thresholds: LeakThresholds) -> None:
        words = _tokenize_items(items)
        symbols, vocabulary = pd.factorize(words.hashes)
        sequences = [part.tolist() for part in np.split(symbols, words.bounds[1:-1])]
        window_sizes = [thresholds.window(len(sequence)) for sequence in sequences]
        self._item_ids = [item_id for item_id, _ in items]
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = SuffixAutomaton(sequences)
        self._mark(sequences, window_sizes)
        self._pairs = np.zeros(_PAIR_SLOTS_PER_WORD * len(symbols) + 1, bool)
        self._pairs[self._pair_slots(words)] = True
        # Minimum length of any leak containing each word. The last entry is for unknown words.
        self._shortest = np.full(len(vocabulary) + 1, np.iinfo(np.int32).max)
        np.minimum.at(
            self._shortest, symbols, np.repeat(window_sizes, list(map(len, sequences)))
        )

    def _mark(self, sequences: list[list[int]], window_sizes: list[int]) -> None:
        """Build the marks: (state, window size) pairs mapped to the items containing that window."""
        automaton = self._automaton
        entries = (
            (state, size, item_idx)
            for item_idx, (sequence, size) in enumerate(zip(sequences, window_sizes))
            for state in automaton.window_states(sequence, size)
        )
        state, size, self._items = np.unique(
            np.fromiter(entries, (np.int32, 3)), axis=0
        ).T
        self._item_bounds = run_bounds(run_starts(state, size))
        starts = self._item_bounds[:-1]
        n_states = len(automaton.link)
        self._mark_size = array("i", size[starts])
        self._mark_bounds = array(
            "i", np.searchsorted(state[starts], np.arange(n_states + 1))
        )
        # The nearest marked state along the suffix links, or the root.
        self._marked = array("i", [ROOT]) * n_states
        for s in np.argsort(automaton.length, kind="stable")[1:].tolist():
            has_marks = self._mark_bounds[s] < self._mark_bounds[s + 1]
            self._marked[s] = s if has_marks else self._marked[automaton.link[s]]

    def _pair_slots(self, words: Words) -> np.ndarray:
        return (window_hashes(words.hashes, 2) % len(self._pairs)).astype(np.intp)

    def search(self, words: Words, matches_by_text: dict[int, LeakMatches]) -> None:
        """Add the leaks found in each text to `matches_by_text`, keyed by text index."""
        for text_idx, offset, symbols in self._stretches(words):
            marks = set()
            for end, (state, match_length) in enumerate(
                self._automaton.longest_matches(symbols), 1
            ):
                if matched_marks := self._marks_reached(state, match_length):
                    matches = matches_by_text.setdefault(text_idx, LeakMatches())
                    matches.longest_match = max(matches.longest_match, match_length)
                    size = max(self._mark_size[mark] for mark in matched_marks)
                    matches.spans.append((offset + end - size, offset + end))
                    marks.update(matched_marks)
            for mark in marks:
                item_indices = self._items[
                    self._item_bounds[mark] : self._item_bounds[mark + 1]
                ]
                matches_by_text[text_idx].item_ids.update(
                    self._item_ids[i] for i in item_indices
                )

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, symbols) for each segment long enough to contain a leak.

        A match cannot span a bigram that appears in no item. Splitting texts at those bigrams
        up front lets the automaton skip nearly all words without changing the result.
        """
        is_boundary = np.ones(len(words.hashes) + 1, bool)
        is_boundary[1:-1] = ~self._pairs[self._pair_slots(words)]
        is_boundary[words.bounds] = True
        split_points = np.flatnonzero(is_boundary)
        is_candidate = np.diff(split_points) >= self._shortest.min()
        starts = split_points[:-1][is_candidate]
        ends = split_points[1:][is_candidate]
        bounds = lengths_to_bounds(ends - starts)
        symbols = self._vocabulary.get_indexer(
            words.hashes[concat_ranges(starts, ends - starts)]
        )
        min_leak_lengths = reduce_lists(self._shortest[symbols], bounds, np.minimum)
        text_indices = words.text_of(starts)
        offsets = starts - words.bounds[text_indices]
        for i in np.flatnonzero(ends - starts >= min_leak_lengths):
            yield int(text_indices[i]), int(offsets[i]), symbols[
                bounds[i] : bounds[i + 1]
            ].tolist()

    def _marks_reached(self, state: int, match_length: int) -> list[int]:
        """Return the marks whose windows are suffixes of the match with this state and length."""
        matched_marks = []
        while (state := self._marked[state]) != ROOT:
            marks = range(self._mark_bounds[state], self._mark_bounds[state + 1])
            matched_marks += [
                mark for mark in marks if self._mark_size[mark] <= match_length
            ]
            state = self._automaton.link[state]
        return matched_marks


class LeakBloomFilter:
    """A fixed-size Bloom filter over the minimum-length leaks of any number of items.

    It has no false negatives. At four bytes per benchmark word, the false positive rate is about
    one passage in a million; smaller filters have a higher rate.
    """

    def __init__(
        self, shards: Iterable[BenchmarkItems], thresholds: LeakThresholds, n_bytes: int
    ) -> None:
        self._bits = np.zeros(n_bytes, np.uint8)
        self._sizes: set[int] = set()
        for words in map(_tokenize_items, shards):
            window_sizes = np.array(
                [n and thresholds.window(n) for n in words.counts.tolist()]
            )
            for size in set(window_sizes.tolist()) - {0}:
                item_indices = np.flatnonzero(window_sizes == size)
                starts = concat_ranges(
                    words.bounds[item_indices], words.counts[item_indices] - size + 1
                )
                hashes = window_hashes(words.hashes, size)[starts]
                for probe in range(_BLOOM_PROBES):
                    np.bitwise_or.at(self._bits, *self._places(hashes, probe))
                self._sizes.add(size)

    def suspects(self, words: Words) -> np.ndarray:
        """Flag each text that may contain a leak, independently of the other texts in the batch."""
        is_candidate = np.zeros(len(words.counts), bool)
        for size in self._sizes:
            hashes = window_hashes(words.hashes, size)
            starts = np.arange(len(hashes))
            for probe in range(_BLOOM_PROBES):
                byte_indices, bit_masks = self._places(hashes[starts], probe)
                starts = starts[self._bits[byte_indices] & bit_masks > 0]
            text_indices = words.text_of(starts)
            is_candidate[
                text_indices[starts + size <= words.bounds[text_indices + 1]]
            ] = True
        return is_candidate

    def _places(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (mix64(hashes + probe) % (8 * len(self._bits))).astype(np.intp)
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)


def _tokenize_items(items: BenchmarkItems) -> Words:
    return split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
