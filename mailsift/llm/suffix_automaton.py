"""A generalised suffix automaton, which compactly indexes all substrings of a set of sequences."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

ROOT = 0


class SuffixAutomaton:
    """Built online (Blumer et al., 1985) over integer sequences, then flattened into arrays.

    Each state represents the substrings that share the same end positions. Its longest substring
    has `length[state]` symbols; the rest are that one's suffixes longer than `length[link[state]]`.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.length = array("i", [0])
        self.link = array("i", [-1])
        edges: list[dict[int, int]] = [{}]
        for sequence in sequences:
            last = ROOT
            for symbol in sequence:
                last = self._extend(edges, last, symbol)
        self._bounds = array("i", accumulate(map(len, edges), initial=0))
        self._symbols = array(
            "i", (symbol for outgoing in edges for symbol in sorted(outgoing))
        )
        self._targets = array(
            "i", (outgoing[symbol] for outgoing in edges for symbol in sorted(outgoing))
        )

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        bounds = self._bounds
        edge_symbols = self._symbols
        state = ROOT
        match_length = 0
        for symbol in symbols:
            while True:
                end = bounds[state + 1]
                edge_idx = bisect_left(edge_symbols, symbol, bounds[state], end)
                if edge_idx < end and edge_symbols[edge_idx] == symbol:
                    state = self._targets[edge_idx]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = self.link[state]
                match_length = self.length[state]
            yield state, match_length

    def window_states(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state of each `size`-symbol sliding window of an already indexed sequence."""
        state = ROOT
        for prefix_length, symbol in enumerate(sequence, start=1):
            edge_idx = bisect_left(
                self._symbols, symbol, *self._bounds[state : state + 2]
            )
            state = self._targets[edge_idx]
            if prefix_length >= size:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                yield state

    def _extend(self, edges: list[dict[int, int]], last: int, symbol: int) -> int:
        if symbol in edges[last]:
            return self._exact_target(edges, last, symbol)
        new_state = self._add(edges, self.length[last] + 1, ROOT, {})
        while last >= 0 and symbol not in edges[last]:
            edges[last][symbol] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_target(edges, last, symbol)
        return new_state

    def _exact_target(
        self, edges: list[dict[int, int]], state: int, symbol: int
    ) -> int:
        """Return the target of `symbol`, cloning it unless its length is `length[state] + 1`."""
        target = edges[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            edges, self.length[state] + 1, self.link[target], dict(edges[target])
        )
        self.link[target] = clone
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(
        self, edges: list[dict[int, int]], length: int, link: int, outgoing: dict
    ) -> int:
        self.length.append(length)
        self.link.append(link)
        edges.append(outgoing)
        return len(edges) - 1
