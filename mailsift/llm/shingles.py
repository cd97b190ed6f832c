"""Word shingling and the Jaccard similarity threshold for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from mailsift.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_starts,
)
from mailsift.llm.words import WHITESPACE_UNCASED, split_words, window_hashes


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `percent`."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 50 <= self.percent < 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 50 to 99, and shingle_words positive."
            )

    def links(self, n_shared, n_left, n_right):
        """Check whether the overlap meets the threshold. Accepts scalars, arrays or columns."""
        return 100 * n_shared >= self.percent * (n_left + n_right - n_shared)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the per-text bounds.

        Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
        words produces a single shingle, and a text with no words produces none.
        """
        words = split_words(texts, WHITESPACE_UNCASED)
        n_pad = self.shingle_words - 1
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], n_pad), 0)
        starts = words.bounds[:-1] + n_pad * np.arange(len(texts))
        counts = np.maximum(words.counts - n_pad, words.counts > 0)
        hashes = window_hashes(padded, self.shingle_words)[
            concat_ranges(starts, counts)
        ].view(np.int64)
        bounds = lengths_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        distinct_idx = np.flatnonzero(run_starts(hashes, parent_indices(bounds)))
        return hashes[distinct_idx], np.searchsorted(distinct_idx, bounds)
