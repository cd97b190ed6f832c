"""Feature extraction for the quality classifier: hashed words, text statistics and metadata."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mailsift.llm.arrays import parent_indices, reduce_lists, run_bounds, run_starts
from mailsift.llm.factorisation import SparseRows
from mailsift.llm.words import (
    ALPHANUMERIC,
    Words,
    hash_spans,
    split_words,
    window_hashes,
)

_WORD_HASH_BITS = 16
_N_METADATA_FEATURES = 1 << 12
_LEVELS = 10
_LEVEL_VALUE = 0.1
_DEVIATIONS_PER_UNIT = 3
_MIN_DEVIATION = 0.03

# ASCII character classes whose relative frequencies are used as features.
_CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "pauses": ".,;:",
    "symbols": "!#$%&*+/<=>?@[\\]^_`{|}~",
}
STATISTICS = (
    *_CHARACTER_KINDS,
    "size",
    "word_length",
    "short_words",
    "repeated_words",
    "top_word",
    "doubled_words",
    "repeated_triples",
    "lines_per_word",
    "repeated_lines",
)

# Feature index layout: word buckets, then each statistic's value and its bins, then metadata.
_STATISTICS_OFFSET = 1 << _WORD_HASH_BITS
_METADATA_OFFSET = _STATISTICS_OFFSET + len(STATISTICS) * (1 + _LEVELS)
_VALUE_FEATURES = np.arange(_STATISTICS_OFFSET, _METADATA_OFFSET, 1 + _LEVELS)
N_FEATURES = _METADATA_OFFSET + _N_METADATA_FEATURES


@dataclass(frozen=True)
class FeatureScaler:
    """Centres the text statistics on their medians and scales them to a similar variance."""

    centre: np.ndarray
    unit: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows) -> FeatureScaler:
        centre = np.zeros(N_FEATURES)
        scale = np.ones(N_FEATURES)
        values = rows.values[np.isin(rows.features, _VALUE_FEATURES)].reshape(
            -1, len(STATISTICS)
        )
        if len(values):
            centre[_VALUE_FEATURES] = np.median(values, axis=0)
            scale[_VALUE_FEATURES] = _DEVIATIONS_PER_UNIT * values.std(axis=0).clip(
                _MIN_DEVIATION
            )
        return cls(centre, scale)

    def apply(self, rows: SparseRows) -> SparseRows:
        centred = rows.values - self.centre[rows.features]
        return rows._replace(values=centred / self.unit[rows.features])


def featurise(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build one sparse feature row per text. All `metadata` hash lists must be the same length."""
    words = split_words(texts, ALPHANUMERIC)
    n_texts = len(texts)
    buckets, counts, bounds = _count_hashes(
        words.hashes >> 64 - _WORD_HASH_BITS, parent_indices(words.bounds), n_texts
    )
    text_idx = parent_indices(bounds)
    # Taking the square root of relative frequencies gives each text's word vector unit L2 norm.
    word_values = np.sqrt(counts / words.counts[text_idx])

    statistics = compute_text_statistics(words)
    stat_values = np.sqrt(
        np.column_stack([statistics[name] for name in STATISTICS]).clip(0, 1)
    )
    stat_idx = np.tile(_VALUE_FEATURES, (n_texts, 1))
    bin_idx = (
        stat_idx + 1 + np.minimum(stat_values * _LEVELS, _LEVELS - 1).astype(np.intp)
    )
    hashes = metadata.flatten().to_numpy().reshape(n_texts, -1)
    meta_idx = _METADATA_OFFSET + hashes % _N_METADATA_FEATURES
    features = np.hstack([stat_idx, bin_idx, meta_idx])
    values = np.hstack(
        [stat_values, np.full(bin_idx.shape, _LEVEL_VALUE), np.ones(meta_idx.shape)]
    )

    width = features.shape[1]
    row_ends = np.repeat(bounds[1:], width)
    return SparseRows(
        np.insert(buckets, row_ends, features.ravel()),
        np.insert(word_values, row_ends, values.ravel()),
        bounds + width * np.arange(n_texts + 1),
    )


def compute_text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute `STATISTICS` for each text, scaled to roughly [0, 1]; undefined values are 0."""
    data = np.frombuffer(words.data, np.uint8)
    text_idx = parent_indices(words.bounds)
    n_texts = len(words.counts)
    n_words = words.counts.clip(1)
    n_bytes = (np.diff(words.text_offsets) - 1).clip(1)
    byte_keys = np.repeat(np.arange(n_texts) * 256, np.diff(words.text_offsets)) + data
    statistics = {}
    byte_counts = np.bincount(byte_keys, minlength=256 * n_texts).reshape(n_texts, 256)
    byte_counts[:, ord("\n")] -= 1
    for name, characters in _CHARACTER_KINDS.items():
        statistics[name] = (
            byte_counts[:, list(characters.encode())].sum(axis=1) / n_bytes
        )

    lengths = words.end - words.start
    _, counts, bounds = _count_hashes(words.hashes, text_idx, n_texts)
    in_same_text = text_idx[2:] == text_idx[:-2]
    trigrams = window_hashes(words.hashes, 3)[in_same_text]
    line_end = np.flatnonzero(data == ord("\n"))
    line_start = np.append(0, line_end[:-1] + 1)
    line_start, line_end = (
        line_start[line_end > line_start],
        line_end[line_end > line_start],
    )
    line_text_idx = np.searchsorted(words.text_offsets, line_start, side="right") - 1
    line_hashes = hash_spans(words.data, line_start, line_end)
    return statistics | {
        "size": np.log1p(words.counts) / 12,
        "word_length": reduce_lists(lengths, words.bounds) / n_words / 16,
        "short_words": reduce_lists(lengths <= 3, words.bounds) / n_words,
        "repeated_words": (words.counts - np.diff(bounds)) / n_words,
        "top_word": reduce_lists(counts - 1, bounds, np.maximum) / n_words,
        "doubled_words": reduce_lists(~run_starts(words.hashes, text_idx), words.bounds)
        / n_words,
        "repeated_triples": _duplicate_fraction(
            trigrams, text_idx[2:][in_same_text], n_texts
        ),
        "lines_per_word": np.bincount(line_text_idx, minlength=n_texts) / n_words,
        "repeated_lines": _duplicate_fraction(line_hashes, line_text_idx, n_texts),
    }


def _count_hashes(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashes (low 32 bits), their counts and the per-text bounds."""
    keys = np.sort(text_idx << 32 | (hashes & 0xFFFFFFFF).astype(np.int64))
    runs = run_bounds(run_starts(keys))
    distinct = keys[runs[:-1]]
    bounds = np.searchsorted(distinct, np.arange(n_texts + 1) << 32)
    return distinct & 0xFFFFFFFF, np.diff(runs), bounds


def _duplicate_fraction(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    _, counts, bounds = _count_hashes(hashes, text_idx, n_texts)
    return reduce_lists(counts - 1, bounds) / reduce_lists(counts, bounds).clip(1)
