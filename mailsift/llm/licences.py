"""Detect licence statements using a positional inverted index of the templates' rarest words.

Each template is indexed by its words with the highest inverse document frequency (IDF) across
templates, along with their positions. Each occurrence of such a word in a text votes for a template
start position. Votes that agree form a candidate, accepted once its key phrases are verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from mailsift.llm.arrays import concat_ranges, reduce_lists, run_bounds, run_starts
from mailsift.llm.batches import add_computed_columns
from mailsift.llm.licence_templates import TEMPLATES, Template
from mailsift.llm.words import ALPHANUMERIC, Words, split_words
from mailsift.runtime import share

_RESULT_SCHEMA = """n_words bigint,
    matches array<struct<start:bigint,template:int,label:string,score:double>>"""

_ANCHOR_SHARE = 0.4
_MIN_ANCHORS = 2
# Maximum number of words inserted or deleted at one position, for templates with key phrases.
_MAX_DRIFT = 6


def _hash_words(texts: Sequence[str]) -> list[np.ndarray]:
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    return np.split(words.hashes, words.bounds[1:-1])


class LicenceIndex:
    """An inverted index from anchors (rare template words) to (template, position) postings."""

    def __init__(self, templates: Sequence[Template], min_score: float) -> None:
        word_hashes = _hash_words([template.text for template in templates])
        if not all(map(len, word_hashes)):
            raise ValueError("There must be templates, and each must have a word.")
        self._labels = [template.label for template in templates]
        self._min_score = min_score
        self._lengths = [len(hashes) for hashes in word_hashes]
        self._drift = np.array([_MAX_DRIFT if t.key_phrases else 0 for t in templates])
        self._key_phrases = [
            [phrase.tobytes() for phrase in _hash_words(t.key_phrases or [t.text])]
            for t in templates
        ]

        postings = pd.DataFrame(
            [
                (word, t, i)
                for t, words in enumerate(word_hashes)
                for i, word in enumerate(words)
            ],
            columns=["word", "template", "position"],
        )
        doc_freq = postings.groupby("word")["template"].transform("nunique")
        postings["idf"] = np.log1p(len(templates) / doc_freq)
        idf_rank = postings.groupby("template")["idf"].rank(
            method="first", ascending=False
        )
        n_anchors = [
            max(_MIN_ANCHORS, math.ceil(_ANCHOR_SHARE * n)) for n in self._lengths
        ]
        anchors = postings[
            idf_rank <= np.take(n_anchors, postings["template"])
        ].sort_values("word")
        word, self._template, self._position, idf = (
            anchors[c].to_numpy() for c in anchors
        )
        self._weight = idf / np.bincount(self._template, idf)[self._template]
        self._bounds = run_bounds(run_starts(word))
        self._anchors = pd.Index(word[self._bounds[:-1]])

    def scan(self, texts: pa.Array) -> list:
        """Return the word count and template matches of each text."""
        words = split_words(texts, ALPHANUMERIC)
        matches = [[] for _ in range(len(texts))]
        for text_idx, template_idx, min_start, max_start, score in self._candidates(
            words
        ):
            text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
            drift = self._drift[template_idx]
            length = self._lengths[template_idx]
            window = words.hashes[
                max(min_start - drift, text_start) : min(
                    max_start + length + drift, text_end
                )
            ]
            if all(
                phrase in window.tobytes() for phrase in self._key_phrases[template_idx]
            ):
                start = max(min_start - text_start, 0)
                matches[text_idx].append(
                    (start, template_idx, self._labels[template_idx], score)
                )
        return [words.counts, [sorted(text_matches) for text_matches in matches]]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """Return (text index, template index, min start, max start, score) for each candidate."""
        anchor_idx = self._anchors.get_indexer(words.hashes)
        hits = np.flatnonzero(anchor_idx >= 0)
        n_postings = np.diff(self._bounds)[anchor_idx[hits]]
        posting_idx = concat_ranges(self._bounds[anchor_idx[hits]], n_postings)
        hits = np.repeat(hits, n_postings)
        votes = np.stack(
            [
                hits - self._position[posting_idx],
                self._template[posting_idx],
                words.text_of(hits),
            ]
        )
        order = np.lexsort(votes)
        (start, template_idx, text_idx), posting_idx = (
            votes[:, order],
            posting_idx[order],
        )

        starts_candidate = run_starts(text_idx, template_idx)
        starts_candidate[1:] |= np.diff(start) > self._drift[template_idx[1:]]
        bounds = run_bounds(starts_candidate)
        # Count each anchor once per candidate, even if the text repeats it.
        is_duplicate = pd.Index(
            np.cumsum(starts_candidate) * len(self._weight) + posting_idx
        ).duplicated()
        score = reduce_lists(self._weight[posting_idx] * ~is_duplicate, bounds).round(6)
        meets_threshold = score >= self._min_score
        first = bounds[:-1][meets_threshold]
        last = bounds[1:][meets_threshold] - 1
        columns = (
            text_idx[first],
            template_idx[first],
            start[first],
            start[last],
            score[meets_threshold],
        )
        return zip(*(column.tolist() for column in columns))


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    text: str = "text",
) -> DataFrame:
    """Add `n_words`, `matches`, `labels` and `score`, replacing any columns with those names.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    `matches` lists every template match in order: its zero-based word offset, the template's index
    and label, and the IDF-weighted fraction of anchors found, which is at least `min_score`.
    `labels` are distinct and sorted. `score` is the highest match score, or 0 if nothing matches.

    A null text has no words. Rows are scanned independently, without a shuffle.
    """
    index = share(documents.sparkSession, LicenceIndex(templates, min_score))
    return add_computed_columns(
        documents, lambda texts: index.value.scan(texts), _RESULT_SCHEMA, text
    ).withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.score"), lit(0.0)),
        }
    )
