"""Identify the language of a text, and of each span in a mixed-language text.

A word is a run of letters in one script. The script narrows the candidates to the languages that
use it, which are scored by naive Bayes on character n-grams. Viterbi decoding then labels all words
jointly, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from mailsift.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_bounds,
    run_starts,
)
from mailsift.llm.batches import (
    add_computed_columns,
    arrow_schema,
    map_batches,
    to_record_batch,
    iter_slices,
)
from mailsift.llm.scripts import N_SCRIPTS, NO_LETTER, Alphabet, alphabet
from mailsift.llm.viterbi import viterbi_decode
from mailsift.llm.words import hash_spans, join_lines
from mailsift.runtime import share

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>"
_COUNTS_SCHEMA = "lang string, feature int, n bigint"

_NGRAM_HASH_BITS = 17
_N_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_MAX_NGRAM_LENGTH = 4
# Interpolation weight of the all-language mean in each language's n-gram distribution.
_SMOOTHING = 0.02
# A language uses a script if at least this fraction of its letters belong to it.
_MIN_SCRIPT_SHARE = 0.02
# Overlapping n-grams are correlated, so their summed log probabilities are scaled down.
_NGRAM_WEIGHT = 0.25
# Maximum per-word penalties in nats, for candidate and non-candidate languages respectively.
_MAX_EVIDENCE = 5
_WRONG_SCRIPT_PENALTY = 60
_STEPS_PER_NAT = 32


class _LetterRuns:
    """Code point offsets of the words in a batch of texts, and each distinct word's letters."""

    def __init__(self, texts: pa.Array, letters: Alphabet) -> None:
        code_points = np.frombuffer(
            join_lines(texts)[0].decode().encode("utf-32-le"), "<u4"
        )
        self.text_offsets = lengths_to_bounds(pc.utf8_length(texts).to_numpy() + 1)
        scripts = letters.scripts(code_points)
        script_bounds = run_bounds(run_starts(scripts))
        is_word = scripts[script_bounds[:-1]] != NO_LETTER
        self.start = script_bounds[:-1][is_word]
        self.end = script_bounds[1:][is_word]
        self.bounds = np.searchsorted(self.start, self.text_offsets)

        folded = letters.folded.take(code_points) * (scripts != NO_LETTER)
        hashes = hash_spans(folded.tobytes(), 2 * self.start, 2 * self.end)
        self.distinct, unique_hashes = pd.factorize(hashes)
        occurrence_idx = np.empty(len(unique_hashes), np.intp)
        occurrence_idx[self.distinct] = np.arange(len(hashes))
        starts = self.start[occurrence_idx]
        self.script, self.n_letters = scripts[starts], self.end[occurrence_idx] - starts
        self._spelling = folded[concat_ranges(starts, self.n_letters + 1)].astype(
            np.uint64
        )

    def grams(self) -> Iterator[np.ndarray]:
        """For each n from 2, yield hashed n-grams ending at each distinct word's letters or end."""
        ngram = self._spelling
        continues_word = np.roll(ngram, 1) != 0
        for n in range(2, _MAX_NGRAM_LENGTH + 1):
            ngram = (np.roll(ngram, 1) * continues_word) << 16 | self._spelling
            yield (
                (ngram * 5 + n) * 0x9E3779B97F4A7C15 >> 64 - _NGRAM_HASH_BITS
            ).astype(np.intp)

    def feature_counts(self) -> np.ndarray:
        """Return the count per n-gram bucket, followed by the letter count per script."""
        word_counts = np.bincount(self.distinct)
        weights = np.repeat(word_counts, self.n_letters + 1)
        ngram_counts = sum(
            np.bincount(ngram, weights, _N_NGRAM_BUCKETS) for ngram in self.grams()
        )
        script_counts = np.bincount(
            self.script, word_counts * self.n_letters, N_SCRIPTS
        )
        return np.concatenate([ngram_counts, script_counts]).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities and script usage flags, with one column per language.

    The model takes half a megabyte per language, regardless of corpus size.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    writes: np.ndarray
    letters: Alphabet

    @property
    def candidates(self) -> np.ndarray:
        """Mask of candidate languages per script. A script that no language uses allows all."""
        return self.writes | ~self.writes.any(axis=1, keepdims=True)

    def label(self, texts: pa.Array, switch_penalty: float) -> list:
        """Return the predicted language, score and language spans of each text."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
        words = _LetterRuns(texts, self.letters)
        scores = self._word_scores(words).take(words.distinct, axis=0)
        states = viterbi_decode(
            scores, words.bounds, round(switch_penalty * _STEPS_PER_NAT)
        )

        word_to_text = parent_indices(words.bounds)
        span_bounds = run_bounds(run_starts(word_to_text, states))
        text_idx = word_to_text[span_bounds[:-1]]
        lang_idx = states[span_bounds[:-1]]
        is_known = self.writes.any(axis=1)[words.script]
        n_letters = reduce_lists(
            (words.n_letters * is_known).take(words.distinct), span_bounds
        )
        span_scores = reduce_lists(scores, span_bounds) / _STEPS_PER_NAT
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(lang_idx)), lang_idx] / odds.sum(axis=1)

        lang_scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(lang_scores, (text_idx, lang_idx), n_letters * confidence)
        total_letters = reduce_lists(words.end - words.start, words.bounds)
        names = pa.array([*self.languages, UNDETERMINED])
        offset = words.text_offsets[text_idx]
        positions = [
            words.start[span_bounds[:-1]] - offset,
            words.end[span_bounds[1:] - 1] - offset,
        ]
        fields = [*positions, names.take(lang_idx)]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return [
            names.take(
                np.where(
                    total_letters > 0, lang_scores.argmax(axis=1), len(self.languages)
                )
            ),
            lang_scores.max(axis=1) / np.maximum(total_letters, 1),
            to_list_array(spans, np.searchsorted(text_idx, np.arange(len(texts) + 1))),
        ]

    def _word_scores(self, words: _LetterRuns) -> np.ndarray:
        """Score each distinct word per language, relative to its most likely candidate."""
        letter_scores = sum(
            self.log_probabilities.take(ngram, axis=0) for ngram in words.grams()
        )
        scores = _NGRAM_WEIGHT * reduce_lists(
            letter_scores, lengths_to_bounds(words.n_letters + 1)
        )
        is_candidate = self.candidates[words.script]
        best = np.max(
            scores, axis=1, keepdims=True, where=is_candidate, initial=-np.inf
        )
        relative_scores = np.where(
            is_candidate,
            np.maximum(scores - best, -_MAX_EVIDENCE),
            -_WRONG_SCRIPT_PENALTY,
        )
        return np.rint(relative_scores * _STEPS_PER_NAT).astype(np.int16)


def fit_language_model(
    documents: DataFrame, max_per_language: int = 20_000
) -> LanguageModel:
    """Train a model to predict `lang` from the full `text`, using documents that have both.

    A language with more than `max_per_language` documents is downsampled to about that many by
    text hash. Each task pre-aggregates its counts before the shuffle. To bound the model size,
    more than `MAX_LANGUAGES` distinct languages raises a ValueError.
    """
    labelled_df = documents.select("lang", "text").where(col("lang").isNotNull())
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} different values.")
    n_docs = create_map(*[lit(x) for pair in doc_counts.items() for x in pair])[
        col("lang")
    ]
    is_sampled = (
        pmod(xxhash64("text"), n_docs) < max_per_language if doc_counts else lit(False)
    )
    schema = arrow_schema(_COUNTS_SCHEMA)
    shared_alphabet = share(documents.sparkSession, alphabet())

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).drop_null()
                for chunk in iter_slices(texts):
                    totals[lang] += _LetterRuns(
                        texts[chunk], shared_alphabet.value
                    ).feature_counts()
        for lang, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield to_record_batch(
                [pa.repeat(lang, len(nonzero)), nonzero, counts[nonzero]], schema
            )

    partial_counts_df = map_batches(
        labelled_df.where(is_sampled), count_features, _COUNTS_SCHEMA
    )
    return _build_model_from_counts(
        partial_counts_df.groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )


def _build_model_from_counts(table: pa.Table) -> LanguageModel:
    languages = table["lang"].unique().sort()
    counts = np.zeros((_N_NGRAM_BUCKETS + N_SCRIPTS, max(len(languages), 1)))
    lang_idx = pc.index_in(table["lang"], languages).to_numpy()
    counts[table["feature"].to_numpy(), lang_idx] = table["n"].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0).clip(1) for part in np.split(counts, [_N_NGRAM_BUCKETS])
    )
    smoothed = (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING * ngram_freqs.mean(
        axis=1, keepdims=True
    )
    uses_script = script_freqs >= _MIN_SCRIPT_SHARE
    log_probabilities = np.log(smoothed + 1e-9).astype(np.float32)
    return LanguageModel(
        tuple(languages.to_pylist()), log_probabilities, uses_script, alphabet()
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 10.0,
    text: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans`, replacing any existing columns with those names.

    `spans` are runs of words in one language, from code point `start` to `end` (exclusive). Each
    language switch costs `switch_penalty` nats. A language's score is the fraction of the text's
    letters in its spans, weighted by each span's confidence. `lang_pred` is the highest-scoring
    language, with ties broken by name. Letters in a script that no trained language uses do not
    count towards any language.

    Null texts and texts without letters get 'und', score 0 and no spans, as does every text if the
    model was trained on no rows. Rows are labelled independently.
    """
    shared_model = share(documents.sparkSession, model)
    return add_computed_columns(
        documents,
        lambda texts: shared_model.value.label(texts, switch_penalty),
        _RESULT_SCHEMA,
        text,
    )
