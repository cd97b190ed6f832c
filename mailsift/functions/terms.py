"""Tokenize text and extract n-grams for term-frequency features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from pkgutil import resolve_name

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    zip_with,
)

from mailsift.functions.common import bind_once, null_to_empty
from mailsift.functions.text import NOT_SPACE, SPACE, lower_case

WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def word_tokens(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract lowercase words in order. By default, a word is two or more word characters."""
    return regexp_extract_all(lower_case(null_to_empty(text)), lit(pattern), 0)


def tokenize_words_and_symbols(text: Column | str) -> Column:
    """Split lowercased text into alphanumeric tokens and individual non-whitespace symbols."""
    pattern = rf"[\p{{L}}\p{{N}}]++|{NOT_SPACE}"
    return regexp_extract_all(lower_case(null_to_empty(text)), lit(pattern), 0)


def word_ngrams(words: Column, n: int) -> Column:
    """Return all space-joined word n-grams, or an empty array if there are fewer than `n` words."""
    if n == 1:
        return words
    count = greatest(size(words) - (n - 1), lit(0))
    ngrams = F.slice(words, 1, count)
    for start in range(2, n + 1):
        next_words = F.slice(words, start, count)
        ngrams = zip_with(
            ngrams, next_words, lambda acc, word: concat(acc, lit(" "), word)
        )
    return ngrams


def char_ngrams(text: Column, n: int) -> Column:
    """Return all substrings of `n` code points, including overlapping ones."""
    return regexp_extract_all(text, lit(f"(?s)(?=({'.' * n}))."), 1)


def count_terms(terms: Column) -> Column:
    """Count each distinct term in an array, returning `array<struct<term, n>>`.

    Run-length encoding the sorted array within each row avoids a shuffle by message and term.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        def build_counts(boundaries: Column) -> Column:
            n_runs = greatest(size(boundaries) - 1, lit(0))
            return zip_with(
                F.slice(boundaries, 1, n_runs),
                F.slice(boundaries, 2, n_runs),
                lambda start, end: struct(
                    get(sorted_terms, start).alias("term"),
                    (end - start).cast("long").alias("n"),
                ),
            )

        boundaries = F.filter(
            sequence(lit(0), size(sorted_terms)),
            lambda i: ~get(sorted_terms, i).eqNullSafe(get(sorted_terms, i - 1)),
        )
        return bind_once(boundaries, build_counts)

    return bind_once(sort_array(terms), run_length_encode)


@dataclass(frozen=True)
class Analyzer:
    """Extracts word or character n-grams of length `ngram_min` to `ngram_max` as terms.

    Words are matches of `token_pattern`, a Java regex. Alternatively, `tokenizer` names a function
    that maps a text column to an array of words, given as 'module:function' to be serializable.
    `stop_words` are removed before building n-grams. `sublinear_tf` scales a count c to 1 + ln(c).
    """

    unit: str = "word"
    ngram_min: int = 1
    ngram_max: int = 2
    token_pattern: str = WORD_PATTERN
    tokenizer: str | None = None
    stop_words: Sequence[str] = ()
    sublinear_tf: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "stop_words", tuple(sorted(self.stop_words)))
        if self.unit not in ("word", "char"):
            raise ValueError(
                f"The analyzer's unit is 'word' or 'char', not {self.unit!r}."
            )
        if not 1 <= self.ngram_min <= self.ngram_max:
            raise ValueError(
                f"Invalid n-gram range {self.ngram_min} to {self.ngram_max}."
            )

    def terms(self, text: Column | str = "body_clean") -> Column:
        """Return all term occurrences in the text, or an empty array (never null) if none."""
        if self.unit == "word":
            units, ngram_fn = self._words(text), word_ngrams
        else:
            single_spaced = regexp_replace(
                lower_case(null_to_empty(text)), f"{SPACE}{{2,}}", " "
            )
            units, ngram_fn = single_spaced, char_ngrams
        sizes = range(self.ngram_min, self.ngram_max + 1)
        return bind_once(
            units, lambda value: concat(*[ngram_fn(value, n) for n in sizes])
        )

    def _words(self, text: Column | str) -> Column:
        if self.tokenizer:
            words = array_remove(resolve_name(self.tokenizer)(null_to_empty(text)), "")
        else:
            words = word_tokens(text, self.token_pattern)
        if not self.stop_words:
            return words
        return F.filter(words, lambda word: ~word.isin(*self.stop_words))


UNIGRAM_BIGRAM_ANALYZER = Analyzer()
