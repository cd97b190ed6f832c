"""Encode texts with a `tokenizers` file inside tasks."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from mailsift.llm.arrays import lengths_to_bounds, concat_ranges
from mailsift.llm.words import WHITESPACE_CASED, Words, split_words

_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 24
_WORDS_PER_CALL = 256

# Every kind of ASCII white space, next to what normalisers and splitters treat specially.
_PROBE_TEXT = " It's  12\tÉTÉS,\n\n(e\u0301 \u0301x)\r\n- 't\vΟΔΟΣ\f漢 字 new york . . "


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer in `folder`, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """Gives each text its token ids, without special tokens, followed by `end_id`.

    A tokenizer that drops white space encodes a word alike wherever it stands, so its words are
    looked up in a cache of a fixed size first. Broadcast the encoder: a Python worker then keeps
    that cache from task to task. Other tokenizers see whole texts.
    """

    def __init__(self, path: str | Path, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        tokenizer = self._load()
        largest_id = max(end_id, *tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if largest_id < 1 << 16 else "<u4")
        apart = tokenizer.encode(
            _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
        )
        self.word_by_word = (
            apart.ids == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, and their bounds. Null counts as empty."""
        texts = texts.fill_null("")
        if self.word_by_word:
            words = split_words(texts, WHITESPACE_CASED)
            ids, word_bounds = self._cache.encode(words)
            bounds = word_bounds[words.bounds]
        else:
            encode = self._tokenizer.encode
            each = [
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            ]
            ids = np.concatenate([[], *each]).astype(self.id_type)
            bounds = lengths_to_bounds(np.array([len(one) for one in each]))
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._tokenizer, self.id_type)


class WordCache:
    """The ids of recent words. A word's hash picks its slot, and a full cache starts afresh."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        id_type: np.dtype,
        n_slots: int = _CACHE_SLOTS,
        n_ids: int = _CACHE_IDS,
    ) -> None:
        self._tokenizer = tokenizer
        self._slots = np.zeros(
            n_slots, [("hash", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._ids = np.empty(n_ids, id_type)
        self._limit, self._used = n_ids, 0

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words back to back, and each word's bounds among them."""
        if self._used >= self._limit:
            self._slots[:], self._used = 0, 0
        slot = (words.hashes % len(self._slots)).astype(np.intp)
        entries = self._slots.take(slot)
        missed = np.flatnonzero(entries["hash"] != words.hashes)
        if len(missed):
            codes, distinct = pd.factorize(words.hashes[missed])
            examples = np.empty(len(distinct), np.intp)
            examples[codes] = missed
            fresh = self._tokenize(words, examples)
            self._slots.put(slot[examples], fresh)
            entries.put(missed, fresh.take(codes))
        lengths = entries["length"]
        return self._ids.take(
            concat_ranges(entries["start"], lengths)
        ), lengths_to_bounds(lengths)

    def _tokenize(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """Store the ids of these words and return their entries."""
        spans = zip(words.start[positions].tolist(), words.end[positions].tolist())
        spelled = [
            words.data[start:end].decode(errors="replace") for start, end in spans
        ]
        ids, lengths = [], []
        for first in range(0, len(spelled), _WORDS_PER_CALL):
            some = spelled[first : first + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(some))
            )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._used - len(self._ids)))
        self._ids[start : self._used] = ids
        entries = np.empty(len(positions), self._slots.dtype)
        entries["hash"], entries["length"] = words.hashes[positions], np.concatenate(
            lengths
        )
        entries["start"] = start + lengths_to_bounds(entries["length"])[:-1]
        return entries
