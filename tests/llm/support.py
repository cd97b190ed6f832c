"""Small synthetic documents and reference implementations of logic shared by several operators."""

import random
import re

from tokenizers import Tokenizer

from mailsift.llm.queries import TOKENIZER
from mailsift.llm.tokens import tokenizer_file
from mailsift.runtime import create_local_df

VOCABULARY = [f"w{n}" for n in range(5000)]
# Exceeds the chunk size used by Python tasks.
LONG_TEXT = " ".join(random.Random(0).choices(VOCABULARY, k=220_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "?!",
    "x",
    "ÉCOLE École école İ ΟΔΟΣ",
    "e\u0301 \u0301 a\u00a0b\u2028c\x1fd\x00e",
    "𝐀𝐁 漢字かな 😀 it's <|endoftext|> 42",
    "z" * 3000,
    "same same same same same same",
    "same same same same same same",
    LONG_TEXT,
]


def documents(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key]))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_token_ids(texts, eos_id, name=TOKENIZER):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
