"""Test licence scanning on synthetic texts: exact phrases against brute force, and reworded notices."""

import random

import pyarrow as pa
import pytest

from mailsift.llm.licence_templates import TEMPLATES
from mailsift.llm.licences import LicenceIndex, scan_licences
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    plain_words,
)

NOTICES = {
    template.label: template.text for template in TEMPLATES if template.key_phrases
}


def get_label_scores(text):
    _, [matches] = LicenceIndex(TEMPLATES, 0.6).scan(pa.array([text]))
    return {label: score for _, _, label, score in matches}


def test_finds_every_occurrence_of_exact_phrases(spark):
    rng = random.Random(1)
    fragments = "CC,by,cc-by,NC,all rights,Reserved.,General Public,license,x".split(
        ","
    )
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(200)]
    texts += ["cc", "by", *EDGE_CASE_TEXTS, f"{LONG_TEXT} all rights reserved"]
    conflicting_columns_df = documents(spark, texts).selectExpr(
        "*", "1 AS labels", "2 AS matches"
    )
    rows = collect_sorted(scan_licences(conflicting_columns_df))
    phrases = {
        tuple(plain_words(t.text)): n
        for n, t in enumerate(TEMPLATES)
        if not t.key_phrases
    }
    sizes = set(map(len, phrases))
    for text, row in zip(texts, rows, strict=True):
        words = tuple(plain_words(text))
        ngrams = (
            (start, words[start : start + n])
            for n in sizes
            for start in range(len(words) - n + 1)
        )
        expected_matches = sorted(
            (start, phrases[ngram]) for start, ngram in ngrams if ngram in phrases
        )
        assert [
            (match.start, match.template) for match in row.matches
        ] == expected_matches
        assert row.labels == sorted(
            {TEMPLATES[index].label for _, index in expected_matches}
        )
        assert (row.n_words, row.score) == (len(words), bool(expected_matches))


@pytest.mark.parametrize("label", NOTICES)
def test_finds_notice_inside_code_comment(label):
    commented = NOTICES[label].upper().replace("\n", "\n * ")
    assert get_label_scores(f"int x; /* {commented} */ int y;")[label] == 1


def test_notice_match_allows_rewording_but_requires_key_phrases_and_order():
    reworded = (
        NOTICES["mit"]
        .replace("any person", "any person or firm")
        .replace("associated", "")
    )
    assert 0.6 < get_label_scores(reworded)["mit"] < 1
    assert not get_label_scores(
        NOTICES["mit"].replace("free of charge", "for a charge")
    )
    fragmented = (" filler" * 10 + " ").join(NOTICES["mit"].split(","))
    assert not get_label_scores(fragmented)
    assert "gpl-2.0" not in get_label_scores(NOTICES["gpl-3.0"])


def test_empty_table(spark):
    assert scan_licences(documents(spark, [])).isEmpty()
