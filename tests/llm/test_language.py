"""Test language identification on synthetic languages and Viterbi against a reference loop."""

import random

import numpy as np
import pytest

from mailsift.llm.arrays import lengths_to_bounds
from mailsift.llm.language import fit_language_model, identify_languages
from mailsift.llm.scripts import SCRIPT_NUMBERS, alphabet
from mailsift.llm.viterbi import viterbi_decode
from mailsift.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents

SYLLABLES = {"aa": "ka lo mi nu te", "bb": "sch ung ber ä te", "cc": "ди ро ва ны"}


def generate_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, 40, seed))
        for lang in SYLLABLES
        for seed in range(1, 40)
    ]
    rows += [(None, generate_text("aa", 9)), ("aa", None), ("no letters", "123")]
    train_df = create_local_df(spark, rows, "lang string, text string").coalesce(2)
    return fit_language_model(train_df, max_per_language=20)


@pytest.mark.parametrize(("spread", "penalty"), [(9, 12), (2, 300), (1, 5), (9, 0)])
def test_viterbi_finds_an_optimal_path(spread, penalty):
    bounds = lengths_to_bounds(np.array([0, 1, 700, 0, 127, 128, 129, 5, 0]))
    scores = -np.random.default_rng(1).integers(spread, size=(bounds[-1], 3))
    states = viterbi_decode(scores, bounds, penalty)
    for start, end in zip(bounds, bounds[1:]):
        best_scores, path = np.zeros(3), states[start:end]
        for row in scores[start:end]:
            best_scores = np.maximum(best_scores, best_scores.max() - penalty) + row
        emission_score = scores[np.arange(start, end), path].sum()
        assert (
            emission_score - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )


def test_spans_split_on_language_change_but_not_on_single_loanword(spark, model):
    parts = [generate_text("aa", 30), generate_text("bb", 12), generate_text("cc", 1)]
    texts = [
        "😀 " + ". ".join(parts),
        f"{parts[0]} {generate_text('bb', 1)} {parts[0]}",
    ]
    mixed_row, loanword_row = collect_sorted(
        identify_languages(documents(spark, texts), model)
    )
    assert [(s.lang, texts[0][s.start : s.end]) for s in mixed_row.spans] == list(
        zip(SYLLABLES, parts)
    )
    assert mixed_row.lang_pred == "aa"
    assert mixed_row.score == pytest.approx(180 / sum(map(str.isalpha, texts[0])))
    assert [span.lang for span in loanword_row.spans] == ["aa"]


def test_script_restricts_candidate_languages(model):
    assert model.languages == ("aa", "bb", "cc")
    candidates = [
        model.candidates[SCRIPT_NUMBERS[name]] for name in ("latin", "cyrillic", "thai")
    ]
    assert np.array(candidates, int).tolist() == [[1, 1, 0], [0, 0, 1], [1, 1, 1]]


def test_letters_in_unseen_script_do_not_count_towards_any_language(spark):
    train_df = create_local_df(
        spark, [("aa", generate_text("aa", 50))], "lang string, text string"
    )
    texts = [
        generate_text("cc", 9),
        f"{generate_text('aa', 1)} {generate_text('cc', 3)}",
        generate_text("aa", 9),
    ]
    rows = collect_sorted(
        identify_languages(documents(spark, texts), fit_language_model(train_df))
    )
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("aa", 0),
        ("aa", 0.25),
        ("aa", 1),
    ]


def test_combining_marks_inherit_script_of_base_letter():
    scripts = alphabet().scripts(
        np.array([ord(c) for c in "\u0301e\u0301\u0302 \u0301कि"])
    )
    latin = SCRIPT_NUMBERS["latin"]
    devanagari = SCRIPT_NUMBERS["devanagari"]
    assert scripts.tolist() == [0, latin, latin, latin, 0, 0, devanagari, devanagari]


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    edge_case_df = documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "'old' AS score", "1 AS spans"
    )
    for text, row in zip(
        EDGE_CASE_TEXTS,
        collect_sorted(identify_languages(edge_case_df, model)),
        strict=True,
    ):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = fit_language_model(
        create_local_df(spark, [], "lang string, text string")
    )
    assert (
        identify_languages(documents(spark, ["word"]), empty_model).first().lang_pred
        == "und"
    )
