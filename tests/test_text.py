"""Text cleaning and tokenization tests. All addresses, links, markup and replies are synthetic."""

import time

import pytest
from pyspark.sql.functions import count_distinct

from mailsift.functions.common import digest
from mailsift.functions.labels import binary_label
from mailsift.functions.markup import decode_entities, has_markup, strip_html
from mailsift.functions.prompts import build_chat_turns, reply_label
from mailsift.functions.terms import Analyzer, count_terms, word_tokens
from mailsift.functions.text import ALL_PLACEHOLDERS, normalize_text, trim_whitespace
from mailsift.operators.cleaning import CleaningConfig, clean_messages
from tests.support import apply_to_texts


def assert_text_outputs(spark, transform, cases):
    assert (
        dict(zip(cases, apply_to_texts(spark, transform, list(cases)), strict=True))
        == cases
    )


def test_strip_html_removes_tags_scripts_styles_and_comments(spark):
    cases = {
        "<h2>Prize</h2><script>show('</p>')</script><a href='x'>Claim</a>": " Prize   Claim ",
        "a<!-- <b>hidden</b> -->b<STYLE type='t'>\np{}\n</Style >c": "a b c",
        "<scripted>kept</script>": " kept ",
        "<script>never closed": " never closed",
        "1 < 2 and 3 > 2 <b": "1 < 2 and 3 > 2 <b",
        "&lt;b&gt;shown&lt;/b&gt;": "<b>shown</b>",
        None: "",
    }
    assert_text_outputs(spark, strip_html, cases)


def test_has_markup_requires_tag_start_before_closing_bracket(spark):
    cases = {"<p\n>": True, "> <p": False, "<3 >": False, "</>": True, None: False}
    assert_text_outputs(spark, has_markup, cases)


def test_entities_are_decoded_once(spark):
    cases = {
        "&amp;lt; &#38;amp; &&#108;t;": "&lt; &amp; &lt;",
        "&#8217;&#x2019;&#X0002019;&#128230;": "’’’📦",
        "&nbsp;&copy;&middot;&quot;&apos;": "\xa0©·\"'",
        "&#xFEFF;": "\ufeff",
        "&#0; &#xD800; &#x110000; &AMP; &amp": "&#0; &#xD800; &#x110000; &AMP; &amp",
    }
    assert_text_outputs(spark, decode_entities, cases)


def test_default_normalization(spark):
    cases = {
        "Ask Help@Bank.example or see HTTPS://bank.example/x!": "ask <email> or see <url>",
        "http://user@host.example/x": "<url>",
        "a@b.c_d@e.f and a@b then c@d.e": "<email><email> and a@b then <email>",
        "\xa0 a\u2003\r\n b\u200b 12 ": "a b\u200b 12",
        "www. ÉI": "www. éi",
        None: "",
    }
    assert_text_outputs(spark, normalize_text, cases)


def test_handles_and_numbers_are_masked_when_enabled(spark):
    cases = {
        "Hi @Ann_1@bo 𝐀@x": "Hi <user>@bo 𝐀@x",
        "v1.20,5. 1..2": "v<number>. <number>..<number>",
    }
    assert_text_outputs(
        spark, lambda text: normalize_text(text, False, ALL_PLACEHOLDERS), cases
    )


@pytest.mark.parametrize(
    "text",
    [
        "--> " + "<!--" * 100_000,
        "</script></style>" + "<script <style " * 30_000,
        "<a" * 200_000,
        "<" * 400_000,
        "A" * 400_000 + "@",
        "𝐀" * 200_000 + "@",
        "a@" * 200_000,
        "a@" + "b." * 200_000,
        "1." * 200_000,
        "x" + " " * 400_000 + "x@",
        "&#" + "0" * 400_000,
        "&amp;" * 100_000,
    ],
    ids=lambda text: ascii(text[:12]),
)
def test_adversarial_input_is_cleaned_in_linear_time(spark, text):
    def clean_body(body):
        return normalize_text(
            strip_html(trim_whitespace(body)), placeholders=ALL_PLACEHOLDERS
        )

    start = time.monotonic()
    apply_to_texts(spark, clean_body, [text])
    assert time.monotonic() - start < 10


def test_length_limits_are_inclusive_and_count_code_points(spark):
    bodies = [("ab",), ("abc",), ("📦📦📦📦",), ("abcde",), (None,)]
    messages_df = spark.createDataFrame(bodies, "body string")
    cleaned_df = clean_messages(messages_df, CleaningConfig(min_length=3, max_length=4))
    assert sorted(row.body_clean for row in cleaned_df.collect()) == ["abc", "📦📦📦📦"]


def test_disabling_strip_html_preserves_markup_and_html_flag(spark):
    messages_df = spark.createDataFrame(
        [("<B>x</B>", False)], "body string, body_is_html boolean"
    )
    unstripped_row = clean_messages(
        messages_df, CleaningConfig(lower=False, strip_html=False)
    ).first()
    stripped_row = clean_messages(messages_df).first()
    assert (unstripped_row.body_clean, unstripped_row.body_is_html) == (
        "<B>x</B>",
        False,
    )
    assert (stripped_row.body_clean, stripped_row.body_is_html) == ("x", True)


def test_raw_labels_and_replies_map_to_binary_labels(spark):
    label_cases = {"\xa0Phishing\t": 1, "0": 0, "LEGITIMATE": 0, "01": None, None: None}
    assert_text_outputs(spark, binary_label, label_cases)
    reply_cases = {
        "Phishing.": 1,
        " 1 ": 1,
        "not phishing": 1,
        "1.": 0,
        "": 0,
        None: None,
    }
    assert_text_outputs(spark, reply_label, reply_cases)


def test_prompt_without_examples_is_zero_shot(spark):
    [turns] = apply_to_texts(
        spark, lambda text: build_chat_turns(text, examples=()), ["hello"]
    )
    assert [turn.role for turn in turns] == ["system", "user"]


def test_tokenization_ngrams_and_term_counts(spark):
    assert_text_outputs(
        spark,
        word_tokens,
        {"Don't <URL> a x_1 Éa": ["don", "url", "x_1", "éa"], None: []},
    )
    ngram_cases = {"aa, b cc dd": ["aa cc", "cc dd", "aa cc dd"], "aa": []}
    assert_text_outputs(spark, Analyzer("word", 2, 3).terms, ngram_cases)
    assert_text_outputs(
        spark, Analyzer("char", 2, 3).terms, {"A \n📦": ["a ", " 📦", "a 📦"], "": []}
    )
    term_count_cases = {"bb aa bb": [("aa", 1), ("bb", 2)], "": []}
    assert_text_outputs(
        spark, lambda text: count_terms(word_tokens(text)), term_count_cases
    )


def test_digest_distinguishes_column_boundaries(spark):
    pairs = [("ab", "c"), ("a", "bc"), ("1:a", ""), ("", "1:a"), (None, "x"), ("", "x")]
    df = spark.createDataFrame(pairs, "first string, second string")
    assert (
        df.agg(count_distinct(digest("first", "second"))).first()[0] == len(pairs) - 1
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: CleaningConfig(min_length=5, max_length=4),
        lambda: CleaningConfig(placeholders=("phone",)),
        lambda: Analyzer("sentence"),
        lambda: Analyzer(ngram_min=2, ngram_max=1),
    ],
)
def test_invalid_options_are_rejected(make):
    with pytest.raises(ValueError):
        make()
