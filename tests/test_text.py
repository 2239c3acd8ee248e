import re

from hypothesis import given, settings
from hypothesis import strategies as st

from moodstream.functions import text
from moodstream.functions.lookup import dictionary
from tests.building import evaluate_on_texts


def assert_maps(spark, column_fn, expected):
    assert (
        dict(zip(expected, evaluate_on_texts(spark, column_fn, expected))) == expected
    )


def test_clean_text_removes_urls_and_collapses_whitespace_without_trimming(spark):
    expected = {
        "NBA https://example.com/a, wow": "NBA wow",
        "NBA http://example.com": "NBA ",
        "a\r\n\tb\x0bc\x0c": "a b c ",
        "httpd is down": " is down",
        "seehttp://x now": "see now",
        "HTTP://X www.x.com http": "HTTP://X www.x.com http",
        "#NBA @fan \U0001f3c0": "#NBA @fan \U0001f3c0",
        "a  b http://x y z": "a  b z",
        "http://a http://b": " ",
        "   ": " ",
        "https://example.com/nba": "",
        None: None,
    }
    assert_maps(spark, text.clean_text, expected)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["http", "ht", "tp", "x", *" \t\n\x0b\x0c\r\x1c\x85 "])
        ).map("".join)
    )
)
def test_clean_text_matches_reference_regex_and_is_idempotent(spark, texts):
    expected = [
        re.sub(r"(?a)\s+", " ", re.sub(r"(?a)http\S+", "", raw_text))
        for raw_text in texts
    ]
    assert (
        evaluate_on_texts(spark, text.clean_text, texts + expected)
        == expected + expected
    )


def test_flatten_newlines_replaces_each_newline_character_with_space(spark):
    assert_maps(spark, text.flatten_newlines, {"a\r\nb\tc": "a  b\tc"})


def test_preview_truncates_by_code_point_and_always_appends_ellipsis(spark):
    expected = {
        "abcdef": "abc...",
        "a": "a...",
        "\U0001f3c0" * 4: "\U0001f3c0" * 3 + "...",
        None: "...",
    }
    assert_maps(spark, lambda column: text.preview(column, 3), expected)


def test_contains_keyword_matches_case_insensitive_literal_substring(spark):
    assert_maps(
        spark,
        lambda column: text.contains_keyword(column, "N.A%"),
        {"wn.a%x": True, "NBA": False, None: None},
    )


def test_words_extracts_unicode_alphanumeric_sequences(spark):
    expected = {
        "Monarch's #3pt_line": ["monarch", "s", "3pt", "line"],
        "ÉTÉ 日本 ٣²": ["été", "日本", "٣"],
        "İzmir": ["i̇zmir"],
        "?!": [],
        None: [],
    }
    assert_maps(spark, text.words, expected)
    assert all(
        text.extract_words(raw_text or "") == words
        for raw_text, words in expected.items()
    )


def test_hashtags_are_deduplicated_case_insensitively(spark):
    assert_maps(
        spark,
        text.hashtags,
        {"#NBA x#nba ##go_2#b # c": ["nba", "go_2", "b"], "none": [], None: []},
    )


def test_tokens_preserve_contractions(spark):
    expected = {
        "Isn’t rock'n'roll 2good'": ["isn't", "rock'n", "roll", "good"],
        None: [],
    }
    assert_maps(spark, text.tokens, expected)


def test_dictionary_looks_up_values_and_returns_null_for_missing_keys(spark):
    entries = {f"wörd{i}": i for i in range(300)} | {'"': -1, "": -2}
    assert_maps(
        spark, dictionary(entries, "int"), entries | {"other": None, None: None}
    )
    assert_maps(spark, dictionary({}, "int"), {"other": None})
