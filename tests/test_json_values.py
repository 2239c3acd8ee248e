import json
import random

from moodstream.functions import json_values
from tests.building import evaluate_on_texts, post_line

# Synthetic inputs, most of them deliberately malformed in ways that a lenient parser accepts.
TEXTS = [
    '{"a":"x"}',
    ' {"a":"x"}\n',
    "{}",
    '{"a":"x","a":"y"}',
    '{"a":"x","b":"not a struct"}',
    '{"a":"x","_end":"mine"}',
    "[]",
    '[{"a":"x"}]',
    "null",
    "12",
    '"x"',
    "",
    " ",
    '{"a":"x"} junk',
    '{"a":"x"}{"a":"y"}',
    '{"a":"x"},{"a":"y"}',
    '{"a":"x"}]}',
    '{"a":"x"},{"_end":true}',
    '{"a":"x"},{"_end":0}]}',
    '{"a":"x"}],"b":[1',
    '{"a":"x",}',
    '{"a":"x"',
    '{"a":[',
    "{'a':'x'}",
    '{a:"x"}',
    '{"a":NaN}',
    '{"a":01}',
    '{"a":"x","skipped":"\\q"}',
    '{"a":"x","skipped":"raw\ttab"}',
    '{"a":"x"/* note */}',
    None,
]


def parse_strict_json(text):
    """Return the parsed value in a single-element list, or an empty list if the text is not valid JSON."""
    try:
        return [json.loads(text, parse_constant=int)]
    except (TypeError, ValueError):
        return []


def generate_corrupted_lines(count):
    rng = random.Random(1)
    line = post_line('say "NBA"\n', parent="at://a/b/c", score=-1.5, tags=[True, None])
    for _ in range(count):
        position = rng.randrange(len(line) + 1)
        yield line[:position] + rng.choice(["", *'{}[]",:\\ 0e']) + line[
            position + rng.choice([0, 1, 1, 9]) :
        ]


def test_is_json_matches_strict_parser(spark):
    texts = [*TEXTS, *generate_corrupted_lines(1500)]
    actual = evaluate_on_texts(spark, json_values.is_json, texts)
    assert [
        text
        for text, is_valid in zip(texts, actual)
        if is_valid != bool(parse_strict_json(text))
    ] == []


def test_only_valid_objects_are_parsed(spark):
    texts = [*TEXTS, *generate_corrupted_lines(1500)]
    schema = "a: string, b: struct<c: string>, commit: struct<record: struct<text: string, langs: array<string>>>"
    actual = evaluate_on_texts(
        spark, lambda text: json_values.parse_object(text, schema).isNotNull(), texts
    )
    expected = [
        any(isinstance(value, dict) for value in parse_strict_json(text))
        for text in texts
    ]
    assert [
        text
        for text, was_parsed, should_parse in zip(texts, actual, expected)
        if was_parsed != should_parse
    ] == []


def test_schema_mismatch_does_not_affect_sibling_fields(spark):
    texts = [
        '{"b":[{"a":1}],"a":"x"}',
        '{"b":"","a":"x"}',
        '{"b":{"c":{"a":1}},"a":"x"}',
        '{"a":"w","a":"x"}',
    ]
    schema = "a: string, b: struct<c: array<string>>"
    assert (
        evaluate_on_texts(
            spark, lambda text: json_values.parse_object(text, schema)["a"], texts
        )
        == ["x"] * 4
    )


def test_string_or_null_distinguishes_strings_from_unquoted_literals(spark):
    literals = ["1", "-1.5", "1.0E10", "1e999", "true", "[1]", '{"k":1,"k":2}']

    def extract_string(text):
        return json_values.string_or_null(
            json_values.parse_object(text, "a: struct<b: string>")["a"]["b"],
            text,
            "a.b",
        )

    assert (
        evaluate_on_texts(
            spark,
            extract_string,
            [json.dumps({"a": {"b": literal}}) for literal in literals],
        )
        == literals
    )
    assert evaluate_on_texts(
        spark, extract_string, ['{"a":{"b":%s}}' % literal for literal in literals]
    ) == [None] * len(literals)


def test_number_format_is_preserved_at_any_position(spark):
    literals = [
        "1.50",
        "12345678.9",
        "-0",
        "1e+3",
        "1e999",
        "true",
        '[0.10,"2.50 \\" 3.0\\\\",{"7":-1E2}]',
    ]
    strings = ["1.50", '[1.50,"x"]', "2025-04-30", "words", None]
    padding = json.dumps(['quoted "1.0" ' * 20_000, *[None] * 20_000])

    def extract_raw_value(text):
        return json_values.preserve_number_format(
            json_values.parse_object(text, "a: struct<b: string>")["a"]["b"],
            text,
            "a.b",
        )

    values = [*literals, *map(json.dumps, strings)]
    texts = [
        '{"before":%s,"a":{"b":2.0,"b": %s},"after":%s}' % (padding, value, padding)
        for value in values
    ]
    assert evaluate_on_texts(spark, extract_raw_value, texts) == literals + strings


def test_filter_string_elements_drops_non_strings(spark):
    def extract_string_elements(text):
        return json_values.filter_string_elements(
            json_values.parse_object(text, "a: array<string>")["a"], text, "a"
        )

    values = [["en", "fr"], [1, "1", None, ["en"], "en"], [], "en", {"en": 1}, None]
    expected = [["en", "fr"], ["1", "en"], [], [], [], []]
    assert (
        evaluate_on_texts(
            spark,
            extract_string_elements,
            [json.dumps({"a": value}) for value in values],
        )
        == expected
    )


def test_may_contain_prefilter_never_misses_escaped_matches(spark):
    texts = ['{"a":"wNbA"}', '{"a":"\\u004eBA"}', '{"a":"other"}']
    assert evaluate_on_texts(
        spark, lambda text: json_values.may_contain(text, "NBA"), texts
    ) == [True, True, False]
    assert evaluate_on_texts(
        spark, lambda text: json_values.may_contain(text, "a/b"), ['{"a":"a\\/b"}']
    ) == [True]
