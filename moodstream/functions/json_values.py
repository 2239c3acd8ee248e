"""Strict JSON parsing with an explicit schema, in a single pass except for rare ambiguous values.

Fields are declared as strings, so values of other types are returned as JSON text. The input is
reparsed only when a value's type or exact digits are both ambiguous and needed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodstream.functions.once import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flaw",
}

# Matches Spark's serialization of objects, arrays, numbers and booleans in a field declared as a string.
_NON_STRING_JSON_PATTERN = (
    r'(?s)\A(?:[\[{].*[\]}]|-?\d[\d.E-]*|"-?Infinity"|true|false)\z'
)

# Captures everything before the next number outside a string (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def parse_object(text: Column, fields: str) -> Column:
    """Parse the text into a struct of `fields` (DDL), or null unless it is exactly one valid JSON object.

    A nested value that does not match the schema becomes null without affecting other fields. For
    duplicate keys, the last value is used.
    """

    def extract_if_valid(parsed: Column) -> Column:
        parsed_cleanly = parsed["_flaw"].isNull() & (
            F.get(parsed["_enclosed"], 1)["_end"] == F.xxhash64(text)
        )
        return F.when(parsed_cleanly | is_json(text), F.get(parsed["_enclosed"], 0))

    return let(
        _parse_wrapped(text, f"struct<{fields}, _end: bigint>"), extract_if_valid
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value of any type."""

    def is_valid(parsed: Column) -> Column:
        return parsed["_flaw"].isNull() & F.get(parsed["_enclosed"], 1).eqNullSafe(
            _end_sentinel(text)
        )

    return let(_parse_wrapped(text, "string"), is_valid)


def has_key(text: Column, key: str) -> Column:
    """Check whether a JSON object contains the key, even if its value is null."""
    return F.array_contains(F.json_object_keys(text), key)


def string_or_null(value: Column, raw_json: Column, path: str) -> Column:
    """Return the parsed value if `raw_json` has a JSON string at the dotted `path`, otherwise null."""
    return F.when(
        ~value.rlike(_NON_STRING_JSON_PATTERN)
        | _is_string(_reparse_path(raw_json, path, "variant")),
        value,
    )


def preserve_number_format(value: Column, raw_json: Column, path: str) -> Column:
    """Return the value with numbers as written at the dotted `path` of `raw_json`. Spark normalizes 1.50 to 1.5."""
    # Parse numbers as strings prefixed with a marker. The input cannot contain its own hash, so it never collides.
    marker = F.sha2(raw_json, 256)
    quoted_json = F.regexp_replace(
        raw_json, _NEXT_NUMBER_PATTERN, F.concat(F.lit('$1"'), marker, F.lit('$2"'))
    )
    marked_number_pattern = F.concat(F.lit('"?'), marker, F.lit('([^"]+)"?'))
    exact_value = F.regexp_replace(
        _reparse_path(quoted_json, path, "string"), marked_number_pattern, "$1"
    )
    return F.when(
        value.rlike(_NON_STRING_JSON_PATTERN), F.coalesce(exact_value, value)
    ).otherwise(value)


def filter_string_elements(values: Column, raw_json: Column, path: str) -> Column:
    """Keep the array elements that are JSON strings at the dotted `path` of `raw_json`; empty for a null array."""
    is_ambiguous = F.exists(
        values, lambda value: value.isNull() | value.rlike(_NON_STRING_JSON_PATTERN)
    )
    strings = F.filter(
        _reparse_path(raw_json, path, "array<variant>"), _is_string
    ).cast("array<string>")
    return F.coalesce(F.when(is_ambiguous, strings).otherwise(values), F.array())


def may_contain(text: Column, literal: str, any_case: bool = True) -> Column:
    """Prefilter JSON without the cost of parsing it: false only if none of its strings contains the literal."""
    if not re.fullmatch(r"[\w .#@-]+", literal, re.ASCII):
        return F.lit(True)
    contains_literal = (
        F.lower(text).contains(literal.lower()) if any_case else text.contains(literal)
    )
    return contains_literal | text.contains("\\u")


def to_message_value(*fields: str) -> Column:
    """Serialize the columns as a UTF-8 JSON object, with explicit nulls and millisecond-precision UTC timestamps."""
    return F.to_json(
        F.struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"}
    ).cast("binary")


def _parse_wrapped(text: Column, value_type: str) -> Column:
    # Spark ignores anything after the first JSON value, so append a sentinel to detect trailing content.
    wrapped_json = F.concat(
        F.lit('{"_enclosed":['), text, F.lit(","), _end_sentinel(text), F.lit("]}")
    )
    return F.from_json(
        wrapped_json,
        f"struct<_enclosed: array<{value_type}>, _flaw: string>",
        _STRICT_JSON_OPTIONS,
    )


def _end_sentinel(text: Column) -> Column:
    # The input cannot contain its own hash, so it cannot forge the sentinel.
    return F.concat(F.lit('{"_end":'), F.xxhash64(text).cast("string"), F.lit("}"))


def _reparse_path(raw_json: Column, path: str, data_type: str) -> Column:
    parent, _, name = path.rpartition(".")
    parent_schema = f"struct<{name}: {data_type}>"
    return (
        _reparse_path(raw_json, parent, parent_schema)
        if parent
        else F.from_json(raw_json, parent_schema)
    )[name]


def _is_string(variant: Column) -> Column:
    return F.schema_of_variant(variant) == "STRING"
