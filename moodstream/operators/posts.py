"""Encode and decode posts as topic messages, and clean them for scoring. All transforms are row-wise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions import json_values
from moodstream.functions.once import with_columns_once
from moodstream.functions.text import clean_text
from moodstream.functions.times import fill_event_time, parse_event_time
from moodstream.schemas import RAW_POST_FIELDS, SCORED_POST_FIELDS


def encode_raw_posts(posts: DataFrame) -> DataFrame:
    """Replace `text` and `created_at` with a serialized message `value`."""
    return _encode_message(posts, RAW_POST_FIELDS)


def encode_scored_posts(posts: DataFrame) -> DataFrame:
    """Replace the text, timestamp, scores and labels with a serialized message `value`."""
    return _encode_message(posts, SCORED_POST_FIELDS)


def decode_message(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `json` (the value as a string, if valid UTF-8) and `body` (the parsed `fields`, if a JSON object).

    All fields are parsed as strings, with non-string values kept as JSON text. Unknown JSON keys are
    ignored, and the message key is dropped.
    """
    schema = ", ".join(f"{name}: string" for name in fields)
    with_json = messages.drop("msg_key").withColumn(
        "json", F.try_validate_utf8(F.col("value").cast("string"))
    )
    return with_columns_once(
        with_json, body=json_values.parse_object(F.col("json"), schema)
    )


def body_text(name: str) -> Column:
    """Return a decoded message field as a string, preserving the original formatting of any numbers."""
    return json_values.preserve_number_format(
        F.col("body")[name], F.col("json"), name
    ).alias(name)


def decode_raw_posts(messages: DataFrame) -> DataFrame:
    """Replace `value` with `text` and `created_at`, dropping messages that are not JSON objects."""
    decoded = decode_message(messages, RAW_POST_FIELDS).filter(
        F.col("body").isNotNull()
    )
    return decoded.select("*", *map(body_text, RAW_POST_FIELDS)).drop(
        "value", "json", "body"
    )


def with_event_time(posts: DataFrame, fallback: Column) -> DataFrame:
    """Replace `created_at` with the parsed timestamp `ts`, using `fallback` if it is missing or invalid."""
    return posts.withColumn(
        "ts", fill_event_time(parse_event_time(F.col("created_at")), fallback)
    ).drop("created_at")


def drop_null_text(posts: DataFrame) -> DataFrame:
    """Drop posts with null text."""
    return posts.filter(F.col("text").isNotNull())


def with_clean_text(posts: DataFrame) -> DataFrame:
    """Remove URLs from `text` and collapse it to a single line."""
    return with_columns_once(posts, text=clean_text(F.col("text")))


def drop_empty_text(posts: DataFrame) -> DataFrame:
    """Drop posts with empty text. Whitespace-only text is kept."""
    return posts.filter(F.col("text") != "")


def clean_posts(posts: DataFrame, fallback: Column) -> DataFrame:
    """Prepare raw posts for scoring: clean the text, drop null or empty posts, and add the event time."""
    return (
        posts.transform(drop_null_text)
        .transform(with_clean_text)
        .transform(drop_empty_text)
        .transform(with_event_time, fallback)
    )


def _encode_message(posts: DataFrame, fields: Sequence[str]) -> DataFrame:
    return posts.withColumn("value", json_values.to_message_value(*fields)).drop(
        *fields
    )
