"""Convert scored messages to time-series points and separate out invalid messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions import json_values
from moodstream.functions.once import with_columns_once
from moodstream.functions.sentiment import finite
from moodstream.functions.text import preview
from moodstream.functions.times import parse_event_time
from moodstream.operators.posts import body_text, decode_message
from moodstream.schemas import (
    MEASUREMENT,
    NEUTRAL,
    OBJECTIVE,
    POINT_FIELDS,
    SCORED_POST_FIELDS,
)

# Default values for fields missing from a message.
POINT_DEFAULTS = {
    "text": "",
    "polarity_v": 0.0,
    "polarity": NEUTRAL,
    "subjectivity_v": 0.0,
    "subjectivity": OBJECTIVE,
}

# Matches decimal numbers only. Spark's cast would also accept Java literals such as `1d` and `0x1p3`.
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def decode_scored_posts(messages: DataFrame) -> DataFrame:
    """Add the six scored-post fields and an `error` column that is set for invalid messages.

    The error is the first match among `bad_json`, `not_object`, `bad_polarity`,
    `bad_subjectivity` and `bad_time`. A score may be missing, a finite number or the equivalent numeric
    string; a timestamp may be missing, null, empty or ISO 8601. Labels and ranges are not validated.
    """
    decoded = with_columns_once(
        decode_message(messages, SCORED_POST_FIELDS),
        ts=parse_event_time(F.col("body.ts")),
        polarity_v=_parse_number(F.col("body.polarity_v")),
        subjectivity_v=_parse_number(F.col("body.subjectivity_v")),
    ).withColumns(
        {name: finite(F.col(name)) for name in ("polarity_v", "subjectivity_v")}
    )
    raw_json = F.col("json")
    error = (
        F.when(
            F.col("body").isNull(),
            F.when(json_values.is_json(raw_json), "not_object").otherwise("bad_json"),
        )
        .when(
            F.col("polarity_v").isNull() & json_values.has_key(raw_json, "polarity_v"),
            "bad_polarity",
        )
        .when(
            F.col("subjectivity_v").isNull()
            & json_values.has_key(raw_json, "subjectivity_v"),
            "bad_subjectivity",
        )
        .when(F.col("ts").isNull() & (F.col("body.ts") != ""), "bad_time")
    )
    validated = decoded.select(
        "*", *map(body_text, ("text", "polarity", "subjectivity")), error.alias("error")
    )
    return validated.drop("json", "body")


def fill_point_defaults(posts: DataFrame) -> DataFrame:
    """Fill null fields with the values in `POINT_DEFAULTS`."""
    return posts.fillna(POINT_DEFAULTS)


def point_time(ts: Column, fallback: Column | None = None) -> Column:
    """Return `ts`, or `fallback` if it is null. `fallback` defaults to the current timestamp."""
    return F.coalesce(ts, F.current_timestamp() if fallback is None else fallback)


def to_points(
    posts: DataFrame, measurement: str = MEASUREMENT, fallback: Column | None = None
) -> DataFrame:
    """Map scored posts to the point schema. Labels are copied, not recomputed.

    Float scores are cast to double via string, as in a JSON round trip, so 0.1 stays 0.1.
    """
    dtypes = dict(posts.dtypes)

    def to_double(name: str) -> Column:
        return (
            F.col(name).cast("string") if dtypes[name] == "float" else F.col(name)
        ).cast("double")

    point_cols = {
        "measurement": F.lit(measurement),
        "polarity_cat": F.col("polarity"),
        "subjectivity_cat": F.col("subjectivity"),
        "polarity_val": to_double("polarity_v"),
        "subjectivity_val": to_double("subjectivity_v"),
        "text": F.col("text"),
        "point_time": point_time(F.col("ts"), fallback),
    }
    passthrough_cols = [
        name
        for name in posts.columns
        if name not in SCORED_POST_FIELDS and name not in point_cols
    ]
    return posts.select(
        *passthrough_cols, *(column.alias(name) for name, column in point_cols.items())
    )


def validate_messages(
    messages: DataFrame, measurement: str = MEASUREMENT, fallback: Column | None = None
) -> DataFrame:
    """Add the point fields and `error` (null if valid) to each message. `fallback` defaults to `appended_at`."""
    fallback = F.col("appended_at") if fallback is None else fallback
    return to_points(
        fill_point_defaults(decode_scored_posts(messages)), measurement, fallback
    )


def split_rejects(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid points and rejected messages. Rejects keep their raw payload and error."""
    is_valid = F.col("error").isNull()
    return validated.filter(is_valid).drop("value", "error"), validated.filter(
        ~is_valid
    ).drop(*POINT_FIELDS)


def load_stats(validated: DataFrame, *by: Column | str) -> DataFrame:
    """Count `processed` and `failed` messages, with a text preview of the latest valid message."""
    is_valid = F.col("error").isNull()
    return validated.groupBy(*by).agg(
        F.count_if(is_valid).alias("processed"),
        F.count_if(~is_valid).alias("failed"),
        F.max_by(
            preview(F.col("text"), 30), F.when(is_valid, F.col("message_id"))
        ).alias("last_text"),
    )


def _parse_number(raw_value: Column) -> Column:
    return F.when(raw_value.rlike(_NUMBER_PATTERN), raw_value.try_cast("double"))
