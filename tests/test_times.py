from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from moodstream.functions import times
from tests.building import evaluate_on_texts


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_parse_event_time_parses_iso_8601_and_defaults_to_utc(spark):
    expected = {
        "2024-12-01T10:00:00Z": utc(2024, 12, 1, 10),
        "2024-12-01T10:00:00+02:00": utc(2024, 12, 1, 8),
        "2024-12-01T10:00:00-0530": utc(2024, 12, 1, 15, 30),
        "2024-12-01T10:00+02": utc(2024, 12, 1, 8),
        "2024-12-01T10:00:00.123456789Z": utc(2024, 12, 1, 10, 0, 0, 123456),
        "2024-12-01T10:00:00.5": utc(2024, 12, 1, 10, 0, 0, 500000),
        "2024-12-01 10:00": utc(2024, 12, 1, 10),
        "20241201T100005Z": utc(2024, 12, 1, 10, 0, 5),
        "20241201T1030-0100": utc(2024, 12, 1, 11, 30),
        "2024-12-01T10:00:00,5Z": utc(2024, 12, 1, 10, 0, 0, 500000),
        "2024-12-01T10Z": utc(2024, 12, 1, 10),
        "2024-12-01T10": utc(2024, 12, 1, 10),
        "2024-12-01": utc(2024, 12, 1),
        "2024": utc(2024, 1, 1),
    }
    assert evaluate_on_texts(spark, times.parse_event_time, expected) == list(
        expected.values()
    )


def test_parse_event_time_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "junk",
        "1733047200",
        "123456",
        "2025-02-30",
        "2024-12-01T25:00:00Z",
        "10:00:00",
        "now",
        " 2024",
    ]
    assert evaluate_on_texts(spark, times.parse_event_time, texts) == [None] * len(
        texts
    )


def test_event_time_and_fallback_are_truncated_to_milliseconds(spark):
    def parse_with_fallback(text):
        return times.fill_event_time(
            times.parse_event_time(text), F.lit(utc(2020, 1, 1, 0, 0, 0, 999_999))
        )

    expected = [
        utc(1969, 12, 31, 23, 59, 59, 123_000),
        utc(2020, 1, 1, 0, 0, 0, 999_000),
    ]
    assert (
        evaluate_on_texts(
            spark, parse_with_fallback, ["1969-12-31T23:59:59.1239Z", "junk"]
        )
        == expected
    )


def test_time_buckets_use_utc_before_and_after_epoch(spark):
    texts = ["2024-12-01T23:59:59.999Z", "1969-12-31T23:59:59.5Z"]
    hours = evaluate_on_texts(
        spark, lambda text: times.hour_start(times.parse_event_time(text)), texts
    )
    dates = evaluate_on_texts(
        spark, lambda text: times.utc_date(times.parse_event_time(text)), texts
    )
    assert hours == [utc(2024, 12, 1, 23), utc(1969, 12, 31, 23)]
    assert dates == [date(2024, 12, 1), date(1969, 12, 31)]


@pytest.mark.parametrize(
    ("duration", "expected"),
    [
        ("10 seconds", 10),
        ("5 min", 300),
        ("1h", 3600),
        ("2d", 172_800),
        (timedelta(hours=2), 7200),
    ],
)
def test_duration_converts_to_seconds(duration, expected):
    assert times.seconds(duration) == expected


@pytest.mark.parametrize("duration", ["", "soon", "1 month", "-1h", "5ms"])
def test_invalid_duration_raises_value_error(duration):
    with pytest.raises(ValueError, match="not a duration"):
        times.seconds(duration)
