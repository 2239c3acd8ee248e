"""Tests that duplicate detection gives the same results for texts shuffled once and skewed texts partitioned by time."""

import math
import re

import pytest

from moodstream.operators import audits
from moodstream.schemas import POINT
from tests.building import at, make_df, point, write_table
from tests.comparing import assert_same_rows, collect_sorted_rows

UNIQUE_POSTS = [point(point_id, text=f"post {point_id}") for point_id in range(4_000)]


@pytest.fixture
def stored(spark, tmp_path):
    return lambda points: spark.read.parquet(
        write_table(tmp_path / "points.parquet", POINT, points)
    )


def test_unskewed_texts_use_one_shuffle_and_no_broadcast(stored, capsys):
    audits.find_duplicate_texts(stored(UNIQUE_POSTS + UNIQUE_POSTS[:10])).explain()
    assert re.findall(r"\w*Exchange", capsys.readouterr().out) == ["Exchange"]


@pytest.mark.parametrize("others", [UNIQUE_POSTS, []], ids=["sorted", "crowded"])
def test_handles_null_timestamps_invalid_scores_and_duplicate_ids(stored, others):
    posts_by_text = {
        "chant": [(at(2), 0.5), (at(0), -0.25), (at(2), 0.5), (at(1), math.nan)],
        "redelivered": [(at(0), 0.5), (at(0), 0.5)],
        "some times": [(at(1), math.inf), (None, 0.25), (None, None)],
        "no times": [(None, math.nan), (None, -math.inf)],
        "": [(at(0), None), (at(3), None)],
        "once": [(None, 0.5)],
        None: [(at(0), 0.5), (at(0), 0.5)],
    }
    points = [
        point(1, time, score, text)
        for text, posts in posts_by_text.items()
        for time, score in posts
    ]
    expected = [
        ("chant", 4, 3, at(0), at(2), 0.25),
        ("redelivered", 2, 1, at(0), at(0), 0.5),
        ("some times", 3, 1, at(1), at(1), 0.25),
        ("no times", 2, 0, None, None, None),
        ("", 2, 2, at(0), at(3), None),
    ]
    assert_same_rows(
        collect_sorted_rows(audits.find_duplicate_texts(stored(points + others))),
        expected,
    )


@pytest.mark.parametrize("times", [1, 500], ids=["redelivered", "chanted"])
def test_skewed_text_is_not_sorted_in_single_task(stored, monkeypatch, times):
    original_copies_by_sorting = audits._copies_by_sorting
    sorted_texts = set()

    def spy_copies_by_sorting(posts_df):
        sorted_texts.update(text for (text,) in posts_df.select("text").collect())
        return original_copies_by_sorting(posts_df)

    monkeypatch.setattr(audits, "_copies_by_sorting", spy_copies_by_sorting)
    duplicates_df = audits.find_duplicate_texts(
        stored(
            UNIQUE_POSTS + [point(n, at(n % times), text="go") for n in range(1_000)]
        )
    )
    assert collect_sorted_rows(duplicates_df) == [
        ("go", 1_000, times, at(0), at(times - 1), 0.5)
    ]
    assert "go" not in sorted_texts
    assert len(sorted_texts) > 0.9 * len(UNIQUE_POSTS)


@pytest.mark.parametrize(
    "points", [[], [point(1, text=None)] * 2], ids=["no points", "no texts"]
)
def test_returns_no_duplicates_for_empty_input_or_null_texts(spark, points):
    assert audits.find_duplicate_texts(make_df(spark, POINT, points)).collect() == []
