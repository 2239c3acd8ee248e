"""Tests for exactly-once jobs on landed text files with late data and missing or identical timestamps."""

import json

import pytest

from moodstream.operators.scoring import LexiconScorer
from moodstream.operators.watch import WatchTerms
from moodstream.schemas import LEXICON, WATCH_TERM
from moodstream.sources.feed import read_feed
from moodstream.sources.topics import FolderTopic
from moodstream.streaming.early_likes import EARLY_LIKES, start_early_likes
from moodstream.streaming.recorder import ARCHIVE, read_counters, start_recorder
from moodstream.streaming.runner import RunConfig
from moodstream.streaming.sessions import read_sessions, start_sessions
from moodstream.streaming.stages import start_ingest, start_watch
from tests.building import (
    LEXICON_ROWS,
    NOON_US,
    address,
    at,
    make_df,
    write_landing_files,
    like_line,
    post_line,
    with_event_metadata,
)
from tests.comparing import collect_sorted_rows

LINE_WITHOUT_TIMESTAMP = json.dumps(
    {"did": "clockless", **json.loads(post_line("nba good"))}
)
FIRST = with_event_metadata(post_line("nba good", "a"), 0)
SAME_TIME = with_event_metadata(post_line("nba bad", "b"), 0)
LIKE = with_event_metadata(like_line(address("fan", "c")), 400, "other")

# Keyed by arrival time, in hours after noon. The third file is hours late, and the last contains only duplicates.
FILES = {
    20: [
        LINE_WITHOUT_TIMESTAMP,
        FIRST,
        SAME_TIME,
        with_event_metadata(post_line("nba", "d"), 500),
        LIKE,
    ],
    21: [with_event_metadata(post_line("nba", "e"), 30_000)],
    22: [
        with_event_metadata(post_line("nba bad", "c"), 250),
        with_event_metadata(like_line(address("fan", "a")), 0, "other"),
    ],
    23: [LINE_WITHOUT_TIMESTAMP, SAME_TIME, LIKE],
}


@pytest.fixture
def events(spark, tmp_path):
    return read_feed(
        spark,
        write_landing_files(tmp_path / "feed", FILES),
        streaming=True,
        max_files_per_batch=1,
    )


def test_watch_output_matches_deduplicated_ingest_output(spark, events, tmp_path, run):
    ingest_topic = FolderTopic(str(tmp_path / "ingested"))
    watch_topic = FolderTopic(str(tmp_path / "watched"))
    start_ingest(
        events, ingest_topic, RunConfig(str(tmp_path / "ingest"), run.trigger)
    ).awaitTermination()
    start_watch(
        events,
        WatchTerms(make_df(spark, WATCH_TERM, [(1, "NBA", "en")])),
        watch_topic,
        run,
    ).awaitTermination()
    expected = collect_sorted_rows(
        ingest_topic.read(spark).select("message_id", "value").distinct()
    )
    assert (
        collect_sorted_rows(watch_topic.read(spark).select("message_id", "value"))
        == expected
    )
    assert len(dict(expected)) == 6


@pytest.mark.parametrize(
    "max_inline_words", [100_000, 0], ids=["lexicon in the plan", "lexicon joined"]
)
def test_late_post_merges_two_sessions(spark, events, store, run, max_inline_words):
    scorer = LexiconScorer(
        make_df(spark, LEXICON, [*LEXICON_ROWS, ("o" * 300, 1, 1, None)]),
        max_inline_words,
    )
    assert scorer.row_wise == bool(max_inline_words)
    start_sessions(events, scorer, store, run).awaitTermination()
    assert collect_sorted_rows(read_sessions(store)) == [
        ("clockless", at(hours=20), at(hours=20), 1, 1, 0),
        ("fan", at(0), at(500), 4, 1, 2),
        ("fan", at(30_000), at(30_000), 1, 0, 0),
    ]


def test_late_posts_and_likes_are_joined_exactly_once(events, store, run, scorer):
    start_early_likes(events, scorer, store, run).awaitTermination()
    early_likes_df = store.read(EARLY_LIKES).select("delay_us", "polarity")
    assert collect_sorted_rows(early_likes_df) == [
        (0, "Positive"),
        (15 * 10**7, "Negative"),
    ]


def test_recorder_deduplicates_lines_and_ignores_invalid_timestamps(
    spark, tmp_path, store, run, crash_after_commit
):
    # These lines are deliberately malformed.
    malformed_lines = [
        FIRST[:-1],
        *(
            json.dumps({"time_us": time})
            for time in (str(NOON_US), float(NOON_US), -1, 10**18, 10**30)
        ),
    ]
    landing_dir = write_landing_files(
        tmp_path / "feed",
        {20: [*FILES[20], "", *malformed_lines], 23: [*FILES[23], *malformed_lines]},
    )
    events = read_feed(spark, landing_dir, True, max_files_per_batch=1)
    topic = FolderTopic(str(tmp_path / "raw"))
    crash_after_commit(lambda: start_recorder(events, topic, store, run))
    start_recorder(events, topic, store, run).awaitTermination()
    assert collect_sorted_rows(read_counters(store)) == [
        (None, 14, 1, 6, "nba good..."),
        (at(0), 6, 3, 1, "nba..."),
    ]
    assert sorted(row.value for row in store.read(ARCHIVE).collect()) == sorted(
        FILES[20] + malformed_lines
    )
    assert topic.read(spark).count() == 4
