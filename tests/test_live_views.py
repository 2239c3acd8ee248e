"""Tests for live view output, state retention and state eviction across batches. The job restarts for every batch."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodstream.operators.search import SavedSearches
from moodstream.schemas import FEED_EVENT, MESSAGE, POINT, SAVED_SEARCH
from moodstream.sources.topics import FolderTopic
from moodstream.streaming import (
    alerts,
    early_likes,
    gauges,
    live_posts,
    redeliveries,
    series,
    sessions,
    windows,
)
from moodstream.streaming.runner import (
    RunConfig,
    run_until_stopped,
    start,
    with_watermark,
)
from tests.building import (
    FileStreamSource,
    address,
    at,
    make_df,
    like_line,
    make_message,
    point,
    post_line,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def points(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "points", POINT)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed", FEED_EVENT)


def count_state_rows(spark, run_config):
    return spark.read.format("statestore").load(run_config.checkpoint).count()


@pytest.mark.parametrize(
    ("mode", "emitted"),
    [
        ("append", [(0, 2), (5, 1)]),
        ("update", [(0, 1), (0, 2), (5, 1), (9, 1)]),
        ("complete", [(0, 1), (0, 2), (5, 1), (0, 3), (5, 1), (9, 1)]),
    ],
)
def test_output_modes_with_row_behind_watermark(points, run, mode, emitted):
    output_rows = []
    for batch in ([50], [20, 300], [30, 540]):
        stream_df = with_watermark(
            points.land(*(point(second, at(second)) for second in batch)), "point_time"
        )
        counts_df = (
            stream_df.groupBy(F.window("point_time", "1 minute"))
            .count()
            .select("window.start", "count")
        )
        start(
            counts_df,
            lambda batch_df, _: output_rows.extend(
                sorted(collect_sorted_rows(batch_df))
            ),
            run,
            mode,
        ).awaitTermination()
    assert [
        (window_start.minute, count) for window_start, count in output_rows
    ] == emitted


def test_closed_window_is_appended_once_and_evicted_from_state(
    spark, points, store, run
):
    def run_batch_and_read_windows(*batch):
        windows.start_final_windows(points.land(*batch), store, run).awaitTermination()
        return collect_sorted_rows(
            store.read(windows.FINAL_WINDOWS).select("window_start", "posts")
        )

    assert (
        run_batch_and_read_windows(
            point(1, at(5)), point(2, at(days=4000), loaded=at(6))
        )
        == []
    )
    assert (
        run_batch_and_read_windows(
            point(3, at(59), loaded=at(69.999)), point(4, at(69.999))
        )
        == []
    )
    points.land(point(5, at(59), loaded=at(70)), point(6, at(70)))
    windows.start_final_windows(points.stream, store, run).awaitTermination()
    # Delete the checkpoint's last commit to simulate a crash just after the batch was written.
    last_commit = max(Path(run.checkpoint, "commits").glob("[0-9]*"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()
    windows.start_final_windows(points.stream, store, run).awaitTermination()
    assert run_batch_and_read_windows(point(7, at(71))) == [(at(0), 2)]
    assert count_state_rows(spark, run) == 1


def test_dropped_points_from_lagging_partition_are_logged(points, store, run, caplog):
    for point_id, minutes in enumerate([60, 61, 0]):
        assert "dropped" not in caplog.text
        run_until_stopped(
            windows.start_final_windows(
                points.land(point(point_id, at(minutes=minutes))), store, run
            )
        )
    assert "dropped 1 row groups behind the watermark" in caplog.text
    with pytest.raises(ValueError, match="another checkpoint"):
        windows.start_final_windows(
            points.stream, store, RunConfig(f"{run.checkpoint}-new")
        )


def test_serving_table_upserts_only_changed_rows_even_on_batch_replay(
    points, store, run, crash_after_commit
):
    def start_job():
        return windows.start_label_windows(points.stream, store, run)

    points.land(point(1, tag=None), point(2))
    start_job().awaitTermination()
    points.land(point(3, tag=None))
    crash_after_commit(start_job)
    start_job().awaitTermination()
    points.land(point(4, tag=None))
    start_job().awaitTermination()
    versions = {
        row.polarity_cat: (row.posts, row.version)
        for row in store.read(windows.LABEL_WINDOWS).collect()
    }
    assert versions["Positive"] == (1, 1)
    assert versions[None][0] == 3


def test_scoreboard_is_overwritten_with_cumulative_totals(points, store, run):
    for batch in (
        [point(1, polarity=1.0), point(2, tag="Neutral")],
        [point(3, at(days=-900), polarity=0.5)],
    ):
        windows.start_scoreboard(points.land(*batch), store, run).awaitTermination()
    assert collect_sorted_rows(store.read(windows.SCOREBOARD)) == [
        ("Neutral", 1, 0.5, 0.25),
        ("Positive", 2, 0.75, 0.25),
    ]
    assert len(store.folders(windows.SCOREBOARD)) == 1


def test_closed_sliding_windows_are_evicted_from_state(spark, points, store, run):
    for point_id, time in enumerate([at(0), at(hours=1)]):
        windows.start_hashtag_windows(
            points.land(point(point_id, time, text="#a")), store, run
        ).awaitTermination()
    assert (
        store.read(windows.HASHTAG_WINDOWS).count(),
        count_state_rows(spark, run),
    ) == (6, 3)


@pytest.mark.parametrize(
    "max_broadcast_bytes",
    [10**6, 100, 0],
    ids=["small table", "large table", "large batch"],
)
def test_gauges_update_once_per_point_across_restarts(
    points, store, run, crash_after_commit, max_broadcast_bytes
):
    def start_job():
        return gauges.start_gauges(
            points.stream, store, run, max_broadcast_bytes=max_broadcast_bytes
        )

    points.land(point(1, polarity=1.0, text="#a #b"))
    start_job().awaitTermination()
    points.land(
        point(3, at(1), -1.0, "#a"),
        point(2, at(1), 0.0, "#a"),
        point(4, at(2), None, "#b"),
    )
    crash_after_commit(start_job)
    start_job().awaitTermination()
    assert_same_rows(
        collect_sorted_rows(store.read(gauges.GAUGES)),
        [("a", 3, 0.71, at(1), 2), ("b", 1, 1.0, at(0), 1)],
    )


def test_deferred_points_are_counted_once_after_repair(
    points, store, run, crash_after_commit
):
    def start_job():
        return series.start_repaired_series(points.stream, store, run)

    def read_minute_series():
        return collect_sorted_rows(
            series.read_series(store, series.REPAIRED_SERIES).drop("negative")
        )

    on_time_point = point(1, at(0), 1.0, loaded=at(69.999))
    late_point = point(2, at(0), 0.0, loaded=at(70))
    points.land(on_time_point, late_point, point(3, at(61), loaded=at(60)))
    crash_after_commit(start_job)
    start_job().awaitTermination()
    assert read_minute_series() == [(at(0), 1, 1, 0, 0, 1.0, 1.0)]
    assert [series.repair_series(store) for _ in range(2)] == [2, 0]
    assert read_minute_series() == [
        (at(0), 2, 1, 1, 0, 1.0, 0.5),
        (at(60), 1, 0, 0, 1, None, 0.5),
    ]
    assert collect_sorted_rows(
        store.read(series.DEFERRED_POINTS).select("point_id", "arrival")
    ) == [(2, "late"), (3, "future")]


def test_alerts_are_not_duplicated_on_batch_replay(
    spark, points, store, run, crash_after_commit
):
    searches = SavedSearches(make_df(spark, SAVED_SEARCH, [(7, "Monarch", None)]))
    points.land(point(1, text="#MONARCH"), point(2, text="Monarchs"))
    crash_after_commit(lambda: alerts.start_alerts(points.stream, searches, store, run))
    alerts.start_alerts(points.stream, searches, store, run).awaitTermination()
    assert collect_sorted_rows(
        store.read(alerts.ALERTS).select("search_id", "point_id")
    ) == [(7, 1)]


def test_redelivery_window_is_measured_from_latest_occurrence(
    spark, tmp_path, store, run
):
    source = FileStreamSource(spark, tmp_path / "in", MESSAGE)
    target = FolderTopic(str(tmp_path / "out"))
    batches = [
        [
            make_message(1, b"\xff", at(0)),
            make_message(2, b"once", at(0)),
            make_message(3, None, at(0)),
        ],
        [
            make_message(4, b"\xff", at(600), partition=1),
            make_message(5, b"\xff", at(1200)),
        ],
        [make_message(6, b"\xff", at(1800.001))],
    ]
    for batch in batches:
        redeliveries.start_redelivery_filter(
            source.land(*batch), target, store, run
        ).awaitTermination()
    assert collect_sorted_rows(target.read(spark).select("message_id", "value")) == [
        (1, b"\xff"),
        (2, b"once"),
        (6, b"\xff"),
    ]
    assert store.read(redeliveries.RECENT_VALUES).count() == 1


def test_gap_of_exactly_five_minutes_does_not_split_session(feed, store, run, scorer):
    first, second, third = (
        (n, at(time), "fan", post_line("nba good"))
        for n, time in enumerate([0, 300, 600.000001])
    )
    for batch in (
        [first],
        [first, second],
        [third, (9, at(700), "other", post_line("nba"))],
    ):
        sessions.start_sessions(
            feed.land(*batch), scorer, store, run
        ).awaitTermination()
    assert collect_sorted_rows(sessions.read_sessions(store)) == [
        ("fan", at(0), at(300), 2, 2, 0),
        ("fan", third[1], third[1], 1, 1, 0),
        ("other", at(700), at(700), 1, 0, 0),
    ]


def test_likes_join_across_batches_until_post_is_evicted(feed, store, run, scorer):
    def make_like(seq, second):
        return seq, at(second), "fan", like_line(address("star", "key"))

    post = (2, at(0), "star", post_line("nba bad"))
    eviction_batch = [make_like(6, 900_000)]
    for batch in (
        [make_like(1, -1), make_like(3, 0)],
        [post, make_like(4, 600)],
        [post, make_like(4, 600), make_like(5, 601)],
        eviction_batch,
    ):
        early_likes.start_early_likes(
            feed.land(*batch), scorer, store, run
        ).awaitTermination()
    assert collect_sorted_rows(store.read(early_likes.EARLY_LIKES)) == [
        (2, 3, 0, "Negative"),
        (2, 4, 600_000_000, "Negative"),
    ]
    assert collect_sorted_rows(store.read(early_likes.RECENT_EVENTS).select("seq")) == [
        (6,)
    ]


def test_live_posts_reflect_latest_change_regardless_of_arrival_order(feed, store, run):
    def make_change(seq, rkey, operation, text):
        return seq, at(seq), "fan", post_line(text, rkey, operation)

    def run_batch_and_read_posts(*batch):
        live_posts.start_live_posts(feed.land(*batch), store, run).awaitTermination()
        return collect_sorted_rows(
            live_posts.read_live_posts(store).select("rkey", "seq")
        )

    creates = [
        make_change(1, "a", "create", "nba"),
        make_change(2, "b", "create", "nba"),
        make_change(3, "c", "create", "other"),
    ]
    assert run_batch_and_read_posts(*creates) == [("a", 1), ("b", 2)]
    edits = [
        make_change(4, "a", "delete", "nba"),
        make_change(5, "b", "update", "other"),
        make_change(6, "c", "update", "nba"),
    ]
    assert run_batch_and_read_posts(*edits) == [("c", 6)]
    assert run_batch_and_read_posts(*creates) == [("c", 6)]
