"""Stream a full recording through the live views and return their final state.

Where order matters, the recording is replayed in batches, and the job restarts from its checkpoint for
each. The number of batches depends on the recording's size and is at least `batches`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.sentiment import avg_polarity, polarity_label, post_count
from moodstream.functions.times import floor_time
from moodstream.operators.dashboard import filter_measurement
from moodstream.operators.search import SavedSearches
from moodstream.operators.stages import load
from moodstream.plans.workspace import Workspace, create_recording_scorer
from moodstream.schemas import ALLOWED_LATENESS, KEYWORD, LANGUAGE, NEGATIVE
from moodstream.sources.recording import Recording
from moodstream.sources.store import Store
from moodstream.streaming import (
    alerts,
    early_likes,
    gauges,
    live_posts,
    series,
    sessions,
    windows,
)
from moodstream.streaming.redeliveries import start_redelivery_filter
from moodstream.streaming.stages import start_feed_to_points


def stream_sentiment_per_minute(
    spark: SparkSession, folder: str, batches: int = 1
) -> DataFrame:
    """Return sentiment for each finalized one-minute window, excluding late and future-dated points."""
    store = _replay_points(
        spark, folder, windows.start_final_windows, batches, unused=["text"]
    )
    return store.read(windows.FINAL_WINDOWS)


def stream_minute_updates(
    spark: SparkSession, folder: str, batches: int = 1
) -> DataFrame:
    """Return the serving table of posts per minute and polarity tag, including open windows."""
    store = _replay_points(
        spark, folder, windows.start_label_windows, batches, unused=["text"]
    )
    return store.read(windows.LABEL_WINDOWS).drop("version")


def stream_sliding_hashtag_sentiment(
    spark: SparkSession, folder: str, batches: int = 1
) -> DataFrame:
    """Return volume and sentiment per hashtag over 15-minute windows sliding every five minutes."""
    store = _replay_points(spark, folder, windows.start_hashtag_windows, batches)
    return store.read(windows.HASHTAG_WINDOWS).drop("version")


def stream_smoothed_polarity(
    spark: SparkSession, folder: str, batches: int = 1
) -> DataFrame:
    """Return the exponential moving average of polarity for each hashtag."""
    store = _replay_points(spark, folder, gauges.start_gauges, batches)
    return store.read(gauges.GAUGES).drop("version")


def stream_frequent_words(
    spark: SparkSession, folder: str, batches: int = 1
) -> DataFrame:
    """Estimate each day's most frequent words using a fixed-size sketch."""
    return windows.read_frequent_words(
        _replay_points(spark, folder, windows.start_frequent_words, batches)
    )


def stream_sentiment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot of post counts and mean scores per polarity tag."""
    workspace = Workspace(spark)
    points, _ = load(Recording(spark, folder).stream("scored_messages"))
    windows.start_scoreboard(
        points, workspace.store, workspace.run("scoreboard")
    ).awaitTermination()
    return workspace.store.read(windows.SCOREBOARD)


def load_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count processed and failed scored messages per topic partition and hour, with a snippet of the last text."""
    workspace = Workspace(spark)
    messages = Recording(spark, folder).stream("scored_messages")
    windows.start_load_counters(
        messages, workspace.store, workspace.run("counters")
    ).awaitTermination()
    return workspace.store.read(windows.LOAD_COUNTERS).drop("version")


def stream_search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each match between an incoming point and a saved search."""
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    points = filter_measurement(recording.stream("post_points"))
    searches = recording.read("saved_searches")
    alerts.start_alerts(
        points, SavedSearches(searches), workspace.store, workspace.run("alerts")
    ).awaitTermination()
    return workspace.store.read(alerts.ALERTS)


def stream_drop_redeliveries(
    spark: SparkSession, folder: str, batches: int = 1
) -> DataFrame:
    """Deduplicate raw messages that are redelivered within ten minutes."""
    workspace = Workspace(spark)
    output_topic = workspace.topic("forwarded")
    for messages in Recording(spark, folder).replay("raw_messages", batches):
        start_redelivery_filter(
            messages, output_topic, workspace.store, workspace.run("redeliveries")
        ).awaitTermination()
    return output_topic.read(spark).select("message_id", "msg_partition", "appended_at")


def stream_account_sessions(
    spark: SparkSession, folder: str, batches: int = 1
) -> DataFrame:
    """Return each account's posting sessions with their sentiment, including open sessions."""
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    scorer = create_recording_scorer(recording)
    run_config = workspace.run("sessions")
    for events in recording.replay("feed_events", batches, ordered=False):
        sessions.start_sessions(
            events, scorer, workspace.store, run_config
        ).awaitTermination()
    return sessions.read_sessions(workspace.store)


def stream_early_likes(spark: SparkSession, folder: str, batches: int = 1) -> DataFrame:
    """Join keyword posts to the likes received in their first ten minutes."""
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    scorer = create_recording_scorer(recording)
    for events in recording.replay("feed_events", batches):
        early_likes.start_early_likes(
            events, scorer, workspace.store, workspace.run("likes")
        ).awaitTermination()
    return workspace.store.read(early_likes.EARLY_LIKES)


def stream_edits_and_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current keyword posts after applying the feed's edits and deletes."""
    workspace = Workspace(spark)
    events = Recording(spark, folder).stream("feed_events")
    live_posts.start_live_posts(
        events, workspace.store, workspace.run("live-posts")
    ).awaitTermination()
    return live_posts.read_live_posts(workspace.store)


def feed_to_live_views(
    spark: SparkSession,
    folder: str,
    keyword: str = KEYWORD,
    lang: str = LANGUAGE,
    batches: int = 3,
) -> DataFrame:
    """Compute per-minute post counts and sentiment, overall and per saved search, from a single feed stream."""
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    scorer = create_recording_scorer(recording)
    run_config = workspace.run("direct")
    searches = SavedSearches(recording.read("saved_searches"))
    views = [
        (series.LIVE_SERIES, series.minute_totals),
        (alerts.ALERTS, searches.matches),
    ]
    for events in recording.replay("feed_events", batches, unused=["did"]):
        start_feed_to_points(
            events, scorer, workspace.store, run_config, keyword, lang, views=views
        ).awaitTermination()
    minute = floor_time("point_time", "1 minute")
    is_negative = polarity_label(F.col("polarity_val")) == NEGATIVE
    grouped_alerts = workspace.store.read(alerts.ALERTS).groupBy(
        "search_id", minute.alias("window_start")
    )
    search_stats = grouped_alerts.agg(
        post_count(), F.count_if(is_negative).alias("negative"), avg_polarity()
    )
    return search_stats.unionByName(
        series.read_series(workspace.store), allowMissingColumns=True
    ).select(search_stats.columns)


def repair_late_minutes(
    spark: SparkSession, folder: str, delay: str = ALLOWED_LATENESS, batches: int = 2
) -> DataFrame:
    """Return per-minute sentiment both as served live and after backfilling late and future-dated points."""
    workspace = Workspace(spark)
    for points in Recording(spark, folder).replay("post_points", batches):
        query = series.start_repaired_series(
            filter_measurement(points),
            workspace.store,
            workspace.run("series"),
            delay=delay,
        )
        query.awaitTermination()
        series.repair_series(workspace.store)
    return series.read_series(workspace.store, series.REPAIRED_SERIES).drop("negative")


def _replay_points(
    spark: SparkSession,
    folder: str,
    start_job: Callable,
    batches: int,
    unused: Sequence[str] = (),
) -> Store:
    workspace = Workspace(spark)
    for points in Recording(spark, folder).replay("post_points", batches, unused):
        start_job(
            filter_measurement(points), workspace.store, workspace.run("view")
        ).awaitTermination()
    return workspace.store
