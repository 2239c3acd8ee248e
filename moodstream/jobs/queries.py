"""Query jobs: dashboard panels over a store, live view tables, and reports."""

from __future__ import annotations

import inspect
import shlex
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.times import Duration, floor_time, seconds, trailing_period
from moodstream.operators import (
    audits,
    dashboard,
    discovery,
    hashtags,
    series,
    upkeep,
    vocabulary,
)
from moodstream.operators.search import search_posts
from moodstream.operators.word_index import search_index
from moodstream.schemas import MEASUREMENT, POINT_FIELDS, TAGS
from moodstream.sources.points import REJECTS
from moodstream.sources.store import Store, Table
from moodstream.streaming import (
    alerts,
    backlog,
    early_likes,
    gauges,
    learned,
    live_posts,
    recorder,
    sessions,
    windows,
)
from moodstream.streaming.series import REPAIRED_SERIES, DEFERRED_POINTS, read_series


class TimeRange(NamedTuple):
    """A panel's time range: the `period` before `now`, split into windows of length `every`."""

    now: datetime
    period: str
    every: str


PANELS: dict[str, Callable[[DataFrame, TimeRange], DataFrame]] = {
    "posts": lambda points, _: points.select("point_id", *POINT_FIELDS),
    "counts": lambda points, _: dashboard.count_by_sentiment(points, TAGS),
    "series": lambda points, time_range: series.sentiment_over_time(
        points, time_range.every
    ),
    "filled_series": lambda points, time_range: series.filled_series(
        points, time_range.now, time_range.period, time_range.every
    ),
    "moving_average": lambda points, time_range: series.moving_average(
        points, every=time_range.every
    ),
    "spikes": lambda points, time_range: series.detect_volume_spikes(
        points, every=time_range.every
    ),
    "negative_episodes": lambda points, time_range: series.negative_episodes(
        points, time_range.every
    ),
    "label_shares": lambda points, _: series.hourly_label_shares(points),
    "day_over_day": lambda points, _: series.compare_with_earlier_hours(points),
    "cube": lambda points, _: dashboard.summary_cube(points),
    "polarity_band": lambda points, _: dashboard.polarity_band(points),
    "heatmap": lambda points, _: dashboard.score_heatmap(points),
    "extremes": lambda points, _: dashboard.hourly_extremes(points),
    "latest": lambda points, time_range: dashboard.latest_per_series(
        points, time_range.now
    ),
    "top_words": lambda points, _: vocabulary.top_words(points),
    "negative_words": lambda points, _: vocabulary.find_negative_associated_words(
        points
    ),
    "hashtags": lambda points, _: hashtags.hashtag_sentiment(points),
    "trending": lambda points, _: hashtags.trending_hashtags(points),
    "hashtag_groups": lambda points, _: hashtags.cluster_hashtags(points),
    "topics": lambda points, _: discovery.topic_sentiment(points),
    "repeats": lambda points, _: audits.find_duplicate_texts(points),
    "collisions": lambda points, _: audits.find_point_collisions(points),
    "mismatches": lambda points, _: audits.find_label_score_mismatches(points),
    "watermark_loss": lambda points, time_range: audits.watermark_loss(
        points, every=time_range.every
    ),
}


class LookBack(NamedTuple):
    """A panel's lookback settings: window start column, number of prior windows needed, and window length if fixed."""

    start_column: str
    windows: int
    every: str | None = None


LOOK_BACKS = {
    "moving_average": LookBack("window_start", series.MOVING_WINDOWS - 1),
    "spikes": LookBack("window_start", series.SPIKE_PRIOR_WINDOWS),
    "day_over_day": LookBack("hour_start", series.HOURS_BACK, "1 hour"),
    "trending": LookBack("hour_start", 1, "1 hour"),
}


def _table_reader(table: Table) -> Callable[[Store], DataFrame]:
    return lambda store: store.read(table).drop("version")


TABLES: dict[str, Callable[[Store], DataFrame]] = {
    "rejects": _table_reader(REJECTS),
    "hourly_history": upkeep.hourly_history,
    "final_windows": _table_reader(windows.FINAL_WINDOWS),
    "label_windows": _table_reader(windows.LABEL_WINDOWS),
    "scoreboard": _table_reader(windows.SCOREBOARD),
    "hashtag_windows": _table_reader(windows.HASHTAG_WINDOWS),
    "hashtag_gauges": _table_reader(gauges.GAUGES),
    "frequent_words": windows.read_frequent_words,
    "live_series": read_series,
    "repaired_series": lambda store: read_series(store, REPAIRED_SERIES),
    "set_aside": _table_reader(DEFERRED_POINTS),
    "feed_archive": _table_reader(recorder.ARCHIVE),
    "feed_counters": recorder.read_counters,
    "load_ledger": _table_reader(backlog.LEDGER),
    "load_counters": _table_reader(windows.LOAD_COUNTERS),
    "alerts": _table_reader(alerts.ALERTS),
    "sessions": sessions.read_sessions,
    "early_likes": _table_reader(early_likes.EARLY_LIKES),
    "live_posts": live_posts.read_live_posts,
    "labelled_posts": _table_reader(learned.LABELLED_POSTS),
}

# String parsers for report parameters, keyed by the type of the parameter's default value.
_PARAMETER_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    tuple: str.split,
}


def query(
    spark: SparkSession,
    store: str,
    panel: str = "posts",
    period: str = "1 hour",
    now: datetime | None = None,
    every: str = "1 minute",
    measurement: str = MEASUREMENT,
    polarity: str | None = None,
    subjectivity: str | None = None,
    words: str | None = None,
) -> DataFrame:
    """Compute a dashboard panel from stored points, filtered by period, tags and words."""
    time_range = TimeRange(now or datetime.now(timezone.utc), period, every)

    def compute_panel(duration: Duration) -> DataFrame:
        recent_df = dashboard.read_recent_points(
            Store(spark, store), time_range.now, duration, measurement
        )
        filtered_df = dashboard.filter_tags(
            recent_df, polarity_cat=polarity, subjectivity_cat=subjectivity
        )
        return PANELS[panel](
            filtered_df if words is None else search_posts(filtered_df, words),
            time_range,
        )

    if panel not in LOOK_BACKS:
        return compute_panel(period)
    start_column, prior_windows, fixed_duration = LOOK_BACKS[panel]
    window_duration = fixed_duration or every
    # Read one extra window because the first window can start before the period does.
    panel_df = compute_panel(
        timedelta(
            seconds=seconds(period) + (prior_windows + 1) * seconds(window_duration)
        )
    )
    first_window_start = floor_time(
        F.lit(trailing_period(time_range.now, period)[0]), window_duration
    )
    return panel_df.filter(F.col(start_column) >= first_window_start)


def search(
    spark: SparkSession,
    store: str,
    words: str,
    polarity: str | None = None,
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Search the word index for posts containing all of the given words, with no time filter."""
    return search_index(Store(spark, store), words, polarity, measurement).select(
        "point_id", *POINT_FIELDS
    )


def show(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Read one of the tables that the other jobs maintain in the store."""
    return TABLES[table](Store(spark, store))


def _get_parameter_defaults(function: Callable) -> dict[str, object]:
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }
