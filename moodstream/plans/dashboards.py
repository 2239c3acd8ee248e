"""Dashboard panels over the recorded points."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodstream.functions.times import Duration
from moodstream.operators import dashboard, series
from moodstream.plans.workspace import NOW, create_recording_store
from moodstream.schemas import MEASUREMENT, POSITIVE, TAGS
from moodstream.sources.recording import Recording


def sentiment_per_minute(
    spark: SparkSession,
    folder: str,
    every: Duration = "1 minute",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return post counts and mean scores per window (one minute by default), optionally grouped by tags."""
    return series.sentiment_over_time(Recording(spark, folder).points(), every, by)


def count_by_sentiment(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Count posts by polarity and subjectivity tag, overall and in the last hour."""
    return dashboard.count_by_sentiment(Recording(spark, folder).points(), TAGS, now)


def recent_positive_posts(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    period: Duration = "1 hour",
    measurement: str = MEASUREMENT,
    polarity_cat: str | None = POSITIVE,
    subjectivity_cat: str | None = None,
) -> DataFrame:
    """Read recent posts from a store, defaulting to positive posts from the last hour."""
    store = create_recording_store(Recording(spark, folder))
    recent_df = dashboard.read_recent_points(store, now, period, measurement)
    filtered_df = dashboard.filter_tags(
        recent_df, polarity_cat=polarity_cat, subjectivity_cat=subjectivity_cat
    )
    return filtered_df.select(
        "point_id",
        "point_time",
        "subjectivity_cat",
        "polarity_val",
        "subjectivity_val",
        "text",
    )


def hourly_label_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly label distribution, with net sentiment and its running total."""
    return series.hourly_label_shares(Recording(spark, folder).points())


def minute_series_filled(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return one row per minute for the last 24 hours, forward-filling polarity over empty minutes."""
    return series.filled_series(Recording(spark, folder).points(), now)


def moving_average_sentiment(
    spark: SparkSession, folder: str, minutes: int = 15
) -> DataFrame:
    """Compute a trailing moving average of the per-minute series."""
    return series.moving_average(Recording(spark, folder).points(), minutes)


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find minutes with over three times the posting rate of the preceding 30 minutes."""
    return series.detect_volume_spikes(Recording(spark, folder).points())


def negative_mood_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of at least ten minutes in which negative posts outnumbered positive ones."""
    return series.negative_episodes(Recording(spark, folder).points())


def day_over_day_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hour's volume and sentiment with the same hour of the previous day."""
    return series.compare_with_earlier_hours(Recording(spark, folder).points())


def sentiment_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of counts and means over date and tags for drill-down."""
    return dashboard.summary_cube(Recording(spark, folder).points())


def score_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the joint distribution of polarity and subjectivity."""
    return dashboard.score_heatmap(Recording(spark, folder).points())


def hourly_extreme_posts(spark: SparkSession, folder: str, limit: int = 3) -> DataFrame:
    """Return each hour's most positive and most negative posts."""
    return dashboard.hourly_extremes(Recording(spark, folder).points(), limit)


def latest_posts_per_series(
    spark: SparkSession, folder: str, now: datetime = NOW, limit: int = 10
) -> DataFrame:
    """Return the latest points for each series across all measurements."""
    return dashboard.latest_per_series(
        Recording(spark, folder).read("post_points"), now, limit
    )


def approx_polarity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the hourly median polarity, with a band from the 10th to the 90th percentile."""
    return dashboard.polarity_band(Recording(spark, folder).points())
