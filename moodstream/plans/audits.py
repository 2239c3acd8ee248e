"""Data quality audits for the recorded feed, timestamps and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.functions.times import Duration
from moodstream.operators import audits
from moodstream.plans.workspace import create_recording_scorer
from moodstream.schemas import KEYWORD, LANGUAGE
from moodstream.sources.recording import Recording


def ingest_funnel(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Count feed events by hour and ingest outcome to show where they are dropped before the raw-post topic."""
    return audits.ingest_funnel(
        Recording(spark, folder).spread("feed_events"), keyword, lang
    )


def keyword_posts_by_language(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Count keyword posts per declared language to show what the language filter excludes."""
    return audits.keyword_posts_by_language(
        Recording(spark, folder).spread("feed_events"), keyword, lang
    )


def keyword_match_audit(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Count posts for each word that matches the keyword filter, including false positives."""
    return audits.keyword_matches(
        Recording(spark, folder).spread("feed_events"), keyword, lang
    )


def retracted_post_sentiment(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Compare sentiment across edited, deleted and unchanged keyword posts."""
    recording = Recording(spark, folder)
    return audits.sentiment_by_last_operation(
        recording.spread("feed_events"),
        create_recording_scorer(recording),
        keyword,
        lang,
    )


def feed_outages(
    spark: SparkSession, folder: str, min_gap: Duration = "60 seconds"
) -> DataFrame:
    """Find gaps in the feed where a dropped connection may have lost posts."""
    return audits.find_feed_outages(
        Recording(spark, folder).read("feed_events"), min_gap
    )


def event_time_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly rates of missing, invalid, future and late client timestamps."""
    return audits.count_event_time_statuses(
        Recording(spark, folder).spread("raw_messages")
    )


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the lag between post creation and arrival, per topic partition."""
    return audits.arrival_lag_percentiles(
        Recording(spark, folder).spread("raw_messages")
    )


def watermark_loss_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Count the posts each watermark delay would drop, with and without filtering out future timestamps."""
    return audits.watermark_loss(Recording(spark, folder).points())


def label_score_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find points in any measurement with missing or inconsistent scores and tags."""
    return audits.find_label_score_mismatches(
        Recording(spark, folder).read("post_points")
    )


def repeated_posts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the duplicate texts and redelivered posts that inflate counts, with their sentiment."""
    return audits.find_duplicate_texts(Recording(spark, folder).points())


def point_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per hour that an upsert would overwrite because they share tags and a timestamp with another."""
    return audits.find_point_collisions(Recording(spark, folder).read("post_points"))
