"""Reports on accounts, likes and reply threads in the recorded feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.operators import audience, feed
from moodstream.operators.stages import score_feed_posts, score_feed_posts_with_likes
from moodstream.plans.workspace import Workspace, create_recording_scorer
from moodstream.schemas import KEYWORD, LANGUAGE
from moodstream.sources.recording import Recording


def account_sentiment(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Summarise keyword post activity and sentiment per account, to help identify bots and high-volume posters."""
    return audience.account_profiles(
        _score_recorded_posts(Recording(spark, folder), keyword, lang)
    )


def account_weighted_sentiment(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Return hourly sentiment with each account weighted equally, alongside the unweighted mean over posts."""
    return audience.account_weighted_mood(
        _score_recorded_posts(Recording(spark, folder), keyword, lang)
    )


def like_weighted_sentiment(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Return hourly sentiment weighted by the number of accounts that liked each post."""
    recording = Recording(spark, folder)
    posts_and_likes = score_feed_posts_with_likes(
        recording.spread("feed_events"),
        create_recording_scorer(recording),
        keyword,
        lang,
    )
    return audience.like_weighted_mood(posts_and_likes)


def reply_sentiment_shift(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Compare the sentiment of replies with that of their parent keyword post."""
    recording = Recording(spark, folder)
    return audience.reply_mood_shift(
        recording.spread("feed_events"),
        create_recording_scorer(recording),
        keyword,
        lang,
    )


def reply_thread_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, depth and sentiment of each reply thread."""
    recording = Recording(spark, folder)
    return audience.reply_threads(
        recording.spread("feed_events"), create_recording_scorer(recording)
    )


def account_influence(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Rank accounts by their influence in the reply graph of keyword posts."""
    return audience.account_influence(
        feed.extract_keyword_posts(
            Recording(spark, folder).spread("feed_events"), keyword, lang
        )
    )


def approx_active_accounts(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Estimate distinct accounts posting on the keyword per hour, per day and overall, from stored hourly sketches."""
    store = Workspace(spark).store
    posts = feed.extract_keyword_posts(
        Recording(spark, folder).spread("feed_events"), keyword, lang
    )
    store.append(audience.ACCOUNT_SKETCHES, audience.hourly_account_sketches(posts))
    return audience.active_accounts(store.read(audience.ACCOUNT_SKETCHES))


def _score_recorded_posts(recording: Recording, keyword: str, lang: str) -> DataFrame:
    return score_feed_posts(
        recording.spread("feed_events"),
        create_recording_scorer(recording),
        keyword,
        lang,
    )
