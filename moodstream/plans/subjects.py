"""Sentiment reports on the recorded posts by watch term, word and hashtag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.operators import hashtags, vocabulary, watch
from moodstream.plans.workspace import create_recording_scorer
from moodstream.sources.recording import Recording


def watch_term_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly volume and sentiment for each watch term (team, player or subject)."""
    recording = Recording(spark, folder)
    terms = watch.WatchTerms(recording.read("watch_terms"))
    return watch.term_sentiment(
        recording.spread("feed_events"), terms, create_recording_scorer(recording)
    )


def top_words_by_sentiment(
    spark: SparkSession, folder: str, limit: int = 100
) -> DataFrame:
    """Return the most common words in positive, neutral and negative posts, for word clouds."""
    return vocabulary.top_words(Recording(spark, folder).texts(), limit)


def words_behind_negativity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words that are overrepresented in negative posts compared with all other posts."""
    return vocabulary.find_negative_associated_words(Recording(spark, folder).texts())


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, sentiment and polarity standard deviation for each hashtag."""
    return hashtags.hashtag_sentiment(Recording(spark, folder).points())


def trending_hashtags(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Return the fastest-growing hashtags for each hour."""
    return hashtags.trending_hashtags(Recording(spark, folder).points(), limit)


def hashtag_topic_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster co-occurring hashtags into topics, with each topic's volume and sentiment."""
    return hashtags.cluster_hashtags(Recording(spark, folder).points())
