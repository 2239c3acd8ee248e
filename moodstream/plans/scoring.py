"""Score the recorded texts, and evaluate and extend the lexicon."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from moodstream.operators import evaluation, vocabulary
from moodstream.operators.scoring import score_sentiment, score_with_functions
from moodstream.plans.workspace import create_recording_scorer
from moodstream.schemas import SCORE_FIELDS
from moodstream.sources.recording import Recording


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Score and label every stored text using the recording's lexicon."""
    recording = Recording(spark, folder)
    return score_sentiment(
        recording.spread("post_points"), recording.read("lexicon")
    ).select("point_id", *SCORE_FIELDS)


def score_with_custom_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored text with two Python functions: exclamation vs. question marks, and uppercase ratio.

    Neither function guards against null text or division by zero; a failed call scores 0.
    """
    alphabets = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()

    def score_punctuation(text: str) -> float:
        exclamations = text.count("!")
        questions = text.count("?")
        return (exclamations - questions) / (exclamations + questions)

    def score_uppercase_ratio(text: str) -> float:
        text_bytes = text.encode()
        upper_count, lower_count = (
            len(text_bytes) - len(text_bytes.translate(None, letters))
            for letters in alphabets
        )
        return upper_count / (upper_count + lower_count)

    points = Recording(spark, folder).spread("post_points")
    return score_with_functions(
        points, score_punctuation, score_uppercase_ratio
    ).select("point_id", *SCORE_FIELDS)


def sampled_sentiment_estimate(
    spark: SparkSession, folder: str, sample_size: int = 1_000
) -> DataFrame:
    """Estimate daily sentiment by scoring a sample of each day's posts."""
    recording = Recording(spark, folder)
    return evaluation.sampled_daily_sentiment(
        recording.points(), create_recording_scorer(recording), sample_size
    )


def lexicon_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which lexicon entries contribute to the scores and which never match."""
    recording = Recording(spark, folder)
    return vocabulary.lexicon_usage(recording.texts(), recording.read("lexicon"))


def spread_word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a polarity for slang and other words missing from the lexicon."""
    recording = Recording(spark, folder)
    return vocabulary.propagate_polarity(recording.texts(), recording.read("lexicon"))


def lexicon_vs_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Build a confusion matrix of lexicon labels against human ratings for each aspect."""
    recording = Recording(spark, folder)
    return evaluation.confusion_matrices(
        recording.spread("rated_posts"), create_recording_scorer(recording)
    )


def tune_neutral_band(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether labelling near-zero scores as neutral matches human ratings better than a zero threshold."""
    recording = Recording(spark, folder)
    return evaluation.evaluate_neutral_bands(
        recording.spread("rated_posts"), create_recording_scorer(recording)
    )
