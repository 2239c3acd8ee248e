"""Models trained on a recording. Any evaluation uses a chronological train/test split."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodstream.operators.discovery import topic_sentiment
from moodstream.operators.learning import (
    LabelModel,
    split_by_time,
    train_label_models,
    train_score_model,
)
from moodstream.plans.workspace import START_OF_TODAY, Workspace
from moodstream.sources.recording import Recording
from moodstream.streaming.learned import LABELLED_POSTS, start_labelling


def learn_sentiment_labels(
    spark: SparkSession,
    folder: str,
    test_from: datetime = START_OF_TODAY,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on ratings before `test_from` and predict polarity and subjectivity labels for the rest.

    The models are saved in `model_folder`, with their test accuracy in `accuracy.json`.
    """
    model_folder = model_folder or Workspace(spark).path("models")
    train_df, test_df = split_by_time(
        Recording(spark, folder).spread("rated_posts"), "rated_at", test_from
    )
    predictions = test_df
    for model in train_label_models(train_df, test_df, model_folder):
        predictions = model.predict(predictions)
    return predictions.select(
        "rating_id", "predicted_polarity", "predicted_subjectivity"
    )


def learn_stored_scores(
    spark: SparkSession,
    folder: str,
    test_from: datetime = START_OF_TODAY,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on the stored scores of points loaded before `test_from` and predict polarity for the rest.

    The model is saved in `model_folder`, with its test error in `error.json`.
    """
    model_folder = model_folder or Workspace(spark).path("models")
    train_df, test_df = split_by_time(
        Recording(spark, folder).texts(), "loaded_at", test_from
    )
    return (
        train_score_model(train_df, test_df, model_folder)
        .predict(test_df)
        .select("point_id", "predicted_polarity")
    )


def stream_learned_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Label the raw-post stream with a saved polarity model trained on all ratings."""
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    LabelModel.train(recording.spread("rated_posts"), "polarity").save(
        workspace.path("models")
    )
    messages = recording.stream("raw_messages")
    start_labelling(
        messages, workspace.path("models"), workspace.store, workspace.run("label")
    ).awaitTermination()
    return workspace.store.read(LABELLED_POSTS)


def discover_topic_sentiment(
    spark: SparkSession, folder: str, num_topics: int = 8
) -> DataFrame:
    """Discover topics without predefined keywords and return each topic's top words, volume and sentiment."""
    return topic_sentiment(Recording(spark, folder).texts(), num_topics)
