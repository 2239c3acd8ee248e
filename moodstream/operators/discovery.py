"""Unsupervised topic discovery for posts.

A short post nearly always has a single topic, so the model is a mixture of word distributions, fitted by expectation
maximisation (Nigam, McCallum, Thrun and Mitchell, 2000). Feature hashing bounds the model size
without dropping any words. Each iteration scans all distinct texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.lookup import dictionary
from moodstream.functions.once import with_columns_once
from moodstream.functions.ranking import top_per_group
from moodstream.functions.sentiment import avg_polarity, label_counts, post_count
from moodstream.functions.text import words
from moodstream.schemas import NEGATIVE, POSITIVE
from moodstream.sources.scratch import checkpoint_df

WORD_BUCKETS = 2**17

_EM_ITERATIONS = 16
_SMOOTHING = 0.1


def with_topics(
    points: DataFrame, topics: int = 8, num_top_words: int = 8, seed: int = 1
) -> DataFrame:
    """Add each point's most likely `topic` and that topic's most distinctive words (`top_words`).

    The model is fitted on distinct texts, so repeated posts count once. Points containing only
    numbers, English stop words and words shorter than three characters get a null topic.
    """
    texts = checkpoint_df(
        points.select(_content_words(F.col("text")).alias("terms")).distinct()
    )
    model = points.sparkSession.sparkContext.broadcast(
        _fit_topic_model(texts, topics, seed)
    )
    topic_words = _top_words_by_topic(
        with_columns_once(texts, topic=_predict_topic(model)), num_top_words
    )
    tokenized = with_columns_once(points, terms=_content_words(F.col("text")))
    assigned = with_columns_once(tokenized, topic=_predict_topic(model)).drop("terms")
    return assigned.withColumn(
        "top_words",
        F.get(F.lit([topic_words.get(topic, "") for topic in range(topics)]), "topic"),
    )


def topic_sentiment(points: DataFrame, topics: int = 8) -> DataFrame:
    """Return the top words, post count and sentiment per topic. Each point is counted in exactly one row."""
    grouped = with_topics(points, topics).groupBy("topic", "top_words")
    return grouped.agg(
        post_count(), *label_counts("polarity_cat", POSITIVE, NEGATIVE), avg_polarity()
    )


def _content_words(text: Column) -> Column:
    is_stop_word = dictionary(
        dict.fromkeys(StopWordsRemover.loadDefaultStopWords("english"), True), "boolean"
    )

    def is_content_word(word: Column) -> Column:
        return (F.length(word) > 2) & is_stop_word(word).isNull() & word.rlike(r"\p{L}")

    return F.sort_array(F.filter(F.array_distinct(words(text)), is_content_word))


def _term_buckets() -> Column:
    return F.transform("terms", lambda word: F.pmod(F.hash(word), WORD_BUCKETS))


def _fit_topic_model(texts: DataFrame, topics: int, seed: int) -> np.ndarray:
    """Fit the model and return a matrix of log probabilities, with a row per topic and a column per bucket."""
    counts = np.random.default_rng(seed).gamma(100, size=(topics, WORD_BUCKETS))
    for _ in range(_EM_ITERATIONS):
        model = texts.sparkSession.sparkContext.broadcast(_log_probabilities(counts))
        counts = _expected_counts(texts, model, topics)
        model.destroy()
    return _log_probabilities(counts)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    # Exclude empty buckets from the smoothing denominator so the bucket count does not dilute the topics.
    totals = counts.sum(axis=1, keepdims=True) + _SMOOTHING * (
        counts.any(axis=0).sum() + 1
    )
    return np.log((counts + _SMOOTHING) / totals).astype(np.float32)


def _make_posterior_fn(model: Broadcast) -> Callable[[pa.ListArray], np.ndarray]:
    """Build an executor-side function that returns each text's posterior probabilities, with a row per topic."""

    def compute_posteriors(texts: pa.ListArray) -> np.ndarray:
        text_indices = texts.value_parent_indices().to_numpy()
        bucket_ids = texts.flatten().to_numpy()
        log_likelihoods = np.array(
            [
                np.bincount(text_indices, row[bucket_ids], len(texts))
                for row in model.value
            ],
            float,
        )
        return np.exp(log_likelihoods - np.logaddexp.reduce(log_likelihoods))

    return compute_posteriors


def _expected_counts(texts: DataFrame, model: Broadcast, topics: int) -> np.ndarray:
    posterior_fn = _make_posterior_fn(model)
    topic_columns = [f"topic_{topic}" for topic in range(topics)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.value.shape)
        for batch in batches:
            text_indices, bucket_ids = (
                batch[0].value_parent_indices().to_numpy(),
                batch[0].flatten().to_numpy(),
            )
            counts += [
                np.bincount(bucket_ids, row[text_indices], counts.shape[1])
                for row in posterior_fn(batch[0])
            ]
        nonempty_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [nonempty_buckets, *counts[:, nonempty_buckets]], ["bucket", *topic_columns]
        )

    partial_counts = texts.select(_term_buckets()).mapInArrow(
        count_partition, f"bucket bigint, {' double, '.join(topic_columns)} double"
    )
    nonempty_buckets, *sums = (
        partial_counts.groupBy("bucket").sum(*topic_columns).toArrow().columns
    )
    counts = np.zeros((topics, WORD_BUCKETS))
    counts[:, nonempty_buckets.to_numpy()] = [column.to_numpy() for column in sums]
    return counts


def _predict_topic(model: Broadcast) -> Column:
    posterior_fn = _make_posterior_fn(model)

    @F.arrow_udf("int")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            posterior_fn(texts).argmax(axis=0),
            pa.int32(),
            mask=texts.value_lengths().to_numpy() == 0,
        )

    return predict(_term_buckets())


def _top_words_by_topic(assigned: DataFrame, limit: int) -> dict[int, str]:
    """Return each topic's top words, favouring those frequent in the topic and overrepresented relative to the corpus."""
    word_counts = checkpoint_df(
        assigned.select("topic", F.explode("terms").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    topic_totals = dict(
        word_counts.groupBy(F.col("topic").cast("string")).sum("count").collect()
    )
    topic_freq = F.col("count") / dictionary(topic_totals, "bigint")(
        F.col("topic").cast("string")
    )
    corpus_freq = F.sum("count").over(Window.partitionBy("word")) / sum(
        topic_totals.values()
    )
    weighted = word_counts.withColumn(
        "weight", topic_freq * F.log(topic_freq / corpus_freq)
    )
    top_words = top_per_group(
        weighted, ["topic"], [F.desc("weight"), F.desc("count"), "word"], limit
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return dict(
        top_words.groupBy("topic").agg(F.array_join(ordered_words, " ")).collect()
    )
