"""A quality classifier based on subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Text is split on whitespace with case preserved. Each word and its character n-grams are hashed into an
embedding table, and the mean-pooled embeddings feed a softmax layer that predicts the label.
Consecutive repeats of a word map to one special token, so keyword stuffing is learned once for all words.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.arrays import parent_indices
from moodstream.llm.corpus import select_texts_with_id, sanitize_text
from moodstream.llm.tasks import make_arrow_udf, map_batches
from moodstream.llm.words import PRESERVE_CASE, TokenizedTexts, split_words, word_hashes

MAX_EXAMPLES = 4_000
MIN_SCORE = 0.3

_BUCKET_BITS = 18
_EMBEDDING_DIM = 8
_NGRAM_SIZES = (3, 4)
_CHAR_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_REPEAT_TOKEN = pa.array(["〃ditto〃".encode()], pa.large_binary())
# Number of zero vectors added to every mean, so that one or two words cannot dominate a text's score.
_LENGTH_SMOOTHING = 100
_FEATURE_DTYPE = np.dtype([("bucket", "<i4"), ("share", "<f4")])


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and a softmax output layer over the labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the model in `.npz` format."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> QualityModel:
        return cls(**np.load(io.BytesIO(content)))

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for a non-null text column."""
        # The output layer is linear, so apply it to each embedding up front and broadcast only one scalar per bucket.
        margins = spark.sparkContext.broadcast(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        )
        return make_arrow_udf(
            spark,
            partial(_score_texts, margins, float(self.bias[1] - self.bias[0])),
            "double",
        )(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 5,
    min_steps: int = 4_000,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to `labels` (`doc_id`, `quality` 0 or 1) by stochastic gradient descent, using only text features.

    Trains on the full text of at most `max_examples` labelled documents, sampled by a hash of their ids, for
    `epochs` epochs, or more if needed to reach `min_steps` steps. Labels that are null, are not 0 or 1, or match
    no document are ignored. Rows are deduplicated, a document with both labels yields one example per label, and
    an id with several texts uses the one that sorts first. With no training examples, every text scores 0.5.
    """
    texts = select_texts_with_id(docs)
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    matched_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "semi")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id", "quality"
    ).limit(max_examples)
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
    )
    features = make_arrow_udf(docs.sparkSession, _text_features, "binary")(
        F.col("text")
    )
    examples = sample.select("doc_id", "quality", features.alias("features"))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        train_data = [
            (np.frombuffer(row["features"], _FEATURE_DTYPE), row["quality"])
            for row in rows
        ]
        n_epochs = max(epochs, math.ceil(min_steps / max(len(train_data), 1)))
        yield {
            "model": [_fit_sgd(train_data, n_epochs, learning_rate, seed).to_bytes()]
        }

    sorted_examples = examples.repartition(1).sortWithinPartitions("doc_id", "quality")
    model_row = map_batches(sorted_examples, fit_partition, "model binary").first()
    return (
        QualityModel.from_bytes(model_row.model)
        if model_row
        else _fit_sgd([], 1, learning_rate, seed)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and `predicted` (1 if the score is at least `min_score`, else 0).

    Texts are never truncated. A null, empty or blank text is scored by the model's bias alone.
    Returns one row per input row, including duplicates and rows with a null id.
    """
    scored = docs.select(
        "doc_id", model.score(docs.sparkSession, sanitize_text()).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows for which `score_quality` predicts 1, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession, sanitize_text()) >= min_score)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocabulary, codes, offsets = split_words(texts, PRESERVE_CASE)
    is_repeat = np.concatenate([[False], codes[1:] == codes[:-1], [False]])
    is_repeat[offsets] = False
    codes[is_repeat[: len(codes)]] = len(vocabulary)
    return TokenizedTexts(pa.concat_arrays([vocabulary, _REPEAT_TOKEN]), codes, offsets)


def _word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and hash buckets, covering each word and its space-padded n-grams."""
    padded_words = b" ".join([b"", *vocabulary.to_numpy(zero_copy_only=False), b""])
    code_points = np.frombuffer(padded_words.decode().encode("utf-32-le"), "<u4")
    char_to_word = np.cumsum(code_points == ord(" ")) - 1
    word_indices = [np.arange(len(vocabulary))]
    hashes = [word_hashes(vocabulary).astype(np.uint32)]
    rolling_hashes = code_points * _CHAR_HASH_MULTIPLIER
    for size in range(2, max(_NGRAM_SIZES) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] ^ code_points[size - 1 :]
        ) * _CHAR_HASH_MULTIPLIER
        if size in _NGRAM_SIZES:
            ngram_starts = np.flatnonzero(
                char_to_word[: len(rolling_hashes)] == char_to_word[size - 2 : -1]
            )
            word_indices.append(char_to_word[ngram_starts])
            hashes.append(rolling_hashes[ngram_starts])
    return np.concatenate(word_indices), np.concatenate(hashes) >> (32 - _BUCKET_BITS)


def _text_features(texts: pa.Array) -> list[bytes]:
    """Return a serialized sparse feature vector per text: its hash buckets and their mean-pooling weights."""
    features = []
    for row in range(len(texts)):
        tokens = _tokenize(texts[row : row + 1])
        word_indices, buckets = _word_features(tokens.vocabulary)
        unique_buckets, inverse = np.unique(buckets, return_inverse=True)
        counts = np.bincount(
            inverse,
            np.bincount(tokens.codes, minlength=len(tokens.vocabulary))[word_indices],
        )
        features.append(
            np.rec.fromarrays(
                [unique_buckets, counts / (counts.sum() + _LENGTH_SMOOTHING)],
                _FEATURE_DTYPE,
            ).tobytes()
        )
    return features


def _fit_sgd(
    examples: list[tuple[np.ndarray, int]], epochs: int, learning_rate: float, seed: int
) -> QualityModel:
    rng = np.random.default_rng(seed)
    # Initialize embeddings to zero so that buckets unseen in training add nothing to the logits.
    embeddings = np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    output_weights = rng.uniform(-1, 1, (_EMBEDDING_DIM, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        features, label = examples[example_index]
        buckets = features["bucket"].astype(np.intp)
        weights = np.ascontiguousarray(features["share"])
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        logits = mean @ output_weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= learning_rate * (1 - step / len(order))
        # L2-normalize the feature weights; otherwise a long text would barely update its many embeddings.
        embeddings[buckets] = vectors - np.outer(
            weights / (np.linalg.norm(weights) or 1), output_weights @ error
        )
        output_weights -= np.outer(mean, error)
        bias -= error
    return QualityModel(embeddings, output_weights, bias)


def _score_texts(margins: Broadcast, bias: float, texts: pa.Array) -> np.ndarray:
    tokens = _tokenize(texts)
    word_indices, buckets = _word_features(tokens.vocabulary)
    text_indices = parent_indices(tokens.bounds)
    margin_sums = np.bincount(
        text_indices,
        np.bincount(word_indices, margins.value[buckets])[tokens.codes],
        len(texts),
    )
    feature_counts = np.bincount(
        text_indices, np.bincount(word_indices)[tokens.codes], len(texts)
    )
    return np.exp(
        -np.logaddexp(0, -(margin_sums / (feature_counts + _LENGTH_SMOOTHING) + bias))
    )
