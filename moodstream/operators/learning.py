"""Sentiment scorers trained with Spark ML, to cover slang and jargon missing from a lexicon.

The classifier and regressor are sparse linear models over the same features. Training is distributed, and
predictions depend only on the text, so a saved model gives the same results in batch and streaming jobs.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.once import let
from moodstream.functions.text import is_negator, tokens
from moodstream.functions.times import as_utc
from moodstream.operators.scoring import Scorer
from moodstream.schemas import LABELS, NEGATIVE, NEUTRAL, POSITIVE, SUBJECTIVE
from moodstream.sources.files import RootedFileSystem
from moodstream.sources.scratch import checkpoint_df, checkpoint_with_metrics

log = logging.getLogger(__name__)

# Feature hashing bounds the size of the model, which is copied to every task, without dropping any terms.
TERM_BUCKETS = 2**20

_ITERATIONS = 20
_L1_RATIO = 0.3
# regParam is this value divided by sqrt(number of examples), so larger training sets are regularized less.
_REGULARIZATION_SCALE = 0.6

_START_OF_TEXT = "^"
_SUFFIX_LENGTH = 3


def extract_feature_terms(text: Column) -> Column:
    """Extract tokens and the suffixes of long tokens, prefixing those that follow a negator within two tokens.

    Suffixes help the model generalize to out-of-vocabulary words.
    """

    def build_terms(token_array: Column) -> Column:
        def expand_token(token: Column, index: Column) -> Column:
            suffix = F.concat(F.lit("-"), F.right(token, F.lit(_SUFFIX_LENGTH)))
            terms = F.when(
                F.length(token) >= 2 * _SUFFIX_LENGTH, F.array(token, suffix)
            ).otherwise(F.array(token))

            def add_prefix(prefix: str) -> Column:
                return F.transform(terms, lambda term: F.concat(F.lit(prefix), term))

            prev_is_negator, prev2_is_negator = (
                is_negator(F.get(token_array, index - offset)) for offset in (1, 2)
            )
            return (
                F.when(prev_is_negator, add_prefix("not "))
                .when(prev2_is_negator, add_prefix("not * "))
                .otherwise(terms)
            )

        return F.array_prepend(
            F.flatten(F.transform(token_array, expand_token)), _START_OF_TEXT
        )

    return let(tokens(text), build_terms)


class LabelModel:
    """Text classifier for one sentiment aspect, `polarity` or `subjectivity`."""

    def __init__(self, aspect: str, model: PipelineModel):
        self.aspect = aspect
        self._labels = list(LABELS[aspect])
        self._model = model

    @classmethod
    def train(cls, ratings: DataFrame, aspect: str) -> LabelModel:
        """Train on ratings with non-null text and a label that exactly matches one of the aspect's labels."""
        labels = list(LABELS[aspect])
        label_index = F.array_position(F.lit(labels), F.col(aspect)) - 1
        examples = ratings.filter(F.col(aspect).isin(labels)).withColumn(
            "label", label_index
        )
        return cls(
            aspect, _fit_pipeline(LogisticRegression(), examples, range(len(labels)))
        )

    @classmethod
    def load(cls, model_dir: str, aspect: str) -> LabelModel:
        return cls(aspect, PipelineModel.load(f"{model_dir}/{aspect}"))

    def save(self, model_dir: str) -> None:
        """Save under `model_dir`. An existing model is never overwritten, since a stream may depend on it."""
        self._model.save(f"{model_dir}/{self.aspect}")

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add the most likely label as `predicted_<aspect>` and its probability as `<aspect>_confidence`."""
        label = F.lit(self._labels)[F.col("prediction").cast("int")].alias(
            f"predicted_{self.aspect}"
        )
        confidence = F.array_max(vector_to_array("probability")).alias(
            f"{self.aspect}_confidence"
        )
        return _apply_model(self._model, posts, label, confidence)

    def accuracy(self, ratings: DataFrame) -> float | None:
        """Return the accuracy on ratings with non-null text and a valid label, or None if there are none."""
        valid_ratings = ratings.filter(
            F.col("text").isNotNull() & F.col(self.aspect).isin(self._labels)
        )
        is_correct = F.col(f"predicted_{self.aspect}") == F.col(self.aspect)
        return self.predict(valid_ratings).agg(F.avg(is_correct.cast("int"))).first()[0]


class ScoreModel:
    """Regression model that approximates the polarity scorer used to produce the stored points."""

    def __init__(self, model: PipelineModel):
        self._model = model

    @classmethod
    def train(cls, points: DataFrame) -> ScoreModel:
        """Train on points with non-null text and a polarity in [-1, 1]."""
        examples = _filter_valid_scores(points).withColumn(
            "label", F.col("polarity_val")
        )
        return cls(_fit_pipeline(LinearRegression(solver="l-bfgs"), examples, (-1, 1)))

    @classmethod
    def load(cls, model_dir: str) -> ScoreModel:
        return cls(PipelineModel.load(f"{model_dir}/polarity_score"))

    def save(self, model_dir: str) -> None:
        self._model.save(f"{model_dir}/polarity_score")

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add `predicted_polarity`, clamped to [-1, 1]."""
        clamped = F.greatest(F.least("prediction", F.lit(1.0)), F.lit(-1.0))
        return _apply_model(self._model, posts, clamped.alias("predicted_polarity"))

    def mean_squared_error(self, points: DataFrame) -> float | None:
        """Return the MSE on points with non-null text and a valid polarity, or None if there are none."""
        residual = F.col("predicted_polarity") - F.col("polarity_val")
        return (
            self.predict(_filter_valid_scores(points))
            .agg(F.avg(residual * residual))
            .first()[0]
        )


class LearnedScorer(Scorer):
    """Drop-in replacement for the lexicon scorer. Derives each score from the predicted label and its confidence."""

    def __init__(self, model_dir: str):
        self._polarity, self._subjectivity = (
            LabelModel.load(model_dir, aspect) for aspect in LABELS
        )

    def with_scores(self, posts: DataFrame) -> DataFrame:
        sign = F.create_map(*map(F.lit, (POSITIVE, 1, NEUTRAL, 0, NEGATIVE, -1)))[
            F.col("predicted_polarity")
        ]
        confidence = F.col("subjectivity_confidence")
        scores = F.struct(
            (sign * F.col("polarity_confidence")).alias("polarity"),
            F.when(F.col("predicted_subjectivity") == SUBJECTIVE, confidence)
            .otherwise(1 - confidence)
            .alias("subjectivity"),
        )
        return self._subjectivity.predict(self._polarity.predict(posts)).select(
            *posts.columns, scores.alias("scores")
        )


def split_by_time(
    df: DataFrame, time_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows with non-null text into a training set (before `cutoff`) and a test set (at or after it)."""
    with_text = df.filter(F.col("text").isNotNull())
    is_before_cutoff = F.col(time_col) < F.lit(as_utc(cutoff))
    return with_text.filter(is_before_cutoff), with_text.filter(~is_before_cutoff)


def train_label_models(
    ratings: DataFrame, held_out: DataFrame, model_dir: str
) -> list[LabelModel]:
    """Train both aspects side by side, and save the models with their held-out accuracy in `accuracy.json`."""

    def train(aspect: str) -> tuple[LabelModel, float | None]:
        model = LabelModel.train(ratings, aspect)
        model.save(model_dir)
        return model, model.accuracy(held_out)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(ratings.sparkSession)(train), aspect)
            for aspect in LABELS
        ]
    models, accuracies = zip(*(future.result() for future in futures))
    _write_metrics(
        RootedFileSystem(ratings.sparkSession, model_dir),
        "accuracy",
        dict(zip(LABELS, accuracies)),
    )
    return list(models)


def train_score_model(
    points: DataFrame, held_out: DataFrame, model_dir: str
) -> ScoreModel:
    """Train and save a polarity regression model, and write its held-out MSE to `error.json`."""
    model = ScoreModel.train(points)
    model.save(model_dir)
    _write_metrics(
        RootedFileSystem(points.sparkSession, model_dir),
        "error",
        {"mean_squared_error": model.mean_squared_error(held_out)},
    )
    return model


def _write_metrics(
    fs: RootedFileSystem, name: str, metrics: dict[str, float | None]
) -> None:
    log.info("Held-out %s: %s", name, metrics)
    fs.create_text(f"{name}.json", json.dumps(metrics))


def _fit_pipeline(
    estimator: Estimator, examples: DataFrame, prior_labels: Sequence[int]
) -> PipelineModel:
    # Add one empty text per label as a weak prior, so the fit is well defined even with few or no examples.
    prior = examples.sparkSession.range(1).select(
        F.lit("").alias("text"), F.explode(F.lit(list(prior_labels)))
    )
    texts = (
        examples.filter(F.col("text").isNotNull())
        .select("text", "label")
        .union(prior.coalesce(1))
    )
    train_df = texts.select(
        _hashed_terms().alias("terms"), F.col("label").cast("double")
    )
    train_df, metrics = checkpoint_with_metrics(train_df, count=F.count("*"))
    reg_param = _REGULARIZATION_SCALE / math.sqrt(metrics["count"])
    estimator.setParams(
        maxIter=_ITERATIONS, regParam=reg_param, elasticNetParam=_L1_RATIO
    )
    # Only observed hash buckets become features, so the solver does not fit weights for empty ones.
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=TERM_BUCKETS, binary=True
    ).fit(train_df)
    # Checkpoint the features because the estimator scans its input several times before caching it.
    features = checkpoint_df(vectorizer.transform(train_df).select("features", "label"))
    return PipelineModel([vectorizer, estimator.fit(features)])


def _hashed_terms() -> Column:
    terms = extract_feature_terms(F.col("text"))
    return F.transform(
        terms, lambda term: F.pmod(F.xxhash64(term), TERM_BUCKETS).cast("string")
    )


def _apply_model(
    model: PipelineModel, posts: DataFrame, *output_cols: Column
) -> DataFrame:
    return model.transform(posts.withColumn("terms", _hashed_terms())).select(
        *posts.columns, *output_cols
    )


def _filter_valid_scores(points: DataFrame) -> DataFrame:
    return points.filter(
        F.col("text").isNotNull() & F.col("polarity_val").between(-1, 1)
    )
