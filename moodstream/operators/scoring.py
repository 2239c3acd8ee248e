"""Score text polarity and subjectivity using a lexicon or user-supplied functions.

Lexicon scoring rules:

1. A hit is a token that has both a polarity and a subjectivity in the lexicon.
2. An intensifier directly before a hit multiplies both values, which are then clamped to their ranges.
3. A negator directly before the hit, or before its intensifier, multiplies the polarity by -0.5.
4. Each score is the mean over all hits, or 0 if there are none.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.lookup import dictionary
from moodstream.functions.once import let, with_columns_once
from moodstream.functions.sentiment import polarity_label, subjectivity_label
from moodstream.functions.sizing import collect_if_small
from moodstream.functions.text import is_negator, tokens
from moodstream.sources.scratch import checkpoint_df

MAX_INLINE_WORDS = 100_000

# Hit scores are summed as fixed-point integers (units of 1 / 2,000,000), so that opposite hits cancel
# exactly and summation order cannot push a score across a label threshold.
_THOUSAND = 1_000
_MILLION = 1_000_000
_SCORE_SCALE = 2 * _MILLION

# Inputs for scoring a hit: its lexicon entry, the previous token's intensity, and the two preceding tokens.
_HIT_FIELDS = ("opinion", "intensity", "before", "two_before")


class Scorer(ABC):
    """Adds `polarity_v`, `polarity`, `subjectivity_v` and `subjectivity` based on each row's `text`."""

    row_wise = True
    """Whether the scorer supports streaming DataFrames. If not, it must be applied per micro-batch."""

    def __call__(self, posts: DataFrame) -> DataFrame:
        polarity, subjectivity = (
            F.col(f"scores.{name}").cast("float")
            for name in ("polarity", "subjectivity")
        )
        output_cols = {
            "polarity_v": polarity,
            "polarity": polarity_label(polarity),
            "subjectivity_v": subjectivity,
            "subjectivity": subjectivity_label(subjectivity),
        }
        return self.with_scores(posts).withColumns(output_cols).drop("scores")

    @abstractmethod
    def with_scores(self, posts: DataFrame) -> DataFrame:
        """Add a `scores` struct with numeric `polarity` and `subjectivity` fields."""


class LexiconScorer(Scorer):
    """Scores text using a lexicon table with schema `schemas.LEXICON`, entirely in the JVM.

    A lexicon of up to `max_inline_words` entries is inlined into the query plan to avoid a shuffle.
    A larger one is joined to the exploded tokens, with identical results.
    """

    def __init__(self, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._lexicon = lexicon.select("word", "polarity", "subjectivity", "intensity")
        entries = collect_if_small(self._lexicon, max_inline_words)
        self.row_wise = entries is not None
        self._inline_scores = _inline_scores(entries) if self.row_wise else None

    def with_scores(self, posts: DataFrame) -> DataFrame:
        if self.row_wise:
            return with_columns_once(posts, scores=self._inline_scores)
        return _score_by_join(posts, self._lexicon)


class FunctionScorer(Scorer):
    """Scores text using two Python functions, applied to Arrow batches in a pandas UDF.

    If a function raises or does not return a finite number, that score is 0 and other scores are unaffected.
    """

    def __init__(
        self, polarity: Callable[[str], float], subjectivity: Callable[[str], float]
    ):
        self._functions = {"polarity": polarity, "subjectivity": subjectivity}

    def with_scores(self, posts: DataFrame) -> DataFrame:
        score_fns = self._functions

        def score_or_zero(score_fn: Callable[[str], float], text: str) -> float:
            try:
                score = float(score_fn(text))
            except Exception:
                return 0.0
            return score if math.isfinite(score) else 0.0

        @F.pandas_udf("polarity double, subjectivity double")
        def score(texts: pd.Series) -> pd.DataFrame:
            scores = [
                [score_or_zero(score_fn, text) for score_fn in score_fns.values()]
                for text in texts
            ]
            return pd.DataFrame(scores, columns=list(score_fns), dtype="float64")

        return with_columns_once(posts, scores=score("text"))


def score_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score and label each row's `text` using a lexicon."""
    return LexiconScorer(lexicon)(posts)


def score_with_functions(
    posts: DataFrame,
    polarity: Callable[[str], float],
    subjectivity: Callable[[str], float],
) -> DataFrame:
    """Score and label each row's `text` using the given functions."""
    return FunctionScorer(polarity, subjectivity)(posts)


def _score_hit(
    opinion: Column, intensity: Column, prev_token: Column, prev2_token: Column
) -> tuple[Column, Column]:
    """Return a hit's polarity and subjectivity, scaled by `_SCORE_SCALE`, given the two preceding tokens."""

    def apply_intensity(value: Column, lower_bound: int) -> Column:
        value = value.cast("bigint")
        clamped = F.greatest(
            F.least(value * intensity, F.lit(_MILLION)), F.lit(lower_bound)
        )
        return F.when(intensity.isNull(), value * _THOUSAND).otherwise(clamped)

    is_negated = is_negator(prev_token) | (
        intensity.isNotNull() & is_negator(prev2_token)
    )
    polarity = apply_intensity(opinion["polarity"], -_MILLION) * F.when(
        is_negated, -1
    ).otherwise(2)
    return polarity, apply_intensity(opinion["subjectivity"], 0) * 2


def _mean_scores(polarity: Column, subjectivity: Column, n_hits: Column) -> Column:
    def mean(total: Column) -> Column:
        return F.coalesce(F.try_divide(total, n_hits * float(_SCORE_SCALE)), F.lit(0.0))

    return F.struct(
        mean(polarity).alias("polarity"), mean(subjectivity).alias("subjectivity")
    )


def _inline_scores(entries: list) -> Column:
    opinions = {
        word: {"polarity": p, "subjectivity": s}
        for word, p, s, _ in entries
        if None not in (word, p, s)
    }
    intensities = {
        word: intensity
        for word, _, _, intensity in entries
        if None not in (word, intensity)
    }
    lookup_opinion = dictionary(opinions, "struct<polarity: int, subjectivity: int>")
    lookup_intensity = dictionary(intensities, "int")

    def accumulate_hit(acc: Column, hit: Column) -> Column:
        polarity, subjectivity = _score_hit(*(hit[name] for name in _HIT_FIELDS))
        return F.array(acc[0] + polarity, acc[1] + subjectivity, acc[2] + 1)

    def score_tokens(token_array: Column) -> Column:
        def build_hit(token: Column, index: Column) -> Column:
            opinion = lookup_opinion(token)
            prev_token = F.get(token_array, index - 1)
            fields = zip(
                (
                    opinion,
                    lookup_intensity(prev_token),
                    prev_token,
                    F.get(token_array, index - 2),
                ),
                _HIT_FIELDS,
            )
            return F.when(
                opinion.isNotNull(),
                F.struct(*(field.alias(name) for field, name in fields)),
            )

        hits = F.array_compact(F.transform(token_array, build_hit))
        return F.aggregate(
            hits,
            F.expr("array(0L, 0L, 0L)"),
            accumulate_hit,
            lambda acc: _mean_scores(acc[0], acc[1], acc[2]),
        )

    return let(tokens(F.col("text")), score_tokens)


def _score_by_join(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    # The row IDs are nondeterministic and used twice, so checkpoint them to keep them stable across task retries.
    posts_with_id = checkpoint_df(
        posts.withColumn("row_id", F.monotonically_increasing_id())
    )
    tokens_with_context = (
        with_columns_once(posts_with_id, sequence=tokens(F.col("text")))
        .select("row_id", "sequence", F.posexplode("sequence").alias("index", "word"))
        .select(
            "row_id",
            "word",
            F.get("sequence", F.col("index") - 1).alias("before"),
            F.get("sequence", F.col("index") - 2).alias("two_before"),
        )
    )
    opinions = lexicon.dropna(subset=["polarity", "subjectivity"])
    opinions = opinions.select(
        "word", F.struct("polarity", "subjectivity").alias("opinion")
    )
    intensities = lexicon.dropna(subset="intensity").select(
        F.col("word").alias("before"), "intensity"
    )
    polarity, subjectivity = _score_hit(*map(F.col, _HIT_FIELDS))
    scores = (
        tokens_with_context.join(opinions, "word")
        .join(intensities, "before", "left")
        .groupBy("row_id")
        .agg(
            _mean_scores(F.sum(polarity), F.sum(subjectivity), F.count("*")).alias(
                "scores"
            )
        )
    )
    default_scores = _mean_scores(F.lit(0), F.lit(0), F.lit(0))
    return (
        posts_with_id.join(scores, "row_id", "left")
        .withColumn("scores", F.coalesce("scores", default_scores))
        .drop("row_id")
    )
