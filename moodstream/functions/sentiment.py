"""Sentiment labels, plus score and label aggregates that tolerate invalid values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodstream.schemas import NEGATIVE, NEUTRAL, OBJECTIVE, POSITIVE, SUBJECTIVE


def polarity_label(score: Column, neutral_band: Column | float = 0.0) -> Column:
    """Label a score `Positive` above the neutral band around zero, `Neutral` within it, otherwise `Negative`."""
    return (
        F.when(score > neutral_band, POSITIVE)
        .when(score >= -neutral_band, NEUTRAL)
        .otherwise(NEGATIVE)
    )


def subjectivity_label(score: Column, threshold: float = 0.5) -> Column:
    """Label a score `Subjective` at or above the threshold, otherwise `Objective`."""
    return F.when(score >= threshold, SUBJECTIVE).otherwise(OBJECTIVE)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def finite_mean(column_name: str) -> Column:
    """Return the mean of a column's finite values, or null if there are none."""
    return F.avg(finite(F.col(column_name)))


def post_count() -> Column:
    """Return the row count, aliased as `posts`."""
    return F.count("*").alias("posts")


def avg_polarity() -> Column:
    """Return the mean of the finite polarity scores, aliased as `avg_polarity`."""
    return finite_mean("polarity_val").alias("avg_polarity")


def avg_subjectivity() -> Column:
    """Return the mean of the finite subjectivity scores, aliased as `avg_subjectivity`."""
    return finite_mean("subjectivity_val").alias("avg_subjectivity")


def score_totals(metric: str) -> list[Column]:
    """Aggregate finite scores into `<metric>_n` and `<metric>_sum`. Unlike means, these are additive."""
    score = finite(F.col(f"{metric}_val"))
    return [
        F.count(score).alias(f"{metric}_n"),
        F.coalesce(F.sum(score), F.lit(0.0)).alias(f"{metric}_sum"),
    ]


def mean_from_totals(prefix: str) -> Column:
    """Compute the mean from `<prefix>_sum` and `<prefix>_n`, or null if the count is zero."""
    return F.try_divide(f"{prefix}_sum", f"{prefix}_n")


def label_counts(column_name: str, *labels: str) -> list[Column]:
    """Count the rows where the column equals each label, aliasing each count as the lowercase label."""
    return [
        F.count_if(F.col(column_name) == label).alias(label.lower()) for label in labels
    ]
