"""Scorer evaluation against human ratings, and sample-based sentiment estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.ranking import top_per_group
from moodstream.functions.sentiment import polarity_label, post_count
from moodstream.functions.sizing import MAX_BROADCAST_BYTES, broadcast_if, total_bytes
from moodstream.functions.times import utc_date
from moodstream.operators.scoring import Scorer
from moodstream.schemas import LABELS, NEGATIVE, NEUTRAL, POLARITY_LABELS
from moodstream.sources.scratch import checkpoint_with_metrics


def confusion_matrices(ratings: DataFrame, scorer: Scorer) -> DataFrame:
    """Build a confusion matrix for each aspect. On the diagonal, the two shares are recall and precision."""

    def label_pair(aspect: str) -> Column:
        rated_label = F.col(f"rated_{aspect}")
        valid_label = F.when(rated_label.isin(*LABELS[aspect]), rated_label).alias(
            "rated_label"
        )
        return F.struct(
            F.lit(aspect).alias("aspect"),
            valid_label,
            F.col(aspect).alias("scored_label"),
        )

    def share_of(label_column: str) -> Column:
        return F.col("ratings") / F.sum("ratings").over(
            Window.partitionBy("aspect", label_column)
        )

    return (
        _score_ratings(ratings, scorer)
        .select(F.inline(F.array(*map(label_pair, LABELS))))
        .filter(F.col("rated_label").isNotNull())
        .groupBy("aspect", "rated_label", "scored_label")
        .agg(F.count("*").alias("ratings"))
        .withColumns(
            {
                "share_of_rated": share_of("rated_label"),
                "share_of_scored": share_of("scored_label"),
            }
        )
    )


def evaluate_neutral_bands(
    ratings: DataFrame, scorer: Scorer, max_band: int = 8, step: float = 1 / 16
) -> DataFrame:
    """Measure agreement with human ratings per band, labelling scores within `band * step` of zero as neutral."""

    def evaluate_band(band: int) -> Column:
        label = polarity_label(F.col("polarity_v"), band * step)
        return F.struct(
            F.lit(band).alias("band"),
            F.count("*").alias("ratings"),
            F.count_if(label == NEUTRAL).alias("called_neutral"),
            F.count_if(label == F.col("rated_polarity")).alias("correct"),
        )

    scored = _score_ratings(
        ratings.filter(F.col("polarity").isin(*POLARITY_LABELS)), scorer
    )
    trials = scored.agg(
        F.array(*map(evaluate_band, range(max_band + 1))).alias("trials")
    )
    best_band = F.array_position("trials.correct", F.array_max("trials.correct")) - 1
    band_metrics = trials.select(F.inline("trials"), best_band.alias("best"))
    return band_metrics.withColumn("is_best", F.col("band") == F.col("best")).drop(
        "best"
    )


def sampled_daily_sentiment(
    points: DataFrame,
    scorer: Scorer,
    sample_size: int = 1_000,
    seed: int = 0,
    oversampling: float = 2.0,
) -> DataFrame:
    """Estimate sentiment per load date by scoring a uniform sample of its points.

    The sample takes the points with the lowest ID hashes, so it does not depend on row order.
    Only points below a hash threshold are shuffled; if any date has too few, retry with a higher threshold.
    """
    dated_points = points.select(
        utc_date("loaded_at").alias("load_date"), "point_id", "text"
    )
    daily_counts, count_metrics = checkpoint_with_metrics(
        dated_points.groupBy("load_date").agg(post_count()),
        size=total_bytes(),
        wanted=F.sum(F.least("posts", F.lit(sample_size))),
    )
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "point_id"), 11) / 2**53
    can_broadcast = count_metrics["size"] <= MAX_BROADCAST_BYTES
    keyed_points = dated_points.withColumn("draw", sample_key).join(
        broadcast_if(can_broadcast, daily_counts), "load_date"
    )
    while True:
        candidates = keyed_points.filter(
            F.col("draw") * F.col("posts") < oversampling * sample_size
        )
        sample = scorer(
            top_per_group(candidates, ["load_date"], ["draw", "point_id"], sample_size)
        )
        estimates = sample.groupBy("load_date", "posts").agg(
            F.count("*").alias("sampled"),
            F.avg("polarity_v").alias("avg_polarity"),
            F.avg((F.col("polarity") == NEGATIVE).cast("int")).alias("negative_share"),
        )
        estimates, sample_metrics = checkpoint_with_metrics(
            estimates, sampled=F.sum("sampled")
        )
        if sample_metrics["sampled"] == count_metrics["wanted"]:
            return estimates
        oversampling *= 4


def _score_ratings(ratings: DataFrame, scorer: Scorer) -> DataFrame:
    rated_columns = (F.col(aspect).alias(f"rated_{aspect}") for aspect in LABELS)
    return scorer(
        ratings.filter(F.col("text").isNotNull()).select("text", *rated_columns)
    )
