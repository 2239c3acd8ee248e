"""Sentiment time series. Points are aggregated to one row per window before any sorting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.sentiment import (
    avg_polarity,
    label_counts,
    mean_from_totals,
    post_count,
    score_totals,
)
from moodstream.functions.times import (
    Duration,
    to_interval_string,
    seconds,
    slot,
    slot_start,
    trailing_period,
)
from moodstream.operators.dashboard import sentiment_totals, filter_time_range
from moodstream.operators.ordered import OrderedBlocks, with_trailing_sums
from moodstream.schemas import NEGATIVE, POLARITY_LABELS, POSITIVE, SUBJECTIVE

MOVING_WINDOWS = 15
SPIKE_PRIOR_WINDOWS = 30
HOURS_BACK = 24

_POLARITY_TOTALS = ("posts", "polarity_n", "polarity_sum")


def sentiment_over_time(
    points: DataFrame,
    every: Duration = "1 minute",
    group_cols: Sequence[str] = (),
    slide: Duration | None = None,
) -> DataFrame:
    """Return the post count and mean scores per window and `group_cols`, omitting empty windows.

    Uses tumbling windows by default, or sliding windows if `slide` is set. Also supports streaming DataFrames.
    """
    window = F.window(
        "point_time", to_interval_string(every), to_interval_string(slide or every)
    )
    return sentiment_totals(points, [window, *group_cols]).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *group_cols,
        "posts",
        "avg_polarity",
        "avg_subjectivity",
    )


def filled_series(
    points: DataFrame,
    now: datetime,
    period: Duration = "24 hours",
    every: Duration = "1 minute",
) -> DataFrame:
    """Return a gap-filled series for the period before `now`. `carried_polarity` forward-fills missing scores."""
    start, end = (
        bound.timestamp() / seconds(every) for bound in trailing_period(now, period)
    )
    time_spine = points.sparkSession.range(math.floor(start), math.ceil(end)).toDF(
        "slot"
    )
    series = time_spine.join(
        _aggregate_by_slot(
            filter_time_range(points, now, period), every, avg_polarity()
        ),
        "slot",
        "left",
    )
    observation = F.when(
        F.col("avg_polarity").isNotNull(), F.struct("slot", "avg_polarity")
    )
    filled = OrderedBlocks.of_series(series).with_max_before(last_reading=observation)
    return filled.select(
        _slot_start_column(every, "window_start"),
        F.zeroifnull("posts").alias("posts"),
        "avg_polarity",
        F.coalesce("avg_polarity", "last_reading.avg_polarity").alias(
            "carried_polarity"
        ),
    )


def moving_average(
    points: DataFrame, num_windows: int = MOVING_WINDOWS, every: Duration = "1 minute"
) -> DataFrame:
    """For each non-empty window, average the scores of all posts in the trailing `num_windows` time windows."""
    series = _aggregate_by_slot(
        points, every, *score_totals("polarity"), *score_totals("subjectivity")
    )
    sum_cols = [*_POLARITY_TOTALS, "subjectivity_n", "subjectivity_sum"]
    return with_trailing_sums(series, num_windows - 1, 0, "span", sum_cols).select(
        _slot_start_column(every, "window_start"),
        "posts",
        "span_posts",
        mean_from_totals("span_polarity").alias("moving_polarity"),
        mean_from_totals("span_subjectivity").alias("moving_subjectivity"),
    )


def detect_volume_spikes(
    points: DataFrame,
    prior_windows: int = SPIKE_PRIOR_WINDOWS,
    factor: int = 3,
    min_posts: int = 5,
    every: Duration = "1 minute",
) -> DataFrame:
    """Return windows whose post count exceeds `factor` times the trailing average, with current and prior polarity."""
    series = _aggregate_by_slot(points, every, *score_totals("polarity"))
    posts = F.col("posts")
    return (
        with_trailing_sums(series, prior_windows, 1, "prior", _POLARITY_TOTALS)
        .filter(
            (posts >= min_posts)
            & (posts * prior_windows > F.col("prior_posts") * factor)
        )
        .select(
            _slot_start_column(every, "window_start"),
            "posts",
            "prior_posts",
            mean_from_totals("polarity").alias("avg_polarity"),
            mean_from_totals("prior_polarity").alias("prior_polarity"),
        )
    )


def compare_with_earlier_hours(
    points: DataFrame, hours_back: int = HOURS_BACK
) -> DataFrame:
    """Compare each hour's post count and mean polarity with those from `hours_back` hours earlier."""
    series = _aggregate_by_slot(points, "1 hour", *score_totals("polarity"))
    return with_trailing_sums(
        series, hours_back, hours_back, "prior", _POLARITY_TOTALS
    ).select(
        _slot_start_column("1 hour", "hour_start"),
        "posts",
        mean_from_totals("polarity").alias("avg_polarity"),
        "prior_posts",
        mean_from_totals("prior_polarity").alias("prior_polarity"),
        F.try_divide("posts", "prior_posts").alias("volume_ratio"),
    )


def hourly_label_shares(points: DataFrame) -> DataFrame:
    """Return the hourly label distribution, net sentiment and running total of positive minus negative posts."""
    counts = [
        *label_counts("polarity_cat", *POLARITY_LABELS),
        *label_counts("subjectivity_cat", SUBJECTIVE),
    ]
    posts, positive, neutral, negative = map(
        F.col, ("posts", "positive", "neutral", "negative")
    )
    hourly = OrderedBlocks.of_series(
        _aggregate_by_slot(points, "1 hour", *counts)
    ).with_sum_before(earlier_net=positive - negative)
    return hourly.select(
        _slot_start_column("1 hour", "hour_start"),
        posts,
        positive,
        neutral,
        negative,
        (posts - positive - neutral - negative).alias("unlabelled"),
        ((positive - negative) / posts).alias("net_sentiment"),
        (F.col("subjective") / posts).alias("subjective_share"),
        (F.col("earlier_net") + positive - negative).alias("running_net"),
    )


def negative_episodes(
    points: DataFrame, every: Duration = "5 minutes", min_windows: int = 2
) -> DataFrame:
    """Find runs of consecutive windows in which negative posts outnumber positive ones."""
    series = _aggregate_by_slot(
        points, every, *label_counts("polarity_cat", NEGATIVE, POSITIVE)
    )
    negative_windows = OrderedBlocks.of_series(
        series.filter(F.col("negative") > F.col("positive"))
    ).with_sum_before(earlier=F.lit(1))
    # Gaps and islands: slot minus the count of earlier negative windows is constant in a run and changes at each gap.
    runs = negative_windows.groupBy(F.col("slot") - F.col("earlier")).agg(
        F.count("*").alias("windows"),
        slot_start(F.min("slot"), every).alias("episode_start"),
        slot_start(F.max("slot") + 1, every).alias("episode_end"),
        *(F.sum(name).alias(name) for name in ("posts", "negative", "positive")),
    )
    episodes = runs.filter(F.col("windows") >= min_windows)
    return episodes.select(
        "episode_start", "episode_end", "posts", "negative", "positive"
    )


def _aggregate_by_slot(
    points: DataFrame, every: Duration, *aggregates: Column
) -> DataFrame:
    return points.groupBy(slot("point_time", every).alias("slot")).agg(
        post_count(), *aggregates
    )


def _slot_start_column(every: Duration, name: str) -> Column:
    return slot_start(F.col("slot"), every).alias(name)
