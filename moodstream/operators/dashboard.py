"""Dashboard filters and aggregations over stored points."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.ranking import top_per_group
from moodstream.functions.sentiment import (
    avg_polarity,
    avg_subjectivity,
    finite,
    post_count,
)
from moodstream.functions.text import preview
from moodstream.functions.times import (
    Duration,
    as_utc,
    hour_start,
    trailing_period,
    utc_date,
    in_trailing_period,
)
from moodstream.schemas import MEASUREMENT, TAGS
from moodstream.sources.points import read_points
from moodstream.sources.store import Store


def filter_time_range(
    points: DataFrame, now: datetime, period: Duration = "1 hour"
) -> DataFrame:
    """Filter points to the period ending at `now` (exclusive), pruning other date partitions."""
    if "point_date" in points.columns:
        start, end = trailing_period(now, period)
        points = points.filter(F.col("point_date").between(start.date(), end.date()))
    return points.filter(in_trailing_period(F.col("point_time"), now, period))


def read_recent_points(
    store: Store,
    now: datetime,
    period: Duration = "1 hour",
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Read a measurement's points for the period before `now`, scanning only the matching date partitions."""
    start, end = trailing_period(now, period)
    return filter_time_range(
        read_points(store, measurement, start.date(), end.date()), now, period
    )


def filter_measurement(points: DataFrame, name: str = MEASUREMENT) -> DataFrame:
    """Filter points to a single measurement."""
    return points.filter(F.col("measurement") == name)


def filter_tags(points: DataFrame, **tags: str | None) -> DataFrame:
    """Filter points by exact tag values. None matches any value."""
    for name, value in tags.items():
        if value is not None:
            points = points.filter(F.col(name) == value)
    return points


def count_by_sentiment(
    points: DataFrame,
    by: Sequence[str] = ("polarity_cat",),
    now: datetime | None = None,
    period: Duration = "1 hour",
) -> DataFrame:
    """Count `posts` per stored tag value. If `now` is given, also count `recent_posts` in the period before it."""
    recent_aggs = (
        [
            F.count_if(in_trailing_period(F.col("point_time"), now, period)).alias(
                "recent_posts"
            )
        ]
        if now
        else []
    )
    return points.groupBy(*by).agg(post_count(), *recent_aggs)


def sentiment_totals(
    points: DataFrame, by: Sequence[Column | str] = ("polarity_cat",)
) -> DataFrame:
    """Return the post count and mean scores per group."""
    return points.groupBy(*by).agg(post_count(), avg_polarity(), avg_subjectivity())


def summary_cube(points: DataFrame) -> DataFrame:
    """Build a cube of counts and means over date and tags. `rolled_up` is a bitmask of the rolled-up columns."""
    return (
        points.withColumn("point_date", utc_date("point_time"))
        .cube("point_date", *TAGS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            post_count(),
            avg_polarity(),
            avg_subjectivity(),
        )
        .select(
            "rolled_up",
            "point_date",
            *TAGS,
            "posts",
            "avg_polarity",
            "avg_subjectivity",
        )
    )


def score_heatmap(points: DataFrame, bins_per_unit: int = 8) -> DataFrame:
    """Return the count and share of points per polarity and subjectivity bin, excluding out-of-range scores."""
    polarity = F.col("polarity_val")
    subjectivity = F.col("subjectivity_val")

    def bin_index(score: Column) -> Column:
        return F.least(F.floor(score * bins_per_unit), F.lit(bins_per_unit - 1)).cast(
            "int"
        )

    cells = (
        points.filter(polarity.between(-1, 1) & subjectivity.between(0, 1))
        .groupBy(
            bin_index(polarity).alias("polarity_bin"),
            bin_index(subjectivity).alias("subjectivity_bin"),
        )
        .agg(post_count())
    )
    return cells.withColumn(
        "post_share", F.col("posts") / cells.agg(F.sum("posts")).scalar()
    )


def hourly_extremes(points: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most positive and most negative posts per hour, excluding out-of-range scores."""
    score = F.col("polarity_val")
    sign_label = F.when(score > 0, "positive").otherwise("negative").alias("side")
    labelled = points.filter(score.between(-1, 1) & (score != 0)).select(
        hour_start("point_time"), sign_label, "point_id", "polarity_val", "text"
    )
    ranked = top_per_group(
        labelled, ["hour_start", "side"], [F.abs(score).desc(), "point_id"], limit
    )
    return ranked.select(
        "hour_start", "side", "place", "point_id", "polarity_val", "text"
    )


def latest_per_series(points: DataFrame, now: datetime, limit: int = 10) -> DataFrame:
    """Return the latest points before `now` per series (measurement and tags), with a text preview."""
    series_keys = ["measurement", *TAGS]
    past_points = points.filter(F.col("point_time") < F.lit(as_utc(now))).select(
        "point_id",
        *series_keys,
        "point_time",
        preview(F.col("text"), 30).alias("preview"),
    )
    ranked = top_per_group(
        past_points, series_keys, [F.desc("point_time"), F.desc("point_id")], limit
    )
    return ranked.select("point_id", *series_keys, "place", "point_time", "preview")


def polarity_band(points: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return the hourly 10th, 50th and 90th polarity percentiles, with rank error of at most `1 / accuracy`."""
    quantiles = F.percentile_approx("polarity_val", [0.1, 0.5, 0.9], accuracy)
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(("p10", "p50", "p90"))
    )
    scored = points.filter(finite(F.col("polarity_val")).isNotNull())
    return scored.groupBy(hour_start("point_time")).agg(post_count(), *quantile_columns)
