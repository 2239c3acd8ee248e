"""Post volume and sentiment by hashtag. A post is counted once for each of its hashtags."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.ranking import top_per_group
from moodstream.functions.sentiment import (
    avg_polarity,
    finite,
    label_counts,
    mean_from_totals,
    post_count,
    score_totals,
)
from moodstream.functions.text import hashtags
from moodstream.functions.times import slot, slot_start
from moodstream.operators.cooccurrence import build_cooccurrence_edges
from moodstream.operators.graphs import connected_components
from moodstream.operators.ordered import with_trailing_sums
from moodstream.schemas import NEGATIVE, POSITIVE
from moodstream.sources.scratch import checkpoint_df, written


def explode_hashtags(points: DataFrame) -> DataFrame:
    """Explode each point into one row per `hashtag` in its text."""
    return _filter_hashtag_candidates(points).withColumn(
        "hashtag", F.explode(hashtags(F.col("text")))
    )


def hashtag_sentiment(points: DataFrame) -> DataFrame:
    """Aggregate volume and sentiment per hashtag, with the standard deviation of polarity to measure disagreement."""
    polarity_stddev = F.stddev_pop(finite(F.col("polarity_val"))).alias(
        "polarity_spread"
    )
    counts = label_counts("polarity_cat", POSITIVE, NEGATIVE)
    return (
        explode_hashtags(points)
        .groupBy("hashtag")
        .agg(post_count(), *counts, avg_polarity(), polarity_stddev)
    )


def trending_hashtags(points: DataFrame, limit: int = 5) -> DataFrame:
    """Return each hour's top hashtags by increase in post count over the previous hour."""
    hourly = explode_hashtags(points).groupBy(
        "hashtag", slot("point_time", "1 hour").alias("slot")
    )
    with_prior = with_trailing_sums(
        hourly.agg(post_count(), avg_polarity()),
        1,
        1,
        "prior",
        ["posts"],
        by=["hashtag"],
    )
    increase = F.col("posts") - F.col("prior_posts")
    trending = top_per_group(
        with_prior.filter(increase > 0), ["slot"], [increase.desc(), "hashtag"], limit
    )
    hour_start = slot_start(F.col("slot"), "1 hour").alias("hour_start")
    return trending.select(
        hour_start, "place", "hashtag", "posts", "prior_posts", "avg_polarity"
    )


def cluster_hashtags(
    points: DataFrame, min_shared: int = 2, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Cluster co-occurring hashtags into topics, and return each hashtag with its topic's volume and sentiment.

    Two hashtags are linked if they share at least `min_shared` posts and their Jaccard similarity is at least
    `min_jaccard`. A topic is a connected component, named after its first hashtag in sort order.
    """
    baskets = written(
        _filter_hashtag_candidates(points)
        .groupBy(F.sort_array(hashtags(F.col("text"))).alias("items"))
        .agg(F.count("*").alias("weight"), *score_totals("polarity"))
        .withColumn("basket", F.monotonically_increasing_id())
    )
    basket_items = (
        baskets.withColumn("width", F.size("items"))
        .withColumn("item", F.explode("items"))
        .drop("items")
    )
    edges = build_cooccurrence_edges(
        basket_items.select("basket", "item", "width", "weight"),
        min_shared,
        min_jaccard,
    )
    topics = checkpoint_df(
        basket_items.select("item")
        .distinct()
        .join(connected_components(edges).toDF("item", "root"), "item", "left")
        .select("item", F.coalesce("root", "item").alias("topic"))
    )

    sum_cols = ("weight", "polarity_n", "polarity_sum")
    topic_totals = (
        basket_items.join(topics, "item")
        .select("topic", "basket", *sum_cols)
        .distinct()
        .groupBy("topic")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    topic_stats = checkpoint_df(
        topic_totals.join(
            topics.groupBy("topic").agg(F.count("*").alias("topic_size")), "topic"
        )
    )
    return topics.join(topic_stats, "topic").select(
        F.col("item").alias("hashtag"),
        "topic",
        "topic_size",
        F.col("weight").alias("topic_posts"),
        mean_from_totals("polarity").alias("topic_polarity"),
    )


def _filter_hashtag_candidates(points: DataFrame) -> DataFrame:
    return points.filter(F.col("text").contains("#"))
