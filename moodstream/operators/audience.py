"""Audience analytics: sentiment and activity metrics for accounts, likes and reply threads.

A single bot or viral post can heavily skew the feed. Groups are therefore partially aggregated before
the shuffle, and no step moves all rows for an account or post into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.ranking import top_per_group
from moodstream.functions.sentiment import polarity_label, post_count
from moodstream.functions.times import floor_time, hour_start
from moodstream.operators import feed
from moodstream.operators.graphs import find_roots, page_rank
from moodstream.operators.posts import with_clean_text
from moodstream.operators.scoring import Scorer
from moodstream.schemas import KEYWORD, LANGUAGE
from moodstream.sources.scratch import checkpoint_df, checkpoint_with_metrics, written
from moodstream.sources.store import Table

# Hourly HyperLogLog sketches of active accounts. Any set of sketches can be merged, even if hours repeat.
ACCOUNT_SKETCHES = Table(
    "account_sketches",
    "hour_start TIMESTAMP, deliveries BIGINT, sketch BINARY",
    sort_by=("hour_start",),
)


def account_profiles(posts: DataFrame) -> DataFrame:
    """Aggregate scored feed posts by account into post volume, active hours, distinct texts and polarity."""
    # Hash the text to avoid shuffling long strings just for a distinct count.
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    deduplicated = feed.deduplicate_events(
        _filter_has_account(posts), "did", hour_start("feed_time"), digest, "polarity_v"
    )
    profiles = deduplicated.groupBy("did").agg(
        post_count(),
        F.count_distinct("hour_start").alias("active_hours"),
        F.count_distinct("digest").alias("distinct_texts"),
        F.avg("polarity_v").alias("avg_polarity"),
        polarity_label(F.max_by("polarity_v", "seq")).alias("last_polarity"),
    )
    profiles, totals = checkpoint_with_metrics(
        profiles, posts=F.zeroifnull(F.sum("posts"))
    )
    share = (F.col("posts") / totals["posts"]).alias("post_share")
    return profiles.select(
        "did",
        "posts",
        share,
        "active_hours",
        "distinct_texts",
        "avg_polarity",
        "last_polarity",
    )


def account_weighted_mood(posts: DataFrame) -> DataFrame:
    """Compute hourly mean polarity by post and with accounts weighted equally, plus the top account's post share."""
    deduplicated = feed.deduplicate_events(
        _filter_has_account(posts), "did", hour_start("ts"), "polarity_v"
    )
    per_account = deduplicated.groupBy("hour_start", "did").agg(
        F.count("*").alias("own"), F.sum("polarity_v").alias("polarity")
    )
    return per_account.groupBy("hour_start").agg(
        F.sum("own").alias("posts"),
        F.count("*").alias("accounts"),
        (F.sum("polarity") / F.sum("own")).alias("avg_by_post"),
        F.avg(F.col("polarity") / F.col("own")).alias("avg_by_account"),
        (F.max("own") / F.sum("own")).alias("top_share"),
    )


def like_weighted_mood(posts_and_likes: DataFrame) -> DataFrame:
    """Compute hourly mean polarity, weighting each post by one plus the number of distinct accounts that liked it."""
    events = checkpoint_df(
        posts_and_likes.select("seq", "did", "address", "ts", "polarity", "polarity_v")
    )
    posts = events.filter(F.col("polarity").isNotNull())
    likes = events.filter(F.col("polarity").isNull())
    like_counts = (
        _filter_has_account(likes)
        .groupBy("address")
        .agg(F.count_distinct("did").alias("likers"))
    )
    post_totals = (
        feed.deduplicate_events(posts, "address", hour_start("ts"), "polarity_v")
        .groupBy("address", "hour_start")
        .agg(F.count("*").alias("created"), F.sum("polarity_v").alias("polarity"))
    )
    n_posts = F.col("created")
    n_likes = F.zeroifnull("likers")
    weighted_avg = F.sum(F.col("polarity") * (n_likes + 1)) / F.sum(
        n_posts * (n_likes + 1)
    )
    return (
        post_totals.join(like_counts, "address", "left")
        .groupBy("hour_start")
        .agg(
            F.sum(n_posts).alias("posts"),
            F.sum(n_posts * n_likes).alias("likes"),
            weighted_avg.alias("weighted_polarity"),
        )
    )


def reply_mood_shift(
    events: DataFrame, scorer: Scorer, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Compute the count and share of each reply polarity per parent polarity, for replies to keyword posts."""
    posts = feed.extract_new_posts(events).withColumn(
        "on_topic", feed.is_keyword_post(keyword, lang)
    )
    scored = scorer(
        with_clean_text(
            posts.filter(F.col("on_topic") | F.col("parent_uri").isNotNull())
        )
    )
    post_uri = F.when(F.col("on_topic") & (F.col("text") != ""), feed.post_uri()).alias(
        "address"
    )
    labelled = written(scored.select("seq", post_uri, "parent_uri", "polarity"))

    parents = top_per_group(
        labelled.filter(F.col("address").isNotNull()), ["address"], ["seq"], 1
    )
    reply_counts = (
        labelled.filter(F.col("parent_uri").isNotNull())
        .groupBy(
            F.col("parent_uri").alias("address"),
            F.col("polarity").alias("reply_polarity"),
        )
        .agg(F.count_distinct("seq").alias("replies"))
    )
    return (
        reply_counts.join(
            parents.select("address", F.col("polarity").alias("parent_polarity")),
            "address",
        )
        .groupBy("parent_polarity", "reply_polarity")
        .agg(F.sum("replies").alias("replies"))
        .withColumn(
            "reply_share",
            F.col("replies")
            / F.sum("replies").over(Window.partitionBy("parent_polarity")),
        )
    )


def reply_threads(events: DataFrame, scorer: Scorer) -> DataFrame:
    """Reconstruct reply threads from parent links and compute the size, depth and mean polarity of each.

    A post whose parent is missing from the input becomes a thread root. Posts are deduplicated by URI.
    """
    posts_with_uri = (
        feed.extract_new_posts(events)
        .select("*", feed.post_uri())
        .filter(F.col("address").isNotNull())
    )
    scored = scorer(with_clean_text(posts_with_uri)).select(
        "address", "seq", "did", "parent_uri", "polarity_v"
    )
    posts = written(top_per_group(scored, ["address"], ["seq"], 1).drop("place"))

    parents = posts.select(
        F.col("address").alias("parent_uri"), F.col("seq").alias("parent")
    )
    replies = find_roots(
        posts.select(F.col("seq").alias("node"), "parent_uri").join(
            parents, "parent_uri"
        )
    )
    threads = (
        posts.join(replies.withColumnRenamed("node", "seq"), "seq", "left")
        .groupBy(F.coalesce("root", "seq").alias("root_seq"))
        .agg(
            post_count(),
            F.count_distinct("did").alias("accounts"),
            F.max("depth").cast("int").alias("depth"),
            F.avg("polarity_v").alias("avg_polarity"),
        )
    )
    return threads.filter(F.col("posts") > 1)


def account_influence(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank accounts by PageRank over the reply graph, excluding self-replies."""
    edges = posts.select("seq", "did", feed.account_from_uri(F.col("parent_uri"))).toDF(
        "seq", "source", "target"
    )
    cross_account_edges = feed.deduplicate_events(
        edges.filter(F.col("source") != F.col("target")), "source", "target"
    )
    return page_rank(cross_account_edges, iterations).toDF(
        "did", "replies_sent", "replies_received", "influence"
    )


def hourly_account_sketches(posts: DataFrame, precision: int = 14) -> DataFrame:
    """Build rows for `ACCOUNT_SKETCHES`. At the default precision a sketch is 16 kB with a standard error under 1%."""
    sketch = F.hll_sketch_agg(F.xxhash64("did"), precision).alias("sketch")
    return (
        _filter_has_account(posts)
        .groupBy(hour_start("feed_time"))
        .agg(F.count("*").alias("deliveries"), sketch)
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct accounts per hour, per day and across all the given sketches."""
    periods = F.create_map(
        F.lit("hour"),
        F.col("hour_start"),
        F.lit("day"),
        floor_time("hour_start", "1 day"),
        F.lit("all"),
        F.lit(None),
    )
    accounts = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts")
    return (
        sketches.select(
            "deliveries", "sketch", F.explode(periods).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(F.sum("deliveries").alias("deliveries"), accounts)
    )


def _filter_has_account(df: DataFrame) -> DataFrame:
    return df.filter(F.col("did").isNotNull())
