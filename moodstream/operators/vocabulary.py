"""Word-level sentiment analysis and lexicon maintenance. Word counts are aggregated map-side before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.ranking import top_per_group
from moodstream.functions.sentiment import post_count
from moodstream.functions.sizing import MAX_BROADCAST_BYTES, broadcast_if, total_bytes
from moodstream.functions.text import is_negator, tokens, words
from moodstream.schemas import NEGATIVE, POLARITY_LABELS
from moodstream.sources.scratch import checkpoint_df, checkpoint_with_metrics


def top_words(points: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top words by post count for each polarity tag, with their total occurrences as `uses`."""
    labelled = points.filter(F.col("polarity_cat").isin(*POLARITY_LABELS))
    tokenised = labelled.select("polarity_cat", words(F.col("text")).alias("words"))
    counts = _count_words(
        tokenised,
        ["polarity_cat"],
        posts=F.array_distinct("words"),
        uses=F.col("words"),
    )
    ranked = top_per_group(counts, ["polarity_cat"], [F.desc("posts"), "word"], limit)
    return ranked.select("polarity_cat", "place", "word", "posts", "uses")


def find_negative_associated_words(points: DataFrame, min_posts: int = 5) -> DataFrame:
    """Find words that occur in a larger share of negative posts than of other posts, after add-one smoothing."""
    is_negative = F.col("polarity_cat").eqNullSafe(NEGATIVE)
    class_counts = (
        F.count_if(is_negative).alias("negative_posts"),
        F.count_if(~is_negative).alias("other_posts"),
    )
    total_negative, total_other = points.agg(*class_counts).first()
    post_words = points.select(
        "polarity_cat", F.explode(F.array_distinct(words(F.col("text")))).alias("word")
    )
    smoothed_negative = F.col("negative_posts") + 1
    smoothed_other = F.col("other_posts") + 1
    # Cross-multiply as decimals, because floating-point error can push a lift of exactly 1 above 1.
    has_lift = smoothed_negative.cast("decimal(18)") * (
        total_other + 2
    ) > smoothed_other.cast("decimal(18)") * (total_negative + 2)
    return (
        post_words.groupBy("word")
        .agg(*class_counts)
        .filter((F.col("negative_posts") >= min_posts) & has_lift)
        .withColumn(
            "lift",
            (smoothed_negative / (total_negative + 2))
            / (smoothed_other / (total_other + 2)),
        )
    )


def lexicon_usage(points: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count each lexicon entry's `uses`, the `posts` containing it and its uses immediately after a negator."""
    text_tokens = F.col("sequence")
    counts = _count_words(
        points.select(tokens(F.col("text")).alias("sequence")),
        [],
        uses=text_tokens,
        posts=F.array_distinct(text_tokens),
        after_negator=F.filter(
            text_tokens, lambda _, index: is_negator(F.get(text_tokens, index - 1))
        ),
    )
    return lexicon.select("word").join(counts, "word", "left").fillna(0)


def propagate_polarity(
    points: DataFrame,
    lexicon: DataFrame,
    iterations: int = 5,
    min_posts: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Estimate a polarity (`leaning`) for tokens missing from the lexicon, based on token co-occurrence.

    Each iteration assigns every post the mean value of its distinct tokens, then assigns every unknown
    token the mean value of its posts. The polarity of known tokens stays fixed.
    """
    # Cache partitioned by post: if the vocabulary can be broadcast, each iteration shuffles only per-word totals.
    post_tokens = (
        points.select("point_id", "text")
        .repartition("point_id")
        .select(
            "point_id", F.explode(F.array_distinct(tokens(F.col("text")))).alias("word")
        )
        .sortWithinPartitions("point_id")
        .persist()
    )
    try:
        seeds = lexicon.select("word", (F.col("polarity") / 1_000).alias("known"))
        initial = (
            post_tokens.groupBy("word")
            .agg(post_count(), F.lit(0.0).alias("leaning"))
            .join(seeds, "word", "left")
        )
        vocabulary, metrics = checkpoint_with_metrics(initial, size=total_bytes())
        use_broadcast = metrics["size"] <= max_broadcast_bytes
        post_polarity = F.avg(F.coalesce("known", "leaning")).over(
            Window.partitionBy("point_id")
        )
        for _ in range(iterations):
            scored = post_tokens.join(
                broadcast_if(use_broadcast, vocabulary), "word"
            ).withColumn("mood", post_polarity)
            vocabulary = checkpoint_df(
                scored.groupBy("word", "known").agg(
                    post_count(), F.avg("mood").alias("leaning")
                )
            )
    finally:
        post_tokens.unpersist()
    return vocabulary.filter(
        F.col("known").isNull() & (F.col("posts") >= min_posts)
    ).select("word", "posts", "leaning")


def _count_words(
    df: DataFrame, group_cols: list[str], **word_arrays: Column
) -> DataFrame:
    """Count occurrences per `group_cols` and word, with one count column for each named array."""
    arrays = df.select(
        *group_cols,
        F.posexplode(F.array(*word_arrays.values())).alias("list", "entries"),
    )
    counts = (
        F.count_if(F.col("list") == index).alias(name)
        for index, name in enumerate(word_arrays)
    )
    return (
        arrays.select(*group_cols, "list", F.explode("entries").alias("word"))
        .groupBy(*group_cols, "word")
        .agg(*counts)
    )
