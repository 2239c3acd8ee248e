"""Data quality audits for ingest filters, client timestamps and stored points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.once import with_columns_once
from moodstream.functions.sentiment import (
    avg_polarity,
    finite_mean,
    label_counts,
    polarity_label,
    post_count,
    subjectivity_label,
)
from moodstream.functions.text import clean_text, contains_keyword, words
from moodstream.functions.times import (
    Duration,
    hour_start,
    to_micros,
    parse_event_time,
    seconds,
    slot,
    slot_start,
)
from moodstream.operators import feed
from moodstream.operators.ordered import OrderedBlocks
from moodstream.operators.posts import decode_raw_posts
from moodstream.operators.scoring import Scorer
from moodstream.schemas import (
    ALLOWED_LATENESS,
    KEYWORD,
    LANGUAGE,
    POINT_KEY_COLUMNS,
    POLARITY_LABELS,
)

_BUCKETS_PER_PARTITION = 8


def ingest_funnel(
    events: DataFrame, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Count the events dropped by each ingest filter and those kept, per hour, with and without replays."""
    decoded = feed.decode_feed(events).withColumn("malformed", F.col("record").isNull())
    outcome = (
        F.when(F.col("malformed"), "malformed")
        .when(~F.col("kind").eqNullSafe("commit"), "not_commit")
        .when(~feed.in_collection(), "other_collection")
        .when(~F.col("operation").eqNullSafe("create"), "not_create")
        .when(F.col("text").isNull(), "no_text")
        .when(~contains_keyword(F.col("text"), keyword), "no_keyword")
        .when(~feed.has_language(lang), "other_language")
        .otherwise("kept")
    )
    return (
        feed.extract_record(decoded)
        .groupBy(hour_start("feed_time"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("seq").alias("distinct_events"),
        )
    )


def keyword_posts_by_language(
    events: DataFrame, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Count keyword posts per declared language (null if none), and how many pass the `lang` filter."""
    posts = feed.deduplicate_events(
        feed.extract_keyword_posts(events, keyword, None), "langs"
    )
    return (
        posts.select(
            feed.has_language(lang).alias("kept"),
            F.explode_outer(F.array_distinct("langs")).alias("lang"),
        )
        .groupBy("lang")
        .agg(post_count(), F.count_if("kept").alias("kept_posts"))
    )


def keyword_matches(
    events: DataFrame, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Count ingested posts per word containing the keyword. Posts that match only in a URL have a null word."""
    matching_words = F.filter(
        words(clean_text(F.col("text"))), lambda word: contains_keyword(word, keyword)
    )
    matches = feed.deduplicate_events(
        feed.extract_keyword_posts(events, keyword, lang),
        F.explode_outer(matching_words).alias("word"),
    )
    return matches.groupBy("word").agg(post_count())


def sentiment_by_last_operation(
    events: DataFrame, scorer: Scorer, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Aggregate the sentiment of keyword posts at first ingest by final state: deleted, edited or unchanged.

    Ingest ignores edits and deletes, so this shows how much retracted posts bias the dashboards.
    """
    is_ingested = (F.col("operation") == "create") & feed.is_keyword_post(keyword, lang)
    changes = scorer(
        with_columns_once(
            feed.extract_post_changes(events),
            text=F.when(is_ingested, clean_text(F.col("text"))),
        )
    )

    def last_operation_is(operation: str) -> Column:
        return F.max_by(F.col("operation") == operation, "seq")

    posts = changes.groupBy("did", "rkey").agg(
        F.min_by("polarity_v", F.when(F.col("text") != "", F.col("seq"))).alias(
            "polarity_val"
        ),
        F.when(last_operation_is("delete"), "deleted")
        .when(last_operation_is("update"), "edited")
        .otherwise("unchanged")
        .alias("fate"),
    )
    labelled = posts.dropna(subset="polarity_val").withColumn(
        "polarity", polarity_label(F.col("polarity_val"))
    )
    return labelled.groupBy("fate").agg(
        post_count(), *label_counts("polarity", *POLARITY_LABELS), avg_polarity()
    )


def find_feed_outages(events: DataFrame, min_gap: Duration = "60 seconds") -> DataFrame:
    """Find gaps of at least `min_gap` between consecutive events.

    No such gap fits inside a window of that length, so only each window's first and last event are needed.
    """
    windows = events.groupBy(slot("feed_time", min_gap).alias("slot")).agg(
        F.min("feed_time").alias("gap_end"), F.max("feed_time").alias("last_event")
    )
    gap = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    gaps = OrderedBlocks.of_series(windows).with_max_before(
        gap_start=F.col("last_event")
    )
    return gaps.filter(gap >= to_micros(min_gap)).select(
        "gap_start", "gap_end", gap.alias("gap_us")
    )


def count_event_time_statuses(
    messages: DataFrame,
    max_on_time_lag: Duration = ALLOWED_LATENESS,
    max_late_lag: Duration = "1 hour",
) -> DataFrame:
    """Count missing, invalid, future, on-time, late and stale client timestamps per arrival hour."""
    lag = F.col("lag_ms")
    status = (
        F.when(F.coalesce("created_at", F.lit("")) == "", "missing")
        .when(lag.isNull(), "invalid")
        .when(lag < 0, "future")
        .when(lag <= seconds(max_on_time_lag) * 1_000, "on_time")
        .when(lag <= seconds(max_late_lag) * 1_000, "late")
        .otherwise("stale")
    )
    return (
        _with_arrival_lag(messages)
        .groupBy(hour_start("appended_at"), status.alias("verdict"))
        .agg(F.count("*").alias("messages"))
        .withColumn(
            "hour_share",
            F.col("messages")
            / F.sum("messages").over(Window.partitionBy("hour_start")),
        )
    )


def arrival_lag_percentiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Summarise the lag from post creation to arrival per partition. Percentile rank error is `1 / accuracy`."""
    quantiles = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    with_lag = _with_arrival_lag(messages).filter(F.col("lag_ms").isNotNull())
    return with_lag.groupBy("msg_partition").agg(
        F.count("*").alias("messages"),
        F.min("lag_ms").alias("min_ms"),
        F.max("lag_ms").alias("max_ms"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
        ),
    )


def watermark_loss(
    points: DataFrame,
    delays: Sequence[Duration] = ("10s", "1m", "5m", "1h"),
    every: Duration = "1 minute",
) -> DataFrame:
    """For each delay, count the points that arrive `behind` the watermark and those whose window has closed.

    A single future timestamp advances the watermark past all valid data, so each delay also has a
    `guarded` variant that excludes points whose event time is after their arrival time.
    """
    event_time = F.unix_micros("point_time")
    window_end = F.unix_micros(slot_start(slot("point_time", every) + 1, every))
    is_plausible = F.col("point_time") <= F.col("loaded_at")
    arrivals = OrderedBlocks.of_rows(
        points.select("loaded_at", "point_id", "point_time"), "loaded_at", "point_id"
    )
    with_max_times = arrivals.with_max_before(
        newest=event_time, newest_plausible=F.when(is_plausible, event_time)
    )

    def loss_metrics(delay: Duration, guarded: bool) -> Column:
        is_included = is_plausible if guarded else F.lit(True)
        watermark = F.col("newest_plausible" if guarded else "newest") - to_micros(
            delay
        )
        return F.struct(
            F.lit(seconds(delay)).alias("delay_seconds"),
            F.lit(guarded).alias("guarded"),
            F.count_if(is_included).alias("posts"),
            F.count_if(is_included & (event_time < watermark)).alias("behind"),
            F.count_if(is_included & (window_end <= watermark)).alias("dropped"),
        )

    outcomes = [
        loss_metrics(delay, guarded) for delay in delays for guarded in (False, True)
    ]
    return with_max_times.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_label_score_mismatches(points: DataFrame) -> DataFrame:
    """Return a row per point and aspect with a missing or out-of-range score, or a missing or mismatched label."""

    def validate_aspect(aspect: str, min_score: int, label_fn) -> Column:
        score = F.col(f"{aspect}_val")
        stored_label = F.col(f"{aspect}_cat")
        expected = F.when(score.between(min_score, 1), label_fn(score))
        problem = (
            F.when(score.isNull(), "missing_score")
            .when(expected.isNull(), "out_of_range")
            .when(stored_label.isNull(), "missing_label")
            .when(stored_label != expected, "wrong_label")
        )
        return F.struct(
            F.lit(aspect).alias("aspect"),
            problem.alias("problem"),
            stored_label.alias("stored_label"),
            expected.alias("expected_label"),
        )

    checks = F.array(
        validate_aspect("polarity", -1, polarity_label),
        validate_aspect("subjectivity", 0, subjectivity_label),
    )
    return points.select("point_id", F.inline(checks)).filter(
        F.col("problem").isNotNull()
    )


def find_duplicate_texts(points: DataFrame) -> DataFrame:
    """Find texts shared by multiple points. One distinct timestamp suggests redelivery; many suggest repeated posting.

    A distinct count spreads a text's points over many tasks, but shuffles the text twice. Points are therefore counted
    first, and only potentially skewed texts use the distinct count. All others are shuffled once and sorted.
    """
    posts = points.filter(F.col("text").isNotNull())
    is_skewed = _is_skewed_text(posts)
    skewed_groups = posts.filter(is_skewed).groupBy("text")
    skewed_stats = skewed_groups.agg(
        post_count(),
        F.count_distinct("point_time").alias("distinct_times"),
        F.min("point_time").alias("first_time"),
        F.max("point_time").alias("last_time"),
        avg_polarity(),
    )
    return skewed_stats.unionByName(
        _copies_by_sorting(posts.filter(~is_skewed))
    ).filter(F.col("posts") > 1)


def find_point_collisions(points: DataFrame) -> DataFrame:
    """Find the hours in which deduplicating by measurement, tags and time would drop points.

    `overwritten` counts the points that would be dropped. `texts_lost` excludes harmless duplicates,
    which have the same text as another point with the same tags and time.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    key_counts = points.groupBy(*POINT_KEY_COLUMNS).agg(
        F.count("*").alias("points"), F.count_distinct(digest).alias("texts")
    )
    hourly_counts = key_counts.groupBy("measurement", hour_start("point_time")).agg(
        F.sum("points").alias("points"),
        F.sum(F.col("points") - 1).alias("overwritten"),
        F.sum(F.col("texts") - 1).alias("texts_lost"),
    )
    return hourly_counts.filter(F.col("overwritten") > 0)


def _is_skewed_text(posts: DataFrame) -> Column:
    """Return a predicate for texts whose hash bucket is more than twice the mean size.

    Any other text fills at most a quarter of an evenly sized shuffle partition. The bucket count
    scales with the number of shuffle partitions, regardless of the number of posts.
    """
    conf = posts.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_buckets = _BUCKETS_PER_PARTITION * int(
        initial_partitions or conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64("text"), num_buckets)
    bucket_sizes = dict(posts.groupBy(bucket).count().collect())
    skew_threshold = 2 * sum(bucket_sizes.values()) / num_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


def _copies_by_sorting(posts: DataFrame) -> DataFrame:
    """Compute counts, time range and mean polarity per text with window functions, keeping each text's last row."""
    ordered_window = Window.partitionBy("text").orderBy(F.asc_nulls_first("point_time"))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Null timestamps share the first rank, but must be excluded from the distinct count.
    has_null_time = F.first("point_time").over(full_window).isNull()
    ranked = posts.select(
        "text",
        F.count("*").over(full_window).alias("posts"),
        (F.dense_rank().over(ordered_window) - has_null_time.cast("bigint")).alias(
            "distinct_times"
        ),
        F.min("point_time").over(full_window).alias("first_time"),
        F.max("point_time").over(full_window).alias("last_time"),
        finite_mean("polarity_val").over(full_window).alias("avg_polarity"),
        F.row_number().over(ordered_window).alias("place"),
    )
    return ranked.filter(F.col("place") == F.col("posts")).drop("place")


def _with_arrival_lag(messages: DataFrame) -> DataFrame:
    lag = F.unix_millis("appended_at") - F.unix_millis(
        parse_event_time(F.col("created_at"))
    )
    return with_columns_once(decode_raw_posts(messages), lag_ms=lag)
