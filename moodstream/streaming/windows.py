"""Stateful streaming aggregations that write to serving tables in append, complete and update output modes.

Event times come from client clocks, so a single future timestamp could advance the watermark past all valid
data. These jobs therefore first filter each point against its own arrival time. The watermark then drops no
further rows and only evicts window state, so results do not depend on micro-batch boundaries.
This assumes points are processed in arrival order. Points from a topic partition that lags by more than
`delay` still fall behind the watermark, and `run_until_stopped` logs each batch where that happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.text import words
from moodstream.functions.times import (
    Duration,
    hour_start,
    to_micros,
    seconds,
    slot,
    slot_start,
    utc_date,
)
from moodstream.operators.dashboard import sentiment_totals
from moodstream.operators.hashtags import explode_hashtags
from moodstream.operators.points import validate_messages, load_stats
from moodstream.operators.series import sentiment_over_time
from moodstream.schemas import ALLOWED_LATENESS
from moodstream.sources.store import Store, Table
from moodstream.streaming.runner import RunConfig, start, with_watermark
from moodstream.streaming.sinks import overwrite_sink, start_appending, upsert_sink

LIVE, LATE, FUTURE = ARRIVALS = ("live", "late", "future")

FINAL_WINDOWS = Table(
    "final_windows",
    "window_start TIMESTAMP, posts BIGINT, avg_polarity DOUBLE, avg_subjectivity DOUBLE",
    streamed=True,
)
SCOREBOARD = Table(
    "scoreboard",
    "polarity_cat STRING, posts BIGINT, avg_polarity DOUBLE, avg_subjectivity DOUBLE",
)
LABEL_WINDOWS = Table(
    "label_windows",
    "window_start TIMESTAMP, polarity_cat STRING, posts BIGINT, avg_polarity DOUBLE, version BIGINT",
    sort_by=("window_start",),
    key=("window_start", "polarity_cat"),
)
HASHTAG_WINDOWS = Table(
    "hashtag_windows",
    "window_start TIMESTAMP, hashtag STRING, posts BIGINT, avg_polarity DOUBLE, version BIGINT",
    sort_by=("window_start",),
    key=("window_start", "hashtag"),
)
LOAD_COUNTERS = Table(
    "load_counters",
    "msg_partition INT, hour_start TIMESTAMP, processed BIGINT, failed BIGINT, last_text STRING, version BIGINT",
    key=("msg_partition", "hour_start"),
)
FREQUENT_WORDS = Table(
    "frequent_words",
    "load_date DATE, leaders ARRAY<STRUCT<word: STRING, uses: BIGINT>>, day_words BIGINT, version BIGINT",
    key=("load_date",),
)

# For a frequent-items sketch tracking k words, each count's error is below this factor * total count / k.
_SKETCH_ERROR_FACTOR = 3.5


def arrival(every: Duration, delay: Duration) -> Column:
    """Classify each point as `FUTURE`, `LATE` or `LIVE`.

    A point is `FUTURE` if its event time is after its arrival time, `LATE` if it arrives at least `delay`
    after its window ends, and `LIVE` otherwise.
    """
    deadline = F.unix_seconds(
        slot_start(slot("point_time", every) + 1, every)
    ) + seconds(delay)
    is_future = F.col("point_time") > F.col("loaded_at")
    is_late = F.unix_seconds("loaded_at") >= deadline
    return F.when(is_future, FUTURE).when(is_late, LATE).otherwise(LIVE)


def stream_sentiment(
    points: DataFrame,
    every: Duration = "1 minute",
    delay: Duration = ALLOWED_LATENESS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply `sentiment_over_time` to a stream of points in arrival order.

    Only points that `arrival` classifies as `LIVE` are included. A window closes once a live point's
    event time is at least `delay` past the window end.
    """
    live_df = points.filter(arrival(every, delay) == LIVE)
    return sentiment_over_time(with_watermark(live_df, "point_time", delay), every, by)


def start_final_windows(
    points: DataFrame,
    store: Store,
    run: RunConfig,
    every: Duration = "1 minute",
    delay: Duration = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that appends each window's sentiment to `FINAL_WINDOWS` once the window is finalized."""
    return start_appending(
        stream_sentiment(points, every, delay), store, FINAL_WINDOWS, run
    )


def start_scoreboard(points: DataFrame, store: Store, run: RunConfig) -> StreamingQuery:
    """Start a query that overwrites `SCOREBOARD` with all-time totals per polarity tag after each batch."""
    return start(
        sentiment_totals(points), overwrite_sink(store, SCOREBOARD), run, "complete"
    )


def start_label_windows(
    points: DataFrame,
    store: Store,
    run: RunConfig,
    every: Duration = "1 minute",
    delay: Duration = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that upserts sentiment per open window and polarity tag into `LABEL_WINDOWS`."""
    windowed_df = stream_sentiment(points, every, delay, by=["polarity_cat"])
    return start(windowed_df, upsert_sink(store, LABEL_WINDOWS), run, "update")


def start_hashtag_windows(
    points: DataFrame,
    store: Store,
    run: RunConfig,
    length: Duration = "15 minutes",
    slide: Duration = "5 minutes",
    delay: Duration = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that upserts sentiment per sliding window and hashtag into `HASHTAG_WINDOWS`.

    Only points that arrive within `delay` after their event time are included.
    """
    lag_micros = F.unix_micros("loaded_at") - F.unix_micros("point_time")
    on_time_df = with_watermark(
        points.filter(lag_micros.between(0, to_micros(delay))), "point_time", delay
    )
    windowed_df = sentiment_over_time(
        explode_hashtags(on_time_df), length, ["hashtag"], slide
    )
    return start(windowed_df, upsert_sink(store, HASHTAG_WINDOWS), run, "update")


def start_load_counters(
    messages: DataFrame, store: Store, run: RunConfig
) -> StreamingQuery:
    """Start a query that upserts counts of valid and invalid scored messages into `LOAD_COUNTERS`.

    Counts are grouped by topic partition and hour. There is no watermark because one partition can lag far
    behind the others, so one state row per partition and hour is retained indefinitely.
    """
    counters_df = load_stats(
        validate_messages(messages), "msg_partition", hour_start("appended_at")
    )
    return start(counters_df, upsert_sink(store, LOAD_COUNTERS), run, "update")


def start_frequent_words(
    points: DataFrame,
    store: Store,
    run: RunConfig,
    min_share: float = 0.004,
    max_error: float = 0.001,
    delay: Duration = "1 hour",
) -> StreamingQuery:
    """Start a query that upserts each load date's frequent words into `FREQUENT_WORDS`.

    A word is frequent if it accounts for at least `min_share` of the day's word count. Each open daily window
    keeps one fixed-size sketch, whose count error is at most `max_error` times the day's word count.
    """
    top_k = int(1 / (min_share - max_error)) + 1
    max_tracked = int(_SKETCH_ERROR_FACTOR / max_error) + 1
    top_words = F.call_function(
        "approx_top_k", F.col("word"), F.lit(top_k), F.lit(max(max_tracked, top_k))
    )
    daily_df = (
        with_watermark(points, "loaded_at", delay)
        .select("loaded_at", F.explode(words(F.col("text"))).alias("word"))
        .groupBy(F.window("loaded_at", "1 day"))
        .agg(
            top_words.cast("array<struct<word: string, uses: bigint>>").alias("top"),
            F.count("*").alias("day_words"),
        )
    )
    frequent_words = F.filter(
        "top", lambda entry: entry["uses"] >= min_share * F.col("day_words")
    )
    result_df = daily_df.select(
        utc_date("window.start").alias("load_date"),
        frequent_words.alias("leaders"),
        "day_words",
    )
    return start(result_df, upsert_sink(store, FREQUENT_WORDS), run, "update")


def read_frequent_words(store: Store) -> DataFrame:
    """Read `FREQUENT_WORDS`, exploded to one row per date and word."""
    return store.read(FREQUENT_WORDS).select(
        "load_date", F.inline("leaders"), "day_words"
    )
