"""The three pipeline stages as DataFrame transformations, shared by batch and streaming jobs.

    feed events --ingest--> raw messages --enrich--> scored messages --load--> points and rejects

Posts without a valid event time fall back to their arrival time, which keeps replays
deterministic. Pass `fallback=current_timestamp()` to use processing time instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.operators.feed import (
    extract_keyword_posts,
    extract_keyword_posts_and_likes,
    to_raw_posts,
)
from moodstream.operators.points import validate_messages, split_rejects, to_points
from moodstream.operators.posts import (
    clean_posts,
    decode_raw_posts,
    encode_raw_posts,
    encode_scored_posts,
    with_clean_text,
    with_event_time,
)
from moodstream.operators.scoring import Scorer
from moodstream.schemas import KEYWORD, LANGUAGE, MEASUREMENT

# Column renames that carry a row's sequence number and arrival time between stages.
EVENT_TO_MESSAGE_COLUMNS = {"seq": "message_id", "feed_time": "appended_at"}
EVENT_TO_POINT_COLUMNS = {"seq": "point_id", "feed_time": "loaded_at"}
MESSAGE_TO_POINT_COLUMNS = {"message_id": "point_id", "appended_at": "loaded_at"}


def ingest(
    events: DataFrame, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Return a raw-post message for each new post that matches the keyword and language."""
    return to_raw_messages(extract_keyword_posts(events, keyword, lang))


def to_raw_messages(posts: DataFrame) -> DataFrame:
    """Encode feed posts as raw-post messages. The feed is a single sequence, so all messages use partition 0."""
    messages = (
        encode_raw_posts(to_raw_posts(posts))
        .drop("did")
        .withColumnsRenamed(EVENT_TO_MESSAGE_COLUMNS)
    )
    return messages.withColumn("msg_partition", F.lit(0))


def prepare_posts_for_scoring(
    messages: DataFrame, fallback: Column | None = None
) -> DataFrame:
    """Decode raw-post messages into cleaned `text` and event time `ts`, dropping those with no text to score."""
    return clean_posts(
        decode_raw_posts(messages),
        F.col("appended_at") if fallback is None else fallback,
    )


def enrich(
    messages: DataFrame, scorer: Scorer, fallback: Column | None = None
) -> DataFrame:
    """Return a scored message for each raw-post message that has text to score."""
    return encode_scored_posts(scorer(prepare_posts_for_scoring(messages, fallback)))


def load(
    messages: DataFrame, measurement: str = MEASUREMENT, fallback: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate scored messages and split them into points and rejects. Each message goes to exactly one output."""
    points, rejects = split_rejects(validate_messages(messages, measurement, fallback))
    return points.withColumnsRenamed(MESSAGE_TO_POINT_COLUMNS), rejects


def score_feed_posts(
    events: DataFrame,
    scorer: Scorer,
    keyword: str = KEYWORD,
    lang: str = LANGUAGE,
    fallback: Column | None = None,
) -> DataFrame:
    """Clean and score a feed's keyword posts, preserving their account, record key and links."""
    fallback = F.col("feed_time") if fallback is None else fallback
    return scorer(clean_posts(extract_keyword_posts(events, keyword, lang), fallback))


def score_feed_posts_with_likes(
    events: DataFrame, scorer: Scorer, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Return `score_feed_posts` rows and likes, with their `address`, in one scan. Likes have a null `polarity`."""
    is_like = F.col("text").isNull()
    cleaned = with_clean_text(
        extract_keyword_posts_and_likes(events, keyword, lang)
    ).filter(is_like | (F.col("text") != ""))
    scored = scorer(with_event_time(cleaned, F.col("feed_time")))
    return scored.withColumn("polarity", F.when(~is_like, F.col("polarity")))


def feed_to_points(
    events: DataFrame,
    scorer: Scorer,
    keyword: str = KEYWORD,
    lang: str = LANGUAGE,
    measurement: str = MEASUREMENT,
    fallback: Column | None = None,
) -> DataFrame:
    """Produce the same points as the three stages in a single pass, without intermediate messages."""
    posts = to_raw_posts(score_feed_posts(events, scorer, keyword, lang, fallback))
    return to_points(posts, measurement).withColumnsRenamed(EVENT_TO_POINT_COLUMNS)
