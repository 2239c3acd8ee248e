"""DuckDB reference queries for the final state of the live views, computed without micro-batches."""

from moodstream.plans.shared_sql import (
    FEED,
    LOADED,
    POINTS,
    SCORED_FEED,
    SEARCH_HITS,
    TAGGED_POINTS,
    matches_search,
    build_query,
    to_utc,
)

_COUNTED_CTE = """
    counted AS (
        SELECT *, date_trunc('minute', point_time) AS window_start FROM points
        WHERE point_time <= loaded_at AND loaded_at < date_trunc('minute', point_time) + INTERVAL 70 SECONDS)"""

STREAM_SENTIMENT_PER_MINUTE = build_query(
    POINTS,
    _COUNTED_CTE,
    """SELECT window_start, count(*) AS posts, avg(p) AS avg_polarity, avg(s) AS avg_subjectivity
    FROM counted WHERE window_start + INTERVAL 70 SECONDS <= (SELECT max(point_time) FROM counted) GROUP BY ALL""",
)

STREAM_MINUTE_UPDATES = build_query(
    POINTS,
    _COUNTED_CTE,
    "SELECT window_start, polarity_cat, count(*) AS posts, avg(p) AS avg_polarity FROM counted GROUP BY ALL",
)

STREAM_SLIDING_HASHTAG_SENTIMENT = build_query(
    TAGGED_POINTS,
    """windowed AS (
        SELECT time_bucket(INTERVAL 5 MINUTES, point_time) - to_minutes(unnest([0, 5, 10])) AS window_start, hashtag, p
        FROM tagged WHERE loaded_at BETWEEN point_time AND point_time + INTERVAL 10 SECONDS)""",
    "SELECT window_start, hashtag, count(*) AS posts, avg(p) AS avg_polarity FROM windowed GROUP BY ALL",
)

STREAM_SMOOTHED_POLARITY = build_query(
    TAGGED_POINTS,
    """SELECT hashtag, count(*) AS posts,
        list_reduce(list(p ORDER BY loaded_at, point_id), lambda level, reading: 0.9 * level + 0.1 * reading) AS gauge,
        max(loaded_at) AS last_loaded_at
    FROM tagged WHERE p IS NOT NULL GROUP BY hashtag""",
)

STREAM_SENTIMENT_TOTALS = build_query(
    LOADED,
    """SELECT polarity_cat, count(*) AS posts,
        avg(polarity_val) AS avg_polarity, avg(subjectivity_val) AS avg_subjectivity
    FROM loaded GROUP BY ALL""",
)

LOAD_COUNTERS = build_query(
    LOADED,
    """SELECT msg_partition, date_trunc('hour', appended_at) AS hour_start,
        count(*) - count(error) AS processed, count(error) AS failed,
        substring(arg_max(text, message_id) FILTER (error IS NULL), 1, 30) || '...' AS last_text
    FROM checked GROUP BY ALL""",
)

STREAM_SEARCH_ALERTS = build_query(
    SEARCH_HITS, "SELECT search_id, point_id, point_time, polarity_val FROM hits"
)

STREAM_DROP_REDELIVERIES = f"""
    SELECT message_id, msg_partition, {to_utc("m.appended_at")} AS appended_at
    FROM raw_messages m WHERE value IS NOT NULL
    QUALIFY coalesce(
        epoch_us(m.appended_at) - lag(epoch_us(m.appended_at))
            OVER (PARTITION BY value ORDER BY m.appended_at, message_id) > 600000000,
        true)"""

STREAM_ACCOUNT_SESSIONS = build_query(
    SCORED_FEED,
    """paused AS (
        SELECT *, feed_time > lag(feed_time) OVER (PARTITION BY did ORDER BY feed_time) + INTERVAL 5 MINUTES AS resumes
        FROM unique_posts WHERE did IS NOT NULL)""",
    """numbered AS (
        SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY did ORDER BY feed_time) AS pauses FROM paused)""",
    """SELECT did, min(feed_time) AS session_start, max(feed_time) AS session_end, count(*) AS posts,
        count(*) FILTER (polarity = 'Positive') AS positive, count(*) FILTER (polarity = 'Negative') AS negative
    FROM numbered GROUP BY did, pauses""",
)

STREAM_EARLY_LIKES = build_query(
    SCORED_FEED,
    """SELECT p.seq AS post_seq, l.seq AS like_seq,
        epoch_us(l.feed_time) - epoch_us(p.feed_time) AS delay_us, p.polarity
    FROM unique_posts p JOIN likes l ON l.subject_uri = p.address
    WHERE delay_us BETWEEN 0 AND 600000000""",
)

STREAM_EDITS_AND_DELETES = build_query(
    FEED,
    """deciding AS (
        SELECT * FROM feed
        WHERE kind = 'commit' AND collection = 'app.bsky.feed.post' AND address IS NOT NULL
            AND operation IN ('create', 'update', 'delete')
        QUALIFY row_number() OVER (PARTITION BY did, rkey ORDER BY seq DESC) = 1)""",
    """SELECT did, rkey, seq, operation, text, created_at
    FROM deciding WHERE operation <> 'delete' AND has_keyword AND in_english""",
)

FEED_TO_LIVE_VIEWS = build_query(
    SCORED_FEED,
    f"""counted AS (
        SELECT NULL::BIGINT AS search_id, * FROM delivered
        UNION ALL SELECT search_id, d.* FROM delivered d JOIN saved_searches q ON {matches_search("d.text", "d.polarity")})""",
    """SELECT search_id, date_trunc('minute', ts) AS window_start, count(*) AS posts,
        count(*) FILTER (polarity = 'Negative') AS negative, avg(polarity_v::VARCHAR::DOUBLE) AS avg_polarity
    FROM counted GROUP BY ALL""",
)

REPAIR_LATE_MINUTES = build_query(
    POINTS,
    """judged AS (
        SELECT p, date_trunc('minute', point_time) AS window_start,
            loaded_at >= window_start + INTERVAL 70 SECONDS AS late, point_time > loaded_at AS future
        FROM points)""",
    """SELECT window_start, count(*) AS posts, count(*) FILTER (NOT late AND NOT future) AS live_posts,
        count(*) FILTER (late) AS late_posts, count(*) FILTER (future) AS future_posts,
        avg(p) FILTER (NOT late AND NOT future) AS live_polarity, avg(p) AS avg_polarity
    FROM judged GROUP BY window_start""",
)
