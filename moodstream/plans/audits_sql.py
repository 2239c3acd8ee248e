"""DuckDB reference queries for the audits."""

from moodstream.plans.shared_sql import (
    FEED,
    POINTS,
    RAW_POSTS,
    SCORED_FEED,
    clean_text,
    parse_timestamp,
    build_query,
    to_utc,
    words,
)

INGEST_FUNNEL = build_query(
    FEED,
    """SELECT date_trunc('hour', feed_time) AS hour_start,
        CASE
            WHEN NOT is_object THEN 'malformed'
            WHEN kind IS DISTINCT FROM 'commit' THEN 'not_commit'
            WHEN collection <> 'app.bsky.feed.post' THEN 'other_collection'
            WHEN operation IS DISTINCT FROM 'create' THEN 'not_create'
            WHEN text IS NULL THEN 'no_text'
            WHEN NOT has_keyword THEN 'no_keyword'
            WHEN NOT in_english THEN 'other_language'
            ELSE 'kept'
        END AS outcome,
        count(*) AS deliveries, count(DISTINCT seq) AS distinct_events
    FROM feed GROUP BY ALL""",
)

KEYWORD_POSTS_BY_LANGUAGE = build_query(
    FEED,
    """declared AS (
        SELECT DISTINCT seq, in_english, unnest(if(len(langs) > 0, langs, [NULL])) AS lang
        FROM posts WHERE has_keyword)""",
    "SELECT lang, count(*) AS posts, count(*) FILTER (in_english) AS kept_posts FROM declared GROUP BY ALL",
)

KEYWORD_MATCH_AUDIT = build_query(
    FEED,
    f"kept_words AS (SELECT seq, unnest({words(clean_text('text'))}) AS word FROM kept)",
    """SELECT word, count(DISTINCT k.seq) AS posts
    FROM kept k LEFT JOIN kept_words w ON w.seq = k.seq AND contains(w.word, 'nba') GROUP BY ALL""",
)

RETRACTED_POST_SENTIMENT = build_query(
    SCORED_FEED,
    "originals AS (SELECT * FROM unique_posts QUALIFY row_number() OVER (PARTITION BY did, rkey ORDER BY seq) = 1)",
    """fates AS (
        SELECT did, rkey,
            CASE arg_max(operation, seq) WHEN 'delete' THEN 'deleted' WHEN 'update' THEN 'edited' ELSE 'unchanged' END
                AS fate
        FROM feed
        WHERE kind = 'commit' AND collection = 'app.bsky.feed.post' AND operation IN ('create', 'update', 'delete')
        GROUP BY did, rkey)""",
    """SELECT fate, count(*) AS posts,
        count(*) FILTER (polarity = 'Positive') AS positive,
        count(*) FILTER (polarity = 'Neutral') AS neutral,
        count(*) FILTER (polarity = 'Negative') AS negative,
        avg(polarity_v) AS avg_polarity
    FROM originals JOIN fates USING (did, rkey) GROUP BY fate""",
)

FEED_OUTAGES = build_query(
    f"moments AS (SELECT DISTINCT {to_utc('feed_time')} AS gap_end FROM feed_events)",
    """SELECT lag(gap_end) OVER (ORDER BY gap_end) AS gap_start, gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
    FROM moments QUALIFY gap_us >= 60000000""",
)

_LAGS_CTE = f"""
    lags AS (
        SELECT *, epoch_ms(appended_at) - epoch_ms(date_trunc('millisecond', {parse_timestamp("created_at")})) AS lag_ms
        FROM raw_posts)"""

# Exact per-message lags, whose percentiles the arrival lag report approximates.
ARRIVAL_LAGS = build_query(
    RAW_POSTS,
    _LAGS_CTE,
    "SELECT msg_partition, lag_ms FROM lags WHERE lag_ms IS NOT NULL",
)

EVENT_TIME_AUDIT = build_query(
    RAW_POSTS,
    _LAGS_CTE,
    """SELECT date_trunc('hour', appended_at) AS hour_start,
        CASE
            WHEN created_at IS NULL OR created_at = '' THEN 'missing'
            WHEN lag_ms IS NULL THEN 'invalid'
            WHEN lag_ms < 0 THEN 'future'
            WHEN lag_ms <= 10000 THEN 'on_time'
            WHEN lag_ms <= 3600000 THEN 'late'
            ELSE 'stale'
        END AS verdict,
        count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share
    FROM lags GROUP BY hour_start, verdict""",
)

WATERMARK_LOSS_BY_DELAY = build_query(
    POINTS,
    """trials AS (
        SELECT delay_seconds, unnest([false, true]) AS guarded FROM unnest([10, 60, 300, 3600]) t(delay_seconds))""",
    """marked AS (
        SELECT delay_seconds, guarded, point_time,
            max(point_time) OVER (
                PARTITION BY delay_seconds, guarded ORDER BY loaded_at, point_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - to_seconds(delay_seconds) AS mark
        FROM trials JOIN points ON NOT guarded OR point_time <= loaded_at)""",
    """SELECT delay_seconds, guarded, count(point_time) AS posts, count(*) FILTER (point_time < mark) AS behind,
        count(*) FILTER (date_trunc('minute', point_time) + INTERVAL 1 MINUTE <= mark) AS dropped
    FROM trials LEFT JOIN marked USING (delay_seconds, guarded) GROUP BY ALL""",
)

LABEL_SCORE_MISMATCHES = build_query(
    """aspects AS (
        SELECT point_id, 'polarity' AS aspect, polarity_val AS score, polarity_cat AS stored_label,
            CASE WHEN score > 0 AND score <= 1 THEN 'Positive' WHEN score = 0 THEN 'Neutral'
                WHEN score < 0 AND score >= -1 THEN 'Negative' END AS expected_label
        FROM post_points
        UNION ALL
        SELECT point_id, 'subjectivity', subjectivity_val AS score, subjectivity_cat,
            CASE WHEN score >= 0.5 AND score <= 1 THEN 'Subjective' WHEN score >= 0 AND score < 0.5 THEN 'Objective' END
        FROM post_points)""",
    """SELECT point_id, aspect,
        CASE
            WHEN score IS NULL THEN 'missing_score'
            WHEN expected_label IS NULL THEN 'out_of_range'
            WHEN stored_label IS NULL THEN 'missing_label'
            WHEN stored_label <> expected_label THEN 'wrong_label'
        END AS problem,
        stored_label, expected_label
    FROM aspects WHERE problem IS NOT NULL""",
)

REPEATED_POSTS_REPORT = build_query(
    POINTS,
    """SELECT text, count(*) AS posts, count(DISTINCT point_time) AS distinct_times,
        min(point_time) AS first_time, max(point_time) AS last_time, avg(p) AS avg_polarity
    FROM points WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2""",
)

POINT_COLLISIONS = build_query(
    POINTS,
    """rivals AS (
        SELECT measurement, point_time,
            row_number() OVER same > 1 AS follows, coalesce(text, '') <> lag(coalesce(text, '')) OVER same AS differs
        FROM stored
        WINDOW same AS (
            PARTITION BY measurement, polarity_cat, subjectivity_cat, point_time ORDER BY coalesce(text, '')))""",
    """SELECT measurement, date_trunc('hour', point_time) AS hour_start, count(*) AS points,
        count(*) FILTER (follows) AS overwritten, count(*) FILTER (differs) AS texts_lost
    FROM rivals GROUP BY ALL HAVING overwritten > 0""",
)
