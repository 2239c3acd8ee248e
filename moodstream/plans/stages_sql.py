"""DuckDB reference queries for the pipeline stage reports."""

from moodstream.plans.shared_sql import (
    ENRICHED,
    FEED,
    LOADED,
    POINT_COLUMNS,
    SCORED_FEED,
    build_query,
)

INGEST_FEED = build_query(FEED, "SELECT text, created_at FROM kept")

INGEST_WATCH_TERMS = build_query(
    FEED,
    """SELECT DISTINCT term_id, seq, text, created_at
    FROM posts JOIN watch_terms ON contains(lower(text), lower(keyword))
    WHERE keyword <> '' AND (lang IS NULL OR list_contains(langs, lang))""",
)

POST_PREVIEWS = build_query(
    FEED, "SELECT seq, feed_time, substring(text, 1, 40) || '...' AS preview FROM kept"
)

ENRICH_POSTS = build_query(
    ENRICHED,
    "SELECT text, ts, polarity_v, polarity, subjectivity_v, subjectivity FROM scored",
)

LOAD_POINTS = build_query(LOADED, f"SELECT {POINT_COLUMNS} FROM loaded")

LOAD_REJECTS = build_query(
    LOADED,
    "SELECT message_id, msg_partition, error FROM checked WHERE error IS NOT NULL",
)

FEED_TO_POINTS = build_query(
    SCORED_FEED,
    """SELECT 'social_post' AS measurement, polarity AS polarity_cat, subjectivity AS subjectivity_cat,
        polarity_v::VARCHAR::DOUBLE AS polarity_val, subjectivity_v::VARCHAR::DOUBLE AS subjectivity_val,
        text, ts AS point_time
    FROM delivered""",
)

FEED_TO_DASHBOARD = build_query(
    SCORED_FEED,
    """SELECT date_trunc('minute', ts) AS window_start, count(*) AS posts,
        count(*) FILTER (polarity = 'Positive') AS positive,
        count(*) FILTER (polarity = 'Neutral') AS neutral,
        count(*) FILTER (polarity = 'Negative') AS negative,
        avg(polarity_v::VARCHAR::DOUBLE) AS avg_polarity, avg(subjectivity_v::VARCHAR::DOUBLE) AS avg_subjectivity
    FROM delivered GROUP BY ALL""",
)

DRAIN_TOPIC_BACKLOG = build_query(
    LOADED,
    """numbered AS (
        SELECT *, row_number() OVER (ORDER BY message_id) AS place, count(*) OVER () AS total FROM checked)""",
    "batched AS (SELECT *, (place - 1) // greatest(100, (total + 7) // 8) + 1 AS batch_no FROM numbered)",
    """SELECT message_id, msg_partition, error IS NULL AS accepted, batch_no,
        total - max(place) OVER (PARTITION BY batch_no) AS still_waiting
    FROM batched""",
)
