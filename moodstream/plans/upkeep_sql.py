"""DuckDB reference queries for the maintenance reports, computed without a store."""

from moodstream.plans.shared_sql import (
    LOADED,
    POINT_COLUMNS,
    POINTS,
    SCORED_FEED,
    YESTERDAY,
    scored,
    build_query,
)

UPSERT_POINTS = build_query(
    POINTS,
    LOADED,
    f"""rivals AS (
        SELECT {POINT_COLUMNS}, 'incoming' AS origin, message_id AS id FROM loaded
        UNION ALL SELECT {POINT_COLUMNS}, 'stored', point_id FROM stored)""",
    f"""SELECT {POINT_COLUMNS}, origin FROM rivals
    QUALIFY row_number() OVER (
        PARTITION BY measurement, polarity_cat, subjectivity_cat, point_time
        ORDER BY origin = 'stored', id DESC) = 1""",
)

BACKFILL_DAY = build_query(
    POINTS,
    SCORED_FEED,
    f"""rebuilt AS (
        SELECT measurement, point_time::DATE AS point_date, polarity_cat, p FROM stored
        WHERE NOT (measurement = 'social_post' AND point_time::DATE = {YESTERDAY})
        UNION ALL
        SELECT 'social_post', ts::DATE, polarity, polarity_v::VARCHAR::DOUBLE FROM unique_posts
        WHERE ts::DATE = {YESTERDAY})""",
    """SELECT measurement, point_date, count(*) AS points,
        count(*) FILTER (polarity_cat = 'Negative') AS negative, avg(p) AS avg_polarity
    FROM rebuilt GROUP BY ALL""",
)

RESCORE_STORE = build_query(
    POINTS,
    scored("points"),
    """SELECT polarity_cat AS old_label, polarity AS new_label, count(*) AS posts,
        avg(abs(polarity_v::VARCHAR::DOUBLE - p)) AS avg_change
    FROM scored GROUP BY ALL""",
)

DOWNSAMPLE_OLD_POINTS = build_query(
    POINTS,
    f"""SELECT measurement, date_trunc('hour', point_time) AS hour_start, polarity_cat, subjectivity_cat,
        count(*) AS posts, count(p) AS polarity_n, coalesce(sum(p), 0) AS polarity_sum,
        count(s) AS subjectivity_n, coalesce(sum(s), 0) AS subjectivity_sum
    FROM stored WHERE point_time < {YESTERDAY} GROUP BY ALL""",
)

HOURLY_HISTORY_AFTER_RETENTION = build_query(
    POINTS,
    """SELECT date_trunc('hour', point_time) AS hour_start, count(*) AS posts,
        avg(p) AS avg_polarity, avg(s) AS avg_subjectivity
    FROM points GROUP BY ALL""",
)
