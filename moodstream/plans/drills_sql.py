"""DuckDB reference queries for the recovery drills, whose results must match an uninterrupted run."""

from moodstream.plans.shared_sql import ENRICHED, LOADED, YESTERDAY, build_query

ENRICH_RESUME_FROM_LATEST = build_query(
    ENRICHED,
    f"""SELECT date_trunc('hour', ts) AS hour_start, polarity, count(*) AS posts
    FROM scored WHERE appended_at >= {YESTERDAY} - 1 GROUP BY ALL""",
)

LOAD_CRASH_RECOVERY = build_query(
    LOADED,
    """SELECT msg_partition, appended_at::DATE AS append_date,
        count(*) - count(error) AS points, count(error) AS rejects
    FROM checked GROUP BY ALL""",
)
