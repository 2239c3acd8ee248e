"""DuckDB reference queries for the watch term, word and hashtag reports."""

from moodstream.plans.shared_sql import (
    POINT_WORDS,
    SCORED_FEED,
    TAGGED_POINTS,
    build_query,
)

WATCH_TERM_SENTIMENT = build_query(
    SCORED_FEED,
    """SELECT term_id, date_trunc('hour', ts) AS hour_start, count(*) AS posts,
        count(*) FILTER (polarity = 'Positive') AS positive, count(*) FILTER (polarity = 'Negative') AS negative,
        avg(polarity_v) AS avg_polarity
    FROM (SELECT DISTINCT * FROM scored WHERE text <> '') JOIN watch_terms ON contains(lower(raw_text), lower(keyword))
    WHERE keyword <> '' AND (lang IS NULL OR list_contains(langs, lang)) GROUP BY ALL""",
)

TOP_WORDS_BY_SENTIMENT = build_query(
    POINT_WORDS,
    """counts AS (
        SELECT polarity_cat, word, count(DISTINCT point_id) AS posts, count(*) AS uses
        FROM point_words WHERE polarity_cat IN ('Positive', 'Neutral', 'Negative') GROUP BY ALL)""",
    """SELECT polarity_cat, (row_number() OVER (PARTITION BY polarity_cat ORDER BY posts DESC, word))::INT AS place,
        word, posts, uses
    FROM counts QUALIFY place <= 100""",
)

WORDS_BEHIND_NEGATIVITY = build_query(
    POINT_WORDS,
    """counts AS (
        SELECT word,
            count(DISTINCT point_id) FILTER (polarity_cat = 'Negative') AS negative_posts,
            count(DISTINCT point_id) FILTER (polarity_cat IS DISTINCT FROM 'Negative') AS other_posts,
            (SELECT count(*) FROM points WHERE polarity_cat = 'Negative') AS n,
            (SELECT count(*) FROM points WHERE polarity_cat IS DISTINCT FROM 'Negative') AS r
        FROM point_words GROUP BY word)""",
    """SELECT word, negative_posts, other_posts,
        ((negative_posts + 1) / (n + 2)) / ((other_posts + 1) / (r + 2)) AS lift
    FROM counts WHERE negative_posts >= 5 AND (negative_posts + 1) * (r + 2) > (other_posts + 1) * (n + 2)""",
)

HASHTAG_SENTIMENT = build_query(
    TAGGED_POINTS,
    """SELECT hashtag, count(*) AS posts, count(*) FILTER (polarity_cat = 'Positive') AS positive,
        count(*) FILTER (polarity_cat = 'Negative') AS negative,
        avg(p) AS avg_polarity, stddev_pop(p) AS polarity_spread
    FROM tagged GROUP BY ALL""",
)

TRENDING_HASHTAGS = build_query(
    TAGGED_POINTS,
    """by_hour AS (
        SELECT date_trunc('hour', point_time) AS hour_start, hashtag, count(*) AS posts, avg(p) AS avg_polarity
        FROM tagged GROUP BY ALL)""",
    """compared AS (
        SELECT h.*, coalesce(e.posts, 0) AS prior_posts
        FROM by_hour h
        LEFT JOIN by_hour e ON e.hashtag = h.hashtag AND e.hour_start = h.hour_start - INTERVAL 1 HOUR)""",
    """SELECT hour_start,
        (row_number() OVER (PARTITION BY hour_start ORDER BY posts - prior_posts DESC, hashtag))::INT AS place,
        hashtag, posts, prior_posts, avg_polarity
    FROM compared WHERE posts > prior_posts QUALIFY place <= 5""",
)

HASHTAG_TOPIC_GROUPS = build_query(
    TAGGED_POINTS,
    "holders AS MATERIALIZED (SELECT point_id, p, hashtag, count(*) OVER (PARTITION BY hashtag) AS n FROM tagged)",
    """links AS MATERIALIZED (
        SELECT a.hashtag AS near, b.hashtag AS far
        FROM holders a JOIN holders b ON a.point_id = b.point_id AND a.hashtag <> b.hashtag
        GROUP BY a.hashtag, b.hashtag, a.n, b.n HAVING count(*) >= 2 AND 5 * count(*) >= a.n + b.n - count(*))""",
    """reachable AS (
        SELECT hashtag, hashtag AS other FROM holders
        UNION SELECT hashtag, far FROM reachable JOIN links ON near = other)""",
    "topics AS (SELECT hashtag, min(other) AS topic, count(*) AS topic_size FROM reachable GROUP BY hashtag)",
    """totals AS (
        SELECT topic, count(*) AS topic_posts, avg(p) AS topic_polarity
        FROM (SELECT DISTINCT topic, point_id, p FROM topics JOIN holders USING (hashtag)) GROUP BY topic)""",
    "SELECT hashtag, topic, topic_size, topic_posts, topic_polarity FROM topics JOIN totals USING (topic)",
)
