"""DuckDB reference queries for the dashboard panels."""

from moodstream.plans.shared_sql import NOW, POINTS, build_query

_BY_MINUTE_CTE = """
    by_minute AS (
        SELECT date_trunc('minute', point_time) AS window_start, count(*) AS posts,
            sum(p) AS p_sum, count(p) AS p_n, sum(s) AS s_sum, count(s) AS s_n
        FROM points GROUP BY ALL)"""

_LAST_HOUR_FILTER = f"point_time >= {NOW} - INTERVAL 1 HOUR AND point_time < {NOW}"

SENTIMENT_PER_MINUTE = build_query(
    POINTS,
    """SELECT date_trunc('minute', point_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
        count(*) AS posts, avg(p) AS avg_polarity, avg(s) AS avg_subjectivity
    FROM points GROUP BY window_start""",
)

COUNT_BY_SENTIMENT = build_query(
    POINTS,
    f"""SELECT polarity_cat, subjectivity_cat, count(*) AS posts, count(*) FILTER ({_LAST_HOUR_FILTER}) AS recent_posts
    FROM points GROUP BY ALL""",
)

RECENT_POSITIVE_POSTS = build_query(
    POINTS,
    f"""SELECT point_id, point_time, subjectivity_cat, polarity_val, subjectivity_val, text
    FROM points WHERE polarity_cat = 'Positive' AND {_LAST_HOUR_FILTER}""",
)

HOURLY_LABEL_SHARES = build_query(
    POINTS,
    """by_hour AS (
        SELECT date_trunc('hour', point_time) AS hour_start, count(*) AS posts,
            count(*) FILTER (polarity_cat = 'Positive') AS positive,
            count(*) FILTER (polarity_cat = 'Neutral') AS neutral,
            count(*) FILTER (polarity_cat = 'Negative') AS negative,
            count(*) FILTER (subjectivity_cat = 'Subjective') AS subjective
        FROM points GROUP BY ALL)""",
    """SELECT hour_start, posts, positive, neutral, negative, posts - positive - neutral - negative AS unlabelled,
        (positive - negative) / posts AS net_sentiment, subjective / posts AS subjective_share,
        (sum(positive - negative) OVER (ORDER BY hour_start))::BIGINT AS running_net
    FROM by_hour""",
)

MINUTE_SERIES_FILLED = build_query(
    POINTS,
    _BY_MINUTE_CTE,
    f"calendar AS (SELECT unnest(range({NOW} - INTERVAL 24 HOURS, {NOW}, INTERVAL 1 MINUTE)) AS window_start)",
    """SELECT window_start, coalesce(posts, 0) AS posts, p_sum / p_n AS avg_polarity,
        last_value(p_sum / p_n IGNORE NULLS) OVER (ORDER BY window_start) AS carried_polarity
    FROM calendar LEFT JOIN by_minute USING (window_start)""",
)

MOVING_AVERAGE_SENTIMENT = build_query(
    POINTS,
    _BY_MINUTE_CTE,
    """SELECT window_start, posts, (sum(posts) OVER span)::BIGINT AS span_posts,
        sum(p_sum) OVER span / sum(p_n) OVER span AS moving_polarity,
        sum(s_sum) OVER span / sum(s_n) OVER span AS moving_subjectivity
    FROM by_minute WINDOW span AS (ORDER BY window_start RANGE INTERVAL 14 MINUTES PRECEDING)""",
)

VOLUME_SPIKES = build_query(
    POINTS,
    _BY_MINUTE_CTE,
    """SELECT window_start, posts, coalesce(sum(posts) OVER earlier, 0)::BIGINT AS prior_posts,
        p_sum / p_n AS avg_polarity, sum(p_sum) OVER earlier / sum(p_n) OVER earlier AS prior_polarity
    FROM by_minute
    WINDOW earlier AS (
        ORDER BY window_start RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
    QUALIFY posts >= 5 AND 10 * posts > prior_posts""",
)

NEGATIVE_MOOD_EPISODES = build_query(
    POINTS,
    """sour AS (
        SELECT time_bucket(INTERVAL 5 MINUTES, point_time) AS opens, count(*) AS posts,
            count(*) FILTER (polarity_cat = 'Negative') AS negative,
            count(*) FILTER (polarity_cat = 'Positive') AS positive
        FROM points GROUP BY opens HAVING negative > positive)""",
    "marked AS (SELECT *, opens > lag(opens) OVER (ORDER BY opens) + INTERVAL 5 MINUTES AS after_gap FROM sour)",
    "numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (ORDER BY opens) AS episode FROM marked)",
    """SELECT min(opens) AS episode_start, max(opens) + INTERVAL 5 MINUTES AS episode_end,
        sum(posts)::BIGINT AS posts, sum(negative)::BIGINT AS negative, sum(positive)::BIGINT AS positive
    FROM numbered GROUP BY episode HAVING count(*) >= 2""",
)

DAY_OVER_DAY_SENTIMENT = build_query(
    POINTS,
    """by_hour AS (
        SELECT date_trunc('hour', point_time) AS hour_start, count(*) AS posts, avg(p) AS avg_polarity
        FROM points GROUP BY ALL)""",
    """SELECT h.*, coalesce(e.posts, 0) AS prior_posts, e.avg_polarity AS prior_polarity,
        h.posts / e.posts AS volume_ratio
    FROM by_hour h LEFT JOIN by_hour e ON e.hour_start = h.hour_start - INTERVAL 24 HOURS""",
)

SENTIMENT_SUMMARY_CUBE = build_query(
    POINTS,
    "dated AS (SELECT *, point_time::DATE AS point_date FROM points)",
    """SELECT grouping(point_date, polarity_cat, subjectivity_cat)::INT AS rolled_up,
        point_date, polarity_cat, subjectivity_cat,
        count(*) AS posts, avg(p) AS avg_polarity, avg(s) AS avg_subjectivity
    FROM dated GROUP BY CUBE (point_date, polarity_cat, subjectivity_cat) HAVING count(*) > 0""",
)

SCORE_HEATMAP = build_query(
    POINTS,
    """SELECT least(floor(p * 8), 7)::INT AS polarity_bin, least(floor(s * 8), 7)::INT AS subjectivity_bin,
        count(*) AS posts, count(*) / sum(count(*)) OVER () AS post_share
    FROM points WHERE p BETWEEN -1 AND 1 AND s BETWEEN 0 AND 1 GROUP BY 1, 2""",
)

HOURLY_EXTREME_POSTS = build_query(
    POINTS,
    """SELECT date_trunc('hour', point_time) AS hour_start, if(p > 0, 'positive', 'negative') AS side,
        (row_number() OVER (PARTITION BY hour_start, side ORDER BY abs(p) DESC, point_id))::INT AS place,
        point_id, polarity_val, text
    FROM points WHERE p <> 0 AND abs(p) <= 1 QUALIFY place <= 3""",
)

LATEST_POSTS_PER_SERIES = build_query(
    POINTS,
    f"""SELECT point_id, measurement, polarity_cat, subjectivity_cat,
        (row_number() OVER (
            PARTITION BY measurement, polarity_cat, subjectivity_cat
            ORDER BY point_time DESC, point_id DESC))::INT AS place,
        point_time, substring(coalesce(text, ''), 1, 30) || '...' AS preview
    FROM stored WHERE point_time < {NOW} QUALIFY place <= 10""",
)
