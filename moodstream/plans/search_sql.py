"""DuckDB reference queries for the search reports."""

from moodstream.plans.shared_sql import (
    LOADED,
    POINT_WORDS,
    POINTS,
    SEARCH_HITS,
    SEARCH_WORDS,
    YESTERDAY,
    matches_search,
    build_query,
    words,
)

SEARCH_NEGATIVE_POSTS = build_query(
    POINT_WORDS,
    """SELECT point_id, point_time, polarity_val, text FROM points
    WHERE polarity_cat = 'Negative' AND point_id IN (SELECT point_id FROM point_words WHERE word = 'monarch')""",
)

INDEXED_SEARCH = build_query(
    POINTS,
    f"""SELECT point_id, point_time, polarity_val, text FROM points
    WHERE list_has_all({words("text")}, ['monarch', 'defense'])""",
)

SAVED_SEARCH_SUMMARY = build_query(
    SEARCH_HITS,
    """SELECT search_id, count(point_id) AS hits, count(*) FILTER (polarity_cat = 'Negative') AS negative_hits,
        avg(p) AS avg_polarity, max(point_time) AS last_time
    FROM saved_searches LEFT JOIN hits USING (search_id) GROUP BY search_id""",
)

PHRASE_SEARCH = build_query(
    POINT_WORDS,
    SEARCH_WORDS,
    """starts AS (
        SELECT search_id, point_id, t.place - q.place + 1 AS begins
        FROM search_words q JOIN point_words t USING (word)
        WHERE q.size >= 2 AND (q.polarity IS NULL OR q.polarity = t.polarity_cat)
        GROUP BY search_id, point_id, begins, q.size HAVING count(*) = q.size)""",
    """SELECT search_id, point_id, count(*)::INT AS occurrences, min(begins)::INT AS first_position
    FROM starts GROUP BY ALL""",
)

BUILD_SEARCH_INDEX = build_query(
    POINT_WORDS,
    """SELECT word, point_id, count(*)::INT AS uses, min(place)::INT AS first_position, size::INT AS text_words
    FROM point_words GROUP BY word, point_id, size""",
)

RANKED_SEARCH = build_query(
    POINT_WORDS,
    SEARCH_WORDS,
    "collection AS (SELECT count(*) AS texts, avg(size) AS mean_size FROM point_words WHERE place = 1)",
    """frequencies AS (
        SELECT point_id, polarity_cat, word, size, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
        FROM point_words GROUP BY point_id, polarity_cat, word, size)""",
    """relevances AS (
        SELECT search_id, point_id,
            sum(ln(1 + ((SELECT texts FROM collection) - n + 0.5) / (n + 0.5)) * 2.2 * f
                / (f + 1.2 * (0.25 + 0.75 * size / (SELECT mean_size FROM collection)))) AS relevance
        FROM (SELECT DISTINCT search_id, polarity, word FROM search_words) JOIN frequencies USING (word)
        WHERE polarity IS NULL OR polarity = polarity_cat GROUP BY search_id, point_id)""",
    """SELECT search_id,
        (row_number() OVER (PARTITION BY search_id ORDER BY round(relevance, 9) DESC, point_id))::INT AS place,
        point_id, relevance
    FROM relevances QUALIFY place <= 10""",
)

SEARCH_WHILE_LOADING = build_query(
    LOADED,
    f"hits AS (SELECT * FROM loaded JOIN saved_searches q ON {matches_search('text', 'polarity_cat')})",
    "asked AS (SELECT unnest([1, 2, 3, 4]) AS moment, search_id FROM saved_searches)",
    f"""answered AS (
        SELECT moment, search_id, if(CASE moment
            WHEN 1 THEN appended_at < {YESTERDAY} WHEN 2 THEN appended_at < {YESTERDAY} + 1
            WHEN 3 THEN true ELSE point_time >= {YESTERDAY} END, point_time, NULL) AS hit_time
        FROM asked LEFT JOIN hits USING (search_id))""",
    """SELECT moment, search_id, count(hit_time) AS hits, min(hit_time) AS first_time, max(hit_time) AS last_time
    FROM answered GROUP BY ALL""",
)
