"""DuckDB reference queries for the scoring and lexicon reports."""

from moodstream.plans.shared_sql import POINTS, is_negator, scored, build_query, tokens

_SCORED_RATINGS_CTE = scored(
    """(SELECT text, polarity AS rated_polarity, subjectivity AS rated_subjectivity
        FROM rated_posts WHERE text IS NOT NULL)"""
)

SCORE_TEXTS = build_query(
    scored("post_points"),
    "SELECT point_id, polarity_v, polarity, subjectivity_v, subjectivity FROM scored",
)

SCORE_WITH_CUSTOM_SCORER = build_query(
    """marks AS (
        SELECT point_id, len(regexp_extract_all(text, '!')) AS e, len(regexp_extract_all(text, '[?]')) AS q,
            len(regexp_extract_all(text, '[A-Z]')) AS capitals, len(regexp_extract_all(text, '[A-Za-z]')) AS letters
        FROM post_points)""",
    """SELECT point_id, coalesce((e - q) / nullif(e + q, 0), 0)::FLOAT AS polarity_v,
        CASE sign(polarity_v) WHEN 1 THEN 'Positive' WHEN 0 THEN 'Neutral' ELSE 'Negative' END AS polarity,
        coalesce(capitals / nullif(letters, 0), 0)::FLOAT AS subjectivity_v,
        if(subjectivity_v >= 0.5, 'Subjective', 'Objective') AS subjectivity
    FROM marks""",
)

# Exact values over all points, which the sampled report approximates.
EXACT_DAILY_SENTIMENT = build_query(
    POINTS,
    scored("points"),
    """SELECT loaded_at::DATE AS load_date, count(*) AS posts, avg(polarity_v) AS avg_polarity,
        avg((polarity = 'Negative')::INT) AS negative_share
    FROM scored GROUP BY ALL""",
)

LEXICON_USAGE = build_query(
    POINTS,
    f"""uses AS (
        SELECT point_id, unnest(list) AS word, unnest(list_prepend(NULL, list)) AS back_one
        FROM (SELECT point_id, {tokens("text")} AS list FROM points))""",
    f"""SELECT word, count(point_id) AS uses, count(DISTINCT point_id) AS posts,
        count(*) FILTER ({is_negator("back_one")}) AS after_negator
    FROM lexicon LEFT JOIN uses USING (word) GROUP BY word""",
)


def _propagation_step(step: int) -> str:
    return f"""
    leanings_{step + 1} AS MATERIALIZED (
        SELECT word, known, count(*) AS posts, coalesce(known, avg(mood)) AS leaning
        FROM holdings JOIN (
            SELECT point_id, avg(leaning) AS mood FROM holdings JOIN leanings_{step} USING (word) GROUP BY point_id
        ) USING (point_id) GROUP BY word, known)"""


SPREAD_WORD_POLARITY = build_query(
    POINTS,
    f"""holdings AS MATERIALIZED (
        SELECT point_id, word, polarity / 1000 AS known
        FROM (SELECT DISTINCT point_id, unnest({tokens("text")}) AS word FROM points)
        LEFT JOIN lexicon USING (word))""",
    "leanings_0 AS (SELECT DISTINCT word, coalesce(known, 0) AS leaning FROM holdings)",
    *map(_propagation_step, range(5)),
    "SELECT word, posts, leaning FROM leanings_5 WHERE known IS NULL AND posts >= 5",
)

LEXICON_VS_RATINGS = build_query(
    _SCORED_RATINGS_CTE,
    """verdicts AS (
        SELECT 'polarity' AS aspect, rated_polarity AS rated_label, polarity AS scored_label
        FROM scored WHERE rated_polarity IN ('Positive', 'Neutral', 'Negative')
        UNION ALL
        SELECT 'subjectivity', rated_subjectivity, subjectivity
        FROM scored WHERE rated_subjectivity IN ('Subjective', 'Objective'))""",
    """SELECT aspect, rated_label, scored_label, count(*) AS ratings,
        count(*) / sum(count(*)) OVER (PARTITION BY aspect, rated_label) AS share_of_rated,
        count(*) / sum(count(*)) OVER (PARTITION BY aspect, scored_label) AS share_of_scored
    FROM verdicts GROUP BY aspect, rated_label, scored_label""",
)

TUNE_NEUTRAL_BAND = build_query(
    _SCORED_RATINGS_CTE,
    """labelled AS (
        SELECT band, rated_polarity,
            CASE WHEN abs(polarity_v) <= band / 16 THEN 'Neutral' ELSE polarity END AS label
        FROM (SELECT *, unnest(range(9)) AS band FROM scored
            WHERE rated_polarity IN ('Positive', 'Neutral', 'Negative')))""",
    """trials AS (
        SELECT band::INT AS band, count(label) AS ratings, count(*) FILTER (label = 'Neutral') AS called_neutral,
            count(*) FILTER (label = rated_polarity) AS correct
        FROM range(9) t(band) LEFT JOIN labelled USING (band) GROUP BY ALL)""",
    "SELECT *, row_number() OVER (ORDER BY correct DESC, band) = 1 AS is_best FROM trials",
)
