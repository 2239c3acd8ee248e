"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries validate the Spark jobs, so they use an independent implementation wherever possible:
plain joins, whole-table windows and recursion, where the jobs use arrays and iteration.
They read the recording's tables by name, and all timestamps are timezone-naive UTC.
"""

NOW = "TIMESTAMP '2025-05-01 03:00:00'"
YESTERDAY = "DATE '2025-04-30'"


def build_query(*parts: str) -> str:
    """Build a query from any number of CTEs and a final SELECT."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_timestamp(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}') THEN try_cast({text} || '-01-01' AS TIMESTAMP)
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
            THEN try_cast({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN {to_utc(f"try_cast({text} AS TIMESTAMPTZ)")}
    END"""


def event_time(text: str, fallback: str) -> str:
    return f"date_trunc('millisecond', coalesce({parse_timestamp(text)}, {fallback}))"


def clean_text(text: str) -> str:
    return rf"regexp_replace(regexp_replace({text}, 'http[^ \t\n\x0B\f\r]+', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')"


def words(text: str) -> str:
    return rf"[lower(w) FOR w IN regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{Nd}}]+')]"


def matches_search(text: str, label: str) -> str:
    """Build a predicate that checks whether a text and its polarity label match the saved search `q`."""
    terms = words("q.search_text")
    return f"len({terms}) > 0 AND list_has_all({words(text)}, {terms}) AND coalesce(q.polarity, {label}) = {label}"


def tokens(text: str) -> str:
    return f"regexp_extract_all(replace(lower({text}), chr(8217), ''''), '[a-z]+(?:''[a-z]+)?')"


def is_negator(token: str) -> str:
    return f"coalesce({token} IN ('no', 'not', 'never') OR {token} LIKE '%n''t', false)"


def scored(source: str) -> str:
    """Build the `scored` CTE: the rows of `source` with lexicon scores and labels for their `text`."""
    return f"""
    to_score AS MATERIALIZED (SELECT * FROM {source}),
    text_tokens AS (
        SELECT text, unnest(list) AS token, generate_subscripts(list, 1) AS place
        FROM (SELECT DISTINCT text, {tokens("text")} AS list FROM to_score)),
    token_contexts AS (
        SELECT text, token, lag(token, 1) OVER w AS back_one, lag(token, 2) OVER w AS back_two
        FROM text_tokens WINDOW w AS (PARTITION BY text ORDER BY place)),
    text_hits AS (
        SELECT c.text,
            if(i.intensity IS NULL, o.polarity * 1000, least(greatest(o.polarity * i.intensity, -1000000), 1000000))
                * if({is_negator("back_one")} OR (i.intensity IS NOT NULL AND {is_negator("back_two")}), -0.5, 1) AS p,
            if(i.intensity IS NULL, o.subjectivity * 1000,
                least(greatest(o.subjectivity * i.intensity, 0), 1000000)) AS s
        FROM token_contexts c
        JOIN lexicon o ON o.word = c.token AND o.polarity IS NOT NULL AND o.subjectivity IS NOT NULL
        LEFT JOIN lexicon i ON i.word = c.back_one),
    text_means AS (
        SELECT text, sum(p)::DOUBLE / (count(*) * 1e6) AS p, sum(s)::DOUBLE / (count(*) * 1e6) AS s
        FROM text_hits GROUP BY text),
    scored AS (
        SELECT t.*,
            coalesce(m.p, 0)::FLOAT AS polarity_v,
            CASE sign(polarity_v) WHEN 1 THEN 'Positive' WHEN 0 THEN 'Neutral' ELSE 'Negative' END AS polarity,
            coalesce(m.s, 0)::FLOAT AS subjectivity_v,
            if(subjectivity_v >= 0.5, 'Subjective', 'Objective') AS subjectivity
        FROM to_score t LEFT JOIN text_means m USING (text))"""


# `stored` holds all recorded points and `points` only the main measurement; `p` and `s` are the finite scores.
POINTS = f"""
    stored AS (
        SELECT * REPLACE ({to_utc("point_time")} AS point_time, {to_utc("loaded_at")} AS loaded_at),
            if(isfinite(polarity_val), polarity_val, NULL) AS p,
            if(isfinite(subjectivity_val), subjectivity_val, NULL) AS s
        FROM post_points),
    points AS (SELECT * FROM stored WHERE measurement = 'social_post')"""

TAGGED_POINTS = rf"""{POINTS},
    tagged AS (
        SELECT *, unnest(list_distinct(
            [lower(h) FOR h IN regexp_extract_all(text, '#([\p{{L}}\p{{Nd}}_]+)', 1)])) AS hashtag
        FROM points)"""

POINT_WORDS = f"""{POINTS},
    point_words AS (
        SELECT point_id, polarity_cat, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size
        FROM (SELECT point_id, polarity_cat, {words("text")} AS list FROM points))"""

SEARCH_WORDS = f"""
    search_words AS (
        SELECT search_id, polarity, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size
        FROM (SELECT search_id, polarity, {words("search_text")} AS list FROM saved_searches))"""

SEARCH_HITS = f"""{POINT_WORDS}, {SEARCH_WORDS},
    hit_ids AS (
        SELECT search_id, point_id
        FROM search_words q JOIN point_words t USING (word)
        WHERE q.polarity IS NULL OR q.polarity = t.polarity_cat
        GROUP BY search_id, point_id, q.size HAVING count(DISTINCT q.place) = q.size),
    hits AS (SELECT * FROM hit_ids JOIN points USING (point_id))"""

# `feed` holds all parsed events including redeliveries, `posts` the new posts and `kept` the English keyword matches.
FEED = f"""
    feed_json AS MATERIALIZED (
        SELECT seq, {to_utc("feed_time")} AS feed_time, did, if(json_valid(value), value, NULL) AS j FROM feed_events),
    feed AS MATERIALIZED (
        SELECT seq, feed_time, did,
            coalesce(json_type(j) = 'OBJECT', false) AS is_object,
            j ->> '$.kind' AS kind,
            j ->> '$.commit.operation' AS operation,
            coalesce(j ->> '$.commit.collection', 'app.bsky.feed.post') AS collection,
            if(json_type(j, '$.commit.rkey') = 'VARCHAR', j ->> '$.commit.rkey', NULL) AS rkey,
            'at://' || did || '/app.bsky.feed.post/' || rkey AS address,
            if(json_type(j, '$.commit.record.text') = 'VARCHAR', j ->> '$.commit.record.text', NULL) AS text,
            [json_extract_string(e, '$') FOR e IN json_extract(j, '$.commit.record.langs[*]')
                IF json_type(e) = 'VARCHAR'] AS langs,
            j ->> '$.commit.record.createdAt' AS created_at,
            j ->> '$.commit.record.reply.parent.uri' AS parent_uri,
            j ->> '$.commit.record.subject.uri' AS subject_uri,
            contains(lower(text), 'nba') AS has_keyword,
            coalesce(list_contains(langs, 'en'), false) AS in_english
        FROM feed_json),
    creations AS (SELECT * FROM feed WHERE kind = 'commit' AND operation = 'create'),
    likes AS (SELECT DISTINCT * FROM creations WHERE collection = 'app.bsky.feed.like'),
    posts AS (SELECT * FROM creations WHERE collection = 'app.bsky.feed.post' AND text IS NOT NULL),
    kept AS (SELECT * FROM posts WHERE has_keyword AND in_english)"""

# `scored` holds all posts including redeliveries and `delivered` those that become points.
# `unique_posts` deduplicates `delivered`.
SCORED_FEED = f"""{FEED},
    cleaned_posts AS (
        SELECT * REPLACE ({clean_text("text")} AS text), text AS raw_text, {event_time("created_at", "feed_time")} AS ts
        FROM posts),
    {scored("cleaned_posts")},
    delivered AS (SELECT * FROM scored WHERE has_keyword AND in_english AND text <> ''),
    unique_posts AS (SELECT DISTINCT * FROM delivered)"""


def _topic_ctes(table: str) -> str:
    return f"""
    topic_text AS MATERIALIZED (
        SELECT message_id, msg_partition, {to_utc("appended_at")} AS appended_at, try(decode(value)) AS body FROM {table}),
    topic AS MATERIALIZED (SELECT * EXCLUDE (body), if(json_valid(body), body, NULL) AS j FROM topic_text)"""


RAW_POSTS = f"""{_topic_ctes("raw_messages")},
    raw_posts AS (
        SELECT * EXCLUDE (j), j ->> '$.text' AS text, j ->> '$.created_at' AS created_at
        FROM topic WHERE json_type(j) = 'OBJECT')"""

ENRICHED = f"""{RAW_POSTS},
    cleaned_posts AS (
        SELECT message_id, appended_at, {clean_text("text")} AS text, {event_time("created_at", "appended_at")} AS ts
        FROM raw_posts),
    {scored("cleaned_posts WHERE text <> ''")}"""

# `checked` holds each scored message with its validation error, if any, and `loaded` the points from valid messages.
LOADED = f"""{_topic_ctes("scored_messages")},
    message_fields AS (
        SELECT *, j ->> '$.ts' AS claimed,
            try_cast(j ->> '$.polarity_v' AS DOUBLE) AS p, try_cast(j ->> '$.subjectivity_v' AS DOUBLE) AS s
        FROM topic),
    checked AS (
        SELECT message_id, msg_partition, appended_at, 'social_post' AS measurement,
            coalesce(j ->> '$.polarity', 'Neutral') AS polarity_cat,
            coalesce(j ->> '$.subjectivity', 'Objective') AS subjectivity_cat,
            coalesce(p, 0) AS polarity_val, coalesce(s, 0) AS subjectivity_val,
            coalesce(j ->> '$.text', '') AS text,
            coalesce({parse_timestamp("claimed")}, appended_at) AS point_time,
            CASE
                WHEN j IS NULL THEN 'bad_json'
                WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
                WHEN json_exists(j, '$.polarity_v') AND NOT coalesce(isfinite(p), false) THEN 'bad_polarity'
                WHEN json_exists(j, '$.subjectivity_v') AND NOT coalesce(isfinite(s), false) THEN 'bad_subjectivity'
                WHEN claimed <> '' AND ({parse_timestamp("claimed")}) IS NULL THEN 'bad_time'
            END AS error
        FROM message_fields),
    loaded AS (SELECT * FROM checked WHERE error IS NULL)"""

POINT_COLUMNS = "measurement, polarity_cat, subjectivity_cat, polarity_val, subjectivity_val, text, point_time"
