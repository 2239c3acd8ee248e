"""DuckDB reference queries for the audience reports."""

from moodstream.plans.shared_sql import FEED, SCORED_FEED, build_query

ACCOUNT_SENTIMENT = build_query(
    SCORED_FEED,
    """SELECT did, count(*) AS posts, count(*) / sum(count(*)) OVER () AS post_share,
        count(DISTINCT date_trunc('hour', feed_time)) AS active_hours, count(DISTINCT text) AS distinct_texts,
        avg(polarity_v) AS avg_polarity, arg_max(polarity, seq) AS last_polarity
    FROM unique_posts WHERE did IS NOT NULL GROUP BY did""",
)

ACCOUNT_WEIGHTED_SENTIMENT = build_query(
    SCORED_FEED,
    """weighed AS (
        SELECT date_trunc('hour', ts) AS hour_start, did, polarity_v::DOUBLE AS score,
            count(*) OVER (PARTITION BY hour_start, did) AS own
        FROM unique_posts WHERE did IS NOT NULL)""",
    """SELECT hour_start, count(*) AS posts, count(DISTINCT did) AS accounts, avg(score) AS avg_by_post,
        sum(score / own) / count(DISTINCT did) AS avg_by_account, max(own) / count(*) AS top_share
    FROM weighed GROUP BY hour_start""",
)

LIKE_WEIGHTED_SENTIMENT = build_query(
    SCORED_FEED,
    """liked AS (
        SELECT *, (SELECT count(DISTINCT l.did) FROM likes l WHERE l.subject_uri = p.address) AS likers
        FROM unique_posts p)""",
    """SELECT date_trunc('hour', ts) AS hour_start, count(*) AS posts, sum(likers)::BIGINT AS likes,
        sum(polarity_v::DOUBLE * (1 + likers)) / sum(1 + likers) AS weighted_polarity
    FROM liked GROUP BY ALL""",
)

REPLY_SENTIMENT_SHIFT = build_query(
    SCORED_FEED,
    "parents AS (SELECT address, arg_min(polarity, seq) AS parent_polarity FROM unique_posts GROUP BY address)",
    """SELECT parent_polarity, r.polarity AS reply_polarity, count(DISTINCT r.seq) AS replies,
        count(DISTINCT r.seq) / sum(count(DISTINCT r.seq)) OVER (PARTITION BY parent_polarity) AS reply_share
    FROM scored r JOIN parents p ON r.parent_uri = p.address GROUP BY 1, 2""",
)

REPLY_THREAD_SENTIMENT = build_query(
    SCORED_FEED,
    """nodes AS MATERIALIZED (
        SELECT * FROM scored WHERE address IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY address ORDER BY seq) = 1)""",
    """descent AS (
        SELECT seq AS root_seq, 0 AS level, address, did, polarity_v FROM nodes n
        WHERE NOT EXISTS (SELECT 1 FROM nodes parent WHERE parent.address = n.parent_uri)
        UNION ALL
        SELECT d.root_seq, d.level + 1, n.address, n.did, n.polarity_v
        FROM descent d JOIN nodes n ON n.parent_uri = d.address)""",
    """SELECT root_seq, count(*) AS posts, count(DISTINCT did) AS accounts, max(level) AS depth,
        avg(polarity_v) AS avg_polarity
    FROM descent GROUP BY root_seq HAVING count(*) >= 2""",
)


def _page_rank_step(step: int) -> str:
    return f"""
    ranks_{step + 1} AS MATERIALIZED (
        SELECT a.did, a.replies_sent, a.replies_received, a.n,
            0.15 / a.n + 0.85 * (coalesce(f.amount, 0) + sum(if(a.replies_sent = 0, a.influence, 0)) OVER () / a.n)
                AS influence
        FROM ranks_{step} a LEFT JOIN (
            SELECT target, sum(influence / replies_sent) AS amount
            FROM links JOIN ranks_{step} ON did = source GROUP BY target) f ON f.target = a.did)"""


ACCOUNT_INFLUENCE = build_query(
    FEED,
    """links AS MATERIALIZED (
        SELECT DISTINCT seq, did AS source, split_part(parent_uri, '/', 3) AS target
        FROM kept WHERE parent_uri LIKE 'at://%/%' AND target <> '' AND target <> source)""",
    """ranks_0 AS MATERIALIZED (
        SELECT did, count(*) FILTER (sends) AS replies_sent, count(*) FILTER (NOT sends) AS replies_received,
            count(*) OVER () AS n, 1 / count(*) OVER () AS influence
        FROM (SELECT unnest([source, target]) AS did, unnest([true, false]) AS sends FROM links) GROUP BY did)""",
    *map(_page_rank_step, range(20)),
    "SELECT did, replies_sent, replies_received, influence FROM ranks_20",
)

# Exact counts that the active accounts report approximates.
EXACT_ACTIVE_ACCOUNTS = build_query(
    FEED,
    """periods AS (
        SELECT did, unnest(['hour', 'day', 'all']) AS grain,
            unnest([date_trunc('hour', feed_time), date_trunc('day', feed_time)::TIMESTAMP, NULL]) AS period_start
        FROM kept WHERE did IS NOT NULL)""",
    "SELECT grain, period_start, count(*) AS deliveries, count(DISTINCT did) AS accounts FROM periods GROUP BY ALL",
)
