"""Record schemas, field names and constants shared by the jobs."""

# One line of the event feed, with its sequence number, arrival time and originating account.
FEED_EVENT = "seq BIGINT, feed_time TIMESTAMP, did STRING, value STRING"

# One topic message. `value` is UTF-8 JSON and `msg_key` is null.
MESSAGE = "message_id BIGINT, msg_partition INT, appended_at TIMESTAMP, msg_key BINARY, value BINARY"

# JSON fields of the raw and scored topics, in serialization order.
RAW_POST_FIELDS = ("text", "created_at")
SCORE_FIELDS = ("polarity_v", "polarity", "subjectivity_v", "subjectivity")
SCORED_POST_FIELDS = ("text", "ts", *SCORE_FIELDS)

# One stored post: `*_cat` are tags to filter and group by, `*_val` are the scores.
POINT = (
    "point_id BIGINT, measurement STRING, polarity_cat STRING, subjectivity_cat STRING, "
    "polarity_val DOUBLE, subjectivity_val DOUBLE, text STRING, point_time TIMESTAMP, loaded_at TIMESTAMP"
)
TAGS = ("polarity_cat", "subjectivity_cat")
POINT_FIELDS = (
    "measurement",
    *TAGS,
    "polarity_val",
    "subjectivity_val",
    "text",
    "point_time",
)

# The unique key of a point in a time-series database.
POINT_KEY_COLUMNS = ("measurement", *TAGS, "point_time")

# Lexicon values are in thousandths. Opinion words have both scores; intensifiers have a multiplier.
LEXICON = "word STRING, polarity INT, subjectivity INT, intensity INT"
RATED_POST = "rating_id BIGINT, rated_at TIMESTAMP, text STRING, polarity STRING, subjectivity STRING"
WATCH_TERM = "term_id BIGINT, keyword STRING, lang STRING"
SAVED_SEARCH = "search_id BIGINT, search_text STRING, polarity STRING"

# Feed collection names for posts and likes.
POST_COLLECTION = "app.bsky.feed.post"
LIKE_COLLECTION = "app.bsky.feed.like"

# Sentiment labels.
POSITIVE, NEUTRAL, NEGATIVE = POLARITY_LABELS = ("Positive", "Neutral", "Negative")
SUBJECTIVE, OBJECTIVE = SUBJECTIVITY_LABELS = ("Subjective", "Objective")
LABELS = {"polarity": POLARITY_LABELS, "subjectivity": SUBJECTIVITY_LABELS}

# Job defaults: post filters, measurement name and allowed lateness.
KEYWORD = "NBA"
LANGUAGE = "en"
MEASUREMENT = "social_post"
ALLOWED_LATENESS = "10 seconds"
