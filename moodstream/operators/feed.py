"""Parse feed events into posts and likes. All transforms are row-wise (no shuffle) and preserve other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions import json_values
from moodstream.functions.once import let, with_columns_once
from moodstream.functions.text import contains_keyword, preview
from moodstream.schemas import KEYWORD, LANGUAGE, LIKE_COLLECTION, POST_COLLECTION

# Schema of the event fields used by the jobs. The parser skips all other fields.
EVENT_FIELDS = """
    kind: string,
    commit: struct<
        operation: string,
        collection: string,
        rkey: string,
        record: struct<
            text: string,
            langs: array<string>,
            createdAt: string,
            reply: struct<parent: struct<uri: string>>,
            subject: struct<uri: string>>>"""

_ENVELOPE_FIELDS = (
    "kind",
    "operation",
    "collection",
    "rkey",
    "langs",
    "parent_uri",
    "subject_uri",
)


def decode_feed(events: DataFrame) -> DataFrame:
    """Replace `value` with the parsed `kind`, `operation`, `collection` and `record` columns.

    All four are null unless the value is a valid JSON object.
    """
    return (
        with_columns_once(events, event=_parse_event())
        .select("*", "event.*")
        .drop("value", "event")
    )


def drop_malformed(decoded: DataFrame) -> DataFrame:
    """Drop events that are not JSON objects."""
    return decoded.filter(F.col("record").isNotNull())


def in_collection(names: Sequence[str] = (POST_COLLECTION,)) -> Column:
    """Match events in the given collections. A null collection also matches, as the feed already filtered it."""
    return F.col("collection").isNull() | F.col("collection").isin(*names)


def filter_collection(
    decoded: DataFrame, names: Sequence[str] = (POST_COLLECTION,)
) -> DataFrame:
    """Keep events in the given collections (posts by default)."""
    return decoded.filter(in_collection(names))


def filter_operations(decoded: DataFrame, *operations: str) -> DataFrame:
    """Keep commit events with one of the given operations."""
    return decoded.filter(
        (F.col("kind") == "commit") & F.col("operation").isin(*operations)
    )


def filter_creates(decoded: DataFrame) -> DataFrame:
    """Keep `create` commits, ignoring updates and deletes."""
    return filter_operations(decoded, "create")


def extract_record(decoded: DataFrame) -> DataFrame:
    """Flatten `record` into `rkey`, `text`, `langs`, `created_at`, `parent_uri` and `subject_uri`.

    `text` and `rkey` are null unless they are strings, `langs` holds the declared languages and may
    be empty, and `created_at` is the unparsed client timestamp.
    """
    return decoded.select("*", "record.*").drop("record")


def filter_keyword(posts: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Keep posts whose raw text contains the keyword (case-insensitive), even inside a word or URL."""
    return posts.filter(contains_keyword(F.col("text"), keyword))


def has_language(lang: str) -> Column:
    """Match posts that declare this exact language tag; `en-US` does not match `en`."""
    return F.array_contains("langs", lang)


def filter_language(posts: DataFrame, lang: str = LANGUAGE) -> DataFrame:
    """Keep posts that declare the given language."""
    return posts.filter(has_language(lang))


def is_keyword_post(keyword: str = KEYWORD, lang: str = LANGUAGE) -> Column:
    """Match records that pass both the keyword and language filters."""
    return F.coalesce(
        contains_keyword(F.col("text"), keyword) & has_language(lang), F.lit(False)
    )


def to_raw_posts(posts: DataFrame) -> DataFrame:
    """Drop all event fields except `text` and `created_at`."""
    return posts.drop(*_ENVELOPE_FIELDS)


def extract_new_posts(events: DataFrame) -> DataFrame:
    """Return all newly created posts with non-null text, regardless of keyword or language.

    Most feed events are likes or other events without text, so those are filtered out before parsing.
    """
    return _parse_posts(
        events.filter(json_values.may_contain(F.col("value"), "text", any_case=False))
    )


def extract_keyword_posts(
    events: DataFrame, keyword: str = KEYWORD, lang: str | None = LANGUAGE
) -> DataFrame:
    """Return new posts that match the keyword and language. Pass `lang=None` to accept any language.

    Lines without the keyword are filtered out before parsing.
    """
    posts = filter_keyword(
        _parse_posts(events.filter(json_values.may_contain(F.col("value"), keyword))),
        keyword,
    )
    return posts if lang is None else filter_language(posts, lang)


def extract_keyword_posts_and_likes(
    events: DataFrame, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Extract new keyword posts and all new likes in one pass, with the post URI as `address`. Likes have null text."""
    raw_json = F.col("value")
    is_like = F.col("collection").eqNullSafe(LIKE_COLLECTION)
    is_candidate = json_values.may_contain(
        raw_json, LIKE_COLLECTION, any_case=False
    ) | json_values.may_contain(raw_json, keyword)
    records = extract_record(filter_creates(decode_feed(events.filter(is_candidate))))
    is_matching_post = in_collection() & is_keyword_post(keyword, lang)
    matched = records.filter(
        F.when(is_like, F.col("subject_uri").isNotNull()).otherwise(is_matching_post)
    )
    uri = F.when(is_like, F.col("subject_uri")).otherwise(post_uri())
    return matched.withColumns(
        {"address": uri, "text": F.when(~is_like, F.col("text"))}
    ).drop(*_ENVELOPE_FIELDS)


def extract_post_changes(events: DataFrame) -> DataFrame:
    """Return post create, update and delete events that have an account DID and a record key."""
    commits = filter_operations(
        filter_collection(decode_feed(events)), "create", "update", "delete"
    )
    return extract_record(commits).filter(
        F.col("did").isNotNull() & F.col("rkey").isNotNull()
    )


def post_uri() -> Column:
    """Build the post URI referenced by likes and replies, aliased as `address`. Null if `did` or `rkey` is null."""
    return F.concat(F.lit("at://"), "did", F.lit(f"/{POST_COLLECTION}/"), "rkey").alias(
        "address"
    )


def account_from_uri(uri: Column) -> Column:
    """Extract the account from an `at://` URI, or null if there is none."""
    return F.nullif(F.regexp_extract(uri, r"\Aat://([^/]+)/", 1), F.lit(""))


def deduplicate_events(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `seq` and the given columns, and deduplicate replayed events. Only those columns are shuffled."""
    return df.select("seq", *columns).distinct()


def build_ingest_log(posts: DataFrame, length: int = 40) -> DataFrame:
    """Return one log row per ingested post, with its sequence number, arrival time and a text preview."""
    return posts.select(
        "seq", "feed_time", preview(F.col("text"), length).alias("preview")
    )


def _parse_posts(events: DataFrame) -> DataFrame:
    return (
        events.transform(decode_feed)
        .transform(drop_malformed)
        .transform(filter_collection)
        .transform(filter_creates)
        .transform(extract_record)
        .filter(F.col("text").isNotNull())
    )


def _parse_event() -> Column:
    raw_json = F.col("value")

    def flatten_event(event: Column) -> Column:
        commit = event["commit"]
        raw_record = commit["record"]
        record = F.struct(
            json_values.string_or_null(commit["rkey"], raw_json, "commit.rkey").alias(
                "rkey"
            ),
            json_values.string_or_null(
                raw_record["text"], raw_json, "commit.record.text"
            ).alias("text"),
            json_values.filter_string_elements(
                raw_record["langs"], raw_json, "commit.record.langs"
            ).alias("langs"),
            json_values.preserve_number_format(
                raw_record["createdAt"], raw_json, "commit.record.createdAt"
            ).alias("created_at"),
            raw_record["reply"]["parent"]["uri"].alias("parent_uri"),
            raw_record["subject"]["uri"].alias("subject_uri"),
        )
        return F.struct(
            event["kind"].alias("kind"),
            commit["operation"].alias("operation"),
            commit["collection"].alias("collection"),
            F.when(event.isNotNull(), record).alias("record"),
        )

    return let(json_values.parse_object(raw_json, EVENT_FIELDS), flatten_event)
