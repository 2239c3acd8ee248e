"""Batch tests for the ingest, enrich and load stages. The malformed lines and messages are synthetic."""

from datetime import datetime

from pyspark.sql import functions as F

from moodstream.operators import feed, stages
from moodstream.operators.points import validate_messages, load_stats
from moodstream.schemas import FEED_EVENT, MESSAGE, POINT_FIELDS
from tests.building import (
    NOON,
    address,
    commit_line,
    make_df,
    like_line,
    make_message,
    post_line,
)
from tests.comparing import collect_sorted_rows


def events(spark, lines):
    return make_df(
        spark, FEED_EVENT, [(seq, NOON, "fan", line) for seq, line in enumerate(lines)]
    )


def messages(spark, values):
    return make_df(
        spark,
        MESSAGE,
        [make_message(message_id, value) for message_id, value in enumerate(values)],
    )


def collect_message_values(df):
    return [bytes(row.value).decode() for row in df.orderBy("message_id").collect()]


def test_ingest_keeps_new_english_posts_containing_keyword(spark):
    lines = [
        post_line("NBA tonight"),
        post_line("loyal fanbase"),
        post_line("see https://example.com/nba"),
        post_line("[nba]", langs=["es", "en"]),
        post_line("nba", reply="of the wrong shape"),
        post_line("xBA").replace("xBA", "\\u004eBA"),
        commit_line({"text": "nba", "langs": ["en"]}, collection=None),
    ]
    assert stages.ingest(events(spark, lines)).count() == len(lines)


def test_ingest_filters_out_non_matching_and_malformed_events(spark):
    valid_line = post_line("nba")
    lines = [
        *(
            post_line(text, note="nba")
            for text in ("soccer", None, {"a": "nba"}, ["nba"])
        ),
        *(
            post_line("nba", langs=langs)
            for langs in (["en-US"], ["EN"], [], None, "en", [["en"]])
        ),
        *(
            post_line("nba", operation=operation)
            for operation in ("update", "delete", None)
        ),
        commit_line(
            {"text": "nba", "langs": ["en"]}, collection="app.bsky.feed.repost"
        ),
        valid_line.replace('"commit",', '"identity",'),
        valid_line.replace("text", "Text"),
        valid_line.replace('"', "'"),
        valid_line[:-1],
        valid_line + valid_line,
        f"[{valid_line}]",
        None,
    ]
    assert collect_message_values(stages.ingest(events(spark, lines))) == []


def test_ingest_supports_custom_keyword_and_language(spark):
    lines = [
        post_line('Quel "ÉTÉ"', langs=["fr"]),
        post_line('"été"'),
        post_line("nba", langs=["fr"]),
    ]
    assert collect_sorted_rows(
        stages.ingest(events(spark, lines), '"été"', "fr").select("message_id")
    ) == [(0,)]


def test_raw_messages_contain_only_unmodified_text_and_created_at(spark):
    lines = [
        post_line("nba\n http://x", createdAt="junk"),
        post_line("nba"),
        post_line("nba", createdAt=17),
    ]
    assert collect_message_values(stages.ingest(events(spark, lines))) == [
        '{"text":"nba\\n http://x","created_at":"junk"}',
        '{"text":"nba","created_at":null}',
        '{"text":"nba","created_at":"17"}',
    ]


def test_likes_reference_liked_post_address(spark):
    post_address = address("star", "k1")
    lines = [
        like_line(post_address),
        like_line(None),
        like_line(post_address).replace("create", "delete"),
        post_line("nba"),
    ]
    likes_df = feed.extract_keyword_posts_and_likes(events(spark, lines)).filter(
        "text IS NULL"
    )
    assert collect_sorted_rows(likes_df.select("seq", "address")) == [(0, post_address)]


def test_scored_messages_contain_six_fields_in_order(spark, scorer):
    raw_payload = {
        "text": "not\ngood http://x",
        "created_at": "2024-12-01T12:00:00.123456+02:00",
        "unknown": 1,
    }
    assert collect_message_values(
        stages.enrich(messages(spark, [raw_payload]), scorer)
    ) == [
        '{"text":"not good ","ts":"2024-12-01T10:00:00.123Z",'
        '"polarity_v":-0.3,"polarity":"Negative","subjectivity_v":0.5,"subjectivity":"Subjective"}'
    ]


def test_enrich_drops_only_messages_without_scorable_text(spark):
    invalid_payloads = [
        None,
        b"",
        b"[]",
        b'{"text":"\xff"}',
        {},
        {"text": None},
        {"Text": "x"},
        {"text": "http://only"},
    ]
    valid_payloads = [
        {"text": "  "},
        {"text": 12, "created_at": 1733047200},
        {"text": ["a", True]},
    ]
    posts_df = stages.prepare_posts_for_scoring(
        messages(spark, invalid_payloads + valid_payloads)
    ).select("text", "ts")
    assert collect_sorted_rows(posts_df) == [
        (" ", NOON),
        ("12", NOON),
        ('["a",true]', NOON),
    ]


def test_missing_event_time_can_fall_back_to_current_timestamp(spark):
    posts_df = stages.prepare_posts_for_scoring(
        messages(spark, [{"text": "x"}]), F.current_timestamp()
    )
    assert (
        0
        <= posts_df.select(
            F.unix_seconds(F.current_timestamp()) - F.unix_seconds("ts")
        ).first()[0]
        <= 1
    )


def test_load_defaults_missing_fields_and_preserves_provided_values(spark):
    payloads = [
        {},
        {"text": None, "polarity": None, "subjectivity": None, "ts": ""},
        {
            "polarity_v": "0.5",
            "subjectivity_v": 7,
            "text": 1.5,
            "polarity": "meh",
            "ts": "2024-12-01T10:00:00+02:00",
        },
    ]
    points_df, rejects_df = stages.load(messages(spark, payloads))
    default_row = ("social_post", "Neutral", "Objective", 0.0, 0.0, "", NOON)
    populated_row = (
        "social_post",
        "meh",
        "Objective",
        0.5,
        7.0,
        "1.5",
        datetime(2024, 12, 1, 8),
    )
    assert collect_sorted_rows(points_df.select(*POINT_FIELDS)) == [
        default_row,
        default_row,
        populated_row,
    ]
    assert rejects_df.isEmpty()


def test_load_rejects_invalid_messages_with_first_error_and_original_bytes(spark):
    payloads_by_error = {
        "bad_json": [
            None,
            b"",
            b'{"text":',
            b'{"text":"\xff"}',
            b"{} x",
            b'{"polarity_v":NaN}',
        ],
        "not_object": [b"[1]", b"null", b'"text"'],
        "bad_polarity": [
            b'{"polarity_v":1e999}',
            *(
                {"polarity_v": score, "ts": "junk"}
                for score in (None, "", "high", "0,5", "1d", "NaN", [1], True)
            ),
        ],
        "bad_subjectivity": [{"subjectivity_v": None, "ts": "junk"}],
        "bad_time": [{"ts": ts} for ts in ("junk", 1733047200, "2025-02-30", " ")],
    }
    cases = [
        (error, payload)
        for error, payloads in payloads_by_error.items()
        for payload in payloads
    ]
    points_df, rejects_df = stages.load(
        messages(spark, [payload for _, payload in cases])
    )
    assert points_df.isEmpty()
    rejected_rows = rejects_df.orderBy("message_id").select("error", "value").collect()
    assert [tuple(row) for row in rejected_rows] == [
        (error, make_message(0, payload)[-1]) for error, payload in cases
    ]


def test_load_stats_preview_last_accepted_text(spark):
    validated_df = validate_messages(
        messages(
            spark, [{"text": "first"}, {"text": "x" * 40}, {"text": "no", "ts": "junk"}]
        )
    )
    assert collect_sorted_rows(load_stats(validated_df)) == [(2, 1, "x" * 30 + "...")]


def test_feed_to_points_matches_staged_pipeline(spark, scorer, awkward):
    events_df = spark.read.parquet(str(awkward / "feed_events.parquet"))
    staged_df, rejects_df = stages.load(stages.enrich(stages.ingest(events_df), scorer))
    columns = ["point_id", "loaded_at", *POINT_FIELDS]
    direct_rows = collect_sorted_rows(
        stages.feed_to_points(events_df, scorer).select(columns)
    )
    assert len(direct_rows) > 50
    assert direct_rows == collect_sorted_rows(staged_df.select(columns))
    assert rejects_df.isEmpty()
