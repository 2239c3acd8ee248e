"""Boundary tests for each report rule, using small inputs and hand-calculated expected results."""

import math

import pytest

from moodstream.plans import audience, audits, dashboards, scoring, search, subjects
from moodstream.sources.recording import SCHEMAS
from tests.building import (
    LEXICON_ROWS,
    address,
    at,
    like_line,
    make_message,
    point,
    post_line,
    write_table,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

# Scores of 0.5 and -0.25 are exactly representable in float32.
LEXICON = [*LEXICON_ROWS, ("up", 500, 500, None), ("down", -250, 500, None)]


@pytest.fixture
def check(spark, tmp_path):
    def assert_report_output(report, columns, expected, **tables):
        for name, rows in {"lexicon": LEXICON, **tables}.items():
            write_table(tmp_path / f"{name}.parquet", SCHEMAS[name], rows)
        assert_same_rows(
            collect_sorted_rows(report(spark, str(tmp_path)).select(columns.split())),
            expected,
        )

    return assert_report_output


def events(*deliveries):
    return [(seq, at(seq), did, line) for seq, (did, line) in enumerate(deliveries)]


def test_retracted_post_sentiment_uses_original_score_and_latest_status(check):
    changes = [
        ("nba up", "stays", "create"),
        ("nba down", "edited", "create"),
        ("nba up", "edited", "update"),
        ("nba up", "revived", "create"),
        ("", "revived", "delete"),
        ("other", "revived", "update"),
        ("nba down", "gone", "create"),
        ("", "gone", "delete"),
        ("other", "never ingested", "create"),
        ("nba up", "never ingested", "update"),
    ]
    feed = events(*(("fan", post_line(*change)) for change in changes))
    expected = [
        ("unchanged", 1, 0, 0.5),
        ("edited", 2, 1, 0.125),
        ("deleted", 1, 1, -0.25),
    ]
    check(
        audits.retracted_post_sentiment,
        "fate posts negative avg_polarity",
        expected,
        feed_events=feed + feed[:7],
    )


def test_collisions_require_same_tags_and_time_and_count_only_differing_texts_as_lost(
    check,
):
    colliding = [
        point(1, text="a"),
        point(2, text="a"),
        point(3, text="b"),
        point(4, tag=None),
        point(5, tag=None),
    ]
    unique = [
        point(6, at(0.001)),
        point(7, tag="Negative"),
        point(8, measurement="other"),
        point(9, at(hours=1)),
    ]
    check(
        audits.point_collisions,
        "points overwritten texts_lost",
        [(7, 3, 1)],
        post_points=colliding + unique,
    )


def test_gap_of_exactly_sixty_seconds_is_an_outage(check):
    feed = [
        (seq, at(second), None, None)
        for seq, second in enumerate([0, 60, 60, 119.999999])
    ]
    check(
        audits.feed_outages, "gap_start gap_us", [(at(0), 60_000_000)], feed_events=feed
    )


def test_ten_second_lag_is_on_time_and_one_hour_lag_is_late(check):
    timestamps = [
        *(
            at(-lag).isoformat()
            for lag in (-0.001, -0.0009, 10, 10.001, 3_600, 3_600.001)
        ),
        "",
        "1746014400",
    ]
    expected = [
        ("future", 1),
        ("on_time", 2),
        ("late", 2),
        ("stale", 1),
        ("missing", 1),
        ("invalid", 1),
    ]
    messages = [
        make_message(i, {"created_at": timestamp})
        for i, timestamp in enumerate(timestamps)
    ]
    check(audits.event_time_audit, "verdict messages", expected, raw_messages=messages)


def test_window_ending_at_watermark_is_dropped(check):
    points = [
        point(i, at(second), loaded=at(100))
        for i, second in enumerate([70, 60, 59, 9_000, 61])
    ]
    guarded = [
        (10, True, 1, 1),
        (60, True, 0, 0),
        (300, True, 0, 0),
        (3_600, True, 0, 0),
    ]
    expected = guarded + [
        (delay, False, late + 1, dropped + 1) for delay, _, late, dropped in guarded
    ]
    check(
        audits.watermark_loss_by_delay,
        "delay_seconds guarded behind dropped",
        expected,
        post_points=points,
    )


def test_score_range_is_inclusive_and_zero_is_neutral(check):
    points = [
        point(i, polarity=score)
        for i, score in enumerate([1.0, 1.001, 0.0, None, math.nan])
    ]
    expected = [
        (1, "out_of_range"),
        (2, "wrong_label"),
        (3, "missing_score"),
        (4, "out_of_range"),
    ]
    check(
        audits.label_score_mismatches, "point_id problem", expected, post_points=points
    )


def test_keyword_match_inside_url_has_null_word(check):
    feed = events(
        *(
            ("fan", post_line(text))
            for text in ["NBA nba fanbase", "#nba", "http://nba.example"]
        )
    )
    check(
        audits.keyword_match_audit,
        "word posts",
        [("nba", 2), ("fanbase", 1), (None, 1)],
        feed_events=feed * 2,
    )


def test_heatmap_puts_max_score_in_last_bin(check):
    points = [
        point(0, polarity=score)
        for score in (-1.0, -0.001, 0.874, 0.875, 1.0, 1.001, None)
    ]
    expected = [(-8, 0.2), (-1, 0.2), (6, 0.2), (7, 0.4)]
    check(
        dashboards.score_heatmap,
        "polarity_bin post_share",
        expected,
        post_points=points,
    )


def test_negative_episode_spans_midnight_and_ends_on_tied_counts(check):
    negative = [
        point(0, at(hours=12, minutes=minute), tag="Negative")
        for minute in (-5, 0, 5, 10, 20)
    ]
    points = [*negative, point(0, at(hours=12, minutes=9))]
    expected = [(at(42_900), at(43_500), 2)]
    check(
        dashboards.negative_mood_episodes,
        "episode_start episode_end posts",
        expected,
        post_points=points,
    )


def test_spike_requires_five_posts_and_over_three_times_the_thirty_minute_baseline(
    check,
):
    volumes = {0: 50, 30: 5, 31: 5, 100: 4}
    points = [
        point(0, at(minutes=minute))
        for minute, post_count in volumes.items()
        for _ in range(post_count)
    ]
    check(
        dashboards.volume_spikes,
        "window_start prior_posts",
        [(at(0), 0), (at(minutes=31), 5)],
        post_points=points,
    )


def test_moving_average_spans_fifteen_minutes_and_weights_posts_equally(check):
    points = [
        point(0, at(minutes=minute), score)
        for minute, score in [(0, 1.0)] * 3 + [(14, 0.0), (15, 0.5)]
    ]
    expected = [(3, 1.0), (4, 0.75), (2, 0.25)]
    check(
        dashboards.moving_average_sentiment,
        "span_posts moving_polarity",
        expected,
        post_points=points,
    )


def test_extreme_posts_break_ties_by_id(check):
    points = [
        point(i, polarity=score)
        for i, score in enumerate([0.5, 0.5, 0.5, 1.0, 1.5, 0.0, -1.0])
    ]
    check(
        dashboards.hourly_extreme_posts,
        "place point_id",
        [(1, 3), (2, 0), (3, 1), (1, 6)],
        post_points=points,
    )


def test_negative_associated_words_exclude_lift_of_exactly_one(check):
    negative = [
        point(0, text=text, tag="Negative")
        for text in ["even sour rare"] * 4 + ["even sour"]
    ]
    points = negative + [point(0, text="even", tag=None)] * 5
    check(
        subjects.words_behind_negativity,
        "word lift",
        [("sour", 6.0)],
        post_points=points,
    )


def test_trending_hashtag_must_exceed_previous_hour_count(check):
    points = [
        point(0, at(-1), text="#flat"),
        point(0, text="#flat #b #a #A"),
        point(0, text="#c"),
        point(0, text="#c"),
    ]
    expected = [
        (at(hours=-1), 1, "flat"),
        (at(0), 1, "c"),
        (at(0), 2, "a"),
        (at(0), 3, "b"),
    ]
    check(
        subjects.trending_hashtags,
        "hour_start place hashtag",
        expected,
        post_points=points,
    )


def test_ranked_search_breaks_ties_by_id_and_excludes_posts_without_tokens_from_corpus(
    check,
):
    points = [
        point(point_id, text=text)
        for point_id, text in zip((3, 2, 1, 0), ["go team", "team go", "no go", "?"])
    ]
    expected = [(1, 2, math.log(1.6)), (2, 3, math.log(1.6))]
    tables = {"post_points": points, "saved_searches": [(7, "TEAM team", None)]}
    check(search.ranked_search, "place point_id relevance", expected, **tables)


def test_accounts_are_weighted_equally_regardless_of_post_count(check):
    feed = events(
        *[("bot", post_line("nba up"))] * 3,
        ("fan", post_line("nba down")),
        (None, post_line("nba up")),
    )
    columns = "accounts avg_by_post avg_by_account top_share"
    check(
        audience.account_weighted_sentiment,
        columns,
        [(2, 0.3125, 0.125, 0.75)],
        feed_events=feed * 2,
    )


def test_likes_are_deduplicated_by_account_and_post(check):
    likes = [(did, like_line(address("fan", "a"))) for did in ("x", "x", "y", None)]
    feed = events(
        ("fan", post_line("nba up", "a")), ("fan", post_line("nba down", "b")), *likes
    )
    check(
        audience.like_weighted_sentiment,
        "likes weighted_polarity",
        [(2, 0.3125)],
        feed_events=feed,
    )


def test_reply_with_unknown_parent_becomes_thread_root(check):
    replies = [
        ("up", "a", "unknown"),
        ("down", "b", "a"),
        ("up", "c", "b"),
        ("", "d", "a"),
        ("up", "loop", "loop"),
    ]
    feed = events(
        *(
            ("fan", post_line(text, rkey, parent=address("fan", parent)))
            for text, rkey, parent in replies
        )
    )
    check(
        audience.reply_thread_sentiment,
        "root_seq posts depth avg_polarity",
        [(0, 4, 2, 0.1875)],
        feed_events=feed,
    )


def test_neutral_band_is_inclusive_and_tuning_prefers_narrowest_on_ties(check):
    ratings = [(0, at(0), "down", "Neutral", None), (1, at(0), "up", "Positive", None)]
    expected = [(band, 2 if 4 <= band < 8 else 1, band == 4) for band in range(9)]
    check(
        scoring.tune_neutral_band, "band correct is_best", expected, rated_posts=ratings
    )


def test_only_token_directly_after_negator_counts_as_negated(check):
    tables = {
        "lexicon": LEXICON[-2:],
        "post_points": [point(0, text="isn\u2019t UP, not so up"), point(1, text="up")],
    }
    check(
        scoring.lexicon_usage,
        "word uses posts after_negator",
        [("up", 3, 2, 1), ("down", 0, 0, 0)],
        **tables,
    )


def test_wrong_case_tags_are_unlabelled_and_running_net_carries_across_empty_hours(
    check,
):
    first_hour = [
        point(0, at(3_599), tag=tag)
        for tag in ("Positive", "Positive", "positive", None)
    ]
    points = [*first_hour, point(0, at(hours=5), tag="Negative")]
    expected = [(4, 2, 0.5, 2), (1, 0, -1.0, 1)]
    check(
        dashboards.hourly_label_shares,
        "posts unlabelled net_sentiment running_net",
        expected,
        post_points=points,
    )


def test_forward_fill_uses_only_finite_scores_within_24_hour_window(check):
    scores = {-541: 1.0, -538: 0.5, 0: math.nan, 899: -0.25, 900: 1.0}
    points = [point(0, at(minutes=minute), score) for minute, score in scores.items()]
    expected = (
        [(0, None, None)] * 2
        + [(1, 0.5, 0.5), (1, None, 0.5), (1, -0.25, -0.25)]
        + [(0, None, 0.5)] * 1_435
    )
    check(
        dashboards.minute_series_filled,
        "posts avg_polarity carried_polarity",
        expected,
        post_points=points,
    )


def test_cube_distinguishes_null_tag_from_total(check):
    by_tag = [(level, tag, 1) for level in (0, 1, 4, 5) for tag in ("Positive", None)]
    points = [point(0), point(1, tag=None)]
    expected = by_tag + [(level, None, 2) for level in (2, 3, 6, 7)]
    check(
        dashboards.sentiment_summary_cube,
        "rolled_up polarity_cat posts",
        expected,
        post_points=points,
    )


def test_latest_posts_are_strictly_before_now_and_break_ties_by_highest_id(check):
    points = [
        *map(point, range(11)),
        point(11, at(hours=15)),
        point(12, tag=None, text=None),
    ]
    expected = [(11 - rank, rank, "text...") for rank in range(1, 11)] + [
        (12, 1, "...")
    ]
    check(
        dashboards.latest_posts_per_series,
        "point_id place preview",
        expected,
        post_points=points,
    )


def test_day_over_day_compares_same_hour_of_previous_day(check):
    points = [
        point(0, at(hours=hour), score)
        for hour, score in [(0, 1.0), (0, 0.0), (24, -1.0), (25, 0.5)]
    ]
    expected = [(0, None, None), (2, 0.5, 0.5), (0, None, None)]
    check(
        dashboards.day_over_day_sentiment,
        "prior_posts prior_polarity volume_ratio",
        expected,
        post_points=points,
    )


def test_post_counts_once_per_case_sensitive_language_code(check):
    feed = events(
        *(
            ("fan", post_line("nba", langs=langs))
            for langs in (["en", "en", "fr"], ["EN"], "en", [1])
        )
    )
    expected = [("en", 1, 1), ("fr", 1, 1), ("EN", 1, 0), (None, 2, 0)]
    check(
        audits.keyword_posts_by_language,
        "lang posts kept_posts",
        expected,
        feed_events=feed * 2,
    )


def test_repeated_posts_require_exact_match_and_include_blank_text(check):
    points = [
        point(0, text=text) for text in ("go", "Go", "go ", " ", " ", None, None)
    ] + [point(0, at(1), text="go")]
    check(
        audits.repeated_posts_report,
        "text posts distinct_times",
        [("go", 2, 2), (" ", 2, 1)],
        post_points=points,
    )


def test_ingest_funnel_attributes_event_to_first_failed_filter(check):
    lines = {
        "malformed": "[]",
        "not_commit": "{}",
        "other_collection": like_line("nba"),
        "not_create": post_line(None, operation="update"),
        "no_text": post_line(["nba"]),
        "no_keyword": post_line("n b a", langs=["fr"]),
        "other_language": post_line("nba", langs=["en-US"]),
        "kept": post_line("fanbase"),
    }
    feed = events(*(("fan", line) for line in lines.values()))
    expected = [(outcome, 2, 1) for outcome in lines]
    check(
        audits.ingest_funnel,
        "outcome deliveries distinct_events",
        expected,
        feed_events=feed * 2,
    )


def test_account_sentiment_uses_cleaned_texts_and_latest_post(check):
    posts = [
        ("bot", "nba  up"),
        ("bot", "nba\nup"),
        ("bot", "nba down"),
        ("fan", "nba"),
        (None, "nba up"),
    ]
    feed = events(*((did, post_line(text)) for did, text in posts))
    columns = "did post_share distinct_texts avg_polarity last_polarity"
    expected = [("bot", 0.75, 2, 0.25, "Negative"), ("fan", 0.25, 1, 0.0, "Neutral")]
    check(audience.account_sentiment, columns, expected, feed_events=feed + feed[:1])


def test_unfiltered_replies_join_to_first_post_with_parent_uri(check):
    replies = [
        post_line(text, "b", parent=address("fan", "a"), langs=["fr"])
        for text in ["down"] * 3 + [""]
    ]
    feed = events(
        *(
            ("fan", line)
            for line in [post_line("nba up", "a"), post_line("nba down", "a"), *replies]
        )
    )
    expected = [("Positive", "Negative", 0.75), ("Positive", "Neutral", 0.25)]
    check(
        audience.reply_sentiment_shift,
        "parent_polarity reply_polarity reply_share",
        expected,
        feed_events=feed,
    )


def test_pagerank_treats_account_with_only_self_replies_as_dangling_node(check):
    feed = events(
        *(
            (did, post_line("nba", parent=address("star", "a")))
            for did in ("fan", "fan", "star", None)
        )
    )
    # Each iteration updates the fan's rank r to 0.075 + 0.425 * (1 - r), which converges to this fixed point.
    fixed_point = 0.5 / 1.425
    fan_rank = fixed_point + (0.5 - fixed_point) * 0.425**20
    expected = [("fan", 2, 0, fan_rank), ("star", 0, 2, 1 - fan_rank)]
    check(
        audience.account_influence,
        "did replies_sent replies_received influence",
        expected,
        feed_events=feed,
    )


def test_post_counts_for_each_matching_term_in_its_event_time_hour(check):
    feed = events(
        ("fan", post_line("nba up", createdAt=at(-1).isoformat())),
        ("fan", post_line("nba down", langs=[])),
    )
    tables = {
        "feed_events": feed * 2,
        "watch_terms": [(1, "NBA", "en"), (2, "nba", None)],
    }
    expected = [
        (1, at(hours=-1), 1, 0.5),
        (2, at(hours=-1), 1, 0.5),
        (2, at(0), 1, -0.25),
    ]
    check(
        subjects.watch_term_sentiment,
        "term_id hour_start posts avg_polarity",
        expected,
        **tables,
    )


def test_top_words_are_ranked_by_post_count_not_occurrences(check):
    points = [
        point(0, text="z Z z b_a"),
        point(1, text="b"),
        point(2, text="z", tag="positive"),
    ]
    expected = [(1, "b", 2, 2), (2, "a", 1, 1), (3, "z", 1, 3)]
    check(
        subjects.top_words_by_sentiment,
        "place word posts uses",
        expected,
        post_points=points,
    )


def test_hashtag_counts_once_per_post_and_stddev_uses_only_finite_scores(check):
    points = [
        point(0, polarity=score, text=text)
        for score, text in [(1.0, "#A#a #b_1"), (0.0, "x#a"), (None, "#c #")]
    ]
    expected = [("a", 2, 0.5, 0.5), ("b_1", 1, 1.0, 0.0), ("c", 1, None, None)]
    check(
        subjects.hashtag_sentiment,
        "hashtag posts avg_polarity polarity_spread",
        expected,
        post_points=points,
    )


def test_polarity_propagation_halves_distance_to_seed_word_in_each_of_five_iterations(
    check,
):
    points = [
        point(i, text=text)
        for i, text in enumerate(["up slang slang"] * 5 + ["down rare"] * 4)
    ]
    check(
        scoring.spread_word_polarity,
        "word posts leaning",
        [("slang", 5, 0.5 * 31 / 32)],
        post_points=points,
    )


def test_rating_with_trailing_whitespace_is_excluded_only_for_that_aspect(check):
    labels = [
        ("up", "Positive", None),
        ("down", "Positive", None),
        ("up", "Positive ", "Objective"),
    ]
    ratings = [
        (i, at(0), *fields)
        for i, fields in enumerate([*labels, (None, "Neutral", "Objective")])
    ]
    expected = [
        ("Positive", "Positive", 0.5),
        ("Positive", "Negative", 0.5),
        ("Objective", "Subjective", 1.0),
    ]
    check(
        scoring.lexicon_vs_ratings,
        "rated_label scored_label share_of_rated",
        expected,
        rated_posts=ratings,
    )
