"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from moodstream.operators import dashboard, feed, stages
from moodstream.operators.search import SavedSearches
from moodstream.operators.watch import WatchTerms
from moodstream.operators.word_index import extend_index, search_index
from moodstream.plans import dashboards, search, subjects
from moodstream.schemas import POINT
from moodstream.sources.points import write_points
from moodstream.sources.recording import Recording
from moodstream.streaming.gauges import GAUGES
from moodstream.streaming.live_posts import POST_STATES, read_live_posts
from tests.building import at, make_df, point


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def recording(spark, awkward):
    return Recording(spark, str(awkward))


def test_stages_have_no_shuffles_or_python_udfs(recording, scorer, plan_of):
    points_df, _ = stages.load(
        stages.enrich(stages.ingest(recording.read("feed_events")), scorer)
    )
    assert not re.search("Exchange|Python", plan_of(points_df))


def test_score_filter_does_not_repeat_parsing_or_scoring(recording, scorer, plan_of):
    points_df = stages.feed_to_points(recording.read("feed_events"), scorer)
    base_plan = plan_of(points_df)
    filtered_plan = plan_of(
        points_df.filter("polarity_cat = 'Positive' AND subjectivity_val > 0.1")
    )
    assert filtered_plan.count("regexp_extract_all") == 1
    assert filtered_plan.count("from_json") == base_plan.count("from_json")


def test_sentiment_per_minute_prunes_text_column_and_aggregates_before_single_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(dashboards.sentiment_per_minute(spark, str(awkward)))
    assert "EqualTo(measurement,social_post)" in plan
    assert "text" not in re.search("ReadSchema: .*", plan)[0]
    assert "partial_count" in plan
    assert plan.count(") Exchange") == 1


def test_read_recent_points_prunes_partitions_and_pushes_down_filters(
    spark, store, plan_of
):
    write_points(
        make_df(
            spark,
            POINT,
            [point(1), point(2, at(days=-1)), point(3, measurement="other")],
        ),
        store,
    )
    recent_df = dashboard.filter_tags(
        dashboard.read_recent_points(store, at(60)), polarity_cat="Positive"
    )
    (input_file,) = recent_df.inputFiles()
    assert "measurement=social_post/point_date=2025-04-30" in input_file
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(point_time.*EqualTo\(polarity_cat",
        plan_of(recent_df),
    )


@pytest.mark.parametrize(
    "report",
    [
        dashboards.hourly_extreme_posts,
        dashboards.latest_posts_per_series,
        search.ranked_search,
        subjects.top_words_by_sentiment,
        subjects.trending_hashtags,
    ],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, awkward, plan_of, report):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(report(spark, str(awkward)))
    )


@pytest.mark.parametrize(
    "report",
    [search.saved_search_summary, search.phrase_search, subjects.watch_term_sentiment],
)
def test_rule_matching_avoids_cross_joins_and_repeated_tokenization(
    spark, awkward, plan_of, report
):
    plan = plan_of(report(spark, str(awkward)))
    assert not re.search("NestedLoop|Cartesian", plan)
    assert not re.search(r"Condition : .*regexp_extract_all\(coalesce\(text", plan)


def test_rule_joins_use_whole_stage_codegen_to_avoid_copying_posts_per_word(
    recording, plan_of
):
    terms = WatchTerms(recording.read("watch_terms"), max_inline_terms=0)
    searches = SavedSearches(recording.read("saved_searches"))
    routed_df = terms.route(
        terms.screen(feed.extract_new_posts(recording.read("feed_events")))
    )
    for matches_df in (
        routed_df,
        searches.matches(recording.points()),
        searches.phrase_matches(recording.points()),
    ):
        assert matches_df.collect()
        assert re.search(
            r"\* BroadcastHashJoin.*\n(.*\* (Project|Filter).*\n)*.*\* Generate",
            plan_of(matches_df),
        )


def test_keyed_table_lookup_filters_keys_before_shuffle(spark, store, plan_of):
    store.append(GAUGES, make_df(spark, GAUGES.schema, [("a", 1, 0.5, at(0), 1)]))
    plan = plan_of(
        store.look_up(
            GAUGES, F.broadcast(make_df(spark, "hashtag STRING", [("a",), ("b",)]))
        )
    )
    assert plan.index("- Exchange") < plan.index("BroadcastHashJoin LeftSemi")


def test_read_live_posts_filters_out_posts_never_on_topic_before_shuffle(
    spark, store, plan_of
):
    store.append(
        POST_STATES,
        make_df(spark, POST_STATES.schema, [("fan", "a", 1, "create", "nba", None)]),
    )
    plan = plan_of(read_live_posts(store))
    assert plan.rindex("- Exchange") < plan.index("BroadcastHashJoin LeftSemi")


def test_index_lookup_prunes_partitions_and_pushes_down_time_filter(
    spark, store, plan_of
):
    extend_index(
        store,
        make_df(
            spark,
            POINT,
            [point(1, text="Monarch"), point(2, at(days=-1)), point(3, at(days=1))],
        ),
    )
    matches_df = search_index(store, "Monarch")
    (input_file,) = matches_df.inputFiles()
    assert re.search("/points/.*/point_date=2025-04-30/", input_file)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(point_time", plan_of(matches_df)
    )
