import pytest
from pyspark.sql import functions as F

from moodstream.operators import search, upkeep, word_index
from moodstream.schemas import POINT, SAVED_SEARCH
from moodstream.sources.points import (
    APPEND_SORT_BYTES,
    POINTS,
    read_points,
    write_points,
)
from moodstream.sources.store import Store
from tests.building import NOON, at, make_df, point
from tests.comparing import collect_sorted_rows

TEXTS = [
    "MONARCH",
    "#Monarch's defense",
    "Monarchs #GoMonarch",
    "go go, GO! Monarch",
    "ΟΔΟΣ's été",
    "?!",
    None,
]


@pytest.fixture
def points(spark):
    rows = [
        point(n, text=text, tag="Negative" if n else "Positive")
        for n, text in enumerate(TEXTS)
    ]
    return make_df(spark, POINT, rows)


def ids(df):
    return sorted(row.point_id for row in df.collect())


def test_scan_and_index_match_whole_words_ignoring_case_and_order(points, store):
    word_index.extend_index(store, points)
    expected = {
        "Monarch": [0, 1, 3],
        "defense, monarch MONARCH": [1],
        "ÉTÉ οδος": [4],
        "monarch x": [],
        "?!": [],
    }
    assert {
        terms: ids(search.search_posts(points, terms)) for terms in expected
    } == expected
    assert {
        terms: ids(word_index.search_index(store, terms)) for terms in expected
    } == expected


def test_search_filters_by_polarity(points):
    assert ids(search.search_posts(points, ["Monarch"], "Negative")) == [1, 3]


def test_phrase_matches_can_overlap(spark, points):
    searches = search.SavedSearches(
        make_df(spark, SAVED_SEARCH, [(1, "Go go", None), (2, "go", None)])
    )
    assert collect_sorted_rows(searches.phrase_matches(points)) == [(1, 3, 2, 1)]


def test_extend_index_appends_only_new_points_without_rewriting(points, store):
    word_index.extend_index(store, points.filter("point_id % 2 = 1"))
    initial_folders = set(store.folders(word_index.POSTINGS))
    for _ in range(2):
        word_index.extend_index(store, points.union(points))
        assert collect_sorted_rows(word_index.read_index(store)) == collect_sorted_rows(
            search.build_postings(points)
        )
    assert initial_folders < set(store.folders(word_index.POSTINGS))
    assert collect_sorted_rows(word_index.read_index(store).filter("point_id = 3")) == [
        ("go", 3, 3, 1, 4),
        ("monarch", 3, 1, 4, 4),
    ]


def test_write_points_splits_date_partition_across_tasks_by_uncompressed_size(
    spark, store
):
    rows = [
        *(point(n, text="go " * 400) for n in range(600)),
        point(600, at(days=-1), text=None, measurement=""),
    ]
    write_points(make_df(spark, POINT, rows), store, sort_bytes=100_000)
    rows_per_file = (
        read_points(store)
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert max(row_count for _, row_count in rows_per_file.collect()) < 110
    assert ids(read_points(store)) == list(range(601))


def test_refresh_index_bounds_task_size_for_skewed_words(spark, store):
    write_points(
        make_df(
            spark, POINT, [point(n, text="go Monarch defense") for n in range(1_200)]
        ),
        store,
    )
    word_index.refresh_index(store, task_bytes=900)
    rows_per_file = (
        store.read(word_index.POSTINGS)
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert max(row_count for _, row_count in rows_per_file.collect()) < 300
    assert ids(word_index.search_index(store, "Monarch defense")) == list(range(1_200))


def test_index_search_matches_full_scan_after_each_store_update(spark, store):
    def append_points(*rows):
        write_points(make_df(spark, POINT, rows), store)

    updates = [
        lambda: append_points(
            point(1, text="alpha"),
            point(1, text="beta"),
            point(2, at(days=-1), text="?"),
        ),
        lambda: word_index.refresh_index(store),
        lambda: append_points(point(3, text="beta alpha")),
        lambda: upkeep.replace_day(
            store, make_df(spark, POINT, [point(1, text="beta again")]), NOON.date()
        ),
        lambda: word_index.refresh_index(store),
    ]
    for apply_update in updates:
        apply_update()
        for terms in ("beta", "alpha beta"):
            expected = collect_sorted_rows(
                search.search_posts(read_points(store), terms)
            )
            assert (
                collect_sorted_rows(word_index.search_index(store, terms)) == expected
            )
    assert len(store.folders(word_index.POSTINGS)) == len(store.folders(POINTS)) == 2


def test_extend_index_scales_task_count_with_uncompressed_text_size(
    spark, points, store
):
    word_index.extend_index(store, points)
    initial_folders = set(store.folders(word_index.POSTINGS))
    num_tasks = 12
    post_df = make_df(
        spark, POINT, [point(0, text="go".ljust(search.INDEXING_TASK_BYTES // 64, "!"))]
    ).drop("point_id")
    word_index.extend_index(
        store,
        spark.range(100, 100 + 64 * num_tasks).toDF("point_id").crossJoin(post_df),
    )
    (new_folder,) = set(store.folders(word_index.POSTINGS)) - initial_folders
    assert new_folder.files >= num_tasks
    assert ids(word_index.read_index(store).filter("word = 'go'")) == [
        3,
        *range(100, 100 + 64 * num_tasks),
    ]


def test_extend_index_bounds_partition_size_when_deduplicating_against_stored_ids(
    spark, tmp_path, monkeypatch
):
    session, stats = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    store = Store(session, str(tmp_path))
    post_df = make_df(session, POINT, [point(0, text=None)]).drop("point_id")

    def make_posts(*range_args):
        return (
            session.range(*range_args).toDF("point_id").crossJoin(F.broadcast(post_df))
        )

    def record_partition_stats(df, _):
        stats.extend(
            df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum(F.octet_length("text")))
            .collect()
        )

    write_points(make_posts(0, 1_400_000, 2), store)
    monkeypatch.setattr(word_index, "write_points", record_partition_stats)
    new_posts_df = make_posts(1, 1_400_000, 400).withColumn(
        "text", F.concat("point_id", F.lit("!" * 100_000))
    )
    word_index.extend_index(store, new_posts_df.union(make_posts(0, 100, 2)))
    assert sum(row_count for _, row_count, _ in stats) == 3_500
    assert max(text_bytes for _, _, text_bytes in stats) <= APPEND_SORT_BYTES
