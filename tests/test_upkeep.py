from datetime import date

import pytest

from moodstream.operators import upkeep
from moodstream.operators.scoring import LexiconScorer
from moodstream.schemas import POINT
from moodstream.sources.points import (
    POINTS,
    list_point_folders,
    read_points,
    write_points,
)
from moodstream.sources.store import Store, Table
from tests.building import at, make_df, point
from tests.comparing import assert_same_rows, collect_sorted_rows

TODAY = date(2025, 4, 30)


def append(store, *rows):
    write_points(make_df(store.spark, POINT, rows), store)


def stored(store, *columns):
    return collect_sorted_rows(read_points(store).select(*columns or "*"))


def count_point_files(store):
    return sum(folder.files for folder in store.folders(POINTS))


@pytest.mark.parametrize(
    "batches",
    [[[1, 2, 3]], [[2], [3], [1], [2]]],
    ids=["at once", "out of order and again"],
)
def test_upsert_keeps_latest_point_per_key(spark, store, batches):
    append(
        store,
        point(8, text="stored", tag=None),
        point(9, at(1), text="alone"),
        point(10, at(days=-1), text="old"),
    )
    incoming_points = {
        1: point(1, text="first", tag=None),
        2: point(2, text=None, tag=None),
        3: point(3, text="other tag"),
    }
    upkeep.upsert_points(store, make_df(spark, POINT, []))
    unaffected_folders = list_point_folders(store, last=date(2025, 4, 29))
    for batch in batches:
        upkeep.upsert_points(
            store,
            make_df(
                spark,
                f"{POINT}, msg_partition INT",
                [(*incoming_points[n], 0) for n in batch],
            ),
        )
    assert_same_rows(
        stored(store, "point_id", "text"),
        [(2, None), (3, "other tag"), (9, "alone"), (10, "old")],
    )
    assert list_point_folders(store, last=date(2025, 4, 29)) == unaffected_folders


def test_upsert_also_deduplicates_date_partitions_without_incoming_points(spark, store):
    for point_ids in ([1, 2], [3]):
        append(store, *(point(point_id, at(days=-1)) for point_id in point_ids))
        upkeep.upsert_points(store, make_df(spark, POINT, [point(9)]))
        assert stored(store, "point_id") == [(max(point_ids),), (9,)]


def test_backfill_overwrites_one_measurement_and_day_idempotently(spark, store):
    append(
        store,
        point(1),
        point(2, measurement="other"),
        point(3, at(hours=12)),
        point(3, at(hours=12)),
    )
    backfill_df = make_df(
        spark,
        POINT,
        [point(7), point(7), point(8, at(days=-1)), point(9, measurement="other")],
    )
    for _ in range(2):
        upkeep.replace_day(store, backfill_df, TODAY)
        assert stored(store, "point_id") == [(2,), (3,), (3,), (7,)]


def test_empty_backfill_clears_date_partition(spark, store):
    append(store, point(1), point(2, at(days=1)))
    upkeep.replace_day(store, make_df(spark, POINT, []), TODAY)
    assert stored(store, "point_id") == [(2,)]


@pytest.mark.parametrize("max_inline_words", [1000, 3], ids=["in the plan", "joined"])
def test_rescore_updates_only_scores_and_tags_and_is_idempotent(
    store, lexicon, max_inline_words
):
    scorer = LexiconScorer(lexicon, max_inline_words)
    append(
        store,
        point(1, text="bad", loaded=at(5)),
        point(2, text="bad", measurement="other"),
    )
    unchanged_columns = ("point_id", "measurement", "text", "point_time", "loaded_at")
    rows_before = stored(store, *unchanged_columns)
    assert_same_rows(
        collect_sorted_rows(upkeep.rescore(store, scorer)),
        [("Positive", "Negative", 1, 1.1)],
    )
    assert collect_sorted_rows(upkeep.rescore(store, scorer)) == [
        ("Negative", "Negative", 1, 0.0)
    ]
    assert stored(store, *unchanged_columns) == rows_before
    assert stored(
        store,
        "point_id",
        "polarity_val",
        "polarity_cat",
        "subjectivity_val",
        "subjectivity_cat",
    ) == [
        (1, -0.6, "Negative", 0.5, "Subjective"),
        (2, 0.5, "Positive", 0.25, "Objective"),
    ]


def test_downsample_preserves_counts_and_means_including_late_arriving_points(store):
    append(
        store,
        point(1, at(days=-1), 0.25),
        point(2, at(days=-1), float("nan")),
        point(3, at(hours=-12)),
    )
    upkeep.downsample(store, TODAY)
    append(store, point(4, at(60, days=-1), 0.75))
    history = collect_sorted_rows(upkeep.hourly_history(store))
    assert history == [(at(days=-1), 3, 0.5, 0.25), (at(hours=-12), 1, 0.5, 0.25)]
    for _ in range(2):
        upkeep.downsample(store, TODAY)
        assert stored(store, "point_id") == [(3,)]
        assert collect_sorted_rows(upkeep.hourly_history(store)) == history
        assert collect_sorted_rows(
            upkeep.read_summaries(store).select("posts", "polarity_n", "polarity_sum")
        ) == [(3, 2, 1.0)]


def test_compaction_merges_small_files_and_preserves_rows(store):
    for batch in range(3):
        append(
            store, point(batch), point(batch), point(batch, at(days=-1), measurement="")
        )
    append(store, point(9, at(days=1)))
    rows_before = stored(store)
    single_file_folders = list_point_folders(store, first=date(2025, 5, 1))
    upkeep.compact(store)
    assert (stored(store), count_point_files(store)) == (rows_before, 3)
    assert list_point_folders(store, first=date(2025, 5, 1)) == single_file_folders


def test_compaction_skips_files_that_meet_target_size(store):
    append(store, point(1))
    append(store, point(2))
    folders_before = store.folders(POINTS)
    upkeep.compact(store, target_bytes=1000)
    assert store.folders(POINTS) == folders_before


def test_compaction_limits_files_by_in_memory_size_regardless_of_compression(store):
    for batch in range(4):
        append(store, *(point(150 * batch + n, text="go " * 400) for n in range(150)))
    rows_before = stored(store)
    upkeep.compact(store, sort_bytes=300_000)
    assert (stored(store), count_point_files(store)) == (rows_before, 3)
    rows_per_file_df = (
        read_points(store)
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert (
        max(row_count for _, row_count in rows_per_file_df.collect()) * 1_200 < 300_000
    )
    compacted_folders = store.folders(POINTS)
    upkeep.compact(store, sort_bytes=300_000)
    assert store.folders(POINTS) == compacted_folders


def test_keyed_table_compaction_drops_superseded_rows_once_updates_exceed_base_size(
    spark, store
):
    table = Table("latest", "id INT, version BIGINT", key=("id",))

    def upsert(version, num_keys):
        store.append(
            table,
            make_df(spark, table.schema, [(key, version) for key in range(num_keys)]),
        )

    for version, num_keys in enumerate([5000, 1, 1, 1]):
        upsert(version, num_keys)
    base_folder = store.folders(table)[0]
    upkeep.compact(store, table)
    assert store.folders(table)[:-1] == [base_folder]
    upsert(4, 5000)
    upkeep.compact(store, table, target_bytes=5000)
    assert len(store.folders(table)) == 1
    assert collect_sorted_rows(store.read(table).groupBy("version").count()) == [
        (4, 5000)
    ]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(store, monkeypatch):
    append(store, point(1))
    append(store, point(2))

    def fail_commit(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(store, "commit", fail_commit)
        upkeep.compact(store)
    assert stored(store, "point_id") == [(1,), (2,)]
    upkeep.compact(store)
    assert (stored(store, "point_id"), count_point_files(store)) == ([(1,), (2,)], 1)


def test_compaction_preserves_concurrently_appended_points(
    spark, store, tmp_path, monkeypatch
):
    append(store, point(1))
    append(store, point(2))
    original_commit = store.commit

    def append_then_commit(*changes):
        append(Store(spark, str(tmp_path / "store")), point(3))
        original_commit(*changes)

    monkeypatch.setattr(store, "commit", append_then_commit)
    upkeep.compact(store)
    assert (stored(store, "point_id"), count_point_files(store)) == (
        [(1,), (2,), (3,)],
        2,
    )
