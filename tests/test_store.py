import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from moodstream.operators import stages
from moodstream.schemas import MESSAGE, POINT
from moodstream.sources.files import RootedFileSystem
from moodstream.sources.points import POINTS, read_points, write_points
from moodstream.sources.store import (
    Batch,
    ConcurrentModificationError,
    Folder,
    Store,
    Table,
)
from tests.building import at, make_df, make_message, point
from tests.comparing import collect_sorted_rows

NOTES = Table("notes", "id INT, note STRING")
LATEST_NOTES = Table("latest_notes", "id INT, note STRING, version BIGINT", key=("id",))


def notes(spark, *ids):
    return make_df(spark, NOTES.schema, [(note_id, "note") for note_id in ids])


def read_note_ids(store):
    return sorted(row.id for row in store.read(NOTES).collect())


def test_new_store_returns_empty_table_with_expected_columns(store):
    assert read_points(store).columns == POINTS.columns
    assert read_points(store).isEmpty()


def test_written_rows_are_visible_only_after_commit(spark, store):
    folders = store.write(NOTES, notes(spark, 1))
    pre_commit_snapshot = store.snapshot()
    assert read_note_ids(store) == []
    store.commit(folders)
    assert (read_note_ids(store), read_note_ids(pre_commit_snapshot)) == ([1], [])


def test_batch_replay_is_idempotent(spark, store, tmp_path):
    store.append(NOTES, notes(spark, 1), Batch("a", 0))
    restarted_store = Store(spark, str(tmp_path / "store"))
    restarted_store.append(NOTES, notes(spark, 1), Batch("a", 0))
    restarted_store.append(NOTES, notes(spark, 2), Batch("b", 0))
    assert read_note_ids(store) == [1, 2]


def test_concurrent_commits_do_not_lose_writes(spark, store, tmp_path):
    def commit_folders(writer_id):
        writer_store = Store(spark, str(tmp_path / "store"))
        for i in range(8):
            writer_store.commit([Folder(f"notes/write={writer_id}-{i}", 1, 1)])

    with ThreadPoolExecutor() as pool:
        list(pool.map(commit_folders, range(5)))
    assert len(store.folders(NOTES)) == len(set(store.folders(NOTES))) == 40


def test_rewriting_stale_folders_raises_concurrent_modification_error(spark, store):
    store.append(NOTES, notes(spark, 1))
    stale_folders = store.folders(NOTES)
    store.replace(NOTES, notes(spark, 2))
    with pytest.raises(ConcurrentModificationError):
        store.commit(store.write(NOTES, notes(spark, 3)), stale_folders)
    assert read_note_ids(store) == [2]


def test_keyed_table_returns_latest_row_per_key(spark, store):
    store.append(
        LATEST_NOTES,
        make_df(
            spark,
            LATEST_NOTES.schema,
            [(1, "old", 1), (None, "old", 1), (2, "only", 1)],
        ),
    )
    store.append(
        LATEST_NOTES,
        make_df(spark, LATEST_NOTES.schema, [(1, "new", 2), (None, "new", 2)]),
    )
    assert collect_sorted_rows(store.read(LATEST_NOTES).drop("version")) == [
        (1, "new"),
        (2, "only"),
        (None, "new"),
    ]


def test_unused_paths_lists_superseded_and_uncommitted_paths_after_grace_period(
    spark, store, tmp_path
):
    write_points(make_df(spark, POINT, [point(1), point(2, at(days=1))]), store)
    removed_folder, active_folder = sorted(store.folders(POINTS))
    store.commit([], [removed_folder])
    (uncommitted_folder,) = store.write(NOTES, notes(spark, 1))
    assert store.unused_paths("1 hour") == []
    unused_paths = {
        str(Path(path).relative_to(tmp_path / "store"))
        for path in store.unused_paths("0 seconds")
    }
    assert unused_paths == {
        removed_folder.path,
        uncommitted_folder.path,
        "_versions/0000000001",
    }
    assert all(
        (tmp_path / "store" / path).exists()
        for path in [*unused_paths, active_folder.path]
    )


def test_idle_writer_catches_up_after_unused_paths_are_deleted(spark, store, tmp_path):
    store.append(NOTES, notes(spark, 1))
    active_store = Store(spark, str(tmp_path / "store"))
    for note_id in (2, 3):
        active_store.replace(NOTES, notes(spark, note_id))
    for path in active_store.unused_paths("0 seconds"):
        shutil.rmtree(path)
    store.append(NOTES, notes(spark, 4))
    assert read_note_ids(active_store) == [3, 4]


def test_measurement_names_round_trip_as_partition_values(spark, store):
    names = ["", "a/b=c %41 [*]", "12", "Social_Post", "social_post"]
    write_points(
        make_df(
            spark, POINT, [point(n, measurement=name) for n, name in enumerate(names)]
        ),
        store,
    )
    for point_id, name in enumerate(names):
        assert collect_sorted_rows(
            read_points(store, name).select("point_id", "measurement")
        ) == [(point_id, name)]


def test_extreme_client_timestamps_are_stored(spark, store):
    timestamps = [
        "0000-01-01T00:00:00+01:00",
        "0001",
        "1582-10-10",
        "2025-04-30",
        "9999-12-31T23:59:59-01:00",
    ]
    points_df, _ = stages.load(
        make_df(
            spark,
            MESSAGE,
            [make_message(n, {"ts": ts}) for n, ts in enumerate(timestamps)],
        )
    )
    write_points(points_df, store)
    assert collect_sorted_rows(
        read_points(store, last=date(2025, 4, 29)).select("point_id")
    ) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(
        read_points(store, first=date(2025, 4, 30)).select("point_id")
    ) == [(3,), (4,)]


def test_create_text_does_not_overwrite_or_leave_temp_files(spark, tmp_path):
    fs = RootedFileSystem(spark, str(tmp_path))
    assert fs.create_text("note", "first é")
    assert not fs.create_text("note", "second")
    assert fs.read_text("note") == "first é"
    assert [entry.path for entry in fs.glob("*")] == ["note"]
