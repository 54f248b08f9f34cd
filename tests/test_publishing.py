"""Tests that commits to a table are serialized and that a failed write loses no existing data."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from genoledger.storage import filesystem
from genoledger.storage.cell_store import CellStore
from genoledger.storage.filesystem import FileSystem
from tests.support import create_df, to_sorted_tuples


def sheet(spark, sample_id):
    return create_df(
        spark,
        "row_id bigint, attr_id string, attr_val string",
        [(0, "SAMPLE_ID", sample_id)],
    )


def read_stored_cells(store):
    return to_sorted_tuples(
        CellStore(store.spark, store.path).cells(), "file_id", "attr_val"
    )


@pytest.fixture
def store(spark, tmp_path):
    store = CellStore(spark, f"{tmp_path}/store [1]")
    store.create()
    store.append("metadata", sheet(spark, "first"), 1)
    return store


def test_lock_is_mutually_exclusive(spark, tmp_path):
    def run_with_lock(task_id):
        with fs.turn(f"{tmp_path}/turns"):
            lock_holders.append(task_id)
            time.sleep(0.002)
            return len(lock_holders), lock_holders.pop()

    fs = FileSystem(spark, str(tmp_path))
    lock_holders = []
    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(run_with_lock, range(60))) == [
            (1, task_id) for task_id in range(60)
        ]


def test_stale_lock_blocks_only_the_first_acquisition(spark, tmp_path, monkeypatch):
    fs = FileSystem(spark, str(tmp_path))
    fs.create_exclusively(f"{tmp_path}/turns/0", "taken")
    for timeout_seconds, should_wait in ((1, True), (60, False)):
        monkeypatch.setattr(filesystem, "TURN_SECONDS", timeout_seconds)
        start_time = time.monotonic()
        with fs.turn(f"{tmp_path}/turns"):
            assert (time.monotonic() - start_time >= timeout_seconds) == should_wait


def test_append_during_replace_waits_for_lock_and_is_preserved(
    spark, store, monkeypatch
):
    def move_and_pause(fs, source, target, original_move=FileSystem.move):
        original_move(fs, source, target)
        if source == store.tables["metadata"].path:
            table_moved.set()
            lock_requested.wait(60)
            time.sleep(0.3)

    def signal_lock_request(fs, folder, original_turn=FileSystem.turn):
        if table_moved.is_set():
            lock_requested.set()
        return original_turn(fs, folder)

    table_moved = threading.Event()
    lock_requested = threading.Event()
    other_store = CellStore(spark, store.path)
    monkeypatch.setattr(FileSystem, "move", move_and_pause)
    monkeypatch.setattr(FileSystem, "turn", signal_lock_request)
    with ThreadPoolExecutor(1) as pool:
        replace_future = pool.submit(
            store.replace, "metadata", sheet(spark, "present"), 2
        )
        assert table_moved.wait(60)
        other_store.append("metadata", sheet(spark, "later"), 3)
    assert replace_future.result().cells == 1 and read_stored_cells(store) == [
        (2, "present"),
        (3, "later"),
    ]


@pytest.mark.parametrize("write", [CellStore.append, CellStore.replace])
def test_write_failure_between_renames_preserves_existing_cells(
    spark, store, monkeypatch, write
):
    def fail_move_into_table(fs, source, target, original_move=FileSystem.move):
        if target.startswith(store.tables["metadata"].path):
            raise OSError("lost")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(FileSystem, "move", fail_move_into_table)
        write(store, "metadata", sheet(spark, "second"), 1)
    assert not store.unused_folders() and read_stored_cells(store) == [(1, "first")]
    write(store, "metadata", sheet(spark, "second"), 1)
    assert len(store.unused_folders()) == 1 and read_stored_cells(store) == [
        (1, "second")
    ]
