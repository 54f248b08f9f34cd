"""Tests that reconciliation uses claims and receipts to identify complete, interrupted, replaced and corrupt loads."""

import datetime as dt

import pytest

from genoledger.archive.reconciliation import reconcile
from genoledger.cli import main
from genoledger.storage.cell_store import CellStore
from genoledger.storage.receipts import LoadReceipt
from tests.support import NOON, create_df, to_sorted_tuples


def test_reconcile_reports_each_load_status(spark, two_runs, tmp_path):
    def create_cells(*values):
        return create_df(
            spark,
            "row_id bigint, attr_id string, attr_val string",
            [(1, "SAMPLE_ID", value) for value in values],
        )

    def finish_load(file_id, **writes):
        empty_writes = {
            name: store.append(name, create_cells(), file_id)
            for name in store.tables.keys() - writes.keys()
        }
        store.mark_finished(LoadReceipt(file_id, writes | empty_writes, {}), NOON)

    store = CellStore(spark, f"{tmp_path}/it's [1]")
    later_time = NOON + dt.timedelta(microseconds=5)
    store.import_cells(two_runs.archive_cells)
    store.append("analysis", create_cells("added"), 40, instalment=2)
    assert [store.claim(None, time) for time in (NOON, NOON, later_time)] == [
        41,
        42,
        43,
    ]
    finish_load(
        41,
        metadata=store.append("metadata", create_cells("A"), 41),
        variants=store.append("variants", create_cells("A"), 41),
    )
    for attempt_cells in (create_cells("A"), create_cells("A", None)):
        finish_load(42, metadata=store.replace("metadata", attempt_cells, 42))
    store.append("variants", create_cells(None), 41)
    store.append("analysis", create_cells("A"), 43)

    with pytest.raises(SystemExit, match="attention: 2;"):
        main(["reconcile", store.path, f"{tmp_path}/account"])
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/account")) == [
        ("analysis", 40, None, None, 0, 1, "imported"),
        ("analysis", 43, later_time, None, 1, 0, "unfinished"),
        ("metadata", 41, NOON, 1, 0, 0, "replaced"),
        ("metadata", 42, NOON, 2, 2, 0, "whole"),
        ("metadata", 43, later_time, None, 0, 0, "unfinished"),
        ("variants", 41, NOON, 1, 1, 0, "differs"),
        ("variants", 43, later_time, None, 0, 0, "unfinished"),
    ]


def test_reconcile_returns_no_rows_for_empty_store(spark, tmp_path):
    store = CellStore(spark, str(tmp_path))
    store.create()
    assert to_sorted_tuples(reconcile(store)) == []
