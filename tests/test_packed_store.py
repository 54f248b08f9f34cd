"""Tests that a store packs many small imported loads into few files and behaves normally. All samples are synthetic."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from genoledger.archive.erasure import erase_samples
from genoledger.archive.reconciliation import reconcile
from genoledger.archive.repair import repair, summarize_repaired_records
from genoledger.ingest.delivery import TableDelivery
from genoledger.plans.loads import load_runs
from genoledger.reports.views import define_views
from genoledger.sources.tables import LabTables
from genoledger.storage import layout
from genoledger.storage.cell_store import CellStore
from tests.support import (
    NOON,
    assert_same_rows,
    create_df,
    get_physical_plan,
    record,
    to_sorted_tuples,
    write_tables,
)

LOAD_IDS = range(1, 101)
NUM_PACKS = 3


def load(file_id, sample_id):
    return [
        *record(
            "analysis",
            file_id,
            1,
            ("SAMPLE_ID", sample_id),
            ("CGS_Number", f"R{file_id}"),
        ),
        *record(
            "metadata", file_id, 0, ("SAMPLE_ID", sample_id), ("Age", str(file_id))
        ),
        *record(
            "variants", file_id, 2, ("SAMPLE_ID", f"S1_{sample_id}_L1"), ("SNP", None)
        ),
    ]


HISTORY = [cell for file_id in LOAD_IDS for cell in load(file_id, f"P{file_id}")]


def archive(spark, folder, rows):
    return LabTables(
        spark, write_tables(folder / "tables", archive_cells=rows)
    ).archive_cells


def cells(spark, **attributes):
    return create_df(
        spark,
        "row_id bigint, attr_id string, attr_val string",
        [(5, *cell) for cell in attributes.items()],
    )


def list_parquet_files(store):
    return {
        file
        for table in store.tables.values()
        for file in Path(table.path).rglob("*.parquet")
    }


@pytest.fixture
def store(spark, tmp_path):
    store = CellStore(spark, f"{tmp_path}/it's {{1}} [é]", buckets=NUM_PACKS)
    store.import_cells(archive(spark, tmp_path, HISTORY))
    assert len(list_parquet_files(store)) == 3 * NUM_PACKS
    return store


def test_erasure_rewrites_only_packs_containing_the_sample(spark, store, tmp_path):
    store.append("metadata", cells(spark, SAMPLE_ID="P7"), 200)
    files_before = list_parquet_files(store)
    report = erase_samples(
        store, create_df(spark, "sample_id string", [("P7",)]), f"{tmp_path}/disposal"
    )
    assert to_sorted_tuples(
        report.filter("cells_after != cells_before"), "file_id", "cells_after"
    ) == [(7, 0)] * 3 + [(200, 0)]
    assert_same_rows(
        store.cells().drop("rec_no", "cell_id"),
        [cell for cell in HISTORY if cell["file_id"] != 7],
    )
    assert len(files_before & list_parquet_files(store)) == 3 * (NUM_PACKS - 1)
    stored_values = (
        pq.ParquetFile(file).read()["attr_val"].to_pylist()
        for file in Path(store.path).rglob("*.parquet")
    )
    assert not {"P7", "S1_P7_L1"} & set().union(*stored_values)


def test_repaired_store_file_count_scales_with_cells_not_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "PACK_CELLS", 200)
    target = CellStore(spark, f"{tmp_path}/store", buckets=2)
    repair(archive(spark, tmp_path, HISTORY + load(7, "again")), target)
    metadata_records = summarize_repaired_records(target).filter(
        "store_name = 'metadata'"
    )
    expected = [
        *((file_id, file_id, f"P{file_id}") for file_id in LOAD_IDS),
        (101, 7, "again"),
    ]
    assert (
        to_sorted_tuples(metadata_records, "file_id", "old_file_id", "sample_id")
        == expected
    )
    assert len(list_parquet_files(target)) == 3 * 4


def test_catalog_tables_have_one_partition_per_pack_when_registered_before_import(
    spark, tmp_path
):
    store = CellStore(spark, f"{tmp_path}/store", buckets=NUM_PACKS)
    define_views(store, "R7")
    store.import_cells(archive(spark, tmp_path, HISTORY))
    for age in ("first try", "80"):
        store.append("metadata", cells(spark, SAMPLE_ID="P7", Age=age), 101)
    assert (
        spark.sql(f"SHOW PARTITIONS {store.tables['metadata'].sql_name}").count()
        == NUM_PACKS + 1
    )
    assert to_sorted_tuples(
        spark.table(f"{store.database}.REPORT_FINAL"), "sample_id", "age"
    ) == [("P7", "7,80")]
    assert "Exchange" not in get_physical_plan(
        spark.table(f"{store.database}.PRELIMINARY_REPORT_2")
    )
    define_views(store, "R8")
    report = spark.table(f"{store.database}.REPORT_FINAL")
    assert re.search(
        r"PartitionFilters: .*dynamicpruningexpression\(pack", get_physical_plan(report)
    )
    assert to_sorted_tuples(report, "sample_id", "age") == [("P8", "8")]


def test_restarted_load_overwrites_its_cells_and_cannot_claim_a_packed_id(spark, store):
    imported_files = list_parquet_files(store)
    file_id = store.claim(None, NOON)
    for attempt in ("stopped", "finished"):
        reopened_store = CellStore(spark, store.path)
        reopened_store.append(
            "variants", cells(spark, SNP=attempt), reopened_store.claim(file_id, NOON)
        )
    assert to_sorted_tuples(
        store.tables["variants"].read(file_id), "file_id", "attr_val"
    ) == [(101, "finished")]
    assert imported_files < list_parquet_files(store)
    with pytest.raises(ValueError, match="another load"):
        store.claim(7, NOON)


def test_packed_load_is_readable_by_id_and_appends_continue_its_numbering(spark, store):
    table = store.tables["analysis"]
    assert (store.last_instalment(7), store.next_row_id("analysis", 7, 2)) == (0, 2)
    store.append("analysis", cells(spark, SAMPLE_ID="later"), 7, instalment=2)
    assert (store.last_instalment(7), store.next_row_id("analysis", 7, 3)) == (2, 6)
    assert_same_rows(table.read(7), table.read().filter("file_id = 7"))
    expected = HISTORY + record("analysis", 7, 5, ("SAMPLE_ID", "later"))
    assert_same_rows(store.cells().drop("rec_no", "cell_id"), expected)
    with pytest.raises(FileExistsError):
        store.import_cells(store.cells())


def test_concurrent_loads_into_one_pack_lose_no_data(spark, store):
    def append_sample(sample_id):
        worker_store = CellStore(spark, store.path)
        worker_store.append(
            "metadata",
            cells(spark, SAMPLE_ID=sample_id),
            file_id := worker_store.claim(None, NOON),
        )
        return file_id, sample_id

    with ThreadPoolExecutor(NUM_PACKS + 1) as pool:
        samples_by_file_id = dict(pool.map(append_sample, "ABCD"))
    assert len(samples_by_file_id) == NUM_PACKS + 1
    assert to_sorted_tuples(
        store.cells().filter("file_id > 100"), "file_id", "attr_val"
    ) == sorted(samples_by_file_id.items())


def test_replace_overwrites_all_packed_metadata_and_preserves_other_tables(
    spark, store
):
    store.replace("metadata", cells(spark, SAMPLE_ID="present"), 101)
    non_metadata_cells = [cell for cell in HISTORY if cell["store_name"] != "metadata"]
    expected = non_metadata_cells + record("metadata", 101, 5, ("SAMPLE_ID", "present"))
    assert_same_rows(store.cells().drop("rec_no", "cell_id"), expected)


def test_packed_loads_are_reconciled_individually(store, two_runs):
    load_runs(TableDelivery(two_runs), store, None, NOON)
    expected = [*((file_id, "imported") for file_id in LOAD_IDS), (101, "whole")]
    assert to_sorted_tuples(reconcile(store), "file_id", "status") == sorted(
        3 * expected
    )
