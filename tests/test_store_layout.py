"""Tests that the store's partitioning, bucketing and Bloom filters reduce reads without changing results."""

import re

import duckdb
import pytest

from genoledger.cli import main
from genoledger.reports import records
from genoledger.reports.records import filter_table_cells
from genoledger.sources.tables import LabTables
from genoledger.storage.cell_store import CellStore
from genoledger.storage.parts import MultipartTable
from tests.support import assert_same_rows, to_sorted_tuples

NUM_LOADS = 6


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory):
    """Build a store with six loads (one run and 300 samples each) and a metadata-only load of 20,000 other samples."""
    store_dir = tmp_path_factory.mktemp("wide")
    samples_df = spark.range(300 * NUM_LOADS + 20_000).selectExpr(
        f"least(id DIV 300, {NUM_LOADS}) AS file_id", "id AS row_id"
    )
    stack_expr = """stack(4,
        'analysis', 'SAMPLE_ID', 'S' || row_id, 'analysis', 'CGS_Number', 'R' || file_id,
        'metadata', 'SAMPLE_ID', 'S' || row_id, 'metadata', 'Age', string(row_id)) AS (store_name, attr_id, attr_val)"""
    store = CellStore(spark, str(store_dir), buckets=4)
    cells_df = samples_df.selectExpr("*", stack_expr)
    store.import_cells(filter_table_cells(cells_df, "metadata"))
    for file_id in range(NUM_LOADS):
        store.append(
            "analysis",
            filter_table_cells(cells_df, "analysis").filter(f"file_id = {file_id}"),
            file_id,
        )
    return store, store_dir


@pytest.fixture(scope="module")
def awkward_store(spark, awkward, tmp_path_factory):
    store = CellStore(spark, f"{tmp_path_factory.mktemp('stores')}/it's {{1}} [é] %41")
    store.import_cells(LabTables(spark, awkward).archive_cells)
    return store


def test_small_load_writes_one_file_and_large_load_uses_all_buckets(spark, wide):
    store, store_dir = wide
    assert len(list(store_dir.glob("metadata/file_id=2/*/*.parquet"))) == 1
    bucket_ids = {
        re.search(r"_(\d+)\.c", file.name)[1]
        for file in store_dir.glob(f"metadata/file_id={NUM_LOADS}/*/*.parquet")
    }
    assert len(bucket_ids) == CellStore(spark, store.path, buckets=99).buckets() == 4


def test_reading_one_load_or_table_lists_only_its_files(wide):
    store, table = wide[0], wide[0].tables["analysis"]
    assert {
        re.search(r"file_id=\d+", file)[0] for file in table.read(3).inputFiles()
    } == {"file_id=3"}
    assert_same_rows(table.read(3), table.read().filter("file_id = 3"))
    assert [store.next_row_id("analysis", file_id, 2) for file_id in (3, 99)] == [
        1200,
        1,
    ]
    assert all(
        "/analysis/" in file
        for file in store.keyed_cells(tables=["analysis"]).inputFiles()
    )


def test_legacy_store_layout_is_rejected_until_upgraded(spark, two_runs, tmp_path):
    legacy_table = MultipartTable(spark, f"{tmp_path}/old/metadata")
    for _ in ("attempt", "retry"):
        legacy_table.append(two_runs.archive_cells, "load40.1")
    with pytest.raises(ValueError, match="upgrade"):
        CellStore(spark, f"{tmp_path}/old").cells()
    main(["upgrade", f"{tmp_path}/old", f"{tmp_path}/new", "--buckets", "2"])
    upgraded_store = CellStore(spark, f"{tmp_path}/new")
    assert (
        to_sorted_tuples(upgraded_store.cells(), "file_id", "attr_val") == [(40, "old")]
        and upgraded_store.next_load_id() == 41
    )
