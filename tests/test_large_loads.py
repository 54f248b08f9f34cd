"""Tests that loads minimize per-cell work without changing the stored cells. All samples are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from genoledger.archive.reconciliation import reconcile
from genoledger.crosscheck import crosscheck_sql
from genoledger.defaults import AS_OF
from genoledger.ingest.delivery import TableDelivery
from genoledger.ingest.queries import metadata_cells, variant_cells
from genoledger.plans.loads import REPORT_MODE, load_runs
from genoledger.sources.tables import LabTables
from genoledger.storage import cell_table
from genoledger.storage.cell_store import CellStore
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

LINE_NUMBERS = [2**40, 129, 128, 127, 64, 63, 62, 31, 32, 5, 1, 0, -1, -64, -65]


def calls(line_numbers):
    files = [
        {"folder": folder, "file_name": f"S1_{sample}_L.snp"}
        for folder in ("f2", "f1")
        for sample in "AB"
    ]
    return [
        {**file, "line_no": line, "base_pos": f"{file['folder']}:{line}"}
        for line in line_numbers
        for file in files
    ]


def test_calls_are_numbered_across_line_gaps_without_sorting(scattered, tmp_path):
    data_dir = write_tables(tmp_path, variant_calls=calls(LINE_NUMBERS))
    cells = variant_cells(scattered, data_dir)
    assert "Window" not in get_physical_plan(cells)
    assert_same_rows(cells, run_sql(crosscheck_sql("variant_cells"), data_dir))


def test_calls_with_duplicate_line_numbers_get_unique_record_numbers(spark, tmp_path):
    line_numbers = [*LINE_NUMBERS, 63, 63, 0]
    cells = variant_cells(
        spark, write_tables(tmp_path, variant_calls=calls(line_numbers))
    )
    expected = [
        f"{folder}:{line}" for folder in ("f1", "f2") for line in sorted(line_numbers)
    ]
    assert to_sorted_tuples(
        cells.filter("row_id = 2 AND attr_id = 'BASE'"), "rec_no", "attr_val"
    ) == list(enumerate(expected, 1))


def test_single_task_output_is_split_into_files_for_parallel_reads(spark, tmp_path):
    cells = spark.range(cell_table.CELLS_PER_FILE + 7, numPartitions=1).selectExpr(
        "id AS row_id", "'SNP' AS attr_id"
    )
    store = CellStore(spark, str(tmp_path))
    store.append("variants", cells, 1)
    row_counts = sorted(
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("variants/*/*/*.parquet")
    )
    assert row_counts == [7, cell_table.CELLS_PER_FILE]
    assert store.cells().filter("attr_id = 'SNP' AND attr_val IS NULL").count() == sum(
        row_counts
    )


def test_sheets_are_shuffled_before_exploding_and_keyed_like_directly_written_cells(
    spark, tmp_path, monkeypatch
):
    def capture_plan_and_write(
        table, cells, *args, original_write=cell_table.CellTable.write_instalment_apart
    ):
        plan_operators.append(
            re.findall(
                r"(?m)^\(\d+\) (Exchange|Generate|Window)", get_physical_plan(cells)
            )
        )
        original_write(table, cells, *args)

    plan_operators = []
    samples = [{"sample_id": sample} for sample in ("A-1", "B,2", "--", None, "A1")]
    data_dir = write_tables(tmp_path, metadata_sheet=samples, assigned_sheet=samples)
    loaded_store, reference_store = (
        CellStore(spark, f"{tmp_path}/{name}") for name in ("loaded", "loose")
    )
    reference_store.replace("metadata", metadata_cells(spark, data_dir), 1)
    monkeypatch.setattr(
        cell_table.CellTable, "write_instalment_apart", capture_plan_and_write
    )
    load_runs(
        TableDelivery(LabTables(spark, data_dir)),
        loaded_store,
        1,
        AS_OF,
        REPORT_MODE,
        tables=["metadata"],
    )
    assert plan_operators == [["Exchange", "Generate"]]
    assert_same_rows(loaded_store.keyed_cells(), reference_store.keyed_cells())


def test_restarted_load_writes_one_file_per_bucket(scattered, tmp_path):
    rows = [{"raw_id": f"S1_{i}_L"} for i in range(3 * cell_table.RECORDS_PER_BLOCK)]
    data_dir = write_tables(tmp_path, cleaning_metrics=rows)
    store = CellStore(scattered, f"{tmp_path}/store")
    delivery = TableDelivery(LabTables(scattered, data_dir))
    for _ in ("stopped", "restarted"):
        load_runs(delivery, store, 1, AS_OF, tables=["analysis"])
    files = list(tmp_path.glob("store/analysis/file_id=1/instalment=1/*.parquet"))
    assert (
        len(files) == len({re.search(r"_(\d+)\.c", file.name)[1] for file in files}) > 1
    )
    for file in files:
        sort_keys = [
            (cell["attr_id"], cell["row_id"])
            for cell in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
    expected = run_sql(crosscheck_sql("analysis_cells"), data_dir)
    assert_same_rows(store.cells().select(expected.column_names), expected)


def test_reconcile_groups_each_table_by_load_id_only(spark, two_runs, tmp_path):
    store = CellStore(spark, str(tmp_path))
    receipt = load_runs(TableDelivery(two_runs), store, 1, AS_OF)
    report = reconcile(store)
    grouping_keys = re.findall(
        r"Keys \[\d+\]: \[(.*)\]\nFunctions \[3\]: \[partial_count",
        get_physical_plan(report),
    )
    assert [re.sub(r"#\w+", "", key) for key in grouping_keys] == ["file_id"] * 3
    expected = [
        (name, write_stats.cells, "whole")
        for name, write_stats in sorted(receipt.tables.items())
    ]
    assert to_sorted_tuples(report, "store_name", "stored_cells", "status") == expected
