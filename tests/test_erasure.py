"""Erasure purges matching records from the store's files and preserves all others. The samples and ages are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from genoledger.archive.erasure import erase_samples, get_minor_sample_ids
from genoledger.cli import main
from genoledger.reports.views import define_views
from genoledger.sources.tables import LabTables
from genoledger.storage.cell_store import CellStore
from genoledger.storage.filesystem import FileSystem
from tests.support import (
    assert_same_rows,
    create_df,
    record,
    to_sorted_tuples,
    write_tables,
)

ERASED_RECORDS = [
    record(
        "analysis",
        1,
        1,
        ("SAMPLE_ID", "AB-12"),
        ("CGS_Number", "R1"),
        ("clade", "private"),
    ),
    record(
        "metadata",
        1,
        0,
        ("SAMPLE_ID", "ZZ"),
        ("SAMPLE_ID", "kept"),
        ("SAMPLE_ID", "AB12"),
        ("Age", "private"),
    ),
    record(
        "variants", 2, 2, ("SAMPLE_ID", "S1_AB12_L1"), ("SNP", "private"), ("SNP", None)
    ),
]
RETAINED_RECORDS = [
    record(
        "analysis",
        1,
        2,
        ("SAMPLE_ID", "ab12"),
        ("CGS_Number", "R1"),
        ("clade", "AB12"),
        ("clade", "AB12"),
    ),
    record("analysis", 1, 3, ("SAMPLE_ID", None), ("SAMPLE_ID", "--")),
    record("variants", 3, 2, ("SAMPLE_ID", "AB12")),
]


@pytest.fixture
def store(spark, tmp_path):
    store = CellStore(spark, f"{tmp_path}/store")
    store.import_cells(
        LabTables(
            spark,
            write_tables(
                tmp_path, archive_cells=sum(ERASED_RECORDS + RETAINED_RECORDS, [])
            ),
        ).archive_cells
    )
    return store


def read_parquet_values(folder):
    return {
        value
        for file in Path(folder).rglob("*.parquet")
        for value in pq.read_table(file)["attr_val"].to_pylist()
    }


def assert_only_retained_records_remain(store):
    assert_same_rows(store.cells().drop("rec_no", "cell_id"), sum(RETAINED_RECORDS, []))
    assert "private" not in read_parquet_values(store.path)


def test_erases_whole_records_from_current_and_superseded_files_without_rewriting_other_loads(
    spark, store, tmp_path
):
    for load_rows in ([(0, "SAMPLE_ID", "ZZ"), (0, "Age", "private")], []):
        store.append(
            "metadata",
            create_df(
                spark, "row_id bigint, attr_id string, attr_val string", load_rows
            ),
            9,
        )
    define_views(store, "R1")
    unaffected_files = sorted(tmp_path.glob("store/variants/file_id=3/*/*"))
    (tmp_path / "samples.txt").write_text("ZZ\nAB 12\nAB12\n\nunknown\n")
    main(
        [
            "erase",
            store.path,
            f"{tmp_path}/samples.txt",
            f"{tmp_path}/account",
            f"{tmp_path}/disposal",
        ]
    )

    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/account")) == [
        ("analysis", 1, 1, "AB12", 3, 0),
        ("analysis", 1, 2, None, 4, 4),
        ("analysis", 1, 3, None, 2, 2),
        ("metadata", 1, 0, "AB12", 4, 0),
        ("variants", 2, 2, "AB12", 3, 0),
        ("variants", 3, 2, None, 1, 1),
    ]
    assert_only_retained_records_remain(store)
    assert "private" in read_parquet_values(tmp_path / "disposal")
    assert (
        unaffected_files
        and sorted(tmp_path.glob("store/variants/file_id=3/*/*")) == unaffected_files
    )
    assert to_sorted_tuples(
        spark.table(f"{store.database}.REPORT_FINAL"), "sample_id"
    ) == [("ab12",)]

    files = sorted(tmp_path.glob("store/**/*.parquet"))
    samples_df = create_df(spark, "sample_id string", [("AB12",), (None,)])
    assert (
        erase_samples(store, samples_df, f"{tmp_path}/disposal")
        .filter("cells_before != cells_after")
        .isEmpty()
    )
    assert sorted(tmp_path.glob("store/**/*.parquet")) == files
    with pytest.raises(ValueError, match="outside"):
        erase_samples(store, samples_df, f"{store.path}/bin")


def test_erasure_failure_between_renames_causes_no_data_loss(
    spark, store, tmp_path, monkeypatch
):
    def fail_move_into_analysis(fs, source, target, original_move=FileSystem.move):
        if target.startswith(f"{store.path}/analysis/"):
            raise OSError("lost")
        original_move(fs, source, target)

    samples_df = create_df(spark, "sample_id string", [("AB12",)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(FileSystem, "move", fail_move_into_analysis)
        erase_samples(store, samples_df, f"{tmp_path}/disposal")
    analysis_cells = [
        cell
        for cell in sum(ERASED_RECORDS + RETAINED_RECORDS, [])
        if cell["store_name"] == "analysis"
    ]
    assert_same_rows(
        store.cells().filter("store_name = 'analysis'").drop("rec_no", "cell_id"),
        analysis_cells,
    )
    assert not (tmp_path / "disposal").exists()
    erase_samples(store, samples_df, f"{tmp_path}/disposal")
    assert_only_retained_records_remain(store)


def test_minors_are_identified_from_latest_metadata_row(spark, tmp_path):
    ages = [
        ("A", "30"),
        ("A-", "17.9"),
        ("B", "3"),
        ("B", "NA"),
        ("C", "18"),
        ("D", "-1"),
        ("E", "0"),
        ("--", "5"),
    ]
    sheet = [{"sample_id": sample_id, "age": age} for sample_id, age in ages]
    tables = LabTables(spark, write_tables(tmp_path, metadata_sheet=sheet))
    assert to_sorted_tuples(get_minor_sample_ids(tables.metadata_sheet)) == [
        ("A",),
        ("E",),
    ]
