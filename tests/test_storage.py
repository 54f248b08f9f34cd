"""Tests for atomic writes, idempotent retries and CSV report round trips."""

import datetime as dt
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from genoledger.archive.snapshots import LatestMetadata
from genoledger.cli import main
from genoledger.ingest.delivery import TableDelivery
from genoledger.plans.loads import REPORT_MODE, extend_load, load_runs
from genoledger.sources.tables import LabTables
from genoledger.storage import report_csv
from genoledger.storage.cell_store import CellStore
from genoledger.storage.filesystem import FileSystem
from genoledger.storage.parts import MultipartTable
from genoledger.storage.report_csv import write_report, write_run_reports
from genoledger.storage.workspace import (
    checkpoint_with_metrics,
    make_output_path,
    scratch_scope,
    write_scratch_table,
)
from tests.support import (
    NOON,
    assert_same_rows,
    create_df,
    read_report,
    summarize_stored_records,
    to_sorted_tuples,
)

DAY = dt.date(2022, 6, 1)


def test_failed_write_is_not_committed_and_retry_overwrites_part(spark, tmp_path):
    table = MultipartTable(spark, f"{tmp_path}/odd [name]", "id bigint")
    table.append(spark.range(1), "first")
    table.append(spark.range(10, 12), "second")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(20, 26, 1, 3).selectExpr(
                "IF(id = 25, raise_error('lost'), id) AS id"
            ),
            "second",
        )
    assert to_sorted_tuples(table.read()) == [(0,), (10,), (11,)]

    table.append(spark.range(30, 31), "second")
    assert to_sorted_tuples(table.read()) == [(0,), (30,)]
    table.replace(table.read().filter("id > 0"), "third")
    assert to_sorted_tuples(table.read()) == [(30,)]
    assert len(table.unused_folders()) == 4


def test_checkpoint_with_metrics_runs_a_single_job(spark):
    spark.sparkContext.setJobGroup("measured", "a checkpoint with metrics")
    df, metrics = checkpoint_with_metrics(spark.range(10), F.count("*"), F.max("id"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        metrics == [10, 9]
        and len(spark.sparkContext.statusTracker().getJobIdsForGroup("measured")) == 1
    )
    assert checkpoint_with_metrics(
        df.filter("id < 0").distinct(), F.count("*"), F.max("id")
    )[1] == [0, None]


def test_loads_append_and_only_report_mode_overwrites_metadata(
    spark, two_runs, tmp_path
):
    store = CellStore(spark, str(tmp_path))
    store.import_cells(two_runs.archive_cells)
    with pytest.raises(ValueError, match="another load"):
        load_runs(TableDelivery(two_runs), store, 40, NOON)
    with pytest.raises(FileExistsError):
        store.import_cells(two_runs.archive_cells)

    load_runs(TableDelivery(two_runs, runs=["R2"]), store, store.next_load_id(), NOON)
    initial_summary = [
        ("analysis", 41, 2, 2),
        ("metadata", 40, 1, 0),
        ("metadata", 41, 1, 0),
        ("variants", 41, 1, 2),
    ]
    assert summarize_stored_records(store) == initial_summary
    gaps = to_sorted_tuples(
        store.findings("folder_gaps"), "file_id", "run_id", "lacking"
    )
    assert gaps == [(41, "R2", "cleaning,aligned,snp,clade")]
    assert to_sorted_tuples(store.findings("quarantine"), "run_id", "raw_id") == [
        ("R2", "x")
    ]
    assert to_sorted_tuples(store.findings("sheet_gaps"), "kind", "status") == [
        ("assigned", "no_lines")
    ]

    load_runs(TableDelivery(two_runs), store, 42, NOON, REPORT_MODE)
    assert summarize_stored_records(store) == [
        initial_summary[0],
        ("metadata", 42, 1, 0),
        initial_summary[3],
        ("variants", 42, 2, 4),
    ]
    store.attach()
    assert spark.table(f"{store.database}.SAMPLE_VARIANTS_TABLE").count() == 3 * 12


def test_retry_reruns_incomplete_load_and_skips_completed_load(
    spark, two_runs, tmp_path
):
    store = CellStore(spark, str(tmp_path))
    load_runs(TableDelivery(two_runs), store, 1, NOON, tables=["analysis"])
    assert summarize_stored_records(store) == [("analysis", 1, 4, 4)]

    load_runs(TableDelivery(two_runs, runs=["R1"]), store, 1, NOON)
    assert summarize_stored_records(store) == [
        ("analysis", 1, 2, 2),
        ("metadata", 1, 1, 0),
        ("variants", 1, 1, 2),
    ]
    files_before = sorted(tmp_path.rglob("*"))
    load_runs(TableDelivery(two_runs, runs=["R1"]), store, 1, NOON)
    with pytest.raises(ValueError, match="another load"):
        load_runs(TableDelivery(two_runs), store, 1, NOON + dt.timedelta(days=1))
    assert sorted(tmp_path.rglob("*")) == files_before

    late_delivery = TableDelivery(two_runs, runs=["R2"])
    with pytest.raises(ValueError, match="would replace"):
        extend_load(store, 1, 1, late_delivery.records())
    for _ in range(2):
        extend_load(store, 1, 2, late_delivery.records(), late_delivery.variant_calls())
    assert summarize_stored_records(store) == [
        ("analysis", 1, 4, 4),
        ("metadata", 1, 1, 0),
        ("variants", 1, 2, 4),
    ]

    extend_load(store, 1, 3, late_delivery.records())
    for stored_instalment in (1, 2):
        with pytest.raises(ValueError, match="would replace"):
            extend_load(store, 1, stored_instalment, late_delivery.records())
    assert store.next_load_id() == 2


def test_metadata_merge_is_idempotent(spark, awkward, tmp_path):
    tables = LabTables(spark, awkward)
    latest_metadata = LatestMetadata(spark, str(tmp_path))
    latest_metadata.start_from(tables.archive_cells)
    latest_metadata.merge(tables.metadata_sheet, tables.assigned_sheet, NOON)
    after_first_merge = latest_metadata.cells().drop("action").toArrow()
    latest_metadata.merge(
        tables.metadata_sheet, tables.assigned_sheet, NOON + dt.timedelta(days=1)
    )
    assert_same_rows(latest_metadata.cells().drop("action"), after_first_merge)
    assert set(to_sorted_tuples(latest_metadata.cells(), "action")) == {
        ("kept",),
        ("unchanged",),
    }


def test_csv_export_preserves_text_and_escapes_run_names_in_paths(spark, tmp_path):
    # Synthetic values covering CSV quoting and escaping edge cases.
    texts = [
        " outer ",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "carriage\rreturn",
        "both\r\nof them",
        "back\\",
        "#é😀",
    ]
    runs = ["R 1+é", "../up", "a=b%41"]
    reports_df = create_df(
        spark,
        "sample_id string, cgs_number string",
        [(text, run) for text in texts for run in runs],
    )
    write_run_reports(reports_df, f"{tmp_path}/", DAY, part_rows=3)

    report_names = [
        f"PRELIMINARY_REPORT_20220601_{name}.csv"
        for name in ("R 1+é", "..%2Fup", "a=b%2541")
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(report_names)
    for run, name in zip(runs, report_names):
        assert read_report(tmp_path / name) == (
            ["SAMPLE_ID", "CGS_NUMBER"],
            sorted([text, run] for text in texts),
        )


@pytest.mark.parametrize("in_tasks", [True, False])
@pytest.mark.parametrize("single_file", [False, True])
def test_retry_resumes_interrupted_export(
    spark, tmp_path, monkeypatch, single_file, in_tasks
):
    def export_reports(sample_id, *runs):
        reports_df = create_df(
            spark,
            "sample_id string, cgs_number string",
            [(sample_id, run) for run in runs],
        )
        return write_run_reports(
            reports_df, str(tmp_path), DAY, single_file=single_file
        )

    monkeypatch.setattr(report_csv, "_RENAMED_IN_TASKS", ("file:",) if in_tasks else ())
    with pytest.raises((OSError, Py4JJavaError)):
        export_reports("first try", "R1", "a name that no file can have " * 10)
    assert export_reports("retry", "R1", "R2") == 1
    output_files = sorted(
        tmp_path.glob("PRELIMINARY*.csv" if single_file else "PRELIMINARY*/part*.csv")
    )
    assert [path.read_text().splitlines()[1:] for path in output_files] == [
        ["first try,R1"],
        ["retry,R2"],
    ]
    with pytest.raises(FileExistsError):
        write_report(create_df(spark, "sample_id string", []), str(tmp_path), "R1", DAY)


def test_executors_publish_all_reports(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(FileSystem, "move")
    monkeypatch.delattr(FileSystem, "glob")
    reports_df = spark.range(600).selectExpr(
        "string(id) AS sample_id", "'R' || id % 300 AS cgs_number"
    )
    assert write_run_reports(reports_df, f"{tmp_path}/a b%41", DAY) == 300
    assert (
        len(list(tmp_path.glob("a b%41/*")))
        == len(list(tmp_path.glob("*/PRELIMINARY*/part*.csv")))
        == 300
    )


def test_output_paths_are_unique_and_under_checkpoint_dir(spark):
    output_paths = {make_output_path(spark, "job") for _ in range(2)}
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert len(output_paths) == 2
    assert {Path(path).parent for path in output_paths} == {Path(checkpoint_dir)}


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = write_scratch_table(spark.range(3))
    with scratch_scope(spark):
        scoped_file, *_ = write_scratch_table(outer_df).inputFiles()
        assert FileSystem(spark, scoped_file).exists(scoped_file)
    assert (
        not FileSystem(spark, scoped_file).exists(scoped_file)
        and write_scratch_table(outer_df).count() == 3
    )
