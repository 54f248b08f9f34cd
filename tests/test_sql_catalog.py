"""Tests for querying the store's catalog tables and views with SQL across loads and sessions."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from genoledger.cli import main
from genoledger.plans.queries import store_sql_catalog
from genoledger.reports.views import define_views, open_store
from genoledger.storage.cell_store import CellStore
from tests.support import create_df, to_sorted_tuples

TABLES = {
    "ANALYZED_DATA_TABLE": "analysis",
    "SAMPLE_METADATA_TABLE": "metadata",
    "SAMPLE_VARIANTS_TABLE": "variants",
}


def test_catalog_exposes_only_current_committed_data_across_sessions_and_processes(
    spark, tmp_path
):
    def make_cells(**attributes):
        return create_df(
            spark,
            "row_id bigint, attr_id string, attr_val string",
            [(1, *cell) for cell in attributes.items()],
        )

    def query_report():
        return to_sorted_tuples(
            user_session.sql("SELECT sample_id, clade, age FROM REPORT_FINAL")
        )

    define_views(CellStore(spark, f"{tmp_path}/store"), "R1")
    store = open_store(user_session := spark.newSession(), f"{tmp_path}/store")
    assert query_report() == []
    for clade in ("first try", "retry"):
        store.append(
            "analysis", make_cells(SAMPLE_ID="A", CGS_Number="R1", clade=clade), 1
        )
        assert query_report() == [("A", clade, None)]
    with pytest.raises(PySparkException, match="lost"):
        store.append(
            "analysis",
            spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS row_id"),
            1,
        )
    for file_id in (1, 2):
        store.append("metadata", make_cells(SAMPLE_ID="A", Age=f"{file_id}0"), file_id)
    assert query_report() == [("A", "retry", "10,20")]
    store.replace("metadata", make_cells(SAMPLE_ID="A", Age="30"), 3)
    assert query_report() == [("A", "retry", "30")]
    assert (
        user_session.sql(f"SELECT * FROM parquet.`{store.path}/analysis`").count() == 3
    )
    assert len(store.unused_folders()) == 2

    statement = "SELECT sample_id, age, (SELECT count(*) FROM SAMPLE_METADATA_TABLE) AS cells FROM REPORT_FINAL"
    command = [
        sys.executable,
        "-m",
        "genoledger",
        "sql",
        store.path,
        statement,
        "--output",
        f"{tmp_path}/answer",
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"sample_id": "A", "age": "30", "cells": 2}
    ]
