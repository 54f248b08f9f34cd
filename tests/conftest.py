"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample tables."""

import os
from pathlib import Path

import pytest

from genoledger.session import build_session
from genoledger.sources.tables import LabTables
from tests.awkward import generate_edge_case_tables
from tests.support import record, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def two_runs(spark, tmp_path_factory):
    runs = ("R1", "R2")
    data_dir = write_tables(
        tmp_path_factory.mktemp("two_runs"),
        run_files=[
            {"file_path": f"/data/{run}/analyzed_data/100k_1/f1/results.csv"}
            for run in runs
        ],
        cleaning_metrics=[
            {"run_id": run, "raw_id": raw_id}
            for run in runs
            for raw_id in ("S1_A_L", "S2_B_L", "x")
        ],
        variant_calls=[{"run_id": run, "file_name": "S1_A_L.snp"} for run in runs],
        metadata_sheet=[{"sample_id": "A"}],
        archive_cells=record("metadata", 40, 0, ("SAMPLE_ID", "old")),
    )
    return LabTables(spark, data_dir)


@pytest.fixture
def scattered(spark):
    """Return a session with partition coalescing and automatic broadcast joins disabled to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    return session
