"""Queries over the file listing and delivered file tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.operators.reshape import DYNAMIC_CELLS_COLUMN, melt
from genoledger.schema import (
    CLADE,
    FOLDER_KEY,
    LINEAGE,
    METRIC_KINDS,
    RESULT_KEY,
    SHEET_KINDS,
    VARIANTS,
    FileKind,
)
from genoledger.sources.admission import check_deliveries
from genoledger.sources.file_checks import check_files, summarize_header_layouts
from genoledger.sources.manifest import (
    classify_files,
    describe_files,
    get_fasta_files,
    get_genbank_names,
    check_run_layout,
)
from genoledger.sources.tables import LabTables
from genoledger.storage.findings import record_findings
from genoledger.storage.parts import MultipartTable
from genoledger.storage.workspace import make_output_path


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run, group, folder and kind of every listed file, and whether it is selected for loading."""
    return describe_files(classify_files(LabTables(spark, data_dir).run_files))


def run_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each folder's missing required files and whether its run is ready to load."""
    return check_run_layout(classify_files(LabTables(spark, data_dir).run_files))


def fasta_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every FASTA file with its sample ID and whether a report load attaches it."""
    return get_fasta_files(classify_files(LabTables(spark, data_dir).run_files))


def folder_genbank_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's GenBank reference file names as they will appear in its records."""
    return get_genbank_names(classify_files(LabTables(spark, data_dir).run_files))


def inbox_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every delivered table file: empty, no_key, ragged, incomplete or ok."""
    return check_files(classify_files(LabTables(spark, data_dir).inbox_files))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the header layouts seen for each file kind to detect schema drift in tool output."""
    return summarize_header_layouts(
        classify_files(LabTables(spark, data_dir).inbox_files)
    )


def delivery_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered run's required sheets, their validation status and how many samples they list."""
    results_table = MultipartTable(spark, make_output_path(spark, "admission"))
    results_table.replace(
        check_deliveries(LabTables(spark, data_dir).inbox_files), "check"
    )
    return results_table.read().withColumn("root", F.substring_index("root", "/", -1))
