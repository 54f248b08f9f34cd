"""The steps of a load, each exposed as a query over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoledger.defaults import AS_OF, FIRST_LOAD_ID
from genoledger.ingest.cells import (
    melt_variant_calls,
    melt_records,
    melt_sheet_lines,
    sheet_lines,
)
from genoledger.ingest.delivery import TableDelivery
from genoledger.ingest.matching import LineJoiner
from genoledger.ingest.metrics import (
    combine_metrics,
    cast_means_to_double,
    compute_paired_means,
    with_provenance,
)
from genoledger.ingest.records import (
    METRIC_COLUMNS,
    SOURCE_LINE_COLUMNS,
    keep_first_file_lines,
    merge_calls,
    quarantine,
)
from genoledger.operators.reshape import DYNAMIC_CELLS_COLUMN
from genoledger.samples import extract_variant_calls
from genoledger.schema import ASSIGNED_SHEET, METADATA_SHEET, METRIC_KINDS, RESULT_KEY
from genoledger.sources.manifest import classify_files
from genoledger.sources.tables import LabTables
from genoledger.storage.findings import record_findings
from genoledger.storage.workspace import background, checkpoint, make_output_path

_METRIC_ROW_KEY = [*RESULT_KEY, "cleaning_line", "snp_line"]


def paired_read_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage and depth per sample and folder, averaged over paired reads."""
    return cast_means_to_double(
        compute_paired_means(LabTables(spark, data_dir).aligned_metrics)
    )


def sample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each folder's cleaning, alignment and mutation metrics, and add the run id and GenBank file names."""
    tables = LabTables(spark, data_dir)
    means = cast_means_to_double(compute_paired_means(tables.aligned_metrics))
    joiner = LineJoiner.of_tables(
        {"cleaning": tables.cleaning_metrics, "snp": tables.snp_metrics}
    )
    metrics = combine_metrics(
        tables.cleaning_metrics, means, tables.snp_metrics, joiner
    )
    return with_provenance(metrics, classify_files(tables.run_files)).select(
        *_METRIC_ROW_KEY, *METRIC_COLUMNS
    )


def lineage_clade_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lineage and clade calls on group and raw id."""
    tables = LabTables(spark, data_dir)
    lines = {
        "lineage": keep_first_file_lines(tables.lineage_calls),
        "clade": keep_first_file_lines(tables.clade_calls),
    }
    return merge_calls(
        lines["lineage"], lines["clade"], LineJoiner.of_tables(lines)
    ).drop(*SOURCE_LINE_COLUMNS)


def analysis_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record for every result. Lines without a sample id are written to quarantine."""
    delivery = TableDelivery(LabTables(spark, data_dir))
    with background(spark) as submit:
        submit(
            record_findings,
            quarantine(delivery.tool_lines()),
            make_output_path(spark, "quarantine"),
        )
        return delivery.records()


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tool lines a load would quarantine because their raw id is missing or has no core id."""
    return quarantine(TableDelivery(LabTables(spark, data_dir)).tool_lines()).drop(
        "cells"
    )


def analysis_with_fasta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records included in a report load, each with its FASTA path."""
    return TableDelivery(LabTables(spark, data_dir)).records_with_fasta()


def analysis_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melt the analysis records of all runs into cells for a single load."""
    return melt_records(
        TableDelivery(LabTables(spark, data_dir)).records(), FIRST_LOAD_ID
    )


def metadata_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melt both sample sheets into cells for a single load."""
    tables = LabTables(spark, data_dir)
    lines = sheet_lines(tables.metadata_sheet, METADATA_SHEET).union(
        sheet_lines(tables.assigned_sheet, ASSIGNED_SHEET)
    )
    return melt_sheet_lines(lines, FIRST_LOAD_ID, AS_OF)


def variant_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melt the variant calls of all runs into cells for a single load."""
    return melt_variant_calls(
        extract_variant_calls(LabTables(spark, data_dir).variant_calls), FIRST_LOAD_ID
    )
