"""Data quality queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoledger.defaults import AS_OF
from genoledger.quality import controls, coverage, ids, sheets
from genoledger.quality.turnaround import compute_monthly_turnaround
from genoledger.samples import extract_variant_calls
from genoledger.sources.manifest import classify_files
from genoledger.sources.tables import LabTables


def sample_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw sample ID in tool output, variant file names and sheets to its normalised join key."""
    tables = LabTables(spark, data_dir)
    tool_tables = {
        "cleaning_metrics": tables.cleaning_metrics,
        "aligned_metrics": tables.aligned_metrics,
        "snp_metrics": tables.snp_metrics,
        "lineage_calls": tables.lineage_calls,
        "clade_calls": tables.clade_calls,
        "variant_calls": extract_variant_calls(tables.variant_calls),
    }
    return ids.build_id_crosswalk(
        tool_tables, {**_get_sample_sheets(tables), "study_sheet": tables.study_sheet}
    )


def samples_missing_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples that are missing from a sheet and will therefore have blank report columns."""
    tables = LabTables(spark, data_dir)
    return ids.find_unlisted_samples(_get_measured_samples(tables), _listed(tables))


def sample_id_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sheet IDs that are likely typos of sequenced samples missing from that sheet."""
    tables = LabTables(spark, data_dir)
    return ids.find_likely_typos(
        ids.get_measured_samples([tables.cleaning_metrics]), _listed(tables)
    )


def sequencing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assigned samples that have no result yet, with their waiting time."""
    tables = LabTables(spark, data_dir)
    return ids.find_pending_samples(
        tables.assigned_sheet,
        _get_measured_samples(tables),
        tables.archive_cells,
        AS_OF.date(),
    )


def sample_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's samples by funnel stage: seen, measured, with a FASTA file, with a lineage and on a sheet."""
    tables = LabTables(spark, data_dir)
    manifest = classify_files(tables.run_files)
    return ids.compute_attrition(
        _get_measured_samples(tables),
        tables.lineage_calls,
        tables.clade_calls,
        manifest,
        _listed(tables),
    )


def sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid cells in the two manually maintained sheets so they can be corrected before a load."""
    return sheets.find_invalid_cells(_get_sample_sheets(LabTables(spark, data_dir)))


def report_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report cells in which conflicting values are merged into a comma-separated list."""
    return sheets.find_conflicting_values(LabTables(spark, data_dir).archive_cells)


def run_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise coverage and depth per run to help identify failed runs."""
    return coverage.summarise_runs(LabTables(spark, data_dir).aligned_metrics)


def best_result_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best result for each sample across groups and repeat runs."""
    return coverage.select_best_results(LabTables(spark, data_dir).aligned_metrics)


def read_input_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the coverage gained by analysing the same sample with more reads."""
    return coverage.compute_read_level_gains(LabTables(spark, data_dir).aligned_metrics)


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly turnaround times, in days, between collection, arrival, sequencing and analysis."""
    tables = LabTables(spark, data_dir)
    return compute_monthly_turnaround(tables.metadata_sheet, tables.assigned_sheet)


def blank_control_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's blank controls for contamination so reports for affected runs can be withheld."""
    tables = LabTables(spark, data_dir)
    return controls.check_blank_controls(
        tables.aligned_metrics, extract_variant_calls(tables.variant_calls)
    )


def repeat_genome_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check genome concordance for samples sequenced in multiple runs to detect sample swaps."""
    return controls.check_repeat_concordance(LabTables(spark, data_dir).clade_calls)


def _get_sample_sheets(tables: LabTables) -> dict[str, DataFrame]:
    return {
        "metadata_sheet": tables.metadata_sheet,
        "assigned_sheet": tables.assigned_sheet,
    }


def _get_measured_samples(tables: LabTables) -> DataFrame:
    return ids.get_measured_samples(
        [tables.cleaning_metrics, tables.aligned_metrics, tables.snp_metrics]
    )


def _listed(tables: LabTables) -> DataFrame:
    return ids.get_listed_samples(tables.metadata_sheet, tables.assigned_sheet)
