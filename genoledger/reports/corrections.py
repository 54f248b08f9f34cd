"""Detect changes that later loads made to issued reports, and reissue the affected reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.operators.reshape import melt
from genoledger.operators.spreading import with_join_hint
from genoledger.reports.assembly import REPORT_ROW, collapse
from genoledger.reports.records import is_report_cell, get_report_records
from genoledger.reports.specs import ReportSpec
from genoledger.storage.parts import MultipartTable
from genoledger.storage.report_csv import write_run_reports
from genoledger.storage.workspace import background, checkpoint


def reissue_corrected_reports(
    cells: DataFrame,
    spec: ReportSpec,
    report_date: dt.date,
    folder: str,
    single_file: bool = False,
) -> DataFrame:
    """Write :func:`find_corrections` output to the ``<folder>/corrections`` table and affected reports to ``folder``."""
    timestamp_cells = cells.filter(is_report_cell("metadata", ["timestamp"]))
    load_times = timestamp_cells.groupBy("file_id").agg(
        F.max("attr_val").alias("loaded_at")
    )
    record_dfs = get_report_records(cells, spec.analysis, spec.metadata)
    with background(cells.sparkSession) as submit:
        futures = [submit(checkpoint, df) for df in (*record_dfs, load_times)]
    analysis, metadata, load_times = (future.result() for future in futures)
    corrections_table = MultipartTable(
        cells.sparkSession, f"{folder.rstrip('/')}/corrections"
    )
    corrections_table.replace(
        find_corrections(analysis, metadata, load_times, spec), f"{report_date:%Y%m%d}"
    )
    affected_records = analysis.join(
        corrections_table.read().select("cgs_number").distinct(),
        "cgs_number",
        "left_semi",
    )
    write_run_reports(
        checkpoint(collapse(affected_records, metadata, spec)),
        folder,
        report_date,
        single_file=single_file,
    )
    return corrections_table.read()


def find_corrections(
    analysis: DataFrame, metadata: DataFrame, load_times: DataFrame, spec: ReportSpec
) -> DataFrame:
    """Return one row per report cell whose ``present_value`` differs from its ``issued_value``.

    A run's report is treated as issued at the run's first load, using all loads up to that time. ``load_times`` holds
    each load's ``loaded_at``. Historical reports are not rebuilt: each distinct value carries its first load time, so
    one value history per sample and column serves every run that contains the sample.
    """
    load_times = with_join_hint(load_times, load_times.count())
    analysis, metadata = (
        records.join(load_times, "file_id", "left") for records in (analysis, metadata)
    )
    first_load_times = analysis.groupBy(*REPORT_ROW).agg(
        F.min("loaded_at").alias("first_loaded")
    )
    issue_times = (
        first_load_times.groupBy("cgs_number")
        .agg(F.min("first_loaded").alias("issued_at"))
        .dropna()
    )
    report_rows = first_load_times.join(issue_times, "cgs_number").withColumn(
        "report_row", F.struct(*REPORT_ROW)
    )
    analysis_history = _collect_value_history(
        analysis.withColumn("report_row", F.struct(*REPORT_ROW)),
        "report_row",
        spec.analysis,
    )
    metadata_history = _collect_value_history(metadata, "sample_id", spec.metadata)
    return (
        report_rows.join(analysis_history, "report_row")
        .unionByName(report_rows.join(metadata_history, "sample_id"))
        .withColumn(
            "issued",
            F.expr(
                "filter(dated, one -> one.since <= issued_at AND first_loaded <= issued_at)"
            ),
        )
        .filter("size(issued) < size(dated)")
        .selectExpr(
            *REPORT_ROW,
            "column_name",
            "issued_at",
            "CASE WHEN size(issued) > 0 THEN array_join(issued.attr_val, ',') END AS issued_value",
            "array_join(dated.attr_val, ',') AS present_value",
        )
    )


def _collect_value_history(
    records: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Collect the sorted distinct values per key and compared column, each with its first load time as ``since``."""
    compared_columns = {
        column: column for column in columns if column not in (*REPORT_ROW, "timestamp")
    }
    return (
        melt(records, [key, "loaded_at"], compared_columns)
        .filter("attr_val IS NOT NULL")
        .groupBy(key, F.col("attr_id").alias("column_name"), "attr_val")
        .agg(F.min("loaded_at").alias("since"))
        .groupBy(key, "column_name")
        .agg(F.sort_array(F.collect_list(F.struct("attr_val", "since"))).alias("dated"))
    )
