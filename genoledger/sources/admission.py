"""Validate that delivered runs have their required sheets, so a load cannot erase metadata or empty a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoledger.functions.ids import core_id, sheet_id
from genoledger.functions.literals import literal
from genoledger.schema import (
    CALLER_KINDS,
    METRIC_KINDS,
    SHEET_KINDS,
    DEFAULT_SHEET_PATHS,
    SheetPaths,
    get_kind_names,
)
from genoledger.sources.delimited import open_columns, opened, read_lines
from genoledger.sources.manifest import classify_files, filter_by_kinds, list_run_files
from genoledger.storage.workspace import checkpoint

_DELIVERY_KEYS = ["root", "run_id"]


class AdmissionError(Exception):
    """Raised when a load is aborted because a required sheet is missing or unusable."""


def check_deliveries(
    files: DataFrame, sheets: SheetPaths = DEFAULT_SHEET_PATHS
) -> DataFrame:
    """Run :func:`admission` on a table of delivered files or a listing of run folders."""
    manifest = classify_files(files, sheets)
    metric_lines = read_lines(
        opened(filter_by_kinds(manifest, METRIC_KINDS), METRIC_KINDS)
    )
    sheet_lines = read_lines(
        opened(filter_by_kinds(manifest, SHEET_KINDS), sheets.kinds), sheets.kinds
    )
    return admission(manifest, checkpoint(metric_lines.union(sheet_lines)), sheets)


def admission(
    manifest: DataFrame, lines: DataFrame, sheets: SheetPaths, all_studies: bool = False
) -> DataFrame:
    """Extend :func:`check_required_sheets` with counts of the run's ``samples`` and those ``listed`` in each sheet.

    A run is ``admitted`` if all its sheets are ``ok``; samples missing from a sheet do not block admission.
    """
    required_sheets = checkpoint(
        check_required_sheets(manifest, lines, sheets, all_studies)
    )
    run_samples = open_columns(lines, METRIC_KINDS, "raw_id").select(
        *_DELIVERY_KEYS, core_id().alias("sample_id")
    )
    sheet_samples = open_columns(lines, SHEET_KINDS, "sample_id").select(
        "file_path", sheet_id().alias("sample_id")
    )
    return (
        required_sheets.join(run_samples.dropna().distinct(), _DELIVERY_KEYS, "left")
        .join(
            sheet_samples.distinct().withColumn("is_listed", F.lit(True)),
            ["file_path", "sample_id"],
            "left",
        )
        .groupBy(*required_sheets.columns)
        .agg(
            F.count("sample_id").alias("samples"), F.count("is_listed").alias("listed")
        )
        .withColumn(
            "admitted",
            F.expr("bool_and(status = 'ok')").over(Window.partitionBy(*_DELIVERY_KEYS)),
        )
    )


def check_required_sheets(
    manifest: DataFrame, lines: DataFrame, sheets: SheetPaths, all_studies: bool = False
) -> DataFrame:
    """Return one row per root, run and required sheet, with a ``status`` of absent, unusable, no_lines or ok.

    Runs with lineage or clade files require the metadata and assigned sheets under their own root; other runs
    require their study sheet. If ``all_studies`` is set, every run is treated as a study.
    """
    needs_root_sheets = F.bool_or(
        F.col("kind").isin(get_kind_names(CALLER_KINDS))
    ) & F.lit(not all_studies)
    required_kinds = F.when(
        needs_root_sheets, F.lit(["metadata", "assigned"])
    ).otherwise(F.lit(["study"]))
    path_sql = f"""root || '/' || CASE kind
        WHEN 'metadata' THEN {literal(sheets.metadata)}
        WHEN 'assigned' THEN {literal(sheets.assigned)}
        ELSE run_id || '/' || {literal(sheets.study)}
    END"""
    status_sql = "CASE WHEN NOT bool_or(usable) THEN 'unusable' WHEN max(line_no) = 0 THEN 'no_lines' ELSE 'ok' END"
    sheet_statuses = (
        filter_by_kinds(lines, SHEET_KINDS)
        .filter("line_no <= 1")
        .groupBy("file_path")
        .agg(F.expr(f"{status_sql} AS status"))
    )
    return (
        list_run_files(manifest)
        .groupBy(*_DELIVERY_KEYS)
        .agg(F.explode(required_kinds).alias("kind"))
        .withColumn("file_path", F.expr(path_sql))
        .join(sheet_statuses, "file_path", "left")
        .selectExpr(
            *_DELIVERY_KEYS, "kind", "file_path", "coalesce(status, 'absent') AS status"
        )
    )
