"""Diagnose how sample IDs match, or fail to match, between results and sheets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.cells import date, is_assigned
from genoledger.functions.ids import core_id, sheet_id
from genoledger.operators.edit_distance import join_within_one_edit
from genoledger.operators.reshape import union_all
from genoledger.samples import get_latest_sheet_rows, get_sample_calls
from genoledger.sources.manifest import get_fasta_files

_RUN_SAMPLE_KEY = ["run_id", "sample_id"]


def build_id_crosswalk(
    tool_tables: Mapping[str, DataFrame], sheets: Mapping[str, DataFrame]
) -> DataFrame:
    """Map every raw ID in the given tables to the normalised sample ID used as its join key."""

    def count_ids(tables: Mapping[str, DataFrame], id_column: str) -> DataFrame:
        id_dfs = (
            df.selectExpr(f"'{name}' AS source_table", f"{id_column} AS given_id")
            for name, df in tables.items()
        )
        return (
            union_all(id_dfs)
            .filter("given_id IS NOT NULL")
            .groupBy("source_table", "given_id")
            .count()
        )

    tool_ids = count_ids(tool_tables, "raw_id").withColumn(
        "sample_id", core_id("given_id")
    )
    sheet_ids = count_ids(sheets, "sample_id").withColumn(
        "sample_id", sheet_id("given_id")
    )
    return tool_ids.union(sheet_ids).selectExpr(
        "source_table",
        "given_id",
        "sample_id",
        "count AS lines",
        "coalesce(sample_id != '' AND sample_id NOT RLIKE '[^A-Za-z0-9_]', false) AS matchable",
    )


def get_measured_samples(metric_tables: Iterable[DataFrame]) -> DataFrame:
    """Return ``run_id`` and ``sample_id`` for every metric row that has a core ID, without deduplicating."""
    metric_rows = union_all(table.select("run_id", "raw_id") for table in metric_tables)
    return metric_rows.filter("contains(raw_id, '_')").select(
        "run_id", core_id().alias("sample_id")
    )


def get_listed_samples(
    metadata_sheet: DataFrame, assigned_sheet: DataFrame
) -> DataFrame:
    """Return one row per normalised sheet ID, with ``on_metadata`` and ``on_assigned`` flags."""
    return (
        metadata_sheet.selectExpr("sample_id", "true AS is_metadata")
        .union(assigned_sheet.selectExpr("sample_id", "false AS is_metadata"))
        .filter("sample_id IS NOT NULL")
        .groupBy(sheet_id().alias("sample_id"))
        .agg(
            F.expr("bool_or(is_metadata) AS on_metadata"),
            F.expr("bool_or(NOT is_metadata) AS on_assigned"),
        )
    )


def find_unlisted_samples(measured_df: DataFrame, listed_df: DataFrame) -> DataFrame:
    """Return each run's samples that are missing from a sheet, flagging those that would match without punctuation."""
    cleaned_id_lookup = listed_df.toDF(
        "cleaned_id", "would_be_on_metadata", "would_be_on_assigned"
    )
    cleaning_helps_sql = "(would_be_on_metadata AND NOT on_metadata) OR (would_be_on_assigned AND NOT on_assigned)"
    return (
        measured_df.distinct()
        .join(listed_df, "sample_id", "left")
        .fillna(False)
        .filter("NOT (on_metadata AND on_assigned)")
        .withColumn("cleaned_id", sheet_id())
        .join(cleaned_id_lookup, "cleaned_id", "left")
        .selectExpr(
            *_RUN_SAMPLE_KEY,
            "on_metadata",
            "on_assigned",
            f"coalesce({cleaning_helps_sql}, false) AS cleaning_helps",
        )
    )


def find_likely_typos(measured_df: DataFrame, listed_df: DataFrame) -> DataFrame:
    """For each sheet, fuzzy-match unlisted samples to unsequenced sheet IDs within an edit distance of one."""
    sequenced_df = measured_df.selectExpr("sample_id", "true AS sequenced").distinct()
    unmatched_df = (
        sequenced_df.join(listed_df, "sample_id", "full")
        .fillna(False)
        .selectExpr(
            "sample_id",
            "sequenced",
            "stack(2, 'metadata_sheet', on_metadata, 'assigned_sheet', on_assigned) AS (sheet, on_sheet)",
        )
        .filter("sample_id != '' AND sequenced != on_sheet")
        .withColumn("spelling", F.upper(sheet_id()))
    )
    unlisted_samples = unmatched_df.filter("sequenced").select(
        "sheet", "sample_id", "spelling"
    )
    unsequenced_ids = unmatched_df.filter("on_sheet").selectExpr(
        "sheet", "sample_id AS sheet_id", "spelling"
    )
    return join_within_one_edit(
        unlisted_samples, unsequenced_ids, "spelling", ["sheet"]
    )


def find_pending_samples(
    assigned_sheet: DataFrame,
    measured_df: DataFrame,
    archive_cells: DataFrame,
    as_of_date: dt.date,
) -> DataFrame:
    """Return assigned samples that have no result in the new runs or the archive, with the days since arrival."""
    archived_ids = archive_cells.filter(
        "store_name = 'analysis' AND attr_id = 'SAMPLE_ID'"
    ).select("attr_val")
    completed_ids = measured_df.select("sample_id").union(archived_ids).distinct()
    return (
        get_latest_sheet_rows(
            assigned_sheet, "reason_for_sequencing", "date_arrived", "sequencing_date"
        )
        .filter("sample_id != ''")
        .join(completed_ids, "sample_id", "left_anti")
        .withColumn("arrived", date("date_arrived"))
        .select(
            "sample_id",
            "reason_for_sequencing",
            "arrived",
            F.datediff(F.lit(as_of_date), "arrived").alias("days_waiting"),
            date("sequencing_date").isNotNull().alias("marked_sequenced"),
        )
    )


def compute_attrition(
    measured_df: DataFrame,
    lineage_calls: DataFrame,
    clade_calls: DataFrame,
    manifest: DataFrame,
    listed_df: DataFrame,
) -> DataFrame:
    """Count the samples remaining in each run after each stage required for a complete report row.

    Stage flags from all sources are unioned and aggregated once per run and sample, which avoids a join per stage.
    """
    stages = ["seen", "measured", "with_fasta", "with_lineage", "with_sheet"]
    seen_flag = F.lit(True).alias("seen")
    stage_flag_dfs = [
        measured_df.select(*_RUN_SAMPLE_KEY, seen_flag, F.lit(True).alias("measured")),
        get_sample_calls(lineage_calls).select(
            *_RUN_SAMPLE_KEY, seen_flag, is_assigned().alias("with_lineage")
        ),
        get_sample_calls(clade_calls).select(*_RUN_SAMPLE_KEY, seen_flag),
        get_fasta_files(manifest).selectExpr(*_RUN_SAMPLE_KEY, "used AS with_fasta"),
    ]
    funnel_exprs = (
        f"count_if({' AND '.join(stages[:stage_number])}) AS {stage}"
        for stage_number, stage in enumerate(stages, 1)
    )
    return (
        union_all(stage_flag_dfs)
        .groupBy(*_RUN_SAMPLE_KEY)
        .agg(*(F.bool_or(stage).alias(stage) for stage in stages[:-1]))
        .filter("seen")
        .join(
            listed_df.selectExpr("sample_id", "true AS with_sheet"), "sample_id", "left"
        )
        .groupBy("run_id")
        .agg(*map(F.expr, funnel_exprs))
    )
