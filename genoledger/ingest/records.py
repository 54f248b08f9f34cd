"""Build analysis records, which combine a result's metrics, lineage and clade under the sample's core id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.ids import core_id, is_sample_id
from genoledger.ingest.matching import (
    CLADE_LINEAGE_JOIN,
    METRICS_CALLS_JOIN,
    GENOME_FILES_JOIN,
    LineJoiner,
)
from genoledger.ingest.metrics import IS_TITLE_LINE, MEASURES
from genoledger.operators.reshape import DYNAMIC_CELLS_COLUMN, cell_array_sql, union_all
from genoledger.schema import (
    CLADE,
    CLEANING,
    FOLDER_KEY,
    LINEAGE,
    RESULT_KEY,
    SNP,
    TOOL_KINDS,
    FileKind,
)
from genoledger.sources.manifest import get_fasta_files

METRIC_COLUMNS = [
    *CLEANING.columns,
    *MEASURES,
    *SNP.columns,
    "cgs_number",
    "genbank_reference_file",
]

# A record's source lines. These distinguish duplicate records so that skew joins distribute them across tiles.
SOURCE_LINE_COLUMNS = ["cleaning_line", "snp_line", "clade_line", "lineage_line"]

_RECORD_COLUMNS = [
    *RESULT_KEY,
    "sample_id",
    *METRIC_COLUMNS,
    *CLADE.columns,
    *LINEAGE.columns,
    DYNAMIC_CELLS_COLUMN,
]


def keep_first_file_lines(caller_lines: DataFrame) -> DataFrame:
    """Keep only the lines from each folder's first file by name, so reruns in the same folder are not loaded."""
    first_files = caller_lines.groupBy(*FOLDER_KEY).agg(
        F.min("file_name").alias("file_name")
    )
    return caller_lines.join(first_files, [*FOLDER_KEY, "file_name"], "left_semi")


def merge_calls(
    lineage_lines: DataFrame, clade_lines: DataFrame, joiner: LineJoiner
) -> DataFrame:
    """Join lineage and clade lines across a group's folders, excluding the reference genome and rows with no raw id."""

    def prepare_join_side(lines: DataFrame, kind: FileKind) -> DataFrame:
        line_hash = F.xxhash64("folder", "line_no").alias(f"{kind.name}_line")
        return lines.filter(is_sample_id()).select(
            *CLADE_LINEAGE_JOIN.keys, *kind.columns, line_hash
        )

    return joiner.join(
        prepare_join_side(clade_lines, CLADE),
        prepare_join_side(lineage_lines, LINEAGE),
        CLADE_LINEAGE_JOIN,
    )


def build_records(
    metrics: DataFrame, calls: DataFrame | None, joiner: LineJoiner
) -> DataFrame:
    """Join metric rows to merged calls on group and raw id, dropping rows whose raw id has no core id.

    A record without metrics has a null ``cgs_number``: it is stored, but does not appear in any run's report.
    """
    records = (
        metrics if calls is None else joiner.join(metrics, calls, METRICS_CALLS_JOIN)
    )
    records = records.filter("contains(raw_id, '_')").withColumn("sample_id", core_id())
    available_columns = set(records.columns)
    return records.select(
        *(
            column
            for column in _RECORD_COLUMNS + SOURCE_LINE_COLUMNS
            if column in available_columns
        )
    )


def attach_fasta(
    records: DataFrame,
    manifest: DataFrame,
    joiner: LineJoiner,
    all_groups: bool = False,
) -> DataFrame:
    """Add ``fasta_path`` by joining records to FASTA files on run and sample id, dropping unmatched records.

    Only the run's first group with FASTA files is used, unless ``all_groups`` is set.
    """
    fasta_files = (
        get_fasta_files(manifest)
        if all_groups
        else get_fasta_files(manifest).filter("used")
    )
    fasta_paths = fasta_files.select("run_id", "sample_id", "fasta_path")
    return joiner.join(records, fasta_paths, GENOME_FILES_JOIN).select(
        *records.columns, "fasta_path"
    )


def union_tool_lines(lines_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tool tables, tagging each line with its ``kind`` and packing its cells into ``open_cells``."""
    return union_all(
        lines_by_kind[kind.name].selectExpr(
            f"'{kind.name}' AS kind",
            *RESULT_KEY,
            "line_no",
            f"{cell_array_sql(kind.columns)} AS {DYNAMIC_CELLS_COLUMN}",
        )
        for kind in TOOL_KINDS
        if kind.name in lines_by_kind
    )


def quarantine(tool_lines: DataFrame) -> DataFrame:
    """Return the tool lines rejected for having no sample id, with all their cells so that they can be repaired."""
    missing_sample_id = f"raw_id IS NULL OR NOT (contains(raw_id, '_') OR (kind = 'cleaning' AND {IS_TITLE_LINE}))"
    return tool_lines.filter(missing_sample_id).selectExpr(
        "kind",
        *FOLDER_KEY,
        "line_no",
        "raw_id",
        "IF(raw_id IS NULL, 'no_raw_id', 'no_core_id') AS reason",
        f"to_json({DYNAMIC_CELLS_COLUMN}) AS cells",
    )
