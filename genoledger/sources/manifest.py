"""Classify listed files by kind, run, group and folder, and select the files to load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.ids import core_id, variant_file_id
from genoledger.functions.literals import literal, string_literals_sql
from genoledger.operators.spreading import with_column_evaluated_once
from genoledger.schema import (
    CALLER_KINDS,
    FOLDER_KEY,
    METRIC_KINDS,
    TOOL_KINDS,
    DEFAULT_SHEET_PATHS,
    FileKind,
    SheetPaths,
    get_kind_names,
)

_TOOL_FOLDER = "*/analyzed_data/*/*"

# Glob pattern for each file kind, relative to the root. * matches within one path segment. The first match wins.
_TOOL_FILE_PATTERNS = {
    "cleaning": f"{_TOOL_FOLDER}/_metrics/01_Cleaning.met",
    "aligned": f"{_TOOL_FOLDER}/_metrics/02_Aligned.met",
    "snp": f"{_TOOL_FOLDER}/_metrics/03_SNP_Table.met",
    "summary": f"{_TOOL_FOLDER}/_snps/*snpSummary.snp",
    "variants": f"{_TOOL_FOLDER}/_snps/*.snp",
    "lineage": f"{_TOOL_FOLDER}/results*",
    "clade": f"{_TOOL_FOLDER}/nextclade*",
    "genbank": f"{_TOOL_FOLDER}/*.gb",
    "fasta": "*/Analyzed_data/*/*/_genomes/S*.fasta",
}

# Indexes of the run, group and folder in the root-relative ``segments`` array.
_SEGMENT_INDEXES = {"run_id": 0, "grp": 2, "folder": 3}


def _prefix_match_sql(pattern: str) -> str:
    """Build a SQL predicate that matches the leading ``segments`` against a path pattern."""
    conditions = []
    for index, segment_pattern in enumerate(pattern.split("/")):
        segment = f"get(segments, {index})"
        prefix, wildcard, suffix = segment_pattern.partition("*")
        if not wildcard:
            conditions.append(f"{segment} = {literal(segment_pattern)}")
        elif not prefix and not suffix:
            conditions.append(f"{segment} != ''")
        else:
            conditions.append(f"{segment} LIKE '{prefix}%{suffix}'")
    return " AND ".join(reversed(conditions))


def classify_files(
    files: DataFrame, sheets: SheetPaths = DEFAULT_SHEET_PATHS
) -> DataFrame:
    """Add ``root``, ``kind``, ``run_id``, ``grp``, ``folder`` and ``file_name`` to a batch or streaming listing.

    The root is the first segment of ``file_path`` unless the listing already has a ``root`` column.
    """
    if "root" not in files.columns:
        is_absolute = "startswith(file_path, '/') AND NOT startswith(file_path, '//')"
        files = files.selectExpr(
            "*",
            f"CASE WHEN {is_absolute} THEN substring_index(file_path, '/', 2) END AS root",
        )
    files = files.selectExpr(
        "*", "split(substring(file_path, length(root) + 2), '/') AS segments"
    )
    patterns = {
        **_TOOL_FILE_PATTERNS,
        "metadata": sheets.metadata,
        "assigned": sheets.assigned,
        "study": f"*/{sheets.study}",
    }
    when_clauses = (
        f"WHEN size(segments) = {pattern.count('/') + 1} AND {_prefix_match_sql(pattern)} THEN '{kind}'"
        for kind, pattern in patterns.items()
    )

    def extract_segment_sql(name: str, *kinds: str) -> str:
        return f"CASE WHEN kind IN ({string_literals_sql(kinds)}) THEN get(segments, {_SEGMENT_INDEXES[name]}) END AS {name}"

    return with_column_evaluated_once(
        files, "kind", f"CASE {' '.join(when_clauses)} ELSE 'other' END"
    ).selectExpr(
        "*",
        extract_segment_sql("run_id", *_TOOL_FILE_PATTERNS, "study"),
        extract_segment_sql("grp", *_TOOL_FILE_PATTERNS),
        extract_segment_sql("folder", *_TOOL_FILE_PATTERNS),
        "substring_index(file_path, '/', -1) AS file_name",
    )


def _filter_by_kind(manifest: DataFrame, kind: str) -> DataFrame:
    """Filter to one file kind. Checking the path suffix first avoids classifying files that cannot match."""
    suffix = _TOOL_FILE_PATTERNS.get(kind, "").rpartition("*")[2]
    return manifest.filter(f"endswith(file_path, '{suffix}') AND kind = '{kind}'")


def filter_by_kinds(manifest: DataFrame, kinds: Sequence[FileKind]) -> DataFrame:
    """Filter rows to the given file kinds."""
    return manifest.filter(f"kind IN ({string_literals_sql(get_kind_names(kinds))})")


def select_files_to_load(manifest: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Select the first tool file by path for each folder and kind, with its ``columns``. Only these are loaded."""
    first_file = F.min(F.struct("file_path", *columns)).alias("first")
    return (
        filter_by_kinds(manifest, TOOL_KINDS)
        .groupBy("kind", *FOLDER_KEY)
        .agg(first_file)
        .select("kind", *FOLDER_KEY, "first.*")
    )


def describe_files(manifest: DataFrame) -> DataFrame:
    """Return one row per file, with ``raw_id`` for variant files and a ``chosen`` flag for the tool files to load."""
    selected_files = select_files_to_load(manifest).selectExpr(
        "file_path", "true AS chosen"
    )
    return manifest.join(selected_files, "file_path", "left").select(
        "file_path",
        "kind",
        *FOLDER_KEY,
        "file_name",
        F.when(F.col("kind") == "variants", variant_file_id()).alias("raw_id"),
        F.expr("chosen IS NOT NULL AS chosen"),
    )


def list_folder_files(manifest: DataFrame) -> DataFrame:
    """List files at any depth in tool output folders, including unrecognized files, with their folder keys."""
    key_columns = {
        name: F.get("segments", index) for name, index in _SEGMENT_INDEXES.items()
    }
    flagged_files = with_column_evaluated_once(
        manifest,
        "in_folder",
        f"size(segments) > 4 AND {_prefix_match_sql(_TOOL_FOLDER)}",
    )
    return flagged_files.filter("in_folder").withColumns(key_columns)


def list_run_files(manifest: DataFrame) -> DataFrame:
    """List files at any depth in each run's tool output, including unrecognized files, with their ``run_id``."""
    run_id_sql = f"CASE WHEN size(segments) > 2 AND {_prefix_match_sql('*/analyzed_data')} THEN segments[0] END"
    return with_column_evaluated_once(
        manifest.drop("run_id"), "run_id", run_id_sql
    ).dropna(subset="run_id")


def run_roots(manifest: DataFrame) -> DataFrame:
    """Return the distinct ``run_id`` and ``root`` pairs that have tool output."""
    return list_run_files(manifest).select("run_id", "root").distinct()


def check_folder_layout(
    manifest: DataFrame, required_kinds: Sequence[FileKind] = TOOL_KINDS
) -> DataFrame:
    """Report the required file kinds missing from each folder. Runs with a study sheet require only metric files."""
    study_runs = (
        _filter_by_kind(manifest, "study")
        .selectExpr("run_id", "true AS is_study")
        .distinct()
    )
    file_counts = (
        list_folder_files(manifest)
        .groupBy(*FOLDER_KEY)
        .agg(
            *(
                F.expr(f"count_if(kind = '{name}') AS {name}")
                for name in get_kind_names(TOOL_KINDS)
            ),
            F.expr("count_if(kind = 'variants') AS variant_files"),
            F.expr("count_if(size_bytes = 0) AS empty_files"),
        )
    )
    missing_kind_exprs = (
        f"CASE WHEN {kind.name} = 0 {'' if kind in METRIC_KINDS else 'AND is_study IS NULL'} THEN '{kind.name}' END"
        for kind in required_kinds
    )
    return file_counts.join(study_runs, "run_id", "left").selectExpr(
        *FOLDER_KEY,
        f"concat_ws(',', {', '.join(missing_kind_exprs)}) AS lacking",
        "variant_files",
        " + ".join(f"greatest({name} - 1, 0)" for name in get_kind_names(CALLER_KINDS))
        + " AS spare_files",
        "empty_files",
    )


def check_run_layout(manifest: DataFrame) -> DataFrame:
    """Extend :func:`check_folder_layout` with a ``run_complete`` flag for each folder's run."""
    folder_checks = check_folder_layout(manifest)
    run_checks = folder_checks.groupBy("run_id").agg(
        F.expr("bool_and(lacking = '') AS run_complete")
    )
    return folder_checks.join(run_checks, "run_id")


def get_fasta_files(manifest: DataFrame) -> DataFrame:
    """Return FASTA files with sample IDs. Those in a run's first group with any FASTA are ``used`` by report loads."""
    fasta_files = _filter_by_kind(manifest, "fasta")
    first_groups = fasta_files.groupBy("run_id").agg(F.min("grp").alias("first_grp"))
    return fasta_files.join(first_groups, "run_id").select(
        F.col("file_path").alias("fasta_path"),
        *FOLDER_KEY,
        core_id("file_name").alias("sample_id"),
        F.expr("grp = first_grp AS used"),
    )


def get_genbank_names(manifest: DataFrame) -> DataFrame:
    """Return each folder's GenBank reference file names, sorted and concatenated."""
    names_agg = F.expr(
        "array_join(sort_array(collect_list(file_name)), '') AS genbank_reference_file"
    )
    return _filter_by_kind(manifest, "genbank").groupBy(*FOLDER_KEY).agg(names_agg)
