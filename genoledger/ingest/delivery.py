"""A common interface to a load's input, backed by either line tables or delivered files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.ingest.cells import sheet_lines
from genoledger.ingest.matching import LineJoiner
from genoledger.ingest.metrics import (
    combine_metrics,
    format_means,
    compute_paired_means,
    with_provenance,
)
from genoledger.ingest.open_metrics import open_metrics
from genoledger.ingest.records import (
    SOURCE_LINE_COLUMNS,
    union_tool_lines,
    attach_fasta,
    build_records,
    keep_first_file_lines,
    merge_calls,
    quarantine,
)
from genoledger.operators.reshape import union_all
from genoledger.samples import extract_variant_calls
from genoledger.schema import (
    ASSIGNED_SHEET,
    CLADE,
    LINEAGE,
    METADATA_SHEET,
    METRIC_KINDS,
    SHEET_FILE_NAMES,
    STUDY_SHEET,
    TOOL_KINDS,
    DEFAULT_SHEET_PATHS,
    VARIANTS,
    FileKind,
    SheetPaths,
)
from genoledger.sources.admission import check_required_sheets
from genoledger.sources.byte_ranges import RANGE_BYTES
from genoledger.sources.delimited import (
    files_to_load,
    fixed_columns,
    open_columns,
    read_lines,
    unusable_files,
)
from genoledger.sources.folders import list_run_folders
from genoledger.sources.manifest import classify_files, check_folder_layout, run_roots
from genoledger.sources.tables import LabTables
from genoledger.storage.workspace import background, write_scratch_table


class Delivery(ABC):
    """A set of runs and their sheets. An animal ``study`` has only aligner output and uses study sheets for metadata."""

    def __init__(self, manifest: DataFrame, study: bool):
        self.manifest = manifest
        self.study = study
        self.tool_kinds = METRIC_KINDS if study else TOOL_KINDS

    def records(self) -> DataFrame:
        """Return the analysis records."""
        return self._matched_lines().drop(*SOURCE_LINE_COLUMNS)

    def records_with_fasta(self, all_groups: bool = False) -> DataFrame:
        """Return the analysis records that have a FASTA file; see :func:`attach_fasta`."""
        return attach_fasta(
            self._matched_lines(), self.manifest, self._matcher, all_groups
        ).drop(*SOURCE_LINE_COLUMNS)

    def findings(self) -> dict[str, DataFrame]:
        """Return the delivery's data quality findings, keyed by the name a load stores them under."""
        return {
            "folder_gaps": check_folder_layout(self.manifest, self.tool_kinds).filter(
                "lacking != ''"
            ),
            "quarantine": quarantine(self.tool_lines()),
            "sheet_gaps": self.sheet_gaps(),
        }

    def sheet_roots(self) -> DataFrame | None:
        """Return ``cgs_number`` and ``root`` if sheets apply only to runs in the same root, or None if they apply to all."""
        return None

    def _matched_lines(self) -> DataFrame:
        calls = None if self.study else merge_calls(*self.caller_lines(), self._matcher)
        return build_records(
            with_provenance(self.metrics(), self.manifest), calls, self._matcher
        )

    @property
    @abstractmethod
    def _matcher(self) -> LineJoiner:
        """The skew-aware joiner for this delivery's lines."""

    @abstractmethod
    def sheet_gaps(self) -> DataFrame:
        """Return required sheets that yield no rows, as ``root``, ``run_id``, ``kind``, ``file_path`` and ``status``."""

    @abstractmethod
    def metrics(self) -> DataFrame:
        """Return the combined metric rows, with means formatted as strings."""

    @abstractmethod
    def caller_lines(self) -> tuple[DataFrame, DataFrame]:
        """Return the lines of the selected lineage and clade files."""

    @abstractmethod
    def tool_lines(self) -> DataFrame:
        """Return the lines of all selected tool files, with ``kind`` and ``open_cells``."""

    @abstractmethod
    def variant_calls(self) -> DataFrame:
        """Return the variant calls with their ``raw_id``."""

    @abstractmethod
    def sheet_lines(self) -> DataFrame:
        """Return the sheet lines, with ``kind``, ``origin`` and ``open_cells``."""


class TableDelivery(Delivery):
    """A delivery whose files have already been parsed into line tables.

    Covers the given ``runs``, defaulting to all runs or all study runs. Runs in ``left_out`` are always excluded.
    """

    def __init__(
        self,
        tables: LabTables,
        runs: Sequence[str] | None = None,
        study: bool = False,
        left_out: Sequence[str] = (),
    ):
        self._tables = tables
        self._runs = runs
        self._left_out = list(left_out)
        self._studies = (
            tables.study_sheet.select("run_id").distinct() if study else None
        )
        super().__init__(self._of_runs(classify_files(tables.run_files)), study)
        lines_by_kind = {
            kind.name: self._of_runs(tables.lines_of(kind)) for kind in self.tool_kinds
        }
        self._lines = {
            name: (
                keep_first_file_lines(lines) if "file_name" in lines.columns else lines
            )
            for name, lines in lines_by_kind.items()
        }

    @cached_property
    def _matcher(self) -> LineJoiner:
        return LineJoiner.of_tables(self._lines)

    def sheet_gaps(self) -> DataFrame:
        def report_if_empty(kind: FileKind) -> DataFrame:
            lines = self._tables.lines_of(kind)
            line_count = (
                (self._of_runs(lines) if kind is STUDY_SHEET else lines)
                .groupBy()
                .count()
            )
            null_columns = (
                f"string(NULL) AS {column}"
                for column in ("root", "run_id", "file_path")
            )
            return line_count.filter("count = 0").selectExpr(
                *null_columns, f"'{kind.name}' AS kind", "'no_lines' AS status"
            )

        return union_all(
            map(
                report_if_empty,
                [STUDY_SHEET] if self.study else [METADATA_SHEET, ASSIGNED_SHEET],
            )
        )

    def metrics(self) -> DataFrame:
        means = format_means(compute_paired_means(self._lines["aligned"]))
        return combine_metrics(
            self._lines["cleaning"], means, self._lines["snp"], self._matcher
        )

    def caller_lines(self) -> tuple[DataFrame, DataFrame]:
        return self._lines["lineage"], self._lines["clade"]

    def tool_lines(self) -> DataFrame:
        return union_tool_lines(self._lines)

    def variant_calls(self) -> DataFrame:
        return extract_variant_calls(self._of_runs(self._tables.variant_calls))

    def sheet_lines(self) -> DataFrame:
        tables = self._tables
        if self.study:
            return sheet_lines(self._of_runs(tables.study_sheet), STUDY_SHEET)
        return sheet_lines(tables.metadata_sheet, METADATA_SHEET).union(
            sheet_lines(tables.assigned_sheet, ASSIGNED_SHEET)
        )

    def _of_runs(self, df: DataFrame) -> DataFrame:
        if self._left_out:
            df = df.filter(~F.col("run_id").isin(self._left_out))
        if self._runs is not None:
            return df.filter(F.col("run_id").isin(list(self._runs)))
        return (
            df
            if self._studies is None
            else df.join(self._studies, "run_id", "left_semi")
        )


class FileDelivery(Delivery):
    """A delivery of raw files, given as ``file_path`` and ``file_bytes`` rows or as a file listing.

    Files are parsed once, on construction. Files larger than ``range_bytes`` are split across multiple tasks.
    """

    def __init__(
        self,
        files: DataFrame,
        study: bool = False,
        sheets: SheetPaths = DEFAULT_SHEET_PATHS,
        range_bytes: int = RANGE_BYTES,
    ):
        if "size_bytes" not in files.columns:
            files = files.withColumn("size_bytes", F.length("file_bytes"))
        super().__init__(classify_files(files, sheets), study)
        self._sheets = sheets
        self._sheet_kinds = [
            kind for kind in sheets.kinds if kind.name == STUDY_SHEET.name or not study
        ]
        with background(files.sparkSession) as submit:
            tool_files_future = submit(
                files_to_load, self.manifest, [*self.tool_kinds, VARIANTS], range_bytes
            )
            parsed_sheets = read_lines(
                files_to_load(self.manifest, self._sheet_kinds, range_bytes),
                sheets.kinds,
            )
        self._lines = write_scratch_table(
            read_lines(tool_files_future.result()).union(parsed_sheets), "kind"
        )

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        run_folders: Sequence[str],
        fasta_root: str | None = None,
        study: bool = False,
        sheets: SheetPaths = DEFAULT_SHEET_PATHS,
    ) -> FileDelivery:
        """Create a delivery from run folders on a file system; see :func:`list_run_folders`."""
        return cls(
            list_run_folders(spark, run_folders, fasta_root, sheets), study, sheets
        )

    def sheet_gaps(self) -> DataFrame:
        return check_required_sheets(
            self.manifest, self._lines, self._sheets, self.study
        ).filter("status != 'ok'")

    def findings(self) -> dict[str, DataFrame]:
        return {
            **super().findings(),
            "unusable_files": unusable_files(self._lines.filter("line_no = 0")),
        }

    def sheet_roots(self) -> DataFrame | None:
        return (
            None
            if self.study
            else run_roots(self.manifest).withColumnRenamed("run_id", "cgs_number")
        )

    @cached_property
    def _matcher(self) -> LineJoiner:
        return LineJoiner(self.tool_lines())

    def metrics(self) -> DataFrame:
        return open_metrics(self._lines, self._matcher)

    def caller_lines(self) -> tuple[DataFrame, DataFrame]:
        return fixed_columns(self._lines, LINEAGE), fixed_columns(self._lines, CLADE)

    def tool_lines(self) -> DataFrame:
        return open_columns(self._lines, self.tool_kinds, "raw_id")

    def variant_calls(self) -> DataFrame:
        return fixed_columns(self._lines, VARIANTS)

    def sheet_lines(self) -> DataFrame:
        lines = open_columns(
            self._lines, self._sheet_kinds, "sample_id"
        ).withColumnRenamed("file_path", "origin")
        canonical_name = F.coalesce(
            *(
                F.when(F.col("kind") == kind, name)
                for kind, name in SHEET_FILE_NAMES.items()
            )
        )
        # A study sheet is stored inside its run folder, so it is not a root-level sheet.
        return lines.withColumns(
            {
                "file_name": canonical_name,
                "root": F.expr("CASE WHEN kind != 'study' THEN root END"),
            }
        )
