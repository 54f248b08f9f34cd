"""Schema definitions for the laboratory's data: keys, file kinds, headers and stored attributes."""

from __future__ import annotations

from dataclasses import dataclass, replace

GROUP = ["run_id", "grp"]
FOLDER_KEY = [*GROUP, "folder"]
RESULT_KEY = [*FOLDER_KEY, "raw_id"]
VARIANT_KEY = ["base_pos", "snp"]
RECORD_KEY = ["file_id", "row_id"]

STORE_TABLES = ("analysis", "metadata", "variants")

# Raw IDs of the reference genome, which the lineage and clade callers output alongside the samples.
REFERENCE_GENOME_IDS = ("NC_045512.2", "NC_045512.2_v4")

# Raw IDs of header rows that appear among the data rows of cleaning files.
HEADER_IDS = ("Sample", "Sequence")

BLANK_CONTROL = "NTC"

# Minimum read frequency for a consensus call and minimum genome coverage for a passing result, in percent.
CONSENSUS_FREQ = 50
PASSING_COVERAGE = 90


@dataclass(frozen=True)
class FileKind:
    """A delimited file format: its key header and a mapping from column names to its other expected headers."""

    name: str
    key: str | None
    columns: dict[str, str]
    separator: str = "\t"
    latin1: bool = False

    @property
    def encoding(self) -> str:
        """The file's character encoding."""
        return "latin-1" if self.latin1 else "utf-8"

    @property
    def headers(self) -> dict[str, str]:
        """All expected headers by column name, starting with the key column."""
        if self.key is None:
            return dict(self.columns)
        return {
            "sample_id" if self.key == "SAMPLE_ID" else "raw_id": self.key,
            **self.columns,
        }


# The headers below match the aligner output, the lineage and clade caller output, and the sheets.
CLEANING = FileKind(
    "cleaning", "SAMPLE", {"run_input": "INPUT", "raw_reads": "RAW READS"}
)
ALIGNED = FileKind(
    "aligned",
    "SAMPLE",
    {"read_end": "READ", "coverage": "COVERAGE", "average_depth": "AVG DEPTH"},
)
SNP = FileKind(
    "snp",
    "SAMPLE",
    {
        "mutations": "MUTATIONS",
        "mut_syn": "MUT SYN",
        "mut_nsyn": "MUT NSYN",
        "subclonal": "SUB CLONAL",
        "indels": "INDELS",
    },
)
LINEAGE = FileKind(
    "lineage",
    "Sequence name",
    {
        "lineage": "Lineage",
        "ambiguity_score": "Ambiguity score",
        "scorpio_call": "Scorpio call",
        "scorpio_support": "Scorpio support",
        "pangolin_version": "pangolin version",
        "pangolearn_version": "pangoLEARN version",
    },
    separator=",",
)
CLADE = FileKind(
    "clade",
    "seqName",
    {
        "clade": "clade",
        "qc_score": "qc.overallScore",
        "total_substitutions": "totalSubstitutions",
        "total_aa_substitutions": "totalAminoacidSubstitutions",
        "substitutions": "substitutions",
        "deletions": "deletions",
        "insertions": "insertions",
        "aa_substitutions": "aaSubstitutions",
        "aa_deletions": "aaDeletions",
        "private_mutations": "qc.privateMutations.total",
    },
)
VARIANTS = FileKind(
    "variants",
    None,
    {
        "call_type": "TYPE",
        "base_pos": "BASE",
        "snp": "SNP",
        "freq": "FREQ",
        "codon": "CODON",
        "feature": "FEATURE",
        "read_depth": "DEPTH",
        "del_reads": "DEL",
        "ins_reads": "INS",
        "scd": "SCD",
        "note": "NOTE",
    },
)
METADATA_SHEET = FileKind(
    "metadata",
    "SAMPLE_ID",
    {
        "dmis_facility_name": "DMIS_FACILITY_NAME",
        "dmis_id": "DMIS_ID",
        "sample_collection_date": "Date collected",
        "military_installation": "INSTALLATION_NAME",
        "state_code_if_conus": "STATE_CODE",
        "age": "Age",
        "sex": "Sex",
        "symptom_status": "Symptomatic",
        "vaccine_type": "Vaccine",
        "first_vaccination_date": "VAX date 1",
        "second_vaccination_date": "VAX date 2",
    },
    separator=",",
    latin1=True,
)
ASSIGNED_SHEET = FileKind(
    "assigned",
    "SAMPLE_ID",
    {
        "notes": "Notes/Next steps",
        "reason_for_sequencing": "Reason For Sequencing",
        "date_arrived": "Date Arrived",
        "sequencing_date": "Sequencing Date",
        "ct_value": "CT value",
        "prep_method": "Method",
        "sample_type": "Type",
        "analysis_date": "Analysis Date",
        "lab_personnel": "Lab Personnel",
        "machine": "Sequencer",
    },
    separator=",",
)
STUDY_SHEET = FileKind(
    "study",
    "SAMPLE_ID",
    {
        "replicate_number": "REPLICATE_NUMBER",
        "rx_status": "RX_STATUS",
        "study_group": "GROUP",
        "animal_id": "ANIMAL_ID",
    },
)

METRIC_KINDS = (CLEANING, ALIGNED, SNP)
CALLER_KINDS = (LINEAGE, CLADE)
TOOL_KINDS = (*METRIC_KINDS, *CALLER_KINDS)
SHEET_KINDS = (METADATA_SHEET, ASSIGNED_SHEET, STUDY_SHEET)
TABLE_KINDS = (*TOOL_KINDS, VARIANTS, *SHEET_KINDS)

SHEET_FILE_NAMES = {
    "metadata": "Metadata.csv",
    "assigned": "Assigned_samples.csv",
    "study": "override.txt",
}


@dataclass(frozen=True)
class SheetPaths:
    """Sheet paths, relative to the delivery root (metadata and assigned) or to the run folder (study).

    A sheet is stored under its canonical name regardless of its file name, so renaming it does not split its history.
    """

    metadata: str = "_Metadata/Metadata.csv"
    assigned: str = "_Assigned/Assigned_samples.csv"
    study: str = "override.txt"
    study_separator: str = STUDY_SHEET.separator

    def __post_init__(self) -> None:
        for path in (self.metadata, self.assigned, self.study):
            if "*" in path or {"", ".", ".."} & set(path.split("/")):
                raise ValueError(
                    f"a sheet's path must be relative and plain, not {path!r}"
                )
        if len(self.study_separator) != 1 or self.study_separator in '"\r\n':
            raise ValueError(f"cells cannot be separated by {self.study_separator!r}")

    @property
    def kinds(self) -> tuple[FileKind, ...]:
        """The sheet file kinds, with the configured separator applied to the study sheet."""
        return (
            METADATA_SHEET,
            ASSIGNED_SHEET,
            replace(STUDY_SHEET, separator=self.study_separator),
        )


DEFAULT_SHEET_PATHS = SheetPaths()

# Maps each record and report column to its stored attribute name.
ATTRIBUTES = {
    **{
        column: header
        for kind in TABLE_KINDS
        for column, header in kind.columns.items()
    },
    "sample_id": "SAMPLE_ID",
    "cgs_number": "CGS_Number",
    "genbank_reference_file": "GENBANK_REFERENCE_FILE",
    "fasta_path": "FASTA_PATH",
    "file_name": "FileName",
    "timestamp": "TIMESTAMP",
    "root": "DELIVERY_ROOT",
    "method": "Method",
    "group": "GROUP",
}


def get_attribute_names(columns) -> dict[str, str]:
    """Map each of the given columns to its stored attribute name."""
    return {column: ATTRIBUTES[column] for column in columns}


def get_kind_names(kinds) -> list[str]:
    """Return the names of the given file kinds."""
    return [kind.name for kind in kinds]
