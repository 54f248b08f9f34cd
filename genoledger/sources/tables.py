"""The laboratory's Parquet tables: file listings, one line table per file kind, and the archive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from genoledger import schema
from genoledger.functions.cells import replace_missing_with_null
from genoledger.functions.literals import string_literals_sql
from genoledger.storage.filesystem import escape_glob

_FOLDER_LINE_DDL = "run_id string, grp string, folder string, line_no bigint"
_FILE_LINE_DDL = "run_id string, grp string, folder string, file_name string, line_no bigint, modified_at timestamp_ntz"

# Each line table starts with the columns that identify a line's source, followed by its file kind's data columns.
_LINE_TABLES = {
    "cleaning_metrics": (_FOLDER_LINE_DDL, schema.CLEANING),
    "aligned_metrics": (_FOLDER_LINE_DDL, schema.ALIGNED),
    "snp_metrics": (_FOLDER_LINE_DDL, schema.SNP),
    "lineage_calls": (_FILE_LINE_DDL, schema.LINEAGE),
    "clade_calls": (_FILE_LINE_DDL, schema.CLADE),
    "variant_calls": (_FILE_LINE_DDL, schema.VARIANTS),
    "metadata_sheet": ("line_no bigint", schema.METADATA_SHEET),
    "assigned_sheet": ("line_no bigint", schema.ASSIGNED_SHEET),
    "study_sheet": ("run_id string, line_no bigint", schema.STUDY_SHEET),
}

SCHEMAS = {
    "run_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "inbox_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "archive_cells": (
        "cell_id bigint, store_name string, file_id bigint, row_id bigint, attr_id string, attr_val string"
    ),
    **{
        name: ", ".join([source_ddl, *(f"{column} string" for column in kind.headers)])
        for name, (source_ddl, kind) in _LINE_TABLES.items()
    },
}


def normalize_table(df: DataFrame, table_name: str) -> DataFrame:
    """Normalize a batch or streaming table: null out missing values in line tables and drop unknown archive stores."""
    if table_name == "archive_cells":
        return df.filter(f"store_name IN ({string_literals_sql(schema.STORE_TABLES)})")
    return (
        replace_missing_with_null(df, _LINE_TABLES[table_name][1].headers)
        if table_name in _LINE_TABLES
        else df
    )


def _table(name: str) -> cached_property:
    return cached_property(lambda tables: normalize_table(tables.as_stored(name), name))


class LabTables:
    """Lazily reads the tables at ``<folder>/<name>.parquet`` (each a file or a directory) with fixed schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def as_stored(self, name: str) -> DataFrame:
        """Read a table's raw values without normalization."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{escape_glob(self.folder)}/{name}.parquet"
        )

    def lines_of(self, kind: schema.FileKind) -> DataFrame:
        """Return the line table for the given file kind."""
        return next(
            getattr(self, name)
            for name, (_, table_kind) in _LINE_TABLES.items()
            if table_kind is kind
        )

    run_files = _table("run_files")
    inbox_files = _table("inbox_files")
    archive_cells = _table("archive_cells")
    cleaning_metrics = _table("cleaning_metrics")
    aligned_metrics = _table("aligned_metrics")
    snp_metrics = _table("snp_metrics")
    lineage_calls = _table("lineage_calls")
    clade_calls = _table("clade_calls")
    variant_calls = _table("variant_calls")
    metadata_sheet = _table("metadata_sheet")
    assigned_sheet = _table("assigned_sheet")
    study_sheet = _table("study_sheet")
