"""Pivot stored cells into wide records, optionally filtered to those a report needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.functions.ids import sample_key
from genoledger.functions.literals import literal, string_literals_sql
from genoledger.operators.reshape import pivot
from genoledger.operators.spreading import BROADCAST_ROWS, with_join_hint
from genoledger.schema import RECORD_KEY, get_attribute_names
from genoledger.storage.workspace import checkpoint_with_metrics

# Some loads stored the FASTA file path under this name instead of FASTA_PATH.
_LEGACY_FASTA_ATTRIBUTE = "PATH"

CANONICAL_ATTRIBUTE_SQL = (
    f"IF(attr_id = '{_LEGACY_FASTA_ATTRIBUTE}', 'FASTA_PATH', attr_id)"
)

# Maximum result count for pushing sample keys down to the scan. More keys would match most metadata row groups anyway.
MAX_PUSHDOWN_SAMPLES = 10_000


def filter_table_cells(cells: DataFrame, table_name: str) -> DataFrame:
    """Return the cells that belong to the given store table."""
    return cells.filter(f"store_name = '{table_name}'")


def is_report_cell(table_name: str, columns: Sequence[str]) -> Column:
    """Return a predicate for a table's non-null cells in the given report columns. It supports Parquet pushdown."""
    attribute_names = [
        *get_attribute_names(columns).values(),
        *([_LEGACY_FASTA_ATTRIBUTE] if "fasta_path" in columns else []),
    ]
    return F.expr(
        f"store_name = '{table_name}' AND attr_id IN ({string_literals_sql(attribute_names)}) AND attr_val IS NOT NULL"
    )


def rename_legacy_attributes(cells: DataFrame) -> DataFrame:
    """Replace legacy attribute names with their canonical names."""
    return cells.withColumn("attr_id", F.expr(CANONICAL_ATTRIBUTE_SQL))


def run_predicate_sql(run: str) -> str:
    """Return a SQL predicate for cells whose record may belong to ``run``.

    A run name that contains a comma may be the concatenation of several cells.
    """
    return "attr_id = 'CGS_Number' AND " + (
        f"contains({literal(run)}, attr_val)"
        if "," in run
        else f"attr_val = {literal(run)}"
    )


def pivot_records(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot a single table's ``cells`` into one row per record with the given report columns.

    A record never spans more than one ``block``, so bucketed cells read from a store need no shuffle.
    """
    keys = ["block", *RECORD_KEY] if "block" in cells.columns else RECORD_KEY
    return pivot(
        rename_legacy_attributes(cells), keys, get_attribute_names(columns)
    ).drop("block")


def get_run_records(cells: DataFrame, columns: Sequence[str], run: str) -> DataFrame:
    """Return the analysis records for one run.

    A filter on a pivoted column cannot be pushed down to the scan, so records are first selected by their run cell and
    only their cells are pivoted. In a store, the join on their loads enables dynamic partition pruning. A plain cell
    table is unpartitioned, so it relies on min/max statistics to skip data outside the range of those load IDs.
    """
    analysis = cells.filter(is_report_cell("analysis", columns))
    if "instalment" in cells.columns:
        load_keys = [
            column for column in ("pack", "file_id") if column in cells.columns
        ]
        # Small enough to broadcast: one row for each time the run was loaded.
        run_loads = (
            analysis.filter(run_predicate_sql(run)).select(*load_keys).distinct()
        )
        analysis = analysis.join(F.broadcast(run_loads), load_keys, "left_semi")
        matching_keys = analysis.filter(run_predicate_sql(run)).select(*RECORD_KEY)
    else:
        metric_exprs = F.count("*"), F.min("file_id"), F.max("file_id")
        matching_keys, (key_count, *file_id_bounds) = checkpoint_with_metrics(
            analysis.filter(run_predicate_sql(run)).select(*RECORD_KEY), *metric_exprs
        )
        analysis = analysis.filter(F.col("file_id").between(*file_id_bounds))
        matching_keys = with_join_hint(matching_keys, key_count)
    return pivot_records(
        analysis.join(matching_keys, RECORD_KEY, "left_semi"), columns
    ).filter(F.col("cgs_number") == run)


def get_sample_records(
    cells: DataFrame, columns: Sequence[str], results: DataFrame, result_count: int
) -> DataFrame:
    """Return the metadata records for the samples in the materialised ``results``, using a single scan.

    In a store, every cell carries its record's ``sample_key``, whose Bloom filters let the scan skip row groups of
    other samples. If ``result_count`` is too large for an ``IN`` filter but small enough to broadcast, a semi join on
    the keys still drops other samples' cells before the shuffle. The final join on ``sample_id`` is always exact.
    """
    metadata = cells.filter(is_report_cell("metadata", columns))
    sample_ids = results.select("sample_id").dropna()
    if "sample_key" in cells.columns and result_count <= MAX_PUSHDOWN_SAMPLES:
        key_literals = {
            f"{key}L"
            for (key,) in sample_ids.select(sample_key(F.col("sample_id"))).collect()
        }
        metadata = metadata.filter(
            f"sample_key IN ({', '.join(sorted(key_literals)) or 'NULL'})"
        )
    elif "sample_key" in cells.columns and result_count <= BROADCAST_ROWS:
        sample_keys = sample_ids.select(
            sample_key(F.col("sample_id")).alias("sample_key")
        )
        metadata = metadata.join(F.broadcast(sample_keys), "sample_key", "left_semi")
    return pivot_records(metadata, columns).join(
        with_join_hint(sample_ids, result_count), "sample_id", "left_semi"
    )


def get_report_records(
    cells: DataFrame,
    analysis_columns: Sequence[str],
    metadata_columns: Sequence[str],
    run: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the analysis records for ``run`` (all runs if ``None``) and their samples' candidate metadata records."""
    if run is not None:
        results, (result_count,) = checkpoint_with_metrics(
            get_run_records(cells, analysis_columns, run), F.count("*")
        )
        return results, get_sample_records(
            cells, metadata_columns, results, result_count
        )
    analysis = pivot_records(
        cells.filter(is_report_cell("analysis", analysis_columns)), analysis_columns
    )
    metadata = pivot_records(
        cells.filter(is_report_cell("metadata", metadata_columns)), metadata_columns
    )
    return analysis.filter("cgs_number IS NOT NULL"), metadata.filter(
        "sample_id IS NOT NULL"
    )
