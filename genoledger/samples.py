"""Per-sample views of variant calls, latest sheet rows, lineages and genomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.functions.cells import date, has_items, is_assigned, list_items, number
from genoledger.functions.ids import core_id, is_sample_id, sheet_id, variant_file_id
from genoledger.operators.latest import latest
from genoledger.schema import CONSENSUS_FREQ, FOLDER_KEY

# Ordering columns that determine a sample's latest lineage or clade call.
CALL_ORDER = ["modified_at", *FOLDER_KEY, "file_name", "line_no"]

HAS_VARIANT = "base_pos IS NOT NULL AND snp IS NOT NULL"


def collect_variants_where(condition: str) -> Column:
    """Return an aggregate that collects the distinct variants matching ``condition`` as opaque string keys.

    Partial aggregation deduplicates before the shuffle, and the genome size bounds the number of variants.
    """
    return F.expr(
        f"collect_set(concat(length(base_pos), ':', base_pos, snp)) FILTER (WHERE {condition})"
    )


def extract_variant_calls(variant_lines: DataFrame) -> DataFrame:
    """Return rows from per-sample variant files, excluding summaries, with the file's ``raw_id`` and ``sample_id``.

    ``consensus`` is true if most reads carry the variant, false for a minor call and null if the frequency is missing.
    """
    calls = variant_lines.filter(
        "endswith(file_name, '.snp') AND NOT endswith(file_name, 'snpSummary.snp')"
    )
    derived_cols = {
        "raw_id": variant_file_id(),
        "sample_id": core_id("file_name", ".snp"),
        "percent": number("freq"),
    }
    return calls.withColumns(derived_cols).withColumn(
        "consensus", F.expr(f"percent >= {CONSENSUS_FREQ}")
    )


def get_sample_calls(caller_lines: DataFrame) -> DataFrame:
    """Filter lineage or clade calls to those that belong to a sample and add ``sample_id``."""
    return (
        caller_lines.filter(is_sample_id())
        .filter("contains(raw_id, '_')")
        .withColumn("sample_id", core_id())
    )


def get_latest_calls(caller_lines: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each sample's latest lineage or clade call, even if they are null."""
    return latest(
        get_sample_calls(caller_lines), ["sample_id"], CALL_ORDER, columns
    ).select("sample_id", *columns)


def get_latest_sheet_rows(
    sheet: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the given columns of each sample's last row in a sheet. ``sample_id`` is normalized and may be empty."""
    rows_with_id = sheet.filter("sample_id IS NOT NULL").withColumn(
        "sample_id", sheet_id()
    )
    return latest(rows_with_id, [*within, "sample_id"], ["line_no"], columns).drop(
        "line_no"
    )


def lineages(lineage_calls: DataFrame) -> DataFrame:
    """Return ``sample_id`` and ``lineage`` for samples whose latest call has an assigned lineage."""
    return get_latest_calls(lineage_calls, "lineage").filter(is_assigned())


def clades(clade_calls: DataFrame) -> DataFrame:
    """Return ``sample_id`` and ``clade`` for samples whose latest call has a non-null clade."""
    return get_latest_calls(clade_calls, "clade").filter("clade IS NOT NULL")


def get_mutation_lists(clade_calls: DataFrame, column: str) -> DataFrame:
    """Parse a list column of the latest clade call per ``sample_id`` into sorted ``items``, dropping empty lists."""
    non_empty_calls = get_latest_calls(clade_calls, column).filter(has_items(column))
    return non_empty_calls.select("sample_id", list_items(column).alias("items"))


def genomes(clade_calls: DataFrame) -> DataFrame:
    """Return each sample's genome, represented as an ``items`` array of nucleotide substitutions."""
    return get_mutation_lists(clade_calls, "substitutions")


def get_collection_metadata(metadata_sheet: DataFrame, *columns: str) -> DataFrame:
    """Return each sample's latest metadata, with its collection date as ``collected`` (null if unknown)."""
    latest_metadata = get_latest_sheet_rows(
        metadata_sheet, "sample_collection_date", *columns
    )
    return latest_metadata.select(
        "sample_id", date("sample_collection_date").alias("collected"), *columns
    )


def get_dated_lineages(
    lineage_calls: DataFrame, metadata_sheet: DataFrame, *columns: str
) -> DataFrame:
    """Return the samples that have both a lineage and a collection date."""
    dated_samples = get_collection_metadata(metadata_sheet, *columns).filter(
        "collected IS NOT NULL"
    )
    return lineages(lineage_calls).join(dated_samples, "sample_id")
