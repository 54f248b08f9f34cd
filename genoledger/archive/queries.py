"""Queries that inspect and maintain the archive in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoledger.archive import inventory
from genoledger.archive.calls import restore_calls
from genoledger.archive.carriers import CarrierTable
from genoledger.archive.compaction import compact
from genoledger.archive.erasure import erase_samples, get_minor_sample_ids
from genoledger.archive.reloads import diff_loads
from genoledger.archive.repair import repair, summarize_repaired_records
from genoledger.archive.snapshots import LatestMetadata, build_change_history
from genoledger.defaults import AS_OF
from genoledger.sources.tables import LabTables
from genoledger.storage.cell_store import CellStore
from genoledger.storage.workspace import make_output_path


def next_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's next available row ids, for appending more groups to it."""
    return inventory.get_next_row_ids(LabTables(spark, data_dir).archive_cells)


def variant_calls_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct individual variant calls from the archived cells."""
    return restore_calls(LabTables(spark, data_dir).archive_cells)


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the archive's dynamic schema: its attributes, their completeness and their inferred types."""
    return inventory.describe_attributes(LabTables(spark, data_dir).archive_cells)


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct value counts per attribute and per table."""
    return inventory.estimate_distinct_values(LabTables(spark, data_dir).archive_cells)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all loads, flagging incomplete loads, id collisions and reloaded runs."""
    return inventory.audit_loads(LabTables(spark, data_dir).archive_cells)


def reload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loads of each reloaded run and list any differing attributes per sample."""
    return diff_loads(LabTables(spark, data_dir).archive_cells)


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive into a new store that yields the same reports, and return the retained records."""
    return compact(
        LabTables(spark, data_dir).archive_cells,
        CellStore(spark, make_output_path(spark, "store")),
    )


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value history of each sample and sheet column, with validity intervals."""
    return build_change_history(LabTables(spark, data_dir).archive_cells)


def metadata_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current sheets into each sample's latest archived metadata and return the result."""
    tables = LabTables(spark, data_dir)
    latest_metadata = LatestMetadata(spark, make_output_path(spark, "latest_metadata"))
    latest_metadata.start_from(tables.archive_cells)
    latest_metadata.merge(tables.metadata_sheet, tables.assigned_sheet, AS_OF)
    return latest_metadata.cells()


def archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new store with load id collisions resolved and return a summary of its records."""
    store = CellStore(spark, make_output_path(spark, "store"))
    repair(LabTables(spark, data_dir).archive_cells, store)
    return summarize_repaired_records(store)


def archive_variant_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of the samples carrying each variant, with run, lineage, collection date and location."""
    table = CarrierTable(spark, make_output_path(spark, "carriers"))
    table.rebuild(LabTables(spark, data_dir).archive_cells)
    return table.read()


def sample_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase minors' samples from a copy of the archive and return each record's cell counts before and after."""
    tables = LabTables(spark, data_dir)
    store = CellStore(spark, make_output_path(spark, "store"))
    store.import_cells(tables.archive_cells)
    return erase_samples(
        store,
        get_minor_sample_ids(tables.metadata_sheet),
        make_output_path(spark, "disposal"),
    )
