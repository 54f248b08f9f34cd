"""End-to-end load queries over a directory of tables. Each loads into a new store and reads back the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.archive.inventory import (
    count_cells_by_sample,
    load_sizes,
    compute_record_sizes,
)
from genoledger.archive.reconciliation import reconcile
from genoledger.defaults import AS_OF, FIRST_LOAD_ID, REPORTED_RUN, SEPARATE_RUN
from genoledger.ingest.delivery import Delivery, FileDelivery, TableDelivery
from genoledger.operators.reshape import pivot
from genoledger.plans.loads import REPORT_MODE, extend_load, load_runs, load_then_report
from genoledger.reports.views import define_views, profile
from genoledger.schema import GROUP, get_attribute_names
from genoledger.sources.tables import LabTables
from genoledger.storage.cell_store import CellStore
from genoledger.storage.workspace import background, checkpoint, make_output_path


def archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new runs' records, variant calls and a snapshot of both sheets to the archive, and return it."""
    tables = LabTables(spark, data_dir)
    store = _create_store_with_archive(tables)
    load_runs(TableDelivery(tables), store, None, AS_OF)
    return store.cells().drop("cell_id")


def report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after a report-mode load: records require a FASTA file and sheets overwrite all metadata."""
    tables = LabTables(spark, data_dir)
    store = _create_store_with_archive(tables)
    load_runs(TableDelivery(tables), store, None, AS_OF, REPORT_MODE)
    return store.cells().drop("cell_id")


def study_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the animal-study runs (aligner output, variant calls and study sheets) and return the stored cells."""
    store = _create_store(spark)
    load_runs(
        TableDelivery(LabTables(spark, data_dir), study=True),
        store,
        FIRST_LOAD_ID,
        AS_OF,
    )
    return store.cells().drop("cell_id")


def inbox_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox files, regardless of their schema, and return the stored cell counts per sample."""
    store = _create_store(spark)
    load_runs(
        FileDelivery(LabTables(spark, data_dir).inbox_files),
        store,
        FIRST_LOAD_ID,
        AS_OF,
    )
    return count_cells_by_sample(store.cells())


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard lab pipeline: load the new runs in report mode and write a surveillance report for each."""
    return _load_and_report(spark, TableDelivery(LabTables(spark, data_dir)))


def study_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the animal-study runs and write a study report for each."""
    return _load_and_report(
        spark, TableDelivery(LabTables(spark, data_dir), study=True)
    )


def inbox_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw inbox files and write each run's surveillance report using the sheets delivered with it."""
    return _load_and_report(spark, FileDelivery(LabTables(spark, data_dir).inbox_files))


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a load after its first table, resume it, rerun it, and return the size of every load."""
    tables = LabTables(spark, data_dir)
    store = _create_store_with_archive(tables)
    delivery = TableDelivery(tables)
    file_id = load_runs(delivery, store, None, AS_OF, tables=["analysis"]).file_id
    for _ in ("restart", "repeat"):
        load_runs(delivery, CellStore(spark, store.path), file_id, AS_OF)
    return store.per_table(load_sizes)


def load_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run's first group, append the remaining groups to the same load, and return the stored records."""
    records = checkpoint(TableDelivery(LabTables(spark, data_dir)).records())
    first_groups = records.groupBy("run_id").agg(F.min("grp").alias("grp"))
    store = _create_store(spark)
    extend_load(store, FIRST_LOAD_ID, 1, records.join(first_groups, GROUP, "left_semi"))
    extend_load(store, FIRST_LOAD_ID, 2, records.join(first_groups, GROUP, "left_anti"))
    attributes = get_attribute_names(
        ["sample_id", "cgs_number", "run_input", "coverage", "lineage"]
    )
    stored_df = pivot(
        store.tables["analysis"].read(),
        ["row_id"],
        attributes,
        F.count("*").alias("cells"),
    )
    return stored_df.select("row_id", *attributes, "cells")


def concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one run and the remaining runs concurrently under separate load IDs, and return all archive record sizes."""
    tables = LabTables(spark, data_dir)
    store = _create_store_with_archive(tables)
    deliveries = {
        "single": TableDelivery(tables, [SEPARATE_RUN]),
        "rest": TableDelivery(tables, left_out=[SEPARATE_RUN]),
    }
    with background(spark) as submit:
        futures = {
            name: submit(load_runs, delivery, CellStore(spark, store.path), None, AS_OF)
            for name, delivery in deliveries.items()
        }
    load_name_exprs = (
        F.when(F.col("file_id") == future.result().file_id, name)
        for name, future in futures.items()
    )
    record_sizes = compute_record_sizes(store.cells()).withColumn(
        "load_name", F.coalesce(*load_name_exprs, F.col("file_id").cast("string"))
    )
    return record_sizes.select(
        "store_name",
        "load_name",
        "row_id",
        "file_id",
        "sample_id",
        "cells",
        "filled_cells",
    )


def store_sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's catalog tables and views before and after running the same load twice."""
    tables = LabTables(spark, data_dir)
    store = _create_store_with_archive(tables)
    delivery = TableDelivery(tables)
    define_views(store, REPORTED_RUN)
    before_df = checkpoint(profile(store).selectExpr("'before' AS stage", "*"))
    load_runs(
        delivery,
        store,
        load_runs(delivery, store, None, AS_OF).file_id,
        AS_OF,
        redo=True,
    )
    return before_df.union(profile(store).selectExpr("'after' AS stage", "*"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new load, then reconcile the stored data of every load in the archive against its receipt."""
    tables = LabTables(spark, data_dir)
    store = _create_store_with_archive(tables)
    load_runs(TableDelivery(tables), store, None, AS_OF)
    return reconcile(store)


def _create_store(spark: SparkSession) -> CellStore:
    return CellStore(spark, make_output_path(spark, "store"))


def _create_store_with_archive(tables: LabTables) -> CellStore:
    store = _create_store(tables.spark)
    store.import_cells(tables.archive_cells)
    return store


def _load_and_report(spark: SparkSession, delivery: Delivery) -> DataFrame:
    return load_then_report(
        delivery,
        _create_store(spark),
        FIRST_LOAD_ID,
        AS_OF,
        make_output_path(spark, "reports"),
    )
