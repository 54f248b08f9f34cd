"""Expose a store and its report to SQL users as catalog tables and views.

The views are defined in SQL over the store's catalog tables, so they always reflect its current cells. The selected run
and report type are persisted in the store, so a later session needs only the store's path and no metastore server.
As in the report files, the views join a run only to the current sheets that were delivered with it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.functions.literals import literal
from genoledger.operators.reshape import pivot_sql, union_all
from genoledger.reports.assembly import (
    PIVOT_VIEWS,
    REPORT_ROW,
    collapsed_values_sql,
    report_columns_sql,
)
from genoledger.reports.records import CANONICAL_ATTRIBUTE_SQL, run_predicate_sql
from genoledger.reports.specs import REPORTS, ReportSpec
from genoledger.schema import RECORD_KEY, get_attribute_names
from genoledger.storage.cell_store import CellStore
from genoledger.storage.filesystem import FileSystem

VIEW_NAMES = (*PIVOT_VIEWS.values(), "REPORT1", "REPORT_FINAL")

_CELL_COLUMNS = (*RECORD_KEY, "attr_id", "attr_val")


def define_views(store: CellStore, run: str, report_type: str = "surveillance") -> None:
    """Create or replace the four views for a run's surveillance or study report, for this and all later sessions."""
    if report_type not in REPORTS:
        raise ValueError(f"the report must be one of {', '.join(REPORTS)}")
    store.create()
    FileSystem(store.spark, store.path).add_version(
        f"{store.path}/views", json.dumps({"run": run, "report": report_type})
    )
    attach(store)


def attach(store: CellStore) -> None:
    """Register the store's tables and its most recently defined views in ``store.database``."""
    store.attach()
    store.attach_sheet_scope()
    if config_json := FileSystem(store.spark, store.path).latest_version(
        f"{store.path}/views"
    ):
        view_config = json.loads(config_json)
        for name, query in zip(
            VIEW_NAMES,
            _build_view_sql(store, REPORTS[view_config["report"]], view_config["run"]),
        ):
            store.spark.sql(
                f"CREATE OR REPLACE VIEW {store.database}.{name} AS {query}"
            )


def open_store(spark: SparkSession, path: str) -> CellStore:
    """Open and :func:`attach` an existing store, and make its database current so unqualified names resolve to it."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"no store at {path}")
    store = CellStore(spark, path)
    attach(store)
    spark.catalog.setCurrentDatabase(store.database)
    return store


def profile(store: CellStore) -> DataFrame:
    """Return ``row_count``, non-null count (``filled``) and total ``characters`` per column of each table and view."""
    spark = store.spark
    views = [f"{store.database}.{name}" for name in VIEW_NAMES]
    columns_by_table = {
        table.sql_name: _CELL_COLUMNS for table in store.tables.values()
    }
    columns_by_table |= {view: spark.table(view).columns for view in views}
    return union_all(
        _compute_column_sizes(spark, name, columns)
        for name, columns in columns_by_table.items()
    )


def _compute_column_sizes(
    spark: SparkSession, table_name: str, columns: Iterable[str]
) -> DataFrame:
    size_exprs = (
        f"""struct('{column}' AS column_name, count(*) AS row_count, count(`{column}`) AS filled,
            coalesce(sum(length(string(`{column}`))), 0) AS characters)"""
        for column in columns
    )
    column_sizes = spark.sql(
        f"SELECT array({', '.join(size_exprs)}) AS sizes FROM {table_name}"
    )
    return column_sizes.select(
        F.lit(table_name.rsplit(".", 1)[1]).alias("object_name"), F.inline("sizes")
    )


def _build_view_sql(store: CellStore, spec: ReportSpec, run: str) -> list[str]:
    """Build the SQL for both pivots, the join of the run's distinct results and sheet rows, and the final report.

    The report aggregates each side before joining, so it never computes the row-level join.
    """
    analysis_table, metadata_table = (
        store.tables[name].sql_name for name in PIVOT_VIEWS
    )

    def build_records_sql(source: str, columns: tuple[str, ...]) -> str:
        cells_sql = f"(SELECT block, file_id, row_id, {CANONICAL_ATTRIBUTE_SQL} AS attr_id, attr_val FROM {source})"
        return pivot_sql(
            cells_sql, RECORD_KEY, get_attribute_names(columns), within=["block"]
        )

    load_keys = "pack, file_id" if store.layout().packs else "file_id"
    # Small enough to broadcast: one row for each time the run was loaded.
    run_loads_sql = f"(SELECT /*+ BROADCAST */ DISTINCT {load_keys} FROM {analysis_table} WHERE {run_predicate_sql(run)})"
    load_records_sql = build_records_sql(
        f"{analysis_table} LEFT SEMI JOIN {run_loads_sql} USING ({load_keys})",
        spec.analysis,
    )
    # If the run's roots are unknown, fall back to the sheets from all roots.
    cte_sql = f"""WITH
        scope AS (SELECT *, cgs_number = {literal(run)} AS is_own FROM {store.sheet_scope_name}),
        roots AS (SELECT DISTINCT root, true AS is_seen FROM scope WHERE is_own = (SELECT max(is_own) FROM scope)),
        results AS (SELECT DISTINCT {_listed(spec.analysis)} FROM ({load_records_sql}) WHERE cgs_number = {literal(run)}),
        sheet_rows AS (
            SELECT DISTINCT {_listed(spec.metadata)}
            FROM ({build_records_sql(metadata_table, (*spec.metadata, "root"))}) LEFT JOIN roots USING (root)
            WHERE is_seen OR file_id IS DISTINCT FROM (SELECT max(file_id) FROM scope)
        )"""
    joined_columns_sql = _listed(
        column for column in spec.columns if column != "sample_id2"
    )
    return [
        build_records_sql(analysis_table, spec.analysis),
        build_records_sql(metadata_table, spec.metadata),
        f"{cte_sql} SELECT {joined_columns_sql} FROM results LEFT JOIN sheet_rows USING (sample_id)",
        f"""{cte_sql} SELECT {", ".join(report_columns_sql(spec))}
        FROM (
            SELECT {_listed(REPORT_ROW)}, count(*) AS results, {", ".join(collapsed_values_sql(spec, spec.analysis))}
            FROM results GROUP BY {_listed(REPORT_ROW)}
        ) LEFT JOIN (
            SELECT sample_id, {", ".join(collapsed_values_sql(spec, spec.metadata))} FROM sheet_rows GROUP BY sample_id
        ) USING (sample_id)""",
    ]


def _listed(columns: Iterable[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)
