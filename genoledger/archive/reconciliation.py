"""Reconcile a store's cells against its load claims and receipts to find loads that need attention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.literals import string_literals_sql
from genoledger.storage.cell_store import CellStore

ATTENTION_STATUSES = ("unfinished", "differs")

_PARTITION_KEY = ["store_name", "file_id"]
_COUNT_COLUMNS = ["stored_cells", "stored_values", "added_cells"]


def reconcile(store: CellStore) -> DataFrame:
    """Return ``loaded_at``, ``receipt_cells``, ``stored_cells``, ``added_cells`` and ``status`` per table and load.

    - ``whole``: the total and non-null cell counts match those recorded at write time.
    - ``unfinished``: the load has no receipt. It is still running, or must be retried with the same id and ``loaded_at``.
    - ``replaced``: its sheets were superseded by another load's for reporting.
    - ``differs``: cells were lost or added after the load, e.g. through a corrupt copy of the store or an erasure.
    - ``imported``: no load in this store claimed the id, so there is nothing to compare.

    Cells from later instalments count as ``added_cells`` and are not covered by a receipt. Tables for which a completed
    load had no data are omitted. Only counts are shuffled, and claims and receipts are read on the executors.
    """
    stored_counts = store.per_table(_count_stored_cells)
    claims = store.claims().selectExpr(
        "*", f"explode(array({string_literals_sql(store.tables)})) AS store_name"
    )
    counts_match = F.expr("cells = stored_cells AND filled_cells = stored_values")
    is_replaced = F.expr("store_name = 'metadata' AND stored_cells = 0") & (
        F.col("file_id") != store.replacing_load()
    )
    status = (
        F.when(F.isnull("loaded_at") & F.isnull("cells"), "imported")
        .when(F.isnull("cells"), "unfinished")
        .when(counts_match, "whole")
        .when(is_replaced, "replaced")
        .otherwise("differs")
    )
    return (
        stored_counts.join(claims, _PARTITION_KEY, "full")
        .join(store.receipts(), _PARTITION_KEY, "full")
        .fillna(0, _COUNT_COLUMNS)
        .withColumn("status", status)
        .filter("status != 'whole' OR stored_cells + added_cells > 0")
        .selectExpr(
            *_PARTITION_KEY,
            "loaded_at",
            "cells AS receipt_cells",
            "stored_cells",
            "added_cells",
            "status",
        )
    )


def _count_stored_cells(cells: DataFrame) -> DataFrame:
    is_first_instalment = F.col("instalment") <= 1
    conditions = (
        is_first_instalment,
        is_first_instalment & F.isnotnull("attr_val"),
        ~is_first_instalment,
    )
    return (
        cells.groupBy("file_id")
        .agg(*map(F.count_if, conditions))
        .toDF("file_id", *_COUNT_COLUMNS)
    )
