"""Resolve load id collisions by assigning new ids, which separates the metadata records that were merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.aggregates import distinct_values_sql
from genoledger.operators.ordering import (
    id_block,
    with_row_number,
    with_previous_row,
    with_running_total,
)
from genoledger.operators.spreading import with_join_hint
from genoledger.schema import RECORD_KEY, STORE_TABLES
from genoledger.storage.cell_store import CellStore
from genoledger.storage.workspace import checkpoint

# A block (the "stretch" column) holds one load id's cells within a range of 1,024 consecutive cell ids.
_BLOCK_KEY = ["file_id", "stretch"]
_BLOCK_BITS = 10


def repair(cells: DataFrame, target: CellStore) -> None:
    """Write all cells to the empty store ``target``, assigning a new id to each load that reused an earlier one.

    Loads write analysis, metadata and variants in that order, so a new load starts wherever an id's cells return to
    an earlier table. New ids continue from the maximum id in insertion order, and ``target.former_ids`` maps them to
    the original ids. Cells without a ``cell_id`` were written under a validated id and are left unchanged.
    """
    cells_with_block = cells.withColumn("stretch", F.shiftright("cell_id", _BLOCK_BITS))
    write_step = F.array_position(F.lit(list(STORE_TABLES)), F.col("store_name"))
    cell_steps = cells_with_block.select(
        *_BLOCK_KEY, "cell_id", write_step.alias("step")
    )
    blocks = checkpoint(
        cell_steps.groupBy(*_BLOCK_KEY).agg(
            F.min("cell_id").alias("cell_id"),
            F.min("step").alias("step"),
            F.expr("min(step) < max(step) AS mixed"),
        )
    )
    max_file_id, mixed_block_count = blocks.selectExpr(
        "coalesce(max(file_id), 0)", "count_if(mixed)"
    ).first()
    # Represent each single-table block by its first cell, so only blocks that span tables are sorted cell by cell.
    boundary_cells = cell_steps.join(
        with_join_hint(blocks.filter("mixed"), mixed_block_count),
        _BLOCK_KEY,
        "left_semi",
    )
    rows_to_remap = checkpoint(
        _get_subsequent_load_rows(
            boundary_cells.unionByName(
                blocks.filter("NOT mixed").drop("mixed")
            ).dropna()
        )
    )

    load_starts = rows_to_remap.filter("starts_load").select(
        "file_id", "further_load", "cell_id"
    )
    new_ids = with_row_number(
        load_starts, ["cell_id"], "new_id", start=max_file_id + 1
    ).drop("cell_id")
    block_mappings = (
        rows_to_remap.join(new_ids, ["file_id", "further_load"])
        .groupBy(*_BLOCK_KEY, "new_id")
        .agg(F.min("cell_id").alias("start"))
        .groupBy(*_BLOCK_KEY)
        .agg(F.collect_list(F.struct("start", "new_id")).alias("moves"))
    )
    new_id = F.expr(
        "coalesce(array_max(filter(moves, move -> move.start <= cell_id)).new_id, file_id)"
    )
    joined = cells_with_block.join(
        with_join_hint(block_mappings, rows_to_remap.count()), _BLOCK_KEY, "left"
    )
    target.import_cells(joined.withColumn("file_id", new_id))
    target.former_ids.replace(
        new_ids.selectExpr("new_id AS file_id", "file_id AS old_file_id"), "repair"
    )


def _get_subsequent_load_rows(cell_steps: DataFrame) -> DataFrame:
    """Return the rows after each id's first load, with a load index (``further_load``) and a ``starts_load`` flag."""
    window_args = ["file_id"], ["block"], ["cell_id"]
    lagged_steps = with_previous_row(
        cell_steps.withColumn("block", id_block("cell_id")), *window_args, ["step"]
    )
    flagged_rows = checkpoint(
        lagged_steps.withColumn(
            "starts_load", F.expr("coalesce(step < previous.step, false)")
        )
    )
    return with_running_total(
        flagged_rows, *window_args, "further_load", weight="int(starts_load)"
    ).filter("further_load > 0")


def summarize_repaired_records(store: CellStore) -> DataFrame:
    """Return the original load id, sample ids, cell count and first cell id of every record in a repaired store."""
    former_ids = store.former_ids.read()
    return (
        store.cells()
        .withColumn(
            "sample_id", F.expr("CASE WHEN attr_id = 'SAMPLE_ID' THEN attr_val END")
        )
        # Collecting a set sorts its input, so pre-aggregate the cells to roughly one row per record.
        .groupBy("store_name", *RECORD_KEY, "sample_id")
        .agg(F.count("*").alias("cells"), F.min("cell_id").alias("cell_id"))
        .groupBy("store_name", *RECORD_KEY)
        .agg(F.expr(distinct_values_sql("sample_id")), F.sum("cells"), F.min("cell_id"))
        .toDF("store_name", *RECORD_KEY, "sample_id", "cells", "first_cell_id")
        .join(with_join_hint(former_ids, former_ids.count()), "file_id", "left")
        .withColumn("old_file_id", F.coalesce("old_file_id", "file_id"))
        .select(
            "store_name",
            *RECORD_KEY,
            "old_file_id",
            "sample_id",
            "cells",
            "first_cell_id",
        )
    )
