"""Reconstruct individual variant calls from stored cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoledger.functions.literals import string_literals_sql
from genoledger.ingest.cells import CALL_ATTRIBUTES
from genoledger.operators.ordering import compute_block_offsets, id_block
from genoledger.operators.reshape import pivot
from genoledger.schema import RECORD_KEY


def restore_calls(cells: DataFrame) -> DataFrame:
    """Pivot variant cells into one row per stored call.

    Cells without a ``rec_no`` can only be matched by insertion order: the n-th cell of each
    attribute in a record belongs to that record's n-th call.
    """
    cells = cells.filter(
        f"store_name = 'variants' AND attr_id IN ({string_literals_sql(CALL_ATTRIBUTES.values())})"
    )
    columns = [*RECORD_KEY, "rec_no", "attr_id", "attr_val"]
    if "rec_no" in cells.columns:
        imported_cells = _number_calls_by_insertion_order(
            cells.filter("rec_no IS NULL")
        )
        numbered_cells = (
            cells.filter("rec_no IS NOT NULL")
            .select(*columns)
            .union(imported_cells.select(*columns))
        )
    else:
        numbered_cells = _number_calls_by_insertion_order(cells)
    return pivot(numbered_cells, [*RECORD_KEY, "rec_no"], CALL_ATTRIBUTES)


def _number_calls_by_insertion_order(cells: DataFrame) -> DataFrame:
    """Assign ``rec_no`` in ``cell_id`` order within each record and attribute.

    Repartitioning by record and block splits very large records while keeping nearly every call within one task.
    """
    partition_key = [*RECORD_KEY, "block"]
    cells = cells.withColumn("block", id_block("cell_id"))
    offsets = (
        compute_block_offsets(cells, [*RECORD_KEY, "attr_id"], ["block"])
        .filter("_offset > 0")
        .groupBy(*partition_key)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(attr_id, _offset))) AS offsets"
            )
        )
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*partition_key, "attr_id").orderBy("cell_id")
    )
    return (
        cells.repartition(*partition_key)
        .join(offsets, partition_key, "left")
        .withColumn("earlier", F.expr("int(coalesce(offsets[attr_id], 0))"))
        .withColumn("rec_no", block_row_number + F.col("earlier"))
    )
