"""Row numbers, running totals and lag values, without sorting a whole table or key in one task.

A window function sends all rows for a key to one task. The keyed operators here split each key into *blocks*, apply
the window within each block, and propagate one summary row per block across block boundaries. ``block_cols`` must
sort consistently with ``order_by`` at a coarser granularity, such as the hour of a timestamp. Key and block columns
must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoledger.storage.workspace import checkpoint

# monotonically_increasing_id() stores the row offset in the lower 33 bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33
_BLOCK_BITS = 18


def id_block(unique_id_col: str) -> Column:
    """Derive a block ID from a unique integer sort column, so that no block exceeds 2**18 rows."""
    return F.shiftright(unique_id_col, _BLOCK_BITS)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a consecutive global row number, ordered by ``order_by`` and beginning at ``start``.

    The rows are range-partitioned, sorted and checkpointed, which keeps their positions stable even if an executor
    is lost. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_place, {_ROW_OFFSET_BITS}))"
    row_counts = dict(indexed_df.groupBy(F.expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return indexed_df.withColumn(
        output_col, F.expr(f"{offset_sql} + (_place & {2**_ROW_OFFSET_BITS - 1})")
    ).drop("_place")


def compute_block_offsets(
    df: DataFrame, keys: Sequence[str], block_cols: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return one row per block, with the total ``weight`` of the key's preceding blocks as ``_offset``."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*block_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sizes = df.groupBy(*keys, *block_cols).agg(F.expr(f"sum({weight}) AS _size"))
    return block_sizes.select(
        *keys,
        *block_cols,
        F.coalesce(F.sum("_size").over(window), F.lit(0)).alias("_offset"),
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    weight: str = "1",
) -> DataFrame:
    """Add a running total of ``weight`` per key. The default weight gives a row number starting at 1."""
    window = (
        Window.partitionBy(*keys, *block_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = compute_block_offsets(df, keys, block_cols, weight).filter("_offset != 0")
    return (
        df.withColumn(output_col, F.expr(f"sum({weight})").over(window))
        .join(offsets, [*keys, *block_cols], "left")
        .withColumn(output_col, F.expr(f"{output_col} + coalesce(_offset, 0)"))
        .drop("_offset")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null for its first row."""
    row_struct = F.struct(*columns)
    boundary_rows = (
        df.groupBy(*keys, *block_cols)
        .agg(F.max_by(row_struct, F.struct(*order_by)).alias("_last"))
        .select(
            *keys,
            *block_cols,
            F.lag("_last")
            .over(Window.partitionBy(*keys).orderBy(*block_cols))
            .alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        df.withColumn(
            "previous",
            F.lag(row_struct).over(
                Window.partitionBy(*keys, *block_cols).orderBy(*order_by)
            ),
        )
        .join(boundary_rows, [*keys, *block_cols], "left")
        .withColumn("previous", F.coalesce("previous", "_carried"))
        .drop("_carried")
    )
