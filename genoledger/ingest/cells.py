"""Assign row ids to a load's records and melt them into cells for the three stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoledger.functions.ids import format_load_timestamp, sheet_id
from genoledger.functions.literals import string_literals_sql
from genoledger.operators.ordering import with_row_number
from genoledger.operators.reshape import DYNAMIC_CELLS_COLUMN, cell_array_sql, melt
from genoledger.schema import (
    GROUP,
    RECORD_KEY,
    RESULT_KEY,
    SHEET_FILE_NAMES,
    SHEET_KINDS,
    STUDY_SHEET,
    VARIANTS,
    FileKind,
    get_attribute_names,
    get_kind_names,
)
from genoledger.storage.workspace import checkpoint_with_metrics

CALL_ATTRIBUTES = {"raw_id": "SAMPLE_ID", **VARIANTS.columns}

# Hook applied to numbered records before melting. It may repartition them; columns it adds are copied to every cell.
ArrangeFn = Callable[[DataFrame], DataFrame]

_LINE_BIT = "shiftleft(1L, int(line_no & 63))"


def melt_records(
    records: DataFrame,
    file_id: int,
    first_row_id: int = 1,
    arrange: ArrangeFn | None = None,
) -> DataFrame:
    """Melt analysis records into cells. Row ids are ordered by result key, then content, so they are deterministic."""
    value_columns = sorted(
        set(records.columns) - set(RESULT_KEY),
        key=lambda name: (name == "fasta_path", name),
    )
    sort_order = [
        F.asc_nulls_last(name) for name in (*GROUP, "raw_id", "folder", *value_columns)
    ]
    numbered = with_row_number(records, sort_order, "row_id", first_row_id)
    attributes = get_attribute_names(
        name for name in value_columns if name != DYNAMIC_CELLS_COLUMN
    )
    # The store sorts cells by attribute. Pre-sorting each record's attributes reduces that sort to a merge.
    return _arrange_and_melt(
        _with_file_id(numbered, file_id),
        dict(sorted(attributes.items(), key=lambda item: item[1])),
        arrange,
    )


def sheet_lines(sheet: DataFrame, kind: FileKind) -> DataFrame:
    """Project a sheet's line table to the :func:`melt_sheet_lines` schema. Each run's study sheet is a separate file."""
    file_name_sql = f"'{SHEET_FILE_NAMES[kind.name]}'"
    return sheet.selectExpr(
        f"'{kind.name}' AS kind",
        f"{'run_id' if kind is STUDY_SHEET else file_name_sql} AS origin",
        f"{file_name_sql} AS file_name",
        "line_no",
        "sample_id",
        f"{cell_array_sql(kind.columns)} AS {DYNAMIC_CELLS_COLUMN}",
    )


def melt_sheet_lines(
    lines: DataFrame,
    file_id: int,
    loaded_at: dt.datetime,
    extra: Sequence[str] = (),
    arrange: ArrangeFn | None = None,
) -> DataFrame:
    """Melt a snapshot of sheet lines into cells, adding the load timestamp and zero-based row ids in sheet order.

    Each record contains only its own sheet's columns, the cleaned id, the file name and the ``extra`` columns.
    """
    ranked = lines.withColumn(
        "sheet_no",
        F.expr(
            f"array_position(array({string_literals_sql(get_kind_names(SHEET_KINDS))}), kind)"
        ),
    )
    numbered = with_row_number(
        ranked, ["sheet_no", "origin", "line_no"], "row_id", start=0
    )
    timestamped = numbered.withColumns(
        {"sample_id": sheet_id(), "timestamp": F.lit(format_load_timestamp(loaded_at))}
    )
    return _arrange_and_melt(
        _with_file_id(timestamped, file_id),
        get_attribute_names(["sample_id", "file_name", "timestamp", *extra]),
        arrange,
    )


def melt_variant_calls(
    calls: DataFrame, file_id: int, first_row_id: int = 1
) -> DataFrame:
    """Melt variant calls into cells. Calls with the same group and raw id share a ``row_id`` and differ by ``rec_no``.

    Each group reserves one row id before its records, so a new load's first record has id 2. Numbering is computed
    on one row per 64-line block of a file, with a bitmask of the lines present. A call's position in its block is the
    popcount up to its own bit, so the calls are shuffled once, and sorted only if there are duplicate line numbers.
    """
    record_key = [*GROUP, "raw_id"]
    block_key = [
        "folder",
        "file_path" if "file_path" in calls.columns else "file_name",
        "line_block",
    ]
    calls = calls.withColumn("line_block", F.shiftright("line_no", 6))
    preceding_window = (
        Window.partitionBy(*record_key)
        .orderBy(*block_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sizes = calls.groupBy(*record_key, *block_key).agg(
        F.count("*").alias("_size"), F.expr(f"bit_or({_LINE_BIT}) AS _lines")
    )
    block_offsets = block_sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(preceding_window), F.lit(0))
    )
    blocks, (num_blocks_with_duplicates,) = checkpoint_with_metrics(
        block_offsets, F.expr("count_if(_size != bit_count(_lines))")
    )
    groups_and_records = blocks.groupingSets([GROUP, record_key], *record_key).count()
    row_ids = with_row_number(
        groups_and_records.select(*record_key), record_key, "row_id", first_row_id
    )
    if num_blocks_with_duplicates:
        # The window reuses the join's partitioning. The row id comes first because integers sort fastest.
        position_in_block = F.row_number().over(
            Window.partitionBy("row_id", *record_key, *block_key).orderBy("line_no")
        )
    else:
        position_in_block = F.expr(
            "bit_count(shiftleft(_lines, 63 - int(line_no & 63)))"
        )
    joined = calls.join(
        blocks.join(row_ids, record_key).hint("shuffle_hash"), [*record_key, *block_key]
    )
    numbered = joined.withColumn(
        "rec_no", (position_in_block + F.col("_offset")).cast("int")
    )
    return melt(
        _with_file_id(numbered, file_id), [*RECORD_KEY, "rec_no"], CALL_ATTRIBUTES
    )


def _arrange_and_melt(
    records: DataFrame, attributes: Mapping[str, str], arrange: ArrangeFn | None
) -> DataFrame:
    arranged = arrange(records) if arrange else records
    return melt(
        arranged,
        [
            *RECORD_KEY,
            *(name for name in arranged.columns if name not in records.columns),
        ],
        attributes,
    )


def _with_file_id(df: DataFrame, file_id: int) -> DataFrame:
    return df.withColumn("file_id", F.lit(file_id).cast("bigint"))
