"""Build a change history, or one current record per sample, from the sheet snapshots written by each load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genoledger.functions.aggregates import distinct_values_sql
from genoledger.functions.ids import format_load_timestamp
from genoledger.functions.literals import literal, string_literals_sql
from genoledger.operators.latest import latest
from genoledger.operators.reshape import cell_array_sql
from genoledger.samples import get_latest_sheet_rows
from genoledger.schema import (
    ASSIGNED_SHEET,
    METADATA_SHEET,
    RECORD_KEY,
    SHEET_FILE_NAMES,
    FileKind,
    get_attribute_names,
)
from genoledger.storage.parts import MultipartTable

_SHEET_SAMPLE_KEY = ["file_name", "sample_id"]
_SNAPSHOT_KEY_ATTRIBUTES = get_attribute_names([*_SHEET_SAMPLE_KEY, "timestamp"])


def get_sheet_records(cells: DataFrame) -> DataFrame:
    """Return stored sheet rows with their file name, sample id, load timestamp and a ``content`` array of other cells.

    Records that lack one of these keys, or were merged by a load id collision, cannot be identified and are dropped.
    """
    key_exprs = (
        f"get(filter(cells, cell -> cell.attr_id = '{name}'), 0).attr_val"
        for name in _SNAPSHOT_KEY_ATTRIBUTES.values()
    )
    return (
        cells.filter("store_name = 'metadata'")
        .groupBy(*RECORD_KEY)
        .agg(
            F.count("*").alias("size"),
            F.collect_set(F.struct("attr_id", "attr_val")).alias("cells"),
        )
        .filter("size = size(array_distinct(cells.attr_id))")
        .selectExpr(
            *RECORD_KEY,
            *(
                f"{expr} AS `{column}`"
                for column, expr in zip(_SNAPSHOT_KEY_ATTRIBUTES, key_exprs)
            ),
            f"filter(cells, cell -> cell.attr_id NOT IN ({string_literals_sql(_SNAPSHOT_KEY_ATTRIBUTES.values())})) AS content",
        )
        .dropna(subset=list(_SNAPSHOT_KEY_ATTRIBUTES))
    )


def build_change_history(cells: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a sample's attribute was unchanged.

    Records are aggregated to one row per load timestamp before applying windows partitioned by sample and attribute.
    """
    partition_key = [*_SHEET_SAMPLE_KEY, "attr_id"]
    history_window = Window.partitionBy(*partition_key).orderBy("valid_from")
    return (
        get_sheet_records(cells)
        .selectExpr(*_SHEET_SAMPLE_KEY, "`timestamp` AS valid_from", "inline(content)")
        .groupBy(*partition_key, "valid_from")
        .agg(F.expr(distinct_values_sql("attr_val")).alias("attr_val"))
        .withColumns(
            {
                "place": F.row_number().over(history_window),
                "before": F.lag("attr_val").over(history_window),
                "past_last": F.count("*").over(Window.partitionBy(*partition_key)) + 1,
            }
        )
        .filter("place = 1 OR attr_val IS DISTINCT FROM before")
        .select(
            *partition_key,
            "valid_from",
            F.lead("valid_from").over(history_window).alias("valid_to"),
            "attr_val",
            (
                F.coalesce(F.lead("place").over(history_window), "past_last")
                - F.col("place")
            ).alias("snapshots"),
        )
    )


class LatestMetadata:
    """A table of the latest row per sheet and sample, maintained by upserts instead of full snapshots."""

    _SCHEMA = """file_name string, sample_id string, content array<struct<attr_id: string, attr_val: string>>,
        action string, changed_at string"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MultipartTable(spark, path, self._SCHEMA)

    def start_from(self, cells: DataFrame) -> None:
        """Initialise the table with the latest stored record for each sheet and sample."""
        latest_records = latest(
            get_sheet_records(cells),
            _SHEET_SAMPLE_KEY,
            ["timestamp", *RECORD_KEY],
            ["content"],
        )
        rows = latest_records.selectExpr(
            *_SHEET_SAMPLE_KEY,
            "content",
            "'kept' AS action",
            "`timestamp` AS changed_at",
        )
        self._table.replace(rows, "archive")

    def merge(
        self,
        metadata_sheet: DataFrame,
        assigned_sheet: DataFrame,
        merged_at: dt.datetime,
    ) -> None:
        """Upsert new and changed samples. All other rows keep their ``changed_at``, so the merge is safe to rerun."""
        source = _get_current_rows(metadata_sheet, METADATA_SHEET).union(
            _get_current_rows(assigned_sheet, ASSIGNED_SHEET)
        )
        action_sql = f"""CASE
            WHEN content IS NULL THEN 'inserted'
            WHEN offered IS NULL THEN 'kept'
            WHEN {_non_null_cells_sql("content")} = {_non_null_cells_sql("offered")} THEN 'unchanged'
            ELSE 'updated'
        END"""
        is_changed = "action IN ('inserted', 'updated')"
        merged = (
            self._table.read()
            .join(source, _SHEET_SAMPLE_KEY, "full")
            .withColumn("action", F.expr(action_sql))
            .selectExpr(
                *_SHEET_SAMPLE_KEY,
                f"IF({is_changed}, offered, content) AS content",
                "action",
                f"IF({is_changed}, {literal(format_load_timestamp(merged_at))}, changed_at) AS changed_at",
            )
        )
        self._table.replace(merged, "merge")

    def cells(self) -> DataFrame:
        """Return one row per cell, with the action that the last merge applied to its record."""
        return self._table.read().selectExpr(
            *_SHEET_SAMPLE_KEY, "inline(content)", "action", "changed_at"
        )


def _get_current_rows(sheet: DataFrame, kind: FileKind) -> DataFrame:
    return get_latest_sheet_rows(sheet, *kind.columns).selectExpr(
        f"'{SHEET_FILE_NAMES[kind.name]}' AS file_name",
        "sample_id",
        f"{cell_array_sql(kind.columns)} AS offered",
    )


def _non_null_cells_sql(column: str) -> str:
    """Return SQL that sorts a record's non-null cells for comparison, so null and missing cells compare equal."""
    return f"sort_array(filter({column}, cell -> cell.attr_val IS NOT NULL))"
