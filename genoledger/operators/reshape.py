"""Pivot and unpivot between wide rows and attribute-value cells."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.functions.literals import literal, string_literals_sql

DYNAMIC_CELLS_COLUMN = "open_cells"

_RECORD_VALUES_SQL = """map_from_entries(CASE
    WHEN size(array_distinct(filled.attr_id)) = size(filled) THEN filled
    ELSE transform(array_distinct(filled.attr_id), name -> struct(
        name AS attr_id,
        array_join(sort_array(filter(filled, cell -> cell.attr_id = name).attr_val), ',') AS attr_val))
END)"""


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def cell_array_sql(attributes: Mapping[str, str]) -> str:
    """Build SQL for an array with one ``(attr_id, attr_val)`` struct per entry of a column-to-attribute mapping."""
    cell_exprs = (
        f"struct({literal(name)} AS attr_id, `{column}` AS attr_val)"
        for column, name in attributes.items()
    )
    return f"array({', '.join(cell_exprs)})"


def melt(
    df: DataFrame, id_cols: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    """Unpivot the mapped columns into ``(attr_id, attr_val)`` rows, including null values.

    Dynamic columns, which are not known in advance, are passed in the ``open_cells`` array column. They are also
    unpivoted, unless a mapped attribute has the same name.
    """
    if DYNAMIC_CELLS_COLUMN not in df.columns:
        stack_args = ", ".join(
            f"{literal(name)}, `{column}`" for column, name in attributes.items()
        )
        return df.selectExpr(
            *id_cols, f"stack({len(attributes)}, {stack_args}) AS (attr_id, attr_val)"
        )
    dynamic_sql = f"filter({DYNAMIC_CELLS_COLUMN}, cell -> cell.attr_id NOT IN ({string_literals_sql(attributes.values())}))"
    return df.selectExpr(
        *id_cols,
        f"inline(concat({cell_array_sql(attributes)}, coalesce({dynamic_sql}, array())))",
    )


def collect_cells(
    cells: DataFrame,
    keys: Sequence[str],
    attr_ids: Iterable[str] | None,
    *aggregates: Column,
) -> DataFrame:
    """Collect each record's non-null cells into the ``filled`` array, restricted to ``attr_ids`` if given."""
    return cells.groupBy(*keys).agg(F.expr(_collect_cells_sql(attr_ids)), *aggregates)


def record_values() -> Column:
    """Convert collected cells to a map. Values of a repeated attribute are sorted and joined with commas."""
    return F.expr(_RECORD_VALUES_SQL)


def expand_cells(records: DataFrame, attributes: Mapping[str, str]) -> DataFrame:
    """Replace collected cells with one column per entry of a column-to-attribute mapping; missing values are null."""
    passthrough_cols = [
        f"`{column}`" for column in records.columns if column != "filled"
    ]
    return records.withColumn("_values", record_values()).selectExpr(
        *passthrough_cols, *_columns_sql(attributes)
    )


def pivot(
    cells: DataFrame,
    keys: Sequence[str],
    attributes: Mapping[str, str],
    *aggregates: Column,
) -> DataFrame:
    """Reverse :func:`melt` with one aggregation and at most one shuffle, regardless of the number of columns."""
    return expand_cells(
        collect_cells(cells, keys, attributes.values(), *aggregates), attributes
    )


def pivot_sql(
    source: str,
    keys: Sequence[str],
    attributes: Mapping[str, str],
    within: Sequence[str] = (),
) -> str:
    """Build the SQL equivalent of :func:`pivot` for a view definition.

    ``within`` lists extra grouping columns that are functionally dependent on ``keys`` and are not returned.
    """
    keys_sql = ", ".join(keys)
    collect_sql = f"SELECT {keys_sql}, {_collect_cells_sql(attributes.values())} FROM {source} GROUP BY {', '.join([*within, keys_sql])}"
    map_sql = f"SELECT {keys_sql}, {_RECORD_VALUES_SQL} AS _values FROM ({collect_sql})"
    return f"SELECT {keys_sql}, {', '.join(_columns_sql(attributes))} FROM ({map_sql})"


def _collect_cells_sql(attr_ids: Iterable[str] | None) -> str:
    predicate = "attr_val IS NOT NULL" + (
        "" if attr_ids is None else f" AND attr_id IN ({string_literals_sql(attr_ids)})"
    )
    return f"collect_list(CASE WHEN {predicate} THEN struct(attr_id, attr_val) END) AS filled"


def _columns_sql(attributes: Mapping[str, str]) -> list[str]:
    return [
        f"_values[{literal(name)}] AS `{column}`" for column, name in attributes.items()
    ]
