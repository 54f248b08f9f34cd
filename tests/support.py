"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from genoledger.archive.inventory import load_sizes
from genoledger.crosscheck import crosscheck_sql
from genoledger.sources.tables import SCHEMAS
from genoledger.storage.cell_store import CellStore

NOON = dt.datetime(2021, 11, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
_LOCATION_DEFAULTS = {
    "run_id": "R1",
    "grp": "100k_1",
    "folder": "f1",
    "file_name": "calls",
    "modified_at": NOON,
    "size_bytes": 1,
}


def _arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[type_]) for name, type_ in map(str.split, ddl.split(","))
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame without starting Python workers."""
    schema = _arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all twelve tables as Parquet, leaving unspecified ones empty. Location columns and line numbers have defaults."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, ddl in SCHEMAS.items():
        rows = [
            {**_LOCATION_DEFAULTS, "line_no": row_number, "cell_id": row_number, **row}
            for row_number, row in enumerate(rows_by_table.pop(table, ()), 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, _arrow_schema(ddl)), folder / f"{table}.parquet"
        )
    assert not rows_by_table, f"unknown tables {sorted(rows_by_table)}"
    return str(folder)


def record(
    store_name: str, file_id: int, row_id: int, *cells: tuple[str, str | None]
) -> list[dict]:
    """Build the archive rows for a record, one per cell."""
    record_key = {"store_name": store_name, "file_id": file_id, "row_id": row_id}
    return [
        {**record_key, "attr_id": attr_id, "attr_val": attr_val}
        for attr_id, attr_val in cells
    ]


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``, optionally overriding some with Arrow tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if table in overrides:
                connection.register(table, overrides[table])
            else:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        return pa.table(connection.sql(sql))


def run_reference_query(query_name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL query and return its rows."""
    return run_sql(crosscheck_sql(query_name), data_dir).to_pylist()


def get_substitutions_by_sample(data_dir: str) -> dict[str, frozenset[str]]:
    """Return the set of substitutions for each sample ID."""
    grouped = run_sql(
        f"SELECT sample_id, list(item) FROM ({crosscheck_sql('genome_items')}) GROUP BY ALL",
        data_dir,
    )
    return dict(zip(grouped[0].to_pylist(), map(frozenset, grouped[1].to_pylist())))


def parse_number(cell: str | None) -> float | None:
    return (
        float(cell)
        if re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?", cell or ""
        )
        else None
    )


def read_report(path: Path) -> tuple[list[str], list[list[str]]]:
    """Read a report's CSV part files and return their shared header and sorted rows."""
    parts = []
    for part in path.glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    (header,) = {tuple(lines[0]) for lines in parts}
    return list(header), sorted(row for lines in parts for row in lines[1:])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including scan details. Unlike ``explain``, this is thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_with_scan_metrics(df: DataFrame) -> tuple[list, list[dict[str, int]]]:
    """Collect the rows and return them with the partition and row counts of each file scan in the main plan."""
    rows = df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    scan_metrics = []
    for node in nodes:
        name = node.getClass().getSimpleName()
        children = node.children()
        if name == "FileSourceScanExec":
            scan_metrics.append(
                {
                    key: node.metrics().apply(key).value()
                    for key in ("numPartitions", "numOutputRows")
                }
            )
        elif name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            nodes.append(
                node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan()
            )
        else:
            nodes += map(children.apply, range(children.size()))
    return rows, scan_metrics


def summarize_stored_records(store: CellStore) -> list[tuple]:
    """Return the record count and last row ID for each table and load."""
    return to_sorted_tuples(
        load_sizes(store.cells()), "store_name", "file_id", "records", "last_row_id"
    )


def to_dicts(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of dictionaries."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    rows = to_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_nulls_last_key)


def find_first_difference(actual, expected) -> str | None:
    """Describe the first difference between two results, ignoring row and column order. Return None if they match."""
    actual, expected = to_dicts(actual), to_dicts(expected)
    if actual and expected and actual[0].keys() != expected[0].keys():
        return f"columns differ in {sorted(actual[0].keys() ^ expected[0].keys())}"
    columns = list((actual or expected or [{}])[0])
    actual_rows = sorted(
        ([row[name] for name in columns] for row in actual), key=_nulls_last_key
    )
    expected_rows = sorted(
        ([row[name] for name in columns] for row in expected), key=_nulls_last_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row and not all(
            map(_values_match, actual_row, expected_row)
        ):
            mismatches = {
                name: (a, b)
                for name, a, b in zip(columns, actual_row, expected_row)
                if not _values_match(a, b)
            }
            return f"{len(actual_rows)} rows for {len(expected_rows)}; (actual, expected) {mismatches} in {actual_row}"
    return (
        None
        if len(actual_rows) == len(expected_rows)
        else f"{len(actual_rows)} rows for {len(expected_rows)}"
    )


def assert_same_rows(actual, expected) -> None:
    difference = find_first_difference(actual, expected)
    assert difference is None, difference


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _nulls_last_key(values) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in values
    ]
