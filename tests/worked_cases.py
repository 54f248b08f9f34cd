"""A small test case for each analysis, with hand-computed expected results. All samples are synthetic.

Each case defines the expected schema, the expected rows and the input tables.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from tests.support import record


class Case(NamedTuple):
    columns: str
    rows: list[tuple]
    tables: dict[str, list[dict]]


def make_case(schema: str, *expected_rows: tuple, **input_tables: list[dict]) -> Case:
    return Case(schema, list(expected_rows), input_tables)


def lines(columns: str, *rows: tuple | str) -> list[dict]:
    """Build row dicts from space-separated column names. Omitted trailing columns keep their defaults."""
    return [
        dict(zip(columns.split(), row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]


def called(column: str, **values_by_sample: str | None) -> list[dict]:
    return [
        {"raw_id": f"S1_{sample}_L1", column: value}
        for sample, value in values_by_sample.items()
    ]


def calls(extra_columns: str, *rows: tuple) -> list[dict]:
    """Build variant calls from tuples of sample, position, frequency and any extra column values."""
    call_rows = lines(f"sample base_pos freq {extra_columns}", *rows)
    return [
        {"snp": "C>T", "file_name": f"S1_{call['sample']}_L1.snp", **call}
        for call in call_rows
    ]


def make_stored_record(
    table: str, file_id: int, row_id: int, **cells: str | None
) -> list[dict]:
    return record(table, file_id, row_id, *cells.items())


def make_metadata_snapshot(
    load_id: int, sample: str, **cells: str | None
) -> list[dict]:
    return make_stored_record(
        "metadata",
        load_id,
        0,
        SAMPLE_ID=sample,
        FileName="Metadata.csv",
        TIMESTAMP=f"t{load_id}",
        **cells,
    )


day = dt.date.fromisoformat
