"""Write statistics and finding counts collected during a load."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subset of the receipt JSON fields parsed when reading receipts into a DataFrame.
RECEIPT_SCHEMA = """file_id bigint,
    tables map<string, struct<records: bigint, cells: bigint, filled_cells: bigint, last_row_id: bigint>>"""


@dataclass(frozen=True)
class WriteStats:
    """Statistics for one table write. Records are counted by their first ``SAMPLE_ID`` cell, as each has exactly one."""

    records: int
    cells: int
    filled_cells: int
    last_row_id: int | None

    @staticmethod
    def metrics() -> list[Column]:
        """Return the aggregate expressions that compute these statistics from cells, in field order."""
        record_count = F.expr(
            "count_if(attr_id = 'SAMPLE_ID' AND coalesce(rec_no, 1) = 1)"
        )
        return [record_count, F.count("*"), F.count("attr_val"), F.max("row_id")]


@dataclass(frozen=True)
class LoadReceipt:
    """Summary of a load: its id, write statistics per table and finding counts per category."""

    file_id: int
    tables: dict[str, WriteStats]
    findings: dict[str, int]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> LoadReceipt:
        data = json.loads(text)
        return cls(
            data["file_id"],
            {name: WriteStats(**stats) for name, stats in data["tables"].items()},
            data["findings"],
        )
