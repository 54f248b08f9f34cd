"""Rewrite the store without the duplicate records created by repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.schema import RECORD_KEY
from genoledger.storage.cell_store import CellStore
from genoledger.storage.workspace import checkpoint

_HASH_SEEDS = (1, 2)


def deduplicate_records(cells: DataFrame) -> DataFrame:
    """Return the first record of each duplicate group, with its cell count (``cells``) and group size (``copies``).

    Duplicates have the same multiset of cells. They are identified by the sum of their 128-bit cell hashes,
    which is partially aggregated before the shuffle, so even very large records are never materialised as one row.
    """
    hash_exprs = [
        f"xxhash64({seed}, attr_id, attr_val IS NULL, attr_val)" for seed in _HASH_SEEDS
    ]
    hash_halves = [
        half
        for expr in hash_exprs
        for half in (
            f"shiftright({expr}, 32)",
            f"shiftright(shiftleft({expr}, 32), 32)",
        )
    ]
    digest_exprs = {
        f"digest_{index}": f"sum({half})" for index, half in enumerate(hash_halves)
    }
    return (
        cells.groupBy("store_name", *RECORD_KEY)
        .agg(
            F.count("*").alias("cells"),
            *(F.expr(expr).alias(name) for name, expr in digest_exprs.items()),
        )
        .groupBy("store_name", "cells", *digest_exprs)
        .agg(F.min(F.struct(*RECORD_KEY)).alias("first"), F.count("*").alias("copies"))
        .select("store_name", "first.*", "cells", "copies")
    )


def compact(cells: DataFrame, target: CellStore) -> DataFrame:
    """Copy the records kept by :func:`deduplicate_records` unchanged to the empty store ``target`` and return its result."""
    unique_records = checkpoint(deduplicate_records(cells))
    target.import_cells(
        cells.join(unique_records, ["store_name", *RECORD_KEY], "left_semi")
    )
    return unique_records
