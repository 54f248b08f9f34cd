"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return ``order_by`` and ``columns`` from each key's last row by ``order_by``, plus any extra ``aggregates``.

    Uses an aggregation instead of a window, so each task reduces its rows for a hot key to one before the
    shuffle. Also supports streaming DataFrames.
    """
    fields = [
        field for field in dict.fromkeys([*order_by, *columns]) if field not in keys
    ]
    latest_struct = F.expr(
        f"max(struct({', '.join(f'`{field}`' for field in fields)})) AS _latest"
    )
    return (
        df.groupBy(*keys)
        .agg(latest_struct, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )
