"""Partitioning helpers and optimizer hints for cases where Spark underestimates the cost per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000

# Target rows per tile in fan-out joins. The cross product of two tiles is about 65,000 rows.
TILE_ROWS = 256


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, regardless of the current size in bytes."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def with_join_hint(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to the narrow side of a join if it is small, or a sort-merge hint otherwise.

    ``row_count`` is a measured upper bound on its size. Without a hint, Spark may broadcast the other side, because
    it estimates an exploded table to be no larger than its source.
    """
    return rows.hint("broadcast" if row_count <= BROADCAST_ROWS else "merge")


def with_tile(
    rows: DataFrame, group: str, member_col: str, tile_rows: int
) -> DataFrame:
    """Add ``_tile``, a salt hashed from ``member_col`` that splits groups into tiles of about ``tile_rows`` rows."""
    large_groups = (
        rows.groupBy(group)
        .agg(F.expr(f"ceil(count(*) / {tile_rows}) AS _tiles"))
        .filter("_tiles > 1")
    )
    tile_id = F.expr(f"pmod(xxhash64({member_col}), coalesce(_tiles, 1))")
    return rows.join(large_groups, group, "left").select(
        *rows.columns, tile_id.alias("_tile")
    )


def with_column_evaluated_once(rows: DataFrame, output_col: str, sql: str) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Catalyst inlines a column's expression into every filter on it, including filters inferred from joins. It does
    not inline through a generator, so the value is exploded from a single-element array.
    """
    return rows.selectExpr("*", f"explode(array({sql})) AS {output_col}")
