"""Joins that handle skewed keys on either side.

Adaptive query execution cannot split a full outer join, and misses keys that are small in bytes but have high fan-out.
For such keys, both sides are salted into tiles and each pair of tiles is joined independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.operators.spreading import TILE_ROWS, repartition_for_fanout
from genoledger.storage.workspace import checkpoint

# Takes the same arguments as DataFrame.join: both sides, the join keys and the join type.
JoinFunction = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def plain_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a standard Spark join."""
    return left.join(right, keys, how)


def choose_join_strategy(keys: DataFrame) -> JoinFunction:
    """Return the tiled join if any key's count exceeds a tile, else the plain join. Pass one key row per input row."""
    skewed_keys = (
        keys.dropna().groupBy(*keys.columns).count().filter(f"count > {TILE_ROWS}")
    )
    return plain_join if skewed_keys.isEmpty() else tiled_join


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Checkpoint both sides and count their keys, then run :func:`tiled_skew_join`. Row ids spread duplicate rows."""
    left, right = (
        checkpoint(df.withColumn(id_col, F.monotonically_increasing_id()))
        for id_col, df in (("_left_row", left), ("_right_row", right))
    )
    key_counts = checkpoint(
        left.select(*keys, "_left_row")
        .unionByName(right.select(*keys, "_right_row"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("_left_row").alias("left_rows"),
            F.count("_right_row").alias("right_rows"),
        )
        .filter(f"greatest(left_rows, right_rows) > {tile_rows}")
    )
    return tiled_skew_join(left, right, keys, how, key_counts, tile_rows).drop(
        "_left_row", "_right_row"
    )


def tiled_skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    key_counts: DataFrame,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run an inner or outer join, limiting the work per salted key to about ``tile_rows`` squared.

    ``key_counts`` has one row per skewed key, with its ``left_rows`` and ``right_rows``. These may be estimates, but
    in an outer join a side reported to exceed a tile must not be empty. All other keys go through the same join as a
    single tile, and each side is read once. Rows are assigned to tiles by content hash, so duplicates share a tile.
    """
    count_exprs = (
        f"ceil({side}_rows / {tile_rows}) AS _{side}_tiles"
        for side in ("left", "right")
    )
    tile_counts = key_counts.selectExpr(*keys, *count_exprs)
    salted_keys = [*keys, "_left_tile", "_right_tile"]

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        """Assign each row to one tile on its own side and replicate it for every tile on the other side."""
        row_hash = F.xxhash64(
            *(f"`{name}`" for name, type_ in df.dtypes if "map<" not in type_)
        )
        num_tiles, num_other_tiles = (
            F.greatest(f"{side}_tiles", F.lit(1)) for side in (this_side, other_side)
        )
        salted = df.join(tile_counts, keys, "left").select(
            "*",
            F.when(num_tiles > 1, F.pmod(row_hash, num_tiles))
            .otherwise(0)
            .alias(f"{this_side}_tile"),
            F.explode(F.sequence(F.lit(0), num_other_tiles - 1)).alias(
                f"{other_side}_tile"
            ),
            (num_other_tiles > 1).alias(f"{this_side}_copied"),
        )
        return repartition_for_fanout(
            salted.drop("_left_tiles", "_right_tiles"), *salted_keys
        )

    # A replicated row has a match in some tile, so it must not be emitted as unmatched when joined to an empty tile.
    return (
        assign_tiles(left, "_left", "_right")
        .join(assign_tiles(right, "_right", "_left").hint("merge"), salted_keys, how)
        .filter(
            "(_left_copied IS NOT NULL AND _right_copied IS NOT NULL) OR NOT coalesce(_left_copied, _right_copied)"
        )
        .drop("_left_tile", "_right_tile", "_left_copied", "_right_copied")
    )
