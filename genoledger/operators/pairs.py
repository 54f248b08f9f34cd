"""Generate pairs of group members, for queries that need every pair in their output.

A self-join would generate all pairs of a large group in one task, and adaptive query execution would not detect the
skew because the group is small in bytes. Instead, groups are split into tiles and the tile pairs are distributed
across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.operators.spreading import TILE_ROWS, repartition_for_fanout, with_tile


def generate_member_pairs(
    members: DataFrame,
    group_col: str,
    member_col: str,
    links: DataFrame | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each pair of rows once, as structs ``a`` and ``b``, where ``a`` has the lower ``member_col``.

    Without ``links``, members are paired within each ``group_col``. Otherwise they are paired across each link's
    ``one`` and ``other`` groups, which may be the same group, and the link's remaining columns are preserved.
    """
    row_struct = F.struct(
        *(column for column in members.columns if column != group_col)
    )
    tiles = (
        with_tile(members, group_col, member_col, tile_rows)
        .groupBy(group_col, "_tile")
        .agg(F.collect_list(row_struct))
    )
    left_tiles = tiles.toDF("one", "_one_tile", "_ones")
    right_tiles = tiles.toDF("other", "_other_tile", "_others")
    if links is None:
        link_cols = []
        tile_pairs = left_tiles.join(right_tiles.hint("merge"), F.expr("one = other"))
    else:
        link_cols = [
            column for column in links.columns if column not in ("one", "other")
        ]
        tile_pairs = links.join(left_tiles.hint("merge"), "one").join(
            right_tiles.hint("merge"), "other"
        )
    tile_pairs = tile_pairs.filter("one != other OR _one_tile <= _other_tile")
    in_order_sql = f"_one.{member_col} < _other.{member_col}"
    return (
        repartition_for_fanout(tile_pairs, "one", "other", "_one_tile", "_other_tile")
        .withColumn("_same_tile", F.expr("one = other AND _one_tile = _other_tile"))
        .selectExpr(*link_cols, "_same_tile", "_others", "explode(_ones) AS _one")
        .selectExpr(*link_cols, "_same_tile", "_one", "explode(_others) AS _other")
        .filter(f"NOT _same_tile OR {in_order_sql}")
        .selectExpr(
            *link_cols,
            f"IF({in_order_sql}, _one, _other) AS a",
            f"IF({in_order_sql}, _other, _one) AS b",
        )
    )
