"""Fuzzy join on strings within an edit distance of one, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.operators.spreading import repartition_for_fanout


def join_within_one_edit(
    left: DataFrame, right: DataFrame, text_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return distinct row pairs with equal ``keys`` whose ``text_col`` values have an edit ``distance`` of 0 or 1.

    Each string is indexed by every pattern formed by replacing one character with a wildcard or inserting one. Two
    strings share a pattern if and only if they are within one edit, so the join produces only true matches, even
    when all IDs are similar.
    """

    def explode_patterns(df: DataFrame, alias: str) -> DataFrame:
        pattern_sql = (
            f"xxhash64(left({alias}, _before), substring({alias}, _before + _gap + 1))"
        )
        return (
            repartition_for_fanout(df, text_col)
            .withColumnRenamed(text_col, alias)
            .selectExpr("*", f"explode(sequence(0, length({alias}))) AS _before")
            .selectExpr(
                "*",
                f"explode(sequence(0, least(length({alias}) - _before, 1))) AS _gap",
            )
            .withColumn("_pattern", F.expr(pattern_sql))
            .drop("_before", "_gap")
        )

    # Force a sort-merge join: Spark estimates an exploded table at its pre-explode size and might broadcast it.
    return (
        explode_patterns(left, "_left")
        .join(explode_patterns(right, "_right").hint("merge"), [*keys, "_pattern"])
        .withColumn("distance", F.levenshtein("_left", "_right", threshold=1))
        .filter("distance >= 0")
        .drop("_pattern", "_left", "_right")
        .distinct()
    )
