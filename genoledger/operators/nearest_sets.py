"""Approximate nearest-neighbour search on sets by Jaccard similarity, with a guaranteed error bound.

Adapts prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008) to a best-first search. With items sorted by ascending frequency, two similar sets share two items in their
prefixes, and the position of the second gives an upper bound on their overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.operators.crowded_joins import tiled_skew_join
from genoledger.operators.spreading import (
    TILE_ROWS,
    with_join_hint,
    repartition_for_fanout,
)
from genoledger.storage.workspace import checkpoint, checkpoint_with_metrics

# Sets in a bucket share a size, an item pair and the second item's position, so they have the same similarity bound.
_BUCKET_KEY = ["signature", "other_size", "other_reach"]

_EPSILON = 1e-9


def find_nearest_sets(
    sets: DataFrame, min_similarity: float, tolerance: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each ``node`` with its approximate ``nearest`` neighbour and their exact ``similarity``.

    ``sets`` holds distinct sets as ``node`` and ``items``. A set whose best similarity is at least ``min_similarity``,
    which must exceed 0.5, gets a neighbour within ``tolerance`` of that best; other sets may get any neighbour or none.

    Each set is first compared with one member of the bucket with the highest similarity upper bound (``promise``),
    then with all members of the buckets that could improve on that by more than ``tolerance``. Buckets with more
    than ``tile_rows`` rows on either side of the join are split into tiles to mitigate skew.
    """
    encoded_sets = checkpoint(_encode_items_by_frequency(sets))
    postings = _build_postings(encoded_sets, min_similarity)
    members = postings.selectExpr(
        "node AS nearest", "signature", "size AS other_size", "reach AS other_reach"
    )
    min_max_aggs = F.min("nearest").alias("lowest"), F.max("nearest").alias("highest")
    buckets = members.groupBy(*_BUCKET_KEY).agg(
        *min_max_aggs, F.count("*").alias("members")
    )
    candidate_buckets = checkpoint(
        postings.join(buckets.hint("merge"), "signature")
        .withColumn(
            "promise",
            F.expr(
                "least(reach, other_reach) / (size + other_size - least(reach, other_reach))"
            ),
        )
        .filter(
            f"promise >= {min_similarity - _EPSILON} AND (lowest != node OR highest != node)"
        )
        .selectExpr(
            "node",
            *_BUCKET_KEY,
            "members",
            "promise",
            "IF(lowest = node, highest, lowest) AS nearest",
        )
    )
    initial_pairs = candidate_buckets.groupBy("node").agg(
        F.expr("max(struct(promise, nearest)).nearest AS nearest")
    )
    initial_scores = checkpoint(_score_pairs(initial_pairs, encoded_sets))
    probes = checkpoint(
        candidate_buckets.join(initial_scores.drop("nearest").hint("merge"), "node")
        .filter(f"promise > similarity + {tolerance - _EPSILON}")
        .select("node", *_BUCKET_KEY, "members")
    )
    bucket_sizes = probes.groupBy(*_BUCKET_KEY).agg(
        F.count("*").alias("left_rows"), F.max("members").alias("right_rows")
    )
    hot_keys = checkpoint(
        bucket_sizes.filter(f"greatest(left_rows, right_rows) > {tile_rows}")
    )
    candidate_pairs = (
        tiled_skew_join(
            probes.drop("members"),
            members,
            _BUCKET_KEY,
            "inner",
            with_join_hint(hot_keys, hot_keys.count()),
            tile_rows,
        )
        .filter("node != nearest")
        .select("node", "nearest")
        .distinct()
    )
    best = F.max(F.struct("similarity", "nearest")).alias("best")
    return (
        initial_scores.union(_score_pairs(candidate_pairs, encoded_sets))
        .groupBy("node")
        .agg(best)
        .select("node", "best.*")
    )


def _encode_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Encode each set's items as integers, rarest first. Integers are cheaper to shuffle and intersect than strings."""
    set_items = repartition_for_fanout(sets.select("node", "items"), "node").selectExpr(
        "node", "explode(items) AS item"
    )
    item_ids = (
        set_items.groupBy("item")
        .count()
        .withColumn("number", F.monotonically_increasing_id())
    )
    vocabulary, (vocabulary_size,) = checkpoint_with_metrics(item_ids, F.count("*"))
    sorted_ids = F.expr(
        "sort_array(collect_list(struct(count, item, number))).number AS items"
    )
    return (
        set_items.join(with_join_hint(vocabulary, vocabulary_size), "item", "left")
        .groupBy("node")
        .agg(sorted_ids)
    )


def _build_postings(encoded_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Index each item pair in a set's prefix. ``reach`` bounds the overlap if they are the first two shared items."""
    prefix_sql = (
        f"slice(items, 1, int({1 - min_similarity + _EPSILON} * size(items)) + 2)"
    )
    return (
        encoded_sets.selectExpr("node", "size(items) AS size", f"{prefix_sql} AS early")
        .selectExpr("*", "posexplode(early) AS (place, later)")
        .selectExpr(
            "node",
            "size",
            "place",
            "later",
            "explode(slice(early, 1, place)) AS earlier",
        )
        .selectExpr(
            "node",
            "xxhash64(earlier, later) AS signature",
            "size",
            "size - place + 1 AS reach",
        )
    )


def _score_pairs(pairs: DataFrame, encoded_sets: DataFrame) -> DataFrame:
    return (
        pairs.join(encoded_sets.hint("merge"), "node")
        .join(encoded_sets.toDF("nearest", "others").hint("merge"), "nearest")
        .withColumn("shared", F.expr("size(array_intersect(items, others))"))
        .selectExpr(
            "node",
            "nearest",
            "shared / (size(items) + size(others) - shared) AS similarity",
        )
    )
