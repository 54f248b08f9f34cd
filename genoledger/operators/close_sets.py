"""Find all sets that differ by at most two items, without pairwise comparison.

Two such sets reduce to a common *core* by dropping at most two items in total. Each set is indexed by the
fingerprints of its cores, and close sets are matched on them. A fingerprint is the 128-bit XOR of the item hashes, so
dropping an item costs one more XOR, regardless of set size.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from genoledger.operators.spreading import repartition_for_fanout
from genoledger.storage.workspace import checkpoint

_NUM_BUCKETS = 8


def find_close_cliques(sets: DataFrame) -> DataFrame:
    """Group distinct ``sets`` (``node``, ``items``) into cliques, as rows of ``clique``, ``node`` and ``extra``.

    Two close sets share exactly one clique, and all sets in a clique are close. The distance between two members is
    the sum of their ``extra`` values, which count the items outside the clique's core.
    """
    sets = checkpoint(
        _with_fingerprint(repartition_for_fanout(sets.select("node", "items"), "node"))
    )
    return _find_one_extra_cliques(sets).unionByName(_find_two_extra_cliques(sets))


def _bucket_sql(item: str) -> str:
    return f"pmod(hash({item}), {_NUM_BUCKETS})"


def _with_fingerprint(sets: DataFrame) -> DataFrame:
    """Add the fingerprint halves ``high`` and ``low``, and each bucket's contribution to ``high`` as ``shelves``."""

    def xor_sql(items: str, seed: int) -> str:
        return f"aggregate({items}, 0L, (bits, item) -> bits ^ xxhash64({seed}, item))"

    bucket_items = f"filter(items, item -> {_bucket_sql('item')} = shelf)"
    bucket_hashes = f"transform(sequence(0, {_NUM_BUCKETS - 1}), shelf -> {xor_sql(bucket_items, 1)})"
    return sets.selectExpr(
        "*",
        f"{xor_sql('items', 1)} AS high",
        f"{xor_sql('items', 2)} AS low",
        f"{bucket_hashes} AS shelves",
    )


def _fingerprint_without_sql(*items: str) -> list[str]:
    """Build SQL expressions for a set's fingerprint with ``items`` removed. Null items are ignored."""
    return [
        half
        + "".join(
            f" ^ IF({item} IS NULL, 0, xxhash64({seed}, {item}))" for item in items
        )
        + f" AS {half}"
        for seed, half in enumerate(("high", "low"), 1)
    ]


def _find_one_extra_cliques(sets: DataFrame) -> DataFrame:
    """Find cliques of sets that extend a common core by one item, including the core if it is an input set."""
    exploded = sets.selectExpr(
        "node", "high", "low", "explode(array_append(items, string(NULL))) AS item"
    )
    cores = exploded.selectExpr(
        "node", "int(item IS NOT NULL) AS extra", *_fingerprint_without_sql("item")
    )
    # Besides its core, a clique has at most one set per distinct item, which bounds the window partition size.
    members = cores.selectExpr(
        "*", "count(*) OVER (PARTITION BY high, low) AS sharing"
    ).filter("sharing > 1")
    return members.selectExpr("concat_ws('/', high, low) AS clique", "node", "extra")


def _find_two_extra_cliques(sets: DataFrame) -> DataFrame:
    """Find cliques that pair a set with a superset that has two extra items.

    Dropping every pair of items would be quadratic in set size. Instead, items are hashed into a few buckets, and a
    bucket pair is searched only if some set with two fewer items matches on all other buckets.
    """
    bucket_pairs = ", ".join(
        f"struct({a} AS a, {b} AS b)"
        for a, b in combinations_with_replacement(range(_NUM_BUCKETS), 2)
    )
    blocking_keys = (
        sets.selectExpr("node", "high", "size(items) AS size", "shelves")
        .selectExpr("*", f"inline(array({bucket_pairs}))")
        .selectExpr(
            "node",
            "size",
            "a",
            "b",
            "high ^ shelves[a] ^ IF(a = b, 0, shelves[b]) AS rest",
        )
    )
    subset_keys = blocking_keys.selectExpr("size + 2 AS size", "a", "b", "rest")
    candidates = blocking_keys.join(
        subset_keys.hint("merge"), ["rest", "size", "a", "b"], "left_semi"
    ).select("node", "a", "b")
    cores = (
        candidates.join(sets.hint("merge"), "node")
        .selectExpr(
            "*", f"explode(filter(items, item -> {_bucket_sql('item')} = a)) AS one"
        )
        .selectExpr(
            "*",
            f"explode(filter(items, item -> {_bucket_sql('item')} = b AND (a < b OR one < item))) AS other",
        )
        .selectExpr("node AS larger", *_fingerprint_without_sql("one", "other"))
    )
    return cores.join(sets.hint("merge"), ["high", "low"]).selectExpr(
        "concat_ws('>', larger, node) AS clique",
        "stack(2, node, 0, larger, 2) AS (node, extra)",
    )
