"""Split a large group of texts, such as templated documents, into small buckets that still contain every similar pair.

Shingles that occur in the same set of texts form one *atom*, and each text's atoms are ordered rarest first. A similar
pair can skip only a small weight before its first common atom (the prefix filter of Bayardo and of Xiao), so a text is
assigned to one bucket per atom in that prefix. A bucket that is still oversized is split again by the next common atom.
Templated documents are therefore compared only if several of their fields match, however many of them there are.

Each bucket member has a ``side``. Members with the same side need not be compared with each other.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoledger.llm import shingles
from genoledger.llm.batches import with_memory_release
from genoledger.llm.shingles import BAND_BITS, NO_BAND, SimilarityConfig
from genoledger.llm.skew import join_skewed_groups
from genoledger.operators.reshape import union_all
from genoledger.storage.workspace import write_scratch_table

# A bucket is oversized if more than this many members are outside its most common side.
TANGLED_FROM = 48

# The cost of a bucket, in comparisons. Shuffling a member and reading its text costs about 16 comparisons.
_BUCKET_COST_SQL = "n_rows * double(n_rows - common.count + 16)"
# A split must reduce the cost to at most this fraction, which also bounds the number of iterations.
_MAX_COST_RATIO = 0.75
# The side of members that have skipped too much weight to be similar to one another. Labels are never negative.
_SENTINEL_ATOM = -1


class Buckets(NamedTuple):
    """``members`` has ``bucket``, ``node`` and ``side``. Only the buckets listed in ``unsettled`` need comparisons."""

    members: DataFrame
    unsettled: DataFrame


def unsettled(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Materialize the buckets that have more than one side, with their ``n_rows`` and most ``common`` side."""
    side_counts = (
        members.groupBy(*extra_keys, "bucket", "side")
        .count()
        .groupBy(*extra_keys, "bucket")
    )
    bucket_stats = side_counts.agg(
        F.sum("count").alias("n_rows"), F.max(F.struct("count", "side")).alias("common")
    )
    return write_scratch_table(bucket_stats.filter("common.count < n_rows"))


def needs_refinement() -> Column:
    """Return whether a bucket from :func:`unsettled` could need too many comparisons per member."""
    return F.expr("n_rows - common.count") > TANGLED_FROM


def similarity_upper_bound(unshared_column: str) -> Column:
    """Bound a member's similarity in its bucket from its ``weight``, its unshared weight and the bucket minimum of each.

    Another member can overlap only the remaining weight, and anything it has beyond that adds to the union.
    """
    max_overlap = f"(weight - {unshared_column})"
    return F.expr(
        f"{max_overlap} / (weight + greatest(least_{unshared_column}, least_weight - {max_overlap}))"
    )


def parted(
    texts: DataFrame, original_buckets: DataFrame, rule: SimilarityConfig
) -> Buckets | None:
    """Bucket ``texts`` so that every similar pair with different labels shares a bucket.

    ``texts`` has ``node``, ``label``, ``weight`` and ``text``. The filter is exact, so it has no false negatives.
    Returns None if the first split is not sufficiently cheaper than ``original_buckets``.
    """
    profiles = write_scratch_table(
        _build_atom_profiles(texts, rule).join(texts.drop("text"), "node")
    )
    root_members = profiles.selectExpr(
        "0L AS bucket", "node", "0L AS passed", "weight AS ahead"
    )
    members = _split_by_next_atom(root_members, profiles, rule)
    buckets = unsettled(members, "parent")
    if _estimate_cost(buckets) > _MAX_COST_RATIO * _estimate_cost(original_buckets):
        return None
    levels = []
    while not (
        oversized := buckets.filter(needs_refinement()).drop("parent")
    ).isEmpty():
        child_members = _split_by_next_atom(
            join_skewed_groups(members, oversized, "bucket", "node"), profiles, rule
        )
        child_buckets = unsettled(child_members, "parent")
        child_costs = child_buckets.groupBy(F.col("parent").alias("bucket")).agg(
            F.expr(f"sum({_BUCKET_COST_SQL}) AS remaining")
        )
        improved = oversized.join(child_costs, "bucket", "left").filter(
            f"coalesce(remaining, 0) <= {_MAX_COST_RATIO} * {_BUCKET_COST_SQL}"
        )
        replaced = write_scratch_table(improved.select("bucket"))
        levels.append(Buckets(members, buckets.join(replaced, "bucket", "left_anti")))
        members = child_members
        buckets = write_scratch_table(
            child_buckets.join(replaced.toDF("parent"), "parent", "left_semi")
        )
    members, buckets = map(union_all, zip(*levels, Buckets(members, buckets)))
    return Buckets(members.select("bucket", "node", "side"), buckets.drop("parent"))


def _estimate_cost(buckets: DataFrame) -> float:
    return buckets.agg(F.expr(f"sum({_BUCKET_COST_SQL})")).first()[0] or 0


def _build_atom_profiles(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the ``atoms`` each ``node`` shares with others, each with its ``size`` and inclusive suffix weight ``rest``.

    Every list ends with a zero-size sentinel, which acts as the next common atom for pairs that have no other.
    """
    shingle_counts = texts.select("node", "text").mapInArrow(
        with_memory_release(partial(shingles.counted, rule=rule)),
        shingles.SHINGLE_COUNT_SCHEMA,
    )
    doc_frequencies = shingle_counts.groupBy("shingle").agg(
        F.count("*").alias("n_rows"), F.expr("bit_xor(xxhash64(node)) AS name")
    )
    suffix_window = Window.partitionBy("node").orderBy(F.desc("n_rows"), F.desc("name"))
    return (
        join_skewed_groups(
            shingle_counts,
            write_scratch_table(doc_frequencies.filter("n_rows > 1")),
            "shingle",
            "node",
        )
        .groupBy("node", "n_rows", "name")
        .agg(F.sum("count").alias("size"))
        .withColumn("rest", F.sum("size").over(suffix_window))
        .groupBy("node")
        .agg(
            F.expr(
                "collect_list(struct(name, size, rest)) || array(struct(0L name, 0L size, 0L rest)) AS atoms"
            )
        )
    )


def _split_by_next_atom(
    members: DataFrame, profiles: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Assign each member to one child bucket per possible next common atom, and materialize the result.

    ``passed`` is the weight a member has skipped, which its matches in the bucket lack. ``ahead`` is the weight left.
    """
    skipped_sql = "(passed + ahead - atom.rest)"
    prefix_sql = f"filter(atoms, atom -> atom.rest <= ahead AND (weight - {skipped_sql}) / weight >= {rule.threshold})"
    candidates = write_scratch_table(
        members.select("bucket", "node", "passed", "ahead")
        .join(profiles, "node")
        .selectExpr(
            "bucket AS parent",
            "node",
            "label",
            "weight",
            "passed",
            "ahead",
            f"explode({prefix_sql}) AS atom",
        )
        .withColumns(
            {"passed": F.expr(skipped_sql), "ahead": F.expr("atom.rest - atom.size")}
        )
        .selectExpr(
            "* EXCEPT (atom)",
            f"shiftleft(xxhash64(parent, atom.name), {BAND_BITS}) | {NO_BAND} AS bucket",
        )
    )
    # In a similar pair, the text with less unshared weight would also match one with its own total and unshared weights.
    below_threshold = F.expr("(weight - passed) / (weight + passed)") < rule.threshold
    bounds = write_scratch_table(
        candidates.groupBy("bucket", "label")
        .agg(
            F.count("*"), F.count_if(below_threshold), F.min("weight"), F.min("passed")
        )
        .toDF("bucket", "label", "count", "trailers", "weight", "passed")
        .groupBy("bucket")
        .agg(
            F.sum("count"),
            F.max("count"),
            F.sum("trailers"),
            F.min("weight"),
            F.min("passed"),
        )
        .toDF(
            "bucket",
            "n_rows",
            "of_one_label",
            "trailers",
            "least_weight",
            "least_passed",
        )
        .filter("greatest(of_one_label, trailers) < n_rows")
    )
    side = F.when(
        below_threshold & F.expr("trailers > of_one_label"), _SENTINEL_ATOM
    ).otherwise(F.col("label"))
    viable_candidates = join_skewed_groups(candidates, bounds, "bucket", "node").filter(
        similarity_upper_bound("passed") >= rule.threshold
    )
    return write_scratch_table(
        viable_candidates.select(
            "parent", "bucket", "node", "passed", "ahead", side.alias("side")
        )
    )
