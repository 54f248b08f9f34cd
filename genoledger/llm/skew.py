"""Skew-aware joins for tables where a single key may account for many of the rows."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.operators import spreading
from genoledger.storage.workspace import write_scratch_table

_SPLITS_PER_TASK = 4
_MAX_SPLITS = 16_384
_MIN_SPLIT_ROWS = 64
# Salted keys hash to arbitrary tasks, so several small salt buckets balance better than one split-sized bucket.
_SALTS_PER_SPLIT = 4


def join_skewed_groups(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's columns, salting hot keys.

    ``groups_df`` is a materialized table with one row per non-null ``key`` and the group size in ``n_rows``. The
    split size targets four splits per shuffle partition, and any group larger than a split is salted by a hash of
    ``salt_by``. Only these hot keys are collected to the driver, and their count is bounded by the number of splits.
    """
    num_splits = min(
        _SPLITS_PER_TASK * spreading.get_shuffle_partitions(df.sparkSession),
        _MAX_SPLITS,
    )
    split_size = max(
        _MIN_SPLIT_ROWS, (groups_df.agg(F.sum("n_rows")).first()[0] or 0) / num_splits
    )
    hot_keys_by_salt_count = defaultdict(list)
    for value, group_size in (
        groups_df.filter(F.col("n_rows") > split_size).select(key, "n_rows").collect()
    ):
        hot_keys_by_salt_count[
            2 ** math.ceil(math.log2(_SALTS_PER_SPLIT * group_size / split_size))
        ].append(value)
    num_salts = F.coalesce(
        *(
            F.when(F.col(key).isin(values), count)
            for count, values in hot_keys_by_salt_count.items()
        ),
        F.lit(1),
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    replicated_df = groups_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    max_lookup_rows: int,
    key: str,
    salt_by: Column | str,
) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, which has one row per ``key`` and at most ``max_lookup_rows`` rows.

    A small lookup table is broadcast. Otherwise the keys of ``df`` are counted first so that every hot key is salted.
    This includes keys missing from the lookup, whose rows would otherwise be shuffled to one task just to be dropped.
    """
    if max_lookup_rows <= spreading.BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key)
    non_null_df = df.filter(F.isnotnull(key))
    key_counts_df = non_null_df.groupBy(key).agg(F.count("*").alias("n_rows"))
    groups_df = write_scratch_table(
        key_counts_df.join(
            lookup_df.withColumn("_listed", F.lit(True)).hint("merge"), key, "left"
        )
    )
    return (
        join_skewed_groups(non_null_df, groups_df.hint("merge"), key, salt_by)
        .filter("_listed")
        .drop("_listed", "n_rows")
    )
