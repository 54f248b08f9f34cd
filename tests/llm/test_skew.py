"""Salted joins return the same rows as regular joins and spread hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from genoledger.llm.skew import join_skewed_groups, join_lookup
from genoledger.operators.spreading import BROADCAST_ROWS
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples


@pytest.mark.parametrize(("key_type", "how"), [("long", "inner"), ("binary", "left")])
def test_skewed_join_spreads_hot_keys_across_partitions(scattered, key_type, how):
    scattered.conf.set("spark.sql.shuffle.partitions", "20")
    key = F.expr(
        "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 = 1 THEN -2 ELSE id % 500 END)"
    ).cast(key_type)
    df = scattered.range(12_000).withColumn("key", key)
    groups_df = (
        df.filter("id % 500 != 7").groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    joined_df = join_skewed_groups(df, groups_df, "key", "id", how)
    assert_same_rows(joined_df, df.join(groups_df, "key", how))
    assert max(
        to_sorted_tuples(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (12_000 / 10,)


def test_large_lookup_join_avoids_broadcast_and_salts_matched_and_unmatched_hot_keys(
    scattered,
):
    scattered.conf.set("spark.sql.shuffle.partitions", "20")
    key = "CASE id % 3 WHEN 0 THEN 'listed' WHEN 1 THEN 'absent' ELSE string(nullif(id % 500, 2)) END AS key"
    df = scattered.range(12_000).selectExpr("id", key)
    lookup_df = scattered.range(250).selectExpr(
        "IF(id = 0, 'listed', string(id)) AS key", "id AS value"
    )
    joined_df = join_lookup(df, lookup_df, BROADCAST_ROWS + 1, "key", "id")
    assert_same_rows(joined_df, df.join(lookup_df, "key"))
    assert max(
        to_sorted_tuples(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (12_000 / 10,)
    plan = get_physical_plan(joined_df)
    assert "Broadcast" not in plan and (
        "IN (listed,absent)" in plan or "IN (absent,listed)" in plan
    )
