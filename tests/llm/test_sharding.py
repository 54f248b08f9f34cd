"""Test that shards are balanced, co-locate identical texts and number their rows contiguously."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from genoledger.llm.queries import balanced_shards
from genoledger.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, to_dicts, to_sorted_tuples


def get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that slots are contiguous and no text is in multiple shards."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_text = {}
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
        assert (
            shard_by_text.setdefault((row["size"], row["text_crc32"]), row["shard"])
            == row["shard"]
        )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_largest_differencing_returns_known_partitions():
    def compute_partition_sums(sizes, initial_loads):
        return sorted(
            np.bincount(
                largest_differencing(sizes, initial_loads), sizes, len(initial_loads)
            )
            + initial_loads
        )

    # Greedily assigning the next largest item to the smallest partition would give 13 and 17.
    assert compute_partition_sums([8, 7, 6, 5, 4], [0, 0]) == [14, 16]
    assert compute_partition_sums([8, 7, 6, 5, 4], [0, 0, 0]) == [8, 11, 11]
    assert compute_partition_sums([3, 2, 1], [6, 0]) == [6, 6]


@pytest.mark.parametrize("seed", range(20))
def test_largest_differencing_matches_reference_and_meets_approximation_bound(seed):
    rng = random.Random(seed)
    num_shards = 2 + seed % 3
    sizes = [rng.randint(1, 10**6) for _ in range(7)]
    partials = [[size, *[0] * (num_shards - 1)] for size in sizes]
    while len(partials) > 1:
        *partials, second_widest, widest = sorted(
            partials, key=lambda sums: max(sums) - min(sums)
        )
        partials.append(
            [a + b for a, b in zip(sorted(widest), sorted(second_widest, reverse=True))]
        )
    shard_sizes = np.bincount(
        largest_differencing(sizes, [0] * num_shards), sizes, num_shards
    )
    assert sorted(shard_sizes) == sorted(partials[0])
    optimum = min(
        np.bincount(assignment, sizes).max()
        for assignment in product(range(num_shards), repeat=len(sizes))
    )
    assert shard_sizes.max() <= optimum * (4 / 3 - 1 / (3 * num_shards))


def test_blocks_balance_skewed_groups_regardless_of_input_partitioning(scattered):
    rng = random.Random(0)
    rows = [(n, f"{n} " + "é" * int(rng.lognormvariate(4, 1))) for n in range(2500)]
    rows += [(n, "copied " * 5) for n in range(3000, 4200)] + EDGE_CASE_ROWS[:-2]
    assignments = to_dicts(
        assign_shards(documents(scattered, rows), shards=5, block_groups=200)
    )
    shard_sizes = get_shard_sizes(assignments)
    assert (
        sorted(shard_sizes) == list(range(5))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 20
    )
    encoded_rows = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in assignments)
        == expected
    )
    reassigned_df = assign_shards(
        documents(scattered, rows[::-1]).repartition(2), shards=5, block_groups=200
    )
    assert Counter(map(str, to_dicts(reassigned_df))) == Counter(map(str, assignments))


def test_oversized_text_gets_dedicated_shard(spark):
    rows = [EDGE_CASE_ROWS[-2], *((n, f"{n:09}") for n in range(900))]
    shard_sizes = sorted(
        get_shard_sizes(
            to_dicts(assign_shards(documents(spark, rows), shards=4, block_groups=64))
        ).values()
    )
    assert shard_sizes == [3000, 3000, 3000, len(EDGE_CASE_ROWS[-2][1]) + 1]


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert to_sorted_tuples(assign_shards(documents(spark, []))) == []
    with pytest.raises(ValueError, match="shard"):
        assign_shards(documents(spark, []), shards=0)


def test_sample_corpus_shards_are_balanced_within_tolerance(spark, medium):
    rows = to_dicts(balanced_shards(spark, medium))
    shard_sizes = get_shard_sizes(rows)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 50
    )
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}


def test_shard_files_contain_full_rows_in_slot_order(scattered, tmp_path):
    input_df = documents(
        scattered,
        [
            *((n, "copied" if n % 3 else "word " * n) for n in range(300)),
            *EDGE_CASE_ROWS,
        ],
    )
    write_shards(input_df, f"{tmp_path}/shards", shards=3, file_bytes=50_000)
    files_by_shard = [
        sorted(tmp_path.glob(f"shards/shard_={shard}/*.parquet")) for shard in range(3)
    ]
    rows_by_shard = [
        [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
        for files in files_by_shard
    ]

    assert max(map(len, files_by_shard)) > 1
    assert_same_rows(input_df, sum(rows_by_shard, []))
    assignments = [
        (shard, slot, row["doc_id"])
        for shard, rows in enumerate(rows_by_shard)
        for slot, row in enumerate(rows)
    ]
    assert assignments == to_sorted_tuples(
        assign_shards(input_df, shards=3), "shard", "slot", "doc_id"
    )


def test_hot_key_is_written_by_multiple_tasks(scattered, tmp_path):
    skewed_df = scattered.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "id % 2 AS copy", "0 AS repeated"
    )
    input_df = skewed_df.selectExpr(
        "*", "lpad(coalesce(string(doc_id), ''), 9, 'x') AS text"
    )
    write_shards(input_df, f"{tmp_path}/shards", shards=2, file_bytes=15_000)
    rows_by_file = [
        pq.ParquetFile(file).read().to_pylist()
        for file in tmp_path.glob("shards/*/*.parquet")
    ]
    assert max(map(len, rows_by_file)) < 3000
    assert_same_rows(input_df, sum(rows_by_file, []))


def test_empty_input_writes_no_shard_files(spark, tmp_path):
    write_shards(documents(spark, []), f"{tmp_path}/shards")
    assert not list(tmp_path.glob("shards/*/*.parquet"))


def test_hot_key_slots_are_assigned_by_multiple_tasks(scattered):
    scattered.conf.set("spark.sql.shuffle.partitions", "12")
    skewed_df = scattered.range(150_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id"
    )
    assigned_df = assign_shards(
        skewed_df.selectExpr("doc_id", "string(doc_id % 500) AS text"), shards=4
    )
    result_pdf = assigned_df.selectExpr(
        "shard", "slot", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        len(result_pdf) == 150_000
        and result_pdf["task"].value_counts().max() < 150_000 / 6
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result_pdf.groupby("shard")["slot"]
    )
