"""Tests for exact deduplication against reference SQL and for index lookups on new batches."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from genoledger.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    extend_index,
    find_duplicates,
    find_duplicates_within_corpus,
    compute_text_digests,
)
from genoledger.llm.perfect_hash import PerfectHash
from genoledger.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, to_sorted_tuples


def run_reference_sql(table):
    with duckdb.connect() as connection:
        return pa.table(connection.register("documents", table).sql(EXACT_COPIES_SQL))


@pytest.mark.parametrize("size", [0, 1, 2, 20_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(size):
    digests = (
        np.random.default_rng(size).integers(0, 2**63, (size, 4)).astype(np.uint64)
    )
    digests[: size // 2, :3] = 7
    perfect_hash = PerfectHash.of(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(size))
    assert len(perfect_hash.marks) <= size + 8


def test_perfect_hash_rejects_duplicate_digests():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 4), np.uint64))


def test_edge_cases_ties_and_skewed_keys_match_reference_sql(scattered):
    spacing_rows = [
        (1, "a b"),
        (2, "ab"),
        (3, "a  b"),
        (4, "a\t\nb"),
        (None, "a\r\nb"),
        (5, "a\u00a0b"),
        (6, "A b"),
    ]
    skewed_rows = [(doc_id, "hot" + " " * (doc_id % 7)) for doc_id in range(100, 1100)]
    other_rows = [(doc_id, str(doc_id % 300)) for doc_id in range(-2000, 2000, 7)]
    input_df = documents(
        scattered, [*EDGE_CASE_ROWS, *spacing_rows, *skewed_rows, *other_rows]
    )
    result_df = find_duplicates_within_corpus(input_df)
    assert_same_rows(
        result_df.drop("in_history", "text_hash"),
        run_reference_sql(input_df.select("doc_id", "text").toArrow()),
    )
    assert set(to_sorted_tuples(result_df, "in_history")) == {(True,), (False,)}


def test_saved_index_drops_known_texts_and_deduplicates_new_texts_separately(
    spark, tmp_path
):
    history_df = documents(
        spark,
        [
            (1, "old text"),
            (2, "oldtext"),
            *((n, f"other {n}") for n in range(100, 600)),
        ],
    )
    build_index(compute_text_digests(history_df), shard_digests=50).write.parquet(
        f"{tmp_path}/index"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    unseen_rows = [(n, f"stranger {n}") for n in range(1000, 1500)]
    batch_df = documents(
        spark,
        [
            (10, "old   text"),
            (11, "other100"),
            (12, "new"),
            (13, "n e w"),
            *unseen_rows,
        ],
    )

    actual = to_sorted_tuples(
        find_duplicates(compute_text_digests(batch_df), index_df),
        "doc_id",
        "keep_id",
        "kept",
        "in_history",
    )
    assert actual[:4] == [
        (10, 10, True, True),
        (11, 100, False, True),
        (12, 13, False, False),
        (13, 13, True, False),
    ]
    assert actual[4:] == [(n, n, True, False) for n, _ in unseen_rows]
    assert to_sorted_tuples(
        drop_exact_duplicates(batch_df, index_df), "doc_id", "text"
    ) == [(13, "n e w"), *unseen_rows]


def test_incremental_index_updates_preserve_existing_keep_ids(spark):
    first_batch = [(None, "no id"), *((n, f"text {n}") for n in range(200))]
    second_batch = [
        (2000, "no  id"),
        *((1000 + n, f"text  {n}") for n in range(100, 400)),
        (3000, "text399"),
    ]
    index_df = build_index(compute_text_digests(documents(spark, [])))
    for batch in (first_batch, second_batch):
        index_df = extend_index(
            index_df, compute_text_digests(documents(spark, batch)), shard_digests=50
        )

    query_df = documents(spark, enumerate([*(f"text{n}" for n in range(401)), "noid"]))
    actual = to_sorted_tuples(
        find_duplicates(compute_text_digests(query_df), index_df, history_stays=True),
        "doc_id",
        "keep_id",
    )
    assert actual == list(enumerate([*range(200), *range(1200, 1400), 400, None]))
    assert index_df.count() == 9


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark):
    input_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.columns == input_df.columns and set(
        to_sorted_tuples(deduped_df, "kept", "text_hash")
    ) == {("mine", "mine")}
    assert [row[0] for row in to_sorted_tuples(deduped_df, "doc_id")] == [
        -(2**62),
        -8,
        -7,
        -6,
        -5,
        -5,
        -4,
        -3,
        2**62,
        None,
    ]


@pytest.mark.parametrize("rows", [[], [(None, "a"), (None, "a")]])
def test_history_is_empty_for_empty_input_or_all_null_ids(spark, rows):
    assert (
        to_sorted_tuples(find_duplicates_within_corpus(documents(spark, rows)), "kept")
        == [(False,), (True,)][: len(rows)]
    )


def test_sample_corpus_matches_reference_sql(spark, medium):
    assert_same_rows(
        exact_copies(spark, medium),
        run_reference_sql(pq.read_table(f"{medium}/documents.parquet")),
    )
