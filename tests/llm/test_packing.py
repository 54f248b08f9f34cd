"""Test sequence packing with an exact token round trip, and the linear program against brute force."""

import os
import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from genoledger.llm.cutting_stock import (
    plan_packing,
    solve_lp_relaxation,
    solve_cutting_stock,
)
from genoledger.llm.packing import assemble_sequences, pack, pack_documents
from genoledger.llm.queries import packed_pieces
from genoledger.llm.vocabularies import (
    BYTE_BPE_FILE,
    create_byte_bpe_encoder,
    read_vocabulary,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_words, vocabulary
from tests.support import get_physical_plan, to_dicts, to_sorted_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary(BYTE_BPE_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return create_byte_bpe_encoder(read_vocabulary(None, BYTE_BPE_FILE))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \n\t'stlre.,9é\u00a0\u2003\u0085\x1c…語", max_size=30)
        | st.text(max_size=10),
        max_size=4,
    )
)
def test_cached_fragment_encoding_matches_full_text_tokenization(
    encoder, ids_of, texts
):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == list(map(ids_of, texts))


def validate_sequence_lengths(pieces, capacity):
    """Assert that sequence IDs and offsets are contiguous and no sequence exceeds capacity; return the lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


@pytest.mark.parametrize("capacity", [64, 100])
def test_round_trip_recovers_every_token_exactly_once(scattered, ids_of, capacity):
    hard_to_pack_rows = [(doc_id, "a" + " b" * 55) for doc_id in range(1000, 1300)]
    rows = (
        hard_to_pack_rows
        if capacity == 100
        else [
            *EDGE_CASE_ROWS,
            *((n, " ".join(generate_words(n, n % 70))) for n in range(300)),
        ]
    )
    packed_df = pack_documents(documents(scattered, rows), capacity=capacity)
    pieces = to_dicts(packed_df)
    sequence_lengths = validate_sequence_lengths(pieces, capacity)
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / capacity / 0.99 + 2

    assembled = to_sorted_tuples(assemble_sequences(packed_df, capacity, pad_id=7))
    sequences = {
        sequence_id: (np.frombuffer(ids, "<u4"), ends)
        for sequence_id, ids, ends in assembled
    }
    assert all(
        ids[ends[-1] :].tolist() == [7] * (capacity - sequence_lengths[n])
        for n, (ids, ends) in sequences.items()
    )
    actual = Counter()
    for piece in pieces:
        ids = sequences[piece["sequence_id"]][0][piece["offset"] :][: piece["length"]]
        assert zlib.crc32(ids) == piece["ids_crc32"]
        indexed_tokens = enumerate(ids.tolist(), piece["start"])
        actual.update(
            (piece["doc_id"], piece["doc_tokens"], *token) for token in indexed_tokens
        )
    tokenized_docs = [(doc_id, [*ids_of(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )


def test_splits_multi_million_token_documents_losslessly(spark, tmp_path):
    tokenized_docs = [
        np.arange(size, dtype="<u4")
        for size in (4096 * 2048 + 5, 256 * 2048, 16 * 2048 + 1, 16 * 2048 - 1)
    ]
    columns = {
        "doc_id": range(4),
        "doc_tokens": list(map(len, tokenized_docs)),
        "ids": [ids.tobytes() for ids in tokenized_docs],
    }
    pq.write_table(pa.table(columns), tmp_path / "tokens")
    packed_df = pack(spark.read.parquet(f"{tmp_path}/tokens"))
    tokens_seen = [0] * len(tokenized_docs)
    for doc_id, start, length, checksum in to_sorted_tuples(
        packed_df, "doc_id", "start", "length", "ids_crc32"
    ):
        assert start == tokens_seen[doc_id] and checksum == zlib.crc32(
            tokenized_docs[doc_id][start : start + length]
        )
        tokens_seen[doc_id] += length
    assert tokens_seen == columns["doc_tokens"]


def test_empty_input_returns_no_pieces(spark):
    assert to_sorted_tuples(pack_documents(documents(spark, []))) == []


@pytest.mark.parametrize("seed", range(12))
def test_column_generation_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    sizes = np.array(sorted(rng.sample(range(7, 24), 3), reverse=True))
    capacity = 40
    demand = np.array([rng.randint(1, 50) for _ in sizes])
    patterns = [
        counts
        for counts in product(range(6), repeat=3)
        if 0 < sizes @ counts <= capacity
    ]
    bases = np.array(list(combinations(patterns, 3)), float).transpose(0, 2, 1)
    basic_solutions = np.linalg.solve(bases[np.abs(np.linalg.det(bases)) > 0.5], demand)
    columns, solution = solve_lp_relaxation(sizes, demand, capacity)
    assert solution.sum() == pytest.approx(
        basic_solutions[(basic_solutions >= -1e-9).all(axis=1)].sum(axis=1).min(),
        rel=3e-4,
    )
    assert solution @ columns == pytest.approx(demand, rel=1e-4)


def test_cutting_stock_beats_first_fit_decreasing_on_known_worst_case():
    # First-fit decreasing needs 1,100 sequences for this input.
    patterns = solve_cutting_stock({51: 600, 27: 600, 26: 600, 23: 1200}, 100)
    assert patterns == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 20) | st.integers(1, 10**11), max_size=30
    )
)
def test_patterns_fit_capacity_and_meet_demand_exactly(demand):
    packed_counts = Counter()
    for sizes, repeats in solve_cutting_stock(demand, 60).items():
        assert sum(sizes) <= 60
        packed_counts.update(
            {size: count * repeats for size, count in Counter(sizes).items()}
        )
    assert packed_counts == demand


def test_splits_documents_further_only_when_they_pack_poorly():
    assert plan_packing({1100: 500, 948: 500}, 2048, 0.01).cuts == {}
    assert plan_packing({1100: 500}, 2048, 0.01).cuts == {1100: [1024, 76]}


def test_sample_corpus_is_packed_tightly_without_shuffling_ids(spark, medium):
    packed_df = packed_pieces(spark, medium)
    sequence_lengths = validate_sequence_lengths(to_dicts(packed_df), 2048)
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
    assert not any(
        " ids#" in node
        for node in get_physical_plan(packed_df).split("\n\n")[1:]
        if ") Exchange" in node
    )


def test_many_distinct_lengths_are_packed_without_rounding():
    lengths = {
        length: 10**6 for odd in range(1, 700, 2) for length in (odd, 2048 - odd)
    }
    assert plan_packing(lengths, 2048, 0.01).patterns.total() == pytest.approx(
        350 * 10**6, abs=1
    )


def test_hot_key_is_ranked_across_tasks_with_one_shuffle_of_ids(scattered):
    rows = [(1, "the same row")] * 9000 + [
        (n, " ".join(generate_words(n, n % 9))) for n in range(1000)
    ]
    packed_df = pack_documents(documents(scattered, rows), capacity=64)
    pieces = to_dicts(packed_df.withColumn("task", F.spark_partition_id()))
    validate_sequence_lengths(pieces, 64)
    assert max(Counter(piece["task"] for piece in pieces).values()) < len(pieces) / 3
    assert (
        sum(
            " ids#" in node
            for node in get_physical_plan(packed_df).split("\n\n")[1:]
            if ") Exchange" in node
        )
        == 1
    )


def test_plans_largest_sample_in_subprocess_with_default_thread_counts(data_root):
    script = """import sys
from genoledger.llm.queries import packed_pieces
from genoledger.session import build_session
assert packed_pieces(build_session("local[4]"), sys.argv[1]).count()"""
    env = {
        name: value
        for name, value in os.environ.items()
        if not name.endswith("_NUM_THREADS")
    }
    command = [sys.executable, "-c", script, str(data_root / "sf0.1")]
    subprocess.run(
        command, cwd=Path(__file__).parents[2], env=env, check=True, timeout=300
    )
