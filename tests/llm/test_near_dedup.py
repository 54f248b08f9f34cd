"""Test signatures against exact weighted Jaccard similarity, and duplicate classes against all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from genoledger.llm import near_dedup, prefix_filter
from genoledger.llm.darts import compute_dart_signatures
from genoledger.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from genoledger.llm.queries import near_duplicate_classes
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_words
from tests.support import assert_same_rows, to_sorted_tuples


def reference_classes(rows):
    def extract_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        counts = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        return {
            shingle_ids.setdefault((shingle, occurrence), len(shingle_ids))
            for shingle, count in counts.items()
            for occurrence in range(count)
        }

    shingle_ids, rows = {}, sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingles, roots = [extract_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if roots[i] != roots[j] and 9 * len(shingles[i] & shingles[j]) >= 4 * (
            len(shingles[i]) + len(shingles[j])
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        {
            "doc_id": doc_id,
            "class_id": rows[root][0],
            "class_size": roots.count(root),
            "kept": root == index,
        }
        for index, ((doc_id, _), root) in enumerate(zip(rows, roots))
    ]


def apply_random_edits(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return words


def generate_form_letters(count, fields, values, words=150):
    """Generate synthetic letters from one template, filling each field with one of `values` choices at random."""
    rng = random.Random(count)
    template = generate_words("form", words)
    field_positions = range(7, words, words // fields)[:fields]
    return [
        [
            (
                f"field{position}v{rng.randrange(values)}"
                if position in field_positions
                else word
            )
            for position, word in enumerate(template)
        ]
        for _ in range(count)
    ]


def get_candidate_pairs(buckets_df):
    """Count within-bucket pairs, excluding those where both members are in the bucket's most common group."""
    return buckets_df.selectExpr(
        "sum((n_rows - common.count) * (n_rows + common.count - 1) DIV 2)"
    ).first()[0]


@pytest.mark.parametrize(
    ("elements", "heaviest"), [(1, 3), (4, 1000), (60, 0.5), (5000, 4)]
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(elements, heaviest):
    rng = np.random.default_rng(elements)
    element_ids = rng.integers(0, 2**63, elements).astype(np.uint64)
    weights_a, weights_b = rng.uniform(heaviest / 20, heaviest, (2, elements))
    sizes = np.array([elements, 0, elements])
    signatures = compute_dart_signatures(
        np.tile(element_ids, 2), np.concatenate([weights_a, weights_b]), sizes, 4096
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert not signatures[1].any()
    assert (
        compute_dart_signatures(element_ids[::-1], weights_a[::-1], sizes[:1], 4096)
        == signatures[0]
    ).all()


@pytest.mark.parametrize("tile_nodes", [4, 1024])
def test_classes_match_all_pairs_reference(scattered, tile_nodes):
    texts = [
        apply_random_edits(generate_words("hot", 120), 1 + seed % 4, seed)
        for seed in range(120)
    ] + [generate_words("hot", 120)] * 100
    texts += [
        generate_words("passage", 100) + generate_words(seed, 10 + seed % 12)
        for seed in range(40)
    ]
    texts += [
        apply_random_edits(generate_words(seed // 2, 100), seed % 2 * (seed % 7), seed)
        for seed in range(60)
    ]
    texts += [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 300, 8)
    ]
    texts += [generate_words("edge", 104)[:size] for size in (104, 84)] + [
        generate_words("under", 104)[:size] for size in (104, 83)
    ]
    texts += [list("abcdefg") * repeats for repeats in (2, 10, 11)] + [
        apply_random_edits(generate_words("long", 120_000), 50, 0)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(map(" ".join, texts))]
    result_df = find_near_duplicates(documents(scattered, rows), tile_nodes=tile_nodes)
    assert_same_rows(result_df.drop("text_hash"), reference_classes(rows))


def test_shared_passage_and_large_duplicate_class_yield_few_candidate_pairs(
    spark, monkeypatch
):
    def spy_on_requests(*args, original=near_dedup._requests_in_tiles):
        requests_df = original(*args)
        pair_counts.append(requests_df.selectExpr("explode(partners)").count())
        return requests_df

    pair_counts = []
    monkeypatch.setattr(near_dedup, "_requests_in_tiles", spy_on_requests)
    texts = [
        generate_words("passage", 100)
        + [f"own{seed}", *generate_words(seed, 20 + seed % 9)]
        for seed in range(2000)
    ]
    texts += [
        apply_random_edits(generate_words("hot", 150), 1, seed) for seed in range(2000)
    ]
    result_df = find_near_duplicates(documents(spark, enumerate(map(" ".join, texts))))
    assert to_sorted_tuples(result_df, "doc_id", "class_id") == [
        (doc_id, min(doc_id, 2000)) for doc_id in range(4000)
    ]
    assert pair_counts[0] < 4000


def test_comparisons_scale_roughly_linearly_on_form_letters(spark, monkeypatch):
    def spy_on_band_buckets(members_df):
        band_pairs.append(
            get_candidate_pairs(buckets_df := prefix_filter.unsettled(members_df))
        )
        return buckets_df

    def spy_on_requests(buckets, *args, original=near_dedup._requests_in_tiles):
        compared_pairs.append(get_candidate_pairs(buckets.unsettled))
        return original(buckets, *args)

    band_pairs, compared_pairs = [], []
    monkeypatch.setattr(near_dedup, "unsettled", spy_on_band_buckets)
    monkeypatch.setattr(near_dedup, "_requests_in_tiles", spy_on_requests)
    for count in (4000, 2000):
        rows = list(
            enumerate(map(" ".join, generate_form_letters(count, fields=6, values=40)))
        )
        result_df = find_near_duplicates(documents(spark, rows))
    assert (
        band_pairs[0] > 3.5 * band_pairs[1]
        and compared_pairs[0] < 2.2 * compared_pairs[1]
        and compared_pairs[0] < band_pairs[0] / 10
    )
    expected = reference_classes(rows)
    assert 100 < sum(row["kept"] for row in expected) < 1900
    assert_same_rows(result_df.drop("text_hash"), expected)


def test_fully_splitting_every_bucket_preserves_all_pairs(scattered, monkeypatch):
    def spy_on_split(*args):
        split_results.append(prefix_filter.parted(*args))
        return split_results[-1]

    split_results = []
    monkeypatch.setattr(near_dedup, "parted", spy_on_split)
    monkeypatch.setattr(near_dedup, "_CROWDED_FROM", 10**9)
    monkeypatch.setattr(prefix_filter, "TANGLED_FROM", 0)
    texts = [
        letter[: 90 + index % 11]
        for index, letter in enumerate(generate_form_letters(300, 5, 9, words=100))
    ]
    texts += [generate_words("edge", 104)[:size] for size in (104, 84)] + [
        generate_words("under", 104)[:size] for size in (104, 83)
    ]
    texts += [
        generate_words("even", 84) + generate_words(seed, 10)
        for seed in ("one", "other")
    ] + [generate_words("even", 84) + generate_words(0, 11)]
    texts += [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 300, 8)
    ]
    texts += [list("abcdefg") * repeats for repeats in (2, 10, 11)]
    rows = [*EDGE_CASE_ROWS, *enumerate(map(" ".join, texts))]
    assert_same_rows(
        find_near_duplicates(documents(scattered, rows)).drop("text_hash"),
        reference_classes(rows),
    )
    assert split_results[0] is not None


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    deduplicated_df = drop_near_duplicates(empty_df)
    assert (
        deduplicated_df.columns == empty_df.columns
        and to_sorted_tuples(deduplicated_df) == []
    )


def test_sample_corpus_matches_all_pairs_reference(spark, small):
    table = pq.read_table(f"{small}/documents.parquet", columns=["doc_id", "text"])
    assert_same_rows(
        near_duplicate_classes(spark, small),
        reference_classes(zip(*table.to_pydict().values())),
    )
