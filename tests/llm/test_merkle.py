"""Test Merkle manifests and multiproofs against full in-memory trees. All documents and changes are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from genoledger.llm.merkle import (
    Manifest,
    build_manifest,
    find_changed_documents,
    expand_proofs,
    find_missing_documents,
    build_multiproofs,
    update_manifest,
    verify_documents,
    verify_received,
)
from genoledger.llm.octopus import level_widths, find_missing_nodes
from tests.llm.plain_merkle import compute_root_from_proof, leaf_of, reference_proofs
from tests.llm.texts import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    to_sorted_tuples,
)

SIZES = {
    None: 3,
    "": 1,
    "hot": 4200,
    "é": 16,
    "\U0001f600": 17,
    "\uffff": 257,
    **{f"s{n}": 2 for n in range(14)},
}
ROWS = [
    (1000 * n + index, source, "en", n, f"Text {n}")
    for index, source in enumerate(SIZES)
    for n in range(SIZES[source])
]
ROWS += [(doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS]


def table(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark,
            "doc_id bigint, source string, lang string, n_chars bigint, text string",
            rows,
        )
    )


def reference_verifications(manifest_rows, presented_rows):
    root, proofs = reference_proofs(manifest_rows)
    by_row = {proof[0]: proof for proof in proofs[::-1]}
    by_doc_id = {proof[0][0]: proof for proof in proofs[::-1]}
    for row in presented_rows:
        result = {
            "doc_id": row[0],
            "presented": leaf_of(row),
            "root": root,
            "verified": row in by_row,
        }
        result |= dict.fromkeys(("leaf", "subroot", "before", "after", "folded_root"))
        if row[0] in by_doc_id:
            original, subroot, path = by_row.get(row, by_doc_id[row[0]])
            result |= {
                "leaf": leaf_of(original),
                "subroot": subroot,
                "folded_root": compute_root_from_proof(leaf_of(row), path),
            }
            result |= {
                "before": [step[0] for step in path],
                "after": [step[1] for step in path],
            }
        yield result


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    manifest_dir = f"{tmp_path_factory.mktemp('manifests')}/first [1]"
    build_manifest(table(spark, ROWS)).write(manifest_dir)
    return manifest_dir


@pytest.mark.parametrize("batch_leaves", [37, 1024])
def test_proofs_match_reference_tree(scattered, stored, batch_leaves):
    modified_rows = [
        (*row[:4], row[4].lower()) if index % 5 == 0 and row[4] else row
        for index, row in enumerate(ROWS)
    ]
    presented_rows = [
        *modified_rows,
        (77, "hot", "en", 1, "never listed"),
        (2, "moved", "en", 0, "Text 0"),
        *[ROWS[9]] * 2000,
    ]
    result_df = verify_documents(
        Manifest.read(scattered, stored), table(scattered, presented_rows), batch_leaves
    )
    assert_same_rows(result_df, reference_verifications(ROWS, presented_rows))
    assert not any(
        "before#" in node
        for node in get_physical_plan(result_df).split("\n\n")[1:]
        if ") Exchange" in node
    )


def test_verifies_sparse_subset_of_documents(spark, stored):
    sample_rows = ROWS[::401]
    assert_same_rows(
        verify_documents(Manifest.read(spark, stored), table(spark, sample_rows)),
        reference_verifications(ROWS, sample_rows),
    )


def test_batches_are_bounded_and_fetch_only_boundary_nodes(spark, stored):
    presented_rows = [*ROWS, *[ROWS[9]] * 3000]
    batches_df = build_multiproofs(
        Manifest.read(spark, stored), table(spark, presented_rows), batch_leaves=512
    )
    sizes = to_sorted_tuples(batches_df.selectExpr("size(claims)", "size(nodes)"))
    assert max(num_claims for num_claims, _ in sizes) < 700
    assert sum(num_nodes for _, num_nodes in sizes) < len(presented_rows)
    assert expand_proofs(batches_df).count() == len(presented_rows)


def test_verify_received_needs_only_root_and_rejects_tampered_batches(
    spark, stored, tmp_path
):
    def get_verified_leaves(batches_df, root=reference_proofs(ROWS)[0]):
        results = to_sorted_tuples(
            verify_received(
                table(spark, [*sample_rows, sample_rows[0], forged_row]),
                batches_df,
                root,
            ),
            "leaf",
            "verified",
        )
        assert len(results) == len(sample_rows) + 2
        return {leaf for leaf, is_verified in results if is_verified}

    sample_rows = [*ROWS[::401], *ROWS[-len(EDGE_CASE_ROWS) :]]
    forged_row = (*ROWS[401][:4], "another text")
    build_multiproofs(
        Manifest.read(spark, stored), table(spark, [*sample_rows, forged_row])
    ).write.parquet(f"{tmp_path}/sent")
    received_df = spark.read.parquet(f"{tmp_path}/sent")
    assert get_verified_leaves(received_df) == set(map(leaf_of, sample_rows))
    forged_claims = F.transform(
        "claims", lambda claim: claim.withField("leaf", claim["presented"])
    )
    for claims in (forged_claims, F.concat(forged_claims, "claims")):
        assert leaf_of(forged_row) not in get_verified_leaves(
            received_df.withColumn("claims", claims)
        )
    assert (
        get_verified_leaves(received_df, root="0" * 64)
        == get_verified_leaves(
            received_df.withColumn("nodes", F.slice("nodes", 2, 10**6))
        )
        == set()
    )


def test_reports_dropped_modified_and_deduplicated_rows_as_missing(spark, stored):
    manifest = Manifest.read(spark, stored)
    duplicate_row = next(row for row in ROWS if row[0] == -4)
    presented_rows = [*dict.fromkeys(ROWS[2:]), (*ROWS[1][:4], None), ROWS[5]]
    expected = sorted((row[0], leaf_of(row), 1) for row in (*ROWS[:2], duplicate_row))
    assert (
        to_sorted_tuples(find_missing_documents(manifest, table(spark, presented_rows)))
        == expected
    )
    assert find_missing_documents(manifest, table(spark, ROWS)).isEmpty()
    assert sum(
        count
        for (count,) in to_sorted_tuples(
            find_missing_documents(manifest, table(spark, [])), "missing"
        )
    ) == len(ROWS)


def test_incremental_update_matches_full_rebuild_and_reports_changes(spark, stored):
    deleted_ids = {
        None,
        -4,
        404_404,
        *(row[0] for row in ROWS if row[1] in ("", "s3")),
        *(row[0] for row in ROWS[50:900:7]),
    }
    added_rows = [
        (*ROWS[50][:4], "rewritten"),
        ROWS[57],
        ROWS[0],
        *[(5, "a new source", None, None, None)] * 2,
    ]
    updated_rows = [row for row in ROWS if row[0] not in deleted_ids] + added_rows
    old_manifest = Manifest.read(spark, stored)
    deleted_df = create_df(
        spark, "doc_id bigint", [(doc_id,) for doc_id in deleted_ids] * 2
    )
    new_manifest = update_manifest(old_manifest, table(spark, added_rows), deleted_df)

    root, proofs = reference_proofs(updated_rows)
    assert new_manifest.root() == root
    assert set(to_sorted_tuples(new_manifest.subroots(), "source", "subroot")) == {
        (row[1], subroot) for row, subroot, _ in proofs
    }
    before = Counter(ROWS)
    after = Counter(updated_rows)
    deletes, inserts = (
        Counter(row[0] for row in rows.elements())
        for rows in (before - after, after - before)
    )
    assert set(
        to_sorted_tuples(find_changed_documents(old_manifest, new_manifest))
    ) == {(doc_id, deletes[doc_id], inserts[doc_id]) for doc_id in deletes + inserts}
    assert find_changed_documents(old_manifest, old_manifest).isEmpty()


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.integers(1, 5000).flatmap(
        lambda n: st.tuples(st.just(n), st.sets(st.integers(0, n - 1), min_size=1))
    )
)
def test_multiproof_is_union_of_proofs_minus_path_nodes(tree):
    size, leaves = tree
    levels = list(enumerate(level_widths(size)[:-1]))
    path_nodes = {
        (0, level, leaf >> 4 * level) for leaf in leaves for level, _ in levels
    }
    sibling_nodes = {
        (0, level, index // 16 * 16 + offset)
        for _, level, index in path_nodes
        for offset in range(16)
    }
    expected = sorted(
        node for node in sibling_nodes - path_nodes if node[2] < dict(levels)[node[1]]
    )
    assert (
        sorted(find_missing_nodes(((0, size, leaf) for leaf in leaves), sources=1))
        == expected
    )


def test_single_leaf_is_root_and_empty_manifest_has_null_root(spark):
    null_rows = [(None,) * 5]
    single_row_df = table(spark, null_rows)
    assert_same_rows(
        verify_documents(build_manifest(single_row_df), single_row_df),
        reference_verifications(null_rows, null_rows),
    )
    empty_manifest = build_manifest(table(spark, []))
    assert to_sorted_tuples(verify_documents(empty_manifest, table(spark, []))) == []
    assert to_sorted_tuples(
        verify_documents(empty_manifest, single_row_df), "root", "verified"
    ) == [(None, False)]
