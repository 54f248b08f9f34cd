"""Commit to a corpus with a Merkle root, and prove that any document is included in it unmodified.

Each source is a Merkle tree over its documents, and the sources' subroots are the leaves of a top-level tree. A node
is the SHA-256 of up to 16 hex-encoded digests. Each level is built by grouping adjacent nodes, so hashing a source of
any size is distributed across all tasks.

Inclusion proofs are generated for batches of adjacent leaves. Each batch fetches its multiproof (the minimal set of
nodes it cannot derive) once, then expands the proof for each leaf locally; see :mod:`genoledger.llm.octopus`.
Individual proofs are larger than most documents and are never shuffled.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.llm import octopus
from genoledger.llm.corpus import bound_text_batches, optional_text
from genoledger.llm.octopus import FANOUT, TOP_TREE
from genoledger.llm.skew import join_skewed_groups, join_lookup
from genoledger.operators.ordering import with_row_number
from genoledger.operators.reshape import union_all
from genoledger.operators.spreading import (
    with_join_hint,
    repartition_for_fanout,
    with_tile,
)
from genoledger.storage.filesystem import escape_glob
from genoledger.storage.workspace import write_scratch_table

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BATCH_LEAVES = 1024

_POSITION_COLUMNS = ("tree", "tree_size", "index", "leaf")


class Manifest(NamedTuple):
    """Tables of each document's digest and position, every tree node's digest, and the source-to-tree mapping."""

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder as Parquet."""
        for name, table in self._asdict().items():
            table.write.parquet(f"{folder}/{name}")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest saved by :meth:`write`."""
        return cls(
            *(
                spark.read.parquet(escape_glob(f"{folder}/{name}"))
                for name in cls._fields
            )
        )

    def sources(self) -> int:
        """Return the number of sources, which is also the number of trees under the top-level tree."""
        return self.nodes.filter(f"tree = {TOP_TREE} AND level = 0").count()

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its ``tree`` id, its ``documents`` count and its root hash (``subroot``)."""
        top_leaves = self.nodes.filter(f"tree = {TOP_TREE} AND level = 0")
        return self.trees.join(
            top_leaves.select("index", _to_hex(F.col("digest"))).toDF(
                "tree", "subroot"
            ),
            "tree",
        )

    def root(self) -> str | None:
        """Return the root hash to publish, or None for an empty corpus."""
        return (
            self.nodes.filter(f"tree = {TOP_TREE}")
            .agg(_to_hex(F.max_by("digest", "level")))
            .first()[0]
        )


def leaf_digest(documents: DataFrame) -> Column:
    """Return the SHA-256 of ``LEAF_COLUMNS``, each encoded as ``<bytes>:<value>``, or ``-`` if null or missing."""
    values = (optional_text(documents, name) for name in LEAF_COLUMNS)
    fields = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.unhex(
        F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)), 256)
    )


def build_manifest(documents: DataFrame) -> Manifest:
    """Hash every row, including its full text, into a materialized manifest.

    Leaves are sorted by ``doc_id`` within a source, and sources in byte order, both with nulls first. Ties on id are
    broken by digest, and each duplicate row gets its own leaf. Null and empty texts hash differently. Columns outside
    ``LEAF_COLUMNS`` are ignored, and empty input produces an empty manifest.
    """
    return _build_manifest_from_leaves(_hash_with_sources(documents))


def update_manifest(
    manifest: Manifest, added: DataFrame, removed: DataFrame | None = None
) -> Manifest:
    """Build the next release's manifest incrementally, reading and hashing only the ``added`` documents.

    Existing rows whose ``doc_id`` is in ``removed`` are deleted first, so pass a document in both to update it. Ids
    are compared null-safely, and duplicate or unknown ids are harmless. The result matches :func:`build_manifest` on
    the full updated corpus, including for empty inputs.
    """
    existing = join_lookup(
        manifest.leaves, manifest.trees, manifest.sources(), "tree", "position"
    )
    if removed is not None:
        removed_ids = write_scratch_table(
            removed.select(removed["doc_id"].cast("long").alias("gone_id")).distinct()
        )
        existing = existing.join(
            with_join_hint(removed_ids, removed_ids.count()),
            F.expr("doc_id <=> gone_id"),
            "left_anti",
        )
    return _build_manifest_from_leaves(
        existing.select("doc_id", "leaf", "source").union(_hash_with_sources(added))
    )


def find_changed_documents(old_manifest: Manifest, new_manifest: Manifest) -> DataFrame:
    """Diff two releases without their texts, returning ``rows_removed`` and ``rows_added`` per changed ``doc_id``.

    A modified row counts as both, and a duplicate row counts once per copy added or removed. Sources with an unchanged
    subroot are skipped. Identical manifests return no rows.
    """

    def get_changed_tree_leaves(
        manifest: Manifest, other: Manifest, sign: int
    ) -> DataFrame:
        trees = write_scratch_table(
            manifest.subroots().join(
                other.subroots().select("subroot"), "subroot", "left_anti"
            )
        )
        leaves = join_lookup(
            manifest.leaves, trees.select("tree"), trees.count(), "tree", "position"
        )
        return leaves.select("doc_id", "leaf", F.lit(sign).alias("sign"))

    deltas = get_changed_tree_leaves(old_manifest, new_manifest, -1).union(
        get_changed_tree_leaves(new_manifest, old_manifest, 1)
    )
    net_changes = (
        deltas.groupBy("doc_id", "leaf")
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0")
    )
    count_exprs = (
        "sum(greatest(-net, 0)) AS rows_removed",
        "sum(greatest(net, 0)) AS rows_added",
    )
    return net_changes.groupBy("doc_id").agg(*map(F.expr, count_exprs))


def build_multiproofs(
    manifest: Manifest, documents: DataFrame, batch_leaves: int = BATCH_LEAVES
) -> DataFrame:
    """Return one row per ``batch`` of about ``batch_leaves`` documents, with its ``claims`` and required ``nodes``.

    A claim pairs a document's digest (``presented``) with its matching leaf. This is the compact format for sharing
    proofs. Documents that are not in the manifest are omitted.
    """
    return _build_multiproofs_from_claims(
        manifest, _build_claims(manifest, documents), batch_leaves
    )


def expand_proofs(batches: DataFrame, may_be_damaged: bool = False) -> DataFrame:
    """Expand each :func:`build_multiproofs` claim into ``doc_id``, ``presented``, ``leaf``, ``subroot`` and its proof.

    A proof is two arrays with one entry per level up to the root: the siblings ``before`` and ``after`` the path.
    A batch with a missing node raises an error, unless ``may_be_damaged`` is set, in which case it yields no proofs.
    """
    bound_text_batches(batches.sparkSession)
    expand = partial(octopus.expand_batches, may_be_damaged=may_be_damaged)
    return batches.select("sources", "claims", "nodes").mapInArrow(
        expand, octopus.PROOF_SCHEMA
    )


def fold(digest: Column, before: Column, after: Column) -> Column:
    """Recompute the Merkle root from ``digest`` and its proof."""
    steps = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(
        steps,
        digest,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def verify_documents(
    manifest: Manifest, documents: DataFrame, batch_leaves: int = BATCH_LEAVES
) -> DataFrame:
    """Verify a full or partial corpus copy, returning each row's proof, ``root``, ``folded_root`` and ``verified``.

    Each row is matched to the first leaf with the same digest, falling back to the first with the same id (null-safe).
    It is verified if the root recomputed from its own digest matches. Rows with unknown ids have no proof and fail
    verification. Duplicate rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    claims = _build_claims(manifest, documents)
    unmatched = claims.filter("leaf IS NULL").select(
        "doc_id", _to_hex(F.col("presented")).alias("presented")
    )
    proofs = union_all(
        [
            expand_proofs(
                _build_multiproofs_from_claims(manifest, claims, batch_leaves)
            ),
            unmatched,
        ]
    )
    computed_root = fold(F.col("presented"), F.col("before"), F.col("after"))
    with_roots = proofs.withColumns(
        {"root": F.lit(manifest.root()).cast("string"), "folded_root": computed_root}
    )
    return with_roots.withColumn(
        "verified", F.expr("coalesce(folded_root = root, false)")
    )


def verify_received(documents: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Verify rows against a published ``root`` without a manifest, returning ``doc_id``, ``leaf`` and ``verified``.

    The accompanying :func:`build_multiproofs` batches are untrusted. A row is verified only if its locally computed
    digest hashes up to the root, so a batch with an incorrect or missing node proves nothing. Nulls, duplicate rows,
    extra columns and empty inputs are handled as in :func:`verify_documents`.
    """
    proofs = expand_proofs(batches, may_be_damaged=True)
    valid_proofs = proofs.filter(
        fold(F.col("leaf"), F.col("before"), F.col("after")) == root
    )
    verified_leaves = write_scratch_table(
        valid_proofs.select(
            F.unhex("leaf").alias("leaf"), F.lit(True).alias("proven")
        ).distinct()
    )
    results = _hash_documents(documents).join(verified_leaves, "leaf", "left")
    return results.select(
        "doc_id",
        _to_hex(F.col("leaf")).alias("leaf"),
        F.isnotnull("proven").alias("verified"),
    )


def find_missing_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``leaf`` and a ``missing`` count for manifest rows that are absent from a corpus copy.

    A copy can be incomplete even if all its rows verify. For a modified row, the original version is reported as
    missing, and a row that appears twice in the manifest must appear twice in the copy.
    """
    expected = manifest.leaves.selectExpr("doc_id", "leaf", "1 AS owed")
    count_diffs = (
        expected.union(_hash_documents(documents, F.lit(-1)))
        .groupBy("doc_id", "leaf")
        .agg(F.sum("owed").alias("missing"))
    )
    return count_diffs.filter("missing > 0").withColumn("leaf", _to_hex(F.col("leaf")))


def _to_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _hash_documents(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    doc_id = documents["doc_id"].cast("long")
    return documents.select(
        doc_id.alias("doc_id"), leaf_digest(documents).alias("leaf"), *extra_cols
    )


def _hash_with_sources(documents: DataFrame) -> DataFrame:
    return write_scratch_table(
        _hash_documents(documents, optional_text(documents, "source").alias("source"))
    )


def _build_manifest_from_leaves(hashed: DataFrame) -> Manifest:
    """Build the Merkle trees from rows of ``doc_id``, ``leaf`` and ``source``."""
    # The prefix preserves the sort order of sources and gives the null source a distinct, non-null join key.
    keyed = hashed.select(
        "doc_id", "leaf", F.expr("coalesce('=' || source, '') AS source_key")
    )
    ranked = with_row_number(
        keyed, ["source_key", "doc_id", "leaf"], "position", start=0
    )
    source_ranges = ranked.groupBy("source_key").agg(
        F.count("*").alias("n_rows"), F.min("position").alias("first")
    )
    trees = with_row_number(source_ranges, ["source_key"], "tree", start=0)
    leaves = write_scratch_table(
        join_skewed_groups(ranked, trees, "source_key", "position").selectExpr(
            "doc_id",
            "position",
            "tree",
            "n_rows AS tree_size",
            "position - first AS index",
            "leaf",
        )
    )
    num_sources, max_tree_size = trees.agg(F.count("*"), F.max("n_rows")).first()
    source_nodes = _build_levels(
        leaves.selectExpr("tree", "tree_size AS width", "index", "leaf AS digest"),
        max_tree_size or 0,
    )
    subroots = source_nodes.filter("width = 1").selectExpr(
        f"{TOP_TREE}L", f"{num_sources}L", "tree", "digest"
    )
    top_nodes = _build_levels(
        write_scratch_table(subroots.toDF("tree", "width", "index", "digest")),
        num_sources,
    )
    source_trees = trees.selectExpr(
        "tree", "substring(nullif(source_key, ''), 2) AS source", "n_rows AS documents"
    )
    return Manifest(leaves, source_nodes.union(top_nodes).drop("width"), source_trees)


def _build_levels(leaves: DataFrame, max_width: int) -> DataFrame:
    """Return ``leaves`` and all their ancestor nodes. ``width`` is a tree's node count at a given ``level``."""
    levels = [leaves]
    for _ in octopus.level_widths(max_width)[1:]:
        sibling_groups = (
            levels[-1]
            .filter("width > 1")
            .groupBy("tree", "width", F.expr(f"index DIV {FANOUT} AS parent"))
        )
        children = F.sort_array(F.collect_list(F.struct("index", "digest")))["digest"]
        parents = sibling_groups.agg(
            F.unhex(
                F.sha2(F.array_join(F.transform(children, _to_hex), ""), 256)
            ).alias("digest")
        )
        parent_width = f"(width + {FANOUT - 1}) DIV {FANOUT} AS width"
        levels.append(
            write_scratch_table(
                parents.selectExpr("tree", parent_width, "parent AS index", "digest")
            )
        )
    return union_all(
        level.withColumn("level", F.lit(height)) for height, level in enumerate(levels)
    )


def _build_claims(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Materialize each row's digest (``presented``) with the position of its matching leaf, if any."""
    first_leaf = F.min(F.struct("position", *_POSITION_COLUMNS))
    # Materialize these join inputs so that Spark can split partitions skewed by a hot digest or id.
    leaves_by_digest = write_scratch_table(
        manifest.leaves.groupBy(F.col("leaf").alias("presented")).agg(
            first_leaf.alias("equal")
        )
    )
    leaves_by_id = write_scratch_table(
        manifest.leaves.groupBy(F.col("doc_id").alias("listed_id")).agg(
            first_leaf.alias("named")
        )
    )
    digests = _hash_documents(documents).withColumnRenamed("leaf", "presented")
    matched = digests.join(leaves_by_digest, "presented", "left").join(
        leaves_by_id, F.expr("doc_id <=> listed_id"), "left"
    )
    claims = matched.select(
        "doc_id", "presented", F.coalesce("equal", "named").alias("place")
    )
    return write_scratch_table(
        claims.selectExpr(
            "doc_id", "presented", "place.*", "monotonically_increasing_id() AS claim"
        )
    )


def _build_multiproofs_from_claims(
    manifest: Manifest, claims: DataFrame, batch_leaves: int
) -> DataFrame:
    num_sources = manifest.sources()

    @F.arrow_udf(f"array<struct<{octopus.COORDINATE_SCHEMA}>>")
    def find_missing_nodes(positions: pa.Array) -> pa.Array:
        return octopus.find_missing_nodes_per_batch(positions, num_sources)

    # Tiling keeps batches small even when many claims refer to the same leaf.
    bucketed_claims = claims.filter("leaf IS NOT NULL").withColumn(
        "stretch", F.expr(f"position DIV {batch_leaves}")
    )
    batches = write_scratch_table(
        repartition_for_fanout(
            with_tile(bucketed_claims, "stretch", "claim", batch_leaves),
            "stretch",
            "_tile",
        )
        .groupBy("stretch", "_tile")
        .agg(
            F.collect_list(F.struct(*_POSITION_COLUMNS, "doc_id", "presented")).alias(
                "claims"
            )
        )
        .select(F.monotonically_increasing_id().alias("batch"), "claims")
    )
    positions = F.arrays_zip(
        *(F.col("claims")[name].alias(name) for name in _POSITION_COLUMNS[:3])
    )
    required_nodes = batches.select("batch", F.inline(find_missing_nodes(positions)))
    fetched_nodes = required_nodes.join(
        manifest.nodes.hint("merge"), ["tree", "level", "index"]
    )
    nodes = F.collect_list(F.struct("tree", "level", "index", "digest")).alias("nodes")
    multiproofs = repartition_for_fanout(batches, "batch").join(
        fetched_nodes.groupBy("batch").agg(nodes).hint("merge"), "batch", "left"
    )
    return multiproofs.selectExpr(
        "batch",
        f"{num_sources}L AS sources",
        "claims",
        "coalesce(nodes, array()) AS nodes",
    )
