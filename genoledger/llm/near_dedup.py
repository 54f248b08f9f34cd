"""Cluster near-duplicate documents using weighted MinHash signatures, LSH banding and exact verification.

Texts with identical shingle counts form one *node*, and nodes whose signatures match in a band share a *bucket*.
Buckets are never capped in size or expanded into all pairs of rows:

1. A node is pruned from a hot bucket if it has too many unique shingles to be similar to any other member. This
   empties the buckets caused by shared boilerplate.
2. Each remaining node is verified against the most central node in its hot buckets. Nodes that pass take that centre
   as their *label*, which resolves a large cluster of near duplicates in linear time.
3. Buckets that still contain many labels, as happens with templated text, are replaced by the smaller buckets of an
   exact prefix filter; see :mod:`genoledger.llm.prefix_filter`.
4. Buckets with several labels are split into tiles. Tasks compare sketches with different labels, and never compare
   members of the bucket's most common label with each other.
5. Candidate pairs are verified on their full texts. The connected components of the labels are the duplicate classes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.llm import shingles
from genoledger.llm.batches import with_memory_release
from genoledger.llm.corpus import (
    ROW_KEY,
    filter_kept_rows,
    row_key_condition,
    select_hashed_texts,
)
from genoledger.llm.prefix_filter import (
    Buckets,
    similarity_upper_bound,
    needs_refinement,
    parted,
    unsettled,
)
from genoledger.llm.shingles import (
    BAND_BITS,
    NO_BAND,
    MAX_CHUNK_TEXTS,
    MAX_CHUNK_WEIGHT,
    SimilarityConfig,
)
from genoledger.llm.skew import join_skewed_groups
from genoledger.operators.graph import connected_components
from genoledger.operators.spreading import with_join_hint, repartition_for_fanout
from genoledger.storage.workspace import write_scratch_table

_CROWDED_FROM = 8


def find_near_duplicates(
    documents: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    tile_nodes: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``text_hash`` for every input row.

    A class is a connected component of similar texts. Its id is its smallest ``doc_id`` (nulls last), and that row is
    kept; if the row is duplicated, exactly one copy is kept. Words are split on ASCII whitespace and not normalized. A
    text shorter than a shingle counts as one shingle, and all null or wordless texts form one class. Empty input
    returns no rows. A task compares at most two tiles of about ``tile_nodes`` nodes at a time.
    """
    if not 0 < rule.bands <= NO_BAND:
        raise ValueError(f"bands must be from 1 to {NO_BAND}")
    raw_signatures = select_hashed_texts(documents).mapInArrow(
        with_memory_release(partial(shingles.sign, rule=rule)),
        shingles.SIGNATURE_SCHEMA,
    )
    signatures = write_scratch_table(
        raw_signatures.withColumn("row_no", F.monotonically_increasing_id())
    )
    representative = F.expr(
        "min(struct(doc_id IS NULL AS nameless, doc_id, text_hash, row_no AS node, weight, sketch))"
    )
    deduplicated = signatures.groupBy("content").agg(
        F.count("*").alias("copies"), representative.alias("first")
    )
    nodes = write_scratch_table(deduplicated.select("content", "copies", "first.*"))
    return _assign_classes(
        signatures,
        nodes,
        _find_components(documents, _find_candidates(nodes, rule), rule, tile_nodes),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate class, preserving all columns."""
    return filter_kept_rows(documents, find_near_duplicates(documents, rule))


def _find_candidates(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the nodes that share ``buckets`` with other nodes. ``centrality`` is the total size of those buckets."""
    band_expr = f"substring(sketch, band * {rule.band_width} + 1, {rule.band_width})"
    members = nodes.selectExpr(
        "node", "sketch", f"explode(sequence(0, {rule.bands - 1})) AS band"
    ).selectExpr(
        "node", f"shiftleft(xxhash64({band_expr}), {BAND_BITS}) | band AS bucket"
    )
    shared_buckets = write_scratch_table(
        members.groupBy("bucket").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    buckets_per_node = (
        join_skewed_groups(members, shared_buckets, "bucket", "node")
        .groupBy("node")
        .agg(
            F.collect_list("bucket"), F.sum("n_rows"), F.max("n_rows") >= _CROWDED_FROM
        )
        .toDF("node", "buckets", "centrality", "in_crowd")
    )
    return write_scratch_table(
        buckets_per_node.join(
            nodes.select("node", *ROW_KEY, "weight", "sketch"), "node"
        )
    )


def _find_components(
    documents: DataFrame, candidates: DataFrame, rule: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Return the connected ``component`` of every candidate ``node``."""
    rows = documents.select("doc_id", "text")
    candidate_keys = candidates.select("node", "in_crowd", *ROW_KEY)
    candidate_rows = rows.join(
        with_join_hint(candidate_keys, candidate_keys.count()),
        row_key_condition(rows["doc_id"], rows["text"], candidate_keys),
    )
    texts = write_scratch_table(
        candidate_rows.select(
            "node", "in_crowd", F.col("text").cast("string")
        ).dropDuplicates(["node"])
    )

    def verify_pairs(requests: DataFrame) -> DataFrame:
        jobs = repartition_for_fanout(
            requests.join(texts, "node"), "job"
        ).sortWithinPartitions("job")
        return write_scratch_table(
            jobs.mapInArrow(
                with_memory_release(partial(shingles.verify, rule=rule)),
                shingles.LINK_SCHEMA,
            )
        )

    hot_nodes = write_scratch_table(
        _summarize_hot_buckets(
            candidates,
            _compute_unique_shingle_weights(texts.filter("in_crowd"), rule),
            rule,
        )
    )
    centre_matches = verify_pairs(_build_centre_requests(hot_nodes, rule)).toDF(
        "node", "label"
    )
    labelled = write_scratch_table(
        candidates.join(centre_matches, "node", "left")
        .join(hot_nodes.select("node", "hopeless"), "node", "left")
        .withColumn(
            "buckets", F.coalesce(F.array_except("buckets", "hopeless"), "buckets")
        )
        .select(
            "node",
            F.coalesce("label", "node").alias("label"),
            "weight",
            "sketch",
            "buckets",
        )
    )
    centre_edges = centre_matches.join(
        centre_matches.select(F.col("label").alias("node")).distinct(), "node"
    )
    edges = verify_pairs(
        _requests_in_tiles(
            _get_unresolved_buckets(labelled, texts, rule), rule, tile_nodes
        )
    ).union(centre_edges)
    cliques = edges.selectExpr(
        "struct(label, other) AS clique", "explode(array(label, other)) AS node"
    ).distinct()
    components = connected_components(cliques).toDF("label", "component")
    return labelled.join(components, "label", "left").select(
        "node", F.coalesce("component", "label").alias("component")
    )


def _compute_unique_shingle_weights(
    texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``private`` per ``node``: the total weight of its shingles that appear in none of the other ``texts``."""
    postings_by_shingle = texts.mapInArrow(
        with_memory_release(partial(shingles.holdings, rule=rule)),
        shingles.POSTING_SCHEMA,
    ).groupBy("shingle")
    shingle_stats = postings_by_shingle.agg(
        F.min("node").alias("node"),
        F.sum("private").alias("private"),
        F.count("*").alias("chunks"),
    )
    return (
        shingle_stats.filter("chunks = 1")
        .groupBy("node")
        .agg(F.sum("private").alias("private"))
    )


def _summarize_hot_buckets(
    candidates: DataFrame, private: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return each node's prunable hot buckets (``hopeless``) and the most central node in its other hot buckets."""
    hot_nodes = write_scratch_table(
        candidates.filter("in_crowd").drop("sketch").join(private, "node", "left")
    )
    members = (
        hot_nodes.fillna(0, ["private"])
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )
    centre = F.max(F.struct("centrality", "text_hash", "node", "weight")).alias(
        "centre"
    )
    min_weights = (
        F.min(column).alias(f"least_{column}") for column in ("weight", "private")
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n_rows"), centre, *min_weights
    )
    hot_buckets = write_scratch_table(buckets.filter(F.col("n_rows") >= _CROWDED_FROM))
    is_prunable = similarity_upper_bound("private") < rule.threshold
    return (
        join_skewed_groups(members.filter("weight > 0"), hot_buckets, "bucket", "node")
        .groupBy("node", "weight")
        .agg(
            F.collect_list(F.when(is_prunable, F.col("bucket"))),
            F.max(F.when(~is_prunable, F.col("centre"))),
        )
        .toDF("node", "weight", "hopeless", "centre")
    )


def _build_centre_requests(hot_nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build requests to verify each node against its centre, salted across as many jobs as each centre needs."""
    num_jobs_expr = f"ceil(centre.centrality * greatest(centre.weight / {MAX_CHUNK_WEIGHT}, 1 / {MAX_CHUNK_TEXTS}))"
    return (
        hot_nodes.filter("node != centre.node")
        .filter(
            f"least(weight, centre.weight) >= {rule.threshold} * greatest(weight, centre.weight)"
        )
        .selectExpr(
            f"xxhash64(centre.node, pmod(xxhash64(node), {num_jobs_expr})) AS job",
            "stack(2, node, array(centre.node), centre.node, array_remove(array(node), node)) AS (node, partners)",
        )
        .distinct()
        .withColumn("label", F.col("node"))
    )


def _get_unresolved_buckets(
    labelled: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> Buckets:
    """Return the buckets that still need comparison, with each member's ``label``, ``weight`` and ``sketch``."""
    members = labelled.selectExpr(
        "* EXCEPT (buckets)", "label AS side", "explode(buckets) AS bucket"
    )
    lsh_buckets = Buckets(members, unsettled(members))
    if (
        buckets_to_refine := lsh_buckets.unsettled.filter(needs_refinement())
    ).isEmpty():
        return lsh_buckets
    nodes_to_refine = write_scratch_table(
        join_skewed_groups(members, buckets_to_refine, "bucket", "node")
        .select("node", "label", "weight")
        .distinct()
    )
    refined_buckets = parted(
        write_scratch_table(
            texts.drop("in_crowd").join(
                with_join_hint(nodes_to_refine, nodes_to_refine.count()), "node"
            )
        ),
        buckets_to_refine,
        rule,
    )
    if refined_buckets is None:
        return lsh_buckets
    return Buckets(
        members.unionByName(
            refined_buckets.members.join(labelled.drop("buckets"), "node")
        ),
        write_scratch_table(
            lsh_buckets.unsettled.filter(~needs_refinement()).unionByName(
                refined_buckets.unsettled
            )
        ),
    )


def _requests_in_tiles(
    buckets: Buckets, rule: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Build verification requests for all likely pairs of nodes that share a bucket but differ in label and side."""
    # Tiles of the most common side are numbered after the mixed tiles and paired only with them. A small bucket is one mixed tile.
    tile_expr = "IF(pure > 0 AND side = common.side, mixed + pmod(xxhash64(node), pure), pmod(xxhash64(node), mixed))"
    tile_pair_members = (
        join_skewed_groups(*buckets, "bucket", "node")
        .withColumn("mixed", F.expr(f"ceil((n_rows - common.count) / {tile_nodes})"))
        .withColumn(
            "pure",
            F.expr(f"IF(n_rows <= {tile_nodes}, 0, ceil(common.count / {tile_nodes}))"),
        )
        .withColumn("tile", F.expr(tile_expr))
        .withColumn(
            "met", F.expr("explode(sequence(0, mixed + IF(tile < mixed, pure, 0) - 1))")
        )
        .withColumns({"low": F.least("tile", "met"), "high": F.greatest("tile", "met")})
        .select(
            "bucket", "low", "high", "tile", "node", "label", "side", "weight", "sketch"
        )
    )
    sorted_members = repartition_for_fanout(
        tile_pair_members, "bucket", "low", "high"
    ).sortWithinPartitions("bucket", "low", "high")
    return sorted_members.mapInArrow(
        partial(shingles.request_likely_pairs, rule=rule), shingles.REQUEST_SCHEMA
    )


def _assign_classes(
    signatures: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    node_components = nodes.drop("weight", "sketch").join(components, "node", "left")
    node_components = write_scratch_table(
        node_components.withColumn("component", F.coalesce("component", "node"))
    )
    representative = F.min(F.struct("nameless", *ROW_KEY, "node")).alias("first")
    classes = write_scratch_table(
        node_components.groupBy("component").agg(
            F.sum("copies").alias("n_rows"), representative
        )
    )
    content_classes = write_scratch_table(
        join_skewed_groups(node_components, classes, "component", "node").selectExpr(
            "content",
            "copies AS n_rows",
            "first.doc_id AS class_id",
            "n_rows AS class_size",
            "first.node",
        )
    )
    return join_skewed_groups(
        signatures.select(*ROW_KEY, "content", "row_no"),
        content_classes,
        "content",
        "row_no",
    ).selectExpr(
        "doc_id", "class_id", "class_size", "row_no = node AS kept", "text_hash"
    )
