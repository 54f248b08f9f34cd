"""Connected components and breadth-first search (BFS) on graphs represented as clique memberships.

A ``(clique, node)`` row means that the node is adjacent to every other node in that clique, so a clique of n nodes
takes n rows instead of n squared. Node IDs are integers.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions import kernels
from genoledger.operators.reshape import union_all
from genoledger.operators.spreading import with_tile
from genoledger.storage.workspace import checkpoint

# Maximum number of rows that a task holds in memory at once.
MAX_EDGES_PER_TASK = 1_000_000
MAX_MEMBERSHIPS_PER_TASK = 400_000

# Most large components are wide and shallow, so BFS finishes within this many frontier expansions.
MAX_FRONTIER_STEPS = 12


def connected_components(
    cliques: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, identified by its root (the minimum node ID).

    Alternating large-star and small-star passes (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014) shorten paths geometrically. Between passes, each task contracts its local edges, like a combiner.
    """
    min_nodes = cliques.groupBy("clique").agg(F.min("node").alias("parent"))
    edges = (
        cliques.join(min_nodes, "clique")
        .filter("node != parent")
        .select("node", "parent")
    )
    contract = partial(kernels.contract_edges, chunk_edges=task_edges)
    while True:
        edges = checkpoint(
            edges.hint("rebalance", "parent").mapInArrow(
                contract, "node bigint, parent bigint"
            )
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    violation_flags = endpoints.groupBy("id").agg(
        F.expr("sum(is_child) > 0 AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to its minimum parent. Checkpointing both join sides lets Spark split skewed keys."""
    grandparents = checkpoint(
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return edges.join(grandparents, "parent", "left").selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    reparented = edges.join(min_parents, "node").selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return reparented.distinct()


def breadth_first_search(
    cliques: DataFrame,
    nodes: DataFrame,
    task_memberships: int = MAX_MEMBERSHIPS_PER_TASK,
    plain_steps: int = MAX_FRONTIER_STEPS,
) -> DataFrame:
    """Return each clique ``node`` with its ``depth`` from the source and ``via``, its minimum predecessor label.

    ``nodes`` has the columns ``node``, ``component``, ``label`` and ``is_source``. A component with at most
    ``task_memberships`` rows is traversed in a single task, regardless of depth. Larger components are traversed
    together, with one distributed step per level. Those still active after ``plain_steps`` steps switch to
    block-wise relaxation, which covers many levels per pass.
    """
    memberships = cliques.join(nodes, "node")
    size_flags = memberships.groupBy("component").agg(
        F.expr(f"count(*) <= {task_memberships} AS is_small")
    )
    memberships = checkpoint(memberships.join(size_flags, "component"))

    @F.arrow_udf("array<struct<node: bigint, depth: int, via: string>>")
    def run_local_bfs(components: pa.Array) -> pa.Array:
        return kernels.bfs_components(components)

    small_results = (
        memberships.filter("is_small")
        .groupBy("component")
        .agg(
            F.collect_list(F.struct("clique", "node", "label", "is_source")).alias(
                "memberships"
            )
        )
        .select(F.inline(run_local_bfs("memberships")))
    )
    large_memberships = memberships.filter("NOT is_small")
    frontiers = _expand_frontiers(large_memberships, plain_steps)
    if len(frontiers) > plain_steps:
        active_components = (
            large_memberships.join(frontiers[-1], "node", "left_semi")
            .select("component")
            .distinct()
        )
        deep_memberships = checkpoint(
            large_memberships.join(active_components, "component", "left_semi")
        )
        depths = _compute_depths_by_blocks(
            deep_memberships, union_all(frontiers).drop("via"), task_memberships
        )
        frontiers.append(
            _with_predecessor(deep_memberships, depths).filter(
                F.col("depth") > plain_steps
            )
        )
    return union_all([small_results, *frontiers])


def _expand_frontiers(memberships: DataFrame, max_depth: int) -> list[DataFrame]:
    """Return the BFS frontier at each depth. Edges are undirected, so only the last two frontiers can be revisited."""
    frontier = (
        memberships.filter("is_source")
        .selectExpr("node", "0 AS depth", "string(NULL) AS via")
        .distinct()
    )
    frontiers = []
    while not frontier.isEmpty():
        frontiers.append(frontier)
        if len(frontiers) > max_depth:
            break
        reached_cliques = (
            memberships.join(frontier, "node", "left_semi")
            .groupBy("clique")
            .agg(F.min("label").alias("via"))
        )
        neighbours = (
            memberships.join(reached_cliques, "clique")
            .groupBy("node")
            .agg(F.min("via").alias("via"))
        )
        unvisited = neighbours.join(union_all(frontiers[-2:]), "node", "left_anti")
        frontier = checkpoint(unvisited.withColumn("depth", F.lit(len(frontiers))))
    return frontiers


def _compute_depths_by_blocks(
    memberships: DataFrame, depths: DataFrame, task_memberships: int
) -> DataFrame:
    """Compute the remaining depths from the known ``depths`` by relaxing whole blocks until convergence.

    Blocks are merged between passes until they reach the per-task limit. The number of passes is roughly the
    logarithm of the block size plus the number of blocks that the longest path crosses.
    """

    @F.arrow_udf("array<struct<node: bigint, depth: int>>")
    def relax_depths(blocks: pa.Array) -> pa.Array:
        return kernels.relax_depths_in_blocks(blocks)

    block_memberships = memberships.select(
        "clique", "node", F.xxhash64("clique", "node").alias("block")
    )
    for iteration in count():
        block_memberships = checkpoint(
            _merge_blocks(block_memberships, iteration, task_memberships)
        )
        member_depths = block_memberships.join(depths, "node", "left").fillna(
            kernels.UNREACHED, ["depth"]
        )
        blocks = (
            member_depths.join(
                member_depths.groupBy("clique").agg(F.min("depth").alias("entered")),
                "clique",
            )
            .groupBy("block")
            .agg(
                F.expr("collect_list(struct(clique, node, depth, entered)) AS rows"),
                F.expr("max(depth - entered)"),
            )
            .toDF("block", "rows", "detour")
        )
        depth_updates = checkpoint(
            blocks.filter("detour > 1").select(F.inline(relax_depths("rows")))
        )
        if depth_updates.isEmpty():
            return depths
        depths = checkpoint(
            depths.unionByName(depth_updates)
            .groupBy("node")
            .agg(F.min("depth").alias("depth"))
        )


def _merge_blocks(rows: DataFrame, toss: int, task_memberships: int) -> DataFrame:
    """Merge blocks of at most half the per-task limit by random-mate contraction.

    A hash salted with ``toss`` marks each block as a head or a tail, and tails merge into an adjacent head.
    """
    small_blocks = (
        rows.groupBy("block").count().filter(2 * F.col("count") <= task_memberships)
    )
    endpoints = rows.join(small_blocks, "block").selectExpr(
        "block",
        f"xxhash64(block, {toss}) > 0 AS is_head",
        "explode(array(xxhash64(0, clique), xxhash64(node))) AS end",
    )
    head_blocks = (
        endpoints.filter("is_head").groupBy("end").agg(F.min("block").alias("merged"))
    )
    targets = (
        endpoints.filter("NOT is_head")
        .join(head_blocks, "end")
        .groupBy("block")
        .agg(F.min("merged").alias("merged"))
    )
    merged = checkpoint(
        rows.join(targets, "block", "left").withColumn(
            "merged", F.coalesce("merged", "block")
        )
    )
    tiled = with_tile(merged, "merged", "block", task_memberships)
    return tiled.select("clique", "node", F.xxhash64("merged", "_tile").alias("block"))


def _with_predecessor(memberships: DataFrame, depths: DataFrame) -> DataFrame:
    member_depths = memberships.join(depths, "node")
    entry_points = member_depths.groupBy("clique").agg(
        F.min(F.struct("depth", "label")).alias("entry")
    )
    return (
        member_depths.join(entry_points, "clique")
        .groupBy("node", "depth")
        .agg(F.min("entry")["label"].alias("via"))
    )
