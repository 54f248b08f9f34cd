"""Graph of genomes, with links between those that differ by at most two substitutions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.operators.close_sets import find_close_cliques
from genoledger.operators.graph import breadth_first_search, connected_components
from genoledger.operators.nearest_sets import find_nearest_sets
from genoledger.operators.pairs import generate_member_pairs
from genoledger.storage.workspace import checkpoint


class GenomeGraph:
    """Similarity graph over ``genomes``, which has a ``sample_id`` and a sorted array of distinct ``items``.

    Samples with identical substitutions are deduplicated into one *node*. All searches run on nodes, so an outbreak
    of identical genomes costs no more than a single genome. Each stage is computed once and shared across methods.

    Per-sample and per-node tables use sort-merge joins. Spark estimates their size from their share of a compressed
    file, far below the actual size of their arrays, and would otherwise broadcast them through the driver.
    """

    def __init__(self, genomes: DataFrame):
        self._genomes = checkpoint(genomes)
        distinct_genomes = self._genomes.groupBy("items").agg(
            F.count("*").alias("copies"),
            F.min("sample_id").alias("first_sample"),
            F.max("sample_id").alias("last_sample"),
        )
        self._nodes = checkpoint(
            distinct_genomes.withColumn("node", F.monotonically_increasing_id())
        )

    def close_pairs(self, collection_metadata: DataFrame) -> DataFrame:
        """Return linked sample pairs with their substitution distance, days apart and a same-installation flag.

        ``collection_metadata`` has each sample's ``collected`` date and ``military_installation``.
        """
        inter_node_links = generate_member_pairs(
            self._cliques, "clique", "node"
        ).selectExpr(
            "a.node AS one", "b.node AS other", "a.extra + b.extra AS distance"
        )
        self_links = self._nodes.filter("copies > 1").selectExpr(
            "node AS one", "node AS other", "0 AS distance"
        )
        samples = self._samples().join(
            collection_metadata.hint("merge"), "sample_id", "left"
        )
        return generate_member_pairs(
            samples, "node", "sample_id", inter_node_links.union(self_links)
        ).selectExpr(
            "a.sample_id AS sample_a",
            "b.sample_id AS sample_b",
            "distance",
            "abs(datediff(a.collected, b.collected)) AS days_apart",
            "a.military_installation = b.military_installation AS same_installation",
        )

    def clusters(self) -> DataFrame:
        """Return each sample's cluster ID, cluster size and link count, without enumerating the links.

        The cluster ID is the minimum sample ID in the cluster.
        """
        members = self._cliques.join(
            self._nodes.select("node", "copies").hint("merge"), "node"
        )
        neighbour_counts = (
            members.join(
                members.groupBy("clique").agg(F.sum("copies").alias("in_clique")),
                "clique",
            )
            .groupBy("node")
            .agg(F.expr("sum(in_clique - copies) AS neighbours"))
        )
        clusters = self._placed_nodes.groupBy("component").agg(
            F.min("first_sample").alias("cluster_id"),
            F.sum("copies").alias("cluster_size"),
        )
        nodes = self._placed_nodes.join(clusters, "component").join(
            neighbour_counts, "node", "left"
        )
        return self._genomes.join(nodes.hint("merge"), "items").selectExpr(
            "sample_id",
            "cluster_id",
            "cluster_size",
            "copies - 1 + coalesce(neighbours, 0) AS links",
        )

    def generations(self, collection_dates: DataFrame) -> DataFrame:
        """Return each sample's shortest-path distance from its cluster's index sample, and its predecessor.

        The index sample is the earliest collected. ``collection_dates`` has each sample's ``collected`` date, and
        null dates sort last. Single-sample clusters are excluded.
        """
        samples = checkpoint(
            self._samples().join(self._placed_nodes.hint("merge"), "node")
        )
        earliest = F.expr(
            "min(struct(collected IS NULL AS undated, collected, sample_id, node)) AS earliest"
        )
        index_samples = checkpoint(
            samples.join(collection_dates.hint("merge"), "sample_id", "left")
            .groupBy("component")
            .agg(earliest, F.count("*").alias("samples"))
            .filter("samples > 1")
            .selectExpr(
                "component",
                "earliest.sample_id AS index_sample",
                "earliest.node AS index_node",
            )
        )
        # As a predecessor, a node is labelled with its minimum sample ID; the source node uses the index sample.
        nodes = self._placed_nodes.join(
            index_samples.hint("merge"), "component"
        ).selectExpr(
            "node",
            "component",
            "IF(node = index_node, index_sample, first_sample) AS label",
            "node = index_node AS is_source",
        )
        return (
            samples.join(index_samples.hint("merge"), "component")
            .join(
                breadth_first_search(self._cliques, nodes).hint("merge"), "node", "left"
            )
            .selectExpr(
                "sample_id",
                "index_sample",
                "CASE WHEN sample_id = index_sample THEN 0 WHEN node = index_node THEN 1 ELSE depth END AS generation",
                "CASE WHEN sample_id != index_sample THEN coalesce(via, index_sample) END AS via_sample",
            )
        )

    def nearest(
        self, min_similarity: float = 0.8, tolerance: float = 0.05
    ) -> DataFrame:
        """Return each sample's approximate nearest neighbour by Jaccard similarity.

        The result is within ``tolerance`` of the best match whenever that match is at least ``min_similarity``.
        """
        sample_lookup = self._nodes.selectExpr(
            "node AS nearest", "first_sample AS nearest_sample"
        )
        matches = find_nearest_sets(self._nodes, min_similarity, tolerance).join(
            sample_lookup.hint("merge"), "nearest"
        )
        nodes = self._nodes.join(matches.hint("merge"), "node", "left")
        identical_sample_sql = "IF(sample_id = first_sample, last_sample, first_sample)"
        return self._genomes.join(nodes.hint("merge"), "items").selectExpr(
            "sample_id",
            "size(items) AS substitutions",
            f"IF(copies > 1, {identical_sample_sql}, nearest_sample) AS neighbour",
            "IF(copies > 1, 1D, similarity) AS similarity",
        )

    def _samples(self) -> DataFrame:
        return self._genomes.join(self._nodes.hint("merge"), "items").select(
            "sample_id", "node"
        )

    @cached_property
    def _cliques(self) -> DataFrame:
        return checkpoint(find_close_cliques(self._nodes))

    @cached_property
    def _placed_nodes(self) -> DataFrame:
        node_components = self._nodes.join(
            connected_components(self._cliques).hint("merge"), "node", "left"
        )
        return node_components.withColumn("component", F.coalesce("component", "node"))
