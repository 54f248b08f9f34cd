"""Outbreak tracing queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoledger.outbreaks.genome_graph import GenomeGraph
from genoledger.samples import get_collection_metadata, genomes
from genoledger.sources.tables import LabTables


def close_genome_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sample pairs at most two substitutions apart, as possible transmission links."""
    tables = LabTables(spark, data_dir)
    collection_metadata = get_collection_metadata(
        tables.metadata_sheet, "military_installation"
    )
    return GenomeGraph(genomes(tables.clade_calls)).close_pairs(collection_metadata)


def genome_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster samples into possible outbreaks, defined as connected components of nearly identical genomes."""
    return GenomeGraph(genomes(LabTables(spark, data_dir).clade_calls)).clusters()


def cluster_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each possible outbreak breadth-first from its earliest sample."""
    tables = LabTables(spark, data_dir)
    return GenomeGraph(genomes(tables.clade_calls)).generations(
        get_collection_metadata(tables.metadata_sheet)
    )


def approx_nearest_genome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's approximate nearest neighbour by genome similarity."""
    return GenomeGraph(genomes(LabTables(spark, data_dir).clade_calls)).nearest()
