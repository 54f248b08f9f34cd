"""Queries that fit and apply the models to a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoledger.models.failure import predict_failure_risks
from genoledger.models.families import cluster_mutation_profiles
from genoledger.models.growth import fit_quarterly_growth
from genoledger.models.signatures import LineageSignatures, classify_genomes
from genoledger.samples import (
    extract_variant_calls,
    get_dated_lineages,
    genomes,
    lineages,
)
from genoledger.sources.tables import LabTables


def lineage_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sample's lineage proportions from its variant frequencies to detect co-infections."""
    tables = LabTables(spark, data_dir)
    labelled = genomes(tables.clade_calls).join(
        lineages(tables.lineage_calls).hint("merge"), "sample_id"
    )
    return LineageSignatures(labelled).mixtures(
        extract_variant_calls(tables.variant_calls)
    )


def lineage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a lineage for every genome, to fill in unassigned calls and cross-check uncertain ones."""
    tables = LabTables(spark, data_dir)
    return classify_genomes(genomes(tables.clade_calls), lineages(tables.lineage_calls))


def sequencing_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each assigned sample's risk of falling below 90 percent genome coverage."""
    tables = LabTables(spark, data_dir)
    return predict_failure_risks(tables.assigned_sheet, tables.aligned_metrics)


def lineage_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lineage's growth rate relative to all other lineages, per quarter."""
    tables = LabTables(spark, data_dir)
    return fit_quarterly_growth(
        get_dated_lineages(tables.lineage_calls, tables.metadata_sheet)
    )


def mutation_profile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster genomes into eight families, which may reveal groups that the lineage callers do not name yet."""
    return cluster_mutation_profiles(genomes(LabTables(spark, data_dir).clade_calls))
