"""Query entry points that run variant and mutation analyses on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoledger.samples import extract_variant_calls, lineages, get_mutation_lists
from genoledger.sources.tables import LabTables
from genoledger.variants import calls, contamination, mutations, studies


def variant_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the aligner's mutation counts with the calls in each sample's variant file."""
    tables = LabTables(spark, data_dir)
    return calls.reconcile_counts(
        tables.snp_metrics, extract_variant_calls(tables.variant_calls)
    )


def cross_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples and blank controls contaminated by another sample in the same folder."""
    return contamination.detect_contamination(
        extract_variant_calls(LabTables(spark, data_dir).variant_calls)
    )


def variant_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples in which each variant is a consensus or minor call."""
    return calls.catalogue_variants(
        extract_variant_calls(LabTables(spark, data_dir).variant_calls)
    )


def sample_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sample's consensus variants per run and gene, which the two standard reports omit."""
    return calls.collect_consensus_variants(
        extract_variant_calls(LabTables(spark, data_dir).variant_calls)
    )


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate read depth quantiles along the genome to identify low-coverage regions."""
    return calls.compute_depth_quantiles(
        extract_variant_calls(LabTables(spark, data_dir).variant_calls)
    )


def approx_frequent_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent minor variants across all runs, which are likely sequencing artefacts."""
    return calls.find_recurring_minor_variants(
        extract_variant_calls(LabTables(spark, data_dir).variant_calls)
    )


def study_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare variant counts across the treatment groups of each animal study."""
    tables = LabTables(spark, data_dir)
    return studies.summarize_treatment_groups(
        tables.study_sheet, extract_variant_calls(tables.variant_calls)
    )


def study_replicate_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minor variant concordance between replicate samples from the same animal."""
    tables = LabTables(spark, data_dir)
    return studies.compute_replicate_concordance(
        tables.study_sheet, extract_variant_calls(tables.variant_calls)
    )


def lineage_mutation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of amino acid substitutions per lineage and flag the characteristic ones."""
    tables = LabTables(spark, data_dir)
    sample_mutations = get_mutation_lists(tables.clade_calls, "aa_substitutions")
    return mutations.compute_mutation_prevalence(
        sample_mutations, lineages(tables.lineage_calls)
    )


def mutation_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of amino acid substitutions that frequently co-occur in a sample and compute their lift."""
    return mutations.find_frequent_pairs(
        get_mutation_lists(LabTables(spark, data_dir).clade_calls, "aa_substitutions")
    )
