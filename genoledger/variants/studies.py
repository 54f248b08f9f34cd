"""Compare the variants of animal-study samples between treatment groups and between replicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.operators.pairs import generate_member_pairs
from genoledger.samples import get_latest_sheet_rows, collect_variants_where

_RUN_SAMPLE_KEYS = ["run_id", "sample_id"]


def summarize_treatment_groups(study_sheet: DataFrame, calls: DataFrame) -> DataFrame:
    """Return sample and animal counts and mean consensus and minor variant counts per run, group and treatment."""
    variant_counts = _collect_variant_sets(study_sheet, calls).withColumns(
        {name: F.array_size(name) for name in ("fixed", "minor")}
    )
    return (
        _get_study_samples(study_sheet, "study_group", "rx_status", "animal_id")
        .join(variant_counts, _RUN_SAMPLE_KEYS, "left")
        .groupBy("run_id", "study_group", "rx_status")
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct("animal_id").alias("animals"),
            F.count("fixed").alias("called_samples"),
            F.avg("fixed").alias("mean_consensus"),
            F.avg("minor").alias("mean_minor"),
        )
    )


def compute_replicate_concordance(
    study_sheet: DataFrame, calls: DataFrame
) -> DataFrame:
    """Compute the Jaccard similarity of minor variants for each pair of samples from the same animal and run."""
    minor_variants = _collect_variant_sets(study_sheet, calls).drop("fixed")
    replicates = (
        _get_study_samples(study_sheet, "animal_id")
        .filter("animal_id IS NOT NULL")
        .join(minor_variants, _RUN_SAMPLE_KEYS, "left")
        .withColumns(
            {
                "animal": F.struct("run_id", "animal_id"),
                "minor": F.expr("coalesce(minor, array())"),
            }
        )
    )
    return (
        generate_member_pairs(replicates, "animal", "sample_id")
        .selectExpr(
            "a.run_id",
            "a.animal_id",
            "a.sample_id AS sample_a",
            "b.sample_id AS sample_b",
            "bigint(size(array_intersect(a.minor, b.minor))) AS in_both",
            "bigint(size(array_union(a.minor, b.minor))) AS in_either",
        )
        .withColumn("agreement", F.try_divide("in_both", "in_either"))
    )


def _get_study_samples(study_sheet: DataFrame, *columns: str) -> DataFrame:
    return get_latest_sheet_rows(study_sheet, *columns, within=["run_id"]).filter(
        "sample_id != ''"
    )


def _collect_variant_sets(study_sheet: DataFrame, calls: DataFrame) -> DataFrame:
    """Collect consensus and minor variants per run and sample. Few runs are studies, so filter to those first."""
    return (
        calls.join(study_sheet.select("run_id").distinct(), "run_id", "left_semi")
        .groupBy(*_RUN_SAMPLE_KEYS)
        .agg(
            collect_variants_where("consensus").alias("fixed"),
            collect_variants_where("NOT consensus").alias("minor"),
        )
    )
