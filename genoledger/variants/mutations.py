"""Compute mutation prevalence by lineage and pairwise mutation co-occurrence.

Inputs have one row per sample, with its distinct mutations in a sorted ``items`` array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoledger.operators.spreading import with_join_hint, repartition_for_fanout
from genoledger.storage.workspace import checkpoint

CHARACTERISTIC_PREVALENCE = 0.75


def count_carriers(labelled_samples: DataFrame) -> DataFrame:
    """Count ``carriers`` per lineage and mutation, and total ``samples`` per lineage, in a single pass.

    A null sentinel mutation is appended to every sample, so the null row holds the lineage's total sample count.
    """
    counts = checkpoint(
        labelled_samples.selectExpr(
            "lineage", "explode(array_append(items, string(NULL))) AS mutation"
        )
        .groupBy("lineage", "mutation")
        .agg(F.count("*").alias("carriers"))
    )
    return counts.join(
        counts.filter("mutation IS NULL").selectExpr("lineage", "carriers AS samples"),
        "lineage",
    )


def compute_mutation_prevalence(
    sample_mutations: DataFrame, lineages: DataFrame
) -> DataFrame:
    """Compute each mutation's prevalence within each lineage that carries it and across all other samples."""
    counts = count_carriers(sample_mutations.join(lineages, "sample_id"))
    total_samples = counts.filter("mutation IS NULL").agg(F.sum("carriers")).scalar()
    total_carriers = F.sum("carriers").over(Window.partitionBy("mutation"))
    return (
        counts.filter("mutation IS NOT NULL")
        .withColumns({"all_samples": total_samples, "all_carriers": total_carriers})
        .selectExpr(
            "lineage",
            "mutation",
            "carriers",
            "carriers / samples AS prevalence",
            "try_divide(all_carriers - carriers, all_samples - samples) AS prevalence_elsewhere",
            f"carriers >= {CHARACTERISTIC_PREVALENCE} * samples AS characteristic",
        )
    )


def find_frequent_pairs(sample_mutations: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return mutation pairs that co-occur in at least two samples and ``min_percent`` percent of samples, with lift.

    A pair can be frequent only if both mutations are (the Apriori property), so infrequent mutations are pruned first.
    Most samples in a lineage then share the same itemset, and pairs are generated once per distinct itemset.
    """
    itemset_counts = sample_mutations.groupBy("items").agg(
        F.count("*").alias("samples")
    )
    itemsets = checkpoint(
        itemset_counts.withColumn("list_id", F.monotonically_increasing_id())
    )
    total_samples, total_items = (
        count or 0
        for count in itemsets.selectExpr(
            "sum(samples)", "sum(samples * size(items))"
        ).first()
    )
    min_support = max(2, (total_samples * min_percent + 99) // 100)
    exploded_items = itemsets.selectExpr(
        "list_id", "samples", "explode(items) AS mutation"
    )
    frequent_items = (
        exploded_items.groupBy("mutation")
        .agg(F.sum("samples").alias("carriers"))
        .filter(f"carriers >= {min_support}")
    )
    pruned_itemsets = (
        exploded_items.join(
            with_join_hint(frequent_items, total_items // min_support), "mutation"
        )
        .groupBy("list_id", "samples")
        .agg(F.expr("sort_array(collect_list(struct(mutation, carriers))) AS kept"))
        .groupBy("kept")
        .agg(F.sum("samples").alias("samples"))
    )
    return (
        repartition_for_fanout(pruned_itemsets, "samples", "kept")
        .selectExpr("samples", "kept", "posexplode(kept) AS (place, a)")
        .selectExpr(
            "samples",
            "a",
            "inline(slice(kept, place + 2, size(kept))) AS (mutation_b, carriers_b)",
        )
        .groupBy(
            F.expr("a.mutation AS mutation_a"),
            "mutation_b",
            F.expr("a.carriers AS carriers_a"),
            "carriers_b",
        )
        .agg(F.sum("samples").alias("together"))
        .filter(f"together >= {min_support}")
        .selectExpr(
            "mutation_a",
            "mutation_b",
            "together",
            "carriers_a",
            "carriers_b",
            f"double(together) * {total_samples} / (double(carriers_a) * carriers_b) AS lift",
        )
    )
