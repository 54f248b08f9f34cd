"""Aggregate variant calls by variant, sample and genomic region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.cells import is_number, number
from genoledger.operators.latest import latest
from genoledger.samples import HAS_VARIANT, collect_variants_where
from genoledger.schema import CONSENSUS_FREQ, RESULT_KEY, VARIANT_KEY

REGION_LENGTH = 500

# Maps each aligner count column to its recomputed column name and the predicate selecting the calls to count.
_RECOUNTS = {
    "mut_syn": ("counted_syn", "consensus AND call_type = 'SYN'"),
    "mut_nsyn": ("counted_nsyn", "consensus AND call_type = 'NSYN'"),
    "indels": ("counted_indels", "consensus AND call_type IN ('DEL', 'INS')"),
    "subclonal": ("counted_minor", "NOT consensus"),
}


def reconcile_counts(snp_metrics: DataFrame, calls: DataFrame) -> DataFrame:
    """Compare the aligner's mutation counts with distinct variant counts and assign a status to each result."""
    predicates = dict(_RECOUNTS.values())
    count_exprs = (
        F.size(collect_variants_where(predicate)).cast("bigint").alias(name)
        for name, predicate in predicates.items()
    )
    computed_counts = calls.groupBy(*RESULT_KEY).agg(
        F.lit(True).alias("called"), *count_exprs
    )
    reported_counts = latest(
        snp_metrics.filter("raw_id IS NOT NULL"),
        RESULT_KEY,
        ["line_no"],
        list(_RECOUNTS),
    )
    status = (
        F.when(F.isnull("line_no"), "no_metrics")
        .when(F.isnull("called"), "no_calls")
        .when(
            F.array(*map(number, _RECOUNTS))
            == F.array(*predicates).cast("array<double>"),
            "agree",
        )
        .otherwise("differ")
    )
    joined_df = computed_counts.join(reported_counts, RESULT_KEY, "full").fillna(
        0, list(predicates)
    )
    return joined_df.select(
        *RESULT_KEY, *predicates, *_RECOUNTS, status.alias("status")
    )


def catalogue_variants(calls: DataFrame) -> DataFrame:
    """Return each variant's run and sample counts and the mean of its per-sample maximum frequencies.

    Grouping sets aggregate by (variant, sample), (variant, run) and (variant, gene) in a single scan.
    """
    dimensions = ["sample_id", "run_id", "feature"]
    return (
        calls.filter(
            f"{HAS_VARIANT} AND contains(file_name, '_') AND percent IS NOT NULL"
        )
        .groupingSets(
            [[*VARIANT_KEY, dimension] for dimension in dimensions],
            *VARIANT_KEY,
            *dimensions,
        )
        .agg(F.max("percent").alias("top"))
        .groupBy(*VARIANT_KEY)
        .agg(
            F.min("feature").alias("feature"),
            F.count("run_id").alias("runs"),
            F.expr(
                f"count(sample_id) FILTER (WHERE top >= {CONSENSUS_FREQ}) AS consensus_samples"
            ),
            F.expr(
                f"count(sample_id) FILTER (WHERE top < {CONSENSUS_FREQ}) AS minor_samples"
            ),
            F.expr("avg(top) FILTER (WHERE sample_id IS NOT NULL) AS mean_freq"),
        )
    )


def collect_consensus_variants(calls: DataFrame) -> DataFrame:
    """Collect distinct consensus variants per run, sample and gene, sorted by genomic position."""
    group_keys = ["run_id", "sample_id", "feature"]
    sorted_variants_expr = "sort_array(collect_list(struct(double(base_pos) AS position, base_pos || ':' || snp AS change)))"
    return (
        calls.filter(f"consensus AND {HAS_VARIANT} AND contains(file_name, '_')")
        .filter(is_number("base_pos"))
        .groupBy(*group_keys, *VARIANT_KEY)
        .agg(
            F.expr("bool_or(call_type = 'SYN') AS silent"),
            F.expr("bool_or(call_type = 'NSYN') AS changing"),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("variants"),
            F.count_if("silent").alias("silent"),
            F.count_if("changing").alias("protein_changing"),
            F.expr(f"array_join({sorted_variants_expr}.change, ',') AS variant_list"),
        )
    )


def compute_depth_quantiles(calls: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of read depth per genomic region using mergeable sketches."""
    quantiles = F.percentile_approx(
        number("read_depth"), [0.05, 0.5, 0.95], round(1 / rank_error)
    )
    return (
        calls.filter(
            F.col("base_pos").rlike(r"\A[0-9]{1,9}\z") & is_number("read_depth")
        )
        .groupBy(
            F.expr(
                f"int(try_cast(base_pos AS INT) DIV {REGION_LENGTH} * {REGION_LENGTH}) AS region_start"
            )
        )
        .agg(F.count("*").alias("calls"), quantiles.alias("depths"))
        .selectExpr(
            "region_start",
            "calls",
            "depths[0] AS p05",
            "depths[1] AS p50",
            "depths[2] AS p95",
        )
    )


def find_recurring_minor_variants(
    calls: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return variants that account for at least ``1 / support_denominator`` of all minor calls.

    Variant cardinality is bounded by the genome, so map-side aggregation gives exact counts as cheaply as an
    approximate sketch.
    """
    counts = (
        calls.filter(f"NOT consensus AND {HAS_VARIANT}")
        .groupBy(*VARIANT_KEY)
        .agg(F.count("*").alias("calls"))
    )
    total_calls = counts.agg(F.sum("calls")).scalar()
    return counts.withColumn("total_calls", total_calls).filter(
        f"calls * {support_denominator} >= total_calls"
    )
