"""Detect wet-lab errors: contaminated blank controls and discordant repeat sequencing results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.cells import has_items, list_items, number
from genoledger.functions.ids import core_id
from genoledger.operators.latest import latest
from genoledger.samples import CALL_ORDER, get_sample_calls, collect_variants_where
from genoledger.schema import BLANK_CONTROL


def check_blank_controls(
    aligned_metrics: DataFrame,
    variant_calls: DataFrame,
    max_coverage: float = 10.0,
    max_minor_variants: int = 2,
) -> DataFrame:
    """Return each run's maximum blank control coverage and the controls' distinct consensus and minor variant counts.

    ``status`` is ``contaminated`` if coverage exceeds ``max_coverage`` percent, any consensus variant is present, or
    there are more than ``max_minor_variants`` minor variants (a sign of cross-contamination from a neighbouring
    sample). Otherwise it is ``traces`` if any minor variant is present, ``unchecked`` if no control has a parseable
    coverage, and ``clean`` in all other cases.
    """
    control_coverage = F.when(core_id() == BLANK_CONTROL, number("coverage"))
    coverage_by_run = aligned_metrics.groupBy("run_id").agg(
        F.max(control_coverage).alias("control_coverage")
    )
    variant_filters = {
        "control_variants": "consensus",
        "control_minor_variants": "NOT consensus",
    }
    count_exprs = (
        F.size(collect_variants_where(condition)).cast("bigint").alias(name)
        for name, condition in variant_filters.items()
    )
    variant_counts = (
        variant_calls.filter(F.col("sample_id") == BLANK_CONTROL)
        .groupBy("run_id")
        .agg(*count_exprs)
    )
    status_sql = f"""CASE
        WHEN control_coverage > {max_coverage} OR control_variants > 0 OR control_minor_variants > {max_minor_variants}
            THEN 'contaminated'
        WHEN control_minor_variants > 0 THEN 'traces'
        WHEN control_coverage IS NULL THEN 'unchecked'
        ELSE 'clean'
    END AS status"""
    return (
        coverage_by_run.join(variant_counts, "run_id", "full")
        .fillna(0, list(variant_filters))
        .selectExpr("*", status_sql)
    )


def check_repeat_concordance(
    clade_calls: DataFrame, max_conflicts: int = 5
) -> DataFrame:
    """Compare each sample's genome from every earlier run with its latest genome.

    Low coverage can only remove substitutions, so ``possible_swap`` is set only if each of the two genomes has more
    than ``max_conflicts`` substitutions that the other lacks.
    """
    genomes = get_sample_calls(clade_calls).filter(has_items("substitutions"))
    latest_per_run = latest(
        genomes, ["sample_id", "run_id"], CALL_ORDER, ["substitutions"]
    )
    latest_per_sample = latest(
        latest_per_run, ["sample_id"], CALL_ORDER, ["substitutions"]
    ).select(
        "sample_id",
        F.col("run_id").alias("newest_run"),
        list_items("substitutions").alias("newest"),
    )
    return (
        latest_per_run.select(
            "sample_id", "run_id", list_items("substitutions").alias("earlier")
        )
        .join(latest_per_sample, "sample_id")
        .filter("run_id != newest_run")
        .selectExpr(
            "sample_id",
            "run_id",
            "newest_run",
            "size(array_except(earlier, newest)) AS only_earlier",
            "size(array_except(newest, earlier)) AS only_newest",
        )
        .withColumn(
            "possible_swap", F.least("only_earlier", "only_newest") > max_conflicts
        )
    )
