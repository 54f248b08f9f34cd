"""Genome coverage quality metrics for runs, results and read levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.aggregates import exact_mean, mean_meets_threshold
from genoledger.functions.cells import is_number
from genoledger.functions.ids import core_id
from genoledger.ingest.metrics import (
    MEASURES,
    cast_means_to_double,
    compute_result_means,
)
from genoledger.operators.latest import latest
from genoledger.operators.ordering import with_running_total
from genoledger.schema import BLANK_CONTROL, PASSING_COVERAGE, RESULT_KEY
from genoledger.storage.workspace import checkpoint


def summarise_runs(aligned_metrics: DataFrame) -> DataFrame:
    """Compute the pass rate, median coverage and mean depth of each run's results, excluding blank controls.

    The median is exact. It is computed from a coverage histogram, so no single task has to hold all of a run's results.
    """
    results = compute_result_means(aligned_metrics).filter(
        ~core_id().eqNullSafe(BLANK_CONTROL)
    )
    coverage_histogram = checkpoint(
        results.groupBy("run_id", F.col("coverage.value").alias("value")).agg(
            F.count("*").alias("results"),
            F.count_if(mean_meets_threshold("coverage", PASSING_COVERAGE)).alias(
                "passed"
            ),
            F.sum("average_depth.value").alias("depth"),
            F.count("average_depth.value").alias("depths"),
        )
    )
    run_stats = coverage_histogram.groupBy("run_id").agg(
        F.sum("results").alias("results"),
        F.sum("passed").alias("passed"),
        F.expr("sum(results) FILTER (WHERE value IS NOT NULL) AS covered"),
        F.expr("try_divide(sum(depth), sum(depths)) AS mean_depth"),
    )
    non_null_histogram = coverage_histogram.filter("value IS NOT NULL").withColumn(
        "tenth", F.expr("rint(value * 10)")
    )
    medians = (
        with_running_total(
            non_null_histogram,
            ["run_id"],
            ["tenth"],
            ["value"],
            "so_far",
            weight="results",
        )
        .join(run_stats.select("run_id", "covered"), "run_id")
        .filter("2 * so_far >= covered AND 2 * (so_far - results) <= covered")
        .groupBy("run_id")
        .agg(F.avg("value").alias("median_coverage"))
    )
    return run_stats.join(medians, "run_id", "left").selectExpr(
        "run_id",
        "results",
        "passed",
        "passed / results AS pass_rate",
        "median_coverage",
        "mean_depth",
    )


def select_best_results(aligned_metrics: DataFrame) -> DataFrame:
    """Return each sample's best result, ranked by coverage and then depth, with the sample's result and run counts."""
    results = compute_result_means(
        aligned_metrics.filter("contains(raw_id, '_')")
    ).withColumn("sample_id", core_id())
    count_expr = F.count("*")
    best_per_run = latest(
        results,
        ["sample_id", "run_id"],
        [*MEASURES, *RESULT_KEY],
        [],
        count_expr.alias("results"),
    )
    total_exprs = F.sum("results").alias("results"), count_expr.alias("runs")
    best_per_sample = latest(
        best_per_run, ["sample_id"], [*MEASURES, *RESULT_KEY], [], *total_exprs
    )
    return cast_means_to_double(best_per_sample).select(
        "sample_id", *RESULT_KEY, *MEASURES, "results", "runs"
    )


def compute_read_level_gains(aligned_metrics: DataFrame) -> DataFrame:
    """Compare mean coverage for each pair of read levels, over the samples analysed at both.

    ``rescued`` counts the samples that pass only at the higher level.
    """
    sample_keys = ["run_id", "raw_id"]
    coverage_by_level = (
        aligned_metrics.filter("raw_id IS NOT NULL AND grp RLIKE '^[0-9]{1,9}k_'")
        .filter(is_number("coverage"))
        .groupBy(
            *sample_keys,
            F.expr("try_cast(substring_index(grp, 'k', 1) AS INT) AS level"),
        )
        .agg(exact_mean("coverage").alias("mean"))
        .withColumns(
            {
                "coverage": F.col("mean.value"),
                "passes": mean_meets_threshold("mean", PASSING_COVERAGE),
            }
        )
    )
    return (
        coverage_by_level.alias("low")
        .join(coverage_by_level.alias("high"), sample_keys)
        .filter("low.level < high.level")
        .groupBy(F.expr("low.level AS low_level"), F.expr("high.level AS high_level"))
        .agg(
            F.count("*").alias("pairs"),
            F.avg("low.coverage").alias("low_coverage"),
            F.avg("high.coverage").alias("high_coverage"),
            F.expr("count_if(high.passes AND NOT low.passes) AS rescued"),
        )
    )
