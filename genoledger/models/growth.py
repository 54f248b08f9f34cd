"""Estimate the relative growth rate of each lineage."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.functions import kernels

MAX_QUARTER_DAYS = 92


def fit_quarterly_growth(
    dated_lineages: DataFrame, min_samples: int = 3, prior_variance: float = 100.0
) -> DataFrame:
    """Fit a logistic curve per quarter and lineage to its share of samples over the weeks since the quarter began.

    A normal prior keeps both coefficients finite when a lineage accounts for every sample in part of the quarter. The
    likelihood depends only on daily counts, so each fit needs at most 92 hit counts and 92 trial counts.
    """
    daily_counts = (
        dated_lineages.withColumn("quarter_start", F.trunc("collected", "quarter"))
        .groupBy(
            "quarter_start",
            "lineage",
            F.datediff("collected", "quarter_start").alias("day"),
        )
        .count()
    )
    quarter_counts = (
        daily_counts.groupBy("quarter_start", "day")
        .agg(F.sum("count").alias("count"))
        .groupBy("quarter_start")
        .agg(F.sum("count").alias("quarter_samples"), _counts_by_day().alias("trials"))
    )
    lineage_counts = daily_counts.groupBy("quarter_start", "lineage").agg(
        F.sum("count").alias("samples"), _counts_by_day().alias("hits")
    )
    weeks = np.arange(MAX_QUARTER_DAYS) / 7

    @F.arrow_udf("array<double>")
    def fit(hits: pa.Array, trials: pa.Array) -> pa.Array:
        counts = (
            np.asarray(column.flatten(), float).reshape(len(column), -1)
            for column in (hits, trials)
        )
        return pa.array(
            [
                kernels.fit_logistic_line(weeks, *series, 1 / prior_variance)
                for series in zip(*counts)
            ]
        )

    return (
        lineage_counts.filter(f"samples >= {min_samples}")
        .join(quarter_counts, "quarter_start")
        .withColumn("line", fit("hits", "trials"))
        .selectExpr(
            "quarter_start",
            "lineage",
            "samples",
            "quarter_samples",
            "line[0] AS intercept",
            "line[1] AS weekly_growth",
        )
    )


def _counts_by_day() -> Column:
    counts = F.map_from_entries(F.collect_list(F.struct("day", "count")))
    return F.transform(
        F.expr(f"sequence(0, {MAX_QUARTER_DAYS - 1})"),
        lambda day: F.coalesce(counts[day], F.lit(0)),
    )
