"""Aggregate lineages and clades by week, location and vaccination status.

Samples are pre-aggregated into counts before window functions run, so window size depends on the number of lineages,
sites and weeks rather than the number of samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoledger.functions.cells import date
from genoledger.samples import get_collection_metadata, get_latest_sheet_rows

SITE_COLUMNS = ["state_code_if_conus", "military_installation", "dmis_facility_name"]

DAYS_TO_FULL_PROTECTION = 14


def compute_weekly_shares(dated_lineages: DataFrame) -> DataFrame:
    """Compute each lineage's share of samples per week and over the rolling four weeks ending with that week."""
    week_window = Window.partitionBy("week_start")
    return (
        dated_lineages.groupBy(F.trunc("collected", "week").alias("monday"), "lineage")
        .count()
        .selectExpr("*", "explode(sequence(0, 3)) AS weeks_later")
        .groupBy(F.expr("date_add(monday, 7 * weeks_later) AS week_start"), "lineage")
        .agg(
            F.expr("sum(count) FILTER (WHERE weeks_later = 0) AS samples"),
            F.sum("count").alias("recent"),
        )
        .select(
            "week_start",
            "lineage",
            "samples",
            (F.col("samples") / F.sum("samples").over(week_window)).alias("share"),
            (F.col("recent") / F.sum("recent").over(week_window)).alias(
                "share_four_weeks"
            ),
        )
        .filter("samples IS NOT NULL")
    )


def compute_arrivals_by_state(dated_lineages: DataFrame) -> DataFrame:
    """Compute the first and last collection date per lineage and state, and the lag behind the earliest state."""
    arrival_window = Window.partitionBy("lineage").orderBy("first_date")
    return (
        dated_lineages.groupBy(
            "lineage", F.expr("coalesce(state_code_if_conus, 'abroad') AS state_code")
        )
        .agg(
            F.count("*").alias("samples"),
            F.min("collected").alias("first_date"),
            F.max("collected").alias("last_date"),
            F.expr("min(struct(collected, sample_id)).sample_id AS first_sample"),
        )
        .withColumns(
            {
                "days_behind": F.datediff(
                    "first_date", F.min("first_date").over(arrival_window)
                ),
                "arrival_rank": F.rank().over(arrival_window),
            }
        )
    )


def roll_up_site_totals(metadata_sheet: DataFrame, lineages: DataFrame) -> DataFrame:
    """Count submitted and typed samples per facility (level 3), installation (2), state (1) and overall (0)."""
    return (
        get_latest_sheet_rows(metadata_sheet, *SITE_COLUMNS)
        .filter("sample_id != ''")
        .join(lineages, "sample_id", "left")
        .groupBy(*SITE_COLUMNS, "lineage")
        .count()
        .rollup(*SITE_COLUMNS)
        .agg(
            F.expr(f"{len(SITE_COLUMNS)} - bit_count(grouping_id()) AS site_level"),
            F.sum("count").alias("samples"),
            F.expr("sum(IF(lineage IS NULL, 0, count)) AS typed_samples"),
            F.count_distinct("lineage").alias("lineages"),
        )
        .filter("samples > 0")
        .select("site_level", *SITE_COLUMNS, "samples", "typed_samples", "lineages")
    )


def count_infections_by_vaccination(
    metadata_sheet: DataFrame, clades: DataFrame
) -> DataFrame:
    """Count total and symptomatic infections by clade, vaccine and vaccination status as of the collection date."""
    dose_columns = {
        "first_dose": "first_vaccination_date",
        "second_dose": "second_vaccination_date",
    }
    status_expr = f"""CASE
        WHEN datediff(collected, second_dose) >= {DAYS_TO_FULL_PROTECTION} THEN 'full'
        WHEN least(first_dose, second_dose) <= collected THEN 'partial'
        WHEN first_dose > collected OR vaccine_type = 'None' THEN 'unvaccinated'
        ELSE 'unknown'
    END AS status"""
    return (
        get_collection_metadata(
            metadata_sheet, "vaccine_type", "symptom_status", *dose_columns.values()
        )
        .filter("collected IS NOT NULL")
        .withColumns({dose: date(column) for dose, column in dose_columns.items()})
        .join(clades, "sample_id")
        .groupBy("clade", "vaccine_type", F.expr(status_expr))
        .agg(
            F.count("*").alias("samples"),
            F.expr("count_if(symptom_status = 'Yes') AS symptomatic"),
        )
        .withColumn(
            "share",
            F.col("samples") / F.sum("samples").over(Window.partitionBy("clade")),
        )
    )
