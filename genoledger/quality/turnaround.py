"""Laboratory turnaround time metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoledger.functions.cells import date
from genoledger.samples import get_collection_metadata, get_latest_sheet_rows

# Maps each stage to its start and end date columns.
STAGES = {
    "transport": ("collected", "date_arrived"),
    "queue": ("date_arrived", "sequencing_date"),
    "analysis": ("sequencing_date", "analysis_date"),
    "total": ("collected", "analysis_date"),
}


def compute_monthly_turnaround(
    metadata_sheet: DataFrame, assigned_sheet: DataFrame
) -> DataFrame:
    """Compute the mean, median and 90th percentile duration in days for each analysis month and stage.

    The percentiles are exact. They are computed from a histogram of durations, which stays small because whole-day
    durations have low cardinality.
    """
    date_columns = ["date_arrived", "sequencing_date", "analysis_date"]
    durations_sql = ", ".join(
        f"'{stage}', datediff({end}, {start})" for stage, (start, end) in STAGES.items()
    )
    month_stage_window = Window.partitionBy("month_start", "stage")
    sample_count = F.sum("samples")
    return (
        get_latest_sheet_rows(assigned_sheet, *date_columns)
        .withColumns({column: date(column) for column in date_columns})
        .filter("sample_id != '' AND analysis_date IS NOT NULL")
        .join(get_collection_metadata(metadata_sheet), "sample_id", "left")
        .selectExpr(
            "analysis_date", f"stack({len(STAGES)}, {durations_sql}) AS (stage, days)"
        )
        .filter("days >= 0")
        .groupBy(
            F.trunc("analysis_date", "month").alias("month_start"), "stage", "days"
        )
        .agg(F.count("*").alias("samples"))
        .withColumns(
            {
                "so_far": sample_count.over(month_stage_window.orderBy("days")),
                "total": sample_count.over(month_stage_window),
            }
        )
        .groupBy("month_start", "stage")
        .agg(
            sample_count.alias("samples"),
            F.expr("sum(days * samples) / sum(samples) AS mean_days"),
            F.expr(
                "min(days) FILTER (WHERE 100 * so_far >= 50 * total) AS median_days"
            ),
            F.expr("min(days) FILTER (WHERE 100 * so_far >= 90 * total) AS p90_days"),
        )
    )
