"""Compare the loads of runs that were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.aggregates import distinct_values_sql
from genoledger.operators.reshape import collect_cells, record_values
from genoledger.reports.records import is_report_cell, rename_legacy_attributes
from genoledger.schema import RECORD_KEY
from genoledger.storage.workspace import checkpoint

_SIDES = ("base", "other")
_COMPARISON_KEY = ["cgs_number", "base_load", "other_load", "sample_id"]


def diff_loads(cells: DataFrame) -> DataFrame:
    """Compare each sample's analysis attributes between a run's base load (lowest id) and each of its reloads.

    ``differing`` lists the attributes whose distinct values differ, or is null if the loads match. If a sample is
    missing from one load, all its attributes differ. Legacy attribute names are mapped to their current names, as in
    the reports. Only records from the compared loads are pivoted.
    """
    analysis_cells = rename_legacy_attributes(
        cells.filter("store_name = 'analysis' AND attr_val IS NOT NULL")
    )
    run_cells = cells.filter(is_report_cell("analysis", ["cgs_number"]))
    load_runs = run_cells.selectExpr("attr_val AS cgs_number", "file_id AS other_load")
    base_loads = load_runs.groupBy("cgs_number").agg(
        F.min("other_load").alias("base_load")
    )
    comparisons = checkpoint(
        load_runs.distinct()
        .join(base_loads, "cgs_number")
        .filter("other_load != base_load")
        .selectExpr("*", "explode(array(base_load, other_load)) AS file_id")
    )
    return (
        collect_cells(
            analysis_cells.join(comparisons, "file_id", "left_semi"), RECORD_KEY, None
        )
        .select("file_id", record_values().alias("record"))
        .selectExpr(
            "*",
            "record['CGS_Number'] AS cgs_number",
            "record['SAMPLE_ID'] AS sample_id",
        )
        .join(comparisons, ["cgs_number", "file_id"])
        .selectExpr("*", "explode(record) AS (attr_id, value)")
        .withColumns(
            {side: F.expr(f"IF(file_id = {side}_load, value, NULL)") for side in _SIDES}
        )
        .groupBy(*_COMPARISON_KEY, "attr_id")
        .agg(
            *(F.expr(f"{distinct_values_sql(side)} AS {side}_value") for side in _SIDES)
        )
        .withColumn(
            "attr_id",
            F.expr("IF(base_value IS DISTINCT FROM other_value, attr_id, NULL)"),
        )
        .groupBy(*_COMPARISON_KEY)
        .agg(F.expr(distinct_values_sql("attr_id")).alias("differing"))
    )
