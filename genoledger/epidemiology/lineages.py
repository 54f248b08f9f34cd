"""Lineage-clade concordance, lineage reassignments and lineage tree rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoledger.functions.cells import is_assigned
from genoledger.operators.ordering import with_previous_row, with_running_total
from genoledger.samples import CALL_ORDER, get_sample_calls
from genoledger.storage.workspace import checkpoint


def compute_clade_concordance(lineages: DataFrame, clades: DataFrame) -> DataFrame:
    """Compute the share of each lineage's samples in each clade, flagging the most common clade as ``usual``."""
    lineage_window = Window.partitionBy("lineage")
    counts = (
        lineages.join(clades, "sample_id")
        .groupBy("lineage", "clade")
        .agg(F.count("*").alias("samples"))
    )
    return counts.withColumns(
        {
            "share": F.col("samples") / F.sum("samples").over(lineage_window),
            "usual": F.row_number().over(
                lineage_window.orderBy(F.desc("samples"), "clade")
            )
            == 1,
        }
    )


def find_reassignments(lineage_calls: DataFrame) -> DataFrame:
    """Return the calls whose lineage differs from the sample's previous call.

    Calls are partitioned by sample and hour to avoid skew from samples that appear in every run, such as controls.
    """
    hour_expr = "unix_date(date(modified_at)) * 24 + hour(modified_at) AS hour"
    lag_columns = ["lineage", "pangolin_version"]
    calls = (
        get_sample_calls(lineage_calls)
        .filter(is_assigned())
        .selectExpr("sample_id", hour_expr, *CALL_ORDER, *lag_columns)
    )
    lagged_calls = with_previous_row(
        calls, ["sample_id"], ["hour"], CALL_ORDER, lag_columns
    )
    changes = checkpoint(lagged_calls.filter("lineage != previous.lineage"))
    return with_running_total(
        changes, ["sample_id"], ["hour"], CALL_ORDER, "change_no"
    ).selectExpr(
        "sample_id",
        "int(change_no) AS change_no",
        "modified_at AS changed_at",
        "previous.lineage AS old_lineage",
        "lineage AS new_lineage",
        "previous.pangolin_version AS old_version",
        "pangolin_version AS new_version",
        """CASE
            WHEN startswith(lineage, previous.lineage || '.') THEN 'refined'
            WHEN startswith(previous.lineage, lineage || '.') THEN 'coarsened'
            ELSE 'moved'
        END AS change_type""",
    )


def roll_up_lineage_tree(lineages: DataFrame) -> DataFrame:
    """Count samples per lineage tree node. Ancestors are prefixes of the dotted name, so no recursion is needed."""
    prefixes_expr = "transform(split(lineage, '[.]'), (part, place) -> substring_index(lineage, '.', place + 1))"
    return (
        lineages.groupBy("lineage")
        .count()
        .selectExpr("count AS samples", f"array_remove({prefixes_expr}, '') AS descent")
        .selectExpr("*", "posexplode(descent) AS (tree_depth, lineage)")
        .groupBy(
            "lineage", F.expr("get(descent, tree_depth - 1) AS parent"), "tree_depth"
        )
        .agg(
            F.expr(
                "sum(IF(tree_depth = size(descent) - 1, samples, 0)) AS own_samples"
            ),
            F.sum("samples").alias("total_samples"),
        )
    )
