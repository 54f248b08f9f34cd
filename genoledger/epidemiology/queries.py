"""Queries that compute lineage and clade statistics from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoledger.epidemiology.lineages import (
    compute_clade_concordance,
    find_reassignments,
    roll_up_lineage_tree,
)
from genoledger.epidemiology.trends import (
    compute_arrivals_by_state,
    count_infections_by_vaccination,
    roll_up_site_totals,
    compute_weekly_shares,
)
from genoledger.samples import clades, get_dated_lineages, lineages
from genoledger.sources.tables import LabTables


def lineage_clade_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clade distribution of each lineage, to cross-check the lineage and clade callers."""
    tables = LabTables(spark, data_dir)
    return compute_clade_concordance(
        lineages(tables.lineage_calls), clades(tables.clade_calls)
    )


def lineage_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's lineage changes between calls, so that issued reports can be corrected."""
    return find_reassignments(LabTables(spark, data_dir).lineage_calls)


def lineage_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per lineage, with and without its descendants."""
    return roll_up_lineage_tree(lineages(LabTables(spark, data_dir).lineage_calls))


def weekly_lineage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lineage's share of samples by week."""
    tables = LabTables(spark, data_dir)
    return compute_weekly_shares(
        get_dated_lineages(tables.lineage_calls, tables.metadata_sheet)
    )


def lineage_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and order in which each lineage first appeared in each state."""
    tables = LabTables(spark, data_dir)
    return compute_arrivals_by_state(
        get_dated_lineages(
            tables.lineage_calls, tables.metadata_sheet, "state_code_if_conus"
        )
    )


def site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submitted and typed samples per facility, with subtotals per installation and state."""
    tables = LabTables(spark, data_dir)
    return roll_up_site_totals(tables.metadata_sheet, lineages(tables.lineage_calls))


def vaccine_breakthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count infections by clade, vaccine and vaccination status."""
    tables = LabTables(spark, data_dir)
    return count_infections_by_vaccination(
        tables.metadata_sheet, clades(tables.clade_calls)
    )
