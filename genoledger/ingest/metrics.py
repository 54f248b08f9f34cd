"""Combine the aligner's three metric files into rows per result.

The folder is part of every join key: one job processes all runs, but raw ids must only match within a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.aggregates import exact_mean, format_mean
from genoledger.functions.cells import is_number, numeric_text_or_null
from genoledger.functions.literals import string_literals_sql
from genoledger.ingest.matching import MEANS_JOIN, MUTATION_COUNTS_JOIN, LineJoiner
from genoledger.schema import FOLDER_KEY, RESULT_KEY, HEADER_IDS
from genoledger.sources.manifest import get_genbank_names

MEASURES = ("coverage", "average_depth")

IS_TITLE_LINE = f"raw_id IN ({string_literals_sql(HEADER_IDS)})"


def compute_result_means(aligned: DataFrame) -> DataFrame:
    """Compute ``read_lines`` and the exact mean of each measure per result, ignoring non-numeric values."""
    numeric_rows = aligned.filter("raw_id IS NOT NULL").withColumns(
        {name: numeric_text_or_null(name) for name in MEASURES}
    )
    mean_exprs = (exact_mean(name).alias(name) for name in MEASURES)
    return numeric_rows.groupBy(*RESULT_KEY).agg(
        F.count("*").alias("read_lines"), *mean_exprs
    )


def compute_paired_means(aligned: DataFrame) -> DataFrame:
    """Apply :func:`compute_result_means` for a load, nulling a measure in folders where it has any non-numeric text."""
    text_flags = {f"{name}_is_text": ~is_number(name) for name in MEASURES}
    folder_flags = (
        aligned.withColumns(text_flags)
        .filter(" OR ".join(text_flags))
        .groupBy(*FOLDER_KEY)
        .agg(*(F.bool_or(flag).alias(flag) for flag in text_flags))
    )
    mean_exprs = (
        f"CASE WHEN {name}_is_text IS NOT TRUE THEN {name} END AS {name}"
        for name in MEASURES
    )
    return (
        compute_result_means(aligned)
        .join(folder_flags, FOLDER_KEY, "left")
        .selectExpr(*RESULT_KEY, "read_lines", *mean_exprs)
    )


def cast_means_to_double(df: DataFrame) -> DataFrame:
    """Convert the mean of each measure to a double."""
    return df.withColumns({name: F.col(f"{name}.value") for name in MEASURES})


def format_means(df: DataFrame) -> DataFrame:
    """Format the mean of each measure as a string for storage."""
    return df.withColumns({name: format_mean(name) for name in MEASURES})


def combine_metrics(
    cleaning: DataFrame, means: DataFrame, snp: DataFrame, joiner: LineJoiner
) -> DataFrame:
    """Full outer join cleaning lines, alignment means and mutation counts on the result key.

    Duplicate ids fan out. ``cleaning_line`` and ``snp_line`` identify each combination, with 0 for a missing line.
    """
    cleaning = cleaning.filter(f"NOT {IS_TITLE_LINE}").withColumnRenamed(
        "line_no", "cleaning_line"
    )
    snp = snp.filter("raw_id IS NOT NULL").withColumnRenamed("line_no", "snp_line")
    joined = joiner.join(
        joiner.join(cleaning, means, MEANS_JOIN), snp, MUTATION_COUNTS_JOIN
    )
    return joined.fillna(0, ["cleaning_line", "snp_line"])


def with_provenance(metrics: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add the run id and the folder's GenBank file names (an empty string if there are none) to metric rows."""
    enriched = metrics.withColumn("cgs_number", F.col("run_id")).join(
        get_genbank_names(manifest), FOLDER_KEY, "left"
    )
    return enriched.fillna("", ["genbank_reference_file"])
