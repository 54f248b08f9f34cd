"""Profile the store's loads and attributes and audit them for data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.aggregates import distinct_values_sql
from genoledger.functions.cells import date, is_number
from genoledger.schema import RECORD_KEY, STORE_TABLES

# 2**14 registers give a standard error of 0.8 percent in 16 kB per sketch.
_SKETCH_BITS = 14


def load_sizes(cells: DataFrame) -> DataFrame:
    """Return record counts, cell counts and row id ranges per table and load. A single table may omit ``store_name``."""
    table_key = ["store_name"] if "store_name" in cells.columns else []
    return (
        cells.groupBy(*table_key, *RECORD_KEY)
        .agg(F.count("*").alias("cells"), F.count("attr_val").alias("filled_cells"))
        .groupBy(*table_key, "file_id")
        .agg(
            F.count("*").alias("records"),
            F.sum("cells").alias("cells"),
            F.sum("filled_cells").alias("filled_cells"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )


def count_cells_by_sample(cells: DataFrame) -> DataFrame:
    """Count non-null cells per table, sample, attribute and value. Assumes variant calls have a ``rec_no``."""
    join_key = ["store_name", *RECORD_KEY, "rec_no"]
    non_null_cells = cells.filter("attr_val IS NOT NULL").fillna(0, ["rec_no"])
    samples = non_null_cells.filter("attr_id = 'SAMPLE_ID'").selectExpr(
        *join_key, "attr_val AS sample_id"
    )
    return (
        non_null_cells.join(samples, join_key, "left")
        .groupBy("store_name", "sample_id", "attr_id", "attr_val")
        .agg(F.count("*").alias("cells"))
    )


def get_next_row_ids(cells: DataFrame) -> DataFrame:
    """Return each load's next available row id in the analysis and variants tables."""
    return cells.groupBy("file_id").agg(
        *(
            F.expr(
                f"coalesce(max(row_id) FILTER (WHERE store_name = '{table}'), 0) + 1 AS next_{table}_row_id"
            )
            for table in ("analysis", "variants")
        )
    )


def audit_loads(cells: DataFrame) -> DataFrame:
    """Check each load id for signs of an incomplete load, an id collision or a reloaded run."""
    # Only metadata is checked for duplicate attributes, so other records aggregate to one row before the shuffle.
    metadata_attribute = F.expr(
        "IF(store_name = 'metadata', attr_id, NULL) AS searched"
    )
    record_counts = (
        cells.groupBy("store_name", *RECORD_KEY, metadata_attribute)
        .count()
        .groupBy("store_name", *RECORD_KEY)
        .agg(F.expr("bool_or(searched IS NOT NULL AND count > 1) AS merged"))
        .groupBy("file_id")
        .agg(
            *(
                F.expr(f"count_if(store_name = '{table}') AS {table}_records")
                for table in STORE_TABLES
            ),
            F.count_if("merged").alias("merged_records"),
        )
    )

    def get_distinct_values(table: str, attribute: str, alias: str) -> DataFrame:
        predicate = f"store_name = '{table}' AND attr_id = '{attribute}' AND attr_val IS NOT NULL"
        return (
            cells.filter(predicate)
            .selectExpr("file_id", f"attr_val AS {alias}")
            .distinct()
        )

    timestamp_counts = (
        get_distinct_values("metadata", "TIMESTAMP", "stamp")
        .groupBy("file_id")
        .agg(F.count("*").alias("load_times"))
    )
    load_runs = get_distinct_values("analysis", "CGS_Number", "run")
    run_summary = (
        load_runs.join(load_runs.groupBy("run").agg(F.count("*").alias("loads")), "run")
        .groupBy("file_id")
        .agg(
            F.expr(f"{distinct_values_sql('run')} AS runs"),
            F.expr("max(loads) > 1 AS reloaded"),
        )
    )
    count_columns = [f"{table}_records" for table in STORE_TABLES]
    return (
        record_counts.join(run_summary, "file_id", "left")
        .join(timestamp_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            *count_columns,
            f"least({', '.join(count_columns)}) = 0 AS incomplete",
            "runs",
            "coalesce(load_times, 0) AS load_times",
            "merged_records",
            "coalesce(reloaded, false) AS reloaded",
        )
    )


def describe_attributes(cells: DataFrame) -> DataFrame:
    """Profile each table's attributes: occurrence counts, completeness and inferred value type.

    Counts roll up from records to loads to attributes, which yields distinct counts without duplicating input rows.
    Row ids are tracked in 64-bit bitmaps so that they are also partially aggregated before the first shuffle.
    """
    attribute_key = ["store_name", "attr_id"]
    count_columns = ["records", "cells", "filled_cells", "number_cells", "date_cells"]
    rollup_exprs = [
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("longest").alias("longest"),
    ]
    return (
        cells.groupBy(*attribute_key, "file_id", F.shiftright("row_id", 6))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1L, int(row_id & 63)))) AS records"),
            F.count("*").alias("cells"),
            F.count("attr_val").alias("filled_cells"),
            F.count_if(is_number("attr_val")).alias("number_cells"),
            F.count(date("attr_val")).alias("date_cells"),
            F.max(F.length("attr_val")).alias("longest"),
        )
        .groupBy(*attribute_key, "file_id")
        .agg(*rollup_exprs)
        .groupBy(*attribute_key)
        .agg(F.count("*").alias("loads"), *rollup_exprs)
        .selectExpr(
            "*",
            """CASE filled_cells
                WHEN 0 THEN 'empty' WHEN number_cells THEN 'number' WHEN date_cells THEN 'date' ELSE 'text'
            END AS value_type""",
        )
    )


def estimate_distinct_values(cells: DataFrame) -> DataFrame:
    """Estimate cardinality per attribute and per table (null ``attr_id``) in a single scan, using HyperLogLog.

    Only sketches are shuffled, and a table's sketch is the union of its attribute sketches.
    """
    # Hash the values first because the sketch ignores empty strings.
    sketch_sql = f"hll_sketch_agg(IF(attr_val IS NULL, NULL, xxhash64(attr_val)), {_SKETCH_BITS}) AS sketch"
    return (
        cells.groupBy("store_name", "attr_id")
        .agg(F.count("attr_val").alias("filled_cells"), F.expr(sketch_sql))
        .groupingSets(
            [["store_name", "attr_id"], ["store_name"]], "store_name", "attr_id"
        )
        .agg(
            F.sum("filled_cells").alias("filled_cells"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
        )
    )


def compute_record_sizes(cells: DataFrame) -> DataFrame:
    """Return each stored record's sample ids, total cell count and non-null cell count."""
    return (
        cells.withColumn(
            "sample_id", F.expr("CASE WHEN attr_id = 'SAMPLE_ID' THEN attr_val END")
        )
        # Collecting a set sorts its input, so pre-aggregate the cells to roughly one row per record.
        .groupBy("store_name", *RECORD_KEY, "sample_id")
        .agg(F.count("*").alias("cells"), F.count("attr_val").alias("filled_cells"))
        .groupBy("store_name", *RECORD_KEY)
        .agg(
            F.expr(distinct_values_sql("sample_id")),
            F.sum("cells"),
            F.sum("filled_cells"),
        )
        .toDF("store_name", *RECORD_KEY, "sample_id", "cells", "filled_cells")
    )
