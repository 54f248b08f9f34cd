"""Find invalid and conflicting values in the manually maintained sheets and the records loaded from them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.cells import date, number
from genoledger.functions.ids import sheet_id
from genoledger.operators.reshape import collect_cells, record_values, union_all
from genoledger.reports.assembly import REPORT_ROW
from genoledger.reports.records import is_report_cell, filter_table_cells, pivot_records
from genoledger.schema import RECORD_KEY

MAX_AGE = 120

_NUMERIC_COLUMNS = ("age", "ct_value")

# Maps each date column to the date column it must not precede.
_DATE_ORDER_CONSTRAINTS = {
    "sequencing_date": "date_arrived",
    "analysis_date": "sequencing_date",
    "second_vaccination_date": "first_vaccination_date",
}


def find_invalid_cells(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Validate the given sheets and return one row per cell and rule violation."""
    return union_all(
        violations.selectExpr(
            f"'{name}' AS sheet", "line_no", "column_name", "problem", "cell"
        )
        for name, sheet in sheets.items()
        for violations in (_find_row_violations(sheet), _find_duplicate_ids(sheet))
    )


def _find_row_violations(sheet: DataFrame) -> DataFrame:
    date_columns = [column for column in sheet.columns if "date" in column]
    numeric_columns = [column for column in sheet.columns if column in _NUMERIC_COLUMNS]
    parsers = {
        "sample_id": sheet_id,
        **dict.fromkeys(date_columns, date),
        **dict.fromkeys(numeric_columns, number),
    }
    rules = [
        f"'{column}', '{problem}', {column}, {predicate}"
        for column, problem, predicate in _iter_validation_rules(
            date_columns, numeric_columns
        )
    ]
    return (
        sheet.withColumns(
            {f"parsed_{column}": parse(column) for column, parse in parsers.items()}
        )
        .selectExpr(
            "line_no",
            f"stack({len(rules)}, {', '.join(rules)}) AS (column_name, problem, cell, applies)",
        )
        .filter("applies")
    )


def _iter_validation_rules(
    date_columns: list[str], numeric_columns: list[str]
) -> Iterator[tuple[str, str, str]]:
    """Yield ``(column, problem, predicate)`` rules. Each SQL predicate flags invalid raw or ``parsed_`` values."""
    yield "sample_id", "no_id", "coalesce(parsed_sample_id, '') = ''"
    yield "sample_id", "altered_id", "parsed_sample_id NOT IN ('', sample_id)"
    for column in date_columns:
        yield column, "bad_date", f"{column} IS NOT NULL AND parsed_{column} IS NULL"
        if column in _DATE_ORDER_CONSTRAINTS:
            yield column, "too_early", f"parsed_{column} < parsed_{_DATE_ORDER_CONSTRAINTS[column]}"
    for column in numeric_columns:
        yield column, "bad_number", f"{column} IS NOT NULL AND parsed_{column} IS NULL"
    if "age" in numeric_columns:
        yield "age", "out_of_range", f"parsed_age < 0 OR parsed_age > {MAX_AGE}"


def _find_duplicate_ids(sheet: DataFrame) -> DataFrame:
    ids = sheet.select(
        "line_no", F.col("sample_id").alias("cell"), sheet_id().alias("id")
    ).filter("id != ''")
    id_counts = ids.groupBy("id").agg(
        F.min("line_no").alias("first_line"), F.count("*").alias("lines")
    )
    return (
        ids.join(id_counts.filter("lines > 1"), "id")
        .filter("line_no > first_line")
        .selectExpr(
            "line_no", "'sample_id' AS column_name", "'repeated_id' AS problem", "cell"
        )
    )


def find_conflicting_values(cells: DataFrame) -> DataFrame:
    """Return conflicting lineages, clades and sheet values in the stored records of each run and sample.

    Sheet values are aggregated once per sample before being joined to that sample's runs.
    """
    columns = [*REPORT_ROW, "lineage", "clade"]
    samples = (
        pivot_records(cells.filter(is_report_cell("analysis", columns)), columns)
        .dropna(subset=REPORT_ROW)
        .groupBy(*REPORT_ROW)
        .agg(
            F.collect_set("lineage").alias("lineages"),
            F.collect_set("clade").alias("clades"),
        )
    )
    analysis_values = samples.selectExpr(
        *REPORT_ROW,
        "'analysis' AS store_name",
        "stack(2, 'Lineage', lineages, 'clade', clades) AS (attr_id, found)",
    )
    metadata_cells = filter_table_cells(cells, "metadata").filter(
        "attr_id NOT IN ('TIMESTAMP', 'FileName') AND attr_val IS NOT NULL"
    )
    metadata_values = (
        collect_cells(metadata_cells, RECORD_KEY, None)
        .select(record_values().alias("record"))
        .selectExpr(
            "record['SAMPLE_ID'] AS sample_id", "explode(record) AS (attr_id, value)"
        )
        .filter("sample_id IS NOT NULL")
        .groupBy("sample_id", "attr_id")
        .agg(F.collect_set("value").alias("found"))
        .join(samples.selectExpr(*REPORT_ROW, "'metadata' AS store_name"), "sample_id")
    )
    return (
        analysis_values.unionByName(metadata_values)
        .withColumns(
            {"value_count": F.size("found"), "value_list": F.sort_array("found")}
        )
        .filter("value_count > 1")
        .drop("found")
    )
