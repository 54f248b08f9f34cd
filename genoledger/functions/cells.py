"""Parse string cells into nulls, numbers, dates and lists.

Each ``cell`` argument is a column name. Malformed values parse to null instead of raising an error.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.functions.literals import literal, string_literals_sql

# Missing-value tokens written by tools and spreadsheets. "None" is treated as a regular string.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER = literal(r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,2})?\z")
_ISO_DATE = literal(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
_US_DATE = literal(r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z")


def null_if_missing_sql(cell: str) -> str:
    """Return SQL that replaces missing-value tokens with null and leaves other values unchanged."""
    return f"CASE WHEN {cell} NOT IN ({string_literals_sql(MISSING_TOKENS)}) THEN {cell} END"


def replace_missing_with_null(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace missing-value tokens with null in the given ``columns`` of ``df``."""
    select_exprs = (
        f"{null_if_missing_sql(name)} AS {name}" if name in columns else name
        for name in df.columns
    )
    return df.selectExpr(*select_exprs)


def is_number(cell: str) -> Column:
    """Return whether the whole cell is numeric. A plain cast would also accept ``12F``, ``NaN`` and padding spaces."""
    return F.expr(f"{cell} RLIKE {_NUMBER}")


def numeric_text_or_null(cell: str) -> Column:
    """Return the original string if it is numeric, otherwise null."""
    return F.expr(f"CASE WHEN {cell} RLIKE {_NUMBER} THEN {cell} END")


def number(cell: str) -> Column:
    """Parse the cell as a double."""
    return numeric_text_or_null(cell).cast("double")


def date(cell: str) -> Column:
    """Parse the cell as a date in ``yyyy-MM-dd`` or ``M/d/yyyy`` format."""
    return F.expr(f"""try_cast(CASE
            WHEN {cell} RLIKE {_ISO_DATE} THEN {cell}
            WHEN {cell} RLIKE {_US_DATE} THEN regexp_replace({cell}, {_US_DATE}, '$3-$1-$2')
        END AS DATE)""")


def list_items(cell: str) -> Column:
    """Split a comma-separated cell into a sorted array of distinct, non-empty items."""
    return F.expr(f"sort_array(array_distinct(array_remove(split({cell}, ','), '')))")


def has_items(cell: str) -> Column:
    """Return whether a comma-separated cell has any non-empty item, without splitting it."""
    return F.expr(f"{cell} RLIKE '[^,]'")


def is_assigned(lineage: str = "lineage") -> Column:
    """Return whether a lineage was assigned. The lineage caller writes ``None`` when it cannot assign one."""
    return F.expr(f"{lineage} IS NOT NULL AND {lineage} != 'None'")
