"""Validate the structure of delivered table files before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.literals import string_literals_sql
from genoledger.schema import TABLE_KINDS, FileKind
from genoledger.sources.byte_ranges import RANGE_BYTES, as_one_piece
from genoledger.sources.delimited import (
    FILE,
    USABLE_SQL,
    opened,
    per_kind_sql,
    widths_sql,
    with_header,
)
from genoledger.sources.manifest import filter_by_kinds

_EXPECTED_HEADERS = per_kind_sql(
    lambda kind: f"array({string_literals_sql(kind.headers.values())})"
)
_LINE_COUNTS = {
    "data_lines": "widths",
    "short_lines": "filter(widths, width -> width < size(header))",
    "long_lines": "filter(widths, width -> width > size(header))",
}


def check_files(
    manifest: DataFrame,
    kinds: Sequence[FileKind] = TABLE_KINDS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return each table file's line and column counts, with its most severe issue as ``status``.

    The manifest may contain file contents or only list paths. Files up to ``range_bytes`` are checked whole;
    larger files are split into chunks that are counted in parallel.
    """
    size_source = "file_bytes" if "file_bytes" in manifest.columns else "size_bytes"
    is_large = (
        F.length(size_source) if size_source == "file_bytes" else F.col(size_source)
    ) > range_bytes
    files = filter_by_kinds(manifest, kinds).select(*FILE, size_source)
    chunk_stats = _profile_chunks(
        opened(files.filter(is_large), kinds, range_bytes), kinds
    )
    large_file_stats = chunk_stats.groupBy("file_path", "kind", "header").agg(
        *(F.sum(name).alias(name) for name in _LINE_COUNTS)
    )
    return (
        _profile_chunks(as_one_piece(files.filter(~is_large)), kinds)
        .unionByName(large_file_stats)
        .selectExpr(
            "file_path",
            "kind",
            "size(header) AS header_cells",
            *_LINE_COUNTS,
            f"size(array_except({_EXPECTED_HEADERS}, header)) AS absent_columns",
            f"{USABLE_SQL} AS usable",
        )
        .selectExpr(
            "* EXCEPT (usable)",
            """CASE
                WHEN header_cells = 0 THEN 'empty'
                WHEN NOT usable THEN 'no_key'
                WHEN short_lines + long_lines > 0 THEN 'ragged'
                WHEN absent_columns > 0 THEN 'incomplete'
                ELSE 'ok'
            END AS status""",
        )
    )


def _profile_chunks(chunks: DataFrame, kinds: Sequence[FileKind]) -> DataFrame:
    """Return each chunk's ``header`` and data line counts: total, and with fewer or more fields than the header."""
    line_widths = with_header(chunks, kinds).selectExpr(
        "file_path", "kind", "header", f"{widths_sql(kinds)} AS widths"
    )
    count_exprs = (
        f"bigint(size({lines_sql})) AS {name}"
        for name, lines_sql in _LINE_COUNTS.items()
    )
    return line_widths.selectExpr("* EXCEPT (widths)", *count_exprs)


def summarize_header_layouts(manifest: DataFrame) -> DataFrame:
    """Return one row per file kind and header layout, with first and last seen times and added or missing columns."""
    return (
        with_header(filter_by_kinds(manifest, TABLE_KINDS))
        .filter("size(header) > 0")
        .groupBy("kind", F.array_join("header", "|").alias("layout"))
        .agg(
            F.count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
            F.min("header").alias("header"),
        )
        .selectExpr(
            "* EXCEPT (header)",
            f"array_join(sort_array(array_except(header, {_EXPECTED_HEADERS})), '|') AS added",
            f"array_join(sort_array(array_except({_EXPECTED_HEADERS}, header)), '|') AS absent",
        )
    )
