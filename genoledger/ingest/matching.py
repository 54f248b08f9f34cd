"""Skew-aware joins between tool output lines. Each join tiles only its own skewed keys.

A key's row count on either side of every join can be derived from its line count in each kind of file.
A single pass over the keys therefore finds the skewed keys for all joins, and only those keys are checkpointed.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.functions.ids import core_id, is_sample_id
from genoledger.operators.crowded_joins import tiled_skew_join
from genoledger.operators.reshape import union_all
from genoledger.operators.spreading import TILE_ROWS, with_join_hint
from genoledger.schema import GROUP, RESULT_KEY, HEADER_IDS, TOOL_KINDS
from genoledger.storage.workspace import checkpoint_with_metrics

_KEY_LEVELS = _RESULT, _RAW_ID_IN_GROUP, _SAMPLE_IN_RUN = (
    (*RESULT_KEY,),
    (*GROUP, "raw_id"),
    ("run_id", "sample_id"),
)


class JoinSpec(NamedTuple):
    """Join keys, join type and SQL for each side's rows per key, over the counts from :func:`_find_skewed_keys`."""

    keys: tuple[str, ...]
    how: str
    left_rows: str
    right_rows: str

    @property
    def is_crowded(self) -> Column:
        larger_side = f"greatest({self.left_rows}, {self.right_rows})"
        return F.expr(
            f"level = {_KEY_LEVELS.index(self.keys)} AND {larger_side} > {TILE_ROWS}"
        )


MEANS_JOIN = JoinSpec(_RESULT, "full", "cleaning", "1")
MUTATION_COUNTS_JOIN = JoinSpec(_RESULT, "full", "cleaning", "snp")
CLADE_LINEAGE_JOIN = JoinSpec(_RAW_ID_IN_GROUP, "full", "clade", "lineage")
METRICS_CALLS_JOIN = JoinSpec(_RAW_ID_IN_GROUP, "full", "metrics", "calls")
GENOME_FILES_JOIN = JoinSpec(_SAMPLE_IN_RUN, "inner", "records", "1")

_JOIN_SPECS = (
    MEANS_JOIN,
    MUTATION_COUNTS_JOIN,
    CLADE_LINEAGE_JOIN,
    METRICS_CALLS_JOIN,
    GENOME_FILES_JOIN,
)


class LineJoiner:
    """Joins DataFrames derived from tool ``lines``, which must have a ``kind`` and contain only the lines being loaded."""

    def __init__(self, lines: DataFrame):
        count_exprs = (F.count_if(spec.is_crowded) for spec in _JOIN_SPECS)
        self._crowded, counts = checkpoint_with_metrics(
            _find_skewed_keys(lines), *count_exprs
        )
        self._crowded_counts = dict(zip(_JOIN_SPECS, counts))

    @classmethod
    def of_tables(cls, lines_by_kind: Mapping[str, DataFrame]) -> LineJoiner:
        """Create a joiner from one line table per file kind."""
        return cls(
            union_all(
                lines.select(*RESULT_KEY, F.lit(kind).alias("kind"))
                for kind, lines in lines_by_kind.items()
            )
        )

    def join(self, left: DataFrame, right: DataFrame, spec: JoinSpec) -> DataFrame:
        """Join with skew handling. The result equals a plain Spark join, which is used directly if no key is skewed."""
        keys = list(spec.keys)
        num_skewed_keys = self._crowded_counts[spec]
        if not num_skewed_keys:
            return left.join(right, keys, spec.how)
        size_exprs = (
            f"{spec.left_rows} AS left_rows",
            f"{spec.right_rows} AS right_rows",
        )
        key_sizes = self._crowded.filter(spec.is_crowded).selectExpr(*keys, *size_exprs)
        return tiled_skew_join(
            left, right, keys, spec.how, with_join_hint(key_sizes, num_skewed_keys)
        )


def _find_skewed_keys(lines: DataFrame) -> DataFrame:
    """Return the result, raw id and sample keys with any row count above ``TILE_ROWS``, tagged by ``level``."""
    result_counts = (
        lines.filter(is_sample_id() & ~F.col("raw_id").isin(*HEADER_IDS))
        .groupBy(*_RESULT)
        .agg(
            *(
                F.count_if(F.col("kind") == kind.name).alias(kind.name)
                for kind in TOOL_KINDS
            )
        )
        .withColumn(
            "metrics",
            F.greatest(
                _full_join_row_count("cleaning", "snp"), F.least("aligned", F.lit(1))
            ),
        )
    )
    raw_id_counts = (
        result_counts.groupBy(*_RAW_ID_IN_GROUP)
        .agg(
            *(F.sum(column).alias(column) for column in ("metrics", "clade", "lineage"))
        )
        .withColumn("calls", _full_join_row_count("clade", "lineage"))
    )
    record_count = F.sum(_full_join_row_count("metrics", "calls")).alias("records")
    sample_counts = (
        raw_id_counts.withColumn("sample_id", core_id())
        .groupBy(*_SAMPLE_IN_RUN)
        .agg(record_count)
    )

    def filter_skewed(level: int, counts: DataFrame) -> DataFrame:
        max_count = F.greatest(F.lit(0), *counts.drop(*_KEY_LEVELS[level]).columns)
        return counts.filter(max_count > TILE_ROWS).withColumn("level", F.lit(level))

    return union_all(
        filter_skewed(level, counts)
        for level, counts in enumerate([result_counts, raw_id_counts, sample_counts])
    )


def _full_join_row_count(left_count: str, right_count: str) -> Column:
    """Return a key's row count after a full outer join, given the count column for each side."""
    return F.greatest(F.col(left_count) * F.col(right_count), left_count, right_count)
