"""Streaming jobs for variant, lineage and clade calls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.functions import kernels
from genoledger.functions.cells import number
from genoledger.functions.ids import is_sample_id
from genoledger.ingest.cells import CALL_ATTRIBUTES
from genoledger.operators.latest import latest
from genoledger.operators.reshape import melt, union_all
from genoledger.operators.spreading import TILE_ROWS, with_join_hint
from genoledger.samples import CALL_ORDER, extract_variant_calls, get_sample_calls
from genoledger.schema import GROUP, RESULT_KEY
from genoledger.storage.filesystem import FileSystem
from genoledger.storage.parts import MultipartTable
from genoledger.streaming.job import AggregatingJob, AppendingJob

MATCH_WINDOW_DAYS = 7

_JOIN_KEYS = [*GROUP, "raw_id"]
_CALLERS = ("lineage", "clade")
_PERIOD_DAYS = 56


class VariantCellLoad(AppendingJob):
    """Unpivots variant calls into cells, keyed by source location so that keys are independent of batching."""

    schema = "run_id string, grp string, folder string, raw_id string, line_no bigint, attr_id string, attr_val string"

    def _rows(self, stream: DataFrame) -> DataFrame:
        return melt(
            extract_variant_calls(stream), [*RESULT_KEY, "line_no"], CALL_ATTRIBUTES
        )

    def summary(self) -> DataFrame:
        """Return cell counts and min/max values per record and attribute.

        Spark uses sort-based aggregation for string min/max, so each task pre-aggregates to avoid sorting every row.
        """
        keys = [*GROUP, "raw_id", "attr_id"]
        schema_fields = [
            *(f"{key} string" for key in keys),
            "cells long, filled_cells long, lowest string, highest string",
        ]
        return (
            self.read()
            .select(*keys, "attr_val")
            .mapInArrow(
                partial(kernels.summarise_cells, keys=keys), ", ".join(schema_fields)
            )
            .repartition(*GROUP, "raw_id")
            .groupBy("raw_id", *GROUP, "attr_id")
            .agg(
                F.sum("cells").alias("cells"),
                F.sum("filled_cells").alias("filled_cells"),
                F.min("lowest").alias("lowest"),
                F.max("highest").alias("highest"),
            )
            .select(*keys, "cells", "filled_cells", "lowest", "highest")
        )


class DailyCallQuality(AggregatingJob):
    """Aggregates total, minor and unreadable call counts and mean read depth per day and gene."""

    schema = """call_day date, feature string, calls bigint, minor_calls bigint, unreadable_calls bigint,
        mean_depth double"""
    keys = ["call_day", "feature"]

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            extract_variant_calls(stream)
            .groupBy(F.to_date("modified_at").alias("call_day"), "feature")
            .agg(
                F.count("*").alias("calls"),
                F.expr("count_if(NOT consensus) AS minor_calls"),
                F.expr("count_if(consensus IS NULL) AS unreadable_calls"),
                F.avg(number("read_depth")).alias("mean_depth"),
            )
        )


class LineageCladeMatch(AppendingJob):
    """Joins lineage and clade calls that share a group and raw ID and were written within a week of each other.

    The join key includes an eight-week time bucket, which spreads each key's state across partitions over time.
    Skewed keys detected by :meth:`expect` are also salted into tiles, and each pair of tiles is joined independently.
    """

    schema = """run_id string, grp string, raw_id string, lineage string, clade string, lineage_at timestamp_ntz,
        clade_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema_fields = [
            *(f"{key} string" for key in _JOIN_KEYS),
            *(f"{caller}_tiles bigint" for caller in _CALLERS),
        ]
        self._tiles = MultipartTable(
            spark, f"{self.folder}/tiles", ", ".join(schema_fields)
        )

    def expect(
        self,
        lineage_calls: DataFrame,
        clade_calls: DataFrame,
        rows_per_tile: int = TILE_ROWS,
    ) -> None:
        """Compute and store tile counts for skewed keys from existing calls.

        This is a no-op once a checkpoint exists, because streaming state cannot be repartitioned.
        """
        if FileSystem(self.spark, self.folder).exists(f"{self.folder}/checkpoint"):
            return
        sides = zip((lineage_calls, clade_calls), _CALLERS)
        calls = union_all(
            df.filter(is_sample_id()).selectExpr(*_JOIN_KEYS, f"1 AS {name}")
            for df, name in sides
        )
        tile_counts = (
            F.expr(
                f"greatest(ceil(count({name}) / {rows_per_tile}), 1) AS {name}_tiles"
            )
            for name in _CALLERS
        )
        skewed_keys = (
            calls.groupBy(*_JOIN_KEYS)
            .agg(*tile_counts)
            .filter("lineage_tiles * clade_tiles > 1")
        )
        self._tiles.replace(skewed_keys, "expected")

    def _rows(self, lineage_calls: DataFrame, clade_calls: DataFrame) -> DataFrame:
        skewed_key_count = self._tiles.read().count()

        def salt_calls(
            calls: DataFrame, side: str, other_side: str, window_days: int
        ) -> DataFrame:
            """Hash each call to a tile, then replicate it across the other side's tiles and the periods in its window."""
            day_expr = "unix_date(date(modified_at))"
            period_bounds = (
                f"floor(({day_expr} + {offset}) / {_PERIOD_DAYS})"
                for offset in (-window_days, window_days)
            )
            return (
                calls.filter(is_sample_id())
                .join(
                    with_join_hint(self._tiles.read(), skewed_key_count),
                    _JOIN_KEYS,
                    "left",
                )
                .withColumn(
                    "period", F.expr(f"explode(sequence({', '.join(period_bounds)}))")
                )
                .selectExpr(
                    *_JOIN_KEYS,
                    "period",
                    f"pmod(xxhash64(folder, file_name, line_no), coalesce({side}_tiles, 1)) AS {side}_tile",
                    f"explode(sequence(0L, coalesce({other_side}_tiles, 1) - 1)) AS {other_side}_tile",
                    side,
                    f"modified_at AS {side}_at",
                )
            )

        salted_keys = [*_JOIN_KEYS, "period", "lineage_tile", "clade_tile"]
        return (
            salt_calls(lineage_calls, "lineage", "clade", 0)
            .join(
                salt_calls(clade_calls, "clade", "lineage", MATCH_WINDOW_DAYS),
                salted_keys,
            )
            .filter(f"abs(lineage_at - clade_at) <= INTERVAL {MATCH_WINDOW_DAYS} DAYS")
            .select(*_JOIN_KEYS, "lineage", "clade", "lineage_at", "clade_at")
        )


class CurrentLineage(AggregatingJob):
    """Tracks the latest lineage call per sample. Late-arriving calls are counted but never overwrite newer ones."""

    schema = """sample_id string, run_id string, lineage string, pangolin_version string, modified_at timestamp_ntz,
        calls_seen bigint"""
    keys = ["sample_id"]

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        call_count = F.count("*").alias("calls_seen")
        return latest(
            get_sample_calls(stream),
            self.keys,
            CALL_ORDER,
            ["lineage", "pangolin_version"],
            call_count,
        )
