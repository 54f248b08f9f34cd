"""Streaming jobs that monitor the file listing to detect when a folder or run is ready to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoledger.schema import FOLDER_KEY, TOOL_KINDS, get_kind_names
from genoledger.sources.manifest import classify_files, filter_by_kinds
from genoledger.streaming.job import AggregatingJob

SESSION_GAP_HOURS = 6


class FolderReadiness(AggregatingJob):
    """Tracks how many of the five tool file types each folder contains and when it first became complete."""

    schema = """run_id string, grp string, folder string, kinds int, first_at timestamp_ntz, ready_at timestamp_ntz,
        wait_seconds bigint"""
    keys = FOLDER_KEY

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        arrival_exprs = ", ".join(
            f"min(modified_at) FILTER (WHERE kind = '{name}')"
            for name in get_kind_names(TOOL_KINDS)
        )
        return (
            filter_by_kinds(classify_files(stream), TOOL_KINDS)
            .groupBy(*FOLDER_KEY)
            .agg(F.expr(f"array_compact(array({arrival_exprs})) AS arrivals"))
            .selectExpr(
                *FOLDER_KEY,
                "size(arrivals) AS kinds",
                "array_min(arrivals) AS first_at",
                f"IF(size(arrivals) = {len(TOOL_KINDS)}, array_max(arrivals), NULL) AS ready_at",
            )
            .selectExpr(
                "*", "(ready_at - first_at) DIV INTERVAL 1 SECOND AS wait_seconds"
            )
        )


class CopySessions(AggregatingJob):
    """Sessionizes each run's file writes, starting a new session after more than six hours of inactivity.

    Native session windows require a watermark and shuffle all of a run's files to one task. Instead, the stream
    aggregates files into six-hour tumbling windows, which cannot contain a session gap, and the few windows per run
    are merged at read time. A late-arriving file can therefore merge two sessions without any retractions.
    """

    schema = """run_id string, day date, slot bigint, started_at timestamp_ntz, ended_at timestamp_ntz, files bigint,
        total_bytes bigint"""
    keys = ["run_id", "day", "slot"]

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            classify_files(stream)
            .filter("run_id IS NOT NULL")
            .selectExpr(
                "*",
                "date(modified_at) AS day",
                f"hour(modified_at) DIV {SESSION_GAP_HOURS} AS slot",
            )
            .groupBy(*self.keys)
            .agg(
                F.min("modified_at").alias("started_at"),
                F.max("modified_at").alias("ended_at"),
                F.count("*").alias("files"),
                F.sum("size_bytes").alias("total_bytes"),
            )
        )

    def read(self) -> DataFrame:
        slots = super().read()
        run_window = Window.partitionBy("run_id").orderBy("started_at")
        gap = F.col("started_at") - F.lag("ended_at").over(run_window)
        return (
            slots.withColumn(
                "after_gap", gap > F.expr(f"INTERVAL {SESSION_GAP_HOURS} HOURS")
            )
            .withColumn("session", F.count_if("after_gap").over(run_window))
            .groupBy("run_id", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("files").alias("files"),
                F.sum("total_bytes").alias("total_bytes"),
            )
            .drop("session")
        )
