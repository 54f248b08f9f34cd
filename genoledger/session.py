"""Build a SparkSession tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only reduce run time and scratch space; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Cell data compresses so well that file sizes are poor estimates. Let AQE choose broadcasts from runtime sizes.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and unpivoting cost far more per stored byte than Spark assumes, so give small inputs more partitions.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A load generates more classes than the default codegen cache holds, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Partition discovery runs one task per partition. On local disk, that overhead far exceeds the cost of the listing.
_LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "8"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    local_conf = _LOCAL_SETTINGS if (master or "").startswith("local") else {}
    builder = SparkSession.builder.appName("genoledger").config(
        map={**SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
