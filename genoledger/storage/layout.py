"""Partition layout that maps each load to its folders within a table.

For a small load of a few thousand cells, the cost of writing, listing and renaming a folder far exceeds that of the
data. A store initialized from a large historical import therefore hash-partitions its loads into *packs*, each with one
shared folder for imported cells. The folder count then scales with the number of cells rather than loads. Later loads
still get their own folder within their pack.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Instalment number reserved for imported cells.
IMPORTED = 0

# Imports with at most this many loads use one partition per load.
UNPACKED_LOADS = 64

# Approximate maximum number of imported cells per pack, across all three tables.
PACK_CELLS = 1 << 22

SHARED_PART = "imported"


class PartitionLayout(NamedTuple):
    """Partitioning scheme: ``pack=<n>/part=<load, or "imported">``, or ``file_id=<load>`` if ``packs`` is 0."""

    packs: int = 0

    @classmethod
    def suited_to(cls, num_loads: int, cells: int, buckets: int) -> PartitionLayout:
        """Choose the layout for an import of this size. The pack count is a multiple of the bucket count."""
        return cls(
            0
            if num_loads <= UNPACKED_LOADS
            else buckets * (1 + cells // (buckets * PACK_CELLS))
        )

    @property
    def types(self) -> dict[str, str]:
        """Data types of the columns that exist only in partition paths."""
        return {"pack": "int", "part": "string"} if self.packs else {}

    @property
    def keys(self) -> list[str]:
        """Partition columns above the ``instalment`` level."""
        return list(self.types) or ["file_id"]

    def placed(self, cells: DataFrame) -> DataFrame:
        """Add the ``pack`` and ``part`` partition columns if the layout is packed."""
        part_expr = (
            f"IF(instalment = {IMPORTED}, '{SHARED_PART}', string(file_id)) AS part"
        )
        return (
            cells.selectExpr("*", f"{self._pack_sql('file_id')} AS pack", part_expr)
            if self.packs
            else cells
        )

    def pack_of(self, spark: SparkSession, file_id: int) -> int:
        """Return the pack that contains all of a load's cells."""
        return spark.sql(
            f"SELECT {self._pack_sql('id')} FROM VALUES ({file_id}L) AS loads(id)"
        ).first()[0]

    def folder(self, *values: object) -> str:
        """Return the relative partition path for the given values of :attr:`keys`."""
        return "/".join(
            f"{key}={value}" for key, value in zip(self.keys, values, strict=True)
        )

    def load_folder(self, spark: SparkSession, file_id: int) -> str:
        """Return the relative path of a load's dedicated partition."""
        return (
            self.folder(self.pack_of(spark, file_id), file_id)
            if self.packs
            else self.folder(file_id)
        )

    def _pack_sql(self, file_id: str) -> str:
        """Build SQL that assigns a pack by the load's first block, so a pack's small loads share a bucket and a file."""
        return f"pmod(hash(xxhash64({file_id}, 0L)), {self.packs})"
