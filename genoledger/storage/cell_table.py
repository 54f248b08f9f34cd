"""A cell table stored as plain Parquet in a :class:`PartitionLayout`, compatible with any Spark reader.

Writes are staged outside the table and moved in once complete. Replaced data is moved to the store's ``retired``
folder, so the table folder only ever contains current cells.
Writers hold a lock during these moves. If one crashes between them, the next read or write restores the previous data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genoledger.functions.ids import sample_key
from genoledger.functions.literals import literal
from genoledger.operators.spreading import get_shuffle_partitions
from genoledger.schema import RECORD_KEY
from genoledger.storage.filesystem import FileSystem, escape_glob, generate_unique_name
from genoledger.storage.layout import IMPORTED, SHARED_PART, PartitionLayout

# file_id identifies a load and row_id a record within it. The cells of one variant call share a rec_no;
# imported cells have no rec_no and instead retain cell_id, which gives their insertion order.
CELL_TYPES = {
    "file_id": "bigint",
    "row_id": "bigint",
    "rec_no": "int",
    "attr_id": "string",
    "attr_val": "string",
    "cell_id": "bigint",
}

# Sentinel partition path for the entire table, used when a write replaces all loads.
_FULL_LOAD = "whole"

# First file written to a staging folder. Detects deletion: a task would recreate the folder, but not this marker.
STAGING_MARKER = "_seal"

# Bucket by blocks of records so that a small load produces one file and a large load spans all buckets.
RECORDS_PER_BLOCK = 1024
_BLOCK_HASH_SQL = f"xxhash64(file_id, row_id DIV {RECORDS_PER_BLOCK})"

# Spark sizes input partitions by bytes, and a variant call cell takes under two bytes. Without this per-file limit, a
# few tasks would read nearly all cells of a large load.
CELLS_PER_FILE = 1 << 19

# Column holding the sample key when it was precomputed on the records before unpivoting.
_RECORD_KEY = "record_key"

# Reports query hundreds of samples at once, so row group Bloom filters need a very low false-positive rate. Parquet omits
# them for dictionary-encoded columns. If another write shares the JVM, it may still use a dictionary and prune by that.
_SAMPLE_INDEX_OPTIONS = {
    "parquet.block.row.count.limit": 1 << 17,
    "parquet.enable.dictionary#sample_key": False,
    "parquet.bloom.filter.enabled#sample_key": True,
    "parquet.bloom.filter.fpp#sample_key": 1e-6,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#sample_key": 6,
    "parquet.bloom.filter.max.bytes": 256 << 10,
}

# Every page of variant calls mixes all attributes, so min/max statistics on their names and values cannot prune pages.
_REDUCED_STATS_OPTIONS = {
    "parquet.column.statistics.enabled#attr_id": False,
    "parquet.column.statistics.enabled#attr_val": False,
    "parquet.size.statistics.enabled": False,
}


class _TableSpec(NamedTuple):
    """A table's SQL name, derived columns, sort order and Parquet options."""

    sql_name: str
    derived: tuple[str, ...] = ()
    order: str = ""
    options: Mapping[str, object] = {}


_TABLE_SPECS = {
    "analysis": _TableSpec("ANALYZED_DATA_TABLE", ("block",), "attr_id, row_id"),
    "metadata": _TableSpec(
        "SAMPLE_METADATA_TABLE",
        ("block", "sample_key"),
        "sample_key, row_id",
        _SAMPLE_INDEX_OPTIONS,
    ),
    "variants": _TableSpec("SAMPLE_VARIANTS_TABLE", options=_REDUCED_STATS_OPTIONS),
}


class CellTable:
    """The table ``name`` in the store at ``store_path``, registered in ``database`` once attached."""

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        name: str,
        database: str,
        buckets: Callable[[], int],
        layout: Callable[[], PartitionLayout],
    ):
        self.spark, self.layout = spark, layout
        self.path = f"{store_path}/{name}"
        self._store_path = store_path
        self._name = name
        self._buckets = buckets
        self._design = _TABLE_SPECS[name]
        self.sql_name = f"{database}.{self._design.sql_name}"
        self._types = {
            **CELL_TYPES,
            **dict.fromkeys(self._design.derived, "bigint"),
            "instalment": "int",
        }
        self._files = FileSystem(spark, store_path)
        self._outgoing = f"{store_path}/outgoing/{name}"

    def create(self) -> None:
        """Create the table folder if it is missing and recover from any interrupted swap."""
        if self._taken_out() or not self._files.exists(self.path):
            with self._turn():
                self._files.make_folder(self.path)

    def read(self, file_id: int | None = None) -> DataFrame:
        """Read current cells with ``instalment`` and derived columns. For one load, list only its folder or pack."""
        if self._taken_out():
            self.create()
        if file_id is None:
            return self._cells_at(_FULL_LOAD)
        if not (layout := self.layout()).packs:
            return self._cells_at(layout.folder(file_id)).withColumn(
                "file_id", F.lit(file_id).cast("bigint")
            )
        pack = layout.pack_of(self.spark, file_id)
        load_filter = f"part IN ('{SHARED_PART}', '{file_id}') AND file_id = {file_id}L"
        return (
            self._cells_at(f"pack={pack}")
            .filter(load_filter)
            .withColumn("pack", F.lit(pack))
        )

    def has_imported(self, file_id: int) -> bool:
        """Return whether the table contains imported cells for this load."""
        if self.layout().packs:
            return not self.read(file_id).filter(f"instalment = {IMPORTED}").isEmpty()
        return self._files.exists(self._folder_at(self._place(file_id, IMPORTED)))

    def attach(self) -> None:
        """Create the catalog table if it is missing and sync its partitions with the file system."""
        # If the table was registered while empty, an import may since have switched it to the packed layout.
        if self.layout().packs and self.spark.catalog.tableExists(self.sql_name):
            self.spark.catalog.refreshTable(self.sql_name)
            if "pack" not in self.spark.table(self.sql_name).columns:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")
        self._define(self.sql_name, self.path)
        self.spark.sql(f"REPAIR TABLE {self.sql_name} SYNC PARTITIONS")

    def refresh(self) -> None:
        """Sync the catalog table with the file system, if it is registered."""
        if self.spark.catalog.tableExists(self.sql_name):
            self.attach()

    def arranged(self, records: DataFrame) -> DataFrame:
        """Repartition a load's numbered records by block for writing, and precompute the sample key if needed.

        This lets :meth:`conformed` avoid shuffling the cells and looking up each record's ``sample_id``.
        """
        partitioned = records.repartition(F.expr(_BLOCK_HASH_SQL))
        if num_packs := self.layout().packs:
            partitioned = records.repartition(
                num_packs * math.ceil(get_shuffle_partitions(self.spark) / num_packs),
                F.expr(_BLOCK_HASH_SQL),
            )
        return (
            partitioned.withColumn(_RECORD_KEY, sample_key(F.col("sample_id")))
            if "sample_key" in self._types
            else partitioned
        )

    def conformed(self, cells: DataFrame) -> DataFrame:
        """Cast cells to the table schema, computing derived columns and filling other missing columns with null."""
        source_columns = {
            name: name for name in cells.columns if name not in self._design.derived
        }
        if _RECORD_KEY in source_columns:
            source_columns["sample_key"] = _RECORD_KEY
        casts = (
            f"CAST({source_columns.get(name, 'NULL')} AS {type_}) AS {name}"
            for name, type_ in self._types.items()
        )
        typed_cells = self.layout().placed(cells.selectExpr(*casts))
        if "block" not in self._types:
            return typed_cells
        cells_with_block = typed_cells.withColumn("block", F.expr(_BLOCK_HASH_SQL))
        if "sample_key" not in self._types or "sample_key" in source_columns:
            return cells_with_block
        min_sample_id = F.expr("min(CASE WHEN attr_id = 'SAMPLE_ID' THEN attr_val END)")
        key = sample_key(min_sample_id.over(Window.partitionBy("block", *RECORD_KEY)))
        return self._by_block(cells_with_block).withColumn("sample_key", key)

    def gathered(self, cells: DataFrame) -> DataFrame:
        """Apply :meth:`conformed` to cells from many loads and repartition them to avoid writing small files."""
        conformed_cells = self.conformed(cells)
        if "sample_key" in self._types:
            return conformed_cells
        if "block" not in self._types:
            return conformed_cells.hint("rebalance", *self.layout().keys)
        return (
            self._by_block(conformed_cells)
            if self.layout().packs
            else conformed_cells.hint("rebalance", "block")
        )

    def write_apart(self, conformed_cells: DataFrame, folder: str) -> None:
        """Stage cells in a new ``folder`` using the table's layout. Bucketed writes require a catalog table."""
        staging_table = f"{self.spark.catalog.currentDatabase()}.{generate_unique_name('staged').replace('-', '_')}"
        self._files.make_folder(folder)
        self._define(staging_table, folder)
        try:
            conformed_cells.select(
                self.spark.table(staging_table).columns
            ).write.insertInto(staging_table)
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")

    def write_instalment_apart(
        self, conformed_cells: DataFrame, folder: str, file_id: int, instalment: int
    ) -> None:
        """Stage a single partition. Unbucketed tables write directly to the partition path to avoid a sort."""
        if "block" in self._types:
            self.write_apart(conformed_cells, folder)
        else:
            partition_data = conformed_cells.drop(*self.layout().keys, "instalment")
            writer = partition_data.write.options(
                maxRecordsPerFile=CELLS_PER_FILE, **self._design.options
            )
            writer.parquet(f"{folder}/{self._place(file_id, instalment)}")

    def publish(self, folder: str, file_id: int, instalment: int) -> None:
        """Publish a staged instalment, replacing any earlier attempt."""
        partition = self._place(file_id, instalment)
        is_registered = self.spark.catalog.tableExists(self.sql_name)
        with self._turn():
            self._swap(folder, partition)
            if is_registered:
                self.spark.sql(
                    f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS PARTITION ({partition.replace('/', ', ')})"
                )

    def publish_all(self, folder: str) -> None:
        """Replace the entire table with the staged data."""
        with self._turn():
            self._swap(folder, _FULL_LOAD)
        self.refresh()

    def publish_rewritten(self, folder: str, partition: str) -> None:
        """Replace a load's partition, or a pack's imported partition, with a staged rewrite of its cells."""
        with self._turn():
            self._swap(folder, partition)

    def _by_block(self, cells: DataFrame) -> DataFrame:
        """Repartition by block. With one task per pack, all blocks in a task belong to the same bucket."""
        num_packs = self.layout().packs
        return (
            cells.repartition(num_packs, "block")
            if num_packs
            else cells.repartition("block")
        )

    def _cells_at(self, partition: str) -> DataFrame:
        folder = self._folder_at(partition)
        paths = [escape_glob(folder)] if self._files.exists(folder) else []
        return self.spark.read.schema(self._schema()).parquet(*paths)

    def _place(self, file_id: int, instalment: int) -> str:
        return (
            f"{self.layout().load_folder(self.spark, file_id)}/instalment={instalment}"
        )

    def _schema(self) -> str:
        return ", ".join(
            f"{column} {type_}"
            for column, type_ in (self._types | self.layout().types).items()
        )

    @contextmanager
    def _turn(self) -> Iterator[None]:
        """Hold the table's write lock, resolving pending swaps on entry and exit."""
        with self._files.turn(f"{self._store_path}/turns/{self._name}"):
            self._settle()
            try:
                yield
            finally:
                self._settle()

    def _swap(self, folder: str, partition: str) -> None:
        """Swap in staged data with two renames. A concurrent listing may miss the folder but never sees a partial one."""
        self._files.make_folder(
            source := folder if partition == _FULL_LOAD else f"{folder}/{partition}"
        )
        if not self._files.exists(f"{folder.rsplit('/', 1)[0]}/{STAGING_MARKER}"):
            raise FileNotFoundError(
                f"{folder} was cleared away before it could be published; write it again"
            )
        if self._files.exists(target := self._folder_at(partition)):
            self._files.move(target, f"{self._outgoing}/{partition.replace('/', ',')}")
        self._files.move(source, target)

    def _settle(self) -> None:
        """Retire each swapped-out folder, or restore it if its replacement was never published."""
        for folder in self._taken_out():
            target = self._folder_at(folder.rsplit("/", 1)[1].replace(",", "/"))
            self._files.move(
                folder, self._retirement() if self._files.exists(target) else target
            )

    def _taken_out(self) -> list[str]:
        return self._files.glob(f"{escape_glob(self._outgoing)}/*")

    def _folder_at(self, partition: str) -> str:
        return self.path if partition == _FULL_LOAD else f"{self.path}/{partition}"

    def _retirement(self) -> str:
        return f"{self._store_path}/retired/{generate_unique_name(self._name)}"

    def _define(self, name: str, folder: str) -> None:
        partition_keys = ", ".join(self.layout().keys)
        clauses = [
            f"PARTITIONED BY ({partition_keys}, instalment)",
            f"LOCATION {literal(self._files.qualified(folder))}",
        ]
        if "block" in self._types:
            clauses.append(
                f"CLUSTERED BY (block) SORTED BY ({self._design.order}) INTO {self._buckets()} BUCKETS"
            )
        if self._design.options:
            options = (
                f"'{option}' '{str(value).lower()}'"
                for option, value in self._design.options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(options)})")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self._schema()}) USING parquet {' '.join(clauses)}"
        )
