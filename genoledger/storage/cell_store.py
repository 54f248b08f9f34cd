"""Entity-attribute-value (EAV) store for analysis records, sheet snapshots and variant calls.

Storing one row per cell keeps the schema flexible, so a tool can add a column without a migration. The three tables
are partitioned by load, so loads write to separate files and can run concurrently. Loads share files only when they
come from a large historical import.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.functions.literals import literal
from genoledger.operators.reshape import union_all
from genoledger.operators.spreading import get_shuffle_partitions
from genoledger.schema import STORE_TABLES
from genoledger.storage.cell_table import CELL_TYPES, STAGING_MARKER, CellTable
from genoledger.storage.filesystem import FileSystem, escape_glob
from genoledger.storage.findings import record_findings
from genoledger.storage.layout import IMPORTED, PartitionLayout
from genoledger.storage.load_ids import LoadIdAllocator
from genoledger.storage.parts import MultipartTable
from genoledger.storage.receipts import RECEIPT_SCHEMA, LoadReceipt, WriteStats
from genoledger.storage.workspace import background, measured

_INACTIVE_STATES = ("retired", "unfinished")


class CellStore:
    """Manages the three cell tables under ``path``.

    ``buckets`` sets the bucket count of a new store's analysis and metadata tables, and defaults to the number of
    shuffle partitions. It determines how many tasks can pivot them without a shuffle and cannot be changed later.
    ``database`` is where :meth:`attach` registers the tables; by default each store has its own database.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)
        default_database = (
            "store_"
            + hashlib.sha256(self._files.qualified(self.path).encode()).hexdigest()[:16]
        )
        self.database = database or default_database
        self._wanted_buckets, self.buckets = buckets, cache(self.buckets)
        self._layout = PartitionLayout()
        self.tables = {
            name: CellTable(
                spark, self.path, name, self.database, self.buckets, self.layout
            )
            for name in STORE_TABLES
        }
        self.former_ids = MultipartTable(
            spark, f"{self.path}/former_ids", "file_id bigint, old_file_id bigint"
        )
        self._run_roots = MultipartTable(
            spark, f"{self.path}/run_roots", "cgs_number string, root string"
        )
        self.sheet_scope_name = f"{self.database}.SHEET_SCOPE"
        self._ids = LoadIdAllocator(self._files, f"{self.path}/claims")

    def create(self) -> None:
        """Create any tables that do not exist yet."""
        self.buckets()
        for table in self.tables.values():
            table.create()

    def buckets(self) -> int:
        """Return the store's bucket count. The first caller persists it for all sessions."""
        self._refuse_former_layout()
        self._files.create_exclusively(
            f"{self.path}/buckets",
            str(self._wanted_buckets or get_shuffle_partitions(self.spark)),
        )
        return int(self._files.read_text(f"{self.path}/buckets"))

    def layout(self) -> PartitionLayout:
        """Return the tables' partition layout. Only the store's initial import can change it."""
        if not self._layout.packs and self._files.exists(f"{self.path}/packs"):
            self._layout = PartitionLayout(
                int(self._files.read_text(f"{self.path}/packs"))
            )
        return self._layout

    def attach(self, tables: Collection[str] = STORE_TABLES) -> None:
        """Register the tables in the session catalog, preserving their data.

        Later loads from this session are visible automatically. Attach again to pick up loads from other sessions.
        """
        self.create()
        location = literal(self._files.qualified(f"{self.path}/catalog"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        with background(self.spark) as submit:
            for name in tables:
                submit(self.tables[name].attach)

    def attach_sheet_scope(self) -> None:
        """Register :meth:`sheet_scope` as a possibly empty SQL view of ``file_id``, ``cgs_number`` and ``root``."""
        query = empty_query = (
            "SELECT 0L AS file_id, '' AS cgs_number, '' AS root WHERE false"
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.sheet_scope_name} AS {empty_query}"
        )
        with self._files.turn(f"{self.path}/turns/sheet_scope"):
            if (file_id := self._scoped_load()) is not None:
                query = f"SELECT DISTINCT {file_id}L AS file_id, cgs_number, root FROM {self._run_roots.source_sql()}"
            self.spark.sql(f"ALTER VIEW {self.sheet_scope_name} AS {query}")

    def cells(self) -> DataFrame:
        """Return all stored cells, with the source table in ``store_name``."""
        return self.keyed_cells().select("store_name", *CELL_TYPES)

    def keyed_cells(
        self, in_buckets: bool = False, tables: Collection[str] = STORE_TABLES
    ) -> DataFrame:
        """Return the cells of ``tables`` with their data-skipping keys, without listing the other tables' files.

        Setting ``in_buckets`` reads through the catalog, which bucketed scans require.
        """
        if not self._files.exists(self.path):
            raise FileNotFoundError(f"no store at {self.path}")
        self._refuse_former_layout()
        if in_buckets:
            self.attach(tables)
        with background(self.spark) as submit:
            futures = {
                name: (
                    submit(self.spark.table, table.sql_name)
                    if in_buckets
                    else submit(table.read)
                )
                for name, table in self.tables.items()
                if name in tables
            }
        return union_all(
            future.result().selectExpr(f"'{name}' AS store_name", "*")
            for name, future in futures.items()
        )

    def per_table(self, summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``summarize`` to each table's :meth:`keyed_cells`, then add ``store_name`` and union the results.

        Adding the name last lets Spark aggregate during the scan without hashing and comparing it for every cell.
        """
        summaries = {
            name: summarize(self.keyed_cells(tables=[name]).drop("store_name"))
            for name in self.tables
        }
        return union_all(
            df.selectExpr(f"'{name}' AS store_name", "*")
            for name, df in summaries.items()
        )

    def import_cells(self, cells: DataFrame) -> None:
        """Initialize an empty store from historical cells, routing each to the table named in ``store_name``."""
        if self._glob("*/{file_id,pack}=*"):
            raise FileExistsError(f"the store at {self.path} already holds cells")
        cell_counts = (
            cells.filter(F.col("store_name").isin(*self.tables))
            .groupBy("file_id")
            .count()
        )
        num_loads, num_cells, max_file_id = cell_counts.selectExpr(
            "count(*)", "coalesce(sum(count), 0)", "max(bigint(file_id))"
        ).first()
        if num_packs := PartitionLayout.suited_to(
            num_loads, num_cells, self.buckets()
        ).packs:
            self._files.create_exclusively(f"{self.path}/packs", str(num_packs))

        def stage_table(name: str) -> None:
            table_cells = cells.filter(f"store_name = '{name}'").withColumn(
                "instalment", F.lit(IMPORTED)
            )
            self.tables[name].write_apart(
                self.tables[name].gathered(table_cells), f"{staging}/{name}"
            )

        with self.staging() as staging:
            with background(self.spark) as submit:
                for name in self.tables:
                    submit(stage_table, name)
            if max_file_id is not None:
                self._ids.reserve(max_file_id)
            for name, table in self.tables.items():
                table.publish_all(f"{staging}/{name}")

    def append(
        self, table: str, cells: DataFrame, file_id: int, instalment: int = 1
    ) -> WriteStats:
        """Append a load's cells to a table, overwriting any earlier attempt at the same instalment."""
        with self.staging() as staging:
            stats = self._write_apart(
                table, cells, file_id, instalment, f"{staging}/{table}"
            )
            self.tables[table].publish(f"{staging}/{table}", file_id, instalment)
        return stats

    def replace(self, table: str, cells: DataFrame, file_id: int) -> WriteStats:
        """Overwrite an entire table with a load's cells."""
        with self.staging() as staging:
            stats = self._write_apart(table, cells, file_id, 1, f"{staging}/{table}")
            self._files.touch(f"{staging}/{table}/_replaced_by.{file_id}")
            self.tables[table].publish_all(f"{staging}/{table}")
        self._refresh_sheet_scope()
        return stats

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new staging folder hidden from readers. Publishing fails if it is deleted in the meantime."""
        with self._files.staging_folder(f"{self.path}/unfinished") as folder:
            self._files.create_exclusively(f"{folder}/{STAGING_MARKER}", "sealed")
            yield folder

    def unused_folders(self) -> list[str]:
        """List folders that were superseded or orphaned by a crash. They are safe to delete when no load is running."""
        return [
            folder
            for parent in _INACTIVE_STATES
            for folder in self._glob(f"{parent}/*")
        ]

    def next_load_id(self) -> int:
        """Return the highest load id plus one, or 1 if there is none. Use :meth:`claim` to allocate it atomically."""
        return self._ids.following()

    def claim(self, file_id: int | None, loaded_at: dt.datetime) -> int:
        """Claim ``file_id``, or a new id if it is None. Raise unless it is free or was claimed with this timestamp."""
        self.create()
        if file_id is None:
            return self._ids.claim_next(loaded_at)
        if self._is_imported(file_id) or not self._ids.claim(file_id, loaded_at):
            raise ValueError(f"load id {file_id} belongs to another load")
        return file_id

    def claims(self) -> DataFrame:
        """Return the ``file_id`` and ``loaded_at`` of every load started in this store."""
        claim_exprs = (
            "bigint(_metadata.file_name) AS file_id",
            "try_cast(value AS timestamp_ntz) AS loaded_at",
        )
        return self._texts_in("claims").selectExpr(*claim_exprs).dropna()

    def last_instalment(self, file_id: int) -> int:
        """Return a load's highest instalment number across all tables, or 0 if it has none."""
        folders = self._glob(
            f"*/{self.layout().load_folder(self.spark, file_id)}/instalment=*"
        )
        return max((int(folder.rsplit("=", 1)[1]) for folder in folders), default=0)

    def next_row_id(self, table: str, file_id: int, instalment: int) -> int:
        """Return the starting ``row_id`` for an instalment, ignoring any earlier attempt at that instalment."""
        other_instalments = (
            self.tables[table].read(file_id).filter(f"instalment != {instalment}")
        )
        return other_instalments.selectExpr("coalesce(max(row_id), 0) + 1").first()[0]

    def is_taken(self, file_id: int) -> bool:
        """Return whether this id belongs to a completed or imported load."""
        return bool(self._glob(f"finished/{file_id}.*")) or self._is_imported(file_id)

    def keep_run_roots(self, roots: DataFrame, file_id: int) -> None:
        """Record the source ``root`` of each ``cgs_number`` in a load."""
        self._run_roots.append(
            roots.select("cgs_number", "root"), _format_load_label(file_id, 1)
        )
        self._refresh_sheet_scope()

    def replacing_load(self) -> int | None:
        """Return the id of the last load whose sheets overwrote the metadata table, if any."""
        return next(
            (
                int(marker.rsplit(".", 1)[1])
                for marker in self._glob("metadata/_replaced_by.*")
            ),
            None,
        )

    def sheet_scope(self) -> tuple[DataFrame | None, int | None]:
        """Return the run roots and the id of the load whose sheets are scoped to their root, or ``(None, None)``."""
        if (file_id := self._scoped_load()) is None or (
            roots := self._run_roots.read()
        ).isEmpty():
            return None, None
        return roots.distinct(), file_id

    def keep_findings(
        self, name: str, findings: DataFrame, file_id: int, instalment: int = 1
    ) -> int:
        """Record the data quality findings for a load's input and return their count."""
        load_findings = findings.withColumn("file_id", F.lit(file_id).cast("bigint"))
        return record_findings(
            load_findings,
            f"{self.path}/findings/{name}",
            _format_load_label(file_id, instalment),
        )

    def findings(self, name: str) -> DataFrame:
        """Return the ``folder_gaps``, ``sheet_gaps``, ``quarantine`` or ``unusable_files`` findings of all loads."""
        return MultipartTable(self.spark, f"{self.path}/findings/{name}").read()

    def mark_finished(self, receipt: LoadReceipt, loaded_at: dt.datetime) -> None:
        """Save a load's receipt to record that it has written all three tables."""
        self._files.add_version(
            self._receipts(receipt.file_id, loaded_at), receipt.to_json()
        )

    def receipt(self, file_id: int, loaded_at: dt.datetime) -> LoadReceipt | None:
        """Return the receipt for the load with this id and timestamp, or None if it has not completed."""
        receipt_json = self._files.latest_version(self._receipts(file_id, loaded_at))
        return None if receipt_json is None else LoadReceipt.from_json(receipt_json)

    def receipts(self) -> DataFrame:
        """Return :class:`WriteStats` per ``file_id`` and ``store_name`` for each load's latest completed attempt."""
        parsed = self._texts_in("finished").select(
            F.from_json("value", RECEIPT_SCHEMA).alias("own"), "_metadata"
        )
        latest = parsed.groupBy("own.file_id").agg(
            F.expr("max_by(own.tables, bigint(_metadata.file_name)) AS tables")
        )
        stats = latest.selectExpr("file_id", "explode(tables) AS (store_name, written)")
        return stats.select("file_id", "store_name", "written.*")

    def _scoped_load(self) -> int | None:
        file_id = self.replacing_load()
        has_roots = file_id is not None and any(
            part.label == _format_load_label(file_id, 1)
            for part in self._run_roots.live_parts()
        )
        return file_id if has_roots else None

    def _refresh_sheet_scope(self) -> None:
        if self.spark.catalog.tableExists(self.sheet_scope_name):
            self.attach_sheet_scope()

    def _texts_in(self, name: str) -> DataFrame:
        paths = (
            [escape_glob(f"{self.path}/{name}")]
            if self._files.exists(f"{self.path}/{name}")
            else []
        )
        return self.spark.read.text(paths, recursiveFileLookup=True)

    def _write_apart(
        self, name: str, cells: DataFrame, file_id: int, instalment: int, folder: str
    ) -> WriteStats:
        table = self.tables[name]
        conformed_cells = table.conformed(
            cells.withColumns(
                {"file_id": F.lit(file_id), "instalment": F.lit(instalment)}
            )
        )
        observed_cells, get_metrics = measured(conformed_cells, *WriteStats.metrics())
        self._ids.reserve(file_id)
        table.write_instalment_apart(observed_cells, folder, file_id, instalment)
        return WriteStats(*get_metrics())

    def _is_imported(self, file_id: int) -> bool:
        return any(table.has_imported(file_id) for table in self.tables.values())

    def _refuse_former_layout(self) -> None:
        legacy_pattern = f"{{{','.join(self.tables)}}}/[0-9]*"
        if not self._files.exists(f"{self.path}/buckets") and self._glob(
            legacy_pattern
        ):
            raise ValueError(
                f"the store at {self.path} has numbered folders; copy it with `genoledger upgrade`"
            )

    def _glob(self, pattern: str) -> list[str]:
        return self._files.glob(f"{escape_glob(self.path)}/{pattern}")

    def _receipts(self, file_id: int, loaded_at: dt.datetime) -> str:
        return f"{self.path}/finished/{file_id}.{loaded_at:%Y%m%dT%H%M%S}"


def read_legacy_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a legacy store whose tables are not partitioned by load, as input for :meth:`CellStore.import_cells`."""
    schema = ", ".join(f"{column} {type_}" for column, type_ in CELL_TYPES.items())
    tables = {
        name: MultipartTable(spark, f"{path.rstrip('/')}/{name}", schema)
        for name in STORE_TABLES
    }
    return union_all(
        table.read().withColumn("store_name", F.lit(name))
        for name, table in tables.items()
    )


def _format_load_label(file_id: int, instalment: int) -> str:
    return f"load{file_id}.{instalment}"
