"""A Parquet table that makes writes atomic by storing each in its own folder.

Each write creates a folder ``<number>.<add|all>.<label>`` that becomes visible once Spark adds its ``_SUCCESS`` marker.
Nothing is overwritten or deleted: readers skip the folders that a later write has superseded.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from genoledger.storage.filesystem import FileSystem, escape_glob


class TablePart(NamedTuple):
    number: int
    replaces_all: bool
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> TablePart:
        number, mode, label = path.rsplit("/", 1)[1].split(".", 2)
        return cls(int(number), mode == "all", label, path)


class MultipartTable:
    """A Parquet table at ``path``. If no schema is given, it is inferred from the files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = FileSystem(spark, path)

    def create(self) -> None:
        """Create the table if it is missing."""
        self._files.make_folder(self.path)

    def append(self, df: DataFrame, label: str) -> TablePart:
        """Append ``df``, superseding any earlier write with the same label so that retries are idempotent."""
        return self._write(df, f"add.{label}")

    def replace(self, df: DataFrame, label: str) -> TablePart:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        return self._write(df, f"all.{label}")

    def read(self, parts: Iterable[TablePart] | None = None) -> DataFrame:
        """Read the given parts, or all live parts by default."""
        parts = self.live_parts() if parts is None else parts
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*(escape_glob(part.path) for part in parts))

    def source_sql(self) -> str:
        """Return a SQL table reference for the live parts. The table must not be empty."""
        names = ",".join(
            escape_glob(part.path.rsplit("/", 1)[1]) for part in self.live_parts()
        )
        pattern = f"{escape_glob(self._files.qualified(self.path))}/{{{names}}}"
        return f"parquet.`{pattern.replace('`', '``')}`"

    def live_parts(self) -> list[TablePart]:
        """Return the committed parts that have not been superseded, oldest first."""
        parts_by_label: dict[str, TablePart] = {}
        for part in self._parts("/_SUCCESS"):
            if part.replaces_all:
                parts_by_label.clear()
            parts_by_label[part.label] = part
        return sorted(parts_by_label.values())

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders. They are safe to delete when no job is using the table."""
        return [
            part.path for part in sorted(set(self._parts()) - set(self.live_parts()))
        ]

    def _parts(self, suffix: str = "") -> list[TablePart]:
        paths = self._files.glob(
            f"{escape_glob(self.path)}/[0-9]*.{{add,all}}.*{suffix}"
        )
        return sorted(TablePart.at(path.removesuffix(suffix)) for path in paths)

    def _write(self, df: DataFrame, name: str) -> TablePart:
        number = max((part.number for part in self._parts()), default=0) + 1
        path = f"{self.path}/{number:08d}.{name}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        return TablePart.at(path)
