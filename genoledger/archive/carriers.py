"""Build a lookup table of the samples that carry each variant by joining the store's three tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.archive.calls import restore_calls
from genoledger.archive.snapshots import get_sheet_records
from genoledger.functions.aggregates import distinct_values_sql
from genoledger.functions.cells import number
from genoledger.functions.ids import core_id
from genoledger.ingest.cells import CALL_ATTRIBUTES
from genoledger.operators.latest import latest
from genoledger.operators.reshape import expand_cells
from genoledger.reports.records import is_report_cell, pivot_records
from genoledger.schema import (
    RECORD_KEY,
    SHEET_FILE_NAMES,
    VARIANT_KEY,
    get_attribute_names,
)
from genoledger.storage.parts import MultipartTable
from genoledger.storage.workspace import checkpoint

_CARRIER_KEY = ["cgs_number", "sample_id"]
_ASSIGNMENT_COLUMNS = ["lineage", "clade"]
_COLLECTION_COLUMNS = [
    "sample_collection_date",
    "military_installation",
    "state_code_if_conus",
]


def find_variant_carriers(cells: DataFrame) -> DataFrame:
    """Return one row per run, sample and variant, with its maximum ``freq`` and the number of ``loads`` containing it.

    Each call is joined to every run for which its load has a result for that sample; unmatched calls get a null run.
    Lineage and clade come from the run's report, and collection date and location from the sample's latest metadata.
    """
    required_attributes = [
        CALL_ATTRIBUTES[column] for column in ("raw_id", *VARIANT_KEY, "freq")
    ]
    calls = restore_calls(
        cells.filter(F.col("attr_id").isin(required_attributes))
    ).select(
        "file_id",
        core_id().alias("sample_id"),
        *VARIANT_KEY,
        number("freq").alias("freq"),
    )
    report_columns = [*_CARRIER_KEY, *_ASSIGNMENT_COLUMNS]
    results = checkpoint(
        pivot_records(
            cells.filter(is_report_cell("analysis", report_columns)), report_columns
        ).dropna(subset=_CARRIER_KEY)
    )
    carrier_variants = checkpoint(
        calls.dropna()
        .groupBy("file_id", "sample_id", *VARIANT_KEY)
        .agg(F.max("freq").alias("freq"))
        .join(
            results.select("file_id", *_CARRIER_KEY).distinct(),
            ["file_id", "sample_id"],
            "left",
        )
        .groupBy(F.struct(*_CARRIER_KEY).alias("carrier"), *VARIANT_KEY)
        .agg(F.max("freq").alias("freq"), F.count("*").alias("loads"))
    )
    assignments = results.groupBy(*_CARRIER_KEY).agg(
        *(F.expr(distinct_values_sql(name)).alias(name) for name in _ASSIGNMENT_COLUMNS)
    )
    # Enrich distinct carriers before joining their variants, so a sample present in every run does not skew the join.
    enriched_carriers = (
        carrier_variants.select("carrier", "carrier.*")
        .distinct()
        .join(assignments, _CARRIER_KEY, "left")
        .join(_get_latest_collection_metadata(cells), "sample_id", "left")
    )
    return carrier_variants.join(enriched_carriers, "carrier").select(
        *_CARRIER_KEY,
        *VARIANT_KEY,
        "freq",
        "loads",
        *_ASSIGNMENT_COLUMNS,
        *_COLLECTION_COLUMNS,
    )


def _get_latest_collection_metadata(cells: DataFrame) -> DataFrame:
    records = get_sheet_records(cells).filter(
        F.col("file_name") == SHEET_FILE_NAMES["metadata"]
    )
    latest_records = latest(
        records, ["sample_id"], ["timestamp", *RECORD_KEY], ["content"]
    )
    return expand_cells(
        latest_records.selectExpr("sample_id", "content AS filled"),
        get_attribute_names(_COLLECTION_COLUMNS),
    )


class CarrierTable:
    """The output of :func:`find_variant_carriers` stored at ``path``, sorted by variant for data skipping on lookups."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MultipartTable(spark, path)

    def rebuild(self, cells: DataFrame) -> None:
        """Atomically replace the table with the carriers found in ``cells``."""
        sort_columns = [*VARIANT_KEY, *_CARRIER_KEY]
        self._table.replace(
            find_variant_carriers(cells)
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns),
            "carriers",
        )

    def read(self) -> DataFrame:
        """Return the carriers of all variants."""
        return self._table.read()

    def carriers_of(self, base_pos: str, snp: str) -> DataFrame:
        """Return the carriers of one variant, e.g. ``("241", "C>T")``. Both values must match the stored strings."""
        return self.read().filter(
            (F.col("base_pos") == str(base_pos)) & (F.col("snp") == snp)
        )
