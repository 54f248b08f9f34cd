"""Erase samples' results, sheet rows and calls from every load in a store, e.g. after consent is withdrawn."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.functions.cells import number
from genoledger.functions.ids import core_id, sheet_id
from genoledger.operators.spreading import with_join_hint
from genoledger.samples import get_latest_sheet_rows
from genoledger.schema import RECORD_KEY
from genoledger.storage.cell_store import CellStore
from genoledger.storage.cell_table import CellTable
from genoledger.storage.filesystem import FileSystem
from genoledger.storage.workspace import background, checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

ADULT_AGE = 18

_STORED_RECORD_KEY = ["store_name", *RECORD_KEY]


def get_minor_sample_ids(metadata_sheet: DataFrame) -> DataFrame:
    """Return each ``sample_id`` whose latest sheet row has a non-negative age below ``ADULT_AGE``."""
    latest_rows = get_latest_sheet_rows(metadata_sheet, "age").filter("sample_id != ''")
    return latest_rows.filter(
        (number("age") >= 0) & (number("age") < ADULT_AGE)
    ).select("sample_id")


def erase_samples(store: CellStore, samples: DataFrame, disposal_dir: str) -> DataFrame:
    """Remove every record that references one of ``samples`` and return an audit report of all original records.

    Ids are compared ignoring punctuation. Matching records are removed in full, even if merged with another sample's.
    The report lists each record's lowest matching sample id (``erased_for``), ``cells_before`` and ``cells_after``.

    Only partitions that contain a matching record are rewritten, whether they hold a single load or a pack of loads.
    Their old files, along with all superseded and incomplete writes, are moved out of the store into ``disposal_dir``,
    which must be on the same file system. No files are deleted:
    **the erasure is complete only once that directory has been destroyed.** Loads must not run concurrently. If the
    erasure fails, retry it before doing anything else; it is idempotent.
    """
    fs = FileSystem(store.spark, store.path)
    if f"{fs.qualified(disposal_dir)}/".startswith(f"{fs.qualified(store.path)}/"):
        raise ValueError("the folder for disposal must lie outside the store")
    count_exprs = (
        F.expr(f"count_if(store_name = '{name}' AND erased_for IS NOT NULL)")
        for name in store.tables
    )
    records_before, counts = checkpoint_with_metrics(
        _match_records_to_samples(store.cells(), samples), *count_exprs
    )
    with store.staging() as staging_dir, background(store.spark) as submit:
        for (name, table), count in zip(store.tables.items(), counts):
            if count:
                erased = records_before.filter(
                    f"store_name = '{name}' AND erased_for IS NOT NULL"
                ).select(*RECORD_KEY)
                submit(
                    _rewrite_without_erased,
                    table,
                    erased,
                    count,
                    f"{staging_dir}/{name}",
                )
    for folder in (unused_folders := store.unused_folders()):
        fs.move(folder, f"{disposal_dir.rstrip('/')}/{folder.rsplit('/', 1)[1]}")
    if unused_folders:
        log.warning(
            "the erased records are out of the store; destroy %s to complete the erasure",
            disposal_dir,
        )
    records_after = (
        store.cells()
        .groupBy(*_STORED_RECORD_KEY)
        .agg(F.count("*").alias("cells_after"))
    )
    return records_before.join(records_after, _STORED_RECORD_KEY, "left").fillna(
        0, ["cells_after"]
    )


def _match_records_to_samples(cells: DataFrame, samples: DataFrame) -> DataFrame:
    """Return every record with its cell count and the lowest id in ``samples`` that it references, if any."""
    target_ids = (
        samples.select(sheet_id().alias("named")).filter("named != ''").distinct()
    )
    stored_id = F.when(
        F.col("store_name") == "variants", core_id("attr_val")
    ).otherwise(F.col("attr_val"))
    sample_id_cells = (
        cells.filter("attr_id = 'SAMPLE_ID'")
        .select(*_STORED_RECORD_KEY, "attr_val")
        .distinct()
    )
    matched_records = (
        sample_id_cells.withColumn("stored_id", stored_id)
        .withColumn("named", sheet_id("stored_id"))
        .join(target_ids, "named", "left_semi")
        .groupBy(*_STORED_RECORD_KEY)
        .agg(F.min("named").alias("erased_for"))
    )
    cell_counts = cells.groupBy(*_STORED_RECORD_KEY).agg(
        F.count("*").alias("cells_before")
    )
    return cell_counts.join(matched_records, _STORED_RECORD_KEY, "left").select(
        *_STORED_RECORD_KEY, "erased_for", "cells_before"
    )


def _rewrite_without_erased(
    table: CellTable, erased: DataFrame, count: int, folder: str
) -> None:
    layout = table.layout()
    cells = table.read()
    erased = with_join_hint(erased, count)
    records = cells.select(*dict.fromkeys([*layout.keys, *RECORD_KEY])).distinct()
    # Safe to broadcast: at most one row per table partition, and Spark already keeps the partition list in memory.
    affected_partitions = checkpoint(
        records.join(erased, RECORD_KEY, "left_semi").select(*layout.keys).distinct()
    )
    retained_cells = cells.join(
        F.broadcast(affected_partitions), layout.keys, "left_semi"
    ).join(erased, RECORD_KEY, "anti")
    table.write_apart(table.gathered(retained_cells), folder)
    for partition in affected_partitions.toLocalIterator():
        table.publish_rewritten(folder, layout.folder(*partition))
    table.refresh()
