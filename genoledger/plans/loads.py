"""Load runs into the store."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from genoledger.functions.ids import sheet_id
from genoledger.ingest.cells import (
    ArrangeFn,
    melt_variant_calls,
    melt_records,
    melt_sheet_lines,
)
from genoledger.ingest.delivery import Delivery
from genoledger.reports.assembly import issue_run_reports
from genoledger.reports.specs import STUDY, SURVEILLANCE
from genoledger.schema import STORE_TABLES
from genoledger.sources.admission import AdmissionError
from genoledger.storage.cell_store import CellStore
from genoledger.storage.receipts import LoadReceipt, WriteStats
from genoledger.storage.workspace import background

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadMode:
    """Options that control how a load filters, validates and writes records.

    ``needs_fasta`` keeps only records with a FASTA file, from the run's first group or, with
    ``fasta_of_every_group``, from any group. ``replaces_metadata`` overwrites all earlier sheet snapshots.
    ``cleans_ids`` strips punctuation from core IDs in the same way as from sheet IDs, so that ``EF-56`` joins to its
    sheet rows. ``needs_sheets`` fails the load before any cells are written if a run has no usable sheet.
    """

    needs_fasta: bool = False
    replaces_metadata: bool = False
    fasta_of_every_group: bool = False
    cleans_ids: bool = False
    needs_sheets: bool = False


ARCHIVE_MODE = LoadMode()
REPORT_MODE = LoadMode(needs_fasta=True, replaces_metadata=True)


def load_runs(
    runs: Delivery,
    store: CellStore,
    file_id: int | None,
    loaded_at: dt.datetime,
    mode: LoadMode = ARCHIVE_MODE,
    tables: Sequence[str] = STORE_TABLES,
    redo: bool = False,
) -> LoadReceipt:
    """Write ``runs`` to the store as one load and return its receipt. Allocate an ID if ``file_id`` is None.

    Data quality findings (gaps in folders and sheets, quarantined lines and unusable files) are saved before any
    cells are written; usable data is still loaded. Each table write is atomic, and other loads may run concurrently.

    To recover from a failure, retry with the same ``file_id`` and ``loaded_at``: the new cells overwrite those from
    the failed attempt. A completed load is skipped unless ``redo`` is set, for example after correcting its source
    files. Passing a subset of ``tables`` intentionally leaves the load incomplete.
    """
    file_id = store.claim(file_id, loaded_at)
    if not redo and (existing_receipt := store.receipt(file_id, loaded_at)):
        log.info("load %s of %s is already in %s", file_id, loaded_at, store.path)
        return existing_receipt
    log.info("load %s of %s starts in %s", file_id, loaded_at.isoformat(), store.path)

    def write_table(table: str, prerequisites: dict[str, Future]) -> WriteStats:
        cells = _build_table_cells(
            table, runs, file_id, loaded_at, mode, store.tables[table].arranged
        )
        results = {name: future.result() for name, future in prerequisites.items()}
        if mode.needs_sheets and results["sheet_gaps"]:
            raise AdmissionError(
                f"load {file_id} lacks a usable sheet; see the sheet_gaps findings of {store.path}"
            )
        if table == "metadata" and mode.replaces_metadata:
            return store.replace(table, cells, file_id)
        return store.append(table, cells, file_id)

    with background(store.spark) as submit:
        checks = {
            name: submit(store.keep_findings, name, df, file_id)
            for name, df in runs.findings().items()
        }
        roots = runs.sheet_roots()
        prerequisites = (
            checks
            if roots is None
            else {**checks, "roots": submit(store.keep_run_roots, roots, file_id)}
        )
        writes = {table: submit(write_table, table, prerequisites) for table in tables}
    receipt = LoadReceipt(
        file_id,
        *(
            {name: future.result() for name, future in futures.items()}
            for futures in (writes, checks)
        ),
    )
    if set(tables) == set(STORE_TABLES):
        store.mark_finished(receipt, loaded_at)
    return receipt


def extend_load(
    store: CellStore,
    file_id: int,
    instalment: int,
    records: DataFrame,
    variant_calls: DataFrame | None = None,
    findings: Mapping[str, DataFrame] | None = None,
) -> None:
    """Append records and any variant calls from groups analysed later, continuing from the stored row IDs.

    The initial load is instalment 1. Rerunning the latest instalment overwrites it. Earlier instalments cannot be
    rerun because later row IDs depend on them. Instalment 1 of a completed or imported load cannot be rerun either.
    """
    if (
        instalment < max(store.last_instalment(file_id), 1)
        or instalment == 1
        and store.is_taken(file_id)
    ):
        raise ValueError(
            f"instalment {instalment} would replace or precede what load {file_id} has stored"
        )
    store.create()
    for name, df in (findings or {}).items():
        store.keep_findings(name, df, file_id, instalment)
    first_record_id = store.next_row_id("analysis", file_id, instalment)
    store.append(
        "analysis", melt_records(records, file_id, first_record_id), file_id, instalment
    )
    if variant_calls is not None:
        first_group_id = store.next_row_id("variants", file_id, instalment)
        store.append(
            "variants",
            melt_variant_calls(variant_calls, file_id, first_group_id),
            file_id,
            instalment,
        )


def load_then_report(
    runs: Delivery,
    store: CellStore,
    file_id: int | None,
    loaded_at: dt.datetime,
    report_dir: str,
    require_sheets: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Load runs into a single-use store, write each run's report from it, and return the rows of all reports."""
    mode, spec = (ARCHIVE_MODE, STUDY) if runs.study else (REPORT_MODE, SURVEILLANCE)
    load_runs(
        runs, store, file_id, loaded_at, replace(mode, needs_sheets=require_sheets)
    )
    return issue_run_reports(store, spec, loaded_at.date(), report_dir, single_file)


def _build_table_cells(
    table: str,
    runs: Delivery,
    file_id: int,
    loaded_at: dt.datetime,
    mode: LoadMode,
    arrange: ArrangeFn,
) -> DataFrame:
    if table == "variants":
        return melt_variant_calls(runs.variant_calls(), file_id)
    if table == "metadata":
        # The current sheets from multiple roots overwrite the table together, so tag each row with its source root.
        include_root = mode.replaces_metadata and runs.sheet_roots() is not None
        return melt_sheet_lines(
            runs.sheet_lines(),
            file_id,
            loaded_at,
            extra=["root"] if include_root else [],
            arrange=arrange,
        )
    records = (
        runs.records_with_fasta(mode.fasta_of_every_group)
        if mode.needs_fasta
        else runs.records()
    )
    if mode.cleans_ids:
        records = records.withColumn("sample_id", sheet_id())
    return melt_records(records, file_id, arrange=arrange)
