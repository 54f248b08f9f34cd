"""Command-line interface to validate and load run folders, write reports, maintain a store and run built-in queries."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from genoledger.archive.compaction import compact
from genoledger.archive.erasure import erase_samples
from genoledger.archive.reconciliation import ATTENTION_STATUSES, reconcile
from genoledger.archive.repair import repair
from genoledger.catalog import discover_queries
from genoledger.ingest.delivery import FileDelivery
from genoledger.plans.loads import (
    ARCHIVE_MODE,
    REPORT_MODE,
    extend_load,
    load_runs,
    load_then_report,
)
from genoledger.reports.assembly import PIVOT_VIEWS, issue_report, issue_run_reports
from genoledger.reports.corrections import reissue_corrected_reports
from genoledger.reports.specs import STUDY, SURVEILLANCE
from genoledger.reports.views import define_views, open_store
from genoledger.schema import TOOL_KINDS, DEFAULT_SHEET_PATHS, VARIANTS, SheetPaths
from genoledger.session import build_session
from genoledger.sources.admission import check_deliveries
from genoledger.sources.file_checks import check_files
from genoledger.sources.folders import list_run_folders
from genoledger.sources.manifest import classify_files, list_folder_files
from genoledger.storage.cell_store import CellStore, read_legacy_cells
from genoledger.storage.filesystem import escape_glob

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("genoledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    options.command(spark, options)


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    sheets = _sheets(options)
    files_df = list_run_folders(spark, options.run_folders, sheets=sheets)
    check_deliveries(files_df, sheets).write.parquet(options.output)
    if (
        rejected_count := spark.read.parquet(options.output)
        .filter("NOT admitted")
        .select("root", "run_id")
        .distinct()
        .count()
    ):
        raise SystemExit(
            f"runs that lack a usable sheet: {rejected_count}; see {options.output}"
        )


def _check_files(spark: SparkSession, options: argparse.Namespace) -> None:
    sheets = _sheets(options)
    manifest = classify_files(
        list_run_folders(spark, options.run_folders, sheets=sheets), sheets
    )
    check_files(manifest, [*TOOL_KINDS, VARIANTS, *sheets.kinds]).write.parquet(
        options.output
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    delivery, store, file_id = _prepare_load(spark, options)
    mode = replace(
        REPORT_MODE if options.fasta_root else ARCHIVE_MODE,
        needs_sheets=options.check_sheets,
    )
    for table, counts in load_runs(
        delivery, store, file_id, options.loaded_at, mode, redo=options.redo
    ).tables.items():
        log.info("%s: %d records in %d cells", table, counts.records, counts.cells)


def _load_and_report(spark: SparkSession, options: argparse.Namespace) -> None:
    delivery, store, file_id = _prepare_load(spark, options)
    load_then_report(
        delivery,
        store,
        file_id,
        options.loaded_at,
        options.folder,
        options.check_sheets,
        options.single_file,
    )


def _prepare_load(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[FileDelivery, CellStore, int]:
    delivery = FileDelivery.from_folders(
        spark, options.run_folders, options.fasta_root, options.study, _sheets(options)
    )
    store = CellStore(spark, options.store)
    file_id = store.claim(options.load_id, options.loaded_at)
    log.info(
        "if this load fails, repeat it with --load-id %s --loaded-at %s",
        file_id,
        options.loaded_at.isoformat(),
    )
    return delivery, store, file_id


def _sheets(options: argparse.Namespace) -> SheetPaths:
    return SheetPaths(
        options.metadata_sheet,
        options.assigned_sheet,
        options.study_sheet,
        options.study_separator,
    )


def _extend(spark: SparkSession, options: argparse.Namespace) -> None:
    store = CellStore(spark, options.store)
    if not store.is_taken(options.load_id):
        raise SystemExit(f"{store.path} has no finished load {options.load_id}")
    instalment = (
        options.instalment or max(store.last_instalment(options.load_id), 1) + 1
    )
    log.info("if this fails, repeat it with --instalment %s", instalment)
    files_df = list_run_folders(spark, options.run_folders)
    new_files_df = (
        list_folder_files(classify_files(files_df))
        .filter(F.col("grp").isin(options.group))
        .select(files_df.columns)
    )
    delivery = FileDelivery(new_files_df, options.study)
    extend_load(
        store,
        options.load_id,
        instalment,
        delivery.records(),
        delivery.variant_calls(),
        delivery.findings(),
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    store = CellStore(spark, options.store)
    spec = STUDY if options.study else SURVEILLANCE
    if options.corrected:
        cells = store.keyed_cells(in_buckets=True, tables=PIVOT_VIEWS)
        reissue_corrected_reports(
            cells, spec, options.date, options.folder, options.single_file
        )
    elif options.run is None:
        issue_run_reports(
            store, spec, options.date, options.folder, options.single_file
        )
    else:
        issue_report(
            store, spec, options.run, options.date, options.folder, options.single_file
        )


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    reconcile(CellStore(spark, options.store)).write.parquet(options.output)
    issues_df = spark.read.parquet(escape_glob(options.output)).filter(
        F.col("status").isin(*ATTENTION_STATUSES)
    )
    if load_count := issues_df.select("file_id").distinct().count():
        raise SystemExit(
            f"loads that need attention: {load_count}; see {options.output}"
        )


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    repair(
        CellStore(spark, options.store).cells(),
        CellStore(spark, options.new_store, options.buckets),
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    compact(
        CellStore(spark, options.store).cells(),
        CellStore(spark, options.new_store, options.buckets),
    )


def _upgrade(spark: SparkSession, options: argparse.Namespace) -> None:
    CellStore(spark, options.new_store, options.buckets).import_cells(
        read_legacy_cells(spark, options.store)
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    samples = spark.read.text(escape_glob(options.samples)).toDF("sample_id")
    erase_samples(
        CellStore(spark, options.store), samples, options.disposal
    ).write.parquet(options.account)


def _views(spark: SparkSession, options: argparse.Namespace) -> None:
    define_views(
        CellStore(spark, options.store),
        options.run,
        "study" if options.study else "surveillance",
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = open_store(spark.newSession(), options.store).spark.sql(
        options.statement
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    options.query(spark, options.data_dir).write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="genoledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    now = dt.datetime.now().replace(microsecond=0)

    def add_command(
        name: str, handler: Callable, help_text: str, *positionals: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.set_defaults(command=handler)
        for arg_name in positionals:
            command_parser.add_argument(
                arg_name, nargs="+" if arg_name == "run_folders" else None
            )
        return command_parser

    check_parser = add_command(
        "check",
        _check,
        "say whether runs have the sheets that they need",
        "output",
        "run_folders",
    )
    check_files_parser = add_command(
        "check-files",
        _check_files,
        "find empty, keyless and ragged files",
        "output",
        "run_folders",
    )
    load_parser = add_command(
        "load",
        _load,
        "load run folders, and the sheets beside them, into a store",
        "store",
        "run_folders",
    )
    load_report_parser = add_command(
        "load-and-report",
        _load_and_report,
        "load and report runs",
        "store",
        "folder",
        "run_folders",
    )
    for subparser in (
        check_parser,
        check_files_parser,
        load_parser,
        load_report_parser,
    ):
        subparser.add_argument(
            "--metadata-sheet",
            default=DEFAULT_SHEET_PATHS.metadata,
            help="beside the runs: %(default)s",
        )
        subparser.add_argument(
            "--assigned-sheet",
            default=DEFAULT_SHEET_PATHS.assigned,
            help="beside the runs: %(default)s",
        )
        subparser.add_argument(
            "--study-sheet",
            default=DEFAULT_SHEET_PATHS.study,
            help="inside each run: %(default)s",
        )
        subparser.add_argument(
            "--study-separator",
            default=DEFAULT_SHEET_PATHS.study_separator,
            help="default: a tab",
        )
    for subparser in (load_parser, load_report_parser):
        mode_group = subparser.add_mutually_exclusive_group(
            required=subparser is load_report_parser
        )
        mode_group.add_argument(
            "--fasta-root",
            help="load for reporting: attach these genome files and replace all metadata",
        )
        mode_group.add_argument(
            "--study",
            action="store_true",
            help="load only aligner output and study sheets",
        )
        subparser.add_argument(
            "--load-id", type=int, help="default: a new one, above all in use"
        )
        subparser.add_argument(
            "--loaded-at",
            type=dt.datetime.fromisoformat,
            default=now,
            help="default: now",
        )
        subparser.add_argument(
            "--check-sheets",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="stop if a sheet is unusable",
        )

    load_parser.add_argument(
        "--redo",
        action="store_true",
        help="replace the finished load of --load-id and --loaded-at",
    )

    extend_parser = add_command(
        "extend",
        _extend,
        "add groups analysed later to an archive load",
        "store",
        "run_folders",
    )
    extend_parser.add_argument("--load-id", type=int, required=True)
    extend_parser.add_argument(
        "--group",
        action="append",
        required=True,
        help="a group to add; may be repeated",
    )
    extend_parser.add_argument(
        "--instalment", type=int, help="default: the one after the latest"
    )
    extend_parser.add_argument(
        "--study", action="store_true", help="add only aligner output"
    )

    report_parser = add_command(
        "report", _report, "write reports from a store as CSV", "store", "folder"
    )
    run_group = report_parser.add_mutually_exclusive_group()
    run_group.add_argument(
        "--run", help="default: every stored run whose report is not yet in the folder"
    )
    run_group.add_argument(
        "--corrected",
        action="store_true",
        help="the runs whose first report later loads have changed",
    )
    report_parser.add_argument(
        "--study",
        action="store_true",
        help="the study report instead of the surveillance report",
    )
    report_parser.add_argument(
        "--date", type=dt.date.fromisoformat, default=now.date(), help="default: today"
    )
    for subparser in (report_parser, load_report_parser):
        subparser.add_argument(
            "--single-file",
            action="store_true",
            help="each report as a file instead of a folder",
        )

    views_parser = add_command(
        "views",
        _views,
        "choose the run whose report the store's SQL views show",
        "store",
        "run",
    )
    views_parser.add_argument(
        "--study",
        action="store_true",
        help="the study report instead of the surveillance report",
    )
    sql_parser = add_command(
        "sql",
        _sql,
        "run a statement over the store's named tables and views",
        "store",
        "statement",
    )
    sql_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    sql_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print without --output"
    )

    add_command(
        "reconcile",
        _reconcile,
        "find the loads that stopped or no longer hold what they wrote",
        "store",
        "output",
    )
    for subparser in (
        add_command(
            "compact",
            _compact,
            "copy a store without its duplicate records",
            "store",
            "new_store",
        ),
        add_command(
            "repair",
            _repair,
            "copy a store, giving loads that share an id their own",
            "store",
            "new_store",
        ),
        add_command(
            "upgrade",
            _upgrade,
            "copy the cells of a store that has numbered folders",
            "store",
            "new_store",
        ),
    ):
        subparser.add_argument(
            "--buckets",
            type=int,
            help="of the new store; default: one per shuffle partition",
        )
    erase_help = "erase the samples that a text file lists, and move their former files into a folder to destroy"
    add_command("erase", _erase, erase_help, "store", "samples", "account", "disposal")

    query_subparsers = subparsers.add_parser(
        "query", help="run a ready-made query"
    ).add_subparsers(required=True, metavar="name")
    for name, query_fn in discover_queries().items():
        query_parser = query_subparsers.add_parser(
            name, help=query_fn.__doc__, description=query_fn.__doc__
        )
        query_parser.set_defaults(command=_query, query=query_fn)
        query_parser.add_argument("data_dir", help="the folder of tables")
        query_parser.add_argument(
            "output", help="a new folder for the result, as Parquet"
        )
    return parser
