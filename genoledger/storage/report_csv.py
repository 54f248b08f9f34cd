"""Write reports as CSV.

By default, a report is a directory of part files, each with a header row. A typical run has one part file, while very
large runs are written in parallel. With ``single_file``, a report is one plain file written by a single task. Reports
are staged and moved to their final path only when complete. Existing reports are never overwritten.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.functions.ids import report_name_template
from genoledger.operators.spreading import repartition_for_fanout, with_tile
from genoledger.storage.filesystem import FileSystem, escape_glob
from genoledger.storage.task_files import Connections, absolute
from genoledger.storage.workspace import background, checkpoint_with_metrics

cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

# Standard CSV: escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

ROWS_PER_PART = 250_000

# With committer v2, each task commits its own files to the staging directory instead of the driver committing them all.
_COMMIT_IN_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Schemes on which Arrow can rename directories. Object stores have no native rename, so Hadoop's connector emulates it.
_RENAMED_IN_TASKS = ("file:", "hdfs:")


def report_file_name(report_date: dt.date) -> Column:
    """Return a column expression for each row's report file name."""
    return F.format_string(report_name_template(report_date), "cgs_number")


def write_report(
    report: DataFrame,
    folder: str,
    run: str,
    report_date: dt.date,
    single_file: bool = False,
) -> str:
    """Write one run's report to ``folder`` and return its path. An empty report still includes the header."""
    files = FileSystem(report.sparkSession, folder)
    path = _path(folder, report_name_template(report_date) % run)
    if files.exists(path):
        raise FileExistsError(path)
    sorted_df = report.coalesce(
        1 if single_file else report.count() // ROWS_PER_PART + 1
    ).sortWithinPartitions("sample_id")
    with files.staging_folder(folder.rstrip("/")) as staging_dir:
        _with_upper_case_header(sorted_df).write.csv(
            f"{staging_dir}/run", **CSV_OPTIONS
        )
        _publish(files, f"{staging_dir}/run", path, single_file)
    return path


def write_run_reports(
    reports: DataFrame,
    folder: str,
    report_date: dt.date,
    part_rows: int = ROWS_PER_PART,
    single_file: bool = False,
) -> int:
    """Write one report per run to ``folder`` and return the number of new reports.

    Existing reports are skipped, so an interrupted export is safe to retry. Runs with at most ``part_rows`` rows have
    one part file. Executors move reports to their final paths, and the driver handles any they cannot rename.
    """
    spark = reports.sparkSession
    files = FileSystem(reports.sparkSession, folder)
    keyed_df = reports.withColumn("_report", F.sha2("cgs_number", 256))
    tiled_df = (
        keyed_df.withColumn("_tile", F.lit(0))
        if single_file
        else with_tile(keyed_df, "_report", "sample_id", part_rows)
    )
    sorted_df = (
        repartition_for_fanout(tiled_df, "_report", "_tile")
        .drop("_tile")
        .sortWithinPartitions("_report", "sample_id")
    )
    with files.staging_folder(files.qualified(folder)) as staging_dir, background(
        spark
    ) as submit:
        writer = (
            _with_upper_case_header(sorted_df)
            .write.options(**_COMMIT_IN_TASKS)
            .partitionBy("_REPORT")
        )
        writer.csv(f"{staging_dir}/runs", **CSV_OPTIONS)
        staged_path = F.concat(F.lit(f"{staging_dir}/runs/_REPORT="), "_report").alias(
            "written"
        )
        moves_df = repartition_for_fanout(
            keyed_df.select(
                staged_path, report_file_name(report_date).alias("name")
            ).distinct(),
            "name",
        )
        publish = partial(
            _publish_in_task, folder=files.qualified(folder), single_file=single_file
        )
        outcomes_df, (run_count, skipped_count, pending_count) = (
            checkpoint_with_metrics(
                moves_df.mapInArrow(
                    publish, "written string, path string, outcome string"
                ),
                F.count("*"),
                *(
                    F.count_if(F.col("outcome") == outcome)
                    for outcome in ("kept", "left")
                ),
            )
        )
        for move in (
            outcomes_df.filter("outcome = 'left'").toLocalIterator()
            if pending_count
            else ()
        ):
            if files.exists(move.path):
                skipped_count += 1
            else:
                submit(_publish, files, move.written, move.path, single_file)
    if skipped_count:
        log.warning(
            "%d reports in %s were written earlier and stay as they are",
            skipped_count,
            folder,
        )
    return run_count - skipped_count


def _publish_in_task(
    batches: Iterator[pa.RecordBatch], folder: str, single_file: bool
) -> Iterator[pa.RecordBatch]:
    """Move staged reports to their final paths. On task retry, reports that were already moved count as published."""

    def try_publish(written: str, path: str) -> str:
        if not folder.startswith(_RENAMED_IN_TASKS):
            return "left"
        try:
            (files, source), (_, target) = (
                connections.to(absolute(uri)) for uri in (written, path)
            )
            entries = files.get_file_info(fs.FileSelector(source, allow_not_found=True))
            part_files = [
                entry.path for entry in entries if entry.base_name.startswith("part-")
            ]
            if files.get_file_info(target).type != fs.FileType.NotFound:
                return "kept" if part_files else "published"
            files.move(part_files[0] if single_file and part_files else source, target)
        except OSError:
            return "left"
        return "published"

    connections = Connections()
    for batch in filter(len, batches):
        sources = batch["written"].to_pylist()
        targets = [_path(folder, name) for name in batch["name"].to_pylist()]
        yield pa.record_batch(
            {
                "written": sources,
                "path": targets,
                "outcome": list(map(try_publish, sources, targets)),
            }
        )


def _publish(files: FileSystem, written: str, path: str, single_file: bool) -> None:
    if single_file:
        (written,) = files.glob(f"{escape_glob(written)}/part-*")
    files.move(written, path)


def _with_upper_case_header(report: DataFrame) -> DataFrame:
    return report.toDF(*(column.upper() for column in report.columns))


def _path(folder: str, name: str) -> str:
    """Build a report path. Run IDs come from input data, so path-unsafe characters are percent-encoded."""
    escaped_name = "".join(
        f"%{ord(char):02X}" if char in "%/:" or char < " " else char for char in name
    )
    return f"{folder.rstrip('/')}/{escaped_name}"
