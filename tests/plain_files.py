"""Plain Python reference implementation of the file readers and inbox load, processing one file at a time."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from genoledger.crosscheck import crosscheck_sql
from genoledger.functions.cells import MISSING_TOKENS
from genoledger.schema import CLADE, FOLDER_KEY, LINEAGE, TABLE_KINDS, VARIANTS
from tests.support import parse_number, record, run_sql

KINDS = {kind.name: kind for kind in TABLE_KINDS}
LOAD_TIMESTAMP = "20220601, 09:05:03"


@dataclass
class ParsedFile:
    listed: dict
    header: list[str]
    lines: list[list[str]]

    def __getitem__(self, column):
        return self.listed[column]

    @property
    def kind(self):
        return KINDS[self["kind"]]

    @property
    def folder(self):
        return tuple(self[key] for key in FOLDER_KEY)

    @property
    def usable(self):
        return self.kind.key in self.header if self.kind.key else bool(self.header)

    def place(self, *columns):
        return {column: self[column] for column in columns}

    def numbered_rows(self):
        for line_no, cells in enumerate(self.lines, 1):
            row = dict.fromkeys(self.header)
            row.update(
                (name, cell)
                for name, cell in zip(self.header, cells)
                if cell not in MISSING_TOKENS
            )
            yield line_no, row


class ReferenceInbox:
    """Compute the expected rows for each query in a method of the same name."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        inbox_files = pq.read_table(f"{data_dir}/inbox_files.parquet")
        self.listing = run_sql(
            crosscheck_sql("listed_files"), data_dir, run_files=inbox_files
        ).to_pylist()
        self.genomes = run_sql(
            crosscheck_sql("fasta_manifest"), data_dir, run_files=inbox_files
        ).to_pylist()
        self.files = [_parse(entry) for entry in self.listing if entry["kind"] in KINDS]

    def loaded(self, *kinds):
        selected_files = (
            file for file in self.files if file["chosen"] or not file["of_tool"]
        )
        return [
            file for file in selected_files if file["kind"] in kinds and file.usable
        ]

    def read_metric_files(self):
        return [
            {
                **file.place("kind", *FOLDER_KEY),
                "line_no": line_no,
                "raw_id": row["SAMPLE"],
                **_make_cell(name, row[name]),
            }
            for file in self.loaded("cleaning", "aligned", "snp")
            for line_no, row in file.numbered_rows()
            for name in row
            if name != "SAMPLE"
        ]

    def read_sheet_files(self):
        return [
            {
                **file.place("file_path", "kind"),
                "line_no": line_no,
                **_make_cell(name, row[name]),
            }
            for file in self.loaded("metadata", "assigned", "study")
            for line_no, row in file.numbered_rows()
            for name in row
        ]

    def read_lineage_files(self):
        return self._fixed(LINEAGE, "file_name")

    def read_clade_files(self):
        return self._fixed(CLADE, "file_name")

    def read_variant_files(self):
        calls = self._fixed(VARIANTS, "file_path")
        return [
            {**call, "raw_id": call["file_path"].rsplit("/")[-1].removesuffix(".snp")}
            for call in calls
        ]

    def _fixed(self, kind, file_column):
        return [
            {
                **file.place(*FOLDER_KEY, file_column),
                "line_no": line_no,
                **{c: row.get(h) for c, h in kind.headers.items()},
            }
            for file in self.loaded(kind.name)
            for line_no, row in file.numbered_rows()
        ]

    def inbox_file_check(self):
        for file in self.files:
            num_short = sum(len(line) < len(file.header) for line in file.lines)
            num_long = sum(len(line) > len(file.header) for line in file.lines)
            num_missing = len(set(file.kind.headers.values()) - set(file.header))
            failures = {
                "empty": not file.header,
                "no_key": not file.usable,
                "ragged": num_short + num_long,
                "incomplete": num_missing,
            }
            yield {
                **file.place("file_path", "kind"),
                "header_cells": len(file.header),
                "data_lines": len(file.lines),
                "short_lines": num_short,
                "long_lines": num_long,
                "absent_columns": num_missing,
                "status": next(
                    (name for name, failed in failures.items() if failed), "ok"
                ),
            }

    def header_drift(self):
        timestamps_by_layout = defaultdict(list)
        for file in self.files:
            if file.header:
                timestamps_by_layout[file["kind"], tuple(file.header)].append(
                    file["modified_at"]
                )
        for (kind, header), timestamps in timestamps_by_layout.items():
            expected_columns = set(KINDS[kind].headers.values())
            yield {
                "kind": kind,
                "layout": "|".join(header),
                "files": len(timestamps),
                "first_seen": min(timestamps),
                "last_seen": max(timestamps),
                "added": "|".join(sorted(set(header) - expected_columns)),
                "absent": "|".join(sorted(expected_columns - set(header))),
            }

    def delivery_admission(self):
        deliveries = defaultdict(list)
        for entry in self.listing:
            if path_match := re.match(
                "/([^/]+)/([^/]+)/analyzed_data/", entry["file_path"]
            ):
                deliveries[path_match.groups()].append(entry)
        files_by_path = {file["file_path"]: file for file in self.files}
        for (root, run), run_entries in deliveries.items():
            metric_files = [
                files_by_path[entry["file_path"]]
                for entry in run_entries
                if entry["kind"] in ("cleaning", "aligned", "snp")
            ]
            raw_ids = {
                row["SAMPLE"] or ""
                for file in metric_files
                if file.usable
                for _, row in file.numbered_rows()
            }
            samples = {_core_id(raw_id) for raw_id in raw_ids if "_" in raw_id}
            required_sheets = {
                "metadata": "_Metadata/Metadata.csv",
                "assigned": "_Assigned/Assigned_samples.csv",
            }
            if not any(entry["kind"] in ("lineage", "clade") for entry in run_entries):
                required_sheets = {"study": f"{run}/override.txt"}
            rows = [
                {"root": root, "kind": kind, "file_path": f"/{root}/{path}"}
                for kind, path in required_sheets.items()
            ]
            for row in rows:
                sheet = files_by_path.get(row["file_path"])
                entry = {
                    record["SAMPLE_ID"]
                    for file, record in self._sheet_records()
                    if file is sheet
                }
                row.update(
                    run_id=run,
                    status=_sheet_status(sheet),
                    samples=len(samples),
                    listed=len(samples & entry),
                )
            yield from (
                {**row, "admitted": all(row["status"] == "ok" for row in rows)}
                for row in rows
            )

    def open_schema_metrics(self):
        return [
            {**key, **_make_cell(*cell)}
            for key, cells in self._metric_records()
            for cell in cells
        ]

    def _metric_records(self):
        by_folder = defaultdict(dict)
        for file in self.loaded("cleaning", "aligned", "snp"):
            by_folder[file.folder][file["kind"]] = (
                _average_by_raw_id(file)
                if file["kind"] == "aligned"
                else _group_by_raw_id(file)
            )
        for folder, files in by_folder.items():
            join_inputs = [
                files.get(kind, ([], {})) for kind in ("cleaning", "aligned", "snp")
            ]
            names = _add_join_suffixes(
                _add_join_suffixes(join_inputs[0][0], join_inputs[1][0]),
                join_inputs[2][0],
            )
            for raw_id in {raw_id for _, lines in join_inputs for raw_id in lines}:
                for cleaning, aligned, snp in product(
                    *(
                        by_id.get(raw_id, [(0, [None] * len(c))])
                        for c, by_id in join_inputs
                    )
                ):
                    key = dict(
                        zip(FOLDER_KEY, folder),
                        raw_id=raw_id,
                        cleaning_line=cleaning[0],
                        snp_line=snp[0],
                    )
                    yield key, list(zip(names, cleaning[1] + aligned[1] + snp[1]))

    def _analysis_records(self):
        """Yield the run ID, sample ID and cells of each analysis record."""
        inputs_by_key = defaultdict(lambda: ([], [], []))
        for key, cells in self._metric_records():
            folder_files = (
                file
                for file in self.listing
                if all(file[part] == key[part] for part in FOLDER_KEY)
            )
            genbank = "".join(
                sorted(
                    file["file_name"]
                    for file in folder_files
                    if file["kind"] == "genbank"
                )
            )
            derived_cells = {
                "CGS_Number": key["run_id"],
                "GENBANK_REFERENCE_FILE": genbank,
            }
            reserved_names = {
                "SAMPLE_ID",
                *derived_cells,
                *LINEAGE.columns.values(),
                *CLADE.columns.values(),
            }
            metric_cells = [cell for cell in cells if cell[0] not in reserved_names]
            inputs_by_key[key["run_id"], key["grp"], key["raw_id"]][0].append(
                [*metric_cells, *derived_cells.items()]
            )
        for side, kind in enumerate((LINEAGE, CLADE), 1):
            for line in self._fixed(kind, "file_name"):
                if line["raw_id"] not in (None, "NC_045512.2", "NC_045512.2_v4"):
                    cells = [
                        (header, line[column])
                        for column, header in kind.columns.items()
                    ]
                    inputs_by_key[line["run_id"], line["grp"], line["raw_id"]][
                        side
                    ].append(cells)
        for (run, _, raw_id), join_inputs in inputs_by_key.items():
            if "_" in raw_id:
                sample = _core_id(raw_id)
                for parts in product(*(side or [[]] for side in join_inputs)):
                    yield run, sample, [
                        ("SAMPLE_ID", sample),
                        *(cell for part in parts for cell in part),
                    ]

    def _sheet_records(self):
        for file in self.loaded("metadata", "assigned", "study"):
            for _, row in file.numbered_rows():
                sample = row["SAMPLE_ID"] and re.sub(
                    r"\W", "", row["SAMPLE_ID"], flags=re.A
                )
                yield file, {
                    **row,
                    "SAMPLE_ID": sample,
                    "FileName": file["file_name"],
                    "TIMESTAMP": LOAD_TIMESTAMP,
                }

    def inbox_load(self):
        cells = [
            ("analysis", sample, *cell)
            for _, sample, cells in self._analysis_records()
            for cell in cells
        ]
        cells += [
            ("metadata", row["SAMPLE_ID"], *cell)
            for _, row in self._sheet_records()
            for cell in row.items()
        ]
        for call in self.read_variant_files():
            attributes = {"raw_id": "SAMPLE_ID", **VARIANTS.columns}
            cells += [
                ("variants", call["raw_id"], name, call[column])
                for column, name in attributes.items()
            ]
        columns = ["store_name", "sample_id", "attr_id", "attr_val"]
        return [
            dict(zip(columns, cell), cells=count)
            for cell, count in Counter(cells).items()
            if cell[3] is not None
        ]

    def inbox_to_report(self):
        records = list(self._analysis_records())
        for run in {run for run, _, _ in records}:
            roots = {
                file["part"][1]
                for file in self.listing
                if file["part"][2:4] == [run, "analyzed_data"]
            }
            archive_records = [
                ("analysis", [*cells, ("FASTA_PATH", genome["fasta_path"])])
                for genome in self.genomes
                if genome["used"] and genome["run_id"] == run
                for record_run, sample, cells in records
                if (record_run, sample) == (run, genome["sample_id"])
            ]
            archive_records += [
                ("metadata", row.items())
                for file, row in self._sheet_records()
                if file["part"][1] in roots and file["kind"] != "study"
            ]
            cells = [
                cell
                for row_id, (table, cells) in enumerate(archive_records)
                for cell in record(table, 1, row_id, *cells)
            ]
            archive_table = pa.Table.from_pylist(
                cells + record("variants", 1, 0, ("SNP", "C>T"))
            )
            yield from run_sql(
                crosscheck_sql("surveillance_rows"),
                self.data_dir,
                archive_cells=archive_table,
            ).to_pylist()


def _parse(entry: dict) -> ParsedFile:
    kind = KINDS[entry["kind"]]
    text = entry["file_bytes"].decode("latin-1" if kind.latin1 else "utf-8-sig")
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=kind.separator)
    header, *lines = [line for line in reader if line] or [[]]
    return ParsedFile(entry, header, lines)


def _sheet_status(sheet):
    if sheet is None:
        return "absent"
    return "unusable" if not sheet.usable else "ok" if sheet.lines else "no_lines"


def _core_id(raw_id):
    return re.fullmatch(r"[^_]*_(.*?)(_[^_]*)?", raw_id, re.S)[1]


def _make_cell(name, value):
    return {"attr_id": name, "attr_val": value}


def _group_by_raw_id(file: ParsedFile):
    """Return a metric file's column names and its rows grouped by raw ID."""
    columns = [name for name in file.header if name != "SAMPLE"]
    excluded_ids = (
        (None, "Sample", "Sequence") if file["kind"] == "cleaning" else (None,)
    )
    rows_by_id = defaultdict(list)
    for line_no, row in file.numbered_rows():
        if row["SAMPLE"] not in excluded_ids:
            rows_by_id[row["SAMPLE"]].append((line_no, [row[name] for name in columns]))
    return columns, rows_by_id


def _average_by_raw_id(file: ParsedFile):
    rows = [row for _, row in file.numbered_rows()]
    columns = [
        n
        for n in file.header
        if n != "SAMPLE" and None not in (parse_number(row[n] or "0") for row in rows)
    ]

    def compute_mean(raw_id, name):
        values = [
            Decimal(row[name]) for row in rows if row["SAMPLE"] == raw_id and row[name]
        ]
        if not values:
            return None
        rounded = (sum(values) / len(values)).quantize(
            Decimal("0.000001"), ROUND_HALF_UP
        )
        text = f"{rounded + 0:f}".rstrip("0")
        return text + "0" * text.endswith(".")

    return columns, {
        raw_id: [(0, [compute_mean(raw_id, name) for name in columns])]
        for raw_id in _group_by_raw_id(file)[1]
    }


def _add_join_suffixes(left_cols, right_cols):
    return [name + "_x" * (name in right_cols) for name in left_cols] + [
        name + "_y" * (name in left_cols) for name in right_cols
    ]
