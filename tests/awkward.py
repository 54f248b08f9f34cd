"""Generate small tables from pools of edge-case values to exercise key collisions and boundary conditions.

All IDs, sheet entries and malformed cells are synthetic test data.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from genoledger import schema
from tests.support import record

RUNS = ["CGS_000302", "CGS_000302", "R 2+é%41"]
GROUPS = ["100k_1", "0100k_2", "500k_1", "late"]
FOLDERS = ["a", "B", "é"]
RAW_IDS = [
    None,
    "",
    "NA",
    "Sample",
    "Sequence",
    "plain",
    "NC_045512.2",
    "NC_045512.2_v4",
    "S1__x",
    "S1_",
    "S4_NTC_L1",
]
RAW_IDS += [
    "S1_AB",
    "S1_AB_L1",
    "S2_AB_L1",
    "S2_CD_34_L1",
    "S3_EF-56_L1",
    "S3_-_L1",
    "S5_ab_L1",
    "S6_A\n_L1\n",
] * 2
RAW_IDS += [f"S7_X{number}_L1" for number in range(12)]
SHEET_IDS = [
    None,
    "NA",
    "--",
    "AB",
    " A-B",
    "ab",
    "A",
    "CD_34",
    "CD34",
    "EF-56",
    "EF57",
    "NTC",
    "N*A",
    "X1é",
    "X100",
]
SHEET_IDS += [f"X{number}" for number in range(12)]
NUMBERS = [
    "90",
    "89.9",
    "90.1",
    "007",
    "4.10",
    ".5",
    "5.",
    "+1e2",
    "-3",
    "0.0000005",
    "50",
    "49.99",
    "121",
    "0",
    "1",
]
INVALID_NUMBERS = [None, "NaN", "12F", "98,5", " 5", "5\n", "1e100", "Infinity", "٣"]
DATES = [
    "2021-03-01",
    "3/15/2021",
    "03/14/2021",
    "2021-03-29",
    "2021-04-01",
    "12/31/2020",
    "2020-02-29",
] * 2
DATES += [
    None,
    "2021-02-30",
    "2021-3-1",
    "13/1/2021",
    "2021-03-01\n",
    "44391",
    "2021-03-01 10:00",
]
TEXTS = [
    None,
    "",
    "n/a",
    "None",
    "a",
    "A",
    "a,b",
    ' say "hi" ',
    "two\nlines",
    "back\\slash",
    "é",
    "😀",
    "～",
    "Yes",
]
LINEAGES = [None, "None", "A", "A.1", "A.1.1", "A.10", "A.1.", ".B", "A..2", "a.1"]
MUTATIONS = ["C1T", "A2G", "G3T", "T4C", "C5A", "G6A", "", " C1T"]
TIMESTAMPS = [
    dt.datetime(2021, 3, 14, 1, 30) + dt.timedelta(hours=hours, microseconds=micros)
    for hours in (0, 1, 6, 12, 168, 174, 400)
    for micros in (0, 1)
]

_VALUE_POOLS = {
    "raw_id": RAW_IDS,
    "sample_id": SHEET_IDS,
    "coverage": NUMBERS * 12 + INVALID_NUMBERS,
    "average_depth": NUMBERS * 12 + INVALID_NUMBERS,
    "lineage": LINEAGES,
    "call_type": ["SYN", "NSYN", "DEL", "INS", "syn", None],
    "base_pos": ["1", "2", "3", "4", "10", "010", "1e1", "499", "500", "x", None],
    "snp": ["C>T"] * 6 + ["A>G", "NA"],
    "feature": ["gly", "rep", None],
    "animal_id": ["an1", "an1", "an2", None],
    "vaccine_type": ["None", "vax", None],
    **dict.fromkeys(
        ["freq", "read_depth", "age", "ct_value"], NUMBERS * 2 + INVALID_NUMBERS
    ),
    **dict.fromkeys(
        ["mut_syn", "mut_nsyn", "indels", "subclonal"],
        ["0", "0.0", "0", "0", "1", "x", None],
    ),
}

_FILE_NAMES = {
    "_metrics/01_Cleaning.met": schema.CLEANING,
    "_metrics/02_Aligned.met": schema.ALIGNED,
    "_metrics/03_SNP_Table.met": schema.SNP,
    "results.csv": schema.LINEAGE,
    "results (1).gb": schema.LINEAGE,
    "nextclade.tsv": schema.CLADE,
    "nextclade": schema.CLADE,
    "_snps/S1_AB_L1.snp": schema.VARIANTS,
    "_snps/a.snp.snp": schema.VARIANTS,
    "_snps/.snp": schema.VARIANTS,
    "_snps/run_snpSummary.snp": schema.VARIANTS,
    **dict.fromkeys(
        [
            "b.gb",
            "a.gb",
            "REF.GB",
            "Results.csv",
            "old/results.csv",
            "/results.csv",
            "_snps/x.snp\n",
            "",
        ]
    ),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)
    files = _files(rng)
    variant_files = [f"{raw_id}.snp" for raw_id in RAW_IDS[1:]] + [
        "x_snpSummary.snp",
        "notes.txt",
    ]
    folder_key = {"run_id": RUNS[0], "grp": GROUPS[0], "folder": FOLDERS[0]}
    sibling_files = [
        "S1_AB_L1.snp",
        "S4_NTC_L1.snp",
        "S7_X1_L1.snp",
        "S7_X2_L1.snp",
        "S7_X3_L1.snp",
        "plain.snp",
    ]
    calls = _lines(rng, schema.VARIANTS, 400, variant_files)
    calls += [
        {**call, **folder_key}
        for call in _lines(rng, schema.VARIANTS, 200, sibling_files)
    ]
    return {
        "run_files": files,
        "inbox_files": files,
        "cleaning_metrics": _lines(rng, schema.CLEANING, 300),
        "aligned_metrics": _lines(rng, schema.ALIGNED, 700),
        "snp_metrics": _lines(rng, schema.SNP, 300),
        "lineage_calls": _lines(rng, schema.LINEAGE, 250),
        "clade_calls": _lines(rng, schema.CLADE, 250),
        "variant_calls": calls,
        "metadata_sheet": _with_gaps(
            rng, _lines(rng, schema.METADATA_SHEET, 60), "line_no"
        ),
        "assigned_sheet": _with_gaps(
            rng, _lines(rng, schema.ASSIGNED_SHEET, 40), "line_no"
        ),
        "study_sheet": [
            {**row, "run_id": RUNS[0]} for row in _lines(rng, schema.STUDY_SHEET, 40)
        ],
        "archive_cells": _with_gaps(rng, _generate_archive(rng), "cell_id"),
    }


def _generate_cell(rng: random.Random, column: str) -> str | None:
    if column in ("substitutions", "aa_substitutions"):
        return ",".join(rng.choices(MUTATIONS, k=rng.randrange(8)))
    return rng.choice(_VALUE_POOLS.get(column, DATES if "date" in column else TEXTS))


def _lines(
    rng: random.Random,
    kind: schema.FileKind,
    count: int,
    file_names=("first", "first", "second"),
):
    return [
        {
            "run_id": rng.choice(RUNS),
            "grp": rng.choice(GROUPS),
            "folder": rng.choice(FOLDERS),
            "file_name": rng.choice(file_names),
            "modified_at": rng.choice(TIMESTAMPS),
            **{column: _generate_cell(rng, column) for column in kind.headers},
        }
        for _ in range(count)
    ]


def _with_gaps(rng: random.Random, rows: list[dict], column: str) -> list[dict]:
    row_ids = rng.sample(range(-100_000, 2_000_000), len(rows))
    return [{**row, column: row_id} for row, row_id in zip(rows, row_ids)]


def _generate_archive(rng: random.Random) -> list[dict]:
    pools = {
        "SAMPLE_ID": ["AB", "AB", "X1", "AB,X1", "", "NTC", None],
        "CGS_Number": [*RUNS, None, ""],
        "TIMESTAMP": [f"2021010{day}, 09:00:00" for day in range(1, 6)] + [None],
        "FileName": ["Metadata.csv", "Metadata.csv", "Assigned_samples.csv", None],
        "Sex": ["F", "M", "F,M", "", None],
    }
    attributes = {
        "analysis": [
            "SAMPLE_ID",
            "CGS_Number",
            "Lineage",
            "clade",
            "PATH",
            "FASTA_PATH",
            "COVERAGE",
            "coverage",
        ],
        "metadata": [
            "SAMPLE_ID",
            "TIMESTAMP",
            "FileName",
            "Sex",
            "Age",
            "GROUP",
            "Type",
            "TYPE",
        ],
        "variants": ["SAMPLE_ID", "TYPE", "BASE", "FREQ", "other"] * 3,
        "Analysis": ["SAMPLE_ID", "CGS_Number"],
    }
    records = {}
    for _ in range(400):
        table = rng.choice(["analysis", "metadata"] * 2 + list(attributes))
        names = [
            name
            for name in attributes[table]
            for _ in range(rng.choice([0, 2] + [1] * 14))
        ]
        cells = [
            (name, rng.choice(pools.get(name, TEXTS[:7] + ["1", "2021-03-01"])))
            for name in names
        ]
        loads = [-1, 3, 5, 8, 9 if table in schema.STORE_TABLES else 99]
        for _ in range(rng.choice([1, 1, 2])):
            records[table, rng.choice(loads), rng.randrange(40)] = cells
    for load, raw_id in (
        (3, "S1_AB_L1"),
        (5, "S2_AB"),
        (5, "S4_NTC_L1"),
        (8, "S1_"),
        (8, "plain"),
        (21, "S1_AB_L1"),
    ):
        calls = [
            (raw_id, "1", "C>T", "50"),
            (raw_id, "1", "C>T", str(load * 12)),
            (raw_id, "01", "C>T", "1e1"),
        ]
        calls += [(raw_id, "2", None, "9"), (raw_id, "3", "C>T", "12F")]
        variant_cells = [
            cell
            for call in calls
            for cell in zip(("SAMPLE_ID", "BASE", "SNP", "FREQ"), call)
        ]
        records["variants", load, 50 + len(raw_id)] = variant_cells
    records["analysis", 2, 1] = [
        ("SAMPLE_ID", "AB"),
        ("CGS_Number", RUNS[0]),
        ("clade", "a"),
    ]
    records["metadata", 2, 0] = [
        ("SAMPLE_ID", "AB"),
        ("TIMESTAMP", pools["TIMESTAMP"][0]),
        ("Sex", "F"),
    ]
    records["metadata", 20, 0] = [("unknown", None)]
    return [cell for key, cells in records.items() for cell in record(*key, *cells)]


def _files(rng: random.Random) -> list[dict]:
    kinds = {
        "no_slash": None,
        "/top": None,
        f"//{RUNS[0]}/override.txt": None,
        f"x/{RUNS[0]}/override.txt": None,
    }
    for root, runs in {"/one": RUNS[:1], "/two": RUNS[1:], "/unused": []}.items():
        kinds[f"{root}/_Metadata/Metadata.csv"] = schema.METADATA_SHEET
        kinds[f"{root}/_Assigned/Assigned_samples.csv"] = schema.ASSIGNED_SHEET
        kinds[f"{root}/{RUNS[-1]}/override.txt"] = schema.STUDY_SHEET
        for run, grp, folder in (
            (run, grp, folder) for run in runs for grp in GROUPS for folder in FOLDERS
        ):
            for name, kind in _FILE_NAMES.items():
                if rng.random() < 0.7:
                    kinds[f"{root}/{run}/analyzed_data/{grp}/{folder}/{name}"] = kind
            for raw_id in rng.sample(RAW_IDS[1:], 8):
                kinds[
                    f"/genomes/{run}/Analyzed_data/{grp}/{folder}/_genomes/{raw_id}.fasta"
                ] = None
    contents = {
        path: _generate_file_bytes(rng, kind) if kind else rng.choice([b"", b"x"])
        for path, kind in kinds.items()
    }
    return [
        {
            "file_path": path,
            "modified_at": rng.choice(TIMESTAMPS),
            "file_bytes": content,
            "size_bytes": len(content),
        }
        for path, content in contents.items()
    ]


def _generate_file_bytes(rng: random.Random, kind: schema.FileKind) -> bytes:
    columns = {
        header: column for column, header in kind.headers.items() if rng.random() < 0.95
    }
    for extra in (
        "READS",
        "READS_x",
        "MAP.Q",
        "TYPE",
        "CGS_Number",
        "Lineage",
        "TIMESTAMP",
        "PATH",
        "COVERAGE",
        "a,b",
    ):
        if rng.random() < 0.25:
            columns.setdefault(extra, "coverage")
    header = rng.sample(list(columns), len(columns))
    rows = [header] if rng.random() < 0.93 else [["a banner"], header]
    for _ in range(25 if kind in schema.SHEET_KINDS else rng.choice([0, 4, 12])):
        cells = [_generate_cell(rng, columns[name]) or "" for name in header]
        rows.append(
            rng.choice(
                [cells] * 8 + [cells[:1], cells + ["surplus"], [], [""] * len(cells)]
            )
        )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    newline = rng.choice(["\n", "\r\n"])
    csv.writer(
        buffer, delimiter=kind.separator, quoting=quoting, lineterminator=newline
    ).writerows(rows)
    csv_text = buffer.getvalue()
    body = rng.choice(
        [csv_text] * 12
        + [csv_text.removesuffix(newline), newline + csv_text, newline, ""]
    )
    return (
        body.encode("latin-1", "ignore")
        if kind.latin1
        else body.encode(rng.choice(["utf-8", "utf-8-sig"]))
    )
