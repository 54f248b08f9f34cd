"""End-to-end tests of archive loads, report loads and reports for one run folder on disk.

Samples and sheet entries are synthetic, and expected results are computed by hand.
"""

import csv
import datetime as dt
import shutil
from pathlib import Path

import pytest

from genoledger.archive.calls import restore_calls
from genoledger.archive.inventory import load_sizes
from genoledger.cli import main
from genoledger.ingest.delivery import FileDelivery
from genoledger.plans.loads import load_runs
from genoledger.schema import SheetPaths
from genoledger.sources.admission import AdmissionError
from genoledger.storage.cell_store import CellStore
from tests.support import assert_same_rows, create_df, read_report, to_sorted_tuples

LOADED_AT = dt.datetime(2021, 11, 18, 9, 5, 3)
RUN = "CGS_000302"
FIRST = "100k_20211101/set 1+é%"
SECOND = "500k_20211102/set[2]"

TOOL_FILES = {
    f"{FIRST}/_metrics/01_Cleaning.met": """SAMPLE|INPUT|RAW READS
        Sample|INPUT|RAW READS
        S1_AB12_L001|100k|1000
        S2_CD_34_L001|100k|2000
        S3_EF-56_L001|100k|3000
        S4_GH78_L001|100k|4000
        Undetermined|100k|9""",
    f"{FIRST}/_metrics/02_Aligned.met": """SAMPLE|READ|COVERAGE|AVG DEPTH
        S1_AB12_L001|R1|99|100
        S1_AB12_L001|R2|98|200
        S2_CD_34_L001|R1|90|50
        S2_CD_34_L001|R2|NA|70""",
    f"{FIRST}/_metrics/03_SNP_Table.met": "SAMPLE|MUTATIONS\nS1_AB12_L001|30\nS3_EF-56_L001|5",
    f"{FIRST}/results.csv": "\ufeffSequence name,Lineage\nS1_AB12_L001,B.1\nS5_IJ90_L001,AY.4\nNC_045512.2,B\n,B",
    f"{FIRST}/results_rerun.csv": "Sequence name,Lineage\nS1_AB12_L001,ignored",
    f"{FIRST}/nextclade.tsv": """seqName|clade|aaSubstitutions
        S1_AB12_L001|21A|S:L452R,S:D614G
        S2_CD_34_L001|21J|S:D614G
        NC_045512.2_v4|19A|""",
    f"{FIRST}/_snps/S1_AB12_L001.snp": "BASE|SNP\n241|C>T\n3037|C>T",
    f"{FIRST}/_snps/S2_CD_34_L001.snp": "SNP|BASE\nA>G|007",
    f"{FIRST}/_snps/S3_EF-56_L001.snp": "",
    f"{FIRST}/_snps/run_snpSummary.snp": "BASE|SNP\n1|A>C",
    f"{FIRST}/b.gb": "LOCUS",
    f"{FIRST}/a.gb": "",
    f"{SECOND}/_metrics/01_Cleaning.met": "RAW READS|SAMPLE|INPUT\n5000|S1_AB12_L001|500k",
    f"{SECOND}/_metrics/02_Aligned.met": "SAMPLE|COVERAGE|AVG DEPTH\nS1_AB12_L001|100|400\nS1_AB12_L001|99|600",
    f"{SECOND}/_metrics/03_SNP_Table.met": "SAMPLE|MUTATIONS\nS1_AB12_L001|31",
    f"{SECOND}/nextclade.tsv": "seqName|clade|aaSubstitutions\nS1_AB12_L001|21A|S:D614G",
    f"{SECOND}/_snps/S1_AB12_L001.snp": "BASE|SNP\n241|C>T",
    "500k_20211102/misfiled/01_Cleaning.met": "SAMPLE\nS9_AT_THE_WRONG_DEPTH",
}
GENOMES = [
    (FIRST, raw_id)
    for raw_id in ("S1_AB12_L001", "S2_CD_34_L001", "S3_EF-56_L001", "S5_IJ90_L001")
]
GENOMES += [(SECOND, "S1_AB12_L001"), (SECOND, "S4_GH78_L001")]


@pytest.fixture(scope="module")
def lab(tmp_path_factory) -> Path:
    lab_dir = tmp_path_factory.mktemp("lab") / "site {1}"
    files = {
        **{
            f"data/{RUN}/analyzed_data/{path}": text
            for path, text in TOOL_FILES.items()
        },
        **{
            f"genomes/{RUN}/Analyzed_data/{folder}/_genomes/{raw_id}.fasta": ""
            for folder, raw_id in GENOMES
        },
        "data/_Metadata/Metadata.csv": "SAMPLE_ID,Age,Sex\nAB-12,34,F\nAB 12,35,F\nEF-56,50,M\nZZ99,20,M",
        "data/_Assigned/Assigned_samples.csv": "SAMPLE_ID,CT value\nAB12,21.5\nCD_34,30.2",
        f"data/{RUN}/override.txt": "SAMPLE_ID|GROUP\nGH78|control",
        "data/CGS_000001/analyzed_data/g/f/_metrics/01_Cleaning.met": "SAMPLE\nS1_NOT_ASKED_FOR",
    }
    for path, text in files.items():
        (lab_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (lab_dir / path).write_text(
            "\n".join(map(str.lstrip, text.split("\n"))).replace("|", "\t"),
            encoding="utf-8",
        )
    return lab_dir


@pytest.fixture(scope="module")
def delivery(spark, lab):
    return FileDelivery.from_folders(spark, [f"{lab}/data/{RUN}/"], f"{lab}/genomes")


def test_archive_load_stores_all_records_and_data_quality_findings(
    spark, delivery, tmp_path
):
    store = CellStore(spark, str(tmp_path))
    load_runs(delivery, store, 7, LOADED_AT)

    sizes = to_sorted_tuples(
        load_sizes(store.cells()),
        "store_name",
        "records",
        "cells",
        "first_row_id",
        "last_row_id",
    )
    assert sizes == [
        ("analysis", 6, 5 * 24 + 19, 1, 6),
        ("metadata", 7, 4 * 5 + 3 * 4, 0, 6),
        ("variants", 3, 4 * 12, 2, 5),
    ]
    calls = to_sorted_tuples(
        restore_calls(store.cells()), "row_id", "rec_no", "base_pos", "snp"
    )
    assert calls == [
        (2, 1, "241", "C>T"),
        (2, 2, "3037", "C>T"),
        (3, 1, "007", "A>G"),
        (5, 1, "241", "C>T"),
    ]
    genbank_df = store.cells().filter("attr_id = 'GENBANK_REFERENCE_FILE'")
    assert [name for _, name in to_sorted_tuples(genbank_df, "row_id", "attr_val")] == [
        "a.gbb.gb"
    ] * 4 + [None, ""]

    assert to_sorted_tuples(store.findings("folder_gaps"), "folder", "lacking") == [
        ("misfiled", "cleaning,aligned,snp")
    ]
    assert to_sorted_tuples(store.findings("unusable_files"), "kind", "reason") == [
        ("variants", "empty")
    ]
    quarantined = to_sorted_tuples(
        store.findings("quarantine"), "kind", "raw_id", "reason"
    )
    assert quarantined == [
        ("cleaning", "Undetermined", "no_core_id"),
        ("lineage", None, "no_raw_id"),
    ]


def test_cli_loads_compacts_and_reports_a_study(spark, lab, tmp_path):
    for _ in range(2):
        main(
            [
                "load",
                f"{tmp_path}/store",
                f"{lab}/data/{RUN}",
                "--study",
                "--loaded-at",
                LOADED_AT.isoformat(),
            ]
        )
    main(["compact", f"{tmp_path}/store", f"{tmp_path}/compact"])
    main(
        [
            "report",
            f"{tmp_path}/compact",
            f"{tmp_path}/out",
            "--study",
            "--run",
            RUN,
            "--date",
            "2021-11-19",
        ]
    )

    load_ids = {
        name: to_sorted_tuples(
            CellStore(spark, f"{tmp_path}/{name}").cells(), "file_id"
        )
        for name in ("store", "compact")
    }
    assert (set(load_ids["store"]), set(load_ids["compact"])) == ({(1,), (2,)}, {(1,)})
    header, rows = read_report(
        tmp_path / "out" / f"PRELIMINARY_REPORT_20211119_{RUN}.csv"
    )
    groups = {row[0]: row[header.index("GROUP")] for row in rows}
    assert groups == {"AB12": "", "CD_34": "", "EF-56": "", "GH78": "control"}
    assert {row[header.index("LINEAGE")] for row in rows} == {""}


@pytest.fixture
def own_lab(lab, tmp_path) -> Path:
    """Return a per-test copy of the lab directory that is safe to modify."""
    return shutil.copytree(lab, tmp_path / "lab")


def read_report_column(path: Path, column: str) -> dict[str, str]:
    with path.open(newline="", encoding="utf-8") as csv_file:
        return {row["SAMPLE_ID"]: row[column] for row in csv.DictReader(csv_file)}


def test_hidden_and_unexpected_nested_files_load_identically_from_disk_and_table(
    spark, own_lab, tmp_path
):
    edge_case_files = {
        f"{FIRST}/_snps/_CD_L1.snp": "BASE\tSNP\n9\tG>A",
        f"{FIRST}/_snps/.S8_XY_L1.snp": "BASE\tSNP\n8\tG>A",
        f"{SECOND}/_ref.gb": "",
        "500k_20211102/stray/_metrics/01_Cleaning.txt": "SAMPLE",
        "_early/.deep/a/b/c/notes": "",
    }
    for path, text in edge_case_files.items():
        (file := own_lab / f"data/{RUN}/analyzed_data/{path}").parent.mkdir(
            parents=True, exist_ok=True
        )
        file.write_text(text)
    files = [
        path
        for path in (own_lab / "data").rglob("*")
        if path.is_file() and "CGS_000001" not in path.parts
    ]
    rows = [(f"{own_lab}/data", str(path), path.read_bytes()) for path in files]
    disk_store, table_store = (
        CellStore(spark, f"{tmp_path}/{name}") for name in ("disk", "table")
    )
    load_runs(
        FileDelivery.from_folders(spark, [f"file://{own_lab}/data/{RUN}"]),
        disk_store,
        1,
        LOADED_AT,
    )
    files_df = create_df(
        spark, "root string, file_path string, file_bytes binary", rows
    )
    load_runs(FileDelivery(files_df), table_store, 1, LOADED_AT)

    assert_same_rows(disk_store.cells(), table_store.cells())
    assert {("_CD_L1",), (".S8_XY_L1",), ("_ref.gb",)} <= set(
        to_sorted_tuples(disk_store.cells(), "attr_val")
    )
    for name in ("folder_gaps", "sheet_gaps", "quarantine", "unusable_files"):
        assert_same_rows(disk_store.findings(name), table_store.findings(name))
    assert to_sorted_tuples(disk_store.findings("folder_gaps"), "folder") == [
        (".deep",),
        ("misfiled",),
        ("stray",),
    ]


def test_load_fails_on_renamed_sheet_unless_path_is_configured(
    spark, own_lab, tmp_path
):
    store = CellStore(spark, f"{tmp_path}/store")
    run_dir = f"{own_lab}/data/{RUN}"
    store.replace(
        "metadata",
        create_df(spark, "file_id bigint, attr_val string", [(1, "earlier")]),
        1,
    )
    (own_lab / "data/_Metadata/Metadata.csv").rename(
        own_lab / "data/_Metadata/Site's metadata.csv"
    )
    base_args = [
        "load-and-report",
        store.path,
        f"{tmp_path}/out",
        run_dir,
        "--fasta-root",
        f"{own_lab}/genomes",
    ]

    with pytest.raises(SystemExit, match="usable sheet: 1"):
        main(["check", f"{tmp_path}/refused", run_dir])
    with pytest.raises(AdmissionError):
        main(base_args)
    assert to_sorted_tuples(
        store.findings("sheet_gaps"), "run_id", "kind", "status"
    ) == [(RUN, "metadata", "absent")]
    assert (
        to_sorted_tuples(store.cells(), "attr_val") == [("earlier",)]
        and not (tmp_path / "out").exists()
    )

    sheet_args = ["--metadata-sheet", "_Metadata/Site's metadata.csv"]
    main(
        [*base_args, *sheet_args, "--single-file", "--loaded-at", LOADED_AT.isoformat()]
    )
    assert (
        read_report_column(
            tmp_path / "out" / f"PRELIMINARY_REPORT_20211118_{RUN}.csv", "AGE"
        )["AB12"]
        == "34,35"
    )
    assert ("Metadata.csv",) in to_sorted_tuples(
        store.cells().filter("attr_id = 'FileName'"), "attr_val"
    )


def test_study_load_with_custom_sheet_path_and_separator_can_be_extended(
    spark, own_lab, tmp_path
):
    run_dir = own_lab / "data" / RUN
    store = CellStore(spark, f"{tmp_path}/store")
    (run_dir / "sheets").mkdir()
    (run_dir / "sheets/animals.txt").write_text('SAMPLE_ID|GROUP\nGH78|"a|b"\nNEW|late')
    main(
        [
            "load",
            store.path,
            str(run_dir),
            "--study",
            "--study-sheet",
            "sheets/animals.txt",
            "--study-separator",
            "|",
        ]
    )
    (run_dir / "analyzed_data/later/f/_metrics").mkdir(parents=True)
    (run_dir / "analyzed_data/later/f/_metrics/01_Cleaning.met").write_text(
        "SAMPLE\nS1_NEW_L1"
    )
    for retry_args in ([], ["--instalment", "2"]):
        main(
            [
                "extend",
                store.path,
                str(run_dir),
                "--study",
                "--load-id",
                "1",
                "--group",
                "later",
                *retry_args,
            ]
        )
    main(
        [
            "report",
            store.path,
            f"{tmp_path}/out",
            "--study",
            "--run",
            RUN,
            "--date",
            "2021-11-19",
            "--single-file",
        ]
    )

    ids_df = store.cells().filter("store_name = 'analysis' AND attr_id = 'SAMPLE_ID'")
    assert to_sorted_tuples(ids_df, "row_id", "attr_val") == list(
        enumerate(["AB12", "CD_34", "EF-56", "GH78", "AB12", "NEW"], 1)
    )
    assert ("later", "aligned,snp") in to_sorted_tuples(
        store.findings("folder_gaps"), "grp", "lacking"
    )
    groups = read_report_column(
        tmp_path / "out" / f"PRELIMINARY_REPORT_20211119_{RUN}.csv", "GROUP"
    )
    assert (groups["GH78"], groups["NEW"]) == ("a|b", "late")


@pytest.mark.parametrize(
    "given", [{"metadata": "/abs.csv"}, {"study": "../x"}, {"study_separator": '"'}]
)
def test_sheet_paths_rejects_external_paths_and_invalid_separator(given):
    with pytest.raises(ValueError):
        SheetPaths(**given)
