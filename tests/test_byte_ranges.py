"""Reading a large file in parallel byte ranges yields the same cells as reading it whole. The sheets are synthetic."""

import csv
import io
import random

import pytest

from genoledger.cli import main
from genoledger.schema import SheetPaths
from genoledger.sources.file_checks import check_files
from genoledger.sources.manifest import classify_files
from tests.support import assert_same_rows, create_df, to_sorted_tuples

SHEETS = SheetPaths(study_separator="§")
SHEET_SPECS = [
    (SHEETS.metadata, ",", "latin-1"),
    (SHEETS.assigned, ",", "utf-8-sig"),
    (f"R1/{SHEETS.study}", "§", "utf-8"),
]


@pytest.fixture(params=["held", "listed"])
def deliver(request, scattered, tmp_path):
    """Return a factory that builds a manifest of inline bytes or on-disk files from contents keyed by (root, path)."""

    def build_manifest(contents):
        rows = [
            (f"{tmp_path}/{root}", tmp_path / root / path, content)
            for (root, path), content in contents.items()
        ]
        if request.param == "held":
            inline_rows = [(root, str(path), content) for root, path, content in rows]
            return classify_files(
                create_df(
                    scattered,
                    "root string, file_path string, file_bytes binary",
                    inline_rows,
                ),
                SHEETS,
            )
        for _, path, content in rows:
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        listing_rows = [(root, str(path), len(content)) for root, path, content in rows]
        return classify_files(
            create_df(
                scattered,
                "root string, file_path string, size_bytes bigint",
                listing_rows,
            ),
            SHEETS,
        )

    return build_manifest


def serialize_sheet(rows, separator=","):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(rows)
    return buffer.getvalue()


def test_check_files_aggregates_counts_across_byte_ranges(deliver):
    ragged_rows = [
        ["SAMPLE_ID", "Age"],
        *([f"A{n}", "two\nlines", "surplus"][: 1 + n % 3] for n in range(301)),
    ]
    contents = {
        ("drop", path): serialize_sheet(ragged_rows, separator).encode(encoding)
        for path, separator, encoding in SHEET_SPECS
    }
    contents |= {
        ("other", SHEETS.assigned): b"a banner\n" * 50,
        ("other", SHEETS.metadata): b"\r\n" * 99,
    }
    manifest = deliver(contents)
    checks_df = check_files(manifest, SHEETS.kinds, range_bytes=64)
    file_stats = to_sorted_tuples(
        checks_df, "status", "data_lines", "short_lines", "long_lines"
    )
    assert file_stats == [
        ("empty", 0, 0, 0),
        ("no_key", 49, 0, 0),
        *[("ragged", 301, 101, 100)] * 3,
    ]
    assert_same_rows(checks_df, check_files(manifest, SHEETS.kinds))


def test_cli_checks_files_in_run_folders(spark, tmp_path):
    for path, text in {
        SHEETS.metadata: "SAMPLE_ID,Age\nA\n",
        "R1/analyzed_data/g/f/_snps/S1_A1.snp": "",
    }.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text(text)
    main(["check-files", f"{tmp_path}/verdicts", f"{tmp_path}/R1"])
    checks_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert to_sorted_tuples(checks_df, "kind", "status") == [
        ("metadata", "ragged"),
        ("variants", "empty"),
    ]
