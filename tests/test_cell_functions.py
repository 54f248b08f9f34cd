"""Tests for parsing and normalizing cell values and IDs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from genoledger.functions.aggregates import (
    exact_mean,
    mean_meets_threshold,
    format_mean,
)
from genoledger.functions.cells import date, list_items, number, null_if_missing_sql
from genoledger.functions.ids import core_id, sheet_id, variant_file_id
from genoledger.functions.literals import literal
from tests.support import create_df, to_sorted_tuples

CASES = [
    (
        core_id,
        {
            "S2_CD_34_L001": "CD_34",
            "S1_AB": "AB",
            "S1__x": "",
            "S1_": "",
            "AB": None,
            "S1_AB.fasta": "AB.fasta",
        },
    ),
    (sheet_id, {" EF-56*": "EF56", "é": "", "a_B\n1": "a_B1"}),
    (variant_file_id, {"S1_AB.snp": "S1_AB", "a.snp.snp": "a.snp", ".snp": ""}),
    (
        number,
        {
            "007": 7.0,
            "-.5": -0.5,
            "5.": 5.0,
            "1E+2": 100.0,
            "12F": None,
            "1e100": None,
            "5\n": None,
            " 5": None,
        },
    ),
    (
        date,
        {
            "2020-02-29": dt.date(2020, 2, 29),
            "7/06/2021": dt.date(2021, 7, 6),
            "1582-10-10": dt.date(1582, 10, 10),
        },
    ),
    (
        date,
        dict.fromkeys(
            [
                "2021-02-29",
                "2021-2-03",
                "0000-01-01",
                "13/1/2021",
                "1/1/21",
                "2021-02-03 10:00",
            ]
        ),
    ),
    (list_items, {"b,a,,b, a": [" a", "a", "b"], ",": []}),
    (
        lambda cell: F.expr(null_if_missing_sql(cell)),
        {"": None, "#N/A N/A": None, "None": "None", "NA ": "NA "},
    ),
]


@pytest.mark.parametrize(("function", "expected"), CASES)
def test_cell_functions_parse_values_and_preserve_nulls(spark, function, expected):
    cells_df = create_df(spark, "cell string", [(cell,) for cell in [*expected, None]])
    assert dict(cells_df.select("cell", function("cell")).collect()) == {
        **expected,
        None: None,
    }


def test_means_are_exact_and_formatted_without_scientific_notation(spark):
    groups = {
        "90.0": ["89.9", "90.1", None],
        "0.200001": ["0.1", "0.7", "0.000002", "1e-30"],
        "98.525": ["98.52", "98.53"],
        "0.333333": ["1", "0", "0"],
        "0.000001": ["0.0000005"],
        "-1.000001": ["-1.000001", "-1"],
        "0.0": ["-1e-30"],
        "10000000.0": ["1e7"],
        "1" + "0" * 30 + ".0": ["1e30"],
        None: [None],
    }
    cells_df = create_df(
        spark,
        "printed string, cell string",
        [(text, cell) for text in groups for cell in groups[text]],
    )
    means_df = cells_df.groupBy("printed").agg(exact_mean("cell").alias("mean"))
    for expected, actual, meets_threshold in means_df.select(
        "printed", format_mean("mean"), mean_meets_threshold("mean", 90)
    ).collect():
        assert actual == expected
        assert meets_threshold == (expected and float(expected) >= 90)


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\' \\n test"
    assert to_sorted_tuples(spark.sql(f"SELECT {literal(text)}")) == [(text,)]
