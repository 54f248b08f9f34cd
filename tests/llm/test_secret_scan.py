"""Test the secret filter's accuracy on held-out data. All credentials are synthetic, from a seeded generator."""

import hashlib
import random
import re
import string
from itertools import product

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from genoledger.llm.secret_scan import (
    extract_corpus_words,
    find_candidates,
    fit_secret_filter,
    build_forest_score,
    scan_secrets,
    export_trees,
    with_dictionary_coverage,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, to_sorted_tuples


def snippet(number):
    """Return a (doc_id, path, text, is_secret) row whose text contains one candidate secret."""
    rng = random.Random(number)
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 44))
    )
    digest = rng.randbytes(20).hex()
    words = rng.sample(["your", "token", "here", "insert", "value", "secret"], 4)
    path, line, is_secret = [
        ("app/main.py", f'api_key = "{token}"', 1),
        (".env", f"password={digest[:18]}", 1),
        (None, f"token: {digest}", 1),
        ("app/main.py", f"fixed in commit {digest}", 0),
        ("app/main.py", f'api_key = "{"_".join(words).upper()}"', 0),
        ("tests/fixtures/keys.py", f'api_key = "{token}"', 0),
        (None, "".join(map(str.title, words)), 0),
        (None, f"postgres://admin:{token[:10]}@db.invalid", 1),
        ("notes.txt", f"my password is {token[:9]}", 1),
        ("src/latest/app.py", f'password = "{token[:7]}"', 1),
        ("app/main.py", f"retries = {number}", 0),
        ("app/main.py", f'colour = "{digest[:6]}"', 0),
        ("src/testData/app.py", f'password = "{token[:7]}"', 0),
        ("app/main.py", f'api_key = "{token}"', 1),
    ][number % 14]
    return (
        number,
        path,
        " ".join([*generate_words(number, 5), line, *generate_words(-number, 5)]),
        is_secret,
    )


def make_snippets_df(spark, doc_ids):
    return create_df(
        spark,
        "doc_id bigint, path string, text string, is_secret bigint",
        map(snippet, doc_ids),
    )


@pytest.fixture(scope="module")
def model(spark):
    labeled_df = make_snippets_df(spark, range(700))
    findings_df = find_candidates(labeled_df).join(
        labeled_df.select("doc_id", "is_secret"), "doc_id"
    )
    edge_cases_df = create_df(
        spark,
        "value string, is_secret bigint",
        [(None, 1), ("", 0), ("unreviewed", None), ("no-context", 0)],
    )
    return fit_secret_filter(
        findings_df.unionByName(edge_cases_df, allowMissingColumns=True), trees=15
    )


def test_filters_held_out_false_positives_without_udfs(spark, model):
    result_df = scan_secrets(
        with_conflicting_columns(make_snippets_df(spark, range(1000, 1350))), model
    )
    rows = to_sorted_tuples(result_df, "doc_id", "is_secret")
    assert [doc_id for doc_id, _ in rows] == list(range(1000, 1350))
    assert (
        np.mean([prediction == snippet(doc_id)[3] for doc_id, prediction in rows])
        > 0.98
    )
    assert not re.search(
        r"Python|Pandas|Arrow|UDF|\btext#", get_physical_plan(result_df)
    )


def test_only_whole_word_path_match_marks_key_as_test_data(spark, model):
    paths = ["src/app.py", "src/latest/app.py", "src/contest/app.py", "src/test/app.py"]
    input_df = create_df(
        spark, "doc_id bigint, path string", enumerate(paths)
    ).withColumn("text", F.lit(snippet(7000)[2]))
    baseline_score, latest_score, contest_score, test_score = (
        score
        for _, score in to_sorted_tuples(
            scan_secrets(input_df, model), "doc_id", "score"
        )
    )
    assert baseline_score == latest_score == contest_score > 0.5 > test_score


def test_sql_forest_score_matches_mllib_prediction(spark):
    features_df = spark.range(600).selectExpr(
        "array(rand(1), floor(rand(2) * 3), randn(3) * 1e-9, randn(4) * 1e9) AS numbers"
    )
    labeled_df = features_df.select(
        "*",
        array_to_vector("numbers").alias("features"),
        F.expr("rint(rand(5)) AS label"),
    )
    forest = RandomForestRegressor(numTrees=5, maxDepth=7, seed=0).fit(
        labeled_df.limit(400)
    )
    scores_df = forest.transform(labeled_df).select(
        "prediction", build_forest_score(export_trees(forest), F.col("numbers"))
    )
    expected, actual = zip(*to_sorted_tuples(scores_df))
    assert actual == pytest.approx(expected) and len(set(actual)) > 100


def test_handles_edge_case_rows_and_finds_secret_at_end_of_long_text(spark, model):
    value = re.search('"(.*)"', snippet(7000)[2])[1]
    long_text = (
        "\U0001f600 " + " ".join(generate_words(0, 100_000)) + f' api_key = "{value}" '
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (None, long_text[-80:]),
        (None, long_text[-80:]),
        (2, "Ab1+" * 25_000),
    ]
    findings = to_sorted_tuples(
        scan_secrets(documents(spark, rows), model),
        "doc_id",
        "start",
        "end",
        "is_secret",
        "value_sha256",
    )
    start = long_text.index(value)
    digest = hashlib.sha256(value.encode()).hexdigest()
    assert [row[0] for row in findings] == [1, 2, None, None]
    assert findings[0] == (1, start, start + len(value), True, digest) and findings[1][
        1:3
    ] == (0, 100_000)


def test_untrained_model_flags_all_candidates_and_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_secret_filter(
        find_candidates(empty_df).withColumn("is_secret", F.lit(True)),
        extract_corpus_words(empty_df),
    )
    assert set(
        to_sorted_tuples(
            scan_secrets(make_snippets_df(spark, range(7)), untrained_model), "score"
        )
    ) == {(1.0,)}
    assert to_sorted_tuples(scan_secrets(empty_df, untrained_model)) == []


def test_dictionary_includes_rare_and_long_words_and_coverage_counts_overlaps_once(
    spark,
):
    rare_words = ["q" + "".join(letters) for letters in product("bcfgjkvxz", repeat=4)]
    text = " ".join(
        ["Pass pass password word the incomprehensibilities 7notalone", *rare_words]
    )
    dictionary_df = (
        extract_corpus_words(documents(spark, [(1, text), (2, None)]))
        .select(F.lower("word").alias("word"))
        .distinct()
    )
    assert {word for (word,) in to_sorted_tuples(dictionary_df)} == {
        "pass",
        "word",
        "password",
        "incomprehensibilities",
        *rare_words,
    }
    expected_coverage = {
        "myPASSWORD": 0.8,
        "word1pass": 8 / 9,
        "pas": 0,
        "q": 0,
        "xIncomprehensibilities": 21 / 22,
        rare_words[-1]: 1,
    }
    assert (
        dict(
            to_sorted_tuples(
                with_dictionary_coverage(
                    create_df(spark, "value string", zip(expected_coverage)),
                    dictionary_df,
                )
            )
        )
        == expected_coverage
    )
