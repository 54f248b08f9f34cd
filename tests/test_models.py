"""Model tests using held-out samples, synthetic ground truth and optimality conditions."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from genoledger.models import queries
from genoledger.models.holdout import is_held_out
from genoledger.models.signatures import classify_genomes
from genoledger.samples import genomes, lineages
from genoledger.sources.tables import LabTables
from genoledger.storage.workspace import checkpoint_with_metrics
from tests.support import (
    get_substitutions_by_sample,
    run_reference_query,
    get_physical_plan,
    to_dicts,
    to_sorted_tuples,
    write_tables,
)


def test_classifier_predicts_most_held_out_lineages_without_label_leakage(
    spark, medium
):
    rows = to_sorted_tuples(queries.lineage_classifier(spark, medium))
    assert [row[0] for row in rows] == sorted(get_substitutions_by_sample(medium))
    assert all(
        held_out == (hashlib.md5(sample.encode()).hexdigest() < "3")
        for sample, _, held_out, _ in rows
    )
    assert (
        np.mean(
            [
                predicted == lineage
                for _, lineage, held_out, predicted in rows
                if held_out and lineage
            ]
        )
        >= 0.6
    )
    assert {row[3] for row in rows} <= {
        lineage for _, lineage, held_out, _ in rows if lineage and not held_out
    }

    tables = LabTables(spark, medium)
    masked_lineage = F.when(is_held_out(), "X").otherwise(F.col("lineage"))
    masked_labels = lineages(tables.lineage_calls).withColumn("lineage", masked_lineage)
    predictions = classify_genomes(genomes(tables.clade_calls), masked_labels)
    assert to_sorted_tuples(predictions, "sample_id", "predicted") == [
        (row[0], row[3]) for row in rows
    ]


def test_classifier_falls_back_to_most_common_lineage_or_null(spark, tmp_path):
    substitutions = {"b": "A1C", "c": "A1C", "d": "A2C", "e": "G9T"}
    clades = [
        {"raw_id": f"S_{sample}", "substitutions": items}
        for sample, items in substitutions.items()
    ]
    labels = [
        {"raw_id": f"S_{sample}", "lineage": lineage}
        for sample, lineage in zip("bcd", "XXY")
    ]
    labelled_dir = write_tables(
        tmp_path / "taught", clade_calls=clades, lineage_calls=labels
    )
    assert [
        row[3]
        for row in to_sorted_tuples(queries.lineage_classifier(spark, labelled_dir))
    ] == ["X", "X", "Y", "X"]
    unlabelled_dir = write_tables(tmp_path / "untaught", clade_calls=clades)
    assert [
        row[3]
        for row in to_sorted_tuples(queries.lineage_classifier(spark, unlabelled_dir))
    ] == [None] * 4


def test_mixtures_recover_ground_truth_proportions(spark, tmp_path):
    markers = {
        "A": range(10),
        "A.1": range(14),
        "B": [0, 1, *range(20, 28)],
        "C": range(30, 38),
    }
    true_mixtures = {
        "pure": {"A.1": 1.0},
        "parent": {"A": 1.0},
        "even": {"A.1": 0.5, "B": 0.5},
        "nested": {"A": 0.7, "A.1": 0.3},
        "reversed": {"A": 0.3, "A.1": 0.7},
        "three": {"A": 0.6, "B": 0.25, "C": 0.15},
        "trace": {"C": 0.95, "B": 0.05},
        "leak": {"C": 0.12, None: 0.88},
        "half known": {"B": 0.6, None: 0.4},
        "lone": {None: 1.0},
        "unmarked": {None: 1.0},
    }
    substitutions = {
        lineage: ",".join(f"C{pos}T" for pos in positions)
        for lineage, positions in markers.items()
    }
    labels = [
        (f"S_{lineage}{replicate}", lineage)
        for lineage in markers
        for replicate in range(3)
    ]
    calls = [
        {"file_name": "S_pure.snp", "base_pos": "30", "snp": "C>T", "freq": freq}
        for freq in ("20", "ERR", None)
    ]
    calls += [{"file_name": "S_lone.snp", "base_pos": "30", "snp": "C>T", "freq": "99"}]
    calls += [{"file_name": "S_unmarked.snp"}]
    for sample, mixture in true_mixtures.items():
        frequencies = sum(
            (
                Counter(dict.fromkeys(markers.get(name, ()), proportion))
                for name, proportion in mixture.items()
            ),
            Counter(),
        )
        calls += [
            {
                "file_name": f"S_{sample}.snp",
                "base_pos": str(position),
                "snp": "C>T",
                "freq": str(100 * freq),
            }
            for position, freq in frequencies.items()
            if (sample, position) != ("pure", 12)
        ]
    data_dir = write_tables(
        tmp_path,
        lineage_calls=[
            {"raw_id": raw_id, "lineage": lineage} for raw_id, lineage in labels
        ],
        clade_calls=[
            {"raw_id": raw_id, "substitutions": substitutions[lineage]}
            for raw_id, lineage in labels
        ],
        variant_calls=calls,
    )
    rows = to_dicts(queries.lineage_mixtures(spark, data_dir))
    for sample, mixture in true_mixtures.items():
        assert {
            row["lineage"]: row["proportion"]
            for row in rows
            if row["sample_id"] == sample
        } == pytest.approx(mixture)
    assert {row["sample_id"] for row in rows if row["coinfection"]} == {
        "even",
        "nested",
        "reversed",
        "three",
    }


def test_dominant_lineage_matches_assigned_lineage_for_most_real_samples(spark, medium):
    assigned = {
        row["sample_id"]: row["lineage"]
        for row in run_reference_query("sample_lineages", medium)
    }
    mixtures = defaultdict(Counter)
    for row in to_dicts(queries.lineage_mixtures(spark, medium)):
        mixtures[row["run_id"], row["sample_id"]][row["lineage"]] = row["proportion"]
    assert [mixture.total() for mixture in mixtures.values()] == pytest.approx(
        [1] * len(mixtures)
    )
    matches = [
        max(mixture, key=mixture.get) == assigned[sample]
        for (_, sample), mixture in mixtures.items()
        if sample in assigned
    ]
    assert len(matches) > 300 and np.mean(matches) > 0.8


def test_failure_risk_ranks_held_out_failures_above_successes(spark, medium):
    rows = to_sorted_tuples(queries.sequencing_failure_model(spark, medium))
    assert [row[0] for row in rows] == sorted(
        row["sample_id"] for row in run_reference_query("current_assignments", medium)
    )
    assert all(0 <= risk <= 1 for *_, risk in rows)
    failures = [risk for _, failed, held_out, risk in rows if held_out and failed]
    successes = [
        risk for _, failed, held_out, risk in rows if held_out and failed is False
    ]
    assert (np.sign(np.subtract.outer(failures, successes)).mean() + 1) / 2 >= 0.75


@pytest.mark.parametrize("coverages", [[], ["89.9", "12"], ["89.9", "90"]])
def test_failure_model_handles_minimal_training_data(spark, tmp_path, coverages):
    ct_values = {"b": "35", "c": "20", "d": "21,5", "e": None, "f": "9e99"}
    data_dir = write_tables(
        tmp_path,
        assigned_sheet=[
            {"sample_id": sample, "ct_value": ct} for sample, ct in ct_values.items()
        ],
        aligned_metrics=[
            {"raw_id": f"S_{sample}", "coverage": coverage}
            for sample, coverage in zip("bc", coverages)
        ],
    )
    rows = to_sorted_tuples(queries.sequencing_failure_model(spark, data_dir))
    assert [row[1] for row in rows] == [
        float(coverage) < 90 for coverage in coverages
    ] + [None] * (5 - len(coverages))
    assert all(0 < row[3] < 1 for row in rows)
    assert len({row[3] for row in rows[2:]}) == 1


@pytest.mark.parametrize("tables", ["medium", "separated"])
def test_penalised_likelihood_gradient_is_zero_at_fitted_growth_rates(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    samples_by_quarter = defaultdict(list)
    for row in run_reference_query("dated_sample_lineages", data_dir):
        start = row["collected"].replace(
            month=(row["collected"].month - 1) // 3 * 3 + 1, day=1
        )
        samples_by_quarter[start].append(
            (row["lineage"], (row["collected"] - start).days / 7)
        )
    counts = Counter(
        (start, lineage)
        for start in samples_by_quarter
        for lineage, _ in samples_by_quarter[start]
    )
    fits = to_sorted_tuples(queries.lineage_growth_rates(spark, data_dir))
    assert [fit[:4] for fit in fits] == sorted(
        (*key, n, len(samples_by_quarter[key[0]]))
        for key, n in counts.items()
        if n >= 3
    )
    for start, lineage, _, _, *coefficients in fits:
        design = np.array([[1, weeks] for _, weeks in samples_by_quarter[start]])
        residuals = np.array(
            [label == lineage for label, _ in samples_by_quarter[start]]
        ) - 1 / (1 + np.exp(-design @ coefficients))
        assert design.T @ residuals - np.array(coefficients) / 100 == pytest.approx(
            [0, 0], abs=1e-8
        )


@pytest.fixture
def separated(tmp_path):
    """Perfectly separated data: lineage B replaces A overnight and is the only lineage in the next quarter."""
    samples = (
        [("A", "2021-03-30")] * 400
        + [("B", "2021-03-31")] * 400
        + [("B", "2021-04-01")] * 3
    )
    return write_tables(
        tmp_path,
        lineage_calls=[
            {"raw_id": f"S_{n}", "lineage": lineage}
            for n, (lineage, _) in enumerate(samples)
        ],
        metadata_sheet=[
            {"sample_id": str(n), "sample_collection_date": day}
            for n, (_, day) in enumerate(samples)
        ],
    )


@pytest.fixture
def small_families(tmp_path):
    """1,000 genomes including seven clusters of nine, so every substitution has a frequency below 1%."""
    substitutions = [
        (
            ",".join(f"A{100 * (n // 9) + offset}C" for offset in range(60))
            if n < 63
            else f"G{n}T"
        )
        for n in range(1000)
    ]
    clades = [
        {"raw_id": f"S_{n}", "substitutions": items}
        for n, items in enumerate(substitutions)
    ]
    return write_tables(tmp_path, clade_calls=clades)


@pytest.mark.parametrize("tables", ["medium", "small_families"])
def test_profile_groups_meet_explained_variance_threshold(request, spark, tables):
    def compute_inertia(members):
        carrier_counts = Counter(item for items in members for item in items)
        return sum(
            count * (1 - count / len(members)) for count in carrier_counts.values()
        )

    data_dir = request.getfixturevalue(tables)
    substitutions = get_substitutions_by_sample(data_dir)
    groups = defaultdict(list)
    for sample, size, group in to_sorted_tuples(
        queries.mutation_profile_groups(spark, data_dir)
    ):
        assert size == len(substitutions[sample]) and 0 <= group <= 7
        groups[group].append(substitutions[sample])
    assert sum(map(len, groups.values())) == len(substitutions)
    assert sum(len(set(members)) for members in groups.values()) == len(
        set(substitutions.values())
    )
    assert sum(map(compute_inertia, groups.values())) <= 0.65 * compute_inertia(
        list(substitutions.values())
    )


@pytest.mark.parametrize(
    "lists", [["A1C"], ["A1C", "A1C", "G2T"], [f"A{pos}C" for pos in range(150)]]
)
def test_profile_groups_handle_degenerate_inputs(spark, tmp_path, lists):
    clades = [
        {"raw_id": f"S_{n}", "substitutions": items} for n, items in enumerate(lists)
    ]
    rows = to_sorted_tuples(
        queries.mutation_profile_groups(
            spark, write_tables(tmp_path, clade_calls=clades)
        )
    )
    assert len(rows) == len(lists) and all(0 <= row[2] <= 7 for row in rows)


def test_failure_model_runs_in_session_with_observed_metrics(spark, tmp_path):
    session = spark.newSession()
    checkpoint_with_metrics(session.range(1), F.count("*"))
    data_dir = write_tables(
        tmp_path,
        assigned_sheet=[
            {"sample_id": "b", "ct_value": "35"},
            {"sample_id": "c", "ct_value": "20"},
        ],
        aligned_metrics=[
            {"raw_id": "S_b", "coverage": "12"},
            {"raw_id": "S_c", "coverage": "99"},
        ],
    )
    risks = dict(
        to_sorted_tuples(
            queries.sequencing_failure_model(session, data_dir), "sample_id", "risk"
        )
    )
    assert 0 < risks["c"] < 0.5 < risks["b"] < 1 and sum(
        risks.values()
    ) == pytest.approx(1, abs=1e-3)


@pytest.fixture
def siblings(tmp_path):
    """40 lineages with 70 shared markers and one unique marker each, plus an L7 sample with a duplicate call."""
    positions = {n: [*range(70), 100 + n % 40] for n in range(400)}
    substitutions = {
        n: ",".join(f"C{pos}T" for pos in sample_positions)
        for n, sample_positions in positions.items()
    }
    calls = [
        {"file_name": "S_7.snp", "base_pos": str(pos), "snp": "C>T", "freq": "100"}
        for pos in [0, *positions[7]]
    ]
    return write_tables(
        tmp_path,
        lineage_calls=[
            {"raw_id": f"S_{n}", "lineage": f"L{n % 40}"} for n in substitutions
        ],
        clade_calls=[
            {"raw_id": f"S_{n}", "substitutions": items}
            for n, items in substitutions.items()
        ],
        variant_calls=calls,
    )


def groups_by_sample_and_lineage(df):
    return bool(
        re.search(r"Keys \[\d+\]: .*sample_id#.*(lineage|rank)#", get_physical_plan(df))
    )


def test_mixtures_do_not_group_by_sample_and_lineage(spark, siblings):
    mixtures = queries.lineage_mixtures(spark, siblings)
    assert to_sorted_tuples(mixtures) == [
        ("R1", "7", "L7", pytest.approx(1), 71, 71, False)
    ]
    assert not groups_by_sample_and_lineage(mixtures)


def test_classifier_does_not_group_by_sample_and_lineage(spark, siblings):
    predictions = queries.lineage_classifier(spark, siblings)
    assert dict(to_sorted_tuples(predictions, "sample_id", "predicted")) == {
        str(n): f"L{n % 40}" for n in range(400)
    }
    assert not groups_by_sample_and_lineage(predictions)
