"""Scalability tests for large and skewed datasets."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from genoledger.catalog import discover_queries
from genoledger.crosscheck import crosscheck_sql
from genoledger.ingest.delivery import TableDelivery
from genoledger.ingest.matching import (
    CLADE_LINEAGE_JOIN,
    METRICS_CALLS_JOIN,
    MUTATION_COUNTS_JOIN,
    LineJoiner,
)
from genoledger.sources.tables import LabTables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    record,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

QUERIES = discover_queries()
RUN = "CGS_000302"


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write skewed tables: one sample in 300 folders and 300 sheet rows, and 300 samples sharing a genome and animal."""
    folder_rows = [{"folder": f"f{i}", "raw_id": "S1_NTC_L1"} for i in range(300)]
    identical_genomes = [
        {"raw_id": f"S_{i}", "substitutions": "A1C,A2C"} for i in range(300)
    ]
    other_genomes = [
        {"raw_id": "S_near", "substitutions": "A1C"},
        {"raw_id": "S_far", "substitutions": "G9T"},
    ]
    stored_records = [
        record("metadata", 1, row_id, ("SAMPLE_ID", "NTC"), ("Sex", str(row_id)))
        for row_id in range(300)
    ]
    for row_id, sample in enumerate(["NTC", "NTC", "A", None]):
        stored_records.append(
            record(
                "analysis",
                1,
                row_id,
                ("SAMPLE_ID", sample),
                ("CGS_Number", RUN),
                ("clade", str(row_id)),
            )
        )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        run_files=[
            {"file_path": f"/g/R1/Analyzed_data/1/{name}/_genomes/S1_NTC_L1.fasta"}
            for name in "ab"
        ],
        archive_cells=sum(stored_records, []),
        cleaning_metrics=folder_rows,
        snp_metrics=folder_rows[:1] * 3,
        lineage_calls=[{**row, "lineage": row["folder"]} for row in folder_rows[:5]],
        clade_calls=identical_genomes + other_genomes,
        study_sheet=[{"sample_id": str(i), "animal_id": "one"} for i in range(300)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "analysis_with_fasta",
        "close_genome_pairs",
        "genome_clusters",
        "cluster_generations",
        "study_replicate_agreement",
    ],
)
def test_splitting_skewed_keys_preserves_results(spark, crowded, name):
    assert_same_rows(
        QUERIES[name](spark, crowded), run_sql(crosscheck_sql(name), crowded)
    )


def test_only_joins_on_skewed_keys_are_tiled(spark, crowded):
    tables = LabTables(spark, crowded)

    def is_tiled(source_dfs, join_spec):
        keys_df = tables.snp_metrics.select(*join_spec.keys)
        return "_left_tile" in get_physical_plan(
            LineJoiner.of_tables(source_dfs).join(keys_df, keys_df, join_spec)
        )

    assert is_tiled({"cleaning": tables.cleaning_metrics}, METRICS_CALLS_JOIN)
    assert not is_tiled({"cleaning": tables.cleaning_metrics}, MUTATION_COUNTS_JOIN)
    assert not is_tiled({"cleaning": tables.cleaning_metrics}, CLADE_LINEAGE_JOIN)
    assert not is_tiled(
        {"lineage": tables.lineage_calls, "clade": tables.clade_calls},
        METRICS_CALLS_JOIN,
    )


def test_join_fanout_is_spread_across_partitions_and_only_skewed_keys_are_checkpointed(
    spark, tmp_path, monkeypatch
):
    sample_rows = [{"raw_id": f"S_{i}"} for i in range(50)]
    control_rows = [{"raw_id": "S1_NTC_L1"}]
    control_counts = {
        "cleaning_metrics": 60,
        "snp_metrics": 60,
        "lineage_calls": 3,
        "clade_calls": 2,
    }
    data_dir = write_tables(
        tmp_path,
        **{
            table: sample_rows + control_rows * count
            for table, count in control_counts.items()
        },
    )
    df_class, checkpoints = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )

    records_df = TableDelivery(LabTables(spark, data_dir)).records()
    partition_sizes = [
        count
        for _, count in to_sorted_tuples(
            records_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 50 + 60 * 60 * 3 * 2 and max(
        partition_sizes
    ) < 0.6 * sum(partition_sizes)
    assert [to_sorted_tuples(df, "raw_id", "sample_id") for df in checkpoints] == [
        [("S1_NTC_L1", None)] * 2 + [(None, "NTC")]
    ]


def test_skew_in_filtered_out_rows_does_not_drop_records(spark, tmp_path):
    original_row = {"file_name": "a", "raw_id": "S_B"}
    rerun_row = {"file_name": "b", "raw_id": "S_A"}
    data_dir = write_tables(
        tmp_path,
        cleaning_metrics=[{"raw_id": "Sample"}] * 300 + [{"raw_id": "S_A"}],
        snp_metrics=[{"raw_id": "Sample"}] + [{"raw_id": "S_C"}] * 300,
        lineage_calls=[original_row] + [rerun_row] * 300,
        clade_calls=[rerun_row],
    )
    for name in ("sample_metrics", "lineage_clade_merge", "analysis_records"):
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_sql(crosscheck_sql(name), data_dir)
        )


def make_sample_calls(sample_id, fixed_positions, minor_positions):
    calls = [
        *((position, "99") for position in fixed_positions),
        *((position, "5") for position in minor_positions),
    ]
    return [
        {
            "file_name": f"S_{sample_id}.snp",
            "base_pos": str(position),
            "snp": "C>T",
            "freq": freq,
        }
        for position, freq in calls
    ]


def test_cross_contamination_in_large_folder_matches_all_pairs_reference(
    spark, tmp_path
):
    rng = random.Random(0)
    profiles = [
        (rng.sample(range(40), n % 18), rng.sample(range(30), n % 7))
        for n in range(250)
    ]
    private_positions = [range(100 * n, 100 * n + n % 5) for n in range(250)]
    samples = [
        make_sample_calls(n, [*fixed, *private_positions[n]], minor)
        for n, (fixed, minor) in enumerate(profiles)
    ]
    duplicate_samples = [
        make_sample_calls(f"copy{n}", *profiles[n % 10]) for n in range(60)
    ]
    data_dir = write_tables(
        tmp_path, variant_calls=sum(samples + duplicate_samples, [])
    )
    expected = run_sql(crosscheck_sql("cross_contamination"), data_dir)
    assert expected.num_rows > 500
    assert_same_rows(QUERIES["cross_contamination"](spark, data_dir), expected)


def test_cross_contamination_does_not_pair_20k_samples_on_shared_variants(
    spark, tmp_path
):
    donors = (
        make_sample_calls(n, [1, 2, 3, *range(10, 20), 1000 + n], [])
        for n in range(10_000)
    )
    recipients = (
        make_sample_calls(n, [1000 + n], [1, 2, 3]) for n in range(10_000, 20_000)
    )
    samples = [*donors, *recipients, make_sample_calls("NTC", [], [1, 2, 3, 1007])]
    result_df = QUERIES["cross_contamination"](
        spark, write_tables(tmp_path, variant_calls=(c for s in samples for c in s))
    )
    assert to_sorted_tuples(
        result_df, "donor", "recipient", "markers", "leaked", "into_control"
    ) == [("S_7", "S_NTC", 14, 4, True)]


def test_scans_prune_unused_columns(spark, small):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(QUERIES["approx_depth_quantiles"](spark, small)),
    )
    assert schemas == ["file_name:string,base_pos:string,read_depth:string"]
