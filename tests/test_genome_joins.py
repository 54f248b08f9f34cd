"""Tables with one row per genome are never broadcast through the driver, regardless of Spark's size estimates."""

import re

import pytest

from genoledger.outbreaks import queries
from tests.support import get_physical_plan, write_tables


@pytest.fixture
def broadcast_columns(spark, tmp_path, monkeypatch):
    """Return a function that finds the columns any stage of a query plans to broadcast before runtime sizes are known."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    clades = [{"raw_id": f"S_{i}", "substitutions": f"A1C,A2C,G{i}T"} for i in range(9)]
    data_dir = write_tables(
        tmp_path, clade_calls=clades, metadata_sheet=[{"sample_id": "1"}]
    )

    def get_broadcast_columns(query):
        plans.append(get_physical_plan(query(spark, data_dir)))
        inputs = re.findall(r"\) BroadcastExchange\nInput (.*)", "\n".join(plans))
        return set(re.findall(r"(\w+)#", " ".join(inputs)))

    return get_broadcast_columns


def test_nearest_genome_search_does_not_broadcast_genomes(broadcast_columns):
    assert not broadcast_columns(queries.approx_nearest_genome) & {
        "sample_id",
        "node",
        "nearest",
        "items",
        "others",
    }


def test_close_pairs_do_not_broadcast_genomes_fingerprints_or_locations(
    broadcast_columns,
):
    assert not broadcast_columns(queries.close_genome_pairs) & {
        "sample_id",
        "items",
        "high",
        "_ones",
        "_others",
    }


@pytest.mark.parametrize(
    "query", [queries.cluster_generations, queries.genome_clusters]
)
def test_cluster_queries_do_not_broadcast_genomes_or_collection_dates(
    broadcast_columns, query
):
    assert not broadcast_columns(query) & {"sample_id", "items", "collected"}
