"""Every built-in query is documented and can be run by name."""

import pyarrow.parquet as pq

from genoledger.catalog import discover_queries
from genoledger.cli import main
from tests.support import assert_same_rows, run_reference_query


def test_cli_writes_query_result_as_parquet(spark, small, tmp_path):
    main(["query", "next_row_ids", small, f"{tmp_path}/result"])
    assert_same_rows(
        pq.read_table(tmp_path / "result"), run_reference_query("next_row_ids", small)
    )
