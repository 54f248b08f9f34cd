"""Test the pipeline end to end, from raw documents to packed sequences. Toxic text and addresses are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from genoledger.llm.packing import tokenize
from genoledger.operators import spreading
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_words
from tests.support import to_sorted_tuples

CLEAN = {doc_id: " ".join(generate_words(doc_id, 80)) for doc_id in range(120)}
TOXIC = {
    doc_id: " ".join([*generate_words(doc_id, 70), "you dimwit, you nitwit"])
    for doc_id in range(200, 240)
}
INJECTED_DOCS = {
    300: CLEAN[1].replace(" ", "  "),
    301: CLEAN[2] + " postscript",
    302: " ".join([*generate_words(302, 80), "kim@example.org"]),
}


def write_corpus(spark, folder, rows, labeled_ids):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    columns = {
        "doc_id": pa.array(labeled_ids, pa.int64()),
        "toxic": pa.array([n in TOXIC for n in labeled_ids]).cast(pa.int32()),
    }
    pq.write_table(pa.table(columns), folder / "labels.parquet")


@pytest.mark.parametrize("broadcast_rows", [spreading.BROADCAST_ROWS, 0])
def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(spreading, "BROADCAST_ROWS", broadcast_rows)
    rows = [*CLEAN.items(), *TOXIC.items(), *INJECTED_DOCS.items(), *EDGE_CASE_ROWS]
    write_corpus(spark, tmp_path, rows, [*CLEAN, *TOXIC])
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    input_df, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = spark.read.parquet(f"{tmp_path}/stages/{name}")
        assert output_df.dtypes == input_df.dtypes
        dropped_ids[name] = [
            row[0]
            for row in to_sorted_tuples(
                input_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        input_df = output_df
    assert dropped_ids == {
        "toxicity": list(TOXIC),
        "exact_dedup": [-4, -2, -1, 1, None],
        "near_dedup": [301],
        "pii": [],
    }
    assert to_sorted_tuples(output_df.filter("doc_id = 302"), "text") == [
        (INJECTED_DOCS[302].replace("kim@example.org", "[EMAIL]"),)
    ]
    assert to_sorted_tuples(
        pieces_df.filter("start = 0"), "doc_id"
    ) == to_sorted_tuples(output_df, "doc_id")


def test_output_contains_every_token_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    rows = [(1, CLEAN[1]), (2, " ".join(generate_words(2, 3000))), (3, None)]
    write_corpus(spark, tmp_path, rows, [])
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("start")
        .select("doc_id", "ids")
        .collect()
    )
    ids_by_doc = {
        doc_id: b"".join(ids for piece_doc_id, ids in pieces if piece_doc_id == doc_id)
        for doc_id, _ in rows
    }
    assert len(pieces) > len(rows)
    assert ids_by_doc == dict(
        tokenize(documents(spark, rows)).select("doc_id", "ids").collect()
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_null_only_input(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows, [])
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length"
    ) == [(None, 1)] * len(rows)


def test_resumes_from_last_completed_stage_after_write_failure(
    spark, tmp_path, monkeypatch
):
    def set_filter_stages(**conditions):
        stages = [
            (name, lambda _, df, __, condition=condition: df.filter(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    write_corpus(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")], [])
    output_dir = tmp_path / "stages"
    failing_condition = "assert_true(doc_id < 3, 'cut short') IS NULL"
    set_filter_stages(first="doc_id > 1", second=failing_condition)
    with pytest.raises(Exception, match="cut short"):
        corpus_pipeline.main([str(tmp_path), str(output_dir)])
    assert [path.name for path in output_dir.iterdir()] == ["first"]

    set_filter_stages(first=failing_condition, second="doc_id < 3")
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([str(tmp_path), str(output_dir)])
    corpus_pipeline.main([str(tmp_path), str(output_dir), "--resume"])
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/second"), "doc_id", "text"
    ) == [(2, "b")]


def test_resume_rejects_existing_output_when_upstream_stage_must_rerun(spark, tmp_path):
    (tmp_path / "near_dedup").mkdir()
    with pytest.raises(FileExistsError, match="near_dedup"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path), resume=True)
