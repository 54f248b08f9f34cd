"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and all but the last preserve
the input columns. Null text is treated as empty, ids may be null or duplicated, extra columns may have any name, and
empty input produces empty output. Very long texts are processed in full by every stage and split into chunks for packing.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from genoledger.llm.corpus import read_table, release_executor_memory
from genoledger.llm.exact_dedup import drop_exact_duplicates
from genoledger.llm.near_dedup import drop_near_duplicates
from genoledger.llm.packing import pack_documents
from genoledger.llm.personal_data import redact
from genoledger.llm.toxicity import drop_toxic, fit_toxicity
from genoledger.session import build_session
from genoledger.storage.filesystem import FileSystem, escape_glob
from genoledger.storage.workspace import make_output_path, scratch_scope

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(stage: Stage) -> Stage:
    """Wrap a stage to first release the executor memory held by earlier stages."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_executor_memory(spark)
        return stage(spark, docs, sf_dir)

    return run_stage


@_with_memory_release
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Without labels, keep all rows."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


@_with_memory_release
def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to one row per text, ignoring whitespace. Prefer the longest text, then the smallest id."""
    return drop_exact_duplicates(docs)


@_with_memory_release
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, preferring the smallest id."""
    return drop_near_duplicates(docs)


@_with_memory_release
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder naming its type, keeping every row."""
    return redact(docs)


@_with_memory_release
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and its position in the packed 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, folder: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages on ``documents``. Each stage writes to ``<folder>/<stage>``, which the next stage reads.

    ``folder`` defaults to a new directory under ``spark.checkpoint.dir``. Output is moved into place only when complete,
    so ``resume`` can continue an interrupted run on the same input tables after its last completed stage. Any other
    existing stage output raises ``FileExistsError`` before processing starts.
    """
    folder = folder or make_output_path(spark, "corpus")
    fs = FileSystem(spark, folder)
    stage_names = [name for name, _ in STAGES]
    completed = [name for name in stage_names if fs.exists(f"{folder}/{name}")]
    if completed and not (resume and completed == stage_names[: len(completed)]):
        raise FileExistsError(
            f"{folder} already holds the stages {', '.join(completed)}"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in completed:
            log.info("running %s into %s", name, folder)
            with scratch_scope(spark), fs.staging_folder(folder) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
                fs.move(f"{staging_dir}/{name}", f"{folder}/{name}")
        docs = spark.read.parquet(escape_glob(f"{folder}/{name}"))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, e.g. with ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table for each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run(
        SparkSession.getActiveSession() or build_session(),
        args.tables,
        args.output,
        args.resume,
    )


if __name__ == "__main__":
    main()
