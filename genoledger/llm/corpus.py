"""Helpers for reading document tables and applying row-level filter decisions to them.

Operators read only the columns they reference, so other columns may have any name. Because ``doc_id`` may be null
or duplicated, rows are keyed by both their id and a hash of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.llm.batches import CHUNK_BYTES
from genoledger.operators.spreading import with_join_hint
from genoledger.storage.filesystem import escape_glob
from genoledger.storage.workspace import write_scratch_table

ROW_KEY = ("doc_id", "text_hash")

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(
        f"{escape_glob(str(data_dir).rstrip('/'))}/{name}.parquet"
    )


def bound_text_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, since each batch is copied several times in memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, CHUNK_BYTES)


def release_executor_memory(spark: SparkSession) -> None:
    """Request garbage collection on executor JVMs to free heap, buffers and generated classes from finished jobs.

    The JVM heap does not shrink on its own, and the next job's Python workers need memory alongside it.
    """
    num_tasks = spark.sparkContext.defaultParallelism
    gc_df = spark.range(num_tasks, numPartitions=num_tasks).select(
        F.reflect(F.lit("java.lang.System"), F.lit("gc"))
    )
    gc_df.write.format("noop").mode("overwrite").save()


def select_hashed_texts(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select ``doc_id``, ``text`` (nulls replaced with empty strings), ``text_hash`` and any ``extra_columns``."""
    bound_text_batches(documents.sparkSession)
    text = _null_to_empty(documents["text"])
    return documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        text.alias("text"),
        F.xxhash64(text).alias("text_hash"),
        *extra_columns,
    )


def optional_text(df: DataFrame, name: str) -> Column:
    """Return the named column cast to string, or a null string column if it is missing."""
    return (df[name] if name in df.columns else F.lit(None)).cast("string")


def row_key_condition(doc_id: Column, text: Column, keyed_df: DataFrame) -> Column:
    """Build the null-safe condition for joining documents to ``keyed_df`` on ``doc_id`` and ``text_hash``."""
    return doc_id.eqNullSafe(keyed_df["doc_id"]) & (
        F.xxhash64(_null_to_empty(text)) == keyed_df["text_hash"]
    )


def filter_kept_rows(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``documents`` by ``decisions`` (``doc_id``, ``text_hash``, ``kept``), leaving retained rows unchanged.

    Rows with the same id and text are deduplicated, keeping the one whose JSON representation sorts first. Text is
    shuffled only when there are too many dropped rows to broadcast.
    """
    decisions_by_key_df = decisions.groupBy(*ROW_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    flagged_keys_df = write_scratch_table(
        decisions_by_key_df.filter("NOT kept OR n_rows > 1")
    )
    flagged_key_count, duplicate_key_count = flagged_keys_df.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    join_condition = row_key_condition(
        documents["doc_id"], documents["text"], flagged_keys_df
    )
    unique_df = documents.join(
        with_join_hint(flagged_keys_df, flagged_key_count), join_condition, "left_anti"
    )
    if not duplicate_key_count:
        return unique_df
    row_struct = F.struct("*")
    duplicates_df = documents.join(
        with_join_hint(flagged_keys_df.filter("kept"), duplicate_key_count),
        join_condition,
        "left_semi",
    )
    deduplicated_df = (
        select_hashed_texts(duplicates_df, row_struct.alias("row"))
        .groupBy(*ROW_KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))
