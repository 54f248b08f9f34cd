"""Exact deduplication against a history indexed by a minimal perfect hash.

Two texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. The index
has one row per shard, holding a perfect hash and slots with each full SHA-256 digest and its winner (the record to
keep). Document digests are routed to their shard and compared byte for byte with their slot. Digests missing from the
history are deduplicated against each other. Finding duplicates never shuffles the text itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.llm.batches import binary_array, byte_view
from genoledger.llm.corpus import filter_kept_rows, select_hashed_texts
from genoledger.llm.perfect_hash import PerfectHash, unpack_digests
from genoledger.llm.skew import join_skewed_groups
from genoledger.operators.spreading import (
    TILE_ROWS,
    with_join_hint,
    get_shuffle_partitions,
)
from genoledger.storage.workspace import write_scratch_table

_WINNER_TYPE = "struct<doc_id: long, n_chars: int>"
_LOOKUP_BATCH_SIZE = 250_000
_DIGEST_BYTES = 32


def _precedence_sql(prefix: str) -> str:
    """Return SQL sort keys that rank the longest text first, then the smallest id, with null ids last."""
    return f"-{prefix}n_chars AS shortness, {prefix}doc_id IS NULL AS nameless, {prefix}doc_id AS doc_id"


def compute_text_digests(documents: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``text_hash``, ``n_chars``, ``digest`` and a unique ``row_no`` for every row."""
    digest = F.unhex(F.sha2(F.regexp_replace("text", r"[\x20\x09-\x0D]+", ""), 256))
    derived_cols = F.length("text").alias("n_chars"), digest.alias("digest")
    digests = select_hashed_texts(documents).select(
        "doc_id", "text_hash", *derived_cols
    )
    return write_scratch_table(
        digests.withColumn("row_no", F.monotonically_increasing_id())
    )


def build_index(history: DataFrame, shard_digests: int = 16_384) -> DataFrame:
    """Build a materialized index from :func:`compute_text_digests` output. It can be saved anywhere and reloaded."""
    num_shards = max(
        get_shuffle_partitions(history.sparkSession),
        math.ceil(history.count() / shard_digests),
    )
    winner = F.expr(
        f"min_by(struct(doc_id, n_chars), struct({_precedence_sql('')})) AS winner"
    )
    winners = (
        history.groupBy("digest")
        .agg(winner)
        .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(num_shards)))
    )
    schema = f"shard long, levels array<long>, marks binary, digests binary, winners array<{_WINNER_TYPE}>"
    return write_scratch_table(
        winners.groupBy("shard")
        .applyInArrow(_build_shard, schema)
        .withColumn("shards", F.lit(num_shards))
    )


def extend_index(
    index: DataFrame, digests: DataFrame, shard_digests: int = 16_384
) -> DataFrame:
    """Return a new index that adds ``digests`` from :func:`compute_text_digests`, without rereading earlier texts.

    Texts already in ``index`` keep their winner, and the shard count grows with the number of digests. Either input
    may be empty.
    """
    existing = index.select("digests", "winners").mapInArrow(
        _list_slots, "digest binary, doc_id long, n_chars int"
    )
    new = (
        look_up_digests(digests, index).filter("slot IS NULL").select(*existing.columns)
    )
    return build_index(write_scratch_table(existing.union(new)), shard_digests)


def look_up_digests(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Add the indexed ``slot`` and ``winner`` to each :func:`compute_text_digests` row, or nulls if there is no match.

    Hot shards are salted: each is replicated across several ``lane`` values, which split its lookups between them.
    """
    num_shards = (index.select("shards").first() or [1])[0]
    num_rows = digests.count()
    rows_per_salt = min(
        _LOOKUP_BATCH_SIZE,
        max(TILE_ROWS, 2 * num_rows // get_shuffle_partitions(digests.sparkSession)),
    )
    lookups = digests.withColumn(
        "shard", F.pmod(F.xxhash64("digest"), F.lit(num_shards))
    )
    hot_shards = (
        lookups.groupBy("shard")
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("lanes"))
        .filter("lanes > 1")
    )
    hot_shards = with_join_hint(hot_shards, min(num_shards, num_rows // rows_per_salt))
    num_salts = F.coalesce("lanes", F.lit(1))
    lookups = lookups.join(hot_shards, "shard", "left").withColumn(
        "lane", F.pmod(F.xxhash64("row_no"), num_salts)
    )
    replicas = index.join(hot_shards.toDF("shard", "lanes"), "shard", "left")
    replicas = replicas.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    cogrouped = (
        lookups.drop("lanes")
        .groupBy("shard", "lane")
        .cogroup(replicas.drop("lanes").groupBy("shard", "lane"))
    )
    return cogrouped.applyInArrow(
        _probe_shard, f"{digests.schema.toDDL()}, slot long, winner {_WINNER_TYPE}"
    )


def find_duplicates(
    digests: DataFrame, index: DataFrame, history_stays: bool = False
) -> DataFrame:
    """Flag which :func:`compute_text_digests` rows to keep, preferring the longest duplicate, then the smallest id.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (within ``digests``), ``kept``, ``text_sha256``, ``in_history``
    and ``text_hash``. The historical winner is ranked like any other row, and may itself appear in the input. With
    ``history_stays``, e.g. when the history is already published, every row that matches the history is dropped.

    Null ids lose all ties. Only one of a set of identical rows is kept. Empty input returns no rows, and with an empty
    index the rows are only deduplicated against each other.
    """
    group_key = F.coalesce(F.unhex(F.hex("slot")), "digest")
    lookup_results = write_scratch_table(
        look_up_digests(digests, index).withColumn("group", group_key).drop("slot")
    )
    groups = write_scratch_table(
        lookup_results.groupBy("group")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(
                f"min(struct(struct({_precedence_sql('')}) AS rank, text_hash, row_no))"
            ),
        )
        .toDF("group", "n_rows", "best")
    )
    prefer_history = F.lit(history_stays) | F.expr(
        f"struct({_precedence_sql('winner.')}) < best.rank"
    )
    in_history = F.col("winner").isNotNull()
    return join_skewed_groups(lookup_results, groups, "group", "row_no").select(
        "doc_id",
        F.when(in_history & prefer_history, F.col("winner.doc_id"))
        .otherwise(F.col("best.rank.doc_id"))
        .alias("keep_id"),
        F.col("n_rows").alias("group_size"),
        (~(in_history & prefer_history) & F.expr("row_no = best.row_no")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        in_history.alias("in_history"),
        "text_hash",
    )


def find_duplicates_within_corpus(documents: DataFrame) -> DataFrame:
    """Run :func:`find_duplicates` without a saved index, using the documents up to the mean id as the history.

    All rows are looked up, and only ``in_history`` depends on the cutoff.
    """
    digests = compute_text_digests(documents)
    mean_id = digests.agg(F.avg("doc_id")).first()[0]
    return find_duplicates(
        digests, build_index(digests.filter(F.col("doc_id") <= F.lit(mean_id)))
    )


def drop_exact_duplicates(
    documents: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Deduplicate documents, preserving all columns. If ``index`` is given, also drop every text it contains."""
    if index is None:
        return filter_kept_rows(documents, find_duplicates_within_corpus(documents))
    return filter_kept_rows(
        documents,
        find_duplicates(compute_text_digests(documents), index, history_stays=True),
    )


def _build_shard(winners: pa.Table) -> pa.Table:
    digests = unpack_digests(winners["digest"].combine_chunks())
    perfect_hash = PerfectHash.of(digests)
    order = np.argsort(perfect_hash.slots(digests))
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "levels": [perfect_hash.levels],
            "marks": [perfect_hash.marks],
            "digests": [digests[order].tobytes()],
            "winners": pa.ListArray.from_arrays(
                [0, len(order)], winners["winner"].take(order).combine_chunks()
            ),
        }
    )


def _list_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digest_bytes, _ = byte_view(batch["digests"])
        digests = binary_array(
            digest_bytes, np.arange(0, len(digest_bytes) + 1, _DIGEST_BYTES)
        )
        yield pa.record_batch(
            [digests, *batch["winners"].flatten().flatten()],
            ["digest", "doc_id", "n_chars"],
        )


def _probe_shard(asking: pa.Table, shard: pa.Table) -> pa.Table:
    slots = np.full(len(asking), -1)
    if len(asking) and len(shard):
        digests, stored_digests = (
            unpack_digests(column.combine_chunks())
            for column in (asking["digest"], shard["digests"])
        )
        slots = PerfectHash(
            shard["levels"][0].as_py(), shard["marks"][0].as_py()
        ).slots(digests)
        slots[(stored_digests[slots] != digests).any(axis=1)] = -1
    winners = (
        shard["winners"]
        .combine_chunks()
        .flatten()
        .take(pa.array(slots, mask=slots < 0))
    )
    global_slots = pa.array((asking["shard"].to_numpy() << 32) + slots, mask=slots < 0)
    return (
        asking.drop_columns(["shard", "lane"])
        .append_column("slot", global_slots)
        .append_column("winner", winners)
    )
