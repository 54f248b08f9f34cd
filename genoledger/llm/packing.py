"""Pack tokenized documents into training sequences with little padding and few splits.

Each document is split into full-length sequences and a remainder. A cutting-stock solver turns the histogram of
remainder lengths into packing patterns, and each piece is assigned by its rank among pieces of the same length. The
rank determines both the sequence and the offset within it. Token ids are stored as little-endian uint32 values in a
binary column, and are shuffled once if the caller selects them.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.llm.batches import binary_array, chunks, with_memory_release
from genoledger.llm.corpus import select_hashed_texts
from genoledger.llm.cutting_stock import PackingPlan, plan_packing
from genoledger.llm.vocabularies import (
    BYTE_BPE_FILE,
    create_byte_bpe_encoder,
    read_vocabulary,
)
from genoledger.operators.ordering import with_running_total
from genoledger.operators.spreading import BROADCAST_ROWS
from genoledger.storage.workspace import write_scratch_table

_DOCUMENT_COLUMNS = ("doc_id", "doc_tokens", "content", "share")
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
# A row's ids are copied for every part split from it, so long documents are pre-split at these sizes (in sequences).
_COARSE_CUTS = (4096, 256, 16)


def tokenize(
    documents: DataFrame, tokenizer_file: str | None = None, end_id: int = 1
) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids`` terminated by ``end_id``, and token count ``doc_tokens``."""
    encode = partial(
        _encode,
        definition=read_vocabulary(tokenizer_file, BYTE_BPE_FILE),
        end_id=end_id,
    )
    texts = select_hashed_texts(documents).select("doc_id", "text")
    return texts.mapInArrow(
        with_memory_release(encode), "doc_id long, doc_tokens long, ids binary"
    )


def pack_documents(
    documents: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Tokenize the documents once and :func:`pack` them. A null or empty text produces only the end token."""
    return pack(tokenize(documents, tokenizer_file), capacity)


def pack(
    tokens: DataFrame, capacity: int = 2048, max_padding: float = 0.01
) -> DataFrame:
    """Pack the output of :func:`tokenize`, returning one row per piece. Each token belongs to exactly one piece.

    A piece has ``doc_id``, ``start`` within its document, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` within that sequence, and ``ids``. Sequence ids and offsets start at 0 and leave no gaps. Every row is
    packed, including very long documents and those with a null or duplicate id. Ties are broken by a hash of id and
    content. Empty input returns no rows.
    """
    key_exprs = (
        "xxhash64(doc_id, ids) AS content",
        "monotonically_increasing_id() AS row_no",
    )
    keyed_tokens = write_scratch_table(
        tokens.selectExpr("doc_id", "doc_tokens", "ids", *key_exprs)
    )
    plan = plan_packing(
        _collect_length_histogram(keyed_tokens, capacity), capacity, max_padding
    )
    num_pieces = sum(
        len(sizes) * num_sequences for sizes, num_sequences in plan.patterns.items()
    )
    block = F.pmod(
        F.xxhash64("content", "start", "share"), F.lit(1 + math.isqrt(num_pieces))
    )
    pieces = _split_into_pieces(_with_salt(keyed_tokens, num_pieces), plan).withColumn(
        "block", block
    )
    return (
        with_running_total(pieces, ["length"], ["block"], ["content", "start"], "rank")
        .join(F.broadcast(_build_placements(tokens.sparkSession, plan)), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withColumn(
            "offset",
            F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        )
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return the padded ``ids`` and the attention boundary offsets (``ends``) for each ``sequence_id``."""
    sorted_pieces = F.sort_array(
        F.collect_list(
            F.struct((F.col("offset") + F.col("length")).alias("end"), "ids")
        )
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.end").alias("ends")
    )


def _encode(
    batches: Iterator[pa.RecordBatch], definition: bytes, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in chunks(batches, "text"):
        encoder = encoder or create_byte_bpe_encoder(definition)
        encoded = encoder(chunk["text"])
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
        offsets += np.arange(len(offsets))
        columns = {
            "doc_id": chunk["doc_id"],
            "doc_tokens": np.diff(offsets),
            "ids": binary_array(ids, offsets),
        }
        yield pa.record_batch(columns)


def _collect_length_histogram(tokens: DataFrame, capacity: int) -> Counter[int]:
    """Count the full sequences and the remainders of each length, collecting at most ``capacity`` rows."""
    full_sequences = F.sum(F.expr(f"doc_tokens DIV {capacity}"))
    remainder_counts = (
        tokens.groupBy(F.col("doc_tokens") % capacity)
        .agg(F.count("*"), full_sequences)
        .collect()
    )
    return +Counter(
        {
            capacity: sum(row[2] for row in remainder_counts),
            **{
                remainder: count
                for remainder, count, _ in remainder_counts
                if remainder
            },
        }
    )


def _with_salt(tokens: DataFrame, num_pieces: int) -> DataFrame:
    """Add the salt column ``share``, which spreads out heavily duplicated rows and is 0 for all other rows."""
    skew_threshold = max(math.isqrt(num_pieces), num_pieces // BROADCAST_ROWS) + 1
    # Few keys can exceed the threshold, so they are safe to broadcast.
    hot_keys = tokens.groupBy("content").count().filter(F.col("count") > skew_threshold)
    salt = F.expr(
        f"coalesce(pmod(xxhash64(row_no), ceil(count / {skew_threshold})), 0)"
    )
    return tokens.join(F.broadcast(hot_keys), "content", "left").withColumn(
        "share", salt
    )


def _split_into_pieces(tokens: DataFrame, plan: PackingPlan) -> DataFrame:
    ends_by_remainder = [
        [],
        *(
            list(accumulate(plan.cuts.get(remainder, [remainder])))
            for remainder in range(1, plan.capacity)
        ),
    ]
    remainder = (F.col("length") % plan.capacity).cast("int")
    remainder_start = F.col("length") - remainder
    remainder_ends = F.from_json(
        F.lit(json.dumps(ends_by_remainder)), "array<array<long>>"
    )[remainder]
    bounds = F.concat(
        F.sequence(F.lit(0), remainder_start, F.lit(plan.capacity)),
        F.transform(remainder_ends, lambda end: remainder_start + end),
    )
    parts = tokens.selectExpr(
        *_DOCUMENT_COLUMNS, "0L AS start", "doc_tokens AS length", "ids"
    )
    for step in (num_sequences * plan.capacity for num_sequences in _COARSE_CUTS):
        exploded = parts.selectExpr(
            "*", f"explode(sequence(0, length - 1, {step})) AS skip"
        )
        parts = _slice_token_ids(
            exploded.selectExpr("*", f"least({step}, length - skip) AS take")
        )
    slices_expr = "transform(slice(bounds, 2, size(bounds)), (stop, i) -> struct(bounds[i], stop - bounds[i]))"
    pieces = _slice_token_ids(
        parts.withColumn("bounds", bounds).selectExpr(
            "*", f"inline({slices_expr}) AS (skip, take)"
        )
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _slice_token_ids(parts: DataFrame) -> DataFrame:
    """Slice ``take`` token ids from each document part, starting at offset ``skip``."""
    ids_expr = "substring(ids, int(4 * skip + 1), int(4 * take)) AS ids"
    return parts.selectExpr(
        *_DOCUMENT_COLUMNS, "start + skip AS start", "take AS length", ids_expr
    )


def _build_placements(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Map each length's rank ranges to sequences and offsets. The row count scales with lengths, not documents."""
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for sizes, num_sequences in sorted(plan.patterns.items(), reverse=True):
        offset = 0
        for size, per_sequence in Counter(sizes).items():
            placements.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            size,
                            assigned_counts[size] + 1,
                            assigned_counts[size] + per_sequence * num_sequences,
                            per_sequence,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            assigned_counts[size] += per_sequence * num_sequences
            offset += per_sequence * size
        sequence_id += num_sequences
    return spark.createDataFrame(
        pa.Table.from_pylist(
            placements, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
        )
    )
