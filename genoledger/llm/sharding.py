"""Assign documents to size-balanced shards using Karmarkar-Karp differencing, keeping identical texts together.

Differencing is sequential, so it runs on blocks of groups, and each block also corrects its share of the existing
imbalance. Groups too large for a block to balance are assigned first, and a small reserve is assigned last to correct
the residual imbalance. Both sets are assigned recursively and shrink by a constant factor at each level.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.llm.corpus import ROW_KEY, select_hashed_texts
from genoledger.llm.skew import join_skewed_groups
from genoledger.operators.ordering import with_running_total
from genoledger.operators.reshape import union_all
from genoledger.operators.spreading import with_join_hint, repartition_for_fanout
from genoledger.storage.workspace import write_scratch_table

# A group is heavy if it exceeds a quarter of the bytes that a block assigns to one shard.
_HEAVY_GROUP_DIVISOR = 4
_RESERVE_MODULUS = 64
_SLOTS_PER_BLOCK = 1024


def largest_differencing(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return the shard index for each size, given the shards' current loads.

    Each size starts as its own partial partition. The two with the largest spread are merged, pairing the largest
    subset of one with the smallest of the other, until one partition remains.
    """
    n_items = len(sizes)
    empty_subsets = [(0, -1)] * (len(loads) - 1)
    # A subset is stored as (sum, highest member index). Indices from ``n_items`` on represent the shards.
    partials = [
        (-size, item, [(size, item), *empty_subsets]) for item, size in enumerate(sizes)
    ]
    shards = sorted(
        ((load, n_items + shard) for shard, load in enumerate(loads)), reverse=True
    )
    partials.append((min(loads) - max(loads), n_items, shards))
    heapq.heapify(partials)
    parents = list(range(n_items + len(loads)))
    while len(partials) > 1:
        (_, partial_id, first), (_, _, second) = heapq.heappop(partials), heapq.heappop(
            partials
        )
        subsets = []
        for (load, member), (other_load, other_member) in zip(first, reversed(second)):
            if min(member, other_member) >= 0:
                parents[min(member, other_member)] = max(member, other_member)
            subsets.append((load + other_load, max(member, other_member)))
        subsets.sort(reverse=True)
        heapq.heappush(partials, (subsets[-1][0] - subsets[0][0], partial_id, subsets))
    for item in reversed(range(n_items)):
        parents[item] = parents[parents[item]]
    return [shard - n_items for shard in parents[:n_items]]


def assign_shards(
    documents: DataFrame, shards: int = 16, block_groups: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``text_hash`` for each row.

    ``size`` is the text's UTF-8 byte length plus one, with null treated as empty. Identical texts share a shard whatever
    their total size; the other shards are then balanced among themselves. Slots are contiguous from 0, in a pseudorandom
    hash order. Rows with a null or duplicate id get slots like any other, ties are broken by hash, and an empty table
    yields no rows. ``block_groups``, by default 512 per shard, bounds the number of groups a task holds in memory.
    """
    sizes = _compute_document_sizes(documents)
    assignments = _assign_groups_to_shards(sizes, shards, block_groups)
    # Hashing cannot spread rows with the same id and text, so number them as one row and then explode their slot range.
    deduplicated = sizes.groupBy(*sizes.columns).agg(F.count("*").alias("repeats"))
    sharded = write_scratch_table(
        join_skewed_groups(deduplicated, assignments, "text_hash", "doc_id").select(
            *deduplicated.columns, "shard"
        )
    )
    with_blocks = sharded.withColumn("block", _slot_block(sizes.count()))
    numbered = with_running_total(
        with_blocks, ["shard"], ["block"], sizes.columns, "stop", weight="repeats"
    )
    slot_ranges = numbered.withColumn(
        "first",
        F.expr(f"explode(sequence(stop - repeats, stop - 1, {_SLOTS_PER_BLOCK}))"),
    )
    slot_sql = (
        f"explode(sequence(first, least(first + {_SLOTS_PER_BLOCK}, stop) - 1)) AS slot"
    )
    return repartition_for_fanout(slot_ranges, "shard", "first").selectExpr(
        "doc_id", "size", "text_crc32", "shard", slot_sql, "text_hash"
    )


def write_shards(
    documents: DataFrame,
    folder: str,
    shards: int = 16,
    block_groups: int | None = None,
    file_bytes: int = 256 << 20,
) -> None:
    """Write all rows and columns as Parquet to ``<folder>/shard=<n>``, sharded as in :func:`assign_shards`.

    Each shard is written by enough tasks to produce files with about ``file_bytes`` of text. Reading its files in name
    order yields its rows in slot order. If a ``shard`` column already exists, underscores are appended to the partition
    column name, as in ``shard_=<n>``. ``folder`` must not exist, and an empty table produces no shards.
    """
    sizes = _compute_document_sizes(documents)
    n_rows, total_bytes = sizes.agg(F.count("*"), F.sum("size")).first()
    assignments = _assign_groups_to_shards(sizes, shards, block_groups).drop("bytes")
    rows = _with_copy_index(
        select_hashed_texts(documents, F.struct("*").alias("row")).drop("text"),
        sizes,
        file_bytes,
    )
    sharded = join_skewed_groups(
        rows, assignments, "text_hash", F.struct("doc_id", "copy")
    ).withColumn("block", _slot_block(n_rows))
    slot_order = ["shard", "block", *ROW_KEY, "copy"]
    partition_column = "shard"
    while partition_column in map(str.lower, documents.columns):
        partition_column += "_"
    repartitioned = sharded.repartitionByRange(
        max(shards, math.ceil((total_bytes or 0) / file_bytes)), *slot_order
    )
    sorted_rows = repartitioned.sortWithinPartitions(*slot_order).select(
        "row.*", F.col("shard").alias(partition_column)
    )
    sorted_rows.write.partitionBy(partition_column).parquet(folder)


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    metrics = (F.octet_length("text").cast("long") + 1).alias("size"), F.crc32(
        "text"
    ).alias("text_crc32")
    return write_scratch_table(
        select_hashed_texts(documents).select(*ROW_KEY, *metrics)
    )


def _with_copy_index(rows: DataFrame, sizes: DataFrame, file_bytes: int) -> DataFrame:
    """Add ``copy``, a unique index for rows with the same id and text that would overflow a file, and 0 otherwise.

    The indexed rows are materialized so that a retried task partitions them the same way.
    """
    duplicate_bytes = sizes.groupBy(F.struct(*ROW_KEY).alias("repeated")).agg(
        F.expr("sum(size) - max(size) AS bytes")
    )
    heavy_keys = write_scratch_table(
        duplicate_bytes.filter(F.col("bytes") > file_bytes).select("repeated")
    )
    if not (n_heavy_keys := heavy_keys.count()):
        return rows.withColumn("copy", F.lit(0))
    lookup = with_join_hint(heavy_keys, n_heavy_keys)
    is_heavy = F.struct(*ROW_KEY) == F.col("repeated")
    numbered = write_scratch_table(
        rows.join(lookup, is_heavy, "semi").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    return (
        rows.join(lookup, is_heavy, "anti").withColumn("copy", F.lit(0)).union(numbered)
    )


def _slot_block(n_rows: int) -> Column:
    """Hash each row to a block within its shard, so that no task has to sort a whole shard."""
    return F.pmod(F.xxhash64(*ROW_KEY), F.lit(1 + math.isqrt(n_rows)))


def _assign_groups_to_shards(
    sizes: DataFrame, shards: int, block_groups: int | None
) -> DataFrame:
    """Return the ``shard`` for each ``text_hash``, with its ``bytes`` and ``n_rows``."""
    block_groups = block_groups or 512 * shards
    if block_groups < 4 * _HEAVY_GROUP_DIVISOR * shards or shards < 1:
        raise ValueError(
            f"need at least one shard, and blocks of at least {4 * _HEAVY_GROUP_DIVISOR} groups for each"
        )
    groups = write_scratch_table(
        sizes.groupBy("text_hash").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("n_rows")
        )
    )
    return union_all(_place(groups, [0] * shards, block_groups))


def _place(
    groups: DataFrame, loads: list[int], block_groups: int, level: int = 0
) -> list[DataFrame]:
    """Assign each group a ``shard``, adding its bytes to ``loads`` in place."""
    n_groups, total_bytes = groups.agg(F.count("*"), F.sum("bytes")).first()
    if not n_groups:
        return [groups.filter(F.lit(False)).withColumn("shard", F.lit(0))]
    n_blocks = math.ceil(n_groups / block_groups)
    if n_blocks == 1:
        return [_balance_in_blocks(groups, loads, n_blocks)]
    is_heavy = F.col("bytes") > total_bytes / (
        n_blocks * len(loads) * _HEAVY_GROUP_DIVISOR
    )
    is_reserved = (
        F.pmod(
            F.xxhash64("text_hash", F.lit(level)),
            F.lit(min(2 * n_blocks, _RESERVE_MODULUS)),
        )
        == 0
    )
    return [
        *_place(groups.filter(is_heavy), loads, block_groups, level + 1),
        _balance_in_blocks(groups.filter(~is_heavy & ~is_reserved), loads, n_blocks),
        *_place(groups.filter(~is_heavy & is_reserved), loads, block_groups, level + 1),
    ]


def _balance_in_blocks(groups: DataFrame, loads: list[int], n_blocks: int) -> DataFrame:
    imbalance_per_block = [(load - min(loads)) / n_blocks for load in loads]

    def balance_block(block: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by("text_hash")
        shard_ids = largest_differencing(
            block["bytes"].to_numpy().tolist(), imbalance_per_block
        )
        return block.append_column("shard", pa.array(shard_ids, pa.int32()))

    grouped_by_block = groups.withColumn(
        "block", F.pmod("text_hash", F.lit(n_blocks))
    ).groupBy("block")
    assignments = write_scratch_table(
        grouped_by_block.applyInArrow(
            balance_block, f"{groups.schema.toDDL()}, shard int"
        )
    )
    for shard, added_bytes in assignments.groupBy("shard").sum("bytes").collect():
        loads[shard] += added_bytes
    return assignments
