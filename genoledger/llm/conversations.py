"""Repair conversation structure with minimum-cost edits and record an audit of the changes.

Each task repairs one *segment* at a time. A typical conversation is a single segment, so its text is shuffled once.
Oversized conversations are split into segments that are repaired in parallel. Each segment is first reduced to a
state transition cost matrix, and a scan over those small matrices determines every segment's entry state and remaining
costs. The resulting edits do not depend on how a conversation is split; see :mod:`genoledger.llm.role_edits`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from genoledger.llm import role_edits
from genoledger.llm.batches import CHUNK_BYTES, as_list
from genoledger.llm.corpus import bound_text_batches
from genoledger.llm.role_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    TRUNCATED,
    EditPlanner,
    Symbol,
)
from genoledger.llm.skew import join_skewed_groups
from genoledger.operators.ordering import with_row_number
from genoledger.operators.spreading import with_join_hint, repartition_for_fanout
from genoledger.storage.workspace import write_scratch_table

SEGMENT_ROWS = 4096
SEGMENT_BYTES = 16 << 20

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_MAX_LONG = 2**63 - 1
_ROW_BYTES = 256

_SORT_COLUMNS = ("turn", "role", "text")
_COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
_STEP_TYPE = pa.struct(
    {
        "turn": pa.int64(),
        **dict.fromkeys(("edit", "fault", "old_role", "role", "text"), pa.string()),
    }
)
_MATRIX_TYPE = pa.list_(pa.list_(pa.int64()))
_SEGMENT_KEY_FIELDS = {"conv_id": pa.int64(), "segment": pa.int64()}
_REPAIRED_SCHEMA = pa.schema({**_SEGMENT_KEY_FIELDS, "steps": pa.list_(_STEP_TYPE)})
_TRANSITION_SCHEMA = pa.schema(
    {**_SEGMENT_KEY_FIELDS, "costs": _MATRIX_TYPE, "ranks": _MATRIX_TYPE}
)
_BOUNDARY_SCHEMA = pa.schema(
    {
        **_SEGMENT_KEY_FIELDS,
        "entry": pa.int32(),
        "ahead": pa.list_(pa.int64()),
        "is_last": pa.bool_(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", *_COUNT_COLUMNS), pa.int64()),
        "audit": pa.string(),
        "repaired_sha256": pa.string(),
    }
)


def repair_conversations(
    turns: DataFrame,
    segment_rows: int = SEGMENT_ROWS,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return the repair ``steps`` per ``conv_id`` and ``segment``, with ``is_whole`` flagging unsplit conversations.

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are read from ``turns``. Rows are ordered by turn (nulls first),
    then role, then text. A null role or text is replaced with a single space, and null ids form one conversation.

    Each step holds one ``edit`` (K keep, R change role, D delete, I insert) with the row's ``turn``, ``fault``,
    ``old_role``, new ``role`` and ``text``. The fault is the first that applies of blank, duplicate (same role and text
    as an earlier row) and truncated (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are always
    deleted. Cost ties go to the lexicographically smallest edit sequence. Empty input returns no rows.

    A segment has at most ``segment_rows`` rows and ``segment_bytes`` of text, unless a single text exceeds that size.
    """
    bound_text_batches(turns.sparkSession)
    normalized_df = turns.select(
        *(turns[name].cast("long").alias(name) for name in ("conv_id", "turn")),
        *(
            F.coalesce(turns[name].cast("string"), F.lit(" ")).alias(name)
            for name in ("role", "text")
        ),
    )
    too_long_expr = f"count(*) > {segment_rows} OR count(*) > 1 AND sum(octet_length(text)) > {segment_bytes} AS too_long"
    size_flags_df = normalized_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.expr(too_long_expr)
    )
    long_ids_df = write_scratch_table(size_flags_df.where("too_long").select("long_id"))
    long_count = long_ids_df.count()
    lookup_df = with_join_hint(long_ids_df, long_count)
    join_condition = F.expr("conv_id <=> long_id")

    short_df = (
        normalized_df.join(lookup_df, join_condition, "left_anti")
        if long_count
        else normalized_df
    )
    final_costs_expr = (
        f"array({', '.join(f'{cost}L' for cost in role_edits.FINAL_EDIT_COSTS)})"
    )
    single_segment_exprs = (
        "0L AS segment",
        "false AS seen",
        f"{role_edits.START} AS entry",
        f"{final_costs_expr} AS ahead",
        "true AS is_last",
    )
    sorted_df = repartition_for_fanout(short_df, "conv_id").sortWithinPartitions(
        "conv_id", *_SORT_COLUMNS
    )
    repaired_short_df = _map_in_arrow(
        sorted_df.selectExpr("*", *single_segment_exprs),
        _repair_batches,
        _REPAIRED_SCHEMA,
    ).withColumn("is_whole", F.lit(True))
    if not long_count:
        return repaired_short_df
    repaired_long_df = _repair_in_segments(
        normalized_df.join(lookup_df, join_condition, "left_semi"),
        segment_rows,
        segment_bytes,
    )
    return repaired_short_df.union(
        repaired_long_df.withColumn("is_whole", F.lit(False))
    )


def get_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return the training turns (``conv_id``, ``role``, ``text``), with ``segment`` and ``step`` as sort keys."""
    steps_df = segments.selectExpr(
        "conv_id", "segment", "posexplode(steps) AS (step, done)"
    )
    return steps_df.where(F.col("done.edit") != DELETE).select(
        "conv_id", "segment", "step", "done.role", "done.text"
    )


def audit_repairs(segments: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return fault counts, ``cost``, the edit sequence (``audit``) and ``repaired_sha256`` for each ``conv_id``.

    ``gaps`` counts missing turn numbers, capped at the maximum long value, and ``illegal`` counts invalid role
    transitions. The digest covers the repaired ``role:text`` lines. SHA-256 is sequential, so the segments of a long
    conversation stream through a single task, which holds one segment at a time plus one character per edit.
    Ids in ``expected`` that have no rows get zero counts, an empty audit and the digest of empty input.
    """
    split_df = repartition_for_fanout(
        segments.where("NOT is_whole"), "conv_id"
    ).sortWithinPartitions("conv_id", "segment")
    audits_df = _map_in_arrow(
        segments.where("is_whole").union(split_df).select("conv_id", "steps"),
        _audit_batches,
        _AUDIT_SCHEMA,
    )
    if expected is None:
        return audits_df
    expected_ids_df = expected.select(
        expected["conv_id"].cast("long").alias("expected_id")
    ).distinct()
    return (
        audits_df.join(expected_ids_df, F.expr("conv_id <=> expected_id"), "full")
        .withColumn("conv_id", F.coalesce("conv_id", "expected_id"))
        .fillna(
            {
                **dict.fromkeys(_COUNT_COLUMNS, 0),
                "audit": "",
                "repaired_sha256": sha256().hexdigest(),
            }
        )
        .drop("expected_id")
    )


def _repair_in_segments(
    turns: DataFrame, segment_rows: int, segment_bytes: int
) -> DataFrame:
    """Repair conversations in segments. Rows get unique ids first so that identical rows can span segments."""
    numbered_df = write_scratch_table(
        turns.withColumn("row_no", F.monotonically_increasing_id())
    )
    message_hash = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
    ranked_df = with_row_number(
        numbered_df, ["conv_id", *_SORT_COLUMNS, "row_no"], "position"
    ).withColumn("said", message_hash)
    first_occurrences_df = ranked_df.groupBy("said").agg(
        F.count("*").alias("n_rows"), F.min("position").alias("first")
    )
    assigned_df = _with_segment(ranked_df, segment_rows, segment_bytes)
    joined_df = join_skewed_groups(
        assigned_df,
        write_scratch_table(first_occurrences_df.where("n_rows > 1")),
        "said",
        "position",
        "left",
    )
    seen_expr = "coalesce(position > first, false) AS seen"
    segmented_df = write_scratch_table(
        joined_df.selectExpr(
            "conv_id", "segment", "position", *_SORT_COLUMNS, seen_expr
        )
    )

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return repartition_for_fanout(df, "conv_id", "segment").sortWithinPartitions(
            "conv_id", "segment", "position"
        )

    transitions_df = _map_in_arrow(
        repartition_and_sort(segmented_df), _compute_transitions, _TRANSITION_SCHEMA
    )
    boundaries_df = _map_in_arrow(
        repartition_for_fanout(transitions_df, "conv_id").sortWithinPartitions(
            "conv_id", "segment"
        ),
        _resolve_boundaries,
        _BOUNDARY_SCHEMA,
    )
    # Boundary rows have a null position, so each one sorts immediately before its segment's data rows.
    return _map_in_arrow(
        repartition_and_sort(
            segmented_df.unionByName(boundaries_df, allowMissingColumns=True)
        ),
        _repair_batches,
        _REPAIRED_SCHEMA,
    )


def _with_segment(
    ranked_df: DataFrame, segment_rows: int, segment_bytes: int
) -> DataFrame:
    """Add a ``segment`` column that is non-decreasing in ``position``.

    Rows are split into blocks by row count. A block over the byte limit is split again each time its cumulative size
    crosses a multiple of half the limit, and a text larger than half the limit gets its own segment. One oversized text
    therefore adds only two segments, regardless of the conversation's length.
    """
    block_start = F.expr(f"position - position % {segment_rows}")
    half_limit = max(segment_bytes // 2, 1)
    sizes_df = ranked_df.select(
        "conv_id",
        "position",
        block_start.alias("block"),
        F.octet_length("text").alias("size"),
    )
    block_window = Window.partitionBy("conv_id", "block")
    byte_bucket = F.floor(
        (F.sum("size").over(block_window.orderBy("position")) - F.col("size"))
        / half_limit
    )
    segment_window = Window.partitionBy(
        "conv_id", "block", "stretch", F.col("size") > half_limit
    )
    resegmented_df = write_scratch_table(
        sizes_df.withColumns(
            {"stretch": byte_bucket, "total": F.sum("size").over(block_window)}
        )
        .where(F.col("total") > segment_bytes)
        .select("position", F.min("position").over(segment_window).alias("segment"))
    )
    joined_df = ranked_df.join(
        with_join_hint(resegmented_df, resegmented_df.count()), "position", "left"
    )
    return joined_df.withColumn("segment", F.coalesce("segment", block_start))


def _map_in_arrow(
    df: DataFrame, func: Callable[..., Iterator[tuple[int, tuple]]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func``, which maps Arrow batches to ``(size in bytes, row)`` pairs, and batch its output by size."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for size, row in func(batches):
            buffer.append(row)
            buffered_bytes += size + _ROW_BYTES
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.record_batch(list(map(list, zip(*buffer))), schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _values(column: pa.Array) -> list:
    return (
        as_list(column)
        if pa.types.is_string(column.type) or not column.null_count
        else column.to_pylist()
    )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], *extra_columns: str
) -> Iterator[tuple[tuple, list[tuple]]]:
    """Yield each segment's key and its rows of ``turn``, ``role``, ``text``, ``seen`` and any ``extra_columns``."""
    column_names = (*_SEGMENT_KEY_FIELDS, *_SORT_COLUMNS, "seen", *extra_columns)
    rows = (
        row
        for batch in batches
        for row in zip(*(_values(batch[name]) for name in column_names))
    )
    return (
        (key, [row[2:] for row in group])
        for key, group in groupby(rows, itemgetter(0, 1))
    )


def _with_faults(rows: Iterable[tuple]) -> Iterator[tuple]:
    seen_messages = set()
    for turn, role, text, seen, *_ in rows:
        if not (last_char := text.rstrip(_WHITE_SPACE)[-1:]):
            fault = BLANK
        elif seen or (role, text) in seen_messages:
            fault = DUPLICATE
        else:
            fault = None if last_char in ".!?" else TRUNCATED
        seen_messages.add((role, text))
        yield turn, role, text, fault


def _compute_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, tuple]]:
    planner = EditPlanner()
    for key, rows in _iter_segments(batches):
        yield 0, (
            *key,
            *planner.crossing(
                [Symbol.of(role, fault) for _, role, _, fault in _with_faults(rows)]
            ),
        )


def _resolve_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, tuple]]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for conv_id, group in groupby(rows, itemgetter(0)):
        _, segments, costs, ranks = zip(*group)
        for segment, boundary in zip(
            segments, role_edits.resolve_segment_boundaries(list(zip(costs, ranks)))
        ):
            yield 0, (conv_id, segment, *boundary, segment == segments[-1])


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
    planner = EditPlanner()
    for key, rows in _iter_segments(batches, "entry", "ahead", "is_last"):
        *_, entry_state, remaining_costs, is_last = rows[0]
        classified_rows = list(_with_faults(row for row in rows if row[1] is not None))
        symbols = [Symbol.of(role, fault) for _, role, _, fault in classified_rows]
        edits, exit_state = planner.plan(
            symbols, entry_state, tuple(map(int, remaining_costs))
        )
        steps = list(
            _apply_edits(
                edits + role_edits.FINAL_EDITS[exit_state] * is_last,
                iter(classified_rows),
                entry_state,
            )
        )
        yield sum(len(step[-1]) + _ROW_BYTES for step in steps), (*key, steps)


def _apply_edits(edits: str, rows: Iterator[tuple], state: int) -> Iterator[tuple]:
    for edit in edits:
        turn, old_role, text, fault = (
            (None, None, "", None) if edit == INSERT else next(rows)
        )
        if edit == KEEP:
            role = old_role
            state = role_edits.get_state_after_keep(state, old_role)
        else:
            role, state = (
                (None, state) if edit == DELETE else role_edits.get_expected_role(state)
            )
        yield turn, edit, fault, old_role, role, text


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
    def explode_steps(batch: pa.RecordBatch) -> Iterator[tuple]:
        conv_ids = batch["conv_id"].take(batch["steps"].value_parent_indices())
        return zip(*map(_values, [conv_ids, *batch["steps"].flatten().flatten()]))

    for conv_id, steps in groupby(
        (step for batch in batches for step in explode_steps(batch)), itemgetter(0)
    ):
        counts, audit, digest = Counter(), bytearray(), sha256()
        prev_turn = None
        prev_role_initial = None
        separator = ""
        for _, turn, edit, fault, old_role, role, text in steps:
            audit += edit.encode()
            counts[fault] += 1
            counts["cost"] += role_edits.EDIT_COSTS[edit]
            if edit != DELETE:
                counts["cost"] += role_edits.TRUNCATED_COST * (fault == TRUNCATED)
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
            if edit != INSERT:
                counts["illegal"] += (
                    prev_role_initial is not None
                    and (prev_role_initial, old_role[:1]) not in _VALID_ROLE_TRANSITIONS
                )
                counts["gaps"] += (
                    0 if prev_turn is None else max(turn - prev_turn - 1, 0)
                )
                prev_turn, prev_role_initial = turn, old_role[:1]
        totals = (min(counts[name], _MAX_LONG) for name in _COUNT_COLUMNS)
        yield len(audit), (conv_id, *totals, audit.decode(), digest.hexdigest())
