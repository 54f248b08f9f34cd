"""Find and replace text spans with built-in SQL functions, in time roughly linear in the text length.

Positions are zero-based code point offsets, and end positions are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48

_BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` or its nested lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each step to avoid copying a growing array."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(arr))) - 1), arr, scan_step
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not produce empty matches.

    Each match is a struct of ``start``, ``end``, ``value``, ``before`` and ``after``. The last two hold up to
    ``CONTEXT_CHARS`` characters of context, stopping at the adjacent match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(running(segment_lengths, lambda acc, x: acc + x), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def extract_words(text: Column) -> Column:
    """Extract all runs of letters, lowercased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, a non-empty array sorted by ``start``. Overlaps merge and use the first span's replacement."""

    def rewrite(blocks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Seeking to a position is linear in its offset, so only scan the blocks that contain the range.
            first_block, last_block = (
                (position / _BLOCK_CHARS).cast("int") for position in (start, end)
            )
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)

        def render_segment(span: Column, i: Column) -> Column:
            return F.when(
                max_ends[i] <= span["start"],
                F.concat(slice_text(max_ends[i], span["start"]), replacement(span)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(blocks) * _BLOCK_CHARS)
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    max_ends_expr = running(F.array_prepend(spans["end"], 0), F.greatest)
    blocks_expr = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return let(
        blocks_expr,
        lambda blocks: let(max_ends_expr, lambda max_ends: rewrite(blocks, max_ends)),
    )
