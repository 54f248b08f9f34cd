"""Reference implementation of conversation repair that uses no state machine or matrices."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise


def find_faults(rows):
    for index, (_, role, text) in enumerate(rows):
        non_whitespace = re.sub(r"[\x20\x09-\x0D]+", "", text)
        if not non_whitespace:
            yield "blank"
        elif any((role, text) == row[1:] for row in rows[:index]):
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def find_min_cost_repair(rows, faults):
    """Find the cheapest edits that produce a valid role sequence, using uniform-cost search.

    Ties are broken lexicographically by audit string. Paths with the same row index and last role
    have the same continuations, so only the first is expanded.
    """
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, index, role_initials, messages = heapq.heappop(heap)
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, messages
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (index, role_initials[-1:]) in visited
        ):
            continue
        visited.add((index, role_initials[-1:]))
        candidates = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if index < len(rows):
            (_, original_role, text), penalty = (
                rows[index],
                faults[index] == "truncated",
            )
            heapq.heappush(
                heap, (cost + 3, audit + "D", index + 1, role_initials, messages)
            )
            if faults[index] not in ("blank", "duplicate"):
                candidates.append((penalty, "K", 1, original_role, text))
                candidates += [
                    (2 + penalty, "R", 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, role, text in candidates:
            extended = role_initials + (role or "?")[0], (*messages, (role, text))
            heapq.heappush(
                heap, (cost + edit_cost, audit + edit, index + consumed, *extended)
            )


def reference_audit(conv_id, rows):
    """Return the audit row and repaired messages for a conversation of ``(turn, role, text)`` rows."""
    filled = [
        (turn, *(" " if value is None else value for value in values))
        for turn, *values in rows
    ]
    rows = sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = list(find_faults(rows))
    turns = {row[0] for row in rows} - {None}
    cost, audit, messages = find_min_cost_repair(rows, faults)
    return {
        "conv_id": conv_id,
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256(
            "\n".join(f"{role}:{text}" for role, text in messages).encode()
        ).hexdigest(),
    }, messages
