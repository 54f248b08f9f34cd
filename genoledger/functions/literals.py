"""Quote constants for SQL expressions.

Wide projections are built as SQL strings, which take one JVM call instead of one per operator.
"""

from __future__ import annotations

from collections.abc import Iterable


def literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literals_sql(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))
