"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named expressions to a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in expressions.items()}


def quote(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, allowed: Iterable[str]) -> str:
    return f"{value} IN ({', '.join(map(quote, allowed))})"


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def first_true_name(**conditions: str) -> str:
    """Return the name of the first true condition, or null if there is none. Null conditions count as false."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {branches} END"
