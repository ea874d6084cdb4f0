"""Format Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime


def literal(value: str | float | date | datetime) -> str:
    """Format a value as a typed literal. Floats become doubles, not decimals, and naive datetimes are treated as UTC."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{(value if value.tzinfo else value.replace(tzinfo=UTC)).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value}D"
    return str(value)


def literal_list(values: Iterable[str | float | date | datetime]) -> str:
    """Format values as comma-separated literals for IN lists and arrays."""
    return ", ".join(map(literal, values))


def between(column: str, first: date, last: date) -> str:
    """Build a predicate for an inclusive date range."""
    return f"{column} BETWEEN {literal(first)} AND {literal(last)}"
