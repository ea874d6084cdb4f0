"""Expressions for null handling, numeric parsing and rounding."""

from __future__ import annotations

# Tolerance for floating-point error.
EPSILON = "1e-9"


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison covers both."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinity with null so that they don't propagate through aggregates."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def zero_if_null(value: str) -> str:
    """Replace null with a 0 of the same type."""
    return f"coalesce({value}, 0)"


def snap_to_zero(value: str) -> str:
    """Replace values within EPSILON of zero with exactly 0."""
    return f"IF(abs({value}) <= {EPSILON}, 0D, {value})"


def clip_upper(value: str, limit: str) -> str:
    """Clip a value to an upper bound. Unlike `least`, this preserves nulls."""
    return f"IF({value} > {limit}, {limit}, {value})"


def clip_lower(value: str, limit: str) -> str:
    """Clip a value to a lower bound. Unlike `greatest`, this preserves nulls."""
    return f"IF({value} < {limit}, {limit}, {value})"


def parse_number(text: str) -> str:
    """Parse a finite double, or return null. JVM-specific notations such as '1f' and '0x1p3' are rejected."""
    return f"IF({text} RLIKE '[dDfFxX]', NULL, {finite_or_null(f'try_cast({text} AS DOUBLE)')})"


def parse_integer(text: str) -> str:
    """Parse an int, or return null for any other input, including fractional numbers."""
    return f"try_cast({text} AS INT)"


def round_as_decimal(value: str, scale: int) -> str:
    """Round half away from zero, matching decimal arithmetic.

    0.101 * 1.05 + 0.5 is an exact tie in decimal but falls just below it in binary. Rounding at a higher precision
    first removes the floating-point error and restores the tie.
    """
    return f"round(round({value}, {scale + 8}), {scale})"
