"""Expressions for daily curves: one day's readings stored in a single row as time-ordered parallel arrays."""

from __future__ import annotations

from voltframe.functions.times import SECONDS_PER_DAY

# Marks a price that `encode_as_cents` can't encode losslessly.
CENTS_SENTINEL = "-32768S"

_MIDNIGHT_MICROS = f"unix_date(date) * {SECONDS_PER_DAY * 10**6}L"


def offset_in_day(timestamp: str) -> str:
    """Return microseconds since UTC midnight of the row's `date`. Offsets repeat daily, so they compress well in shuffles."""
    return f"unix_micros({timestamp}) - {_MIDNIGHT_MICROS}"


def offset_to_timestamp(offset: str) -> str:
    """Convert an offset from `offset_in_day` back to a timestamp."""
    return f"timestamp_micros({_MIDNIGHT_MICROS} + {offset})"


def lookup_values_at(target_timestamps: str, timestamps: str, values: str) -> str:
    """Look up the value at each target timestamp, or null if missing. Skips the search if the grids match, as they usually do."""
    lookup_expr = f"transform({target_timestamps}, instant -> get({values}, int(array_position({timestamps}, instant)) - 1))"
    return f"IF({timestamps} = {target_timestamps}, {values}, {lookup_expr})"


def encode_as_cents(prices: str) -> str:
    """Encode prices as 16-bit cents, using CENTS_SENTINEL where the encoding would be lossy, including for -0.0."""
    is_lossless = "abs(price) < 327 AND rint(price * 100) / 100 = price AND (price != 0 OR pow(price, -1) > 0)"
    return f"transform({prices}, price -> IF({is_lossless}, smallint(rint(price * 100)), {CENTS_SENTINEL}))"
