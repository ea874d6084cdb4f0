"""Row-based window functions for time series.

Frames count rows rather than days, so they span gaps in the dates. Apply them after daily aggregation: with at most one
row per series and day, the date range bounds the size of each window partition regardless of the raw row count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltframe.operators.rollups import aggregate


@dataclass(frozen=True)
class RowWindow:
    """Builds window expressions with the same partitioning and ordering, so they share one shuffle and sort."""

    key: str
    order: str = "date"

    def over(self, function: str, frame: str = "") -> str:
        """Apply a window function over this partitioning and ordering."""
        return (
            f"{function} OVER (PARTITION BY {self.key} ORDER BY {self.order} {frame})"
        )

    def lag(self, column: str, offset: int = 1) -> str:
        """Return the value `offset` rows before the current row, or null if there is none."""
        return self.over(f"lag({column}, {offset})")

    def change(self, column: str) -> str:
        """Return the difference from the previous row."""
        return f"({column} - {self.lag(column)})"

    def running(self, function: str) -> str:
        """Return a cumulative aggregate up to and including the current row."""
        return self.over(function, "ROWS UNBOUNDED PRECEDING")

    def forward_fill(self, column: str) -> str:
        """Return the last non-null value up to and including the current row."""
        return self.running(f"last({column}, true)")

    def rolling(
        self,
        agg_func: str,
        column: str,
        width: int = 7,
        min_values: int = 3,
        include_current: bool = True,
    ) -> str:
        """Return a rolling aggregate of the last `width` rows, or null if fewer than `min_values` are non-null."""
        end_offset = 0 if include_current else 1
        frame = f"ROWS BETWEEN {end_offset + width - 1} PRECEDING AND {end_offset} PRECEDING"
        has_min_values = f"{self.over(f'count({column})', frame)} >= {min_values}"
        return (
            f"IF({has_min_values}, {self.over(f'{agg_func}({column})', frame)}, NULL)"
        )


def get_last_n_rows(
    df: DataFrame, key: str, n: int = 1, order: str = "date"
) -> DataFrame:
    """Return the last `n` rows of each series, numbered in `from_end` starting at 1 for the last row."""
    ranked = df.selectExpr(
        "*", f"{RowWindow(key, f'{order} DESC').over('row_number()')} AS from_end"
    )
    return ranked.where(f"from_end <= {n}")


def aggregate_last_n_rows(
    df: DataFrame, key: str, n: int, *aggregates: str, order: str = "date"
) -> DataFrame:
    """Aggregate the last `n` rows of each series into one row. See also `nth_last_value`."""
    return aggregate(get_last_n_rows(df, key, n, order), [key], *aggregates)


def nth_last_value(column: str, n: int = 1) -> str:
    """Return an aggregate for `aggregate_last_n_rows` that selects the nth-last row's value, even if it is null."""
    return f"max(IF(from_end = {n}, {column}, NULL))"
