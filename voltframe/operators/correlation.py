"""Top-k correlation search between two large sets of daily series.

Each series is packed into one row, whose size is bounded by the date range. Series are hashed into blocks. Each task
correlates one query block with one candidate block using matrix products over each pair's overlapping days, and emits
only the top matches per query. The full set of pairs is never materialised as rows.

Comparing all blocks is still quadratic, so beyond a few thousand candidates the search becomes approximate, as with an
inverted file (IVF) index: each candidate is assigned to the cell of its most correlated pivot, and each query probes
only the cells of its most correlated pivots. The returned correlation values are exact in both modes.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from voltframe.functions.numbers import EPSILON, is_finite
from voltframe.operators.rollups import aggregate
from voltframe.operators.windows import RowWindow
from voltframe.workspace import materialize, register_modules_by_value, temporary_tables

register_modules_by_value(__name__)

# Round correlations so that identical series tie regardless of which blocks they were computed in.
_DECIMAL_PLACES = 9
# A centred sum of squares below this fraction of the raw sum of squares is rounding error and counts as zero variance.
_CANCELLATION_TOLERANCE = 1e-10


@dataclass(frozen=True)
class SearchSettings:
    """Controls how many candidates each query scans. The search is exact for up to `cell_size * probes` candidates.

    Attributes:
        cell_size: Average number of candidates per pivot.
        probes: Number of cells to probe per query, or None for an exhaustive search.
        block_size: Number of series from each side per task.
    """

    cell_size: int = 1000
    probes: int | None = 32
    block_size: int = 512


def top_correlations(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    min_days: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top `k` candidates by absolute correlation as (query, rank, candidate, days, correlation).

    Both inputs come from `pack_series`, and each query may name one `excluded` candidate. A pair must overlap on at
    least `min_days` days, over which neither series is constant. Ties are broken by candidate name.
    """
    with temporary_tables(queries.sparkSession) as save_temp:
        queries, candidates = (
            save_temp(df.where(f"size(days) >= {min_days}"), "series")
            for df in (queries, candidates)
        )

        def find_top_k(left: DataFrame, right: DataFrame, limit: int) -> DataFrame:
            return _top_k_in_cells(left, right, limit, min_days, settings.block_size)

        queries, candidates = (
            df.selectExpr("*", "0L AS cell") for df in (queries, candidates)
        )
        if (
            settings.probes
            and ceil(candidates.count() / settings.cell_size) > settings.probes
        ):
            pivots = candidates.where(f"pmod(xxhash64(name), {settings.cell_size}) = 0")
            candidate_pivots = find_top_k(
                candidates.selectExpr("*", "string(NULL) AS excluded"), pivots, 1
            )
            query_pivots = find_top_k(
                queries.selectExpr("* EXCEPT (excluded)", "string(NULL) AS excluded"),
                pivots,
                settings.probes,
            )
            # Candidates with too little overlap with every pivot stay in cell 0, which all queries probe.
            candidates = save_temp(
                _assign_cells(candidates, candidate_pivots, "left"), "cells"
            )
            queries = save_temp(
                queries.unionByName(_assign_cells(queries, query_pivots, "inner")),
                "visits",
            )
        return materialize(find_top_k(queries, candidates, k), "correlations")


def pack_series(daily_df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Collect each series' finite values into one (name, days) row. Expects at most one row per key and date."""
    return aggregate(
        daily_df.where(is_finite(value_col)),
        [f"{key} AS name"],
        f"collect_list(struct(date, {value_col})) AS days",
    )


def _assign_cells(series: DataFrame, nearest_pivots: DataFrame, how: str) -> DataFrame:
    joined = series.join(
        nearest_pivots.selectExpr("query AS name", "xxhash64(candidate) AS pivot"),
        "name",
        how,
    )
    return joined.selectExpr("* EXCEPT (cell, pivot)", "coalesce(pivot, cell) AS cell")


def _top_k_in_cells(
    queries: DataFrame, candidates: DataFrame, k: int, min_days: int, block_size: int
) -> DataFrame:
    """Find each query's top `k` matches in its cells. Block counts scale with cell size to spread skew across tasks."""
    sides = {"query": queries, "candidate": candidates}
    block_counts = [
        aggregate(
            sides[side], ["cell"], f"ceil(count(*) / {block_size}) AS {side}_blocks"
        )
        for side in sides
    ]
    grid_sizes = DataFrame.join(*block_counts, "cell")

    def group_by_tile(side: str, other: str):
        aliases = (f"{name} AS {name}" for name in sides[side].columns)
        block = f"pmod(xxhash64(name, cell), {side}_blocks)"
        other_blocks = f"explode(sequence(0L, {other}_blocks - 1))"
        replicated = (
            sides[side]
            .join(grid_sizes, "cell")
            .selectExpr(*aliases, f"{block} AS {side}", f"{other_blocks} AS {other}")
        )
        return replicated.groupBy("cell", *sides)

    tiles = group_by_tile("query", "candidate").cogroup(
        group_by_tile("candidate", "query")
    )
    matches = tiles.applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, k, min_days),
        "query string, candidate string, days bigint, correlation double",
    )
    rank = RowWindow("query", "abs(correlation) DESC, candidate").over("row_number()")
    return matches.selectExpr("query", f"{rank} AS rank", "* EXCEPT (query)").where(
        f"rank <= {k}"
    )


def _top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, k: int, min_days: int
) -> pa.Table:
    candidates = candidates.sort_by("name")
    n_days, correlations = _pairwise_correlations(
        *(side["days"].combine_chunks() for side in (queries, candidates))
    )
    excluded = (
        pc.index_in(queries["excluded"], candidates["name"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    is_valid = (
        (n_days >= min_days)
        & ~np.isnan(correlations)
        & (np.arange(len(candidates)) != excluded[:, None])
    )
    top_k = np.argsort(
        np.where(is_valid, -np.abs(correlations), 1), axis=1, kind="stable"
    )[:, :k]
    query_idx, rank_idx = np.nonzero(np.take_along_axis(is_valid, top_k, axis=1))
    candidate_idx = top_k[query_idx, rank_idx]
    return pa.table(
        {
            "query": queries["name"].take(query_idx),
            "candidate": candidates["name"].take(candidate_idx),
            "days": n_days[query_idx, candidate_idx].astype(np.int64),
            "correlation": correlations[query_idx, candidate_idx],
        }
    )


def _pairwise_correlations(
    left: pa.ListArray, right: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's count of overlapping days and its correlation over them (NaN if either series is constant)."""
    all_dates = np.union1d(
        *(side.flatten().field(0).cast(pa.int32()) for side in (left, right))
    )
    (x, has_x), (y, has_y) = (
        _to_centred_matrix(side, all_dates) for side in (left, right)
    )
    n_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    divisor = np.maximum(n_days, 1)

    def centred_sum_sq(total: np.ndarray, sum_sq: np.ndarray) -> np.ndarray:
        centred = sum_sq - total**2 / divisor
        return np.where(
            centred > _CANCELLATION_TOLERANCE * sum_sq + n_days * float(EPSILON) ** 2,
            centred,
            np.nan,
        )

    scale = np.sqrt(
        centred_sum_sq(sum_x, x**2 @ has_y.T) * centred_sum_sq(sum_y, has_x @ (y**2).T)
    )
    return n_days, ((x @ y.T - sum_x * sum_y / divisor) / scale).clip(-1, 1).round(
        _DECIMAL_PLACES
    )


def _to_centred_matrix(
    series: pa.ListArray, all_dates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (series, day) matrix of mean-centred values and its presence mask. Missing days are 0 in both."""
    dates, values = series.flatten().flatten()
    indices = series.value_parent_indices().to_numpy(), np.searchsorted(
        all_dates, dates.cast(pa.int32())
    )
    matrix, present = np.zeros((2, len(series), len(all_dates)))
    matrix[indices], present[indices] = values, 1
    return (
        matrix - matrix.sum(axis=1, keepdims=True) / present.sum(axis=1, keepdims=True)
    ) * present, present
