"""Test hard negative mining against brute-force and SQL reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from math import floor, inf, isfinite, nan

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_multiset, table
from voltframe.llm import queries
from voltframe.llm.hard_negatives import MiningSettings, mine_hard_negatives
from voltframe.llm.queries_sql import NOISY_HARD_NEGATIVES

VECTORS_SCHEMA = "vec_id long, label string, embedding array<double>"
EDGE_CASE_ROWS = [
    (1000, None, [1.0, 1.0, 1.0]),
    (1005, "a", None),
    (1010, "a", [1.0, None, 1.0]),
    (1015, "b", [nan, 1.0, 1.0]),
    (1020, "b", [-inf, 1.0, 1.0]),
    (None, "a", [9.0, 9.0, 9.0]),
    (1025, "a", []),
    (1030, "b", [0.02]),
    (1035, "alone", [0.01, 0.01, 0.01]),
    *[(-5, "pair", [0.02, 0.01, 0.0, 0.5])] * 2,
    (-4, "pair", [0.02, 0.02, 0.0]),
    (-4, "z", [0.0, 0.0, 0.0]),
]


def reference_hard_negatives(rows, settings: MiningSettings) -> Counter:
    valid_rows = (
        row
        for row in rows
        if None not in row and all(x is not None and isfinite(x) for x in row[2])
    )
    quantized = {
        i: (label, [floor(settings.scale * x) for x in xs])
        for i, label, xs in sorted(valid_rows, reverse=True)
    }
    triplets = Counter()
    for anchor, (label, vector) in quantized.items():
        ranked = sorted(
            (-sum(x * y for x, y in zip(vector, quantized[i][1])), i)
            for i in quantized
            if i != anchor
        )
        positives = [
            (i, -cost)
            for cost, i in ranked
            if quantized[i][0] == label and anchor % 5 == 0
        ]
        for positive, positive_score in positives[: settings.positives]:
            score_range = range(
                settings.lower_percent * positive_score,
                settings.upper_percent * positive_score + 1,
            )
            negatives = [
                (i, -cost)
                for cost, i in ranked
                if quantized[i][0] != label and -100 * cost in score_range
            ]
            for rank, (negative, negative_score) in enumerate(
                negatives[: settings.negatives], 1
            ):
                triplets[
                    anchor, positive, rank, negative, positive_score, negative_score
                ] += 1
    return triplets


def generate_grid_vectors(count: int, max_coordinate: int) -> list[tuple]:
    """Generate vectors on a grid, a third of them identical. Coarser grids produce more tied scores."""
    rng = random.Random(max_coordinate)
    points = [
        [rng.randint(-max_coordinate, max_coordinate) / 256 for _ in range(3)]
        for _ in range(count)
    ]
    return [
        (vec_id, rng.choice("aaabc"), points[vec_id if vec_id % 3 else 0])
        for vec_id in range(count)
    ]


def run_negative_mining(spark, rows, *args):
    return mine_hard_negatives(
        table(spark, rows, VECTORS_SCHEMA), F.col("vec_id") % 5 == 0, *args
    )


@pytest.mark.parametrize(
    ("reach", "settings", "block_values"),
    [
        (5, MiningSettings(), 100),
        (
            500,
            MiningSettings(
                positives=40, negatives=3, lower_percent=85, upper_percent=100
            ),
            1 << 22,
        ),
        (10**9, MiningSettings(positives=1, negatives=500, lower_percent=0), 400),
    ],
)
def test_matches_brute_force(spark, reach, settings, block_values):
    rows = generate_grid_vectors(240, reach) + EDGE_CASE_ROWS
    expected = reference_hard_negatives(rows, settings)
    assert (
        expected
        and collect_multiset(run_negative_mining(spark, rows, settings, block_values))
        == expected
    )


@pytest.mark.parametrize(
    "rows",
    [[], EDGE_CASE_ROWS[:7], [(1, "a", [1.0]), (2, "a", [1.0]), (3, "b", [0.5])]],
)
def test_returns_empty_without_rows_positives_or_anchors(spark, rows):
    assert run_negative_mining(spark, rows).collect() == []


def test_rejects_scores_that_overflow_int64(spark):
    with pytest.raises(ValueError, match="64 bits"):
        run_negative_mining(spark, [(0, "a", [1e30])])


def test_job_matches_sql(spark, sample_dir):
    embeddings = queries.read_table(spark, sample_dir, "embeddings").toArrow()
    expected = (
        duckdb.connect()
        .register("embeddings", embeddings)
        .sql(NOISY_HARD_NEGATIVES)
        .fetchall()
    )
    result = queries.noisy_hard_negatives(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert expected and collect_multiset(result) == Counter(expected)
