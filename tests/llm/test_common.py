"""Test prefix sums and connected components against pure Python references."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import collect_multiset, table
from voltframe.llm.common.arrays import merge_ranges, expand_ranges
from voltframe.llm.common.components import connected_components, find_local_roots
from voltframe.llm.common.documents import deduplicate_by_key
from voltframe.llm.common.prefix_sums import with_prefix_sums
from voltframe.session import sql_settings


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_exclusive_prefix_sums_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "b", None]), position, rng.randint(0, 9))
        for position in range(600)
    ]
    totals, expected = Counter(), Counter()
    for name, position, value in rows:
        expected[name, position, totals[name], "extra"] += 1
        totals[name] += value
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = table(spark, rows[::-1], "name string, at int, value int")
        result = with_prefix_sums(
            df, {"before": F.col("value")}, ["at"], groups=["name"]
        )
        assert collect_multiset(result, "name", "at", "before", "part") == expected


def test_connected_components_of_chains_stars_and_self_loops(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-200, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
        (7, 7),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_roots_match_reference(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(find_local_roots(20, src, dst))
    ) == reference_connected_components(range(20), edges)


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_ranges_preserve_coverage_and_never_overlap_or_abut(ranges):
    starts, sizes = np.array(ranges, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_ranges(starts, starts + sizes)
    assert expand_ranges(merged_starts, merged_ends).tolist() == sorted(
        set(expand_ranges(starts, starts + sizes))
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "same", lang, {"seen": 1}) for lang in ("fr", "de", "en")]
    for ordered_rows in (rows, rows[::-1]):
        docs = table(
            spark,
            ordered_rows,
            "key long, text string, lang string, `meta.data` map<string, int>",
        )
        assert collect_multiset(deduplicate_by_key(docs, "key"), "lang") == {("de",): 1}
