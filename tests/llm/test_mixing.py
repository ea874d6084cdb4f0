"""Test source mixing targets against an iterative reallocation reference, and check that word budgets are exact."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    collect_multiset,
    make_edge_case_documents,
    generate_random_text,
    has_python_operator,
    table,
)
from voltframe.llm import queries
from voltframe.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from voltframe.session import sql_settings

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"
WEIGHTS_SCHEMA = "source string, weight double"


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_target_sizes(sizes: dict) -> dict:
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda x: (x is None, x)))
    }
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def sum_by_key(pairs) -> dict:
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return dict(sums)


def assert_valid_plan(plan: list, documents: list) -> None:
    sizes = sum_by_key((row.source, count_words(row.text)) for row in documents)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc.doc_id, count_words(doc.text)) for doc in documents
    )
    assert {(row.source, row.source_size) for row in plan} == set(sizes.items())
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_target_sizes(sizes)
    )
    assert sum_by_key((row.source, row.taken) for row in plan) == pytest.approx(
        reference_target_sizes(sizes), abs=0.5
    )
    for row in plan:
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    rows = [(*row, "hot") for row in make_edge_case_documents()] + [
        (8, None, "wordless"),
        (9, generate_random_text(9, 7), "Z"),
    ]
    sources = ["hot", "hot", "", "é", "\N{REPLACEMENT CHARACTER}", "😀", None]
    rows += [
        (i, f" {generate_random_text(i, rng.randint(1, 900))}\n", rng.choice(sources))
        for i in range(10, 400)
    ]
    return table(
        spark, [(*row, len(row[1] or "")) for row in rows], SOURCED_DOCUMENTS_SCHEMA
    )


def test_edge_case_plan_is_valid_and_independent_of_partitioning(spark, docs):
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert_valid_plan(plan_df.collect(), docs.collect())
    assert not has_python_operator(plan_df)
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_multiset(
            plan_mix(docs.repartition(5), assign_cyclic_weights(docs, (1, 2, 3)))
        ) == collect_multiset(plan_df)


def test_mixed_word_counts_match_targets(docs):
    mixed_df = mix_documents(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert mixed_df.dtypes == docs.dtypes
    rows = mixed_df.collect()
    originals = docs.collect()
    targets = reference_target_sizes(
        sum_by_key((row.source, count_words(row.text)) for row in originals)
    )
    assert sum_by_key((row.source, count_words(row.text)) for row in rows) | {
        "wordless": 0
    } == pytest.approx(targets, abs=0.5)
    for row in rows:
        assert row.n_chars == len(row.text) and row.words == "extra"
        assert any(
            doc.doc_id == row.doc_id and (doc.text or "").startswith(row.text)
            for doc in originals
        )


def test_custom_weights_share_and_seed(spark):
    docs = table(
        spark,
        [(i, generate_random_text(i, 10), "abc"[i % 3], 0) for i in range(300)],
        SOURCED_DOCUMENTS_SCHEMA,
    )
    weights_df = spark.createDataFrame(
        [("a", 0.1), ("b", 0.1), ("b", 0.2), ("c", None), ("absent", 5.0)],
        WEIGHTS_SCHEMA,
    )
    first_plan, second_plan = (
        plan_mix(docs, weights_df, MixSettings(share=0.2, seed=seed)).collect()
        for seed in (1, 2)
    )
    assert sum_by_key((row.source, row.taken) for row in first_plan) == {
        "a": 150,
        "b": 450,
        "c": 0,
    }
    assert {row.doc_id for row in first_plan if row.taken} != {
        row.doc_id for row in second_plan if row.taken
    }


def test_empty_table(spark):
    docs = table(spark, [], SOURCED_DOCUMENTS_SCHEMA)
    assert plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3))).collect() == []


def test_sample_corpus_plan_is_valid(spark, sample_dir):
    documents = queries.read_table(spark, sample_dir, "documents").collect()
    assert_valid_plan(queries.source_mix(spark, sample_dir).collect(), documents)
