"""Test the corpus pipeline end to end with injected test cases. All texts, including the toxic ones, are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_multiset,
    make_edge_case_documents,
    generate_random_text,
    table,
)
from voltframe.llm.tokens.store import read_token_shards
from voltframe.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC, COPY, NEAR_COPY, LEAK = 200, 201, 202, 203


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = make_edge_case_documents() + [
        (i, generate_random_text(i, 3000)) for i in range(100, 130)
    ]
    texts += [
        (TOXIC, f"{generate_random_text(200, 50)}. You worthless idiot!"),
        (COPY, generate_random_text(100, 3000)),
    ]
    texts += [
        (NEAR_COPY, f"{generate_random_text(101, 3000)} more"),
        (LEAK, f"{generate_random_text(203, 50)} {generate_random_text(999, 30)}"),
    ]
    rows = [
        (doc_id, text, None, ("a", "b", None)[i % 3], len(text or ""))
        for i, (doc_id, text) in enumerate(texts)
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    table(
        spark, [(i, 0) for i in range(100, 110)], "doc_id long, toxic int"
    ).write.parquet(f"{path}/labels.parquet")
    table(
        spark, [(0, generate_random_text(999, 30))], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_drop_expected_documents_and_shards_match_mixed_output(
    spark, folder, tmp_path
):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert raw - non_toxic == Counter([TOXIC])
    assert non_toxic - deduplicated == Counter([COPY, NEAR_COPY, 2, 3, None, 5, 2**62])
    assert deduplicated - decontaminated == Counter([LEAK])
    assert set(mixed) < set(decontaminated) and max(mixed.values()) > 1

    result = corpus_pipeline.run(spark, folder, f"{tmp_path}/tokens")
    assert collect_multiset(result, "doc_id") == collect_multiset(
        stage_dfs[-1], "doc_id"
    )
    assert collect_multiset(result) == collect_multiset(
        read_token_shards(spark, f"{tmp_path}/tokens", with_ids=False)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, folder, name, stage):
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), folder).collect() == []
