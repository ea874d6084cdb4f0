"""Test collocation mining against brute-force and SQL reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import collect_multiset, make_edge_case_documents, table
from voltframe.llm import queries
from voltframe.llm.collocations.mining import split_score, mine_collocations
from voltframe.llm.collocations.tiles import (
    TILE_CELLS,
    DENSE_TILE_THRESHOLD,
    Tiling,
    count_pairs,
)
from voltframe.llm.queries_sql import TOP_COLLOCATIONS

TEXTS_SCHEMA = "lang string, text string"


def reference_collocations(
    docs, max_words=3, min_count=10, nested_percent=50, top=2000
) -> Counter:
    counts_by_lang: dict[str, Counter] = {}
    for lang, text in docs:
        counts = counts_by_lang.setdefault("und" if lang is None else lang, Counter())
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                counts.update(zip(*(words[offset:] for offset in range(size))))
    result = Counter()
    for lang, freq in counts_by_lang.items():
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        subphrases = (
            (words, words[i:j])
            for words in candidates
            for j in range(len(words) + 1)
            for i in range(j)
        )
        nested = {
            sub
            for words, sub in subphrases
            if sub != words and 100 * freq[words] >= nested_percent * freq[sub]
        }
        rows = []
        for words in candidates - nested:
            score, k = min(
                (10**6 * freq[words] ** 2 // (freq[words[:k]] * freq[words[k:]]), k)
                for k in range(1, len(words))
            )
            rows.append(
                (
                    -score,
                    -freq[words],
                    b" ".join(words),
                    freq[words[:k]],
                    freq[words[k:]],
                )
            )
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        for rank, (neg_score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(rows)[:top], 1
        ):
            result[
                lang,
                rank,
                phrase.decode(),
                -neg_count,
                left_count,
                right_count,
                total_words,
                -neg_score,
            ] += 1
    return result


def generate_skewed_text(seed: int, num_words: int) -> str:
    """Generate synthetic text from a small Zipf-distributed vocabulary, using every separator type."""
    rng = random.Random(seed)
    vocabulary = [
        "the",
        "The",
        "OF",
        "Ä",
        "ä",
        "漢",
        "a\x01",
        "a",
        "x\N{NO-BREAK SPACE}y",
        *map(str, range(300)),
    ]
    words = rng.choices(
        vocabulary, [1 / rank for rank in range(1, len(vocabulary) + 1)], k=num_words
    )
    return "".join(
        word + rng.choice([" "] * 60 + [*"\t.,;:!?\n\x0b\x0c\r", "  ", " . "])
        for word in words
    )


DOCS = [
    *(
        (lang, generate_skewed_text(seed, 1500))
        for seed, lang in enumerate(["en", "de", None, "und", ""] * 4)
    ),
    *(("en", text) for _, text in make_edge_case_documents()),
    ("en", generate_skewed_text(99, 60_000)),
    *[("fr", "New York City. la la la la")] * 12,
    *[("fr", "new york")] * 12,
    ("rare", "nothing here repeats"),
    (None, None),
]


def test_counts_pairs_in_dense_and_sparse_tiles():
    left, right = np.random.default_rng(0).zipf(1.2, (2, 200_000)) % 50_000
    addresses = Tiling(50_000).addresses(left, right)
    pairs_per_tile = np.unique_counts(addresses // TILE_CELLS).counts
    assert (
        pairs_per_tile >= DENSE_TILE_THRESHOLD
    ).sum() > 1 and pairs_per_tile.min() < DENSE_TILE_THRESHOLD
    unique_addresses, counts = count_pairs(addresses)
    assert len(unique_addresses) == len(set(zip(left, right)))
    assert dict(zip(unique_addresses, counts)) == Counter(addresses)


def test_pair_addresses_round_trip(spark):
    tiling = Tiling(1 << 28)
    pairs = [(0, 0), (127, 128), (128, 127), (1 << 34, (1 << 28) - 1)]
    addresses_df = spark.createDataFrame(
        tiling.addresses(*np.array(pairs).T).tolist(), "long"
    )
    assert collect_multiset(
        addresses_df.select(
            tiling.left("value").alias("a"), tiling.right("value").alias("b")
        )
    ) == Counter(pairs)
    with pytest.raises(OverflowError):
        tiling.addresses(np.array([1 << 35]), np.array([0]))


@pytest.mark.parametrize(
    ("settings", "block_bytes"),
    [
        ({"top": 150}, 8 << 20),
        ({"max_words": 5, "min_count": 3, "nested_percent": 80, "top": None}, 9000),
    ],
)
def test_matches_brute_force(spark, settings, block_bytes):
    original_conf = spark.conf.getAll
    result = mine_collocations(
        table(spark, DOCS, TEXTS_SCHEMA), **settings, block_bytes=block_bytes
    )
    assert collect_multiset(result) == reference_collocations(DOCS, **settings)
    assert result.sparkSession is spark and spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "docs", [[], [("en", None), ("de", " . "), ("fr", "once only")]]
)
def test_no_candidates(spark, docs):
    result = mine_collocations(table(spark, docs, TEXTS_SCHEMA))
    assert (result.columns, result.collect()) == (
        ["lang", "rank", "phrase", "a", "l", "r", "n", "score"],
        [],
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**12, 3 * 10**12, 3 * 10**12),
        (2**40 + 1, 2**41, 2**43 + 7),
    ]
    scores_df = spark.createDataFrame(counts, "a long, l long, r long").select(
        split_score("a", "l", "r").alias("score")
    )
    assert collect_multiset(scores_df) == Counter(
        (10**6 * count * count // (left * right),) for count, left, right in counts
    )


def test_job_matches_sql(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").toArrow()
    expected = (
        duckdb.connect().register("documents", docs).sql(TOP_COLLOCATIONS).fetchall()
    )
    assert expected and collect_multiset(
        queries.top_collocations(spark, sample_dir)
    ) == Counter(expected)
