"""Test locally consistent parsing against a non-vectorized reference, and check fingerprint properties."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby, pairwise

from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_multiset,
    make_edge_case_documents,
    generate_random_text,
    table,
)
from voltframe.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    likeness,
    phrase_signatures,
)


def reference_phrase_starts(symbols: list[int]) -> list[int]:
    runs = [
        next(run) for _, run in groupby(enumerate(symbols), key=lambda item: item[1])
    ]
    labels = [symbol % 2**64 for _, symbol in runs]
    for _ in range(4):
        bits = [0] + [
            min(bit for bit in range(64) if (a ^ b) >> bit & 1)
            for a, b in pairwise(labels)
        ]
        labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
    assert max(labels) < 6
    return [0] + [
        runs[i][0]
        for i in range(1, len(runs) - 1)
        if labels[i - 1] < labels[i] > labels[i + 1]
    ]


def test_boundaries_match_reference_and_signatures_identify_content_at_every_level(
    spark,
):
    texts = [
        "a",
        "ab",
        "a" * 50,
        "ab" * 40,
        "aabbbaab" * 9 + "ü😀",
        generate_random_text(1, 150),
        "x" + generate_random_text(1, 150),
    ]
    phrases = defaultdict(list)
    for row in sorted(
        phrase_signatures(table(spark, enumerate(texts)), min_phrase_bytes=1).collect()
    ):
        phrases[row.doc_id, row.level].append(row)
    signature_by_content = {}
    for doc_id, text in enumerate(texts):
        symbols, offsets, level = (
            list(text.encode()),
            list(range(len(text.encode()) + 1)),
            0,
        )
        while not level or len(symbols) > 1:
            boundaries, level = [
                *reference_phrase_starts(symbols),
                len(symbols),
            ], level + 1
            level_rows, offsets = phrases.pop((doc_id, level)), [
                offsets[boundary] for boundary in boundaries
            ]
            assert [(row.start, row.end) for row in level_rows] == list(
                pairwise(offsets)
            )
            for row, (start, end) in zip(level_rows, pairwise(boundaries)):
                assert (
                    signature_by_content.setdefault(
                        tuple(symbols[start:end]), row.signature
                    )
                    == row.signature
                )
            symbols = [row.signature for row in level_rows]
    assert not phrases
    assert len(set(signature_by_content.values())) == len(signature_by_content)


def test_interior_signatures_are_shift_invariant(spark):
    passage = generate_random_text(0, 600)
    docs = table(
        spark,
        [
            (
                shift,
                generate_random_text(shift, 99)[:shift]
                + passage
                + generate_random_text(-shift, 9),
            )
            for shift in (1, 2, 7, 333)
        ],
    )
    interior_filter = f"start > doc_id + 400 AND end < doc_id + {len(passage) - 400}"
    interior_df = phrase_signatures(docs, min_phrase_bytes=1).where(
        f"level <= 3 AND {interior_filter}"
    )
    span_counts = collect_multiset(
        interior_df.selectExpr("start - doc_id", "end - doc_id", "signature").toDF(
            "start", "end", "signature"
        )
    )
    assert len(span_counts) > 1000
    assert set(span_counts.values()) == {4}


def test_similarity_reflects_fraction_of_shared_text(spark):
    text = generate_random_text(1, 2000)
    other_text = generate_random_text(2, 2000)
    variants = [
        text,
        "shifted " + text,
        text[:7500] + other_text[:7500],
        other_text,
        None,
    ]
    rows = [(text, variant) for variant in variants] + [(None, ""), ("a", "b")]
    pairs_df = spark.createDataFrame(rows, "a string, b string")
    scores = [
        row[0]
        for row in pairs_df.select(
            likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))
        ).collect()
    ]
    identical, shifted, half_shared, unrelated, *edge_cases = scores
    assert (
        identical == 1
        and shifted > 0.9
        and 0.2 < half_shared < 0.47
        and unrelated < 0.03
    )
    assert edge_cases == [0, 1, 0]


def test_similarity_approximates_jaccard_index_of_phrases(spark):
    text = generate_random_text(1, 2000)
    texts = [
        text[:prefix_len] + generate_random_text(prefix_len, 2000)[prefix_len:]
        for prefix_len in range(len(text), 0, -700)
    ]
    docs = table(spark, enumerate([text, *texts]))
    phrases = defaultdict(set)
    for row in phrase_signatures(docs, min_phrase_bytes=16).collect():
        phrases[row.doc_id].add(row.signature)
    similarity = likeness(
        *(
            fingerprint(column, min_phrase_bytes=16)
            for column in (F.col("text"), F.lit(text))
        )
    )
    jaccard = {
        doc_id: len(signatures & phrases[0]) / len(signatures | phrases[0])
        for doc_id, signatures in phrases.items()
    }
    errors = [
        estimate - jaccard[doc_id]
        for doc_id, estimate in docs.select("doc_id", similarity).collect()
    ]
    # The tolerance is three standard errors for a sketch with 128 bins.
    assert max(map(abs, errors)) < 0.135


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    texts = [text for _, text in make_edge_case_documents()]
    rows = list(enumerate(texts + texts[::-1]))
    fingerprints = {
        row.doc_id: bytes(row.fingerprint)
        for row in fingerprint_documents(table(spark, rows)).collect()
    }
    pairs = {(text or "", fingerprints[doc_id]) for doc_id, text in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len(set(fingerprints.values()))
    )
    assert ("", bytes(264)) in pairs


def test_edge_case_ids_and_empty_table(spark):
    docs = table(spark, make_edge_case_documents())
    assert collect_multiset(fingerprint_documents(docs), "doc_id") == collect_multiset(
        docs, "doc_id"
    )
    assert (
        fingerprint_documents(table(spark, [])).collect()
        == phrase_signatures(table(spark, [])).collect()
        == []
    )


def test_multiple_fingerprint_columns_share_one_python_worker(spark):
    fingerprints_df = table(spark, make_edge_case_documents()).select(
        fingerprint(F.col("text")), fingerprint(F.reverse("text"))
    )
    assert (
        fingerprints_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
