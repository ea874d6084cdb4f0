"""Test byte-level BPE against tiktoken and a naive reference implementation."""

from __future__ import annotations

import os
import struct
import unicodedata
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_multiset,
    make_edge_case_documents,
    generate_random_text,
    table,
)
from voltframe.llm import queries
from voltframe.llm.bpe import encoding
from voltframe.llm.bpe.decoding import decode_ids
from voltframe.llm.bpe.encoding import GPT2_PATTERN, encode_texts
from voltframe.llm.bpe.ranks import validate_ranks, encode_word, read_ranks

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
# Synthetic edge cases for the pre-tokenizer regex: contractions, whitespace runs, a literal special token, a huge word.
EDGE_CASE_TEXTS = [
    "I'll say 'tis   they'RE\n\n  x \t",
    "<|endoftext|>",
    "a\x1c\x1f b\x85  c²3½",
    "ab" * 20_000,
    " " * 999,
]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(f"{os.environ['TOKENIZER_DIR']}/{queries.BYTE_RANKS_FILE}")


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while pairs := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, merge_index = min(pairs)
        parts[merge_index : merge_index + 2] = [
            parts[merge_index] + parts[merge_index + 1]
        ]
    return [ranks[part] for part in parts]


def collect_encodings(df) -> Counter:
    return Counter((row.doc_id, *row.ids) for row in df.collect())


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.text("abc", min_size=1),
)
def test_encode_word_matches_reference_for_any_vocabulary(tokens, word):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    assert encode_word(word.encode(), ranks) == reference_bpe_encode(
        word.encode(), ranks
    )


def test_assigned_unicode_characters_match_tiktoken(ranks, library):
    characters = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    text = "".join(f"{character}'s " for character in characters)
    ids = [
        token
        for word in regex.findall(GPT2_PATTERN, text)
        for token in encode_word(word.encode(), ranks)
    ]
    assert ids == library.encode_ordinary(text)


@pytest.mark.parametrize("block_bytes", [200, 8 << 20])
def test_edge_case_documents_match_tiktoken_for_any_block_size(
    spark, ranks, library, block_bytes
):
    docs = [*make_edge_case_documents(), *enumerate(EDGE_CASE_TEXTS, 100)]
    expected = Counter(
        (doc_id, *library.encode_ordinary(text or "")) for doc_id, text in docs
    )
    assert (
        collect_encodings(
            encode_texts(table(spark, docs), ranks, block_bytes=block_bytes)
        )
        == expected
    )


def test_round_trip_job_matches_tiktoken(spark, library, sample_dir, tmp_path):
    table(spark, make_edge_case_documents()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for input_dir in (sample_dir, str(tmp_path)):
        expected = Counter()
        for row in queries.read_table(spark, input_dir, "documents").collect():
            ids = library.encode_ordinary(row.text or "")
            payloads = (struct.pack(f"<{len(ids)}I", *ids), (row.text or "").encode())
            expected[
                row.doc_id,
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            ] += 1
        assert (
            collect_multiset(queries.byte_pair_round_trip(spark, input_dir)) == expected
        )


def test_each_distinct_word_is_encoded_once_and_each_text_split_once(
    spark, ranks, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)

    def mock_encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
        call_count.add(1)
        return [0]

    monkeypatch.setattr(encoding, "encode_word", mock_encode_word)
    docs = [(doc_id, generate_random_text(doc_id % 5, 50)) for doc_id in range(200)]
    result = encode_texts(table(spark, docs), ranks, block_bytes=2000)
    assert len(result.collect()) == len(docs)
    assert call_count.value == len(
        {word for _, text in docs for word in regex.findall(GPT2_PATTERN, text)}
    )
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_large_token_ids_custom_pattern_and_invalid_utf8(spark):
    ranks = BYTE_RANKS | {b"ab": 65_535, b"abab": 70_000}
    docs = table(spark, [(1, b"ab ababab\xff")], "doc_id int, text binary").withColumn(
        "text", F.expr("string(text)")
    )
    assert collect_encodings(encode_texts(docs, ranks, r"\S+")) == {
        (1, 65_535, 70_000, 65_535, *"�".encode()): 1
    }


def test_decode_handles_edge_cases_and_preserves_other_columns(spark):
    id_lists = [
        None,
        [],
        [104, 105],
        [104, 105],
        [104, None, 999],
        [0xC3],
        [120] * 35_000,
    ]
    schema = "ids array<int>, decoded string, row int, id int, bytes int"
    decoded_df = decode_ids(
        table(spark, [(ids, "old", 1, 2, 3) for ids in id_lists], schema), BYTE_RANKS
    )
    assert decoded_df.columns == [
        "row",
        "id",
        "bytes",
        *CONFLICTING_COLUMN_NAMES,
        "decoded",
    ]
    expected_texts = [b"", b"", b"hi", b"hi", "h��".encode(), b"\xc3", b"x" * 35_000]
    assert collect_multiset(decoded_df, "decoded", "row", "id", "bytes") == Counter(
        (text, 1, 2, 3) for text in expected_texts
    )
    assert collect_multiset(
        decode_ids(spark.createDataFrame(pa.table({"ids": [[104], [105]]})), BYTE_RANKS)
    ) == {(b"h",): 1, (b"i",): 1}


def test_empty_table_and_empty_texts(spark):
    assert (
        decode_ids(encode_texts(table(spark, []), BYTE_RANKS), BYTE_RANKS).collect()
        == []
    )
    assert collect_encodings(
        encode_texts(table(spark, [(1, None), (None, "")]), BYTE_RANKS)
    ) == {(1,): 1, (None,): 1}


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 5}, BYTE_RANKS | {b"ab": 1 << 30}]
)
def test_rejects_invalid_vocabularies(ranks):
    with pytest.raises(ValueError):
        validate_ranks(ranks)
