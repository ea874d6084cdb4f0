"""Encode a corpus with a global shuffle of its distinct words.

1. Each block of documents is split into pre-tokens, called *words*. The block's *layout* records which word is at each
   position, so each block emits a word only once regardless of its frequency, and no word becomes a hot key.
2. The words are hash-partitioned into buckets. Each distinct word in the corpus is encoded once, in the bucket that
   receives all its occurrences, and its token IDs are joined to each occurrence.
3. The token IDs are shuffled back to their blocks and reassembled in order using the layouts.

The overhead of a Spark row is several times the size of a word, so each row is a batched *message*: either a request
with all of one block's words for one bucket, or that bucket's response to the block.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.bpe.ranks import Ranks, validate_ranks, encode_word
from voltframe.llm.common.arrays import sizes_to_offsets, split_bytes
from voltframe.llm.common.blocks import iter_text_blocks
from voltframe.session import get_shuffle_partitions

# GPT-2 pre-tokenization: contractions; letters, digits or other symbols after an optional space; whitespace.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bucket addresses are non-negative and block addresses are negative.
_MESSAGE_SCHEMA = "source long, target long, content binary"
_BUCKETS_PER_PARTITION = 4
# This byte never appears in valid UTF-8.
_WORD_SEPARATOR = b"\xff"


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = GPT2_PATTERN,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each row and return (doc_id, ids, packed), where `packed` holds the IDs as little-endian uint32 values.

    Each match of `pattern` is encoded independently, and special tokens are treated as ordinary text. Null or empty
    text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows with a null doc_id and duplicate rows are
    encoded like any other.

    `block_bytes` does not affect the result. A task holds either one block (or one oversized text), using roughly 20x
    its size in memory, or the distinct words of one bucket. There are four buckets per shuffle partition.
    """
    validate_ranks(ranks)
    if regex.compile(pattern).groups:
        raise ValueError("the pattern must not have capturing groups")
    spark = docs.sparkSession
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
    id_dtype = np.min_scalar_type(max(ranks.values()) + 1)
    num_partitions = get_shuffle_partitions(spark)

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_text_blocks(batches, block_bytes):
            yield _split_block_by_bucket(
                ~block_id,
                block,
                regex.compile(pattern),
                _BUCKETS_PER_PARTITION * num_partitions,
            )

    def encode(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_bucket(requests, broadcast_ranks.value, id_dtype)

    def reassemble(layout: pa.Table, responses: pa.Table) -> pa.Table:
        return _reassemble_block(layout, responses, id_dtype)

    # Sort within partitions so that a retried task produces the same blocks its first attempt sent requests for.
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    messages = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pretokenize, _MESSAGE_SCHEMA
    )
    # Layouts and requests share one shuffle. The explode blocks filter pushdown, so texts are pre-tokenized only once.
    messages = messages.repartition(num_partitions, "target").withColumn(
        "is_layout", F.explode(F.array(F.col("target") < 0))
    )
    layouts, requests = (
        messages.where(condition).drop("is_layout")
        for condition in ("is_layout", "NOT is_layout")
    )
    responses = requests.groupBy("target").applyInArrow(encode, _MESSAGE_SCHEMA)
    blocks = layouts.groupBy("target").cogroup(responses.groupBy("target"))
    return blocks.applyInArrow(reassemble, "doc_id long, ids array<int>, packed binary")


def _split_block_by_bucket(
    address: int, block: pa.Table, pattern: regex.Pattern, num_buckets: int
) -> pa.RecordBatch:
    """Return one request of distinct words per bucket, plus the layout, which indexes the words in request order."""
    word_to_index = defaultdict(count().__next__)
    word_indices = array("i")
    doc_offsets = [0]
    for text in block["text"]:
        word_indices.extend(
            map(word_to_index.__getitem__, pattern.findall(text.as_py()))
        )
        doc_offsets.append(len(word_indices))
    words = [word.encode() for word in word_to_index]
    targets = np.fromiter(map(crc32, words), np.int64) % num_buckets
    order = np.argsort(targets, kind="stable")
    targets, bucket_starts = np.unique(targets[order], return_index=True)
    words_by_bucket = np.split(np.array(words, object)[order], bucket_starts)[1:]
    contents = [
        zstandard.compress(_WORD_SEPARATOR.join(bucket_words), 1)
        for bucket_words in words_by_bucket
    ]

    slots = np.argsort(order).astype(np.int32)[np.frombuffer(word_indices, np.int32)]
    layout = pa.table(
        {"doc_id": block["doc_id"], "slots": _make_list_array(doc_offsets, slots)}
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        layout,
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=True,
    )
    return _make_message_batch(
        [address] * (len(targets) + 1),
        [*targets, address],
        [*contents, sink.getvalue().to_pybytes()],
    )


def _encode_bucket(
    requests: Iterator[pa.RecordBatch], ranks: Ranks, id_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield the token IDs for each request's words, terminating each word with the dtype's maximum value as a sentinel."""
    sentinel = np.iinfo(id_dtype).max

    @cache
    def encode_to_bytes(word: bytes) -> bytes:
        return array(id_dtype.char, [*encode_word(word, ranks), sentinel]).tobytes()

    for batch in requests:
        word_lists = (
            zstandard.decompress(content.as_py()).split(_WORD_SEPARATOR)
            for content in batch["content"]
        )
        responses = [
            zstandard.compress(b"".join(map(encode_to_bytes, words)), 1)
            for words in word_lists
        ]
        yield _make_message_batch(
            batch["target"].to_pylist(), batch["source"].to_pylist(), responses
        )


def _reassemble_block(
    layout: pa.Table, responses: pa.Table, id_dtype: np.dtype
) -> pa.Table:
    contents = responses.sort_by("source")["content"].to_pylist()
    delimited_ids = np.frombuffer(
        b"".join(map(zstandard.decompress, contents)), id_dtype
    )
    is_sentinel = delimited_ids == np.iinfo(id_dtype).max
    sizes = np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1
    ids_by_word = _make_list_array(
        sizes_to_offsets(sizes), delimited_ids[~is_sentinel].astype(np.int32)
    )

    documents = pq.ParquetFile(pa.BufferReader(layout["content"][0].as_py())).read(
        use_threads=False
    )
    slots = documents["slots"].combine_chunks()
    ids_by_position = ids_by_word.take(slots.values)
    ids = ids_by_position.values.to_numpy()
    doc_offsets = (
        ids_by_position.offsets.take(slots.offsets).to_numpy().astype(np.int64)
    )
    packed = split_bytes(ids.astype("<i4", copy=False), 4 * doc_offsets)
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "ids": _make_list_array(doc_offsets, ids),
            "packed": packed,
        }
    )


def _make_list_array(
    offsets: np.ndarray | list[int], values: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _make_message_batch(
    sources: list[int], targets: list[int], contents: list[bytes]
) -> pa.RecordBatch:
    schema = pa.schema(
        {"source": pa.int64(), "target": pa.int64(), "content": pa.binary()}
    )
    return pa.record_batch([sources, targets, contents], schema)
