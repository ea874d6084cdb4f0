"""Count all frequent phrases (n-grams) exactly by recursively ranking frequent pairs.

Frequent words are assigned IDs in order of frequency. An n-word phrase is then represented as a pair: the ID of its
(n - 1)-word prefix and the ID of its last word. Each text block counts its pairs using `tiles`, Spark sums the per-block
counts, and the frequent pairs are ranked to produce the IDs for the next length. A phrase is never more frequent than
its subphrases (the Apriori property), so pruning candidates with an infrequent subphrase is lossless.

The vocabulary is not broadcast. Each block looks up IDs with a join on its own distinct words and phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.collocations.tiles import Tiling, count_pairs
from voltframe.llm.common.arrays import sizes_to_offsets, split_bytes
from voltframe.llm.common.blocks import iter_text_blocks
from voltframe.llm.common.prefix_sums import with_prefix_sums
from voltframe.workspace import Materializer

UNKNOWN_LANGUAGE = "und"
# PIECE_ENDS are segment boundaries that a phrase cannot cross; SPACES only separate words.
PIECE_ENDS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"

_DELIMITER_TRANSLATION = bytes.maketrans(
    PIECE_ENDS + SPACES, b"." * len(PIECE_ENDS) + b" " * len(SPACES)
)
_NO_ID = -1
# `slots` is the dictionary-encoded text: an index into `words` for each position, or _NO_ID at a segment boundary.
_BLOCK_SCHEMA = "lang string, n_words long, words array<struct<word: binary, count: long>>, slots binary"


def split_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize texts into single-`lang` blocks with `n_words` counts. Materialize the result to keep block IDs stable."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in iter_text_blocks(batches, block_bytes):
            by_language = rows.group_by("lang", use_threads=False).aggregate(
                [("text", "list")]
            )
            for lang, texts in zip(by_language["lang"], by_language["text_list"]):
                yield _tokenize_block(
                    lang.as_py(), b".".join([b"", *texts.as_py(), b""])
                )

    lang = F.make_valid_utf8(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(
        lang.alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    blocks = texts.sortWithinPartitions("lang").mapInArrow(tokenize, _BLOCK_SCHEMA)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def count_frequent_phrases(
    blocks: DataFrame, max_words: int, min_count: int, store: Materializer
) -> DataFrame:
    """Return (lang, phrase, count) for all phrases of 1 to `max_words` words that occur at least `min_count` times."""

    def rank_frequent_keys(block_counts: DataFrame, *keys: str) -> DataFrame:
        """Assign consecutive IDs to each language's frequent keys, in descending order of frequency."""
        totals = block_counts.groupBy(*keys).agg(F.sum("count").alias("count"))
        frequent = store(totals.where(F.col("count") >= min_count), "frequent")
        order = [*keys[:-1], F.desc("count"), keys[-1]]
        return store(
            with_prefix_sums(frequent, {"id": F.lit(1)}, order, store=store), "ranked"
        )

    block_counts = blocks.select(
        "block", "lang", F.posexplode("words").alias("address", "entry")
    )
    block_counts = block_counts.select(
        "block", F.col("address").cast("long"), "lang", "entry.*"
    )
    keys = ["lang", "word"]
    ranked = rank_frequent_keys(block_counts, *keys)
    words = ranked.select(
        "id", "lang", F.col("word").cast("string").alias("phrase"), "count"
    )
    tiling = Tiling(words.count())
    phrases = [words]
    id_lookups = []
    for length in range(2, max_words + 1):
        matched = block_counts.join(ranked.select(*keys, "id"), keys)
        id_lookups.append(
            store(
                matched.select(
                    "block", F.lit(length - 1).alias("length"), "address", "id"
                ),
                "block-ids",
            )
        )
        block_counts, keys = _count_block_phrases(
            blocks, reduce(DataFrame.union, id_lookups), length, tiling
        ), ["address"]
        if length < max_words:
            block_counts = store(block_counts, "block-counts")
        ranked = rank_frequent_keys(block_counts, *keys)
        phrases.append(
            store(_decode_phrases(ranked, phrases[-1], words, tiling), "phrases")
        )
    return reduce(DataFrame.union, phrases).drop("id")


def _tokenize_block(lang: str, text: bytes) -> pa.RecordBatch:
    """Tokenize and dictionary-encode `text` as one block. The text must start and end with a segment boundary."""
    data = np.frombuffer(text.lower().translate(_DELIMITER_TRANSLATION), np.uint8)
    is_boundary = data == ord(".")
    in_word = ~is_boundary & (data != ord(" "))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    encoded = split_bytes(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    slots = encoded.indices.to_numpy()
    words = pa.record_batch(
        {"word": encoded.dictionary, "count": np.bincount(slots)}
    ).to_struct_array()
    slots = np.insert(
        slots, np.unique(np.searchsorted(starts, np.flatnonzero(is_boundary))), _NO_ID
    )
    return pa.record_batch(
        {
            "lang": [lang],
            "n_words": [len(starts)],
            "words": pa.ListArray.from_arrays([0, len(words)], words),
            "slots": [zstandard.compress(slots.astype("<i4").tobytes(), 1)],
        }
    )


def _count_block_phrases(
    blocks: DataFrame, ids: DataFrame, length: int, tiling: Tiling
) -> DataFrame:
    """Return (block, address, count) for `length`-word phrases whose (`length` - 1)-word prefix and suffix are frequent."""

    def count_phrases(block: pa.Table, id_lookup: pa.Table) -> pa.Table:
        slots = np.frombuffer(
            zstandard.decompress(block["slots"][0].as_py()), "<i4"
        ).astype(np.int64)
        starts, addresses = np.arange(len(slots)), slots
        word_ids = _look_up(slots, id_lookup, 1)
        for prefix_length in range(1, length):
            phrase_ids = np.full(len(slots), _NO_ID)
            phrase_ids[starts] = (
                word_ids
                if prefix_length == 1
                else _look_up(addresses, id_lookup, prefix_length)
            )
            starts = np.flatnonzero(
                (phrase_ids[:-1] != _NO_ID) & (phrase_ids[1:] != _NO_ID)
            )
            addresses = tiling.addresses(
                phrase_ids[starts], word_ids[starts + prefix_length]
            )
        addresses, counts = count_pairs(addresses)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(counts)),
                "address": addresses,
                "count": counts,
            }
        )

    cogrouped = (
        blocks.select("block", "slots").groupBy("block").cogroup(ids.groupBy("block"))
    )
    return cogrouped.applyInArrow(count_phrases, "block long, address long, count long")


def _look_up(addresses: np.ndarray, id_lookup: pa.Table, length: int) -> np.ndarray:
    id_lookup = id_lookup.filter(pc.equal(id_lookup["length"], length))
    return (
        id_lookup["id"]
        .take(pc.index_in(addresses, id_lookup["address"]))
        .fill_null(_NO_ID)
        .to_numpy()
    )


def _decode_phrases(
    pairs: DataFrame, prefixes: DataFrame, words: DataFrame, tiling: Tiling
) -> DataFrame:
    """Decode ranked (prefix ID, word ID) pairs into (id, lang, phrase, count) rows."""
    return (
        pairs.select(
            "id",
            "count",
            tiling.left("address").alias("left"),
            tiling.right("address").alias("right"),
        )
        .join(prefixes.selectExpr("id AS left", "lang", "phrase AS head"), "left")
        .join(words.selectExpr("id AS right", "phrase AS word"), "right")
        .select("id", "lang", F.concat_ws(" ", "head", "word").alias("phrase"), "count")
    )
