"""SimHash near-duplicate detection using an inverted index of (position, byte) terms with count filtering.

Two 64-bit fingerprints that differ in at most d bits differ in at most d of their 8 bytes, so they share at least
8 - d (position, byte) terms. Distinct fingerprints are indexed by these terms. Within each posting list, pairs that
share at least 8 - d terms are verified by exact Hamming distance, and the task emits a spanning forest of the verified
edges. Duplicate fingerprints are indexed only once, and posting lists are never truncated: see
`_build_posting_lists`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from voltframe.llm.common.arrays import iter_text_slices
from voltframe.llm.common.components import connected_components, find_local_roots
from voltframe.llm.common.documents import (
    document_key,
    deduplicate_by_key,
    unique_column_name,
)
from voltframe.workspace import materialize

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
# A posting list is keyed by the bit mask of its byte positions and the byte values at those positions.
_POSTING_LIST_KEYS = ["positions", "term"]


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words` words (or all words, if
    there are fewer) is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than
    half of the hashes. Null texts and texts with no words hash to 0.
    """

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield pa.array(
                    [
                        _compute_simhash(text, shingle_words)
                        for text in texts.to_pylist()
                    ],
                    pa.int64(),
                )

    return F.arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, max_list: int = 2048
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row.

    Documents are connected when their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the connected component. Null and empty texts are treated like any other. Matching uses only the
    text, so a duplicate id may appear in two components, and a component containing only null ids has a null id.
    `max_list` limits how many fingerprints a task compares at once; it does not affect the result.
    """
    members_df, representatives_df = _assign_components(
        docs, shingle_words, max_distance, max_list
    )
    return members_df.join(representatives_df, "component").select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, max_list: int = 2048
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the row with the smallest id, even if ids repeat.

    Ties between rows with the same id and text are broken by sorting on the remaining columns.
    """
    _, representatives_df = _assign_components(
        docs, shingle_words, max_distance, max_list
    )
    key_col = unique_column_name(docs, "key")
    deduplicated_df = deduplicate_by_key(
        docs.withColumn(key_col, document_key()), key_col
    )
    return deduplicated_df.join(
        representatives_df.select(F.col("leader").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, max_list: int = 2048
) -> DataFrame:
    """Return edges (a, b) between distinct `fingerprint` values that give the same components as all-pairs matching."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES or max_list < 2:
        raise ValueError(
            "max_distance must be from 0 to 7, so that a byte is sure to be shared, and max_list over 1"
        )

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].values.to_numpy()
            bounds = pairwise(batch["members"].offsets.to_pylist())
            edges = np.hstack(
                [
                    _find_spanning_links(members[start:end], max_distance)
                    for start, end in bounds
                ]
            )
            yield pa.record_batch({"a": edges[0], "b": edges[1]})

    postings_df = _build_posting_lists(
        fingerprints.select("fingerprint"), max_distance, max_list
    )
    posting_lists_df = postings_df.groupBy(*_POSTING_LIST_KEYS, "tile").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return (
        posting_lists_df.where(F.size("members") > 1)
        .select("members")
        .mapInArrow(build_spanning_forests, "a long, b long")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    bit_votes = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(
            len(hashes), -1
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hashes
        )
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_list: int
) -> tuple[DataFrame, DataFrame]:
    """Return (key, fingerprint, component) per row, and (component, leader) with each component's smallest key."""
    hashed_df = docs.select(
        document_key().alias("key"),
        simhash(F.col("text"), shingle_words).alias("fingerprint"),
    )
    hashed_df = materialize(hashed_df, "simhashes")
    distinct_df = materialize(
        hashed_df.select("fingerprint").distinct(), "distinct-simhashes"
    )
    roots_df = connected_components(
        link_fingerprints(distinct_df, max_distance, max_list)
    ).toDF("fingerprint", "root")
    members_df = hashed_df.join(roots_df, "fingerprint", "left").withColumn(
        "component", F.coalesce("root", "fingerprint")
    )
    return members_df, materialize(
        members_df.groupBy("component").agg(F.min("key").alias("leader")), "leaders"
    )


def _build_posting_lists(
    fingerprints: DataFrame, max_distance: int, max_list: int
) -> DataFrame:
    """Build postings so that every near-duplicate pair shares a (list, tile) group of at most about `max_list` members.

    The first byte position that such a pair shares is at most `max_distance`, the second at most `max_distance + 1`,
    and so on. An oversized list is therefore replaced by its intersections with the lists for each possible next
    position. A list that is still oversized once its members share all the guaranteed bytes is split into tiles.
    """
    posting_dfs = []
    oversized_postings_df = fingerprints.withColumns(
        {"positions": F.lit(0).cast("long"), "position": F.lit(-1)}
    )
    for n_shared_bytes in range(_FINGERPRINT_BYTES - max_distance):
        next_position = F.explode(
            F.sequence(F.col("position") + 1, F.lit(max_distance + n_shared_bytes))
        )
        postings_df = (
            oversized_postings_df.select(
                "fingerprint", "positions", next_position.alias("position")
            )
            .withColumn(
                "positions", F.expr("positions | shiftleft(255L, 8 * position)")
            )
            .withColumn("term", F.expr("fingerprint & positions"))
        )
        oversized_keys_df = materialize(
            postings_df.groupBy(*_POSTING_LIST_KEYS)
            .count()
            .where(F.col("count") > max_list),
            "long-lists",
        )
        posting_dfs.append(
            postings_df.join(
                oversized_keys_df, _POSTING_LIST_KEYS, "left_anti"
            ).withColumn("tile", F.lit(0))
        )
        if oversized_keys_df.isEmpty():
            break
        oversized_postings_df = materialize(
            postings_df.join(oversized_keys_df, _POSTING_LIST_KEYS), "crowded-postings"
        )
    else:
        posting_dfs.append(_assign_tiles(oversized_postings_df, max_list))
    return reduce(
        DataFrame.union,
        (df.select(*_POSTING_LIST_KEYS, "tile", "fingerprint") for df in posting_dfs),
    )


def _assign_tiles(postings_df: DataFrame, max_list: int) -> DataFrame:
    """Hash-partition each posting list into blocks of about `max_list / 2` and assign a tile to each pair of blocks."""
    return (
        postings_df.withColumn("blocks", F.ceil(2 * F.col("count") / max_list))
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("other <> block")
        .withColumn(
            "tile", F.expr("least(block, other) * blocks + greatest(block, other)")
        )
    )


def _find_spanning_links(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Count-filter and verify the pairs in one posting list. Return two rows: non-root members and their roots."""
    fingerprints = members.view(np.uint64)
    shared_byte_counts = np.zeros((len(fingerprints), len(fingerprints)), np.uint8)
    for byte_column in np.ascontiguousarray(
        fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    ):
        shared_byte_counts += (byte_column[:, None] == byte_column).view(np.uint8)
    left, right = np.divmod(
        np.flatnonzero(shared_byte_counts >= _FINGERPRINT_BYTES - max_distance),
        len(fingerprints),
    )
    is_match = (left < right) & (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    roots = members[
        find_local_roots(len(fingerprints), left[is_match], right[is_match])
    ]
    return np.stack([members, roots])[:, members != roots]
