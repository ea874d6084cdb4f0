"""Benchmark decontamination using spaced seeds.

A document overlaps a benchmark item when `window` consecutive words match, allowing a few substitutions. A mask such as
1111011 hashes the words at its 1 positions and ignores the rest (Ma, Tromp and Li, 2002). The masks for each item
length are provably lossless: wherever the substitutions fall in a window, some placement of a mask avoids them all.

Document and benchmark seeds are joined on their hashes, and each hit is verified against the context words stored with
the seed. A Bloom filter of the benchmark seeds, capped at 32 MB, drops non-matching seeds before the shuffle. A
benchmark that saturates the filter slows the job down but never causes a missed match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.llm.common.arrays import (
    sizes_to_offsets,
    splitmix64_mix,
    iter_text_slices,
)
from voltframe.llm.common.documents import document_key, unique_column_name
from voltframe.llm.common.words import WordHasher
from voltframe.session import get_shuffle_partitions
from voltframe.workspace import Materializer, materialize, temporary_tables

_SEEDS_TYPE = (
    "array<struct<seed: long, position: int, width: int, context: array<int>>>"
)
_SEED_CLASS_KEYS = ["seed", "expected", "width"]
_MAX_BLOOM_WORDS = 1 << 22
# A seed's low bits select a 64-bit word of the Bloom filter; the six bits at each of these shifts select a bit in it.
_BLOOM_SHIFTS = (32, 38, 44, 50)
# Seeds with more hits than this are salted to spread them across tasks.
_HITS_PER_SALT = 20_000
_SALTS_PER_PARTITION = 4
_SEED_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class OverlapSettings:
    """Matching criteria for overlaps between documents and benchmark items.

    An item shorter than `window` must match over its full length. An item with fewer than `exact_below` words must
    match exactly, since allowing substitutions would leave too few words to indicate contamination.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")
    exact_below: int = 8

    def __post_init__(self) -> None:
        if not self.masks or any(
            mask.strip("01") or mask[:1] + mask[-1:] != "11" for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and has a one at each end"
            )
        if not self.substitutions + 2 <= self.exact_below <= self.window:
            raise ValueError(
                "exact_below must exceed the substitutions by two and not exceed the window"
            )
        if not self._lossless(self.window):
            raise ValueError(
                f"these masks would miss some windows with {self.substitutions} substitutions"
            )

    @property
    def widths(self) -> range:
        """The window widths, in words, at which items can be compared."""
        return range(1, self.window + 1)

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return max(
            width - len(mask) for width in self.widths for mask in self.masks_for(width)
        )

    def tolerance(self, width: int) -> int:
        """Return the number of substitutions allowed in a window of `width` words."""
        return self.substitutions if width >= self.exact_below else 0

    def masks_for(self, width: int) -> set[str]:
        """Return lossless masks for a window of `width` words, using the configured masks if they are lossless.

        Otherwise, split the window into `tolerance(width) + 2` segments and build a mask for every pair of segments.
        By the pigeonhole principle, at least two segments contain no substitutions.
        """
        if self._lossless(width):
            return {mask for mask in self.masks if len(mask) <= width}
        segment_pairs = combinations(
            np.array_split(range(width), self.tolerance(width) + 2), 2
        )
        return {
            "".join("01"[pos in a or pos in b] for pos in range(width)).strip("0")
            for a, b in segment_pairs
        }

    def _lossless(self, width: int) -> bool:
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(width - len(mask) + 1)
        ]
        mismatch_patterns = (
            sum(1 << pos for pos in positions)
            for positions in combinations(range(width), self.tolerance(width))
        )
        return all(
            any(not mask & pattern for mask in shifted_masks)
            for pattern in mismatch_patterns
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Check each document for overlaps with a benchmark of (item_id, text) rows.

    Returns one (doc_id, contaminated, n_overlap_words, item_ids, overlaps) row per input row.

    Words are runs of letters and digits, compared ignoring case and separators. `overlaps` lists the half-open ranges
    of word positions covered by verified windows. `item_ids` lists every item the document overlaps; an item with a
    null id still marks it as contaminated but is not listed. Null and empty texts never match, and duplicate rows get
    identical results. A task processes each text whole, using roughly 40x its size in memory.
    """
    with temporary_tables(docs.sparkSession) as store:
        seeds, seed_classes = _build_benchmark_seeds(benchmark, settings, store)
        covered_positions = F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("covered")))
        ).alias("words")
        matches = _find_verified_hits(docs, seed_classes, settings, store).groupBy(
            "key"
        )
        matches = store(
            matches.agg(covered_positions, F.collect_set("owners").alias("owners")),
            "overlaps",
        )
        item_set_members = (
            seeds.join(seed_classes, _SEED_CLASS_KEYS)
            .select("owners", "item_id")
            .distinct()
        )
        doc_item_pairs = matches.select(
            "key", F.explode("owners").alias("owners")
        ).join(store(item_set_members, "members"), "owners")
        items_per_doc = doc_item_pairs.groupBy("key").agg(
            F.collect_set("item_id").alias("items")
        )
        matches = materialize(
            matches.drop("owners").join(items_per_doc, "key"), "leaks"
        )
    joined = docs.select(document_key().alias("key")).join(matches, "key", "left")
    positions = F.coalesce("words", F.array())
    starts = F.array_except(positions, F.transform(positions, lambda pos: pos + 1))
    ends = F.array_except(F.transform(positions, lambda pos: pos + 1), positions)
    return joined.select(
        "key.doc_id",
        (F.size(positions) > 0).alias("contaminated"),
        F.size(positions).alias("n_overlap_words"),
        F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
        F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        ).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    key_col = unique_column_name(docs, "key")
    with temporary_tables(docs.sparkSession) as store:
        hits = _find_verified_hits(
            docs, _build_benchmark_seeds(benchmark, settings, store)[1], settings, store
        )
        contaminated_keys = materialize(
            hits.select(F.col("key").alias(key_col)).distinct(), "leaks"
        )
    return (
        docs.withColumn(key_col, document_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _build_benchmark_seeds(
    benchmark: DataFrame, settings: OverlapSettings, store: Materializer
) -> tuple[DataFrame, ...]:
    """Return the benchmark's seeds and their equivalence classes.

    Seeds with the same hash, context words and width form a class, which is verified only once. `owners` is a digest of
    the set of items containing the class, so it is constant across a shared passage.
    """
    seeds = benchmark.select("item_id", F.inline(_seeds(settings, settings.widths)))
    seeds = store(
        seeds.select(
            "item_id", "seed", F.col("context").alias("expected"), "width"
        ).distinct(),
        "seeds",
    )
    item_set_digest = F.sum(F.xxhash64("item_id").cast("decimal(28, 0)")).alias(
        "owners"
    )
    return seeds, store(
        seeds.groupBy(*_SEED_CLASS_KEYS).agg(item_set_digest), "seed-classes"
    )


def _find_verified_hits(
    docs: DataFrame,
    seed_classes: DataFrame,
    settings: OverlapSettings,
    store: Materializer,
) -> DataFrame:
    """Return (key, owners, covered) for each seed hit that has at least one matching window.

    `covered` lists the word positions in the matching windows.
    """
    widths = seed_classes.agg(F.collect_set("width")).first()[0]
    doc_seeds = docs.select(
        document_key().alias("key"),
        _seeds(settings, widths, _broadcast_bloom_filter(seed_classes)).alias("seeds"),
    )
    # Without the coalesce, the optimizer would infer a size filter on the column, causing a second pass over the texts.
    doc_seeds = store(
        doc_seeds.select("key", F.inline(F.coalesce("seeds", F.array()))).drop("width"),
        "training-seeds",
    )
    hits = _salted_seed_join(doc_seeds, seed_classes)

    # The cost is null at positions outside either text, and the null propagates to every window that includes them.
    mismatch_costs = F.zip_with(
        "context", "expected", lambda word, expected: (word != expected).cast("int")
    )
    width = F.col("width")
    tolerances = F.lit([settings.tolerance(num_words) for num_words in settings.widths])

    def is_within_tolerance(shift: Column) -> Column:
        window_cost = F.aggregate(
            F.slice("costs", shift + 1, width), F.lit(0), lambda acc, cost: acc + cost
        )
        return window_cost <= tolerances[width - 1]

    def get_window_positions(shift: Column) -> Column:
        start = F.col("position") - settings.lead + shift
        return F.sequence(start, start + width - 1)

    matching_windows = F.transform(
        F.filter(F.lit(list(range(settings.lead + 1))), is_within_tolerance),
        get_window_positions,
    )
    checked_hits = hits.withColumn("costs", mismatch_costs).withColumn(
        "covered", F.array_distinct(F.flatten(matching_windows))
    )
    return checked_hits.where(F.size("covered") > 0).select("key", "owners", "covered")


def _salted_seed_join(doc_seeds: DataFrame, seed_classes: DataFrame) -> DataFrame:
    """Join document seeds to benchmark seed classes, salting hot seeds to mitigate skew.

    A common phrase matches many documents times many items, so its document rows are salted and its classes are
    replicated for each salt. Only the hottest seeds, a few per shuffle partition, are salted, which bounds the size of
    the broadcast.
    """
    salt_limit = _SALTS_PER_PARTITION * get_shuffle_partitions(
        seed_classes.sparkSession
    )
    seed_counts = (
        doc_seeds.groupBy("seed")
        .agg(F.count("*").alias("uses"))
        .join(seed_classes.groupBy("seed").count(), "seed")
    )
    hot_seeds = seed_counts.select(
        "seed", F.ceil(F.col("uses") / _HITS_PER_SALT * F.col("count")).alias("slices")
    )
    hot_seeds = F.broadcast(
        hot_seeds.where("slices > 1")
        .orderBy(F.desc("slices"), "seed")
        .limit(salt_limit)
    )
    num_salts = F.least(F.coalesce("slices", F.lit(1)), F.lit(salt_limit))
    salted = doc_seeds.join(hot_seeds, "seed", "left").withColumn(
        "slice", F.pmod(F.xxhash64("key", "position"), num_salts)
    )
    replicated = seed_classes.join(hot_seeds, "seed", "left").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.drop("slices").join(replicated.drop("slices"), ["seed", "slice"])


def _broadcast_bloom_filter(seeds: DataFrame) -> Broadcast:
    filter_size = min(1 << (2 * seeds.count()).bit_length(), _MAX_BLOOM_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    nonzero_words = (
        seeds.groupBy(F.expr(f"seed & {filter_size - 1}").alias("word"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(filter_size, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bloom)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    bloom_words = bloom[seeds & (len(bloom) - 1)]
    candidates = np.flatnonzero(bloom_words)
    for shift in _BLOOM_SHIFTS:
        candidates = candidates[
            (bloom_words[candidates] >> ((seeds[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates


def _seeds(
    settings: OverlapSettings, widths: Iterable[int], bloom: Broadcast | None = None
) -> Column:
    """Extract the seeds of `text`, each with the hashes of the context words that an enclosing window can cover.

    Benchmark items (no `bloom`) use only the masks for their own width. Documents use the masks for all `widths`, and
    their seeds are filtered by `bloom`.
    """
    widths_by_mask = defaultdict(list)
    context_range = range(-settings.lead, settings.window)
    for width in widths:
        for mask in settings.masks_for(width):
            widths_by_mask[mask].append(width)

    def extract_seeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield _build_seed_lists(
                    *hasher.hash_words(texts),
                    widths_by_mask,
                    context_range,
                    bloom.value if bloom else None,
                )

    return F.arrow_udf(extract_seeds, _SEEDS_TYPE)(F.make_valid_utf8("text"))


def _build_seed_lists(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    widths_by_mask: dict[str, list[int]],
    context_range: range,
    bloom: np.ndarray | None,
) -> pa.Array:
    seeds = [np.empty((3, 0), np.int64)]
    word_counts = np.diff(offsets)
    widths = np.minimum(word_counts, context_range.stop)
    for mask, mask_widths in widths_by_mask.items():
        seed_hashes = np.full(
            max(len(word_hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64
        )
        for i in (i for i, bit in enumerate(mask) if bit == "1"):
            seed_hashes *= _SEED_HASH_BASE
            seed_hashes += word_hashes[i : i + len(seed_hashes)]
        seed_hashes = splitmix64_mix(seed_hashes).view(np.int64)
        if bloom is None:
            positions = np.flatnonzero(
                np.repeat(np.isin(widths, mask_widths), word_counts)[: len(seed_hashes)]
            )
        else:
            positions = _probe_bloom_filter(seed_hashes, bloom)
        rows = np.searchsorted(offsets, positions, "right") - 1
        seeds.append(
            np.stack([rows, positions, seed_hashes[positions]])[
                :, positions + len(mask) <= offsets[rows + 1]
            ]
        )
    seeds = np.hstack(seeds)
    rows, positions, seed_hashes = seeds[:, np.argsort(seeds[0])]

    context_positions = positions[:, None] + np.array(context_range)
    out_of_bounds = (context_positions < offsets[rows, None]) | (
        context_positions >= offsets[rows + 1, None]
    )
    context = pa.array(
        word_hashes.take(context_positions.ravel(), mode="clip").astype(np.int32),
        mask=out_of_bounds.ravel(),
    )
    fields = {
        "seed": seed_hashes,
        "position": (positions - offsets[rows]).astype(np.int32),
        "width": widths[rows].astype(np.int32),
        "context": pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * context_positions.shape[1], context
        ),
    }
    seed_counts = np.bincount(rows, minlength=len(offsets) - 1)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(seed_counts), pa.record_batch(fields).to_struct_array()
    )
