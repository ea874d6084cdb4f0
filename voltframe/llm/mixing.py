"""Mix data sources to target weights, using only DataFrame functions.

Each document gets a hash as its random sort key. Each source is range-sorted by that key, distributed prefix sums give
the number of words before each document, and the source is truncated at exactly its word budget. If the budget exceeds
the source's size, the source is repeated for as many full epochs as fit, followed by a partial epoch. Only narrow rows
are sorted, and no source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.llm.common.documents import (
    KEY_TYPE,
    document_key,
    deduplicate_by_key,
    unique_column_name,
)
from voltframe.llm.common.prefix_sums import with_prefix_sums
from voltframe.workspace import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = rf"[^{_WHITESPACE_CHARS}]+"
_WORD_END_PATTERN = rf"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `share` times the corpus word count, with each source capped at `max_epochs` epochs."""

    share: float = 1.0
    max_epochs: float = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs <= 0:
            raise ValueError(
                "share must not be negative, and max_epochs must be positive"
            )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning the weights in `cycle` round-robin in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    ranked = with_prefix_sums(
        sources, {"rank": F.lit(1)}, [F.col("source").asc_nulls_last()]
    )
    return ranked.select(
        "source",
        F.lit([float(x) for x in cycle])[F.col("rank") % len(cycle)].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source) for every (doc_id, text, source) row.

    `size` is the number of words delimited by ASCII whitespace, or 0 for null text. The mix is allocated to sources in
    proportion to `weights` (source, weight), and any allocation beyond `max_epochs` is redistributed among the other
    sources. `taken` is the number of words sampled from a row, including repeats. Per source, it sums to `target`
    rounded to a whole word.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple weights for
    one source are summed. Rows with null or duplicate ids are separate documents. The plan is deterministic per seed.
    """
    plan = _build_plan(docs, weights, settings)
    return plan.select(
        "key.document.doc_id", "size", "source_size", "target", "taken", "key.source"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Build the mix described by `plan_mix`, with the columns of `docs` and one row per sampled document per epoch.

    The document that exhausts a source's budget is truncated after its last sampled word, and `n_chars` is updated if
    present. Documents without words are dropped. Rows with the same id, text and source are deduplicated, keeping the
    one that sorts first by the remaining columns.
    """
    key_col, usage_col, words_col = (
        unique_column_name(docs, name) for name in ("key", "use", "words")
    )
    sampled = _build_plan(docs, weights, settings).where("taken > 0")
    epoch_sizes = F.expr(
        "transform(sequence(0L, taken - 1, size), before -> least(size, taken - before))"
    )
    usage = sampled.select(
        F.col("key").alias(key_col),
        F.struct("size", epoch_sizes.alias("epochs")).alias(usage_col),
    )
    rows = deduplicate_by_key(docs.withColumn(key_col, _row_key()), key_col).join(
        usage, key_col
    )
    rows = rows.withColumn(words_col, F.explode(F.col(usage_col)["epochs"]))
    is_truncated = F.col(words_col) < F.col(usage_col)["size"]
    truncated_text = F.array_join(
        F.slice(F.split("text", _WORD_END_PATTERN), 1, F.col(words_col).cast("int")), ""
    )
    rows = rows.withColumn(
        "text", F.when(is_truncated, truncated_text).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        rows = rows.withColumn(
            "n_chars",
            F.when(is_truncated, F.char_length("text")).otherwise(F.col("n_chars")),
        )
    return rows.drop(key_col, usage_col, words_col)


def _row_key() -> Column:
    return F.struct("source", document_key()).cast(
        f"struct<source: string, document: {KEY_TYPE}>"
    )


def _build_plan(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = docs.select(
        _row_key().alias("key"),
        F.struct("source").alias("origin"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    doc_sizes = materialize(doc_sizes, "sizes").withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "key")
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    ordered = with_prefix_sums(
        doc_sizes, {"before": F.col("size")}, ["draw", "key", "row"], groups=["origin"]
    )
    full_epoch_words = F.expr("budget div source_size * size")
    partial_epoch_words = F.expr(
        "greatest(0, least(size, budget % source_size - before))"
    )
    return ordered.join(
        _compute_budgets(sources, weights, settings), "origin"
    ).withColumn(
        "taken",
        F.when(F.col("size") > 0, full_epoch_words + partial_epoch_words).otherwise(0),
    )


def _compute_budgets(
    sources: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate word budgets by water-filling, and return (origin, source_size, target, budget).

    Each target is min(limit, level * weight), with the level chosen so that the targets fill the mix. Sources saturate
    in order of limit / weight. For each source, assuming that all earlier ones are saturated gives a candidate level.
    No candidate is too high and one is exact, so the level is their maximum.
    """
    valid_weights = weights.where(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    valid_weights = valid_weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sources.join(valid_weights, "origin", "left").fillna({"weight": 0.0})
    sources = materialize(
        sources.withColumn("limit", F.col("source_size") * float(settings.max_epochs)),
        "sources",
    )
    n_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )

    sums = {"limits_before": F.col("limit"), "weight_before": F.col("weight")}
    cumulative = with_prefix_sums(
        sources.where("weight > 0"), sums, [F.col("limit") / F.col("weight"), "origin"]
    )
    levels = (n_words * settings.share - F.col("limits_before")) / F.greatest(
        total_weight - F.col("weight_before"), "weight"
    )
    level = cumulative.agg(F.max(levels)).first()[0] or 0.0

    target = F.least("limit", level * F.col("weight"))
    budget = F.least(F.round(target).cast("long"), F.floor("limit"))
    budgets = sources.select(
        "origin", "source_size", target.alias("target"), budget.alias("budget")
    )
    return materialize(budgets, "budgets")
