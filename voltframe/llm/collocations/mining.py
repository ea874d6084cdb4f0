"""Collocation mining: rank frequent phrases by the association score of their weakest split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.llm.collocations.counting import count_frequent_phrases, split_blocks
from voltframe.llm.common.prefix_sums import with_prefix_sums
from voltframe.llm.common.steps import materialize_to_session, stored_steps

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int | None = 2000,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the `top` collocations per language, or all of them if `top` is None.

    The input has columns (lang, text) and the output has columns (lang, rank, phrase, a, l, r, n, score).

    Texts are split into segments at `.,;:!?` and line breaks, then tokenized on spaces and tabs, with A-Z lowercased.
    A candidate has 2 to `max_words` words and occurs `a` >= `min_count` times within segments, including overlapping
    occurrences. Each two-way split gives parts that occur `l` and `r` times, and scores 1000000 * a * a // (l * r). The
    lowest-scoring split is used, with ties going to the first. A candidate is dropped if any single longer candidate
    containing it occurs at least `nested_percent` percent as often. Results are ranked by descending score, then
    descending `a`, then the phrase's byte order. `n` is the language's total word count.

    Null text is treated as empty and a null language as "und". Duplicate rows are each counted, and a language with no
    candidates produces no rows. `block_bytes` does not affect the result: a task processes one block, or one oversized
    text, using roughly 20x its size in memory. Runs eagerly and leaves only the result in the shared folder.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2 and min_count at least 1")
    with stored_steps(docs.sparkSession) as store:
        blocks = store(split_blocks(docs, block_bytes), "blocks")
        phrase_counts = count_frequent_phrases(blocks, max_words, min_count, store)
        candidates = phrase_counts.select(
            "lang",
            "phrase",
            F.col("count").alias("a"),
            F.split("phrase", " ").alias("words"),
        )
        candidates = _drop_nested_phrases(
            candidates.where(F.size("words") > 1), max_words, nested_percent
        )
        scored = store(_with_weakest_split(candidates, phrase_counts), "scored")
        order_by = [F.desc("score"), F.desc("a"), "phrase"]
        ranked = with_prefix_sums(
            scored, {"ahead": F.lit(1)}, order_by, ["lang"], store
        )
        top_ranked = ranked if top is None else ranked.where(F.col("ahead") < top)
        result = top_ranked.join(
            blocks.groupBy("lang").agg(F.sum("n_words").alias("n")), "lang"
        ).select(
            "lang",
            (F.col("ahead") + 1).alias("rank"),
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
        )
        return materialize_to_session(result, docs.sparkSession, "collocations")


def split_score(
    phrase_count_col: str, left_count_col: str, right_count_col: str
) -> Column:
    """Compute a split's score from its three count columns. Exact for counts below 10 ** 16."""
    return F.call_function(
        "div",
        _as_decimal(phrase_count_col) * _as_decimal(phrase_count_col) * MAX_SCORE,
        _as_decimal(left_count_col) * _as_decimal(right_count_col),
    )


def _as_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(19, 0)")


def _subphrase(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def _drop_nested_phrases(
    candidates: DataFrame, max_words: int, nested_percent: int
) -> DataFrame:
    num_words = F.size("words")
    subphrase_exprs = (
        F.when(
            (num_words > length) & (num_words >= offset + length),
            _subphrase(offset + 1, length),
        )
        for length in range(2, max_words + 1)
        for offset in range(max_words - length + 1)
    )
    subphrases = candidates.select(
        "lang",
        F.explode(F.array_compact(F.array(*subphrase_exprs))).alias("phrase"),
        "a",
    )
    superphrase_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    is_standalone = F.isnull("longer") | (
        _as_decimal("longer") * 100 < _as_decimal("a") * nested_percent
    )
    return candidates.join(superphrase_counts, ["lang", "phrase"], "left").where(
        is_standalone
    )


def _with_weakest_split(candidates: DataFrame, phrase_counts: DataFrame) -> DataFrame:
    splits = candidates.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    splits = splits.withColumns(
        {
            "head": _subphrase(1, F.col("k")),
            "rest": _subphrase(F.col("k") + 1, F.size("words")),
        }
    )
    return (
        splits.join(phrase_counts.toDF("lang", "head", "l"), ["lang", "head"])
        .join(phrase_counts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(
            F.min(
                F.struct(split_score("a", "l", "r").alias("score"), "k", "l", "r")
            ).alias("cut")
        )
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
