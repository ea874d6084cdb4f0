"""Fit the grammar to a corpus by learning insult stems in any language and calibrating the scores."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from voltframe.llm.toxicity.lexicon import INSULT, SEED_TOKENS, WORD_PATTERN
from voltframe.llm.toxicity.scoring import (
    ToxicityModel,
    evidence_features,
    match_clauses,
)
from voltframe.workspace import temporary_tables

_SHORTEST_STEM, _LONGEST_STEM = 4, 12
# A toxic example is fully covered once its insults reach both this count and this fraction of its words.
_HITS_TO_EXPLAIN, _SHARE_TO_EXPLAIN = 2, 0.01
# Minimum ratio of a stem's coverage of toxic examples to its coverage of clean examples.
_MIN_ODDS = 2
# Minimum net coverage of a stem (toxic minus clean), measured in examples.
_MIN_GAIN = 1.5
_CANDIDATES_PER_EXAMPLE = 48
_TASKS_PER_CORE = 3
_PRIOR_PRECISION = 0.05
_NEWTON_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    prior: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Fit a model on the texts in `docs` that are labeled 0 or 1 in `labels` (doc_id, toxic).

    Training samples the `max_examples` labeled ids with the lowest hashes, which bounds the data that is broadcast and
    collected. Null ids and labels are ignored, identical texts are deduplicated, and conflicting labels resolve to
    toxic. For duplicate ids, the text that sorts first is used. If there are no examples, `prior` is returned
    unchanged.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sample_df = labels_by_doc.agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    sample_df = sample_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labeled_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    labeled_df = labeled_df.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    examples_df = labeled_df.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    with temporary_tables(docs.sparkSession) as save_temp_table:
        examples_df = save_temp_table(
            examples_df.repartition(docs.sparkSession.sparkContext.defaultParallelism),
            "examples",
        )
        model = replace(
            prior,
            insult_stems=(
                *prior.insult_stems,
                *_choose_stems(_find_candidate_stems(examples_df)),
            ),
        )
        matched_df = examples_df.withColumn(
            "clauses", match_clauses(F.col("text"), model)
        )
        rows = matched_df.select(
            "toxic", *evidence_features(F.col("text"), F.col("clauses"))
        ).collect()
    return (
        replace(
            model, calibration=_calibrate(np.array(sorted(rows)), prior.calibration)
        )
        if rows
        else model
    )


def _stems(word: Column) -> Column:
    """Return a word's prefixes. The last one ends in a space, unless the word has `_LONGEST_STEM` or more characters."""
    lengths = F.sequence(
        F.lit(_SHORTEST_STEM), F.least(F.char_length(word) + 1, F.lit(_LONGEST_STEM))
    )
    prefixes = F.transform(
        lengths, lambda length: F.substring(F.concat(word, F.lit(" ")), 1, length)
    )
    return F.when(F.char_length(word) + 1 >= _SHORTEST_STEM, prefixes).otherwise(
        F.array()
    )


def _find_candidate_stems(examples_df: DataFrame) -> list[Row]:
    """Return the top-ranked stems and their coverage for each toxic example not fully covered by the seed insults.

    Using fractional coverage instead of whole-example counts allows stems that occasionally prefix a harmless word.
    """
    n_toxic, n_clean = examples_df.agg(
        F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") == 0)
    ).first()
    if not n_clean:
        return []
    n_partitions = (
        _TASKS_PER_CORE * examples_df.sparkSession.sparkContext.defaultParallelism
    )
    words_df = examples_df.repartition(n_partitions, "doc_id").select(
        "doc_id",
        "toxic",
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("words"),
    )
    required_hits = F.greatest(
        F.lit(_HITS_TO_EXPLAIN), F.size("words") * _SHARE_TO_EXPLAIN
    )
    seed_hits = F.size(
        F.filter("words", lambda word: word.isin(SEED_TOKENS[INSULT].split()))
    )
    coverage_df = (
        words_df.withColumns(
            {"needed": required_hits, "unexplained": 1 - seed_hits / required_hits}
        )
        .withColumn("stem", F.explode(F.flatten(F.transform("words", _stems))))
        .groupBy("doc_id", "toxic", "needed", "unexplained", "stem")
        .agg(F.least(F.count("*") / F.col("needed"), F.lit(1.0)).alias("part"))
    )
    toxic_coverage, clean_coverage = (
        F.sum(F.col("part") * (F.col("toxic") == label).cast("int")) for label in (1, 0)
    )
    stems_df = (
        coverage_df.groupBy("stem")
        .agg(
            F.round(toxic_coverage, 6).alias("benefit"),
            F.round(clean_coverage * max(1, n_toxic / n_clean), 6).alias("cost"),
        )
        .where(f"benefit >= {_MIN_ODDS} * cost AND benefit - cost >= {_MIN_GAIN}")
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("cost") - F.col("benefit"), "stem")
    )
    ranked_df = (
        coverage_df.where("toxic > 0 AND unexplained > 0")
        .join(stems_df, "stem")
        .withColumn("rank", rank)
    )
    return sorted(ranked_df.where(F.col("rank") <= _CANDIDATES_PER_EXAMPLE).collect())


def _choose_stems(candidates: list[Row]) -> list[str]:
    """Select stems by greedy set cover, taking the highest marginal gain first and preferring longer stems on ties.

    Words that merely co-occur with insults, such as in near-duplicates of one toxic text, add no further coverage.
    """
    uncovered_by_doc = {row.doc_id: row.unexplained for row in candidates}
    cost_by_stem = {row.stem: row.cost for row in candidates}
    coverage_by_stem: dict[str, dict[int, float]] = defaultdict(dict)
    for row in candidates:
        coverage_by_stem[row.stem][row.doc_id] = row.part

    def marginal_gain(stem: str) -> float:
        return (
            sum(
                min(coverage, uncovered_by_doc[doc_id])
                for doc_id, coverage in coverage_by_stem[stem].items()
            )
            - cost_by_stem[stem]
        )

    selected_stems = []
    while coverage_by_stem := {
        stem: doc_coverage
        for stem, doc_coverage in coverage_by_stem.items()
        if marginal_gain(stem) >= _MIN_GAIN
    }:
        best_stem = max(
            coverage_by_stem, key=lambda stem: (marginal_gain(stem), len(stem), stem)
        )
        selected_stems.append(best_stem)
        for doc_id, coverage in coverage_by_stem[best_stem].items():
            uncovered_by_doc[doc_id] = max(uncovered_by_doc[doc_id] - coverage, 0)
        coverage_by_stem = {
            stem: doc_coverage
            for stem, doc_coverage in coverage_by_stem.items()
            if not (stem.startswith(best_stem) or best_stem.startswith(stem))
        }
    return selected_stems


def _calibrate(rows: np.ndarray, prior: tuple[float, ...]) -> tuple[float, ...]:
    """Fit a logistic regression of the first column on the rest by damped Newton steps, regularized toward `prior`.

    The evidence coefficients are constrained to be non-negative, so that more abuse never lowers a score.
    """
    is_toxic = rows[:, 0] > 0
    features = rows[:, 1:]
    coefficients = np.array(prior)
    for _ in range(_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (is_toxic - probabilities) - _PRIOR_PRECISION * (
            coefficients - prior
        )
        neg_hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _PRIOR_PRECISION * np.eye(len(prior))
        free_mask = np.append(True, (coefficients[1:] > 0) | (gradient[1:] > 0))
        step = np.linalg.solve(
            neg_hessian[np.ix_(free_mask, free_mask)], gradient[free_mask]
        )
        coefficients[free_mask] += step / max(1.0, np.abs(step).sum())
        coefficients[1:] = np.maximum(coefficients[1:], 0)
    return tuple(coefficients.tolist())
