"""Document-level toxicity scoring from matched clauses. Depends only on the text column and requires no shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.llm.common.arrays import iter_text_slices
from voltframe.llm.toxicity.grammar import ClauseMatcher, ClauseWeights

DEFAULT_THRESHOLD = 0.7

_CLAUSES_TYPE = "array<struct<start: long, end: long, pattern: string, weight: double>>"
_CLAUSE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "pattern": pa.string(),
        "weight": pa.float64(),
    }
)
# One full-weight clause per this many characters gives a density of 0.5.
_DENSITY_CHARS = 1000
# Smoothing term added to the text length, so that a single word doesn't give a short text a high density.
_PADDING_CHARS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult stems, clause weights and the logistic calibration coefficients for `evidence_features`.

    The default model needs no labeled data: it flags targeted insults or threats, and repeated insults.
    """

    insult_stems: tuple[str, ...] = ()
    weights: ClauseWeights = ClauseWeights()
    calibration: tuple[float, ...] = (-5.0, 4.0, 3.0, 6.5)


def match_clauses(text: Column, model: ToxicityModel = ToxicityModel()) -> Column:
    """Return an array of (start, end, pattern, weight) for the matched clauses, empty for null or empty text."""
    matcher = ClauseMatcher(model.insult_stems, model.weights)

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield pa.array(
                    matcher.match_all(texts.to_pylist()), pa.list_(_CLAUSE_ARROW_TYPE)
                )

    return F.arrow_udf(match_batches, _CLAUSES_TYPE)(F.make_valid_utf8(text))


def evidence_features(text: Column, clauses: Column) -> list[Column]:
    """Return the calibration features: intercept, max targeted clause weight, max clause weight and clause density.

    An isolated word is not treated as evidence. If a text has only one clause, it counts only when its pattern is
    targeted or repeated, and neither negated nor reported speech.
    """
    first_pattern = F.get(clauses, 0).pattern
    is_standalone_abuse = first_pattern.rlike(
        "targeted|repeated"
    ) & ~first_pattern.rlike("negated|reported")
    clauses = F.when((F.size(clauses) > 1) | is_standalone_abuse, clauses).otherwise(
        F.array()
    )

    def max_weight(candidates: Column) -> Column:
        return F.coalesce(F.array_max(candidates.weight), F.lit(0.0))

    targeted = F.filter(clauses, lambda clause: clause.pattern.contains("targeted"))
    total_weight = F.aggregate(
        clauses, F.lit(0.0), lambda acc, clause: acc + clause.weight
    )
    scaled_length = (
        F.coalesce(F.char_length(text), F.lit(0)) + _PADDING_CHARS
    ) / _DENSITY_CHARS
    return [
        F.lit(1.0),
        max_weight(targeted),
        max_weight(clauses),
        total_weight / (total_weight + scaled_length),
    ]


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return (doc_id, score, predicted, clauses) for every row, including rows with null or duplicate IDs.

    `score` ranges from 0 to 1, and `predicted` is 1 at or above the threshold. All texts without a matched clause,
    including null and empty ones, get the same minimum score.
    """
    matched_df = docs.select(
        "doc_id", "text", match_clauses(F.col("text"), model).alias("clauses")
    )
    scored_df = matched_df.withColumn(
        "score", _logistic_score(F.col("text"), F.col("clauses"), model)
    )
    return scored_df.select(
        "doc_id",
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "clauses",
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    return docs.where(
        _logistic_score(F.col("text"), match_clauses(F.col("text"), model), model)
        < threshold
    )


def _logistic_score(text: Column, clauses: Column, model: ToxicityModel) -> Column:
    logit = sum(
        coef * feature
        for coef, feature in zip(model.calibration, evidence_features(text, clauses))
    )
    return 1 / (1 + F.exp(-logit))
