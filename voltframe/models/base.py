"""The common interface for price models, independent of how they are fitted."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from voltframe.columns import FEATURES, TARGET_TO_PREDICTION, TARGETS, model_features
from voltframe.config import TreeSettings

# Test rows read a feature from the column with this prefix, if it exists. Training rows never use these columns.
AS_ISSUED_PREFIX = "as_issued_"


@dataclass(frozen=True)
class ModelSpec:
    """Specifies one independent model per target, all with the same settings and features."""

    settings: TreeSettings = TreeSettings()
    targets: tuple[str, ...] = TARGETS
    features: tuple[str, ...] = FEATURES

    @classmethod
    def for_table(
        cls,
        training_df: DataFrame,
        settings: TreeSettings,
        targets: tuple[str, ...] = TARGETS,
    ) -> Self:
        """Build a spec that uses all features of a training table, including those of additional weather sites."""
        return cls(settings, targets, model_features(training_df.columns))

    @property
    def predictions(self) -> list[str]:
        """The names of the prediction columns that the models add."""
        return [TARGET_TO_PREDICTION[target] for target in self.targets]


class PriceModels(ABC):
    """The fitted models for a `ModelSpec`."""

    scope: ClassVar[str]
    spec: ModelSpec

    @classmethod
    @abstractmethod
    def fit(cls, training_df: DataFrame, spec: ModelSpec) -> Self:
        """Fit the models on rows with non-null zone, date, target and feature columns."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str, spec: ModelSpec) -> Self:
        """Load models written by `save`."""

    @classmethod
    @abstractmethod
    def predict_folds(
        cls,
        rows: DataFrame,
        folds: int,
        specs: Sequence[ModelSpec],
        keep_columns: Sequence[str],
    ) -> DataFrame:
        """For each spec and each `fold` starting at 1, refit on all earlier folds and predict the fold's `tested` rows.

        All specs must have the same targets. The result contains `keep_columns`, the spec's index as `trial`, and the
        prediction columns.
        """

    @abstractmethod
    def save(self, path: str) -> None:
        """Write the models to a path that doesn't exist yet."""

    @abstractmethod
    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the prediction columns, which are finite even if features are null. Rows without a model are dropped."""

    @abstractmethod
    def gain_shares(self) -> DataFrame:
        """Return each model's `target` and per-feature `shares` of split gain, all 0 if the model has no splits."""

    @abstractmethod
    def gain_shares_by_zone(self, zones: DataFrame) -> DataFrame:
        """Join each row of distinct zones to the `gain_shares` of the models used for that zone."""
