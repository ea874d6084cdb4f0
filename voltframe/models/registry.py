"""Model registry: selects the model class and persists fitted models with their settings and feature order."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from voltframe.config import RunConfig, TreeSettings
from voltframe.files import HadoopFolder, CommitLog
from voltframe.models.base import ModelSpec, PriceModels
from voltframe.models.per_zone import ZoneModels
from voltframe.models.shared import SharedModels

MODEL_KINDS: dict[str, type[PriceModels]] = {
    model_cls.scope: model_cls for model_cls in (ZoneModels, SharedModels)
}


def fit_models(training_df: DataFrame, config: RunConfig) -> PriceModels:
    """Fit the run's three price models using the configured model scope."""
    return MODEL_KINDS[config.model_scope].fit(
        training_df, ModelSpec.for_table(training_df, config.tree_settings)
    )


def save_models(spark: SparkSession, models: PriceModels, path: str) -> PriceModels:
    """Save the models as the current version at `path` and return them reloaded from storage.

    The previous version stays current until the new one has been fully written.
    """
    folder = HadoopFolder(spark, path)
    location = folder.claim("data")
    models.save(f"{folder.path}/{location}")
    CommitLog(folder).add(
        {"scope": models.scope, "location": location, **asdict(models.spec)}
    )
    return load_models(spark, path)


def load_models(spark: SparkSession, path: str) -> PriceModels:
    """Load the current version of the models at `path`."""
    folder = HadoopFolder(spark, path)
    metadata = CommitLog(folder).current()
    if metadata is None:
        raise FileNotFoundError(f"no models have been stored in {path}")
    spec = ModelSpec(
        TreeSettings(**metadata["settings"]),
        tuple(metadata["targets"]),
        tuple(metadata["features"]),
    )
    return MODEL_KINDS[metadata["scope"]].load(
        spark, f"{folder.path}/{metadata['location']}", spec
    )
