"""Models shared by all zones, fitted with distributed Spark MLlib. Pooling the data helps zones with little history."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor, Regressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.columns import FEATURES
from voltframe.config import TreeSettings
from voltframe.functions.literals import literal, literal_list
from voltframe.models.base import AS_ISSUED_PREFIX, ModelSpec, PriceModels
from voltframe.workspace import (
    SnapshotMaterializer,
    run_concurrently,
    materialize,
    shared_folder,
)

_FEATURE_VECTOR_COLUMN = "_features"
_TREES_PER_CHECKPOINT = 5
_SAMPLING_BUCKETS = 1 << 20


def boosted_trees(settings: TreeSettings) -> GBTRegressor:
    """Build a `GBTRegressor` from the settings. MLlib has no leaf regularization and gives the first tree full weight.

    MLlib fits subsequent trees to twice the residual, so the step size is half the learning rate.
    """
    return GBTRegressor(
        maxIter=settings.trees,
        stepSize=settings.learning_rate / 2,
        **_tree_parameters(settings),
    )


def boost_stepwise(
    rows: DataFrame, target: str, train_condition: str, settings: TreeSettings
) -> Iterator[DataFrame]:
    """Lazily yield the (zone, date) rows with their `prediction` after each tree, so the caller can stop early.

    MLlib's built-in boosting can't be stopped externally and doesn't apply shrinkage to its first tree. Here each tree
    is a separate distributed fit on the rows matching `train_condition`, and all trees get the same shrinkage, as in
    the per-zone models. Rows are sampled by hash, so the sample doesn't depend on partitioning.

    Every few trees the rows are checkpointed and the previous snapshot is deleted, so only the latest DataFrame is
    guaranteed to stay readable.
    """
    snapshots = SnapshotMaterializer(rows.sparkSession, "boosting")
    target_mean = rows.where(train_condition).selectExpr(f"avg({target})").first()[0]
    scored_df = (
        _build_assembler(FEATURES)
        .transform(rows)
        .drop(*FEATURES)
        .selectExpr("*", f"{literal(target_mean)} AS prediction")
    )
    column_params = {"labelCol": "_residual", "predictionCol": "_step"}
    params = _tree_parameters(replace(settings, row_sampling=1.0)) | column_params
    estimator = RandomForestRegressor(numTrees=1, bootstrap=False, **params)
    update_expr = (
        f"prediction + {literal(settings.learning_rate)} * _step AS prediction"
    )
    for iteration in range(settings.trees):
        if iteration % _TREES_PER_CHECKPOINT == 0:
            scored_df = snapshots.replace(scored_df)
        residuals_df = scored_df.where(train_condition).selectExpr(
            "*", f"{target} - prediction AS _residual"
        )
        uniform_expr = f"pmod(xxhash64(zone, date, {settings.seed + iteration}), {_SAMPLING_BUCKETS}) / {_SAMPLING_BUCKETS}"
        sample_df = residuals_df.where(f"{uniform_expr} < {settings.row_sampling}")
        tree_model = estimator.setSeed(settings.seed + iteration).fit(
            residuals_df if sample_df.isEmpty() else sample_df
        )
        scored_df = tree_model.transform(scored_df).selectExpr(
            "* EXCEPT (prediction, _step)", update_expr
        )
        yield scored_df


class SharedModels(PriceModels):
    """An MLlib pipeline that imputes null features with their training means and applies one model per target."""

    scope = "shared"

    def __init__(
        self, spark: SparkSession, stages: PipelineModel, spec: ModelSpec
    ) -> None:
        self._spark = spark
        self._stages = stages
        self.spec = spec

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        spec: ModelSpec,
        regressor_factory: Callable[[TreeSettings], Regressor] = boosted_trees,
    ) -> Self:
        """Fit one MLlib regressor per target, built from the settings by `regressor_factory` (default: boosted trees)."""
        spark = training_df.sparkSession
        _enable_checkpoints(spark)
        imputed_columns = _imputed_column_names(spec)
        imputer = Imputer(
            inputCols=list(spec.features), outputCols=imputed_columns
        ).fit(_fill_all_null_columns(training_df, spec))
        assembled_df = _build_assembler(imputed_columns).transform(
            imputer.transform(training_df)
        )
        estimators = (
            regressor_factory(spec.settings).setParams(
                featuresCol=_FEATURE_VECTOR_COLUMN,
                labelCol=target,
                predictionCol=prediction,
            )
            for target, prediction in zip(spec.targets, spec.predictions)
        )
        models = run_concurrently(
            spark, *(partial(estimator.fit, assembled_df) for estimator in estimators)
        )
        return cls(
            spark,
            PipelineModel([imputer, _build_assembler(imputed_columns), *models]),
            spec,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: ModelSpec) -> Self:
        return cls(spark, PipelineModel.load(path), spec)

    @classmethod
    def predict_folds(
        cls,
        rows: DataFrame,
        folds: int,
        specs: Sequence[ModelSpec],
        keep_columns: Sequence[str],
    ) -> DataFrame:
        folds_df = materialize(rows, "folds")
        as_issued_columns = {
            name.removeprefix(AS_ISSUED_PREFIX): F.col(name)
            for name in rows.columns
            if name.startswith(AS_ISSUED_PREFIX)
        }

        def predict_fold(trial: int, fold: int) -> DataFrame:
            models = cls.fit(folds_df.where(f"fold < {fold}"), specs[trial])
            scored_df = models.predict(
                folds_df.where(f"fold = {fold} AND tested").withColumns(
                    as_issued_columns
                )
            )
            return scored_df.selectExpr(
                *keep_columns, f"{trial} AS trial", *specs[trial].predictions
            )

        test_folds = folds_df.where("tested").selectExpr("collect_set(fold)").first()[
            0
        ] or [1]
        jobs = (
            partial(predict_fold, trial, fold)
            for trial in range(len(specs))
            for fold in test_folds
        )
        return reduce(DataFrame.union, run_concurrently(rows.sparkSession, *jobs))

    def save(self, path: str) -> None:
        self._stages.save(path)

    def predict(self, rows: DataFrame) -> DataFrame:
        return self._stages.transform(rows).drop(
            _FEATURE_VECTOR_COLUMN, *_imputed_column_names(self.spec)
        )

    def gain_shares(self) -> DataFrame:
        return self.gain_shares_by_zone(self._spark.range(1)).drop("id")

    def gain_shares_by_zone(self, zones: DataFrame) -> DataFrame:
        target_models = zip(
            self.spec.targets, self._stages.stages[-len(self.spec.targets) :]
        )
        share_structs = (
            f"struct({literal(target)} AS target, array({literal_list(model.featureImportances.toArray())}) AS shares)"
            for target, model in target_models
        )
        return zones.selectExpr("*", f"inline(array({', '.join(share_structs)}))")


def _fill_all_null_columns(training_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Set all-null extra features (from site roles that no zone links to) to 0, as they have no mean to impute."""
    extra_features = [name for name in spec.features if name not in FEATURES]
    non_null_counts = (
        training_df.selectExpr(*(f"count({name})" for name in extra_features)).first()
        if extra_features
        else ()
    )
    return training_df.withColumns(
        {
            name: F.lit(0.0)
            for name, count in zip(extra_features, non_null_counts)
            if not count
        }
    )


def _imputed_column_names(spec: ModelSpec) -> list[str]:
    return [f"_filled_{name}" for name in spec.features]


def _tree_parameters(settings: TreeSettings) -> dict:
    return {
        "featuresCol": _FEATURE_VECTOR_COLUMN,
        "maxDepth": settings.max_depth,
        "subsamplingRate": settings.row_sampling,
        "featureSubsetStrategy": str(float(settings.feature_sampling)),
        "minInstancesPerNode": settings.min_leaf_rows,
        "maxBins": settings.bins,
        "seed": settings.seed,
    }


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the assembler that combines the features, in order, into the regressors' input vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=_FEATURE_VECTOR_COLUMN)


def _enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared folder; without one, MLlib silently never truncates lineage."""
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
