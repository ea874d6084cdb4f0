"""Per-zone models, fitted in parallel.

Data volume scales with the number of zones, since each zone has one row per day regardless of its activity. Spark
partitions the daily rows by zone and fits all zones in parallel, so the task count grows with the data while task size
stays bounded. A zone's models never depend on another zone's rows. Models are stored as DataFrame rows and are never
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from voltframe.columns import ZONE_DATE_KEYS, model_features
from voltframe.config import TreeSettings
from voltframe.models import attribution, trees
from voltframe.models.base import AS_ISSUED_PREFIX, ModelSpec, PriceModels
from voltframe.session import get_shuffle_partitions
from voltframe.workspace import register_modules_by_value

register_modules_by_value(__name__, trees.__name__, attribution.__name__)
register_modules_by_value(
    ModelSpec.__module__, TreeSettings.__module__, model_features.__module__
)

# These three only control how fits are distributed across tasks; they don't affect results.
_TASKS_PER_CORE = 4
_ZONES_PER_TASK = 4
_FOLDS_PER_REPLICA = 9
# Number of zones a task holds in memory at once, so that `trees.fit_many` can grow their trees as a batch.
_ZONES_PER_BATCH = 6

_MODEL_SCHEMA = pa.schema(
    {
        "fitted_zone": pa.string(),
        "target": pa.string(),
        "base": pa.float64(),
        "feature": pa.list_(pa.int64()),
        "threshold": pa.list_(pa.float64()),
        "missing_goes_right": pa.list_(pa.bool_()),
        "leaf": pa.list_(pa.float64()),
        "gain": pa.list_(pa.float64()),
        "shares": pa.list_(pa.float64()),
    }
)
_EXPLANATION_SCHEMA = pa.schema(
    {
        "zone": pa.string(),
        "date": pa.date32(),
        "values": pa.list_(pa.float64()),
        "base_value": pa.float64(),
        "contributions": pa.list_(pa.float64()),
        "prediction": pa.float64(),
    }
)


class ZoneModels(PriceModels):
    """A table with one boosted-tree model per zone and target."""

    scope = "zone"

    def __init__(self, table: DataFrame, spec: ModelSpec) -> None:
        self.table = table
        self.spec = spec

    @classmethod
    def fit(cls, training_df: DataFrame, spec: ModelSpec) -> Self:
        rows = training_df.selectExpr(*ZONE_DATE_KEYS, *spec.targets, *spec.features)
        return cls(
            _map_zones(rows, lambda zones: _fit_zones(zones, spec), _MODEL_SCHEMA), spec
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: ModelSpec) -> Self:
        return cls(
            spark.read.schema(from_arrow_schema(_MODEL_SCHEMA)).parquet(path), spec
        )

    @classmethod
    def predict_folds(
        cls,
        rows: DataFrame,
        folds: int,
        specs: Sequence[ModelSpec],
        keep_columns: Sequence[str],
    ) -> DataFrame:
        """Run all fits in one stage. Zone rows are replicated only if there are too few zones to fill its tasks."""
        max_copies = len(specs) * ceil(folds / _FOLDS_PER_REPLICA)
        output = [*keep_columns, "trial"]
        target_groups = _ZONES_PER_TASK * _tasks(rows.sparkSession)
        num_zones = (
            rows.select("zone").distinct().limit(target_groups).count()
            if max_copies > 1
            else target_groups
        )
        copies = min(max_copies, target_groups // max(num_zones, 1))
        return _deal(rows, copies).applyInArrow(
            lambda zone: _predict_zone_folds(zone, specs, copies, output),
            _prediction_schema(rows.selectExpr(*keep_columns, "0 AS trial"), specs[0]),
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add predictions. Models are larger than the input rows, so prune and downcast them before the shuffle."""
        spec = self.spec
        feature_expr = "CAST(feature AS array<smallint>) AS feature"
        pruned_df = self.table.selectExpr(
            "* EXCEPT (feature, gain, shares)", feature_expr
        )
        return (
            rows.groupBy("zone")
            .cogroup(pruned_df.groupBy("fitted_zone"))
            .applyInArrow(
                lambda zone_rows, models: _predict_zone(zone_rows, models, spec),
                _prediction_schema(rows, spec),
            )
        )

    def gain_shares(self) -> DataFrame:
        return self.table.selectExpr("target", "shares")

    def gain_shares_by_zone(self, zones: DataFrame) -> DataFrame:
        return zones.join(
            self.table.selectExpr("fitted_zone AS zone", "target", "shares"), "zone"
        )


def explain(training_df: DataFrame, rows: DataFrame, spec: ModelSpec) -> DataFrame:
    """Fit each zone's model for a single-target spec and compute feature contributions for each row in `rows`.

    Returns zone, date, the feature `values`, `base_value`, the feature `contributions` and the total `prediction`.
    """
    (target,) = spec.targets
    combined_df = training_df.selectExpr(
        *ZONE_DATE_KEYS, *spec.features, target
    ).unionByName(
        rows.selectExpr(*ZONE_DATE_KEYS, *spec.features), allowMissingColumns=True
    )
    return _map_zones(
        combined_df, lambda zones: _explain_zones(zones, spec), _EXPLANATION_SCHEMA
    )


def repartition_by_zone(rows: DataFrame) -> DataFrame:
    """Repartition by zone into a few partitions per core. The explicit count stops AQE from coalescing them by size.

    Model fitting uses the same partitioning, so input that is already partitioned this way isn't shuffled again.
    """
    return rows.repartition(_tasks(rows.sparkSession), "zone")


def _map_zones(
    rows: DataFrame, func: Callable[..., Iterable[pa.Table]], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to small batches of complete zones, passing one Arrow table per zone."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for zones in batched(_iter_complete_zones(batches), _ZONES_PER_BATCH):
            for result in func(zones):
                yield from result.to_batches()

    return (
        repartition_by_zone(rows)
        .sortWithinPartitions("zone")
        .mapInArrow(process_partition, from_arrow_schema(schema))
    )


def _iter_complete_zones(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches that are sorted by zone into exactly one table per zone."""

    def split_by_zone(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        run_ends = pc.run_end_encode(batch["zone"]).run_ends.to_pylist()
        return [
            batch.slice(start, end - start) for start, end in pairwise([0, *run_ends])
        ]

    for _, chunks in groupby(
        chain.from_iterable(map(split_by_zone, batches)),
        lambda chunk: chunk["zone"][0].as_py(),
    ):
        yield pa.Table.from_batches(chunks)


def _deal(rows: DataFrame, copies: int) -> GroupedData:
    """Replicate each zone's rows, then repartition and group by zone and replica to spread replicas across tasks."""
    if copies == 1:
        return repartition_by_zone(rows).selectExpr("*", "0 AS _copy").groupBy("zone")
    replicated_df = rows.selectExpr("*", f"explode(sequence(0, {copies - 1})) AS _copy")
    return replicated_df.repartition(
        _tasks(rows.sparkSession), "zone", "_copy"
    ).groupBy("zone", "_copy")


def _tasks(spark: SparkSession) -> int:
    return max(
        get_shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def _prediction_schema(rows: DataFrame, spec: ModelSpec) -> StructType:
    return StructType(
        [*rows.schema, *(StructField(name, DoubleType()) for name in spec.predictions)]
    )


def _sort_rows(rows: pa.Table) -> pa.Table:
    """Sort by date. Row sampling is positional, so results would otherwise depend on shuffle order."""
    return rows.sort_by("date")


def _to_matrix(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Build a float matrix with nulls as NaN. Rounding keeps summation order in means from changing a tree split."""
    return (
        np.column_stack([rows[name].to_numpy() for name in columns])
        .astype(float)
        .round(9)
    )


def _append_predictions(
    rows: pa.Table, spec: ModelSpec, predictions: Sequence[np.ndarray]
) -> pa.Table:
    for name, values in zip(spec.predictions, predictions):
        rows = rows.append_column(name, pa.array(values))
    return rows


def _training_arrays(rows: pa.Table, spec: ModelSpec) -> tuple[np.ndarray, np.ndarray]:
    rows = _sort_rows(rows)
    return _to_matrix(rows, spec.features), _to_matrix(rows, spec.targets)


def _fit_zones(zones: Sequence[pa.Table], spec: ModelSpec) -> Iterator[pa.Table]:
    for rows, forests in zip(
        zones,
        trees.fit_many([_training_arrays(rows, spec) for rows in zones], spec.settings),
    ):
        yield _serialize_forests(rows["zone"][0].as_py(), forests, spec)


def _serialize_forests(
    zone: str, forests: Sequence[trees.Forest], spec: ModelSpec
) -> pa.Table:
    records = []
    for target, forest in zip(spec.targets, forests):
        arrays = {
            name: getattr(forest, name).ravel() for name in trees.Forest._fields[1:]
        }
        gains = np.bincount(arrays["feature"], arrays["gain"], len(spec.features))
        keys = {"fitted_zone": zone, "target": target}
        records.append(
            {
                **keys,
                "base": forest.base,
                **arrays,
                "shares": gains / (gains.sum() or 1),
            }
        )
    return pa.Table.from_pylist(records, _MODEL_SCHEMA)


def _predict_zone(rows: pa.Table, models: pa.Table, spec: ModelSpec) -> pa.Table:
    if not (models.num_rows and rows.num_rows):
        return _append_predictions(
            rows.slice(0, 0), spec, np.empty((len(spec.targets), 0))
        )
    x = _to_matrix(rows, spec.features)
    predictions = []
    for target in spec.targets:
        model_idx = models["target"].to_pylist().index(target)
        arrays = (
            models[name][model_idx].values.to_numpy(zero_copy_only=False)
            for name in trees.Forest._fields[1:-1]
        )
        reshaped = (array.reshape(spec.settings.trees, -1) for array in arrays)
        predictions.append(
            trees.predict(
                trees.Forest(models["base"][model_idx].as_py(), *reshaped, gain=None), x
            )
        )
    return _append_predictions(rows, spec, predictions)


def _predict_zone_folds(
    rows: pa.Table, specs: Sequence[ModelSpec], copies: int, output: list[str]
) -> pa.Table:
    """Fit and predict this replica's (spec, fold) pairs, which are assigned round-robin across a zone's replicas."""
    rows, available_columns = _sort_rows(rows), set(rows.column_names)
    row_folds, results = rows["fold"].to_numpy(), []
    for trial, spec in enumerate(specs):
        x, y = _to_matrix(rows, spec.features), _to_matrix(rows, spec.targets)
        x_as_issued = _to_matrix(
            rows,
            [
                (
                    AS_ISSUED_PREFIX + name
                    if AS_ISSUED_PREFIX + name in available_columns
                    else name
                )
                for name in spec.features
            ],
        )
        is_test = rows["tested"].to_numpy() & (
            (row_folds + trial) % copies == rows["_copy"][0].as_py()
        )
        predictions, test_folds = np.empty_like(y), np.unique(row_folds[is_test])
        training_sets = [
            (x[row_folds < fold], y[row_folds < fold]) for fold in test_folds
        ]
        for fold, forests in zip(
            test_folds, trees.fit_many(training_sets, spec.settings)
        ):
            in_fold = row_folds == fold
            predictions[in_fold] = np.column_stack(
                [trees.predict(forest, x_as_issued[in_fold]) for forest in forests]
            )
        trial_rows = rows.append_column(
            "trial", pa.array(np.full(rows.num_rows, trial, np.int32))
        )
        results.append(
            _append_predictions(
                trial_rows.select(output).filter(is_test), spec, predictions[is_test].T
            )
        )
    return pa.concat_tables(results)


def _explain_zones(zones: Sequence[pa.Table], spec: ModelSpec) -> Iterator[pa.Table]:
    training_sets, forecast_tables = [], []
    for rows in zones:
        is_train = rows[spec.targets[0]].is_valid().to_numpy()
        if is_train.any() and not is_train.all():
            training_sets.append(_training_arrays(rows.filter(is_train), spec))
            forecast_tables.append(rows.filter(~is_train))
    for (x_train, _), forecast_rows, (forest,) in zip(
        training_sets, forecast_tables, trees.fit_many(training_sets, spec.settings)
    ):
        x = _to_matrix(forecast_rows, spec.features)
        base_value, contributions = attribution.compute_path_contributions(
            forest, x_train, x
        )
        feature_values = [
            list(row.values())
            for row in forecast_rows.select(spec.features).to_pylist()
        ]
        columns = [
            feature_values,
            np.full(len(x), base_value),
            list(contributions),
            trees.predict(forest, x),
        ]
        yield pa.table(
            [forecast_rows["zone"], forecast_rows["date"], *columns],
            _EXPLANATION_SCHEMA,
        )
