"""Run configuration and model hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

MARKET_TIME_ZONE = "Europe/Stockholm"
MODEL_SCOPES = ("zone", "shared")


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a gradient-boosted regression tree model with squared loss."""

    trees: int = 500
    max_depth: int = 5
    learning_rate: float = 0.03
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    min_leaf_rows: int = 3
    l1: float = 0.1
    l2: float = 1.5
    seed: int = 42
    bins: int = 64

    def __post_init__(self) -> None:
        if min(self.trees, self.max_depth, self.min_leaf_rows) < 1 or self.bins < 2:
            raise ValueError(
                "trees, max_depth and min_leaf_rows must be at least 1, and bins at least 2"
            )
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_sampling, self.feature_sampling)
        ):
            raise ValueError(
                "learning_rate, row_sampling and feature_sampling must lie in (0, 1]"
            )
        if min(self.l1, self.l2) < 0:
            raise ValueError("l1 and l2 must not be negative")


# Fewer trees, higher learning rate: close to the full model's error and cheap enough to refit on each fold of each run.
QUICK_TREES = TreeSettings(trees=30, learning_rate=0.2, bins=32)


@dataclass(frozen=True)
class RunConfig:
    """Job configuration, excluding input and output paths.

    Jobs never derive date ranges from the system clock, so every run is reproducible.

    Attributes:
        run_date: Forecast issue date. The default matches the sample tables; set it for production runs.
        time_zone: Time zone that defines market day boundaries.
        history_days: Length of the training window in days.
        planning_days: Number of days ahead covered by the outage and calendar features.
        archive_lag_days: Publication lag of the weather archive in days.
        markup: Retail multiplier applied to the exchange price.
        folds: Number of walk-forward folds in a backtest.
        fold_days: Number of test dates per fold.
        holdout_days: Number of recent dates held out for model comparison.
        model_scope: Whether to fit one set of models per zone ("zone") or one for all zones ("shared").
        trees: Hyperparameters for all models. If unset, jobs that fit dozens of times or launch Spark jobs for every
            tree use QUICK_TREES, and all others use `TreeSettings()`.
        use_later_fetches: Whether the daily job includes rows fetched after the end of the run date in UTC. Disable it
            for a point-in-time replay of a past run.
        batch_bytes: Bytes of landed files to read per micro-batch. Defaults to one input split per core.
        refetch_days: Lookback window in which routine fetches repeat prices. Streams drop these duplicates before
            merging into the table.
    """

    run_date: date = date(2025, 11, 5)
    time_zone: str = MARKET_TIME_ZONE
    history_days: int = 1095
    planning_days: int = 10
    archive_lag_days: int = 5
    markup: float = 1.05
    folds: int = 35
    fold_days: int = 7
    holdout_days: int = 70
    model_scope: str = "zone"
    trees: TreeSettings | None = None
    use_later_fetches: bool = True
    batch_bytes: int | None = None
    refetch_days: int = 7

    def __post_init__(self) -> None:
        if self.model_scope not in MODEL_SCOPES:
            raise ValueError(
                f"model_scope must be one of {MODEL_SCOPES}, not {self.model_scope!r}"
            )
        if min(self.folds, self.fold_days, self.holdout_days) < 1:
            raise ValueError("folds, fold_days and holdout_days must be at least 1")

    def for_many_fits(self) -> RunConfig:
        """Return a copy with `trees` defaulting to QUICK_TREES, for jobs that fit dozens of times."""
        return replace(self, trees=self.trees or QUICK_TREES)

    @property
    def tree_settings(self) -> TreeSettings:
        """Effective hyperparameters for model fitting."""
        return self.trees or TreeSettings()

    @property
    def history_start(self) -> date:
        """First day of the training window."""
        return self.run_date - timedelta(days=self.history_days)

    @property
    def archive_end(self) -> date:
        """Last day expected to be available in the weather archive."""
        return self.run_date - timedelta(days=self.archive_lag_days)

    @property
    def calendar_end(self) -> date:
        """Last day of the workday calendar."""
        return self.run_date + timedelta(days=self.planning_days)

    @property
    def outage_end(self) -> date:
        """Last day with an outage count; the run date counts as the first planning day."""
        return self.run_date + timedelta(days=self.planning_days - 1)


DEFAULT_CONFIG = RunConfig()
