"""Test checkpoint disk usage when boosting a shared model."""

from __future__ import annotations

from voltframe.columns import FEATURES
from voltframe.config import TreeSettings
from voltframe.models import shared


def test_retains_one_checkpoint_regardless_of_tree_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shared, "_TREES_PER_CHECKPOINT", 1)
    feature_exprs = (f"double(id % 2) AS {name}" for name in FEATURES)
    base_exprs = (
        "'Z' AS zone",
        "date_from_unix_date(int(id)) AS date",
        "double(id % 2) AS price_avg",
    )
    train_df = spark.range(40, numPartitions=1).selectExpr(*base_exprs, *feature_exprs)
    settings = TreeSettings(trees=3, max_depth=1, learning_rate=0.5)
    monkeypatch.setattr("voltframe.workspace.shared_folder", lambda _: str(tmp_path))
    for state_df in shared.boost_stepwise(train_df, "price_avg", "true", settings):
        assert len(list(tmp_path.glob("boosting/*"))) == 1
    assert {abs(row.price_avg - row.prediction) for row in state_df.collect()} == {
        0.5**4
    }
