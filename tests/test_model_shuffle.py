"""Tests for which model columns are read and shuffled when predicting with saved models."""

from __future__ import annotations

from voltframe.config import TreeSettings
from voltframe.models.base import ModelSpec
from voltframe.models.per_zone import ZoneModels


def test_predict_prunes_gain_and_share_columns(spark, tmp_path, capsys):
    spec = ModelSpec(
        TreeSettings(trees=3, learning_rate=1, l1=0, l2=0), ("price_avg",), ("x",)
    )
    df = spark.range(40).selectExpr(
        "'Z' AS zone",
        "date_from_unix_date(int(id)) AS date",
        "double(id % 2) AS x",
        "double(id % 2) AS price_avg",
    )
    ZoneModels.fit(df, spec).save(f"{tmp_path}/models")
    predictions_df = ZoneModels.load(spark, f"{tmp_path}/models", spec).predict(df)
    predictions_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "threshold#" in plan and "gain#" not in plan and "shares#" not in plan
    assert all(
        abs(row.pred_avg - row.price_avg) < 1e-6 for row in predictions_df.collect()
    )
