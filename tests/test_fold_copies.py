"""Test the row replication factor used in backtests."""

from __future__ import annotations

from tests.support import assert_same_rows
from voltframe.config import TreeSettings
from voltframe.models import per_zone
from voltframe.models.base import ModelSpec

SPECS = [
    ModelSpec(TreeSettings(trees=2, max_depth=depth), ("price_avg",), ("x",))
    for depth in (1, 2)
]


def test_replicates_rows_only_for_few_zones_without_changing_predictions(
    spark, monkeypatch
):
    replication_factors = []
    original_deal = per_zone._deal
    monkeypatch.setattr(
        per_zone,
        "_deal",
        lambda df, copies: replication_factors.append(copies)
        or original_deal(df, copies),
    )
    monkeypatch.setattr(per_zone, "_tasks", lambda _: 4)
    days_df = spark.range(20 * 30).selectExpr(
        "string(id DIV 30) AS zone", "int(id % 30) AS day", "sin(id) AS x"
    )
    folds_df = days_df.selectExpr(
        "zone",
        "date_from_unix_date(day) AS date",
        "x",
        "x * day AS price_avg",
        "greatest(day - 19, 0) AS fold",
        "day >= 20 AS tested",
    )
    all_zones_df, single_zone_df = (
        per_zone.ZoneModels.predict_folds(df, 10, SPECS, ["zone", "date"])
        for df in (folds_df, folds_df.where("zone = '0'"))
    )
    assert replication_factors == [1, 4]
    assert all_zones_df.count() == 20 * 10 * len(SPECS)
    assert_same_rows(all_zones_df.where("zone = '0'"), single_zone_df.toArrow())
