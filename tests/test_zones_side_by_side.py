"""Tests that fitting zones in a vectorized batch gives the same models as fitting each zone separately."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from voltframe.config import TreeSettings
from voltframe.models import per_zone, trees
from voltframe.models.base import ModelSpec

SPEC = ModelSpec(TreeSettings(trees=4), ("price_avg",), ("x",))


def make_zone_table(zone: str, days: int) -> pa.Table:
    x = np.random.default_rng(days).normal(size=days).round(3)
    dates = pa.array(np.arange(days, dtype=np.int32)).cast(pa.date32())
    return pa.table(
        {"zone": [zone] * days, "date": dates, "price_avg": np.abs(x), "x": x}
    )


def test_tree_growth_is_vectorized_across_zones(monkeypatch):
    zones = [make_zone_table(f"Z{days}", days) for days in (1, 20, 45)]
    expected_models = [
        model for zone in zones for model in per_zone._fit_zones([zone], SPEC)
    ]
    grow_calls, original_grow = [], trees._grow
    monkeypatch.setattr(
        trees, "_grow", lambda *args: grow_calls.append(1) or original_grow(*args)
    )
    assert list(per_zone._fit_zones(zones, SPEC)) == expected_models
    assert len(grow_calls) == SPEC.settings.trees


def test_zone_models_are_independent_of_arrow_batch_boundaries(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(per_zone, "_tasks", lambda _: 2)
    zones = [make_zone_table(f"Z{days:02}", days) for days in range(1, 30, 2)]
    models = per_zone.ZoneModels.fit(
        session.createDataFrame(pa.concat_tables(zones)), SPEC
    ).table
    expected_models = [
        model for zone in zones for model in per_zone._fit_zones([zone], SPEC)
    ]
    assert (
        models.orderBy("fitted_zone").toArrow().to_pylist()
        == pa.concat_tables(expected_models).to_pylist()
    )
