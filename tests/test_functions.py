"""Tests for scalar expressions against hand-computed values."""

from __future__ import annotations

from datetime import date

import pytest
from dateutil.easter import easter

from tests.support import at
from voltframe.functions import times
from voltframe.functions.literals import literal

STOCKHOLM_TZ = "Europe/Stockholm"
NULL_DOUBLE = "double(NULL)"


def instant(text: str) -> str:
    return literal(at(text))


def test_easter_sunday_matches_dateutil(spark):
    actual = (
        spark.range(1900, 2200).selectExpr("id", times.easter_sunday("id")).collect()
    )
    assert dict(actual) == {year: easter(year) for year in range(1900, 2200)}
