"""Electricity price forecasting for many bidding zones on Apache Spark."""

from voltframe.config import RunConfig, TreeSettings
from voltframe.session import build_session

__all__ = ["RunConfig", "TreeSettings", "build_session"]
