"""CSV feed of daily gas price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltframe.sources.formats import csv_parse_expr
from voltframe.sources.payloads import GAS_BAR_SCHEMA, LINEAGE_COLUMNS, Feed


def _extract_gas_close_rows(screened: DataFrame) -> DataFrame:
    """Extract daily closing prices, skipping lines without a date, such as footers. Unparseable closes become null."""
    bars_df = screened.selectExpr(
        *LINEAGE_COLUMNS, "series", "posexplode(body) AS (pos, bar)"
    )
    return bars_df.where("bar.Date IS NOT NULL").selectExpr(
        *LINEAGE_COLUMNS,
        "pos + 1 AS position",
        "series AS ticker",
        "bar.Date AS trade_date",
        "bar.Close AS ttf_close",
    )


GAS_BARS = Feed(["gas"], csv_parse_expr(GAS_BAR_SCHEMA), _extract_gas_close_rows)
