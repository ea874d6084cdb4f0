"""Gas price features. Gas-fired plants are often the marginal producers that set the electricity price."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltframe.columns import ZONE_DATE_KEYS
from voltframe.features.prices import ZONE_WINDOW
from voltframe.functions.numbers import zero_if_null
from voltframe.operators.dedup import latest_fetch
from voltframe.operators.joins import fan_out_join, large_join
from voltframe.operators.windows import nth_last_value, aggregate_last_n_rows


def gas_closes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes to one closing price per ticker and trading `date`, keeping the latest revision."""
    return latest_fetch(quotes, ["ticker", "trade_date"]).selectExpr(
        "ticker", "trade_date AS date", "ttf_close"
    )


def with_gas_close(df: DataFrame, zones: DataFrame, closes: DataFrame) -> DataFrame:
    """Add `ttf_close`, the same-day closing price of the zone's ticker, or null if there is none."""
    return large_join(
        df,
        fan_out_join(closes, zones.selectExpr("zone", "ticker"), "ticker"),
        ZONE_DATE_KEYS,
        "left",
    )


def add_gas_features(df: DataFrame) -> DataFrame:
    """Replace `ttf_close` with its one-row lag and its mean over the previous seven rows, both defaulting to 0.

    Closes are forward-filled over the zone's own rows, so quotes from dates missing for that zone are never used.
    """
    filled = df.selectExpr("*", f"{ZONE_WINDOW.forward_fill('ttf_close')} AS _filled")
    return filled.selectExpr(
        "* EXCEPT (ttf_close, _filled)",
        f"{zero_if_null(ZONE_WINDOW.lag('_filled'))} AS ttf_price_lag1",
        f"{zero_if_null(ZONE_WINDOW.rolling('avg', '_filled', include_current=False))} AS ttf_rolling_7d",
    )


def get_latest_gas_features(closes: DataFrame) -> DataFrame:
    """Return each ticker's latest close and its mean over the last seven trading days."""
    return aggregate_last_n_rows(
        closes,
        "ticker",
        7,
        f"{nth_last_value('ttf_close')} AS ttf_price_lag1",
        "avg(ttf_close) AS ttf_rolling_7d",
    )
