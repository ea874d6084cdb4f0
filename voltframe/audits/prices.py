"""Price history audits: gaps, revisions, spikes and reconciliation against exchange prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltframe.audits.sketches import approx_quantiles_expr, unpack_quantiles
from voltframe.config import MARKET_TIME_ZONE
from voltframe.features.exchange import official_prices, prices_in_delivery_range
from voltframe.features.prices import deduplicate_prices, filter_finite_prices
from voltframe.functions.literals import literal
from voltframe.functions.numbers import EPSILON
from voltframe.functions.times import SECONDS_PER_HOUR, local_date
from voltframe.operators.joins import large_join
from voltframe.operators.rollups import aggregate, with_market_date
from voltframe.operators.windows import RowWindow

_PERIOD_KEYS = ["zone", "ts"]
_HOURS_PER_BITMAP = 64


def find_price_gaps(prices: DataFrame, time_zone: str = MARKET_TIME_ZONE) -> DataFrame:
    """Return each run of consecutive UTC hours with no price that lies between two priced hours.

    Priced hours are packed into 64-bit bitmaps for the shuffle. Only hours at the boundary of a priced run are decoded.
    """
    hours = filter_finite_prices(prices).selectExpr(
        "zone", f"floor(unix_seconds(ts) / {SECONDS_PER_HOUR}) AS hour"
    )
    bitmaps = aggregate(
        hours,
        ["zone", f"hour - pmod(hour, {_HOURS_PER_BITMAP}) AS block"],
        f"bit_or(shiftleft(1L, int(pmod(hour, {_HOURS_PER_BITMAP})))) AS covered",
    )
    bits = bitmaps.selectExpr(
        "zone",
        "block",
        "covered & ~shiftleft(covered, 1) AS starts",
        "covered & ~shiftrightunsigned(covered, 1) AS ends",
        f"explode(sequence(0, {_HOURS_PER_BITMAP - 1})) AS place",
    )
    boundaries = bits.where("getbit(starts | ends, place) = 1").selectExpr(
        "zone", "block + place AS hour", "getbit(starts, place) = 1 AS starts_run"
    )
    lagged = boundaries.selectExpr(
        "*", f"{RowWindow('zone', 'hour').lag('hour')} AS before"
    )
    date_before_gap = local_date(
        f"timestamp_seconds(before * {SECONDS_PER_HOUR})", time_zone
    )
    date_after_gap = local_date(
        f"timestamp_seconds(hour * {SECONDS_PER_HOUR})", time_zone
    )
    return lagged.where("starts_run AND hour - before > 1").selectExpr(
        "zone",
        f"timestamp_seconds((before + 1) * {SECONDS_PER_HOUR}) AS gap_start",
        f"timestamp_seconds(hour * {SECONDS_PER_HOUR}) AS gap_end",
        "hour - before - 1 AS hours",
        f"greatest(datediff({date_after_gap}, {date_before_gap}) - 1, 0) AS whole_days",
    )


def find_price_revisions(prices: DataFrame) -> DataFrame:
    """Return the periods that have more than one distinct price.

    Records are shuffled once, by period, and periods with a single price are filtered out. The rest are aggregated
    to one row per fetch and one per version, so a period's records never have to fit in memory.
    """
    period_window = f"OVER (PARTITION BY {', '.join(_PERIOD_KEYS)})"
    is_revised = f"min(price_eur_mwh) {period_window} < max(price_eur_mwh) {period_window} AS _revised"
    revised = filter_finite_prices(prices).selectExpr("*", is_revised).where("_revised")
    fetch_key = "struct(fetched_at AS fetch_time, double(NULL) AS version)"
    version_key = "struct(timestamp(NULL) AS fetch_time, price_eur_mwh AS version)"
    exploded = revised.selectExpr("*", f"inline(array({fetch_key}, {version_key}))")
    return aggregate(
        aggregate(
            exploded,
            [*_PERIOD_KEYS, "fetch_time", "version"],
            "min(price_eur_mwh) AS lowest",
        ),
        _PERIOD_KEYS,
        "count(version) AS versions",
        "count(fetch_time) AS fetches",
        "min_by(lowest, fetch_time) AS first_price",
        "max_by(lowest, fetch_time) AS last_price",
        "max(version) - min(version) AS spread",
    )


def compute_monthly_quantiles(
    prices: DataFrame, time_zone: str = MARKET_TIME_ZONE
) -> DataFrame:
    """Compute approximate quantiles of the deduplicated prices per zone and month, with exact period counts."""
    probabilities = (0.05, 0.5, 0.95, 0.99)
    monthly_stats = aggregate(
        with_market_date(deduplicate_prices(prices), time_zone),
        ["zone", "trunc(date, 'month') AS month_start"],
        "count(*) AS periods",
        "count_if(price_eur_mwh < 0) AS negative_periods",
        approx_quantiles_expr("price_eur_mwh", probabilities),
    )
    return unpack_quantiles(monthly_stats, probabilities)


def reconcile_prices(
    area_prices: DataFrame,
    prices: DataFrame,
    time_zone: str = MARKET_TIME_ZONE,
    tolerance: float = 0.005,
) -> DataFrame:
    """Reconcile the price history with official EUR prices by timestamp, for the days the exchange has published."""
    eur_prices = area_prices.where("currency = 'EUR'")
    history = with_market_date(
        deduplicate_prices(prices_in_delivery_range(prices, eur_prices, time_zone)),
        time_zone,
    )
    joined = large_join(
        official_prices(eur_prices).selectExpr(
            "zone", "delivery_date", "ts", "price AS official"
        ),
        history.selectExpr(
            "zone", "date AS delivery_date", "ts", "price_eur_mwh AS stored"
        ),
        ["zone", "delivery_date", "ts"],
        "full",
    )
    is_match = f"abs(official - stored) <= {literal(tolerance)} + {EPSILON}"
    daily_stats = aggregate(
        joined,
        ["zone", "delivery_date"],
        f"count_if({is_match}) AS matched",
        f"count_if(NOT {is_match}) AS differing",
        "count_if(stored IS NULL) AS only_exchange",
        "count_if(official IS NULL) AS only_history",
        "max(abs(official - stored)) AS max_difference",
    )
    return daily_stats.where("matched + differing + only_exchange > 0")
