"""Prices of a zone's two neighbours, restricted to the periods they have in common.

Neighbours are joined by day, with each day's price curve stored as arrays, and periods are matched within the row. This
shuffles one row per day instead of one per period. A *pair* is a row whose `de` and `dk2` columns hold the two curves.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame

from voltframe.columns import TARGETS, ZONE_DATE_KEYS
from voltframe.features.history import FeedHistory
from voltframe.functions.curves import (
    CENTS_SENTINEL,
    encode_as_cents,
    offset_to_timestamp,
    offset_in_day,
    lookup_values_at,
)
from voltframe.operators.joins import (
    fan_out_join,
    value_for_role,
    unpivot_role_links,
    salted_join,
)
from voltframe.operators.rollups import aggregate_after_shuffle
from voltframe.operators.windows import RowWindow, get_last_n_rows
from voltframe.workspace import materialize

NEIGHBOURS = {"de": "zone_de", "dk2": "zone_dk2"}

# Lookback in days for each pass of the backward search; a final pass scans the remaining history.
_LOOKBACK_DAYS = (14, 180)
# Caps the number of daily records collected into one row, regardless of how many zones share the same neighbours.
_ZONES_PER_GROUP = 64
_OFFSETS_EXPR = f"transform(readings.ts, instant -> {offset_in_day('instant')})"
_NEIGHBOUR_CURVE_AGGS = [
    f"first({value_for_role(role, 'curve')}, true) AS {role}" for role in NEIGHBOURS
]
_SHARED_OFFSETS_EXPR = (
    "IF(de.offsets = dk2.offsets, de.offsets, array_intersect(de.offsets, dk2.offsets))"
)


def build_neighbour_pairs(zones: DataFrame, price_days: DataFrame) -> DataFrame:
    """Build one pair per zone and date on which at least one neighbour has prices."""
    curves = _with_price_curves(price_days).selectExpr(
        "zone AS series", "date", "curve"
    )
    zone_curves = fan_out_join(
        curves, unpivot_role_links(zones, "zone", NEIGHBOURS, "series"), "series"
    )
    return aggregate_after_shuffle(zone_curves, ZONE_DATE_KEYS, *_NEIGHBOUR_CURVE_AGGS)


def lookup_neighbour_pairs(zone_days: DataFrame, price_days: DataFrame) -> DataFrame:
    """Look up the pairs for the given (zone, zone_de, zone_dk2, date) rows."""
    pairs = zone_days
    for role, join_key in NEIGHBOURS.items():
        curves = _with_price_curves(price_days).selectExpr(
            f"zone AS {join_key}", "date", f"curve AS {role}"
        )
        pairs = salted_join(pairs, curves, [join_key, "date"], census=zone_days)
    return pairs


def explode_shared_periods(pairs: DataFrame) -> DataFrame:
    """Explode pairs into one row per zone and timestamp at which both neighbours have a price."""
    price_exprs = (
        f"{_shared_prices_expr(role)} AS price_{role}" for role in NEIGHBOURS
    )
    curves = pairs.selectExpr("*", f"{_SHARED_OFFSETS_EXPR} AS shared").selectExpr(
        *ZONE_DATE_KEYS, "shared", *price_exprs
    )
    periods = curves.selectExpr(
        *ZONE_DATE_KEYS, "inline(arrays_zip(shared, price_de, price_dk2))"
    )
    return periods.selectExpr(
        "zone", f"{offset_to_timestamp('shared')} AS ts", "price_de", "price_dk2"
    )


def market_means(pairs: DataFrame) -> DataFrame:
    """Compute each neighbour's unweighted daily mean price over the shared periods, and the period count."""
    overlapping = pairs.selectExpr("*", f"{_SHARED_OFFSETS_EXPR} AS shared").where(
        "size(shared) > 0"
    )
    mean_exprs = (f"{_shared_mean_expr(role)} AS price_{role}" for role in NEIGHBOURS)
    return overlapping.selectExpr(
        *ZONE_DATE_KEYS, *mean_exprs, "bigint(size(shared)) AS periods"
    )


def get_latest_market_means(history: FeedHistory) -> DataFrame:
    """Return the latest `market_means` per distinct (zone_de, zone_dk2), computed once for all zones that share them.

    Searches backward through progressively longer date ranges, each time only for the pairs with no shared day found
    yet. Pairs with recent prices therefore read only two weeks of rows, regardless of the length of their history.
    """
    join_keys = list(NEIGHBOURS.values())
    recent_date = history.recent_date
    start_dates = [
        recent_date - timedelta(days=days) for days in _LOOKBACK_DAYS if recent_date
    ]
    lag_exprs = [f"price_{role} AS price_{role}_lag1" for role in NEIGHBOURS]
    unresolved = history.zones.select(join_keys).dropna().distinct()
    resolved_dfs = []
    for end_date, start_date in pairwise([None, *start_dates, None]):
        pairs = unresolved.selectExpr("*", f"struct({', '.join(join_keys)}) AS zone")
        price_days = history.price_days_of(
            unresolved.selectExpr(f"explode(array({', '.join(join_keys)})) AS zone"),
            start_date,
            end_date,
        )
        latest_means = get_last_n_rows(
            market_means(build_neighbour_pairs(pairs, price_days)), "zone"
        )
        pass_result = materialize(
            pairs.join(latest_means, "zone", "left").selectExpr(
                *join_keys, *lag_exprs, "date"
            ),
            "last-shared-days",
        )
        resolved_dfs.append(pass_result.where("date IS NOT NULL").drop("date"))
        unresolved = pass_result.where("date IS NULL").select(join_keys)
        if start_date is None or unresolved.isEmpty():
            break
    return reduce(DataFrame.union, resolved_dfs)


def build_targets_with_neighbour_lags(
    zones: DataFrame, price_days: DataFrame
) -> DataFrame:
    """Return the given zones' targets with the previous calendar day's market means, never falling back to older days.

    Zones with the same neighbours are grouped, and each group gets one copy of the neighbours' curves. The members' own
    rows go through the same shuffle as a third role, so the daily prices are read only once.
    """
    neighbour_keys = ", ".join(NEIGHBOURS.values())
    group_key = f"struct({neighbour_keys}, ({RowWindow(neighbour_keys, 'zone').over('dense_rank()')} - 1) DIV {_ZONES_PER_GROUP} AS number)"
    members = zones.selectExpr(
        "zone AS member", *NEIGHBOURS.values(), f"{group_key} AS zone"
    )
    role_links = unpivot_role_links(
        members, "zone", {"own": "member", **NEIGHBOURS}, "series"
    )
    role_links = role_links.selectExpr(
        "*", f"{value_for_role('own', 'series')} AS member"
    ).distinct()
    daily_curves = _with_price_curves(price_days).selectExpr(
        "zone AS series", "date", *TARGETS, "curve"
    )
    shifted = fan_out_join(daily_curves, role_links, "series").selectExpr(
        "zone",
        "role",
        "IF(role = 'own', date, date_add(date, 1)) AS date",
        "IF(role = 'own', NULL, curve) AS curve",
        value_for_role("own", f"struct(member, {', '.join(TARGETS)})") + " AS own",
    )
    aggregated = aggregate_after_shuffle(
        shifted, ZONE_DATE_KEYS, "collect_list(own) AS own", *_NEIGHBOUR_CURVE_AGGS
    )
    lag_exprs = {f"price_{role}_lag1": _shared_mean_expr(role) for role in NEIGHBOURS}
    with_targets = aggregated.where("size(own) > 0").selectExpr(
        "*", f"{_SHARED_OFFSETS_EXPR} AS shared"
    )
    with_lags = with_targets.selectExpr(
        "date", "own", *(f"{expr} AS {name}" for name, expr in lag_exprs.items())
    )
    return with_lags.selectExpr("date", "inline(own)", *lag_exprs).selectExpr(
        "member AS zone", "date", *TARGETS, *lag_exprs
    )


def _with_price_curves(price_days: DataFrame) -> DataFrame:
    """Add a `curve` struct with the day's prices.

    Exchanges quote whole cents, which take a quarter of the space. Days that can't be encoded as cents keep `prices`.
    """
    is_encodable = f"NOT array_contains(_cents, {CENTS_SENTINEL})"
    price_fields = f"IF({is_encodable}, _cents, NULL) AS cents, IF({is_encodable}, NULL, readings.price_eur_mwh) AS prices"
    encoded = price_days.selectExpr(
        "*", f"{encode_as_cents('readings.price_eur_mwh')} AS _cents"
    )
    return encoded.selectExpr(
        "*",
        f"struct(price_avg AS mean, {_OFFSETS_EXPR} AS offsets, {price_fields}) AS curve",
    )


def _shared_prices_expr(role: str) -> str:
    cents, prices = (
        lookup_values_at("shared", f"{role}.offsets", f"{role}.{name}")
        for name in ("cents", "prices")
    )
    return (
        f"IF({role}.cents IS NULL, {prices}, transform({cents}, cents -> cents / 100))"
    )


def _shared_mean_expr(role: str) -> str:
    """Return SQL for the mean over the shared periods, reusing the daily mean in the usual case that all are shared."""
    sum_expr = (
        f"aggregate({_shared_prices_expr(role)}, 0D, (total, price) -> total + price)"
    )
    return f"IF(array_size(shared) = array_size({role}.offsets), {role}.mean, try_divide({sum_expr}, array_size(shared)))"
