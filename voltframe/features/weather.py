"""Site and zone weather aggregates and derived supply and demand features, for both historical and forecast data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.columns import (
    LOCAL_ROLE,
    ROLE_MEANS,
    SITE_ROLES,
    WEATHER_MEASURES,
    ZONE_DATE_KEYS,
    get_site_roles,
)
from voltframe.config import MARKET_TIME_ZONE
from voltframe.functions import energy
from voltframe.functions.curves import (
    offset_to_timestamp,
    offset_in_day,
    lookup_values_at,
)
from voltframe.functions.literals import literal, literal_list
from voltframe.functions.numbers import finite_or_null
from voltframe.operators.day_rows import deduplicate_readings
from voltframe.operators.dedup import latest_response
from voltframe.operators.joins import fan_out_join, value_for_role, unpivot_role_links
from voltframe.operators.rollups import aggregate_after_shuffle, aggregate_daily
from voltframe.operators.windows import RowWindow

# Weight of each site role's wind and solar output in a zone's supply.
SUPPLY_WEIGHTS = {LOCAL_ROLE: 1.0, "dk2": 0.4, "dk1": 0.2, "de_north": 0.3}
LOAD_CENTRE = "stockholm"

DAILY_WEATHER_AGGS = {
    "mean_temp": "avg(temperature)",
    "min_temp": "min(temperature)",
    "max_temp": "max(temperature)",
    "mean_wind": "avg(windspeed)",
    "max_wind": "max(windspeed)",
    "mean_radiation": "avg(radiation)",
    "max_radiation": "max(radiation)",
}
_ROLE_MEASURES = ("windspeed", "radiation", "temperature")


def deduplicate_weather(
    weather: DataFrame, time_zone: str | None = None, partition_by_date: bool = False
) -> DataFrame:
    """Keep the latest fetched row per site and hour, since later fetches replace provisional values.

    If `time_zone` is given, readings include their market `date`, which avoids another shuffle in `site_days`. If
    `partition_by_date` is set, the result is range-partitioned by date.
    """
    readings = weather.selectExpr(
        "site",
        "ts",
        *(f"{finite_or_null(name)} AS {name}" for name in WEATHER_MEASURES),
        "fetched_at",
    )
    return deduplicate_readings(
        readings,
        "site",
        WEATHER_MEASURES,
        "fetched_at DESC",
        12,
        partition_by_date,
        time_zone,
    )


def get_latest_issues(forecasts: DataFrame) -> DataFrame:
    """Return each site's latest forecast issue, regardless of its age."""
    return latest_response(forecasts, ["site"])


def site_days(
    readings: DataFrame, time_zone: str = MARKET_TIME_ZONE, *agg_exprs: str
) -> DataFrame:
    """Compute DAILY_WEATHER_AGGS and the `readings` count per site and market day. Expects one reading per hour."""
    weather_aggs = (f"{expr} AS {name}" for name, expr in DAILY_WEATHER_AGGS.items())
    return aggregate_daily(
        readings, "site", time_zone, *weather_aggs, "count(*) AS readings", *agg_exprs
    )


def site_links(zones: DataFrame, roles: Sequence[str] | None = None) -> DataFrame:
    """Unpivot zones to one row per zone and `role`, with its `site`. Defaults to the local role and all extra roles."""
    roles = roles or (LOCAL_ROLE, *get_site_roles(zones.columns))
    return unpivot_role_links(
        zones, "zone", {role: _site_column_name(role) for role in roles}, "site"
    )


def pivot_site_readings(zones: DataFrame, readings: DataFrame) -> DataFrame:
    """Pivot the readings of each zone's extra sites into one row per zone and timestamp.

    Readings are packed into one curve per site and day for the join, and exploded after the last shuffle.
    """
    site_columns = {
        role: _site_column_name(role) for role in get_site_roles(zones.columns)
    }
    hours_expr = f"sort_array(collect_list(struct({offset_in_day('ts')} AS offsets, {', '.join(_ROLE_MEASURES)}))) AS hours"
    curve_expr = f"struct({', '.join(f'hours.{name} AS {name}' for name in ('offsets', *_ROLE_MEASURES))}) AS curve"
    curves = aggregate_daily(readings, "site", "UTC", hours_expr).selectExpr(
        "site", "date", curve_expr
    )
    zone_curves = fan_out_join(curves, site_links(zones, list(site_columns)), "site")
    pivoted = aggregate_after_shuffle(
        zone_curves,
        ZONE_DATE_KEYS,
        *(
            f"first({value_for_role(role, 'curve')}, true) AS {site_columns[role]}"
            for role in site_columns
        ),
    )
    offset_arrays = ", ".join(
        f"coalesce({site_column}.offsets, array())"
        for site_column in site_columns.values()
    )
    measure_exprs = {
        f"{name}_{role}": lookup_values_at(
            "offsets", f"{site_column}.offsets", f"{site_column}.{name}"
        )
        for role, site_column in site_columns.items()
        for name in _ROLE_MEASURES
    }
    return (
        pivoted.selectExpr(
            "*", f"sort_array(array_distinct(concat({offset_arrays}))) AS offsets"
        )
        .selectExpr(
            *ZONE_DATE_KEYS,
            "offsets",
            *(f"{expr} AS {name}" for name, expr in measure_exprs.items()),
        )
        .selectExpr("*", "posexplode(offsets) AS (place, offset)")
        .selectExpr(
            "zone",
            f"{offset_to_timestamp('offset')} AS ts",
            *(f"{name}[place] AS {name}" for name in measure_exprs),
        )
    )


def compute_site_means(zones: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Return the daily means of each zone's extra sites, for dates on which at least one of them has data."""
    roles = get_site_roles(zones.columns)
    return aggregate_after_shuffle(
        fan_out_join(daily_weather, site_links(zones, roles), "site"),
        ZONE_DATE_KEYS,
        *_role_mean_columns(roles),
    )


def build_zone_weather(
    zones: DataFrame,
    daily_weather: DataFrame,
    roles: Sequence[str] | None = None,
    min_extra_sites: int = 1,
) -> DataFrame:
    """Build daily weather per zone: the local site's statistics and the means for `roles` (default: all extra sites).

    Keeps only dates with data for the local site and at least `min_extra_sites` extra sites. Only the standard roles
    count toward that minimum, so adding a custom role never changes the rows in a zone's windows.
    """
    roles = roles or get_site_roles(zones.columns)
    has_enough_sites = (
        f"count_if(role IN ({literal_list(SITE_ROLES)})) >= {min_extra_sites}"
    )
    # Only the local site's min and max values are used, so null them out for other roles to reduce shuffle size.
    local_extremes = {
        name: F.expr(value_for_role(LOCAL_ROLE, name))
        for name in DAILY_WEATHER_AGGS
        if name not in ROLE_MEANS
    }
    aggregated = aggregate_after_shuffle(
        fan_out_join(
            daily_weather, site_links(zones, (LOCAL_ROLE, *roles)), "site"
        ).withColumns(local_extremes),
        ZONE_DATE_KEYS,
        *(
            f"max({value_for_role(LOCAL_ROLE, name)}) AS {name}"
            for name in DAILY_WEATHER_AGGS
        ),
        *_role_mean_columns(roles),
        f"bool_or(role = {literal(LOCAL_ROLE)}) AND {has_enough_sites} AS _covered",
    )
    return aggregated.where("_covered").drop("_covered")


def with_role_flags(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `has_ROLE` flags so that features can distinguish a role with no site from a site with no reading."""
    flag_exprs = (
        f"{_site_column_name(role)} IS NOT NULL AS has_{role}"
        for role in get_site_roles(zones.columns)
    )
    return df.join(zones.selectExpr("zone", *flag_exprs), "zone")


def residual_load_column(
    weights: Mapping[str, float] = SUPPLY_WEIGHTS,
    rated_speed: float = energy.RATED_WIND_SPEED,
) -> str:
    """Return the SQL expression for residual load: demand minus the weighted mean of wind and solar supply.

    A role without a site contributes no supply, but its weight still counts in the denominator.
    """

    def build_supply_expr(role: str) -> str:
        suffix = "" if role == LOCAL_ROLE else f"_{role}"
        wind_output = energy.wind_output(f"mean_wind{suffix}", rated_speed)
        weighted_supply = f"{literal(weights[role])} * ({wind_output} + {energy.solar_output(f'mean_radiation{suffix}')})"
        return (
            weighted_supply
            if role == LOCAL_ROLE
            else f"IF(has_{role}, {weighted_supply}, 0D)"
        )

    total_supply = " + ".join(map(build_supply_expr, weights))
    return f"{energy.demand_proxy('mean_temp')} - ({total_supply}) / {literal(sum(weights.values()))} AS residual_load"


def degree_day_columns() -> list[str]:
    """Return SQL expressions for heating degree days and the temperature gradient.

    The gradient is the load centre's temperature minus the local one, or 0 for a zone without a load centre.
    """
    return [
        f"{energy.heating_degrees('mean_temp')} AS hdd_linear",
        f"{energy.squared_frost_degrees('mean_temp')} AS hdd_cold_boost",
        f"IF(has_{LOAD_CENTRE}, mean_temp_{LOAD_CENTRE} - mean_temp, 0D) AS temp_gradient_se3_se4",
    ]


def variability_columns(window: RowWindow, window_size: int = 7) -> list[str]:
    """Return SQL expressions for rolling standard deviations of wind and radiation, a proxy for forecast uncertainty."""
    return [
        f"{window.rolling('stddev_samp', f'mean_{measure}', window_size)} AS {measure}_variability"
        for measure in ("wind", "radiation")
    ]


def _site_column_name(role: str) -> str:
    return "site" if role == LOCAL_ROLE else f"site_{role}"


def _role_mean_columns(roles: Sequence[str]) -> list[str]:
    return [
        f"max({value_for_role(role, name)}) AS {name}_{role}"
        for name in ROLE_MEANS
        for role in roles
    ]
