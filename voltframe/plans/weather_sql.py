"""DuckDB SQL equivalents of the weather jobs, for the default configuration."""

from voltframe.columns import SITE_ROLES, WEATHER_MEASURES
from voltframe.plans.prices_sql import MARKET_DATE, finite, sample_stddev_sql

READING_COLUMNS = f"site, ts, {', '.join(map(finite, WEATHER_MEASURES))}, fetched_at"
ROLE_MEANS = [
    (role, mean)
    for mean in ("mean_wind", "mean_radiation", "mean_temp")
    for role in SITE_ROLES
]


def latest_readings_sql(relation: str) -> str:
    """Build a query that deduplicates readings, keeping the latest fetch per site and timestamp."""
    return f"SELECT DISTINCT ON (site, ts) {READING_COLUMNS} FROM {relation} ORDER BY site, ts, fetched_at DESC"


def daily(readings_sql: str) -> str:
    """Build a query that aggregates readings into daily statistics per site."""
    return f"""
    SELECT site, {MARKET_DATE} AS date, avg(temperature) AS mean_temp, min(temperature) AS min_temp,
           max(temperature) AS max_temp, avg(windspeed) AS mean_wind, max(windspeed) AS max_wind,
           avg(radiation) AS mean_radiation, max(radiation) AS max_radiation, count(*) AS readings
    FROM ({readings_sql})
    GROUP BY ALL
    """


def pivot_sites_sql(
    series_sql: str, time_col: str, role_columns: list[tuple[str, str]]
) -> str:
    """Build a query that pivots each zone's extra sites into one column per (role, column) pair.

    The result has a row for every time at which any of the zone's extra sites has data.
    """
    times_sql = " UNION ".join(
        f"SELECT zone, {time_col} FROM zones JOIN series ON series.site = site_{role}"
        for role in SITE_ROLES
    )
    joins = " ".join(
        f"LEFT JOIN series {role} ON {role}.site = site_{role} AND {role}.{time_col} = times.{time_col}"
        for role in SITE_ROLES
    )
    select_list = ", ".join(
        f"{role}.{column} AS {column}_{role}" for role, column in role_columns
    )
    return f"""
    WITH series AS ({series_sql})
    SELECT zone, times.{time_col}, {select_list} FROM ({times_sql}) times JOIN zones USING (zone) {joins}
    """


def zone_weather_sql(daily_sql: str) -> str:
    """Build a query that joins each zone's local daily statistics with the daily means of its extra sites."""
    return f"""
    SELECT extra.zone, home.* EXCLUDE (site, readings), extra.* EXCLUDE (zone, date)
    FROM ({pivot_sites_sql(daily_sql, "date", ROLE_MEANS)}) extra
    JOIN zones ON zones.zone = extra.zone
    JOIN ({daily_sql}) home ON home.site = zones.site AND home.date = extra.date
    """


def _renewable_output_sql(suffix: str) -> str:
    wind_output = f"CASE WHEN mean_wind{suffix} >= 13 THEN 1 ELSE (mean_wind{suffix} / 13) ** 3 END"
    return f"({wind_output} + mean_radiation{suffix} / 500)"


def _weighted_output_sql(role: str, weight: float) -> str:
    return f"CASE WHEN site_{role} IS NULL THEN 0 ELSE {weight} * {_renewable_output_sql(f'_{role}')} END"


CLEAN_WEATHER = latest_readings_sql("weather")
DAILY_WEATHER = daily(CLEAN_WEATHER)
DAILY_SITE_MEANS = pivot_sites_sql(DAILY_WEATHER, "date", ROLE_MEANS)

WIDEN_SITES = pivot_sites_sql(
    CLEAN_WEATHER,
    "ts",
    [
        (role, measure)
        for role in SITE_ROLES
        for measure in ("windspeed", "radiation", "temperature")
    ],
)

LATEST_FORECASTS = f"""
SELECT DISTINCT {READING_COLUMNS}
FROM weather_forecasts
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY site)
"""

HORIZON_WEATHER = zone_weather_sql(daily(LATEST_FORECASTS))

RESIDUAL_LOAD_COLUMN = f"""
15 - mean_temp - ({_renewable_output_sql("")} + {_weighted_output_sql("dk2", 0.4)} + {_weighted_output_sql("dk1", 0.2)}
                  + {_weighted_output_sql("de_north", 0.3)}) / 1.9 AS residual_load
"""

DEGREE_DAY_COLUMNS = """
CASE WHEN mean_temp >= 17 THEN 0 ELSE 17 - mean_temp END AS hdd_linear,
CASE WHEN mean_temp >= 0 THEN 0 ELSE mean_temp * mean_temp END AS hdd_cold_boost,
CASE WHEN site_stockholm IS NULL THEN 0 ELSE mean_temp_stockholm - mean_temp END AS temp_gradient_se3_se4
"""

_LOCAL_DAYS = f"zones JOIN ({DAILY_WEATHER}) USING (site) LEFT JOIN ({DAILY_SITE_MEANS}) USING (zone, date)"

RESIDUAL_LOAD = f"""
SELECT *, lag(residual_load) OVER (PARTITION BY zone ORDER BY date) AS residual_load_lag1
FROM (SELECT zone, date, {RESIDUAL_LOAD_COLUMN} FROM {_LOCAL_DAYS})
"""

DEGREE_DAYS = f"SELECT zone, date, {DEGREE_DAY_COLUMNS} FROM {_LOCAL_DAYS}"

VARIABILITY_COLUMNS = f"""
{sample_stddev_sql("mean_wind", "this_week")} AS wind_variability,
{sample_stddev_sql("mean_radiation", "this_week")} AS radiation_variability
"""

WEATHER_VARIABILITY = f"""
SELECT site, date, {VARIABILITY_COLUMNS}
FROM ({DAILY_WEATHER})
WINDOW this_week AS (PARTITION BY site ORDER BY date ROWS 6 PRECEDING)
"""
