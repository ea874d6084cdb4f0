"""DuckDB reference queries for the feature jobs, using the default configuration."""

from voltframe.columns import FEATURES, TRAINING_VALUES
from voltframe.plans.calendar_sql import CALENDAR_COLUMNS
from voltframe.plans.prices_sql import (
    DAILY_MARKET_MEANS,
    DAILY_PRICES,
    LAG_COLUMNS,
    NEIGHBOUR_PRICE_LAGS,
    ZONE_WINDOWS,
    sample_stddev_sql,
)
from voltframe.plans.supply_sql import (
    FIRST_NORMS,
    GAS_CLOSES,
    OUTAGE_EVENTS,
    SEASONAL_DEVIATION,
    WEEKLY_STORAGE,
    gas_features_sql,
    reservoir_features_sql,
)
from voltframe.plans.weather_sql import (
    DAILY_WEATHER,
    DEGREE_DAY_COLUMNS,
    HORIZON_WEATHER,
    RESIDUAL_LOAD_COLUMN,
    VARIABILITY_COLUMNS,
    zone_weather_sql,
)

JOIN_DAILY = f"""
SELECT * EXCLUDE (periods) FROM ({DAILY_PRICES}) JOIN ({zone_weather_sql(DAILY_WEATHER)}) USING (zone, date)
"""

_SAME_DAY_COLUMNS = f"""
{RESIDUAL_LOAD_COLUMN}, {DEGREE_DAY_COLUMNS}, {CALENDAR_COLUMNS},
(SELECT CAST(count(*) AS INTEGER) FROM ({OUTAGE_EVENTS}) notices
 WHERE notices.area = zones.area AND date BETWEEN start_date AND end_date) AS nuclear_outage_se3
"""


def _daily_features_sql(volatility_window: str, publication_lag_days: int) -> str:
    return f"""
    WITH base AS ({JOIN_DAILY}),
    same_day AS (SELECT base.*, {_SAME_DAY_COLUMNS} FROM base JOIN zones USING (zone)),
    windowed AS (
        SELECT *, {LAG_COLUMNS}, {sample_stddev_sql("price_avg", volatility_window)} AS price_volatility_7d,
               {VARIABILITY_COLUMNS}, lag(residual_load) OVER days AS residual_load_lag1
        FROM same_day
        {ZONE_WINDOWS}
    )
    SELECT zone, date, {", ".join(TRAINING_VALUES)}
    FROM windowed
    JOIN ({NEIGHBOUR_PRICE_LAGS}) USING (zone, date)
    JOIN ({gas_features_sql("base")}) USING (zone, date)
    JOIN ({reservoir_features_sql("base", publication_lag_days)}) USING (zone, date)
    """


TRAINING_FEATURES = f"SELECT * FROM ({_daily_features_sql('this_week', 0)}) WHERE COLUMNS(*) IS NOT NULL"
LEAK_FREE_FEATURES = f"SELECT * FROM ({_daily_features_sql('last_week', 4)}) WHERE COLUMNS(*) IS NOT NULL"

INCOMPLETE_DAYS = f"""
SELECT zone, date, CAST(count(*) AS INTEGER) AS missing_count, string_agg(name, ',' ORDER BY name) AS missing_columns
FROM ({_daily_features_sql("this_week", 0)}) UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(TRAINING_VALUES)}))
WHERE value IS NULL
GROUP BY ALL
"""

FEATURE_MATRIX = f"""
SELECT zone, date, price_min, price_avg, price_max, [{", ".join(FEATURES)}] AS features FROM ({TRAINING_FEATURES})
"""

TRAINING_SNAPSHOT = f"""
WITH histories AS (
    SELECT zone, list(training ORDER BY date DESC) AS back FROM ({TRAINING_FEATURES}) training GROUP BY zone
)
SELECT zone, back[1].price_avg AS price_se4_avg_lag1,
       coalesce(back[2].price_avg, back[1].price_avg) AS price_se4_avg_lag2,
       coalesce(back[7].price_avg, back[1].price_avg) AS price_se4_avg_lag7,
       back[1].price_min AS price_se4_min_lag1, back[1].price_max AS price_se4_max_lag1,
       coalesce(back[1].price_avg - back[2].price_avg, 0) AS price_momentum,
       back[1].price_volatility_7d AS price_volatility_7d, back[1].residual_load AS residual_load_lag1,
       back[1].wind_variability AS wind_variability, back[1].radiation_variability AS radiation_variability
FROM histories
"""

MARKET_SNAPSHOT = f"""
WITH market AS (
    SELECT DISTINCT ON (zone) * FROM ({DAILY_MARKET_MEANS}) ORDER BY zone, date DESC
), gas AS (
    SELECT ticker, list(ttf_close ORDER BY date DESC) AS closes FROM ({GAS_CLOSES}) GROUP BY ticker
), levels AS (
    SELECT weeks.area,
           list(CASE WHEN norms.area IS NULL OR median_fill_pct IS NOT NULL THEN deviation END ORDER BY week_date DESC)
               AS deviations
    FROM ({SEASONAL_DEVIATION}) weeks
    LEFT JOIN ({FIRST_NORMS}) norms ON norms.area = weeks.area AND norms.week_number = weeks.week_number
    GROUP BY weeks.area
), energy AS (
    SELECT area, list(reservoir_sweden_gwh ORDER BY week_date DESC) AS gwh FROM ({WEEKLY_STORAGE}) GROUP BY area
)
SELECT zone, price_de AS price_de_lag1, price_dk2 AS price_dk2_lag1,
       CASE WHEN closes IS NULL THEN 0 ELSE closes[1] END AS ttf_price_lag1,
       CASE WHEN closes IS NULL THEN 0 ELSE list_avg(closes[1:7]) END AS ttf_rolling_7d,
       CASE WHEN deviations IS NULL THEN 0 ELSE deviations[1] END AS reservoir_norway_deviation,
       CASE WHEN gwh IS NULL THEN 0 ELSE gwh[1] END AS reservoir_sweden_gwh,
       CASE WHEN len(gwh) > 1 THEN gwh[1] - gwh[2] ELSE 0 END AS reservoir_sweden_change
FROM zones LEFT JOIN market USING (zone) LEFT JOIN gas USING (ticker)
LEFT JOIN levels USING (area) LEFT JOIN energy USING (area)
"""

FORECAST_FEATURES = f"""
WITH same_day AS (
    SELECT coming.*, {_SAME_DAY_COLUMNS} FROM ({HORIZON_WEATHER}) coming JOIN zones USING (zone)
), own AS (
    SELECT zone, coalesce(COLUMNS(* EXCLUDE (zone)), 0)
    FROM (SELECT * FROM (SELECT zone FROM zones) LEFT JOIN ({TRAINING_SNAPSHOT}) USING (zone))
)
SELECT zone, date, {", ".join(FEATURES)} FROM same_day JOIN own USING (zone) JOIN ({MARKET_SNAPSHOT}) USING (zone)
"""
