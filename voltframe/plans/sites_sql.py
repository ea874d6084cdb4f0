"""DuckDB reference query for weather site ranking, using a brute-force comparison of every zone with every site."""

from voltframe.columns import SITE_ROLES
from voltframe.plans.prices_sql import DAILY_PRICES
from voltframe.plans.weather_sql import DAILY_WEATHER

RANK_WEATHER_SITES = f"""
WITH pairs AS (
    SELECT zone, wind.site, count(*) AS days, round(corr(price_avg, mean_wind), 9) AS correlation,
           coalesce(bool_or(wind.site IN ({", ".join(f"site_{role}" for role in SITE_ROLES)})), false) AS linked
    FROM zones
    JOIN ({DAILY_PRICES}) USING (zone)
    JOIN ({DAILY_WEATHER}) wind USING (date)
    WHERE mean_wind IS NOT NULL AND wind.site IS DISTINCT FROM zones.site
    GROUP BY zone, wind.site
    HAVING days >= 90 AND stddev_pop(price_avg) > 1e-9 AND stddev_pop(mean_wind) > 1e-9
)
SELECT zone, CAST(row_number() OVER (PARTITION BY zone ORDER BY abs(correlation) DESC, site) AS INTEGER) AS rank,
       site, days, correlation, linked
FROM pairs
QUALIFY rank <= 5
"""
