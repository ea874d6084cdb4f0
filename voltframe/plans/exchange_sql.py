"""DuckDB reference queries for the exchange jobs, using the default configuration."""

from voltframe.columns import STATISTICS
from voltframe.plans.prices_sql import DAILY_PRICES, finite
from voltframe.plans.weather_sql import HORIZON_WEATHER

RUN_DATE = "DATE '2025-11-05'"

OFFICIAL_PRICES = """
SELECT DISTINCT zone, delivery_date, currency, ts, price
FROM area_prices
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY zone, delivery_date, currency) AND isfinite(price)
"""

AREA_DAILY_MEAN = f"""
SELECT zone, delivery_date, currency, avg(price) AS mean_price, count(*) AS periods
FROM ({OFFICIAL_PRICES})
GROUP BY ALL
"""

KNOWN_PRICE_DATES = f"""
SELECT asked.zone, date, periods IS NOT NULL AS published
FROM (SELECT zone, unnest([{RUN_DATE}, {RUN_DATE} + 1]) AS date FROM zones) asked
LEFT JOIN ({AREA_DAILY_MEAN}) means ON means.zone = asked.zone AND delivery_date = date AND currency = 'EUR'
"""

OPEN_HORIZON_DAYS = f"""
SELECT zone, date, CAST(date - {RUN_DATE} AS INTEGER) AS lead_days
FROM ({HORIZON_WEATHER}) LEFT JOIN ({KNOWN_PRICE_DATES}) USING (zone, date)
WHERE date >= {RUN_DATE} AND published IS NOT true
"""

IMPLIED_FX_RATE = f"""
SELECT sek.zone, delivery_date AS date, mean_price AS mean_sek, price_avg AS mean_eur, sek.periods AS sek_periods,
       coalesce(eur.periods, 0) AS eur_periods, CASE WHEN abs(price_avg) > 1e-9 THEN mean_price / price_avg END AS rate
FROM ({AREA_DAILY_MEAN}) sek
LEFT JOIN ({DAILY_PRICES}) eur ON eur.zone = sek.zone AND eur.date = delivery_date
WHERE currency = 'SEK'
"""

_EXACT_SEK_COLUMNS = ", ".join(
    f"round(CAST(price_{x} * rate / 1000 AS DECIMAL(24, 12)), 4) AS exact_{x}"
    for x in STATISTICS
)
_SEK_COLUMNS = ", ".join(f"CAST(exact_{x} AS DOUBLE) AS sek_{x}" for x in STATISTICS)
_TARIFF_COLUMNS = ", ".join(
    f"CAST(round(exact_{x} * 1.05 + CAST(addon AS DECIMAL(18, 10)), 4) AS DOUBLE) AS tariff_{x}"
    for x in STATISTICS
)

CONSUMER_PRICES = f"""
WITH converted AS (
    SELECT zone, date, {finite("addon")}, {_EXACT_SEK_COLUMNS}
    FROM ({DAILY_PRICES})
    JOIN zones USING (zone)
    LEFT JOIN (SELECT zone, rate FROM ({IMPLIED_FX_RATE}) WHERE date = {RUN_DATE}) USING (zone)
)
SELECT zone, date, {_SEK_COLUMNS}, {_TARIFF_COLUMNS} FROM converted
"""
