"""DuckDB reference queries for the supply jobs, using the default configuration."""

from voltframe.plans.prices_sql import DAILY_PRICES, ZONE_WINDOWS, finite

OUTAGE_EVENTS = "SELECT DISTINCT area, start_date, end_date FROM outages"

ACTIVE_OUTAGE_COUNTS = f"""
WITH days AS (
    SELECT area, DATE '2022-11-06' + CAST(unnest(range(DATE '2025-11-15' - DATE '2022-11-06')) AS INTEGER) AS date
    FROM (SELECT area FROM zones UNION SELECT area FROM outages)
    WHERE area IS NOT NULL
)
SELECT days.area, date, CAST(count(start_date) AS INTEGER) AS nuclear_outage_se3
FROM days
LEFT JOIN ({OUTAGE_EVENTS}) notices ON notices.area = days.area AND date BETWEEN start_date AND end_date
GROUP BY ALL
"""

GAS_CLOSES = f"""
SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date AS date, {finite("ttf_close")}
FROM gas_quotes
ORDER BY ticker, trade_date, fetched_at DESC
"""


def gas_features_sql(relation: str) -> str:
    """Return a query that computes the gas features for each zone and date in `relation`."""
    return f"""
    SELECT zone, date, coalesce(lag(filled) OVER days, 0) AS ttf_price_lag1,
           CASE WHEN count(filled) OVER last_week >= 3 THEN avg(filled) OVER last_week ELSE 0 END AS ttf_rolling_7d
    FROM (
        SELECT zone, date, last_value(ttf_close IGNORE NULLS) OVER (PARTITION BY zone ORDER BY date) AS filled
        FROM {relation} JOIN zones USING (zone) LEFT JOIN ({GAS_CLOSES}) USING (ticker, date)
    )
    {ZONE_WINDOWS}
    """


GAS_FEATURES = gas_features_sql(f"({DAILY_PRICES})")

FIRST_NORMS = f"""
SELECT DISTINCT ON (area, week_number) area, week_number, {finite("median_fill_pct")}
FROM reservoir_norms
ORDER BY area, week_number, fetched_at
"""

SEASONAL_DEVIATION = f"""
WITH levels AS (
    SELECT DISTINCT ON (area, week_date) area, week_date, week_number, {finite("fill_pct")}, {finite("weekly_change")}
    FROM reservoir_levels
    ORDER BY area, week_date, fetched_at
)
SELECT levels.*,
       CASE WHEN area IN (SELECT area FROM reservoir_norms) THEN fill_pct - coalesce(median_fill_pct, 0) ELSE 0 END
           AS deviation
FROM levels LEFT JOIN ({FIRST_NORMS}) USING (area, week_number)
"""

WEEKLY_STORAGE = f"""
SELECT *, reservoir_sweden_gwh - lag(reservoir_sweden_gwh) OVER (PARTITION BY area ORDER BY week_date) AS difference
FROM (
    SELECT DISTINCT ON (area, week_date) area, week_date, {finite("reservoir_sweden_gwh")}
    FROM stored_energy
    ORDER BY area, week_date, fetched_at
)
"""


def reservoir_features_sql(relation: str, publication_lag_days: int = 0) -> str:
    """Return a query that computes the reservoir features for each zone and date in `relation`."""
    return f"""
    SELECT zone, date, coalesce(fill_pct, 0) AS reservoir_norway_fill_pct,
           coalesce(deviation, 0) AS reservoir_norway_deviation, coalesce(weekly_change, 0) AS reservoir_norway_change,
           coalesce(reservoir_sweden_gwh, 0) AS reservoir_sweden_gwh, coalesce(difference, 0) AS reservoir_sweden_change
    FROM (SELECT zone, date, area, date - {publication_lag_days} AS known FROM {relation} JOIN zones USING (zone)) asked
    ASOF LEFT JOIN ({SEASONAL_DEVIATION}) levels ON levels.area = asked.area AND known >= levels.week_date
    ASOF LEFT JOIN ({WEEKLY_STORAGE}) energy ON energy.area = asked.area AND known >= energy.week_date
    """


RESERVOIR_ASOF = reservoir_features_sql(f"({DAILY_PRICES})")
