"""DuckDB reference queries for the calendar jobs, using the default configuration."""

from voltframe.plans.prices_sql import DAILY_PRICES

_IS_HOLIDAY = "date IN (SELECT holiday_date FROM holidays)"
_IS_BRIDGE = (
    "date IN (SELECT holiday_date + 1 FROM holidays WHERE holiday_name LIKE '%Kristi%')"
)

NON_WORKDAYS = f"""
WITH days AS (
    SELECT CAST(range AS DATE) AS date, date BETWEEN DATE '2022-11-06' AND DATE '2025-11-15' AS in_range
    FROM range(DATE '2022-01-02', DATE '2026-01-02', INTERVAL 1 DAY)
), explained AS (
    SELECT date, CASE WHEN in_range AND isodow(date) > 5 THEN 'weekend' WHEN in_range AND {_IS_HOLIDAY} THEN 'holiday'
                      WHEN {_IS_BRIDGE} THEN 'bridge' END AS reason
    FROM days
)
SELECT * FROM explained WHERE reason IS NOT NULL
"""

CALENDAR_COLUMNS = f"""
CASE WHEN isodow(date) > 5 OR {_IS_HOLIDAY} OR {_IS_BRIDGE} THEN 0 ELSE 1 END AS is_workday,
sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
sin(2 * pi() * dayofyear(date) / 365) AS day_of_year_sin, cos(2 * pi() * dayofyear(date) / 365) AS day_of_year_cos,
sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos
"""

CALENDAR_FEATURES = f"SELECT zone, date, {CALENDAR_COLUMNS} FROM ({DAILY_PRICES})"
