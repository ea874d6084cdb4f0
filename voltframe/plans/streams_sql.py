"""DuckDB reference queries for the streaming jobs whose final output differs from that of a batch job."""

from voltframe.plans.prices_sql import DEDUP_PRICES, MARKET_DATE
from voltframe.plans.supply_sql import ACTIVE_OUTAGE_COUNTS
from voltframe.plans.weather_sql import daily, latest_readings_sql

FIRST_ARRIVALS = f"SELECT * EXCLUDE (copies) FROM ({DEDUP_PRICES})"

OUTAGE_DAYS = f"SELECT * FROM ({ACTIVE_OUTAGE_COUNTS}) WHERE nuclear_outage_se3 > 0"

_DAY_CLOSE_TIME = f"timezone('Europe/Stockholm', CAST({MARKET_DATE} + 1 AS TIMESTAMP)) + INTERVAL 120 HOUR"

CLOSED_WEATHER_DAYS = daily(
    latest_readings_sql(
        f"weather WHERE fetched_at < {_DAY_CLOSE_TIME} AND {_DAY_CLOSE_TIME} <= (SELECT max(fetched_at) FROM weather)"
    )
)
