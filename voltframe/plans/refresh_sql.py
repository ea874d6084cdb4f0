"""DuckDB reference queries for an initial refresh into an empty folder, using the default configuration."""

from voltframe.plans.features_sql import TRAINING_FEATURES
from voltframe.plans.prices_sql import DAILY_PRICES

_FETCHED_TABLES = (
    "prices",
    "weather",
    "outages",
    "gas_quotes",
    "reservoir_levels",
    "reservoir_norms",
    "stored_energy",
)


def _before_refresh_sql(query: str) -> str:
    filtered_ctes = (
        f"{name} AS (SELECT * FROM main.{name} WHERE fetched_at < TIMESTAMPTZ '2025-10-29 00:00:00+00')"
        for name in _FETCHED_TABLES
    )
    return f"WITH {', '.join(filtered_ctes)} SELECT * FROM ({query})"


REFRESH_DAILY_PRICES = f"""
SELECT refreshed.*,
       CASE WHEN earlier.zone IS NULL THEN 'inserted' WHEN refreshed.periods > earlier.periods THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ({DAILY_PRICES}) refreshed
LEFT JOIN ({_before_refresh_sql(DAILY_PRICES)}) earlier ON earlier.zone = refreshed.zone AND earlier.date = refreshed.date
"""

REFRESH_TRAINING_FEATURES = f"""
SELECT refreshed.*, earlier.zone IS NULL AS is_new
FROM ({TRAINING_FEATURES}) refreshed
LEFT JOIN ({_before_refresh_sql(TRAINING_FEATURES)}) earlier
       ON earlier.zone = refreshed.zone AND earlier.date = refreshed.date
"""
